"""Tokenising, packing, sharding, fingerprints, quality and personal data, on texts made up for these tests."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from boxoffice.llm import personal_data, rare_features, token_files
from boxoffice.llm.encoding import tokenizer_file
from boxoffice.llm.line_quality import document_quality
from boxoffice.llm.packing import pack_documents
from boxoffice.llm.sharding import shard_documents

TEXTS = {1: "It's a test, isn't it?\n\nYes  indeed.", 2: "", 3: None, 4: "é中 " * 900, 5: "one two three " * 700, 6: "It's", 7: "It's", 8: "one<|endoftext|> two", 9: " <|startoftext|>Three <|ENDOFTEXT|>"}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").repartition(3)


def _ids(name, end):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return {key: [*tokenizer.encode(text or "", add_special_tokens=False).ids, end] for key, text in TEXTS.items()}


def test_token_files_hold_every_id(docs, scratch_dir):
    manifest = token_files.write_token_files(docs, tokenizer_file("word_bpe_49k.json"), f"{scratch_dir}/ids", fold=True)
    got, start = {r.doc_id: r for r in token_files.read_documents(manifest).collect()}, 0
    for key, ids in sorted(_ids("word_bpe_49k.json", 2).items()):
        assert (got[key].start, got[key].n_tokens, got[key].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)


def test_blocks_round_trip_with_outliers():
    draw = np.random.default_rng(1)
    ids = np.concatenate([np.full(256, 7), draw.integers(0, 9, 256), draw.integers(0, 2**32, 256), np.where(draw.random(256) < 0.02, 2**31, 5)]).astype(np.uint32)
    data, sizes, *index = token_files.encode_blocks(ids)
    assert (token_files.decode_blocks(np.frombuffer(data, np.uint8), np.cumsum(sizes) - sizes, *index) == ids).all()


def test_packing_places_every_id_once(docs):
    rows = pack_documents(docs, tokenizer_file("byte_bpe_50k.json")).collect()
    for key, ids in _ids("byte_bpe_50k.json", 0).items():
        at = 0
        for r in sorted((r for r in rows if r.doc_id == key), key=lambda r: r.start):
            assert r.start == at and r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4"))
            at += r.length
        assert at == len(ids)
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 1024


def test_shards_are_even_and_keep_copies_together(spark):
    texts = [(i, f"copy {i % 10}" if i < 60 else f"text {i}") for i in range(403)]
    rows = shard_documents(spark.createDataFrame(texts, "doc_id long, text string"), shards=4).collect()
    sizes = Counter(r.shard for r in rows)
    assert sorted(sizes.values()) == [100, 101, 101, 101]
    for shard, size in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))
    assert all(len({r.shard for r in rows if r.doc_id < 60 and r.doc_id % 10 == k}) == 1 for k in range(10))


def test_shards_keep_pairs_whole_beside_a_very_large_group(spark):
    texts = [(i, "large" if i < 4000 else f"pair {i // 2}" if i < 8000 else f"text {i}") for i in range(12000)]
    rows = shard_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in rows) == list(range(12000)) and set(Counter(r.shard for r in rows).values()) == {750}
    shard = {r.doc_id: r.shard for r in rows}
    assert len({shard[i] for i in range(4000)}) == 6
    assert [i for i in range(4000, 8000, 2) if shard[i] != shard[i + 1]] == []


def test_fingerprints_follow_the_text(spark):
    draw = random.Random(2)
    texts = ["".join(draw.choices("abcdefgh ", k=3000)) for _ in range(3)]
    docs = spark.createDataFrame([(1, texts[0]), (2, texts[1]), (3, texts[0]), (4, None), (5, texts[2])], "doc_id long, text string")
    rows = {r.doc_id: r for r in rare_features.compare_with_edits(docs).collect()}
    assert len(rows) == 5 and rows[1].fingerprint == rows[3].fingerprint != rows[2].fingerprint
    assert rows[2].near_edited > 0.5 > 0.2 > rows[2].near_next


def test_quality_on_held_out_labels(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = [r for r in document_quality(spark, sf001).collect() if r.held_out and r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id] for r in rows]) > 0.95


def test_personal_data_rules():
    # Addresses and numbers made up for this test.
    text = "a.b@mail.example.com 10.0.0.256 10.0.0.25, card 4111 1111 1111 1111, 4111111111111112 +1 (499) 555-6503. @x a@b"
    found = [(personal_data.KINDS[kind], text[a:b]) for kind, a, b in personal_data.rule_spans(text)]
    assert found == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (499) 555-6503")]


def test_masking_keeps_other_columns(spark):
    rows = [(1, "write to a@b.example now", "x", 24), (2, None, None, None), (3, "", "y", 0)]
    got = personal_data.without_personal_data(spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long"))
    assert [tuple(r) for r in got.orderBy("doc_id").collect()] == [(1, "write to [EMAIL] now", "x", 20), (2, None, None, None), (3, "", "y", 0)]


def test_masking_leaves_nothing_of_overlapping_spans(spark):
    # Numbers and addresses made up for this test.
    texts = ["call +33.1.42.68.53.00 now", "to 10.0.0.25@mail.example.com or 4111111111111111@mail.example.com."]
    got = personal_data.without_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.text for r in got.orderBy("doc_id").collect()] == ["call [PHONE] now", "to [EMAIL] or [EMAIL]."]


def test_training_draws_whole_stretches_from_the_whole_text(spark, monkeypatch):
    monkeypatch.setattr(personal_data, "fit", lambda regions: regions)
    numbers = [str(i) * 4 for i in range(1, 10)]
    docs = spark.createDataFrame([(1, " and ".join([*numbers, "12 " * 100]))], "doc_id long, text string")
    assert personal_data.train(docs) == numbers
    assert len(personal_data.train(docs, regions=4)) == 4
