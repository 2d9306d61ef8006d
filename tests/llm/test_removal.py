"""Passage removal, similarity groups and benchmark search against brute force, on texts made up for these tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from boxoffice.llm import crowds, repeated_phrases, suffix_dedup
from boxoffice.llm.decontamination import benchmark_leaks
from boxoffice.llm.exchange import unpacked
from boxoffice.llm.repeated_phrases import remove_recurring_phrases
from boxoffice.llm.shingle_join import similar_sets
from boxoffice.llm.suffix_dedup import remove_repeated_bytes

SCHEMA = "doc_id long, text string, start long, bucket string"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(300)]
    passage = " ".join(draw.choices(words, k=60))
    found = {i: " ".join(draw.choices(words, k=draw.randint(1, 200))) for i in range(40)}
    for i in range(0, 40, 5):
        found[i] = f"{found[i]} {passage}\n{found[i][:90]}"
    found |= {40: found[3], 41: found[5] + " more", 42: "", 43: None, 44: "x " * 90, 45: "x", 46: found[7].upper(), 47: "a" * 300}
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, v, 1, "other") for k, v in texts.items()] + [(None, texts[0], 2, None)], SCHEMA).repartition(5)


@pytest.fixture(params=[crowds.MOST_PLACES, 3, 0])
def most_places(request, monkeypatch):
    """No anchor is crowded, some are, or all."""
    monkeypatch.setattr(crowds, "MOST_PLACES", request.param)
    monkeypatch.setattr(crowds, "SAMPLE_SHARE", 1.0)


def test_recurring_phrases(docs, texts, most_places):
    words = {k: (v or "").split() for k, v in texts.items()}
    windows = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    got = {r.doc_id: r for r in remove_recurring_phrases(docs).collect()}
    assert got[None].n_removed == 0
    for key, own in words.items():
        gone = {j for i in range(len(own) - 34) if windows[tuple(own[i : i + 35])] > 1 for j in range(i, i + 35)}
        assert got[key].kept_text == " ".join(w for i, w in enumerate(own) if i not in gone)
        assert (got[key].n_words, got[key].n_removed) == (len(own), len(gone))


def test_only_the_automaton_locates_phrases(docs, monkeypatch):
    compiled = repeated_phrases.compiled
    monkeypatch.setattr(repeated_phrases, "compiled", lambda codes, starts, stops: compiled(codes.max() + np.ones(1, int), np.zeros(1, int), np.ones(1, int)))
    assert {r.n_removed for r in remove_recurring_phrases(docs).collect()} == {0}


@pytest.mark.parametrize("width", [1, 2, 4])
def test_one_copy_of_each_passage_finds_all_windows(width):
    draw = random.Random(width)
    for _ in range(300):
        texts = [[draw.randrange(4) for _ in range(draw.randrange(12))] for _ in range(draw.randrange(1, 5))]
        copies = [draw.choice([1, 1, 1, 2]) for _ in texts]
        windows = Counter()
        for text, times in zip(texts, copies):
            for i in range(len(text) - width + 1):
                windows[tuple(text[i : i + width])] += times
        codes = np.array([x for text in texts for x in text], np.int64)
        starts, stops = repeated_phrases.recurring_passages(codes.astype(np.uint64), np.cumsum([0, *map(len, texts)]), np.array(copies), width)
        passages = [tuple(codes[a:b].tolist()) for a, b in zip(starts, stops)]
        held = [passage[i : i + width] for passage in passages for i in range(len(passage) - width + 1)]
        assert sorted(held) == sorted(window for window, times in windows.items() if times > 1)
        for text in texts:
            gone = {j for i in range(len(text) - width + 1) if windows[tuple(text[i : i + width])] > 1 for j in range(i, i + width)}
            found = {j for p in passages for i in range(len(text) - len(p) + 1) if tuple(text[i : i + len(p)]) == p for j in range(i, i + len(p))}
            assert found == gone


def test_repeated_bytes(docs, texts, most_places):
    seen, got = set(), {r.doc_id: r for r in remove_repeated_bytes(docs).collect()}
    for key in sorted(texts):
        data = (texts[key] or "").encode()
        windows = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = {j for i, window in enumerate(windows) if window in seen for j in range(i, i + 50)}
        seen.update(windows)
        assert bytes(got[key].kept) == bytes(b for i, b in enumerate(data) if i not in gone)
        assert got[key].n_spans == sum(i - 1 not in gone for i in gone)


@pytest.mark.parametrize(("module", "search", "remove", "n_whole"), [(repeated_phrases, "_located", remove_recurring_phrases, 0), (suffix_dedup, "_repeats", remove_repeated_bytes, 1)])
def test_many_copies_do_not_meet_in_one_task(spark, texts, monkeypatch, module, search, remove, n_whole):
    whole = getattr(module, search)

    def bounded(width, buckets):
        inner = whole(width, buckets)

        def run(group):
            assert unpacked(group).num_rows < 400
            return inner(group)

        return run

    monkeypatch.setattr(module, search, bounded)
    monkeypatch.setattr(crowds, "MOST_PLACES", 100)
    monkeypatch.setattr(crowds, "SAMPLE_SHARE", 1.0)
    rows = remove(spark.createDataFrame([(i, texts[5]) for i in range(400)], "doc_id long, text string")).collect()
    assert len(rows) == 400 and sum(r.n_removed == 0 for r in rows) == n_whole


def test_similar_sets(docs, texts):
    sets = {}
    for key, text in texts.items():
        own = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[key] = {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    root = {key: key for key in sets}
    for _ in range(len(sets)):
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                    root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets(docs).collect() if r.doc_id is not None}
    assert got == {key: (len(sets[key]), root[key]) for key in sets}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for job in (remove_recurring_phrases, remove_repeated_bytes, similar_sets):
        assert job(none).count() == 0


def test_reordered_benchmark_item_is_found(spark):
    item = [f"word{i}" for i in range(30)]
    moved = " ".join(["before", *item[15:], "between", *item[:15], "after"])
    docs = spark.createDataFrame([(1, moved), (2, "word1 word7 word3 nothing"), (3, None), (4, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, " ".join(item)), (8, None), (7, "")], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.coverage, r.tiles) for r in benchmark_leaks(docs, benchmark).collect()] == [(1, 9, 1.0, 2)]
