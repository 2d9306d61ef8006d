"""Benchmark search against a tiling that compares every pair word by word, on texts made up for these tests."""

from __future__ import annotations

import random

import pytest

from boxoffice.llm import decontamination
from boxoffice.llm.decontamination import benchmark_leaks, without_leaks


def tiled_words(item, text, least):
    """How many of the item's words the tiles cover, and the number of tiles."""
    free_item, free_text, sizes = [True] * len(item), [True] * len(text), []
    while True:
        best = (0, 0, 0)
        for a in range(len(item)):
            for b in range(len(text)):
                n = 0
                while a + n < len(item) and b + n < len(text) and item[a + n] == text[b + n] and free_item[a + n] and free_text[b + n]:
                    n += 1
                if n > best[0]:
                    best = n, a, b
        n, a, b = best
        if n < least:
            return sum(sizes), len(sizes)
        free_item[a : a + n] = free_text[b : b + n] = [False] * n
        sizes.append(n)


@pytest.fixture(scope="module")
def tables():
    draw = random.Random(4)
    words = [f"word{i}" for i in range(40)]
    items = {i: draw.choices(words, k=draw.choice([1, 2, 3, 5, 12, 30])) for i in range(25)}
    texts = {}
    for i in range(50):
        parts = [draw.choices(words, k=draw.randint(0, 9)) for _ in range(4)]
        for item in draw.sample(sorted(items), 2):
            cut = draw.randint(0, len(items[item]))
            parts += [items[item][cut:], items[item][: cut - draw.randint(0, 2)]]
        draw.shuffle(parts)
        texts[i] = [word for part in parts for word in part]
    return items, texts


@pytest.mark.parametrize("most_bits", [decontamination.MOST_BITS, 1 << 15])
def test_same_pairs_as_word_by_word(spark, tables, monkeypatch, most_bits):
    monkeypatch.setattr(decontamination, "MOST_BITS", most_bits)
    items, texts = tables
    expected = {}
    for doc, text in texts.items():
        for item, words in items.items():
            matched, tiles = tiled_words(words, text, min(4, len(words)))
            if matched >= 0.6 * len(words):
                expected[doc, item] = matched, tiles
    docs = spark.createDataFrame([(k, " ".join(v).upper(), "x") for k, v in texts.items()], "doc_id long, text string, digest string").repartition(3)
    benchmark = spark.createDataFrame([(k, ", ".join(v)) for k, v in items.items()], "item_id int, text string")
    found = {(row.doc_id, row.item_id): (row.matched_words, row.tiles) for row in benchmark_leaks(docs, benchmark).collect()}
    assert found == expected and len({item for _, item in expected}) > 15
    clean = without_leaks(docs, benchmark)
    assert clean.schema == docs.schema and {row.doc_id for row in clean.collect()} == set(texts) - {doc for doc, _ in expected}


def test_repeated_rows_and_items_are_each_reported(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text), (3, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, text), (8, text), (None, text), (9, "")], "item_id long, text string")
    found = sorted(((row.doc_id, row.item_id) for row in benchmark_leaks(docs, benchmark).collect()), key=str)
    assert found == sorted([(doc, item) for doc in (1, 1, 2) for item in (7, 8, None)], key=str)
    assert benchmark_leaks(docs.limit(0), benchmark).collect() == [] == benchmark_leaks(docs, benchmark.limit(0)).collect()
