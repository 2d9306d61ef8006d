"""Runs of repeated words against plain comparison, on texts made up for these tests."""

from __future__ import annotations

import random
import re

import pytest

from boxoffice.llm.periodic_runs import find_runs, run_digests, runs_in


def plain_runs(words, least=6, times=4):
    """Every run by comparing words one period apart, for each period."""
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop + period - start
            if stop > start and length >= max(least, times * period):
                found.setdefault((start, length), period)
            start = stop + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def periodic_words(draw, letters, size):
    words = [draw.choice(letters) for _ in range(size)]
    if size and draw.random() < 0.6:
        at, period = draw.randrange(size), draw.randint(1, 9)
        words = [words[i] if i < at else words[min(at + (i - at) % period, size - 1)] for i in range(size)]
        words[draw.randrange(size)] = letters[0]
    return words


@pytest.mark.parametrize("least, times", [(6, 4), (2, 2), (9, 3)])
def test_runs_equal_plain_comparison(least, times):
    draw = random.Random(least)
    for _ in range(3000):
        words = periodic_words(draw, "abcd"[: draw.randint(1, 4)], draw.randint(0, 50))
        assert runs_in(words, least, times) == plain_runs(words, least, times), words


def test_long_periodic_texts_take_linear_time():
    assert runs_in(["a", "b", "a"] * 50_000) == [(0, 150_000, 3)]


def test_documents(spark):
    draw = random.Random(1)
    texts = {i: " ".join(periodic_words(draw, ["é", "bb", "c,", "d"], draw.randint(0, 300))) for i in range(60)}
    texts |= {100: None, 101: "", 102: " \n\t ", 103: "x\n" * 9000, 104: texts[3], 105: "a b\x0bc\x0dd e  f", 106: "again " * 6, 107: "again " * 5}
    docs = spark.createDataFrame([(k, v, 1) for k, v in texts.items()] + [(None, "z " * 8, 2), (106, texts[106], 1)], "doc_id long, text string, start int")
    rows = find_runs(docs.repartition(3)).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        words = re.findall("[^\x20\x09-\x0d]+", (texts[row.doc_id] if row.doc_id is not None else "z " * 8) or "")
        runs = plain_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(run) for run in row.runs] == runs
        assert row.text == " ".join(word for i, word in enumerate(words) if i not in gone)


def test_digest_shows_the_run_with_most_periods(spark):
    docs = spark.createDataFrame([(1, "a b " * 4 + "c c c c c c c d d d d d d d"), (2, "nothing here")], "doc_id long, text string")
    first, second = run_digests(docs).orderBy("doc_id").collect()
    assert first[:6] == (1, 3, 8, 7, 1, 7000)
    assert second[:6] == (2, 0, None, None, None, None) and second.runs_sha256 is not None


def test_empty_table(spark):
    assert run_digests(spark.createDataFrame([], "doc_id long, text string")).collect() == []
