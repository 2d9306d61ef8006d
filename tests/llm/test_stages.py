"""The filters of the corpus pipeline on rows without ids, repeated rows and odd texts, all made up for these tests."""

from __future__ import annotations

import random

import pytest

from boxoffice.llm.decontamination import benchmark_leaks, without_leaks
from boxoffice.llm.line_quality import good_documents, score_documents, train
from boxoffice.llm.sharding import settle
from boxoffice.llm.shingle_join import one_of_each_group

SCHEMA = "doc_id long, text string, source string, score string"


@pytest.fixture(scope="module")
def prose():
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(500)]
    return [" ".join(draw.choices(words, k=80)) for _ in range(12)]


def rows_of(frame):
    return sorted((tuple(row) for row in frame.collect()), key=str)


def test_one_of_each_group_stays(spark, prose):
    near = prose[0].rsplit(" ", 1)[0] + " changed"
    rows = [(2, prose[0]), (1, near), (3, prose[1]), (3, prose[1]), (4, prose[2]), (None, prose[2]), (None, prose[3]), (None, prose[3]), (5, ""), (6, None), (7, ""), (None, None), (None, None)]
    docs = spark.createDataFrame([(*row, "s", "x") for row in rows], SCHEMA).repartition(3)
    kept = one_of_each_group(docs)
    assert kept.schema == docs.schema
    found = rows_of(kept.select("doc_id", "text"))
    ids = [row[0] for row in found]
    assert sorted(x for x in ids if x is not None and x != 4) == [1, 3, 5, 6, 7] and ids.count(None) in (3, 4)
    assert sum(row[1] == prose[2] for row in found) == 1 and sum(row[1] == prose[3] for row in found) == 1
    assert one_of_each_group(docs.limit(0)).collect() == []


def test_leaks_go_whatever_the_row(spark, prose):
    benchmark = spark.createDataFrame([(1, prose[0]), (2, None), (3, "")], "item_id long, text string")
    leaked = f"{prose[1]} {prose[0]}"
    rows = [(1, leaked), (None, leaked), (2, prose[1]), (None, prose[2]), (3, None), (4, ""), (1, leaked), (5, "word " * 50_000 + prose[0])]
    docs = spark.createDataFrame([(*row, "s", "x") for row in rows], SCHEMA).repartition(2)
    clean = without_leaks(docs, benchmark)
    assert clean.schema == docs.schema and rows_of(clean) == sorted(((*row, "s", "x") for row in (rows[2], rows[3], rows[4], rows[5])), key=str)
    assert {row.doc_id for row in benchmark_leaks(docs, benchmark).collect()} == {1, 5}
    assert rows_of(without_leaks(docs, benchmark.limit(0))) == rows_of(docs)


def test_quality_filter_follows_the_scores(spark, sf0001):
    docs, labels = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("documents", "labels"))
    scores = {row.doc_id: row.score for row in score_documents(docs, train(docs, labels)).collect()}
    nameless = docs.withColumn("doc_id", docs.doc_id * None)
    kept = good_documents(docs.union(docs), labels)
    assert kept.schema == docs.schema
    good = sorted(key for key, score in scores.items() if score >= 0.3)
    assert sorted(row.doc_id for row in kept.select("doc_id").collect()) == sorted(good * 2) and 0 < len(good) < len(scores)
    assert good_documents(docs.union(nameless), labels).count() == 2 * len(good)


def test_groups_move_towards_their_documents(spark, scratch_dir):
    votes = [(1, 1, 90, [30, 30, 30]), (2, 1, 4, [0, 1, 3]), (3, 1, 4, [0, 4, 0]), (4, 1, 2, [2, 0, 0]), (5, 1, 2, [1, 0, 1])]
    groups = spark.createDataFrame(votes, "link long, size long, n long, votes array<long>")
    placed, cuts = settle(groups, [70, 20, 20], scratch_dir)
    rows = placed.orderBy("link", "first").collect()
    assert [(r.first, r.last, r.settled) for r in rows if r.link == 1] == [(0, 69, 0), (70, 89, rows[1].settled)]
    other = 3 - rows[1].settled
    assert {r.link: r.settled for r in rows if r.link > 1} == dict.fromkeys(range(2, 6), other)
    assert cuts[0] == 60
