"""Masking of personal data. All names, numbers and addresses are made up for these tests."""

from __future__ import annotations

import time

import pytest

from boxoffice.llm import symbols
from boxoffice.llm.personal_data import all_spans, masked_text, train, without_personal_data

SCHEMA = "doc_id long, text string, n_chars int, draw string"
TEXTS = {
    1: "Write to ana.b@example.org or call +44 (0)20 7946 0958.",
    2: "Server 10.0.0.7 is down; card 4111 1111 1111 1111.",
    3: "Nothing private here, only 12 chairs and 1999.",
    4: None,
    5: "",
    6: "é +33.1.42.68.53.00 é",
}
MASKED = {1: "Write to [EMAIL] or call [PHONE].", 2: "Server [IP] is down; card [CARD].", 3: TEXTS[3], 4: None, 5: "", 6: "é [PHONE] é"}


def size(text):
    return None if text is None else len(text)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, v, size(v), "other") for k, v in TEXTS.items()]
    rows += [(k + 100 * i, v, size(v), "other") for i in range(1, 40) for k, v in TEXTS.items()]
    return spark.createDataFrame([*rows, (None, TEXTS[1], 0, None), rows[0]], SCHEMA).repartition(3)


def test_each_kind_is_masked_and_other_columns_stay(docs):
    masked = without_personal_data(docs)
    assert masked.schema == docs.schema
    rows = masked.collect()
    assert len(rows) == docs.count()
    for row in rows:
        text = MASKED[1 if row.doc_id is None else row.doc_id % 100]
        assert (row.text, row.n_chars) == (text, size(text))


def test_small_slices_mask_alike(docs, monkeypatch):
    whole = sorted(map(str, without_personal_data(docs).collect()))
    monkeypatch.setattr(symbols.text_slices, "__defaults__", ("text", 50))
    assert sorted(map(str, without_personal_data(docs).collect())) == whole


def test_time_grows_with_the_number_of_spans(docs):
    weights = train(docs)
    text = " ".join(f"+44 20 7946 {i:05}, next" for i in range(20_000))
    regions = [(at, at + 18) for at in range(0, len(text), 25)]
    started = time.process_time()
    base, spans = all_spans(text, regions, weights)
    assert len(base) == 20_000 and masked_text(text, spans).count("[PHONE]") == 20_000
    assert time.process_time() - started < 10


def test_empty_table(docs):
    assert without_personal_data(docs.limit(0)).collect() == []
