"""Personal data in forms that the rules miss. All names, numbers and addresses are made up for these tests."""

from __future__ import annotations

import random

import pytest

from boxoffice.llm.personal_data import KINDS, find_personal_data, rule_spans, train

HIDDEN = [
    ("email", "write to ana.berg at mail dot example dot com today", "ana.berg at mail dot example dot com"),
    ("email", "é: tom (at) harbour (dot) org", "tom (at) harbour (dot) org"),
    ("email", "lee[at]school[dot]edu, please", "lee[at]school[dot]edu"),
    ("ip", "host 10[.]20[.]30[.]40 answers", "10[.]20[.]30[.]40"),
    ("card", "paid by 4111.1111.1111.1111 in May", "4111.1111.1111.1111"),
    ("card", "paid by 5500/0000/0000/0004 in May", "5500/0000/0000/0004"),
    ("phone", "call 1 (843) 555-7672 now", "1 (843) 555-7672"),
    ("phone", "call 0044 20 7946 0958 now", "0044 20 7946 0958"),
    ("phone", "call 1-499-555-6503 now", "1-499-555-6503"),
]
CLEAN = [
    "Look at the dot on the map, dot by dot.", "We met at noon. Dot was late.", "On 2024-01-15 and 15.01.2024 it rained.", "The years 1999-2004 and 1914 1918.",
    "It cost 12 500 000 or 1,250,000 in all.", "Number 6914592418178720 is no card.", "Not 4111.1111.1111.1112 either.", "Version 10.20.30.400 came out.",
    "token f95017526fc608ad71587f8ea5418b66ff2e6", "Order 12345678 holds 12 chairs.", "",
]


@pytest.fixture(scope="module")
def found(spark):
    draw = random.Random(3)
    known = []
    for i in range(400):
        digits = "".join(draw.choices("0123456789", k=15))
        card = next(f"{digits}{last}" for last in range(10) if any(kind == 2 for kind, *_ in rule_spans(f"{digits}{last}")))
        known += [f"so kim.{i}@mail{i % 7}.example.com wrote", f"from {'.'.join(str(draw.randint(1, 255)) for _ in range(4))} again", f"with {card} then"]
        known += [f"or +1 ({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)} if", f"but {digits}{i % 10} and {digits[:7]} stay"]
    weights = train(spark.createDataFrame(list(enumerate(known)), "doc_id long, text string"))
    texts = [text for _, text, _ in HIDDEN] + CLEAN
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {texts[row.doc_id]: row for row in find_personal_data(docs, weights).collect()}


@pytest.mark.parametrize(("kind", "text", "span"), HIDDEN)
def test_altered_forms_are_found(found, kind, text, span):
    assert span not in [text[a:b] for _, a, b in rule_spans(text)]
    assert found[text].spans == [f"{kind}:{text.index(span)}:{text.index(span) + len(span)}"]


@pytest.mark.parametrize("text", CLEAN)
def test_clean_texts_stay_clean(found, text):
    assert (found[text].base, found[text].spans) == ([], [])


def test_base_spans_follow_the_rules(found):
    assert all(row.base == [f"{KINDS[kind]}:{a}:{b}" for kind, a, b in rule_spans(text)] for text, row in found.items())
