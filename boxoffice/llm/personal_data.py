"""Personal data in text: fixed rules, and a semi-Markov conditional random field for what they miss.

The rules find e-mail addresses, IPv4 addresses, card numbers and phone
numbers in their usual forms. The field scores whole candidate spans, by what
they are made of and what stands around them, and picks boundaries and kinds
jointly; spans have at most ``MOST_PIECES`` pieces. It learns from the rules'
findings in a bounded sample, each also rewritten in a form that the rules
miss: addresses with "at" and "dot" spelt out, phone numbers without a plus
sign, card numbers and IP addresses with other separators. Dates, amounts and
numbers that fail a check teach it what to leave alone. What the rules find
always stays.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.llm import symbols

KINDS = ("email", "ip", "card", "phone")
PROPERTIES = 23
MOST_PIECES = 12
SAMPLE_DOCUMENTS = 2000
SAMPLE_REGIONS = 1500
LONGEST_REGION = 200

_LOCAL = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A spelt-out or bracketed sign counts as one piece, and as the sign itself.
_PIECE = re.compile(r" ?[\[({] ?(at|dot|[@.]) ?[\])}] ?| (at|dot) (?=[A-Za-z0-9])|[0-9]+|[A-Za-z]+|.", re.DOTALL | re.IGNORECASE)
_SIGNS = {"at": "@", "dot": "."}
#: Endings of spelt-out addresses: common domains without those that are English words.
_ADDRESS = re.compile(r"[a-z0-9._%+-]+@([a-z0-9-]+\.)+(com|org|net|edu|gov|info|example|test|io|dev|uk|de|fr|es|nl|eu|pl|ch|se|jp|cn|br|ca|au)", re.IGNORECASE)
_GROUPS = re.compile(r"(\+|00)?\(?[0-9]{1,4}\)?([ ./-]{1,2}\(?[0-9]{2,4}\)?){2,5}")
_DATE = re.compile(r"[0-9]{4}([ ./-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([ ./-])[0-9]{1,2}\2[0-9]{4}|[0-9]{4}([ /-][0-9]{4})+")
_AMOUNT = re.compile(r"[0-9]{1,3}([ .,][0-9]{3})+")
_FOURS = re.compile(r"[0-9]{4}([^0-9]{1,3}[0-9]{4}){3}")
_DOTTED = re.compile(r"[0-9]{1,3}(\.[0-9]{1,3}){3}")
_TRIGGER = np.zeros(256, np.int64)
_TRIGGER[[*range(48, 58), 64]] = 1

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _octets(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def rule_spans(text: str) -> list[Span]:
    """What the rules find: kind (its place in ``KINDS``), start and end, by kind and start. Candidates that fail a check are dropped."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        free = at + 1
        if start < at and domain:
            found.append((0, start, domain.end()))
            free = domain.end()
        at = text.find("@", free)
    found += [(1, *m.span()) for m in _IP.finditer(text) if _octets(m[0])]
    found += [(2, *m.span()) for m in _CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


@lru_cache(maxsize=100_000)
def span_features(span: str, before: str, after: str) -> tuple[int, ...]:
    """Which of the ``PROPERTIES`` the whole span has; ``before`` and ``after`` are the characters around it."""
    digits = _digits(span)
    n, letters = len(digits), any(c.isalpha() for c in span)
    holds = (
        True, n < 4, 4 <= n < 8, 8 <= n < 12, 12 <= n < 16, 16 <= n < 20, n >= 20, letters, "@" in span, span[0] == "+",
        span.count(".") == 3 and not letters and _octets_or_none(span), 16 <= n < 20 and luhn(digits),
        before.isalnum() or after.isalnum(), before in ("+", "@", ".", "-") or after == "@", "@" in span and "." in span.partition("@")[2], " " in span,
        8 <= n <= 15 and not _DOTTED.fullmatch(span) and bool(_GROUPS.fullmatch(span)), bool(_DATE.fullmatch(span)), bool(_AMOUNT.fullmatch(span)),
        bool(_ADDRESS.fullmatch(span)), bool(_FOURS.fullmatch(span)) and luhn(digits), bool(_DOTTED.fullmatch(span)), after in tuple("-./") or before in tuple("(/"),
    )
    return tuple(i for i, x in enumerate(holds) if x)


def _octets_or_none(span: str) -> bool:
    return bool(_IP.fullmatch(span)) and _octets(span)


def candidates(text: str) -> tuple[list[int], list[tuple[int, int, tuple[int, ...]]]]:
    """Where the region's pieces begin, and the candidate spans as first piece, piece after the last, and features."""
    found_pieces = list(_PIECE.finditer(text))
    edges = [m.start() for m in found_pieces] + [len(text)]
    signs = [m[1] or m[2] for m in found_pieces]
    pieces = [_SIGNS.get(sign.lower(), sign) if sign else m[0] for m, sign in zip(found_pieces, signs)]
    # What stands beside a span; a spelt-out sign shows that an address goes on.
    before = ["", *(piece[-1] for piece in pieces)]
    after = [*("@" if sign else piece[0] for piece, sign in zip(pieces, signs)), ""]
    found = []
    for i, first in enumerate(pieces):
        if signs[i] or not (first.isalnum() or first in "+("):
            continue
        for j in range(i + 1, min(i + MOST_PIECES, len(pieces)) + 1):
            if signs[j - 1] or not pieces[j - 1].isalnum():
                continue
            span = "".join(pieces[i:j])
            if "@" in span or sum(c.isdigit() for c in span) >= 4 and not any(c.isalpha() for c in span):
                # Only short spans recur often enough to be worth remembering.
                features = span_features if len(span) <= 80 else span_features.__wrapped__
                found.append((i, j, features(span, before[i], after[j])))
    return edges, found


def best_spans(text: str, weights: np.ndarray) -> list[Span]:
    """The jointly most likely spans of a region: a dynamic programme over piece boundaries."""
    edges, found = candidates(text)
    ending: dict[int, list[tuple[int, int, float]]] = {}
    for i, j, features in found:
        scores = weights[:, features].sum(1)
        kind = int(scores.argmax())
        if scores[kind] > 0:
            ending.setdefault(j, []).append((i, kind, float(scores[kind])))
    if not ending:
        return []
    best, step = [0.0] * len(edges), [None] * len(edges)
    for j in range(1, len(edges)):
        best[j] = best[j - 1]
        for i, kind, score in ending.get(j, ()):
            if best[i] + score > best[j]:
                best[j], step[j] = best[i] + score, (i, kind)
    spans, j = [], len(edges) - 1
    while j > 0:
        if step[j]:
            spans.append((step[j][1], edges[step[j][0]], edges[j]))
            j = step[j][0]
        else:
            j -= 1
    return spans


def _rewritten(kind: int, span: str, turn: int) -> tuple[str, str]:
    """The span in a form that the rules miss, and one like it that is no personal data; ``turn`` picks among the forms."""
    digits, year, day = _digits(span), 1950 + turn % 90, 1 + turn % 28
    if kind == 0:
        at, dot = ((" at ", " dot "), (" (at) ", " (dot) "), ("[at]", "[dot]"))[turn % 3]
        name, _, domain = span.partition("@")
        return f"{name}{at}{domain.replace('.', dot)}", f"{name}{at}the dot on"
    if kind == 1:
        return span.replace(".", ("[.]", "(.)")[turn % 2]), f"{span.rpartition('.')[0]}.{300 + turn % 600}"
    if kind == 2:
        mark, wrong = "./_"[turn % 3], digits[:-1] + str((int(digits[-1]) + 1 + turn % 9) % 10)
        return tuple(mark.join(x[i : i + 4] for i in range(0, len(x), 4)) for x in (digits, wrong))
    plain = (f"{year}-{1 + turn % 12:02}-{day:02}", f"{day:02}.{1 + turn % 12:02}.{year}", f"{year}-{year + turn % 9}", f"{day} {digits[-6:-3]} {digits[-3:]}", digits)
    return (span[1:], f"00{span[1:]}", re.sub("[^0-9]+", "/", span[1:]), re.sub("[^0-9]+", ".", span[1:]), re.sub("[^0-9]+", "-", span[1:]))[turn % 5], plain[turn // 5 % 5]


def examples(regions: list[str]) -> Iterator[tuple[str, list[Span]]]:
    """Each region with the rules' findings, and for each finding a rewritten copy beside a harmless one."""
    for turn, text in enumerate(regions):
        found = rule_spans(text)
        yield text, found
        for kind, start, stop in found:
            other, harmless = _rewritten(kind, text[start:stop], turn)
            yield f"{text[:start]}{other}", [(kind, start, start + len(other))]
            yield harmless, []


def fit(regions: list[str], rounds: int = 12, rate: float = 0.5) -> np.ndarray:
    """Weights of the properties for each kind, by gradient steps on the likelihood of the :func:`examples`."""
    weights = np.zeros((len(KINDS), PROPERTIES))
    weights[:, 0] = -2.0
    prepared = []
    for text, spans in examples(regions):
        edges, found = candidates(text)
        place = {edge: i for i, edge in enumerate(edges)}
        truth = {(place.get(a), place.get(b)): kind for kind, a, b in spans}
        if found:
            table = np.zeros((len(found), PROPERTIES))
            for row, (*_, features) in enumerate(found):
                table[row, list(features)] = 1
            prepared.append((len(edges), [(i, j) for i, j, _ in found], table, [truth.get((i, j)) for i, j, _ in found]))
    for _ in range(rounds):
        for size, spans, table, truth in prepared:
            scores = table @ weights.T
            total = np.logaddexp.reduce(scores, 1).tolist()
            ahead, back = [0.0] + [-math.inf] * (size - 1), [-math.inf] * (size - 1) + [0.0]
            by_end, by_start = [[] for _ in range(size)], [[] for _ in range(size)]
            for row, (i, j) in enumerate(spans):
                by_end[j].append((i, total[row]))
                by_start[i].append((j, total[row]))
            for j in range(1, size):
                ahead[j] = _log_sum([ahead[j - 1], *(ahead[i] + s for i, s in by_end[j])])
            for i in range(size - 2, -1, -1):
                back[i] = _log_sum([back[i + 1], *(back[j] + s for j, s in by_start[i])])
            outside = np.array([ahead[i] + back[j] - ahead[-1] for i, j in spans])
            miss = -np.exp(np.minimum(scores + outside[:, None], 0))
            for row, kind in enumerate(truth):
                if kind is not None:
                    miss[row, kind] += 1
            weights += rate * (miss.T @ table) / len(spans)
    return weights


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def _spelt_dots(data: np.ndarray) -> np.ndarray:
    """Where "dot" stands as a word of its own."""
    if len(data) < 3:
        return np.zeros(0, np.int64)
    letters = data & 0xDF
    at = np.flatnonzero((letters[:-2] == ord("D")) & (letters[1:-1] == ord("O")) & (letters[2:] == ord("T")))
    around = np.pad(letters, 1)
    return at[~(((around[at] >= 65) & (around[at] <= 90)) | ((around[at + 4] >= 65) & (around[at + 4] <= 90)))]


def _regions(texts: pa.Array) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Texts that hold a digit, an @ or a spelt-out dot, with the stretches of words around these, one space apart; in characters."""
    data, offsets = symbols.joined(texts)
    starts, ends, first_words = symbols.word_bounds(data, offsets)
    held = np.concatenate([[0], np.cumsum(_TRIGGER[data])])
    words = np.flatnonzero(held[ends] > held[starts]) if len(starts) else starts
    dots = np.searchsorted(starts, _spelt_dots(data), "right") - 1
    if len(dots):
        # An address can begin three words before its dot and end one word after it.
        text_of = np.searchsorted(first_words, dots, "right") - 1
        near = dots[:, None] + np.arange(-3, 2)
        words = np.union1d(words, near[(near >= first_words[text_of][:, None]) & (near < first_words[text_of + 1][:, None])])
    owners = np.searchsorted(first_words, words, "right") - 1
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    begin = (characters[starts[words]] - characters[offsets[owners]]).tolist()
    end = (characters[ends[words]] - characters[offsets[owners]]).tolist()
    row, regions = -1, []
    for owner, low, high in zip(owners.tolist(), begin, end):
        if owner != row:
            if regions:
                yield row, regions
            row, regions = owner, []
        if regions and regions[-1][1] + 1 == low:
            regions[-1] = regions[-1][0], high
        else:
            regions.append((low, high))
    if regions:
        yield row, regions


def all_spans(text: str, regions: list[tuple[int, int]], weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """The rules' spans, and these with what the field adds where no rule applies."""
    base = rule_spans(text)
    taken, passed = [(start, stop) for _, start, stop in united(base)], 0
    added = []
    for low, high in regions:
        for kind, start, stop in reversed(best_spans(text[low:high], weights)):
            while passed < len(taken) and taken[passed][1] <= low + start:
                passed += 1
            if passed == len(taken) or taken[passed][0] >= low + stop:
                added.append((kind, low + start, low + stop))
    return base, sorted(base + added)


def united(spans: list[Span]) -> list[Span]:
    """Overlapping spans as one that covers them all, of the longest one's kind; by start."""
    found: list[tuple[int, int, tuple[int, int]]] = []
    for start, stop, kind in sorted((start, stop, kind) for kind, start, stop in spans):
        size = stop - start, kind
        if found and start < found[-1][1]:
            first, last, longest = found.pop()
            start, stop, size = first, max(last, stop), max(longest, size)
        found.append((start, stop, size))
    return [(kind, start, stop) for start, stop, (_, kind) in found]


def masked_text(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind, overlapping ones as one."""
    parts, after = [], 0
    for kind, start, stop in united(spans):
        parts += [text[after:start], f"[{KINDS[kind].upper()}]"]
        after = stop
    return "".join([*parts, text[after:]])


def train(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS, regions: int = SAMPLE_REGIONS, longest: int = LONGEST_REGION) -> np.ndarray:
    """Fit the field on up to ``regions`` stretches from ``documents`` documents with digits, both drawn by hash.

    Stretches of more than ``longest`` characters are left out.
    """
    with_digits = F.col("text").rlike("[0-9]{4}|@|[0-9][.][0-9]+[.][0-9]")
    texts = docs.select(F.xxhash64("doc_id", "text").alias("draw"), "text")
    # The draws alone decide where the sample ends; its texts stay in their tasks.
    last = texts.where(with_digits).select("draw").orderBy("draw").limit(documents).agg(F.max("draw")).first()[0]
    drawn = texts.where(F.col("draw") <= F.lit(last).cast("long")).where(with_digits)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in symbols.text_slices(batches):
            texts, draws = batch["text"].to_pylist(), batch["draw"].to_pylist()
            rows = [(draws[row], a, texts[row][a:b]) for row, found in _regions(batch["text"]) for a, b in found if b - a <= longest]
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.int64(), pa.string()))], names=["draw", "at", "region"])

    found = drawn.mapInArrow(collect, "draw long, at long, region string").orderBy(F.xxhash64("draw", "at"), "region").limit(regions)
    return fit(sorted(row["region"] for row in found.select("region").collect()))  # bounded by the sample


def find_personal_data(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Per document ``base`` (the rules' spans) and ``spans`` (all), as strings ``kind:start:end`` by kind and start.

    Positions count characters, the end is exclusive. A null text has none. Other columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in symbols.text_slices(batches):
            base, spans = [[] for _ in range(len(batch))], [[] for _ in range(len(batch))]
            for row, regions in _regions(batch["text"]):
                found = all_spans(batch["text"][row].as_py(), regions, weights)
                base[row], spans[row] = ([f"{KINDS[kind]}:{a}:{b}" for kind, a, b in x] for x in found)
            yield pa.record_batch([batch["doc_id"], pa.array(base, pa.list_(pa.string())), pa.array(spans, pa.list_(pa.string()))], names=["doc_id", "base", "spans"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(search, "doc_id long, base array<string>, spans array<string>")


def without_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with each span replaced by its kind, such as ``[EMAIL]``, overlapping ones as one; ``n_chars`` follows if there is one. Other columns stay."""
    weights = train(docs)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, kind_of_text, read = batch.schema.get_field_index("text"), batch["text"].type, 0
            for part in symbols.text_slices(iter([batch])):
                texts = batch["text"].slice(read, len(part)).to_pylist()
                read += len(part)
                for row, regions in _regions(part["text"]):
                    texts[row] = masked_text(texts[row], all_spans(texts[row], regions, weights)[1])
                yield part.set_column(at, "text", pa.array(texts, kind_of_text))

    masked = docs.mapInArrow(mask, docs.schema)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Per document the number of spans that the rules find of each kind, their digest, and all spans."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    found = find_personal_data(docs, train(docs))
    counts = [F.expr(f"cast(size(filter(base, span -> startswith(span, '{kind}:'))) as long)").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(F.array_join("base", ","), 256).alias("base_sha256"), F.array_join("spans", ",").alias("spans"))
