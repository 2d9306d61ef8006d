"""Conversations as training text: marked turns, escaped control strings and a loss mask.

The grammar of a formatted conversation is ``<|im_start|>role`` and a line
break, the text, ``<|im_end|>`` and a line break, for each turn. A turn is
written as it is and parsed again; if the parser does not return the same
role and text, what stands in the way is escaped and the turn parsed once
more. So a text can neither end its turn nor begin another one, and parsing
returns every conversation exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.workspace import new_folder

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"

#: A conversation of more turns than this, by turn number, takes several rows.
TURNS_IN_ROW = 1024
#: A row ends with the turn that brings it to this many characters.
CHARACTERS_IN_ROW = 4_000_000

_CONTROL = re.compile(r"<(\\*)\|(im_start|im_end|line)\|>")

FORMATTED = "conv_id long, block long, piece int, text string, loss array<struct<start: int, stop: int>>"
_FORMATTED = pa.schema(
    [("conv_id", pa.int64()), ("block", pa.int64()), ("piece", pa.int32()), ("text", pa.string()), ("loss", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))]
)
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


class Turn(NamedTuple):
    """A parsed turn, and where its text stands in the formatted conversation."""

    role: str
    text: str
    start: int
    stop: int


def escaped(content: str) -> str:
    """Each control string with one more backslash after its ``<``."""
    return _CONTROL.sub(r"<\1\\|\2|>", content)


def unescaped(content: str) -> str:
    """The content before :func:`escaped`; ``<|line|>`` stands for a line break in a role."""
    return _CONTROL.sub(lambda m: f"<{m[1][1:]}|{m[2]}|>" if m[1] else "\n", content) if "|>" in content else content


def parsed(formatted: str) -> Iterator[Turn]:
    """The turns of a formatted conversation; a text outside the grammar raises ``ValueError``."""
    at = 0
    while at < len(formatted):
        line, stop = formatted.find("\n", at), formatted.find(END, at)
        if not formatted.startswith(START, at) or not 0 <= line < stop or formatted.find(START, at + 1, stop) >= 0 or not formatted.startswith("\n", stop + len(END)):
            raise ValueError(f"no turn at character {at}")
        yield Turn(unescaped(formatted[at + len(START) : line]), unescaped(formatted[line + 1 : stop]), line + 1, stop)
        at = stop + len(END) + 1


def formatted_turn(role: str, text: str) -> tuple[str, Turn]:
    """A turn in the grammar, with as little escaped as lets the parser return it, and the turn as parsed."""
    for shown_role, shown_text in ((role, text), (role, escaped(text)), (escaped(role).replace("\n", "<|line|>"), escaped(text))):
        written = f"{START}{shown_role}\n{shown_text}{END}\n"
        try:
            turns = list(parsed(written))
        except ValueError:
            continue
        if [turn[:2] for turn in turns] == [(role, text)]:
            return written, turns[0]
    raise ValueError("the turn cannot be written")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Conversations as text, with the assistant's texts under the loss mask.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns are ordered by ``turn``, null first, then role and
    text, so ties and repeated rows have a fixed order and all stay. A null
    role or text is empty, and rows without ``conv_id`` form one conversation.

    A conversation is one row, unless it passes ``TURNS_IN_ROW`` or
    ``CHARACTERS_IN_ROW``; its rows follow each other by ``block`` and
    ``piece``. ``loss`` holds character ranges of ``text``.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, piece, size, texts, loss = None, 0, 0, [], []
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for conv_id, block, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if texts and ((conv_id, block) != key or size >= CHARACTERS_IN_ROW):
                    rows.append((*key, piece, "".join(texts), loss))
                    held += size
                    piece, size, texts, loss = piece + 1 if (conv_id, block) == key else 0, 0, [], []
                    if held >= CHARACTERS_IN_ROW:
                        yield _table(rows)
                        rows, held = [], 0
                key = conv_id, block
                written, turn = formatted_turn(role, text)
                if role == LEARNED_ROLE:
                    loss.append({"start": size + turn.start, "stop": size + turn.stop})
                texts.append(written)
                size += len(written)
        if texts:
            rows.append((*key, piece, "".join(texts), loss))
        yield _table(rows)

    block = F.floor(F.col("turn") / TURNS_IN_ROW).cast("long")
    content = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")]
    numbered = turns.select(F.col("conv_id").cast("long").alias("conv_id"), block.alias("block"), F.col("turn"), *content)
    ordered = numbered.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "turn", "role", "text")
    return ordered.select("conv_id", "block", "role", "text").mapInArrow(write, FORMATTED)


def _table(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in _FORMATTED]
    return pa.record_batch([pa.array(column, field.type) for column, field in zip(columns, _FORMATTED)], schema=_FORMATTED)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the parser reads in formatted conversations: the number of turns, and digests of all turns and of the text to learn.

    A digest goes over the turns in order, so a conversation is read by one
    task; it passes through in batches and is never held whole.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, digests = None, []
        for batch in batches:
            for conv_id, text, loss in zip(*(column.to_pylist() for column in batch.columns)):
                if conversation is None or conversation.conv_id != conv_id:
                    digests += [conversation.row()] if conversation else []
                    conversation = _Digest(conv_id)
                conversation.add(text, loss)
            yield _digests(digests)
            digests = []
        yield _digests([conversation.row()] if conversation else [])

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "block", "piece")
    return ordered.select("conv_id", "text", "loss").mapInArrow(read, DIGESTS)


class _Digest:
    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.learned, self.formatted = conv_id, 0, 0, 0
        self.all_text, self.loss_text = hashlib.sha256(), hashlib.sha256()

    def add(self, text: str, loss: list[dict]) -> None:
        self.formatted += len(text)
        for turn in parsed(text):
            self.turns += 1
            self.all_text.update(f"{turn.role}\n{turn.text}\n".encode())
        for span in loss:
            learned = unescaped(text[span["start"] : span["stop"]])
            self.learned += len(learned)
            self.loss_text.update(learned.encode())

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all_text.hexdigest(), self.learned, self.loss_text.hexdigest(), self.formatted


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
    columns = zip(*rows) if rows else [[] for _ in kinds]
    return pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, kinds)], names=[part.split()[0] for part in DIGESTS.split(", ")])


def written_conversations(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Format conversations, write them as Parquet and return the digests of what the files hold."""
    folder = new_folder(spark, "conversations")
    format_conversations(turns).write.parquet(folder)
    return conversation_digests(spark.read.parquet(folder))
