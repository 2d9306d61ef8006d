"""Tokenising whole columns of text while encoding each distinct piece only once.

Both kinds of byte-pair tokenizer used here split text into pieces before they
merge, and never across the places cut at below. A corpus repeats its pieces
far more often than it invents them, so a batch is cut by numpy, its distinct
pieces are looked up in a table that the worker process keeps, and only new
ones go through the tokenizer.

Texts that hold a token which the tokenizer keeps whole, such as
``<|endoftext|>``, could be cut inside it, so they go through the tokenizer as
they are.
"""

from __future__ import annotations

import os
import re
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from boxoffice.llm import symbols

#: How many distinct pieces a worker keeps; beyond that it starts a new table.
PIECES_KEPT = 1_000_000

_LETTER, _SOLID = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_SOLID[33:127] = True
_MARK = _SOLID & ~_LETTER
_MARK[48:58] = False

_encoders: dict[tuple[str, bool], PieceEncoder] = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where text may be cut without changing its tokens, with the end as the last.

    Cuts come before white space that follows a certain non-space, and before
    an ASCII mark that follows a certain letter. Certain are ASCII characters
    and the accented Latin letters whose first UTF-8 byte is C3.
    """
    if not len(data):
        return np.zeros(1, np.int64)
    latin = np.zeros(len(data), bool)
    latin[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    letter = _LETTER[data] | latin
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = symbols.IS_SPACE[data[1:]] & (_SOLID[data[:-1]] | latin[:-1]) | _MARK[data[1:]] & letter[:-1]
    cut[offsets] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """A tokenizer with a table of the pieces it has met."""

    def __init__(self, path: str, fold: bool):
        """``fold``: the tokenizer ignores ASCII case and the kind of white space, so they can be evened out first."""
        self.tokenizer = Tokenizer.from_file(path)
        self.whole_tokens = "|".join(re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values())
        self.fold = None
        if fold:
            self.fold = symbols.LOWER.copy()
            self.fold[9:14] = 32
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends, self.used = np.zeros(1 << 16, np.int32), np.zeros(1 << 12, np.int64), 0

    def _learn(self, pieces: list[str]) -> None:
        encoded = [x.ids for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        flat = np.fromiter((i for ids in encoded for i in ids), np.int32)
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while len(self.known) + len(pieces) + 1 > len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.ids[self.used : self.used + len(flat)] = flat
        at = len(self.known)
        self.ends[at + 1 : at + 1 + len(pieces)] = self.used + np.cumsum([len(ids) for ids in encoded])
        self.known.update(zip(pieces, range(at, at + len(pieces))))
        self.used += len(flat)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's ids start, with the total as the last."""
        # The tokenizer may even out case before it looks for these tokens.
        holds = pc.match_substring_regex(texts, self.whole_tokens, ignore_case=True) if self.whole_tokens else None
        if holds is None or not pc.any(holds).as_py():
            return self._encode_pieces(texts)
        ids, offsets = self._encode_pieces(pc.if_else(holds, pa.scalar("", texts.type), texts))
        encoded = [x.ids for x in self.tokenizer.encode_batch_fast(texts.filter(holds).to_pylist(), add_special_tokens=False)]
        rows, counts = np.flatnonzero(holds.to_numpy(zero_copy_only=False)), [len(x) for x in encoded]
        ids = np.insert(ids, np.repeat(offsets[rows], counts), np.concatenate(encoded))
        added = np.zeros(len(offsets), np.int64)
        added[rows + 1] = counts
        return ids, offsets + np.cumsum(added)

    def _encode_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = symbols.joined(texts)
        starts = piece_starts(data, offsets)
        if self.fold is not None:
            data = self.fold[data]
        pieces = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if len(self.known) + len(distinct) > PIECES_KEPT:
            self._forget()
        places = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        fresh = np.flatnonzero(places < 0)
        if len(fresh):
            places[fresh] = len(self.known) + np.arange(len(fresh))
            self._learn([distinct[i] for i in fresh.tolist()])
        place = places[pieces.indices.to_numpy()]
        begins = self.ends[place]
        counts = self.ends[place + 1] - begins
        before = np.concatenate([[0], np.cumsum(counts)])
        return self.ids[symbols.ragged(begins, counts)], before[np.searchsorted(starts, offsets)]


def encoder(path: str, fold: bool = False) -> PieceEncoder:
    """This worker process's encoder for a tokenizer file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if (path, fold) not in _encoders:
        _encoders[path, fold] = PieceEncoder(path, fold)
    return _encoders[path, fold]
