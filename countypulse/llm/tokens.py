"""Exact tokenizer ids for whole text columns, with repeated pieces encoded once.

Both the byte-level and the word-level tokenizers split a text at fixed places
before they merge anything, so a text can be cut there and each distinct piece
encoded once per worker. Texts repeat most of their pieces, which makes this
many times faster than encoding every text anew, with the same ids.
"""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pyarrow as pa

from countypulse.llm.arrays import SpanTable, text_slices

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_VISIBLE = np.zeros(256, bool)
_VISIBLE[33:127] = True
_SPACE, _STOP = np.zeros(256, bool), np.zeros(256, bool)
_SPACE[[10, 32]] = True
_STOP[[44, 46]] = True


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of pieces that any pre-tokenizer splitting letters, spaces and signs keeps apart.

    A piece starts at a space or line feed after a visible character, and at a
    comma or full stop after a letter. Of the characters beyond ASCII only the
    Latin-1 letters (lead byte C3) count as known to be visible.
    """
    latin = np.zeros(len(data), bool)
    latin[1:] = data[:-1] == 0xC3
    letter = _LETTER[data] | latin & (data != 0x97) & (data != 0xB7)
    visible = _VISIBLE[data] | latin
    cut = np.zeros(len(data), bool)
    cut[1:] = _SPACE[data[1:]] & visible[:-1] | _STOP[data[1:]] & letter[:-1]
    cut[offsets[offsets < len(data)]] = True
    return np.flatnonzero(cut)


#: Byte-level vocabularies write visible Latin-1 characters as they are and number the other bytes from 256.
_SEEN = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _SEEN)}
_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_PROBES = (" Thst", "the", " a", "ABCdef", " été", "Über", "ß", " ñandú", "don", "re")


def _byte_text(piece: str) -> str:
    return piece.encode().decode("latin-1").translate(_BYTE_CHARS)


def _lower_text(piece: str) -> str:
    return _byte_text(piece.strip(" ").lower())


class TextEncoder:
    """Encodes text columns exactly as the tokenizer does whole texts, control strings included."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.spell = next((f for f in (_byte_text, _lower_text) if all(self._merge(f(w)) == self._whole([w])[0] for w in _PROBES)), None)
        self.table = SpanTable(self._add, self._clear)
        self._clear()

    def _clear(self) -> None:
        self.ids, self.used = np.zeros(1 << 16, np.int32), 0
        self.starts, self.lengths, self.size = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64), 0

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _merge(self, word: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(word)]

    def _add(self, pieces: list[str]) -> None:
        # A plain word is one unit to the tokenizer: where its spelling in the vocabulary
        # is known, the merging step alone gives its ids and splitting it is not needed.
        words = [self.spell is not None and _WORD.fullmatch(p) is not None for p in pieces]
        rest = iter(self._whole([p for p, w in zip(pieces, words, strict=True) if not w]))
        found = [self._merge(self.spell(p)) if w else next(rest) for p, w in zip(pieces, words, strict=True)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter((i for x in found for i in x), np.int32, int(lengths.sum()))
        while self.used + len(ids) > len(self.ids):
            self.ids = np.r_[self.ids, np.zeros_like(self.ids)]
        while self.size + len(found) > len(self.starts):
            self.starts, self.lengths = (np.r_[x, np.zeros_like(x)] for x in (self.starts, self.lengths))
        self.ids[self.used : self.used + len(ids)] = ids
        at = slice(self.size, self.size + len(found))
        self.lengths[at], self.starts[at] = lengths, self.used + np.cumsum(lengths) - lengths
        self.used, self.size = self.used + len(ids), self.size + len(found)

    def encode(self, column: pa.Array, end_id: int):
        """Yield (first row, ids, offsets) per slice; ``end_id`` closes every text."""
        for row, offsets, data in text_slices(column):
            starts = _cuts(data, offsets)
            pieces = self.table.lookup(data, starts, np.r_[starts[1:], len(data)].astype(np.int64))
            lengths = self.lengths[pieces]
            before = np.r_[0, np.cumsum(lengths)]
            bounds = before[np.searchsorted(starts, offsets)]
            plain = self.ids[np.repeat(self.starts[pieces] - before[:-1], lengths) + np.arange(before[-1])]
            ids = np.insert(plain, bounds[1:], end_id)
            yield row, ids, bounds + np.arange(len(bounds))


_encoders: dict[str, TextEncoder] = {}


def text_encoder(definition: str) -> TextEncoder:
    """This worker's encoder for a tokenizer definition, kept between tasks."""
    key = hashlib.md5(definition.encode()).hexdigest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(definition)
    return _encoders[key]


def tokenizer_definition(path: str) -> str:
    """The tokenizer file's text, to be broadcast; its size does not depend on the data."""
    with open(path, encoding="utf-8") as f:
        return f.read()
