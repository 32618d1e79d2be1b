"""A linear-chain conditional random field that labels every word with a language.

A word's evidence is the sum of the weights of its prefixes, suffixes, letter
n-grams and of the lexicons that list it. Learned transitions say how readily a
text switches language. Forward-backward gives each word's probabilities given
the whole text. Texts are cut into chains, which are computed side by side; what
comes before and after a chain reaches it as its first and last message.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np

from countypulse.llm.arrays import SpanTable, text_slices, word_spans

CHAIN = 64
#: Longer runs of letters, as in scripts without spaces, are several words of at most so many bytes.
WORD_SIZE = 48
FEATURES = 1 << 15
#: Letters and all non-ASCII characters belong to words; digits do not.
LETTER_BYTES = np.zeros(256, bool)
LETTER_BYTES[65:91] = LETTER_BYTES[97:123] = LETTER_BYTES[128:] = True


def letter_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first word of each text and the total) of runs of letters, long ones cut between characters."""
    starts, ends, _ = word_spans(data, offsets, LETTER_BYTES)
    parts = -(-(ends - starts) // WORD_SIZE)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    cuts = np.repeat(starts, parts) + nth * WORD_SIZE
    for _ in range(3):  # a character has at most three more bytes
        cuts -= (nth > 0) & (data[cuts] & 0xC0 == 0x80)
    last = np.r_[nth[1:] == 0, np.ones(min(len(nth), 1), bool)]
    stops = np.r_[cuts[1:], cuts[:0] if not len(cuts) else [0]]
    stops[last] = ends
    return cuts, stops, np.searchsorted(cuts, offsets)


def word_features(word: str, lexicon: dict[str, tuple[int, ...]]) -> list[int]:
    """Hashed affixes and n-grams of a word, and one feature per lexicon with it."""
    word = word.lower()
    known = lexicon.get(word, ())
    framed = f"<{word}>"
    names = {f"p{word[:n]}" for n in (1, 2, 3)} | {f"s{word[-n:]}" for n in (1, 2, 3)}
    names |= {framed[i : i + n] for n in (2, 3) for i in range(len(framed) - n + 1)} | {f"={k}" for k in known}
    return [zlib.crc32(n.encode("utf-8", "replace")) % FEATURES for n in names]


def _forward_backward(evidence: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word probabilities (chains x places x labels) and the expected number of each transition."""
    n, places, labels = evidence.shape
    local = np.exp(evidence - evidence.max(axis=2, keepdims=True))
    step = np.exp(moves - moves.max())
    ahead, behind = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, places):
        now = (ahead[:, t - 1] @ step) * local[:, t]
        ahead[:, t] = now / now.sum(axis=1, keepdims=True)
    for t in range(places - 2, -1, -1):
        now = (local[:, t + 1] * behind[:, t + 1]) @ step.T
        now /= now.sum(axis=1, keepdims=True)
        behind[:, t] = np.where((t < lengths - 1)[:, None], now, 1.0)
    both = ahead * behind
    both /= both.sum(axis=2, keepdims=True)
    expected = np.zeros((labels, labels))
    for t in range(1, places):
        pair = ahead[:, t - 1, :, None] * step * (local[:, t] * behind[:, t])[:, None, :]
        expected += (pair / pair.sum(axis=(1, 2), keepdims=True))[t < lengths].sum(axis=0)
    return both, expected


def _chains(values: np.ndarray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lay words out in chains within texts: (padded values, lengths, chain and place of each word)."""
    place = np.arange(len(values)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    counts = -(-per_text // CHAIN)
    chain = np.repeat(np.cumsum(counts) - counts, per_text) + place // CHAIN
    lengths = np.bincount(chain, minlength=int(counts.sum()))
    padded = np.zeros((len(lengths), int(lengths.max(initial=1)), *values.shape[1:]), values.dtype)
    padded[chain, place % CHAIN] = values
    return padded, lengths, chain, place % CHAIN


@dataclass
class LanguageModel:
    """Learned weights; ``languages`` names the labels."""

    languages: list[str]
    lexicon: dict[str, tuple[int, ...]]
    weights: np.ndarray
    moves: np.ndarray

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("table", "evidence", "size")}

    def _clear(self) -> None:
        self.evidence, self.size = np.zeros((1 << 16, len(self.languages)), np.float32), 0

    def _add(self, words: list[str]) -> None:
        while self.size + len(words) > len(self.evidence):
            self.evidence = np.concatenate([self.evidence, np.zeros_like(self.evidence)])
        for k, word in enumerate(words, self.size):
            self.evidence[k] = self.weights[word_features(word, self.lexicon)].sum(axis=0)
        self.size += len(words)

    def label_words(self, column):
        """Yield (first row, word starts, ends, first word of each text, word probabilities) per slice."""
        if not hasattr(self, "table"):
            self.table = SpanTable(self._add, self._clear)
            self._clear()
        for row, offsets, data in text_slices(column):
            starts, ends, bounds = letter_spans(data, offsets)
            numbers = self.table.lookup(data, starts, ends)
            padded, lengths, chain, place = _chains(self.evidence[numbers], np.diff(bounds))
            before, after = _messages(padded, lengths, self.moves, -(-np.diff(bounds) // CHAIN))
            both = np.empty_like(padded)
            for i in range(0, len(lengths), 4096):
                at = slice(i, i + 4096)
                both[at] = _label(padded[at], lengths[at], self.moves, before[at], after[at])
            yield row, starts, ends, bounds, both[chain, place]


def _messages(evidence: np.ndarray, lengths: np.ndarray, moves: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each chain's first and last word learn from the rest of the text; ``counts`` says how many chains a text has."""
    n, places, labels = evidence.shape
    before, after = np.ones((n, labels), np.float32), np.ones((n, labels), np.float32)
    nth = np.arange(n) - np.repeat(np.cumsum(counts) - counts, counts)
    linked = np.flatnonzero(np.repeat(counts, counts) > 1)
    if not len(linked):
        return before, after
    # How a chain turns any message at one end into one at the other.
    step = np.exp(moves - moves.max()).astype(np.float32)
    local = np.exp(evidence[linked] - evidence[linked].max(axis=2, keepdims=True))
    through = np.eye(labels, dtype=np.float32) * local[:, :1]
    for t in range(1, places):
        now = (through @ step) * local[:, t, None]
        now /= now.sum(axis=(1, 2), keepdims=True)
        through = np.where((t < lengths[linked])[:, None, None], now, through)
    turns = np.argsort(nth[linked], kind="stable")
    groups = np.split(turns, np.flatnonzero(np.diff(nth[linked][turns])) + 1)
    for own in groups[1:]:
        now = np.einsum("nk,nkj->nj", before[linked[own] - 1], through[own - 1]) @ step
        before[linked[own]] = now / now.sum(axis=1, keepdims=True)
    for own in groups[:0:-1]:
        now = np.einsum("nkj,nj->nk", through[own], after[linked[own]]) @ step.T
        after[linked[own] - 1] = now / now.sum(axis=1, keepdims=True)
    return before, after


def _label(evidence: np.ndarray, lengths: np.ndarray, moves: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Word probabilities alone."""
    local = np.exp(evidence - evidence.max(axis=2, keepdims=True))
    step = np.exp(moves - moves.max()).astype(np.float32)
    ahead = np.empty_like(local)
    ahead[:, 0] = local[:, 0] * before
    for t in range(1, local.shape[1]):
        now = (ahead[:, t - 1] @ step) * local[:, t]
        ahead[:, t] = now / now.sum(axis=1, keepdims=True)
    behind = after
    ahead[:, -1] *= behind
    for t in range(local.shape[1] - 2, -1, -1):
        now = (local[:, t + 1] * behind) @ step.T
        behind = np.where((t < lengths - 1)[:, None], now / now.sum(axis=1, keepdims=True), after)
        ahead[:, t] *= behind
    return ahead / ahead.sum(axis=2, keepdims=True)


def train(texts: list[tuple[str, str]], rounds: int = 40, run: int = 15, seed: int = 11) -> LanguageModel:
    """Fit a model to (text, language) pairs.

    Every text is cut into runs of about ``run`` words, and runs of all
    languages are strung together at random. So the training chains switch
    language within, and the model learns transitions as well as words.
    """
    random = np.random.default_rng(seed)
    languages = sorted({language for _, language in texts})
    listed: dict[str, Counter] = {language: Counter() for language in languages}
    runs = []
    for text, language in texts:
        data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        starts, ends, _ = letter_spans(data, np.array([0, len(data)])) if len(data) else ([], [], None)
        words = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(starts, ends, strict=True)]
        listed[language].update({w.lower() for w in words})
        while words:
            n = int(random.geometric(1 / run))
            runs.append((words[:n], languages.index(language)))
            words = words[n:]
    lexicon: dict[str, tuple[int, ...]] = {}
    for k, language in enumerate(languages):
        for word, n in listed[language].most_common(3000):
            if n >= 3:
                lexicon[word] = (*lexicon.get(word, ()), k)

    order = random.permutation(len(runs))
    kinds: dict[str, int] = {}
    words = np.array([kinds.setdefault(w, len(kinds)) for k in order for w in runs[k][0]], np.int64)
    labels = np.array([runs[k][1] for k in order for _ in runs[k][0]], np.int64)
    features = [word_features(w, lexicon) for w in kinds]
    sizes = np.array(list(map(len, features)), np.int64)
    flat, owner = np.array([f for x in features for f in x], np.int64), np.repeat(np.arange(len(kinds)), sizes)
    model = LanguageModel(languages, lexicon, np.zeros((FEATURES, len(languages)), np.float32), np.zeros((len(languages), len(languages)), np.float32))
    if not len(words):
        return model

    k = len(languages)
    _, lengths, chain, place = _chains(words, np.array([len(words)]))
    follows = place[1:] > 0
    seen = np.bincount(labels[:-1][follows] * k + labels[1:][follows], minlength=k * k).reshape(k, k)
    parameters = [np.zeros((FEATURES, k)), np.zeros((k, k))]
    means, squares = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    evidence = np.zeros((len(lengths), int(lengths.max()), k))
    for step in range(1, rounds + 1):
        by_kind = np.stack([np.bincount(owner, parameters[0][flat, c], len(kinds)) for c in range(k)], axis=1)
        evidence[chain, place] = by_kind[words]
        both, expected = _forward_backward(evidence, lengths, parameters[1])
        miss = -both[chain, place]
        miss[np.arange(len(words)), labels] += 1
        by_kind = np.stack([np.bincount(words, miss[:, c], len(kinds)) for c in range(k)], axis=1)
        slopes = [np.stack([np.bincount(flat, by_kind[owner, c], FEATURES) for c in range(k)], axis=1), seen - expected]
        for p, slope, mean, square in zip(parameters, slopes, means, squares, strict=True):
            slope = slope / len(words) - 1e-6 * p
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            p += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    model.weights, model.moves = (p.astype(np.float32) for p in parameters)
    return model
