"""Toxic words in documents, tagged by a linear-chain conditional random field.

Labels exist for whole documents only, so tokens are labelled first: a word is toxic if it, or a
beginning of it, occurs in significantly many toxic documents and hardly ever in others. The field
learns from lines with such tokens and from clean ones. Its features are hashes of the word and its
beginnings, with transitions between neighbouring words. Forward-backward marginals say how likely
each word is toxic; a document scores as its likeliest word, calibrated on the labelled documents.

The model is fitted on a bounded sample of labelled documents (``labelled``); every document is
scored on its whole text, line by line. Missing and empty texts score 0. Without labels of both
kinds, or without a telling word, every document scores 0.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tabforge.llm.samples import labelled_sample

BEGINNINGS = (3, 4, 5, 6)
FEATURE_BITS = 18
WORD = regex.compile(r"[^\x20\x09-\x0D]+")
EDGES = ".,;:!?\"'()[]«»¡¿…*%#$&"
REMEMBERED_WORDS = 500_000
#: Lines are tagged in stretches of this many words at most, each together with so many words of the
#: line before and after it, so that its own words are tagged as in the whole line.
STRETCH_WORDS, CONTEXT_WORDS = 200, 40


def _stretches(text: bytes) -> list[list[bytes]]:
    """The words of each line; bytes split at the very blanks that WORD excludes."""
    return [words[at:at + STRETCH_WORDS] for words in map(bytes.split, text.split(b"\n"))
            for at in range(0, len(words), STRETCH_WORDS)]


def _in_context(text: bytes) -> list[tuple[list[bytes], int, int]]:
    """The same stretches with the words around them, and where their own words start and end therein."""
    out = []
    for words in map(bytes.split, text.split(b"\n")):
        for at in range(0, len(words), STRETCH_WORDS):
            first, end = max(0, at - CONTEXT_WORDS), min(len(words), at + STRETCH_WORDS)
            out.append((words[first:end + CONTEXT_WORDS], at - first, end - first))
    return out


class SpanModel(NamedTuple):
    """Feature weights, transition scores (from clean or toxic to clean or toxic), calibration."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float
    base: float


def word_features(word: bytes) -> list[int]:
    """Hashes of the lower-case word without its edge signs, and of its beginnings."""
    bare = word.decode().lower().strip(EDGES) or word.decode()
    return [xxh3_64_intdigest(f"={bare}".encode())] + [
        xxh3_64_intdigest(bare[:n].encode()) for n in BEGINNINGS if len(bare) >= n]


def telling_features(toxic: list[bytes], clean: list[bytes]) -> set[int]:
    """Features of words that mark toxic documents beyond what chance gives."""
    features = cache(word_features)
    seen = lambda text: set().union(*map(features, set(text.split())))
    inside = Counter(f for text in toxic for f in seen(text))
    share = len(toxic) / (len(toxic) + len(clean))
    enough = (np.log(max(2, len(inside))) + 2) / -np.log(share)
    likely = {f: n for f, n in inside.items() if n >= enough}
    outside = Counter(f for text in clean for f in seen(text) & likely.keys())
    odds = len(clean) / len(toxic)
    return {f for f, n in likely.items() if n * odds >= 50 * outside[f]}


def marginals(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How likely each token is toxic, and how often each transition is expected.

    ``scores`` are the log odds of the tokens of all lines, one line after the other. All lines
    take their steps together, the longest first, so a step is one operation on an array.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    step = np.exp(moves)
    emit = np.exp(np.clip(scores, -30, 30))
    ahead, back = np.ones((len(scores), 2)), np.ones((len(scores), 2))
    for t, n in enumerate(active):
        at = starts[:n] + t
        now = ahead[at - 1] @ step if t else np.ones((n, 2))
        now[:, 1] *= emit[at]
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    for t in range(len(active) - 2, -1, -1):
        at = starts[:active[t + 1]] + t
        later = back[at + 1].copy()
        later[:, 1] *= emit[at + 1]
        now = later @ step.T
        back[at] = now / now.sum(axis=1, keepdims=True)
    both = ahead * back
    inner = np.ones(len(scores), dtype=bool)
    inner[starts[lengths[order] > 0]] = False
    to = np.flatnonzero(inner)
    later = back[to].copy()
    later[:, 1] *= emit[to]
    pairs = ahead[to - 1][:, :, None] * step * later[:, None, :]
    expected = (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0) if len(to) else np.zeros((2, 2))
    return both[:, 1] / both.sum(axis=1), expected


def fit_field(lines: list[list[bytes]], telling: set[int], steps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Weights and transitions that make the labelled tokens of the lines likely."""
    numbers = {w: i for i, w in enumerate(dict.fromkeys(w for line in lines for w in line))}
    word = np.array([numbers[w] for line in lines for w in line])
    hashed = [word_features(w) for w in numbers]
    tags = np.array([float(not telling.isdisjoint(f)) for f in hashed])[word]
    features = np.array([f >> (64 - FEATURE_BITS) for fs in hashed for f in fs], dtype=np.int64)
    owner = np.repeat(np.arange(len(hashed)), [len(f) for f in hashed])
    lengths = np.array([len(line) for line in lines])
    first = np.zeros(len(tags), dtype=bool)
    first[np.cumsum(lengths) - lengths] = True
    to = np.flatnonzero(~first)
    seen = np.zeros((2, 2))
    np.add.at(seen, (tags[to - 1].astype(int), tags[to].astype(int)), 1)
    w, moves = np.zeros(1 << FEATURE_BITS), np.zeros((2, 2))
    bias, w_sum, moves_sum = -2.0, np.full(len(w), 1e-6), np.full((2, 2), 1e-6)
    for _ in range(steps):
        p, expected = marginals(np.bincount(owner, w[features], len(hashed))[word] + bias, lengths, moves)
        missed = np.bincount(word, tags - p, len(hashed))
        slope = np.bincount(features, missed[owner], len(w)) - 0.02 * w
        turn = seen - expected - 0.1 * moves
        w_sum += slope ** 2
        moves_sum += turn ** 2
        w += 0.8 * slope / np.sqrt(w_sum)
        moves += 0.2 * turn / np.sqrt(moves_sum)
    return np.append(w, bias).astype(np.float32), moves


class Tagger:
    """Marginals of the words of texts; log odds of known words are kept in a bounded memory."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves, self.known = weights.tolist(), moves, {}

    def _score(self, word: bytes) -> float:
        return sum([self.weights[f >> (64 - FEATURE_BITS)] for f in word_features(word)], self.weights[-1])

    def tag(self, texts: list[bytes]) -> list[np.ndarray]:
        parts = [_in_context(text) for text in texts]
        lines = [line for part in parts for line, _, _ in part]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        for word in set().union(*lines) - self.known.keys():
            self.known[word] = self._score(word)
        lengths = np.array([len(line) for line in lines], dtype=np.int64)
        scores = np.fromiter(map(self.known.__getitem__, chain.from_iterable(lines)), float, lengths.sum())
        p, _ = marginals(scores, lengths, self.moves)
        starts = (np.cumsum(lengths) - lengths).tolist()
        own = np.zeros(len(p), dtype=bool)
        for at, (_, first, end) in zip(starts, chain.from_iterable(parts), strict=True):
            own[at + first:at + end] = True
        ends = np.cumsum([0] + [sum(end - first for _, first, end in part) for part in parts])
        p = p[own]
        return [p[a:b] for a, b in zip(ends, ends[1:])]


def _evidence(p: np.ndarray) -> float:
    """Log odds of the likeliest toxic word."""
    most = np.clip(p.max(initial=1e-9), 1e-9, 1 - 1e-9)
    return float(np.log(most / (1 - most)))


def _drawn(texts: list[bytes], most: int, wanted: Callable[[list[bytes]], bool]) -> list[list[bytes]]:
    """About ``most`` of the wanted stretches of whole texts, drawn by a hash; all if there are fewer."""
    found = lambda: ((i, line) for i, text in enumerate(texts) for line in _stretches(text) if wanted(line))
    limit = 2**64 * most // max(most, sum(1 for _ in found()))
    return [line for i, line in found() if xxh3_64_intdigest(b" ".join(line), seed=i) < limit]


def fit_spans(docs: DataFrame, labels: DataFrame, labelled: int = 8_000, stretches: int = 3_000) -> SpanModel | None:
    """The model learned from labelled documents, or nothing where they show nothing to learn.

    The field learns from about ``stretches`` lines with toxic words and as many of clean documents.
    """
    rows = (labelled_sample(docs.select("doc_id", "text"), labels, "toxic", labelled)
            .where("text <> ''").toPandas().sort_values("doc_id", kind="stable"))
    texts = rows.text.str.encode("utf-8")
    toxic, clean = texts[rows.label == 1].tolist(), texts[rows.label == 0].tolist()
    telling = telling_features(toxic, clean) if toxic and clean else set()
    if not telling:
        return None
    tells = cache(lambda word: not telling.isdisjoint(word_features(word)))
    marked = _drawn(toxic, stretches, lambda line: any(map(tells, line)))
    plain = _drawn(clean, stretches, lambda line: True)
    weights, moves = fit_field(marked + plain, telling)
    tagger = Tagger(weights, moves)
    odds = np.array([_evidence(p) for part in np.array_split(texts.to_numpy(), len(rows) // 500 + 1)
                     if len(part) for p in tagger.tag(part.tolist())])
    y, slope, base = rows.label.to_numpy(float), 1.0, 0.0
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(slope * odds + base, -30, 30)))
        x = np.stack([odds, np.ones(len(odds))])
        change = np.linalg.solve((x * (p * (1 - p) + 1e-6)) @ x.T + np.eye(2) * 0.1,
                                 x @ (y - p) - 0.1 * np.array([slope - 1, base]))
        slope, base = np.array([slope, base]) + np.clip(change, -1, 1)
    return SpanModel(weights, moves, float(max(slope, 0.05)), float(base))


def toxicity(model: SpanModel | None, text: Column) -> Column:
    """``score`` from 0 to 1, and ``spans``: start and end of each word that is likelier toxic.

    Positions count characters from 0; an end is the place after the last character.
    """
    if model is None:
        return F.struct(F.lit(0.0).alias("score"), F.expr(
            "CAST(array() AS array<struct<start: int, end: int>>)").alias("spans"))

    @F.arrow_udf("score double, spans array<struct<start: int, end: int>>")
    def tag(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tagger = Tagger(model.weights, model.moves)
        for batch in batches:
            out = []
            for start in range(0, len(batch), 500):
                texts = [t or b"" for t in batch.slice(start, 500).cast(pa.binary()).to_pylist()]
                for text, p in zip(texts, tagger.tag(texts), strict=True):
                    odds = np.clip(model.slope * _evidence(p) + model.base, -30, 30)
                    bad = set(np.flatnonzero(p > 0.5).tolist())
                    spans = [{"start": m.start(), "end": m.end()} for i, m in enumerate(WORD.finditer(text.decode()))
                             if i in bad] if bad else []
                    out.append({"score": float(1 / (1 + np.exp(-odds))) if len(p) else 0.0, "spans": spans})
            yield pa.array(out, pa.struct([("score", pa.float64()), ("spans", pa.list_(
                pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))

    return tag(text)
