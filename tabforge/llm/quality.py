"""A quality score for documents, co-trained on two views of them.

One classifier sees the text's content (how often pairs of bytes occur, how often words repeat), the
other the page's metadata (source, language, length, lines, share of capitals and symbols). For a
few rounds each adds the unlabelled documents that it is surest of to the other's training rows.
Each view is then calibrated on labelled documents that took no part, and the sum of both views'
log odds scores all documents.

The models are fitted on bounded samples (``labelled`` and ``unlabelled`` documents); every document
is scored on its whole text. Missing and empty texts score 0. Without labels of both kinds there is
nothing to learn: every other document then scores 1, so none is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh32_intdigest

from tabforge.llm.samples import labelled_sample, unlabelled_sample

CONTENT_BINS, NAME_BINS = 512, 16


def content_view(text: str) -> np.ndarray:
    """Relative frequencies of hashed pairs of bytes, and the shares of new and of repeated words."""
    raw = np.frombuffer(text.encode(), dtype=np.uint8).astype(np.uint32)
    pairs = ((raw[:-1] * 257 + raw[1:]) * np.uint32(2_654_435_761)) >> np.uint32(23)
    counts = np.bincount(pairs, minlength=CONTENT_BINS).astype(np.float32)
    words = text.split()
    n = max(1, len(words))
    again = sum(map(str.__eq__, words, words[1:]))
    return np.append(np.sqrt(counts / max(1, len(pairs))), [len(set(words)) / n, again / n])


def page_view(text: str, source: str | None, lang: str | None) -> np.ndarray:
    """Hashed source and language, length, lines, and the shares of kinds of characters."""
    names = np.zeros(2 * NAME_BINS, dtype=np.float32)
    for at, name in enumerate((source, lang)):
        names[at * NAME_BINS + xxh32_intdigest((name or "").encode()) % NAME_BINS] = 0.3
    raw = np.frombuffer(text.encode(), dtype=np.uint8)
    n = max(1, len(raw))
    kinds = np.bincount(_KIND[raw], minlength=5) / n
    lines = text.count("\n") + 1
    return np.concatenate([names, np.sqrt(kinds), [np.log1p(n) / 10, np.log1p(lines) / 5,
                                                   np.log1p(n / lines) / 10, n / (1 + kinds[3] * n) / 20]])


#: Kinds of bytes: 0 small letters and all beyond ASCII, 1 capitals, 2 digits, 3 blanks, 4 symbols.
_KIND = np.array([1 if 65 <= b < 91 else 2 if 48 <= b < 58 else 3 if b in b" \t\n\r\x0b\x0c"
                  else 0 if b > 127 or 97 <= b < 123 else 4 for b in range(256)])


def fit_logistic(x: np.ndarray, y: np.ndarray, use: np.ndarray | None = None, ridge: float = 1e-4,
                 steps: int = 300) -> np.ndarray:
    """Weights of a logistic regression on the rows of ``x`` in ``use``, the last one for a constant.

    Columns count as scaled to mean 0 and deviation 1. The scaling is worked into the weights, so
    that the rows are never copied.
    """
    use = np.ones(len(x), np.float32) if use is None else use.astype(np.float32)
    n, total, square = use.sum(), np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for at in range(0, len(x), 1024):
        part, own = x[at:at + 1024].astype(np.float64), use[at:at + 1024]
        total += own @ part
        square += own @ (part * part)
    mean, variance = total / n, np.maximum(0, square / n - (total / n) ** 2)
    scale = np.sqrt(variance) + 1e-3
    w, ahead, rate = np.zeros(len(mean) + 1), np.zeros(len(mean) + 1), 4 / ((variance / scale ** 2).sum() + 1)
    for i in range(steps):
        own = ahead[:-1] / scale
        odds = x @ own.astype(x.dtype) + (ahead[-1] - mean @ own)
        miss = use * (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - y)
        slope = np.append((miss.astype(x.dtype) @ x - mean * miss.sum()) / scale, miss.sum())
        new = ahead - rate * (slope / n + ridge * ahead)
        ahead, w = new + i / (i + 3) * (new - w), new
    return np.append(w[:-1] / scale, w[-1] - (w[:-1] * mean / scale).sum())


def log_odds(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return x @ w[:-1].astype(x.dtype) + w[-1]


def co_train(views: list[np.ndarray], y: np.ndarray, rounds: int = 4, share: float = 0.1) -> list[np.ndarray]:
    """Calibrated weights for each of two views of the same rows, the first ``len(y)`` of them labelled."""
    known = np.arange(len(views[0])) < len(y)
    held = known & (np.arange(len(known)) % 4 == 0)
    y_all = np.append(y, np.zeros(len(known) - len(y)))
    if len(set(y_all[held])) < 2 or len(set(y_all[known & ~held])) < 2:
        held = np.zeros(len(known), dtype=bool)
    taught = [(y_all.copy(), known & ~held) for _ in views]
    free = ~known
    for _ in range(rounds):
        fitted = [fit_logistic(x, *rows) for x, rows in zip(views, taught, strict=True)]
        for own, other in ((0, 1), (1, 0)):
            left = np.flatnonzero(free)
            if not len(left):
                break
            odds = log_odds(views[own], fitted[own])[left]
            order, n = np.argsort(odds), max(1, int(share * len(left)))
            bad = int(round(n * (1 - y.mean())))
            sure = np.concatenate([order[:bad], order[len(order) - (n - bad):]])
            sure = sure[np.abs(odds[sure]) > 3]
            free[left[sure]] = False
            taught[other][0][left[sure]] = odds[sure] > 0
            taught[other][1][left[sure]] = True
    check, out = held if held.any() else known, []
    for x, rows in zip(views, taught, strict=True):
        w = fit_logistic(x, *rows)
        slope, base = fit_logistic(log_odds(x, w)[check][:, None], y_all[check])
        out.append(np.append(w[:-1] * slope, w[-1] * slope + base))
    return out


def fit_quality(docs: DataFrame, labels: DataFrame, labelled: int = 12_000,
                unlabelled: int = 6_000) -> list[np.ndarray] | None:
    """The two views' weights, or nothing where the labels show only one kind."""
    columns = ["text", "source", "lang"]
    known = labelled_sample(docs.select("doc_id", *columns), labels, "quality", labelled)
    pool = unlabelled_sample(docs.select("doc_id", *columns), labels, unlabelled).withColumn("label", F.lit(None).cast("int"))
    rows = known.select(*pool.columns).union(pool).where("text <> ''").select("doc_id", "label", _views(*columns).alias("x")).toArrow()
    label = rows.column("label").to_numpy().astype(float)
    order = np.lexsort((rows.column("doc_id").to_numpy(), np.isnan(label)))
    y = label[order][:len(label) - np.isnan(label).sum()]
    if len(set(y)) < 2:
        return None
    cut, x = CONTENT_BINS + 2, np.empty((len(label), CONTENT_BINS + 2 + 2 * NAME_BINS + 9), np.float32)
    place, at = np.argsort(order), 0
    for part in rows.column("x").chunks:
        x[place[at:at + len(part)]] = part.flatten().to_numpy().reshape(len(part), -1)
        at += len(part)
    del rows
    return co_train([x[:, :cut], x[:, cut:]], y)


@F.arrow_udf(T.ArrayType(T.FloatType()))
def _views(text: pa.Array, source: pa.Array, lang: pa.Array) -> pa.Array:
    rows = zip(text.to_pylist(), source.to_pylist(), lang.to_pylist(), strict=True)
    return pa.array([np.append(content_view(t), page_view(t, s, n)).astype(np.float32) for t, s, n in rows],
                    pa.list_(pa.float32()))


def quality_score(weights: list[np.ndarray] | None, text: Column, source: Column, lang: Column) -> Column:
    """How likely a document is to be of good quality, from 0 to 1."""
    if weights is None:
        return F.when(F.coalesce(text, F.lit("")) == "", 0.0).otherwise(1.0)

    @F.arrow_udf(T.DoubleType())
    def score(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for columns in batches:
            out = []
            for row in zip(*columns, strict=True):
                t, s, n = (value.as_py() for value in row)
                odds = -30.0 if not t else (log_odds(content_view(t), weights[0])
                                            + log_odds(page_view(t, s, n), weights[1]))
                out.append(0.0 if not t else float(1 / (1 + np.exp(-np.clip(odds, -30, 30)))))
            yield pa.array(out, pa.float64())

    return score(text, source, lang)
