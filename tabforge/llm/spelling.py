"""Groups spelling variants: words that one inserted, deleted or replaced code point turns into another.

Two words are one edit apart if their common prefix and suffix together reach the longer length minus
one. One of the two then covers half of the longer word, so words are only compared with those that
share their first or last half: these are packed into padded code-point matrices, and every pair of
such blocks is compared densely, one column at a time. No word is left out, however many share a half.

A word's form is its most frequent near word, if that is ``factor`` times as frequent as the word; its
root is where following forms ends. Missing words are skipped. Case and accents count.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.session import shuffle_partitions, stored

BLOCK_ROWS = 1024
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: Column, least: int = 1) -> Column:
    """Every maximal run of Latin letters of ``least`` code points or more, with A-Z in lower case."""
    runs = F.regexp_extract_all(text, F.lit(rf"[A-Za-zÀ-ÿ]{{{least},}}+"), F.lit(0))
    return F.transform(runs, lambda run: F.translate(run, CAPITALS, SMALL))


def _halves(words: DataFrame, longer: tuple[int, ...]) -> DataFrame:
    """Each word once per half, for comparison with words up to ``longer`` code points longer."""
    size = F.length("word")
    cells = []
    for more in longer:
        half = F.floor((size + more) / 2).cast("int")
        cells += [F.struct((size + more).alias("size"), F.lit(False).alias("ends"), F.left("word", half).alias("half")),
                  F.struct((size + more).alias("size"), F.lit(True).alias("ends"), F.right("word", half).alias("half"))]
    return words.select(F.inline(F.array(*cells)), "word", "n")


def _blocks(halves: DataFrame) -> DataFrame:
    """Words that share a half packed together, the most frequent first."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            new = np.zeros(batch.num_rows, dtype=bool)
            for name in ("size", "ends", "half"):
                column = batch.column(name)
                new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
            new[0] = True
            at = np.arange(len(new))
            starts = np.flatnonzero(new | ((at - np.maximum.accumulate(np.where(new, at, 0))) % BLOCK_ROWS == 0))
            borders = pa.array(np.append(starts, len(new)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(starts)) for c in ("size", "ends", "half")),
                 *(pa.ListArray.from_arrays(borders, batch.column(c)) for c in ("word", "n"))],
                ["size", "ends", "half", "words", "counts"])

    cell = ["size", "ends", "half"]
    parts = shuffle_partitions(halves.sparkSession)
    return (halves.repartitionByRange(parts, *cell, "word").sortWithinPartitions(*cell, F.desc("n"), "word")
            .mapInArrow(pack, "size int, ends boolean, half string, words array<string>, counts array<long>"))


def _matrix(words: list[str], size: int) -> np.ndarray:
    """Code points, one row per position in the word and one column per word, filled up with zeros."""
    points = np.array(words, dtype=f"U{size}").view(np.uint32).reshape(len(words), size).T
    return np.ascontiguousarray(points, dtype=np.uint8 if points.max() < 256 else np.uint32)


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many rows from the first on are equal, for every pair of columns."""
    same = np.ones((a.shape[1], b.shape[1]), dtype=bool)
    total = np.zeros(same.shape, dtype=np.uint8 if len(a) < 120 else np.int32)
    for x, y in zip(a, b, strict=True):
        same &= x[:, None] == y
        if not same.any():
            break
        total += same
    return total


def near_pairs(size: int, ends: bool, words: list[str], others: list[str]) -> np.ndarray:
    """Which of ``words``, all ``size`` long, are one edit from which of ``others``, as long or one shorter.

    With ``ends``, pairs that share their first half are left out.
    """
    a, b = _matrix(words, size), _matrix(others, size)
    short = np.array([len(w) < size for w in others])
    moved = b.copy()
    moved[1:, short], moved[0, short] = b[:-1, short], 0
    first = _shared(a, b)
    near = (first + _shared(a[::-1], moved[::-1]) >= size - 1) & ((first < size) | short)
    return near & (first < size // 2) if ends else near


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word of a block: its near words in another one, and the most frequent of them."""
    for batch in batches:
        out: list[tuple[str, int, int, str]] = []
        for row in batch.to_pylist():
            words, others = row["words"], row["others"]
            near = near_pairs(row["size"], row["ends"], words, others)
            # Blocks are in order of frequency and spelling, so the first near word is the best.
            found = near.sum(axis=1)
            for i in np.flatnonzero(found):
                best = int(near[i].argmax())
                out.append((words[i], int(found[i]), row["other_counts"][best], others[best]))
            # Shorter words meet longer ones here alone.
            near &= np.array([len(w) < row["size"] for w in others])
            found = near.sum(axis=0)
            for i in np.flatnonzero(found):
                best = int(near[:, i].argmax())
                out.append((others[i], int(found[i]), row["counts"][best], words[best]))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)],
                                             ["word", "n_near", "near_n", "near"])


def spelling_variants(words: DataFrame, least_length: int = 7, least_count: int = 2, factor: int = 10) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root`` of every word that is long and frequent enough.

    ``words`` has a row with ``word`` for every occurrence. Of near words that are equally frequent,
    the first in code-point order is the form.
    """
    counts = stored(words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
                    .where(F.col("n") >= least_count), "spelling")
    most = counts.agg(F.max("n")).first()[0] or 1
    cell = ["size", "ends", "half"]
    others = _blocks(_halves(counts, (0, 1))).withColumnsRenamed({"words": "others", "counts": "other_counts"})
    near = (_blocks(_halves(counts, (0,))).join(others, cell)
            .mapInArrow(_compare, "word string, n_near long, near_n long, near string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                 F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    good = -F.col("best.less") >= factor * F.col("n")
    found = stored(counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(good, F.col("best.near")).alias("form"),
        F.when(good, -F.col("best.less")).alias("form_n")), "spelling")

    # Counts grow with every step to a form, so chains are short, and each join doubles what is covered.
    steps = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(max(1, log(most, max(2, factor))) + 1))):
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        steps = steps.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"))
    return found.join(steps, "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
