"""Stupid-backoff scores of documents by the n-grams of their corpus.

Every document is scored by the counts of all *other* documents, so no text is its own evidence. A word
scores the count of the longest n-gram that ends with it and occurs elsewhere, over the count of that
n-gram without its last word; each word by which the n-gram is shorter than it could be costs a factor
``backoff``. A word that occurs nowhere else scores as if it occurred there once.

Documents are packed into blocks. Each block counts its own n-grams and sends every distinct one once,
so frequent n-grams are no hot keys. The count tables are partitioned by the n-gram's hash: each
partition adds up what the blocks sent and gives every block the counts that its n-grams have
elsewhere. These join the block's own n-grams, and the scores add up per document.

Hashes are as long as the corpus needs for one n-gram in 16 million to share another's hash, with 62
bits at most. Sorted, they differ by little, so their differences compress well.

Words are lower-case and end at blanks. Texts without words, missing ones too, have no score. Each
row is a document by itself: repeated rows are evidence for each other. One document is always scored
in one piece.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tabforge.session import shuffle_partitions, stored

#: Bits of an n-gram's hash beyond those that number all n-grams.
SPARE_BITS = 24
#: N-grams that one partition of the count tables holds at most, on average.
PARTITION_GRAMS = 3_000_000

Batches = Iterator[pa.RecordBatch]


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed whole numbers; bytes of equal weight lie together, since the high ones are mostly 0."""
    return zstandard.compress(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def _blocks(block_words: int) -> Callable[[Batches], Batches]:
    """Packs documents into blocks of about ``block_words`` words."""
    def block(number: int, ids: list, texts: list[np.ndarray], id_type: pa.DataType) -> pa.RecordBatch:
        known, at, counts = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
        by_count = np.argsort(-counts, kind="stable")
        places = np.empty_like(by_count)
        places[by_count] = np.arange(len(known))
        return pa.RecordBatch.from_pydict({
            "block": [(TaskContext.get().partitionId() << 32) + number], "doc_ids": pa.array([ids], pa.list_(id_type)),
            "n_words": [len(at)], "lengths": [_packed(np.array([len(x) for x in texts]))],
            "known": [_packed(np.diff(known[by_count], prepend=0))], "words": [_packed(places[at])]})

    def pack(batches: Batches) -> Batches:
        ids, texts, size, number, id_type = [], [], 0, 0, None
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                words = (text.as_py() or "").encode().split()
                ids.append(doc_id.as_py())
                texts.append(np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64))
                size += len(words) + 1
                if size >= block_words:
                    yield block(number, ids, texts, id_type)
                    ids, texts, size, number = [], [], 0, number + 1
        if ids:
            yield block(number, ids, texts, id_type)

    return pack


def _grams(words: np.ndarray, places: np.ndarray, order: int, bits: int) -> list[np.ndarray]:
    """For each size up to ``order``, the hashes of the n-grams that end at the words with room for them.

    ``places`` tells how many words stand before each word in its document.
    """
    def mixed(x: np.ndarray) -> np.ndarray:
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))

    last = words.view(np.uint64)
    whole, found = mixed(last + np.uint64(1)), []
    for size in range(1, order + 1):
        if size > 1:
            whole = mixed(np.roll(whole, 1) * np.uint64(0x9E3779B97F4A7C15) + last + np.uint64(size))
        found.append((whole[places >= size - 1] >> np.uint64(64 - bits)).view(np.int64))
    return found


def _read_block(row: dict, order: int, bits: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Each word's document and place in it, and the block's n-grams."""
    lengths = _unpacked(row["lengths"])
    docs = np.repeat(np.arange(len(lengths)), lengths)
    places = np.arange(len(docs)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return docs, places, _grams(np.cumsum(_unpacked(row["known"]))[_unpacked(row["words"])], places, order, bits)


def _own_counts(order: int, bits: int, partitions: int) -> Callable[[Batches], Batches]:
    """What each block sends to each partition: its distinct n-grams there and how often it has them."""
    width = -(-2**bits // partitions)

    def count(batches: Batches) -> Batches:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                keys, counts = np.unique(np.concatenate(_read_block(row, order, bits)[2]), return_counts=True)
                part = keys // width
                starts = np.flatnonzero(np.diff(part, prepend=-1))
                ends = np.append(starts[1:], len(keys))
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(part[starts], pa.int64()), "block": pa.array([row["block"]] * len(starts), pa.int64()),
                    "grams": pa.array([_packed(np.diff(keys[a:b], prepend=0)) for a, b in zip(starts, ends)], pa.binary()),
                    "counts": pa.array([_packed(counts[a:b]) for a, b in zip(starts, ends)], pa.binary())})

    return count


def _counts_elsewhere(sent: pa.Table) -> pa.Table:
    """For all that the blocks sent to one partition, how often the other blocks have the same n-grams."""
    own = [_unpacked(x.as_py()) for x in sent["counts"]]
    ends = np.cumsum([len(x) for x in own])[:-1]
    own = np.concatenate(own)
    at = np.unique(np.concatenate([np.cumsum(_unpacked(x.as_py())) for x in sent["grams"]]), return_inverse=True)[1]
    others = np.bincount(at, own)[at].astype(np.int64) - own
    return pa.table({"block": sent["block"], "part": sent["part"],
                     "others": pa.array([_packed(x) for x in np.split(others, ends)], pa.binary())})


def _scores(order: int, bits: int, backoff: float, total: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Scores the documents of a block by its n-grams' counts here and elsewhere."""
    def score(block: pa.Table, elsewhere: pa.Table) -> pa.Table:
        row = block.drop_columns("doc_ids").to_pylist()[0]
        docs, places, grams = _read_block(row, order, bits)
        keys, at, counts = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
        if len(keys):
            counts = counts + np.concatenate([_unpacked(x.as_py()) for x in elsewhere.sort_by("part")["others"]])
        lengths = np.bincount(docs, minlength=len(block["doc_ids"][0]))
        scores, before = np.empty(len(docs)), None
        for size, at in enumerate(np.split(at, np.cumsum([len(x) for x in grams])[:-1])):
            ends = np.flatnonzero(places >= size)
            _, same, own = np.unique(at * len(lengths) + docs[ends], return_inverse=True, return_counts=True)
            others = np.zeros(len(docs), np.int64)
            others[ends] = counts[at] - own[same]
            if size == 0:
                scores[:] = np.log(np.maximum(others, 1) / np.maximum(total - lengths, 1)[docs])
            else:
                known = ends[others[ends] > 0]
                scores[ends] += log(backoff)
                scores[known] = np.log(others[known] / before[known - 1])
            before = others
        sums = np.bincount(docs, scores, len(lengths))
        none = lengths == 0
        return pa.table({
            "doc_id": block["doc_ids"].combine_chunks().flatten(), "n_words": pa.array(lengths, pa.int64()),
            "log_score": pa.array(sums, pa.float64(), mask=none),
            "mean_log_score": pa.array(sums / np.maximum(lengths, 1), pa.float64(), mask=none)})

    return score


def backoff_scores(docs: DataFrame, order: int = 3, backoff: float = 0.4, block_words: int = 1_500_000) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_score`` and ``mean_log_score`` for every row of ``docs``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    blocks = stored(docs.select("doc_id", F.lower("text").alias("text")).mapInArrow(
        _blocks(block_words), f"block long, doc_ids array<{id_type}>, n_words long, lengths binary, known binary, words binary"),
        "language-model")
    total = blocks.agg(F.sum("n_words")).first()[0] or 0
    bits = min(62, SPARE_BITS + ceil(log2(order * total + 2)))
    partitions = max(shuffle_partitions(docs.sparkSession), ceil(order * total / PARTITION_GRAMS))
    sent = blocks.drop("doc_ids").mapInArrow(_own_counts(order, bits, partitions), "part long, block long, grams binary, counts binary")
    elsewhere = sent.groupBy("part").applyInArrow(_counts_elsewhere, "block long, part long, others binary")
    return blocks.groupBy("block").cogroup(elsewhere.groupBy("block")).applyInArrow(
        _scores(order, bits, backoff, total), f"doc_id {id_type}, n_words long, log_score double, mean_log_score double")
