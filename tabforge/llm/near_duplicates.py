"""Groups of documents whose five-word shingles are nearly the same.

Each distinct set of shingles gives a MinHash sample of 128 values. Bands of four values find
candidates; the sample also folds into an odd sketch, a bitmap that holds for each bit whether an
odd number of values fell on it. The bits in which two sketches differ estimate high similarities
closely, so one XOR and a bit count rule out candidates that are clearly below the threshold. A second
odd sketch holds the whole set: two sets differ in at least as many shingles as their sketches differ
in bits, which rules out candidates for certain. What is left is confirmed on the full sets.

Groups of copies never become all their pairs: equal sets count as one, and a bucket first links its
members with a leader from the middle of their group, then with one from what is still apart. Only
members that are in different components afterwards meet each other, if their sketches are near.

A document with fewer than five words has its whole sequence as its one shingle; without words or
text its set is empty and it is linked with nothing. Rows with equal ids are one document of
several texts. Rows without an id link no others and follow the documents with an equal set.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from tabforge.llm.components import connected_components
from tabforge.session import small_batches, stored

SHINGLE_WORDS = 5
SAMPLES, BAND_VALUES, SKETCH_BITS, WHOLE_BITS = 128, 4, 512, 1024
#: Links need 100 * intersection >= this * union.
SIMILAR_PERCENT = 75
#: At the threshold sketches differ in 57 bits with a standard deviation of 9.
MOST_BITS_APART = 105
LEADER_ROUNDS = 2

_random = np.random.default_rng(20_011)
_FACTORS = _random.integers(0, 2**31, (SAMPLES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, (SAMPLES, 1), dtype=np.uint32)
_PLACES = _random.integers(0, 2**63, SAMPLES, dtype=np.uint64)
_WORD_FACTORS = _random.integers(0, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the text's distinct shingles; only A-Z lose their case."""
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    if not words:
        return hashes
    width = min(SHINGLE_WORDS, len(words))
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        total = _mixed(total + hashes[i:len(words) - width + 1 + i] * _WORD_FACTORS[i])
    return np.unique(total)


def samples(hashes: np.ndarray, block: int = 1 << 14) -> np.ndarray:
    """The MinHash sample of a set that isn't empty."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    return np.minimum.reduce([((short[i:i + block] ^ _SHIFTS) * _FACTORS).min(axis=1)
                              for i in range(0, len(short), block)])


def odd_sketch(values: np.ndarray, bits: int) -> np.ndarray:
    """A bitmap, as 64-bit integers, that tells for each bit whether an odd number of values fell on it."""
    odd = np.bincount((values % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sets, bands, sketches, wholes = [], [], [], [], []
        for text in batch.column("text"):
            found = shingles(text.as_py())
            sizes.append(len(found))
            sets.append(blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
            if not len(found):
                bands.append([])
                sketches.append([])
                wholes.append([])
                continue
            placed = _mixed(samples(found) + _PLACES)
            bands.append(_mixed(np.add.reduce(placed.reshape(-1, BAND_VALUES), axis=1)).view(np.int64))
            sketches.append(odd_sketch(placed, SKETCH_BITS))
            wholes.append(odd_sketch(found, WHOLE_BITS))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
             *[pa.array(x, pa.list_(pa.int64())) for x in (bands, sketches, wholes)]],
            ["doc_id", "n_shingles", "same", "bands", "sample", "whole"])


@F.arrow_udf(T.BooleanType())
def similar(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether the full shingle sets of two texts reach the threshold."""
    out, last, kept = [], None, None
    for a, b in zip(left, right, strict=True):
        a = a.as_py()
        if kept is None or a != last:
            last, kept = a, shingles(a)
        other = shingles(b.as_py())
        both = len(np.intersect1d(kept, other, assume_unique=True))
        out.append(both > 0 and 100 * both >= SIMILAR_PERCENT * (len(kept) + len(other) - both))
    return pa.array(out, pa.bool_())


def _near(left: Column, right: Column) -> Column:
    """Whether two sketches leave it open that their sets reach the threshold."""
    def apart(name: str, bits: int) -> Column:
        return sum((F.bit_count(left[name][i].bitwiseXOR(right[name][i])) for i in range(bits // 64)), F.lit(0))
    return (((100 + SIMILAR_PERCENT) * apart("whole", WHOLE_BITS)
             <= (100 - SIMILAR_PERCENT) * (left["n_shingles"] + right["n_shingles"]))
            & (apart("sample", SKETCH_BITS) <= MOST_BITS_APART))


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts are similar."""
    return (pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
            .where(similar("text_a", "text_b")).select("a", "b"))


def _split_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members, with their components, of buckets that hold more than one component."""
    placed = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")
                                         ).where("low < high").select("bucket")
    return stored(placed.join(split, "bucket", "left_semi"), "near-duplicates")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    ``component_id`` is the smallest id that links reach; ``kept`` marks the document that has it.
    """
    with small_batches(docs.sparkSession):
        return _groups(docs)


def _groups(docs: DataFrame) -> DataFrame:
    texts = docs.select("doc_id", "text")
    signed = stored(texts.mapInArrow(
        _signatures, f"doc_id {dict(docs.dtypes)['doc_id']}, n_shingles long, same binary, "
                     "bands array<long>, sample array<long>, whole array<long>"), "near-duplicates")
    first = signed.where("same is not null").groupBy("same").agg(F.min("doc_id").alias("first_id"))
    distinct = stored(signed.join(first, (signed.same == first.same) & (signed.doc_id == first.first_id),
                                  "left_semi").dropDuplicates(["doc_id", "same"]), "near-duplicates")
    sketches = distinct.select("doc_id", F.struct("n_shingles", "sample", "whole").alias("sketch"), "bands")

    members = distinct.select(F.col("doc_id").alias("id"), F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(shared, "bucket"), "near-duplicates")
    # An id that shares its buckets with many others lies in the middle of its group.
    members = stored(members.join(members.groupBy("id").agg(F.sum("n").alias("weight")), "id").drop("n"),
                     "near-duplicates")
    # Only these texts can take part in a link, so all texts are shuffled once, for this table.
    texts = stored(texts.join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi"),
                   "near-duplicates")

    placed = members.withColumn("component", F.col("id"))
    links = None
    for _ in range(LEADER_ROUNDS):
        middle = placed.groupBy("bucket").agg(F.max_by("component", F.struct("weight", "id")).alias("main"))
        outside = placed.join(middle, "bucket").where("component <> main") if links is not None else placed
        leaders = outside.groupBy("bucket").agg(
            F.max(F.struct("weight", "id", "component")).alias("leader")).select("bucket", "leader.id", "leader.component")
        met = (placed.join(leaders.toDF("bucket", "leader", "its"), "bucket").where("component <> its")
               .select(F.least("leader", "id").alias("a"), F.greatest("leader", "id").alias("b")).distinct())
        near = (met.join(sketches.toDF("a", "sketch_a", "bands_a"), "a").join(sketches.toDF("b", "sketch_b", "bands_b"), "b")
                .where(_near(F.col("sketch_a"), F.col("sketch_b"))).select("a", "b").distinct())
        new = stored(_confirmed(near, texts), "near-duplicates")
        links = new if links is None else links.union(new)
        placed = _split_buckets(members, connected_components(links))

    rest = placed.join(sketches.withColumnRenamed("doc_id", "id"), "id").select(
        "bucket", "id", "component", "sketch", "bands")
    other = rest.toDF("bucket", "b", "other", "other_sketch", "other_bands")
    # Two members that share several buckets meet in the lowest of them only.
    lowest = F.array_min(F.array_intersect("bands", "other_bands"))
    pairs = (rest.join(other, (rest.bucket == other.bucket) & (F.col("component") < F.col("other"))
                       & _near(F.col("sketch"), F.col("other_sketch")) & (rest.bucket == lowest))
             .select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b")).distinct())
    more = _confirmed(pairs, texts)

    copies = signed.join(first, "same").select(F.col("first_id").alias("a"), F.col("doc_id").alias("b"))
    found = connected_components(links.union(more).union(copies.where("a <> b")))
    own = signed.join(first, "same", "left").select(
        "doc_id", "n_shingles", F.coalesce("doc_id", "first_id").alias("id"))
    component = F.coalesce("component", "id")
    return own.join(found, "id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))
