"""Byte-level byte-pair encoding and decoding of a text column.

A task merges many new words at once: in every round each word contracts its leftmost pair of the
lowest rank, until no pair is left. Words repeat, so a task keeps what it has encoded in a bounded
memory. Decoding takes the bytes of each token id from the vocabulary, one after another.

Empty and missing texts give an empty list of ids; missing ids decode to no bytes. Special-token
strings in a text are ordinary text. Rows are independent, so repeated rows give equal results.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Splits a text into words that are encoded separately.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+|"
                 r" ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Characters that are encoded at once, and encoded words that a task remembers.
SLICE_CHARS = 500_000
REMEMBERED_WORDS = 100_000
#: Bytes of words that are merged at once.
TABLE_BYTES = 1 << 17
#: Longer words take a round for each of very many merges; a heap orders theirs.
LONG_WORD_BYTES = 256
#: Stands for a pair that doesn't merge.
NO_MERGE = np.iinfo(np.int64).max


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The vocabulary file (base64 token and rank per line); its size is that of a vocabulary."""
    lines = spark.read.text(path).where("value != ''").collect()
    return {base64.b64decode(token): int(rank) for token, rank in (r.value.split() for r in lines)}


class WordEncoder:
    """Token ids of words, as little-endian 32-bit integers, for the length of one task."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.known: dict[str, bytes] = {}
        #: Stands before and after a word; no pair has it.
        self.edge = max(ranks.values()) + 1
        pairs = np.array([(ranks[t[:i]] * self.edge + ranks[t[i:]], rank) for t, rank in ranks.items()
                          for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks], dtype=np.int64).reshape(-1, 2)
        self.pairs, self.merged = np.append(pairs[np.argsort(pairs[:, 0])], [[NO_MERGE, 0]], axis=0).T.copy()

    def encode(self, words: list[str]) -> bytes:
        return b"".join(map(self.known.__getitem__, words))

    def learn(self, words: set[str]) -> None:
        """Encode the words that are not known yet; forget the old ones if there are too many."""
        new = words - self.known.keys()
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known.clear()
            new = words
        merging = []
        for word in new:
            raw = word.encode()
            if raw in self.ranks:
                self.known[word] = np.int32(self.ranks[raw]).tobytes()
            elif len(raw) > LONG_WORD_BYTES:
                self.known[word] = merge_long_word(raw, self.ranks)
            else:
                merging.append((word, raw))
        # Words of similar length fill a table without much room left over.
        merging.sort(key=lambda pair: len(pair[1]))
        for start, end in _slices([1 << len(raw).bit_length() for _, raw in merging], TABLE_BYTES):
            self._merge(merging[start:end])

    def _keys(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """What orders the pairs of a word: the rank of the merged token, then the place."""
        pair = left * self.edge + right
        at = np.searchsorted(self.pairs, pair)
        found = (self.pairs[at] == pair) & (left < self.edge) & (right < self.edge)
        return np.where(found, self.merged[at] << 16 | place, NO_MERGE)

    def _merge(self, words: list[tuple[str, bytes]]) -> None:
        """Encode words; each has a column of the tables below, between two edges."""
        sizes = np.array([len(raw) for _, raw in words])
        inside = np.arange(sizes.max()) < sizes[:, None]
        tokens = np.full((sizes.max() + 2, len(words)), self.edge, dtype=np.int64)
        tokens[1:-1].T[inside] = self.single[np.frombuffer(b"".join(raw for _, raw in words), dtype=np.uint8)]
        place = np.arange(len(tokens))[:, None]
        before, after = (np.repeat(place + step, len(words), axis=1) for step in (-1, 1))
        keys, word = self._keys(tokens[:-1], tokens[1:], place[:-1]), np.arange(len(words))
        while True:
            best = keys.min(axis=0)
            if (best == NO_MERGE).any():
                left = best != NO_MERGE
                keys, word, best = keys[:, left], word[left], best[left]
            if not len(word):
                break
            merged, at, column = best >> 16, best & 65535, np.arange(len(word))
            gone, first = after[at, word], before[at, word]
            last = after[gone, word]
            tokens[at, word], tokens[gone, word] = merged, -1
            after[at, word], before[last, word] = last, at
            keys[gone, column] = NO_MERGE
            keys[at, column] = self._keys(merged, tokens[last, word], at)
            keys[first, column] = self._keys(tokens[first, word], merged, first)
        tokens = tokens[1:-1].T
        left = inside & (tokens >= 0)
        ids, ends = tokens[left].astype("<i4").tobytes(), np.cumsum(left.sum(axis=1) * 4).tolist()
        for (known, _), start, end in zip(words, [0, *ends], ends):
            self.known[known] = ids[start:end]


def merge_long_word(raw: bytes, ranks: dict[bytes, int]) -> bytes:
    """The same merges for one word, in an order kept by a heap."""
    parts: list[bytes | None] = [raw[i:i + 1] for i in range(len(raw))]
    after, before = list(range(1, len(raw) + 1)), list(range(-1, len(raw) - 1))
    heap: list[tuple[int, int, bytes]] = []

    def offer(at: int) -> None:
        if 0 <= at and after[at] < len(raw):
            pair = parts[at] + parts[after[at]]
            if pair in ranks:
                heapq.heappush(heap, (ranks[pair], at, pair))

    for i in range(len(raw)):
        offer(i)
    while heap:
        _, at, pair = heapq.heappop(heap)
        right = after[at]
        if parts[at] is None or right >= len(raw) or parts[at] + parts[right] != pair:
            continue
        parts[at], parts[right], after[at] = pair, None, after[right]
        if after[at] < len(raw):
            before[after[at]] = at
        offer(before[at])
        offer(at)
    return np.array([ranks[p] for p in parts if p is not None], dtype="<i4").tobytes()


def _slices(sizes: list[int], most: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of rows whose sizes add up to the limit, one row at least."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def encode_texts(batches: Iterator[pa.Array], ranks: dict[bytes, int]) -> Iterator[pa.Array]:
    """Lists of token ids; only the words of a slice of each batch are in memory at once."""
    encoder, split = WordEncoder(ranks), regex.compile(SPLIT_PATTERN).findall
    for batch in batches:
        ids, counts = [], []
        for start, end in _slices([len(t.as_py() or "") for t in batch], SLICE_CHARS):
            words = [split(t.as_py() or "") for t in batch[start:end]]
            encoder.learn(set().union(*words))
            rows = [encoder.encode(w) for w in words]
            ids += rows
            counts += [len(r) // 4 for r in rows]
        offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        values = np.frombuffer(b"".join(ids), dtype="<i4")
        yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def encoded(text: Column, ranks: dict[bytes, int]) -> Column:
    """The token ids of a text column, as an array of integers."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from encode_texts(batches, ranks)

    return encode(text)


def decode_texts(batches: Iterator[pa.Array], ranks: dict[bytes, int]) -> Iterator[pa.Array]:
    """The bytes of each list of token ids."""
    vocabulary = pa.array(list(ranks), pa.binary())
    place = np.zeros(max(ranks.values()) + 1, dtype=np.int32)
    place[list(ranks.values())] = np.arange(len(ranks))
    for batch in batches:
        ids = batch.flatten()
        tokens = vocabulary.take(pa.array(place[ids.fill_null(0).to_numpy()], mask=ids.is_null().to_numpy(zero_copy_only=False)))
        # The tokens' bytes lie next to each other, so a text is what lies between its first and last.
        _, ends, raw = tokens.buffers()
        texts = np.concatenate([[0], np.cumsum(batch.value_lengths().fill_null(0).to_numpy())])
        bounds = np.frombuffer(ends, dtype=np.int32)[texts] if len(ids) else texts.astype(np.int32)
        yield pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(bounds), raw])


def decoded(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that a column of token ids stands for."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from decode_texts(batches, ranks)

    return decode(ids)


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document: token ids, their number, SHA-256 of the ids and of the text decoded from them.

    The first digest is that of the decimal ids joined by commas. Each row of the input gives one
    row; a missing text counts as empty.
    """
    tokens = docs.select("doc_id", encoded(F.col("text"), ranks).alias("ids"))
    return tokens.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"))
