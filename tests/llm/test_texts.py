"""Operators on document texts, against brute force and on odd rows. All texts are made up."""

from __future__ import annotations

import base64
import hashlib
import os
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tabforge.llm import byte_pairs, language_model, mixing, near_duplicates, repeated_lines

DOCS = "doc_id long, text string, source string, size string"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def words(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghij"), 4)) for _ in range(n))


def test_tokens_are_those_of_tiktoken(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = byte_pairs.read_ranks(spark, path)
    assert ranks == {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [None, "", " ", "ab" * 3000, " \x1c x\x85y   z  ", "it's  we'll\n\n\tx  ", "<|endoftext|> é漢字 😀", words(1, 500)]
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)] + [(None, "a b", None, None)], DOCS)
    for row in byte_pairs.token_digests(docs, ranks).collect():
        text = "a b" if row.doc_id is None else texts[row.doc_id] or ""
        ids = encoding.encode_ordinary(text)
        assert row.ids == ids and row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_repeated_passages_go_and_short_repeats_stay(spark):
    passage = "\n".join(words(i, 20) for i in range(4))
    own = [words(100 + i, 30) for i in range(4)]
    docs = spark.createDataFrame([
        (1, f"All rights reserved.\n{own[0]}\n{passage}", None, "x"),
        (2, f"All rights reserved.\n{own[1]}\n{passage}", None, "x"),
        (None, f"{own[2]}\n{passage}\n{own[3]}", None, "x"),
        (3, None, None, None), (4, "", None, None), (5, "\n\n", None, None)], DOCS)
    left = {r.row.doc_id: r for r in repeated_lines.without_repeated_lines(docs).collect()}
    assert left[1].row.text == f"All rights reserved.\n{own[0]}\n{passage}" and left[1].removed_words == 0
    assert left[2].row.text == f"All rights reserved.\n{own[1]}" and left[2].removed_words == 80
    assert left[None].row.text == f"{own[2]}\n{own[3]}"
    assert left[2].row["size"] == "x"
    assert [left[i].row.text for i in (3, 4, 5)] == [None, "", "\n\n"]


def test_lines_from_different_documents_are_no_passage(spark):
    lines = [words(i, 20) for i in range(4)]
    docs = spark.createDataFrame([(i, f"{words(50 + i, 9)}\n{line}\n{words(60 + i, 9)}", None, "x") for i, line in enumerate(lines)]
                                 + [(9, "\n".join(lines), None, "x")], DOCS)
    assert {r.removed_words for r in repeated_lines.without_repeated_lines(docs).collect()} == {0}


def test_many_new_words_fit_into_memory(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = byte_pairs.read_ranks(spark, path)
    encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    # Made-up words of ten Chinese characters each.
    points = np.random.default_rng(9).integers(0x4E00, 0x9FA0, (200_000, 10))
    text = " ".join("".join(map(chr, row)) for row in points.tolist())
    row = byte_pairs.token_digests(spark.createDataFrame([(1, text, None, None)], DOCS), ranks).first()
    assert row.ids == encoding.encode_ordinary(text)


def test_blank_lines_do_not_end_a_repeated_passage(spark):
    passage = "\n\n".join(words(i, 25) for i in range(4))
    docs = spark.createDataFrame([(i, f"{words(100 + i, 30)}\n\n{passage}", None, "x") for i in (1, 2)], DOCS)
    left = {r.row.doc_id: r for r in repeated_lines.without_repeated_lines(docs).collect()}
    assert left[1].removed_words == 0 and left[1].row.text.endswith(passage)
    assert left[2].removed_words == 100 and left[2].row.text.strip() == words(102, 30)


def test_passages_of_short_lines_go_whatever_stands_around_them(spark):
    rng = np.random.default_rng(5)

    def lines(seed: int, least: int) -> list[str]:
        out: list[str] = []
        while sum(len(line.split()) for line in out) < least:
            out.append(words(1000 * seed + len(out), int(rng.integers(6, 12))))
        return out

    rows, own = [], {}
    for i in range(60):
        passage = lines(i, 51)
        for doc_id in (i, 100 + i):
            before, after = lines(1000 + doc_id, 30), lines(2000 + doc_id, 30)
            own[doc_id] = "\n".join(before + after)
            rows.append((doc_id, "\n".join(before + passage + after), None, "x"))
    found = repeated_lines.without_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()
    whole = {doc_id: text for doc_id, text, _, _ in rows}
    left = {r.row.doc_id: r.row.text for r in found}
    assert sum(left[i] == whole[i] for i in range(60)) == 60
    assert sum(left[100 + i] == own[100 + i] for i in range(60)) == 60


def test_chunks_join_to_the_text(spark):
    texts = ["", "a", "a\n\nb\n", "\n".join(words(i, i % 17) for i in range(90))]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    joined = F.array_join(repeated_lines.line_chunks(F.col("text"))["text"], "\n")
    assert all(r.text == r.joined for r in rows.withColumn("joined", joined).collect())


def test_near_duplicate_groups_match_brute_force(spark):
    rng = np.random.default_rng(5)
    texts = [None, "", "Two words", "two WORDS", "two words more"]
    for group in range(6):
        base = words(group, 200).split()
        for copy in range(12):
            edited = list(base)
            for at in rng.integers(0, 200, copy):
                edited[at] = "edit"
            texts.append(" ".join(edited))
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)] * 2, DOCS)
    sets = [set(near_duplicates.shingles(t).tolist()) for t in texts]
    lowest = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x & y and 100 * len(x & y) >= 75 * len(x | y):
                    lowest[a] = min(lowest[a], lowest[b])
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(found) == 2 * len(texts)
    for row in found:
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), lowest[row.doc_id])
        assert row.kept == (row.doc_id == row.component_id)


def test_mix_reaches_targets_and_repeats(spark):
    docs = spark.createDataFrame(
        [(i, words(i, 5 + i % 40), ["a", "b", None][i % 3], "x") for i in range(900)] + [(None, None, "a", None)], DOCS)
    rows = mixing.mixed(docs, [3, 1, 2], 1.5, 2).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mixed(docs, [3, 1, 2], 1.5, 2).collect()))
    assert len(rows) == 901 and {r.copies for r in rows} <= {0, 1, 2}
    total = sum(r["size"] for r in rows)
    targets = {r.row.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        taken = sum(r.copies * r["size"] for r in rows if r.row.source == source)
        assert abs(taken - target) <= 45


def expected_score(texts: list[str | None], of: int) -> float | None:
    """The definition word by word: counts of all other texts, the longest n-gram first."""
    split = [(t or "").lower().split() for t in texts]

    def count(gram: list[str]) -> int:
        return sum(w[i:i + len(gram)] == gram for k, w in enumerate(split) if k != of for i in range(len(w) - len(gram) + 1))

    total, score = sum(map(len, split)) - len(split[of]), 0.0
    for i, word in enumerate(split[of]):
        sizes = range(min(3, i + 1), 1, -1)
        for steps, size in enumerate(sizes):
            gram = split[of][i + 1 - size:i + 1]
            if count(gram):
                score += np.log(0.4 ** steps * count(gram) / count(gram[:-1]))
                break
        else:
            score += np.log(0.4 ** len(sizes) * max(count([word]), 1) / max(total, 1))
    return score if split[of] else None


@pytest.mark.parametrize("block_words", [1, 60, 1_000_000])
def test_backoff_scores_follow_the_definition(spark, block_words):
    rng = np.random.default_rng(3)
    texts = ["a b c a b c", "a b d", "A\tB\n\nd", "x", None, "", " \n", "x", "a " * 300, "É é"]
    texts += [" ".join(rng.choice(list("abcdefgh"), int(rng.integers(1, 30)))) for _ in range(30)]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    scores = {r.doc_id: r for r in language_model.backoff_scores(docs, block_words=block_words).collect()}
    assert len(scores) == len(texts)
    for i, text in enumerate(texts):
        expected = expected_score(texts, i)
        assert scores[i].n_words == len((text or "").split())
        assert scores[i].log_score == (None if expected is None else pytest.approx(expected))
        if expected is not None:
            assert scores[i].mean_log_score == pytest.approx(expected / scores[i].n_words)


def test_backoff_scores_of_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b", None, None)] * 2 + [(1, "c", None, None)], DOCS)
    rows = language_model.backoff_scores(docs).collect()
    # Of the 3 words in the other rows one is "a", and "b" always follows it.
    assert [r.log_score for r in rows if r.doc_id is None] == [pytest.approx(np.log(1 / 3))] * 2
    assert [r.log_score for r in rows if r.doc_id == 1] == [pytest.approx(np.log(1 / 4))]


@pytest.mark.parametrize("operator", [
    near_duplicates.near_duplicate_groups, repeated_lines.without_repeated_lines, language_model.backoff_scores,
    lambda docs: mixing.mixed(docs, [3, 1, 2], 1.5, 2)])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).collect() == []


def test_comparing_long_texts_holds_one_pair_at_a_time():
    texts = pa.array([f"{i} " + "some words that repeat " * 5000 for i in range(100)])
    tracemalloc.start()
    try:
        assert all(near_duplicates.similar.func(texts, texts).to_pylist())
        assert tracemalloc.get_traced_memory()[1] < texts.nbytes / 2
    finally:
        tracemalloc.stop()


def test_near_duplicates_leave_the_batch_size_as_it_was(spark):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    near_duplicates.near_duplicate_groups(spark.createDataFrame([(1, words(1, 20), None, "x")], DOCS)).collect()
    assert spark.conf.get(key) == before


def test_words_of_a_large_batch_are_not_in_memory_at_once():
    ranks = {bytes([b]): b for b in range(256)} | {b" the": 256}
    texts = pa.array([" the" * 2500] * 400)
    tracemalloc.start()
    ids = next(byte_pairs.encode_texts(iter([texts]), ranks))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ids.to_pylist() == [[256] * 2500] * 400 and peak < 30_000_000


def test_many_new_words_merge_faster_together_than_one_by_one(spark):
    ranks = byte_pairs.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    # Made-up words of 5 to 24 letters.
    rng = np.random.default_rng(3)
    new = {"".join(map(chr, rng.integers(97, 123, rng.integers(5, 25)))) for _ in range(30_000)}
    encoder, start = byte_pairs.WordEncoder(ranks), time.process_time()
    encoder.learn(new)
    together, start = time.process_time() - start, time.process_time()
    alone = {word: byte_pairs.merge_long_word(word.encode(), ranks) for word in new}
    assert encoder.known == alone and together < time.process_time() - start


def test_missing_ids_decode_to_nothing():
    ranks = {b"a": 3, b"bc": 0}
    batches = [pa.array([None, [3, None, 0], [], [0]], pa.list_(pa.int32())).slice(at) for at in (0, 1, 3, 4)]
    decoded = [texts.to_pylist() for texts in byte_pairs.decode_texts(iter(batches), ranks)]
    assert decoded == [[b"", b"abc", b"", b"bc"], [b"abc", b"", b"bc"], [b"bc"], []]
