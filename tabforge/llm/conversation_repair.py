"""Finds the cheapest edits that give conversations a proper structure, and applies them.

A conversation is proper if the initials of its roles read ``(s?(ua)+)?``: an optional system turn,
then user and assistant in turn. Each turn can be kept (cost 0), get the role user or assistant (2) or be
deleted (3); a turn of user or assistant with an empty text can be inserted anywhere (2). Blank and
duplicate turns must go, and truncated ones that stay cost 1 more.

The edits are written as letters, K, R, D and I, and decided by a shortest path whose weights are plain
integers: the high digits hold the cost, the low ones the letters, each at its own place and zeros behind
the last. The smallest integer is therefore the cheapest repair, and of equally cheap ones the first in
ASCII order. Paths that are equally cheap up to the same turn never begin with one another (what is
longer has paid for an insertion), so pieces of a conversation can be solved by themselves, for every
role that may precede them, and joined afterwards.

Missing roles and texts count as one space. Turns are in the order of ``turn`` (missing ones first), then
role and text. A role that begins with another letter than s, u or a can't be kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.operators.ordering import positions

PIECE_TURNS = 1024
BLANKS = " \t\n\x0b\x0c\r"
LETTERS = "DIKR"
#: Where each role may lead from what precedes it: nothing, or a turn of system, user or assistant.
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
ROLES = {"u": "user", "a": "assistant"}


def _turn_codes(fault: Column, role: Column) -> Column:
    """One letter a turn: its initial, as a capital if truncated, as a digit if it must go."""
    initial = F.left(role, F.lit(1))
    code = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return (F.when(fault == "truncated", F.upper(code)).when(fault.isNotNull(), F.translate(code, "suax", "0123"))
            .otherwise(code))


def shortest_paths(codes: str, before: str) -> dict[str, tuple[int, str]]:
    """Cost and letters of the best edits of some turns, by the role that they end with."""
    width = 3 * len(codes) + 2
    high = 3 * width
    # A weight and the number of its letters, for every role that can come last.
    best = {before: (0, 0)}

    def step(to: dict[str, tuple[int, int]], role: str, path: tuple[int, int], cost: int, letter: str) -> None:
        weight, n = path
        weight += (cost << high) + ((LETTERS.index(letter) + 1) << 3 * (width - 1 - n))
        if role not in to or weight < to[role][0]:
            to[role] = (weight, n + 1)

    def inserted(paths: dict[str, tuple[int, int]]) -> dict[str, tuple[int, int]]:
        out, last = dict(paths), paths
        for _ in range(2):
            new: dict[str, tuple[int, int]] = {}
            for role, path in last.items():
                for initial, after in NEXT[role].items():
                    if initial != "s":
                        step(new, after, path, 2, "I")
            for role, path in new.items():
                out[role] = min(out.get(role, path), path)
            last = new
        return out

    for code in codes:
        after: dict[str, tuple[int, int]] = {}
        extra, initial = int(code.isupper()), code.lower()
        for role, path in inserted(best).items():
            step(after, role, path, 3, "D")
            if not code.isdigit():
                for other, then in NEXT[role].items():
                    if other == initial:
                        step(after, then, path, extra, "K")
                    elif other != "s":
                        step(after, then, path, 2 + extra, "R")
        best = after
    out = {}
    for role, (weight, n) in inserted(best).items():
        digits = (weight >> 3 * (width - i - 1) & 7 for i in range(n))
        out[role] = (weight >> high, "".join(LETTERS[d - 1] for d in digits))
    return out


_PATHS = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType()),
                                   T.StructField("cost", T.LongType()), T.StructField("letters", T.StringType())]))


@F.arrow_udf(_PATHS)
def _piece_paths(piece: pa.Array, codes: pa.Array) -> pa.Array:
    """The best edits of a piece for every role that may come before it; nothing precedes the first."""
    return pa.array([[{"before": before, "after": after, "cost": cost, "letters": letters}
                      for before in (NEXT if at else [""]) for after, (cost, letters) in shortest_paths(text, before).items()]
                     for at, text in zip(piece.to_pylist(), codes.to_pylist(), strict=True)], _PATHS_ARROW)


_PATHS_ARROW = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string()), ("cost", pa.int64()),
                                   ("letters", pa.string())]))


@F.arrow_udf(T.StructType([T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType())]))
def _joined(pieces: pa.Array) -> pa.Array:
    """The best way through the pieces of a conversation that ends with an assistant or has no turns."""
    out = []
    for paths in pieces.to_pylist():
        best = {"": (0, "")}
        for piece in paths:
            ways = [(p["after"], (best[p["before"]][0] + p["cost"], best[p["before"]][1] + p["letters"]))
                    for p in piece["paths"] if p["before"] in best]
            best = {role: min(way for after, way in ways if after == role) for role in {after for after, _ in ways}}
        cost, audit = min(best[r] for r in ("", "a") if r in best)
        out.append({"cost": cost, "audit": audit})
    return pa.array(out, pa.struct([("cost", pa.int64()), ("audit", pa.string())]))


def checked_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text``, the turn's ``position`` and its first ``fault``, if any.

    Faults are ``blank`` (nothing but blanks), ``duplicate`` (role and text were there before) and
    ``truncated`` (the text's end is none of a sentence).
    """
    given = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    placed = positions(given, ["turn", "role", "text"], ["conv_id"]).drop("group_size")
    said = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    first = (placed.groupBy("conv_id", said.alias("said")).agg(F.min("position").alias("first_at"))
             .select(F.col("conv_id").alias("first_in"), "first_at"))
    same = F.col("conv_id").eqNullSafe(F.col("first_in")) & (F.col("position") == F.col("first_at"))
    end = F.rtrim("text", F.lit(BLANKS))
    fault = (F.when(end == "", "blank").when(F.col("first_at").isNull(), "duplicate")
             .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return placed.join(first, same, "left").select("conv_id", "turn", "role", "text", "position", fault.alias("fault"))


def repairs(checked: DataFrame) -> DataFrame:
    """Per ``conv_id``: its gaps and faults, and ``cost`` and ``audit`` (the letters) of the best repair."""
    piece = F.floor(F.col("position") / PIECE_TURNS)
    code = _turn_codes(F.col("fault"), F.col("role"))
    pieces = (checked.groupBy("conv_id", piece.alias("piece"))
              .agg(F.array_sort(F.collect_list(F.struct("position", code.alias("code")))).alias("turns"))
              .select("conv_id", "piece", F.array_join(F.transform("turns", lambda t: t["code"]), "").alias("codes")))
    solved = pieces.select("conv_id", "piece", _piece_paths("piece", "codes").alias("paths"),
                           F.translate("codes", "SUAX0123", "suaxsuax").alias("roles"))
    # Two letters at a time, each turn with the next: what is left after taking out the proper pairs is wrong.
    pairs = F.transform(F.sequence(F.lit(1), F.length("roles")), lambda i: F.substring("roles", i, F.lit(2)))
    wrong = F.size(F.filter(pairs, lambda p: (F.length(p) == 2) & ~p.isin("su", "ua", "au")))
    whole = (solved.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("piece", "paths"))).alias("pieces"), F.sum(wrong).alias("inside"),
        F.array_sort(F.collect_list(F.struct("piece", F.left("roles", F.lit(1)).alias("first"),
                                             F.right("roles", F.lit(1)).alias("last")))).alias("ends"))
        .select("conv_id", _joined("pieces").alias("best"), "inside", F.zip_with(
            F.slice("ends", F.lit(1), F.size("ends") - 1), F.slice("ends", F.lit(2), F.size("ends")),
            lambda a, b: F.concat(a["last"], b["first"])).alias("between")))
    whole = whole.select(F.col("conv_id").alias("id"), "best.cost", "best.audit", (
        F.col("inside") + F.size(F.filter("between", lambda p: ~p.isin("su", "ua", "au")))).alias("illegal"))
    known = checked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    return known.join(whole, known["conv_id"].eqNullSafe(whole["id"])).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def repaired_turns(checked: DataFrame, found: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``place`` (from 0), ``role`` and ``text``.

    All turns of a conversation lie in one partition, in order.
    """
    audits = found.select("conv_id", F.lit(-1).cast("long").alias("position"), F.lit("").alias("role"),
                          F.col("audit").alias("text"))
    rows = (checked.select("conv_id", "position", "role", "text").unionByName(audits)
            .repartition("conv_id").sortWithinPartitions("conv_id", "position"))
    kind = rows.schema["conv_id"].dataType

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, at, last, place, conv_id = "", 0, "", 0, None
        for batch in batches:
            out: list[tuple] = []

            def say(role: str, text: str) -> None:
                nonlocal last, place
                out.append((conv_id, place, role, text))
                last, place = role[:1], place + 1

            def insert() -> None:
                nonlocal at
                while letters[at:at + 1] == "I":
                    say(_follower(last), "")
                    at += 1

            for new, position, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if position < 0:
                    letters, at, last, place, conv_id = text, 0, "", 0, new
                else:
                    if letters[at] != "D":
                        say(role if letters[at] == "K" else _follower(last), text)
                    at += 1
                insert()
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in out], t) for i, t in enumerate(
                    (batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()))],
                ["conv_id", "place", "role", "text"])

    return rows.mapInArrow(apply, T.StructType([T.StructField("conv_id", kind), T.StructField("place", T.LongType()),
                                                T.StructField("role", T.StringType()), T.StructField("text", T.StringType())]))


def _follower(last: str) -> str:
    return ROLES["a" if last == "u" else "u"]


def text_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of its ``role:text`` lines, of what ``repaired_turns`` returns.

    Turns are hashed as they come, so no conversation has to fit into memory.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, state = None, None
        for batch in batches:
            done = []
            for new, place, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place == 0:
                    done += [(conv_id, state.hexdigest())] if state else []
                    conv_id, state = new, sha256()
                state.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            kind = batch.schema.field("conv_id").type
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())],
                                             ["conv_id", "digest"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([conv_id], kind), pa.array([state.hexdigest()])], ["conv_id", "digest"])

    fields = [T.StructField("conv_id", repaired.schema["conv_id"].dataType), T.StructField("digest", T.StringType())]
    return repaired.mapInArrow(digest, T.StructType(fields))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct ``conv_id`` of ``conversations``: faults, best repair and its digest.

    Conversations without turns have zeros, no edits and the digest of an empty text.
    """
    checked = checked_turns(turns)
    found = repairs(checked)
    digests = text_digests(repaired_turns(checked, found)).withColumnRenamed("conv_id", "digest_id")
    every = conversations.select(F.col("conv_id").alias("asked")).distinct()
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c)
              for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return (every.join(found, F.col("asked").eqNullSafe(F.col("conv_id")), "left")
            .join(digests, F.col("asked").eqNullSafe(F.col("digest_id")), "left")
            .select(F.col("asked").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("digest", F.lit(sha256(b"").hexdigest())).alias("repaired_sha256")))
