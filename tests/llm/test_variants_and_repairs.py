"""Neighbour search, spelling variants and conversation repair against brute force. All rows are made up."""

from __future__ import annotations

from functools import cache
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabforge.llm import conversation_repair, nearest_vectors, spelling

VECTORS = "vec_id long, vector array<double>, score string, bucket string"
TURNS = "conv_id long, turn long, role string, text string, position string, fault string"


def test_neighbours_are_found_and_scored_exactly(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    points[1000:1400] = points[0] + rng.normal(size=(400, 16)) * 0.2
    points[1400:1450] = points[3]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16]
    rows = [(i, v, "x", None) for i, v in enumerate([*points.tolist(), *odd])]
    table = spark.createDataFrame(rows + rows[:30], VECTORS)
    found: dict[int, list] = {}
    for r in nearest_vectors.nearest_vectors(table, table.where("vec_id % 20 = 0"), 10).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert found.keys() == set(range(0, 1500, 20))
    caught = 0
    for query, got in found.items():
        scores = points @ points[query]
        scores[query] = -np.inf
        got.sort()
        assert [rank for rank, _, _ in got] == list(range(1, 11))
        assert [s for _, _, s in got] == pytest.approx([scores[i] for _, i, _ in got])
        assert all(a[2] > b[2] or a[2] == b[2] and a[1] < b[1] for a, b in zip(got, got[1:]))
        best = sorted(range(1500), key=lambda i: (-round(scores[i], 9), i))[:10]
        caught += len({i for _, i, _ in got} & set(best))
    assert caught >= 0.9 * 10 * len(found)


def test_few_vectors_find_all_others(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0], "", ""), (2, [1.0], "", ""), (3, [-1.0, 0.0], "", "")], VECTORS)
    rows = nearest_vectors.nearest_vectors(table, table, 5, success=0.9999).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in rows) == [
        (1, 1, 2, 1.0), (1, 2, 3, -1.0), (2, 1, 1, 1.0), (2, 2, 3, -1.0), (3, 1, 1, -1.0), (3, 2, 2, -1.0)]
    assert nearest_vectors.nearest_vectors(table.where("false"), table, 5).collect() == []


def one_edit(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize("block", [3, 1024])
def test_variants_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_ROWS", block)
    rng = np.random.default_rng(6)
    words = {"".join(rng.choice(list("abé漢"), rng.integers(2, 7))): int(10 ** rng.uniform(0, 3)) for _ in range(150)}
    words |= {"x" * 3000: 40, "x" * 2999 + "y": 3, "once": 1}
    rows = [(w, "n") for w, n in words.items() for _ in range(n)] + [(None, None), ("", None)]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n string"), 3, 2, 5).collect()
    kept = {w: n for w, n in words.items() if len(w) >= 3 and n >= 2}
    near = {w: [v for v in kept if one_edit(v, w)] for w in kept}
    best = {w: min(vs, key=lambda v: (-kept[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if kept[v] >= 5 * kept[w]}
    assert {r.word for r in found} == set(kept) and len(found) == len(kept) and len(form) > 20
    for r in found:
        root = r.word
        while root in form:
            root = form[root]
        assert (r.n, r.n_near, r.form, r.form_n, r.root) == (
            kept[r.word], len(near[r.word]), form.get(r.word), kept.get(form.get(r.word)), root)


def test_letter_runs_are_maximal(spark):
    rows = spark.createDataFrame([("Ab×cÉ1d e-FGH",), ("",), (None,)], "text string")
    assert [r[0] for r in rows.select(spelling.letter_runs(F.col("text"), 2)).collect()] == [["ab×cÉ", "fgh"], [], None]
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).collect() == []


def cheapest(turns: list[tuple[str, str]]) -> tuple:
    """Faults, cost, letters and repaired turns by trying every edit."""
    faults, seen = [], set()
    for role, text in turns:
        end = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not end else "duplicate" if (role, text) in seen
                      else "truncated" if end[-1] not in ".!?" else None)
        seen.add((role, text))
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(at: int, last: str, inserted: int) -> tuple:
        ways = [(0, "", ())] if at == len(turns) and last in ("", "a") else []
        new = "a" if last == "u" else "u"
        name = {"u": "user", "a": "assistant"}[new]

        def add(cost: int, letter: str, said: tuple, rest: tuple) -> None:
            if rest:
                ways.append((cost + rest[0], letter + rest[1], said + rest[2]))

        if inserted < 3:
            add(2, "I", (f"{name}:",), best(at, new, inserted + 1))
        if at < len(turns):
            (role, text), cut = turns[at], int(faults[at] == "truncated")
            add(3, "D", (), best(at + 1, last, 0))
            if faults[at] not in ("blank", "duplicate"):
                add(2 + cut, "R", (f"{name}:{text}",), best(at + 1, new, 0))
                if role[:1] and role[0] in follows[last]:
                    add(cut, "K", (f"{role}:{text}",), best(at + 1, role[0], 0))
        return min(ways) if ways else ()

    return [faults.count(f) for f in ("blank", "duplicate", "truncated")], *best(0, "", 0)


@pytest.mark.parametrize("piece", [2, 1024])
def test_repairs_match_brute_force(spark, monkeypatch, piece):
    monkeypatch.setattr(conversation_repair, "PIECE_TURNS", piece)
    rng = np.random.default_rng(7)
    talks = {i: [(str(rng.choice(["user", "assistant", "system", "tool", " "], p=[.4, .35, .1, .1, .05])),
                  str(rng.choice(["Yes.", "No?", "and", " \n", "Well ! ", f"Turn {t}."], p=[.1, .1, .2, .1, .1, .4])))
                 for t in range(rng.integers(1, 11))] for i in range(150)}
    rows = [(i or None, None if t == 0 else 2 * t, role if role != " " else None, text, "x", "y")
            for i, turns in talks.items() for t, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, TURNS)
    asked = spark.createDataFrame([(i or None,) for i in [*talks, 999, 999]], "conv_id long")
    found = {r.conv_id or 0: r for r in conversation_repair.repair_report(table, asked).collect()}
    assert found.keys() == {*talks, 999}
    assert tuple(found[999])[1:] == (0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())
    for i, turns in talks.items():
        faults, cost, audit, said = cheapest(turns)
        row, initials = found[i], [role[0] for role, _ in turns]
        assert ([row.blank, row.duplicate, row.truncated], row.cost, row.audit) == (faults, cost, audit)
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert row.gaps == max(0, len(turns) - 2)
        assert row.repaired_sha256 == sha256("\n".join(said).encode()).hexdigest()


def test_long_conversations_and_texts(spark):
    turns = [(1, t, "user" if t % 2 else "assistant", f"{t}." if t else "a" * 300_000 + ".", "", "") for t in range(5000)]
    table = spark.createDataFrame(turns, TURNS)
    row = conversation_repair.repair_report(table, table).first()
    # The assistant speaks first and the user last.
    assert row.cost == 4 and len(row.audit) == 5002 and row.audit == "I" + "K" * 5000 + "I"
    assert conversation_repair.repair_report(table.where("false"), table.where("false")).collect() == []
