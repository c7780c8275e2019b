"""Ingest queries against DuckDB reference SQL, hand-made CSV lines, and the writing jobs."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from tabforge.plans import ingest as g
from tabforge.plans import ingest_sql as s
from tabforge.session import checkpoint_root
from tabforge.sources.csv_lines import classify_lines, file_summary, read_csv_lines
from tabforge.sources.listings import CSV_LINES_SCHEMA, read_raw
from tests.support import assert_matches_sql

NAMES = ["csv_ingest", "csv_quarantine", "csv_file_summary", "merge_csv_into_train",
         "load_listings"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    sql = getattr(s, name.upper() + "_SQL")
    assert_matches_sql(getattr(g, name)(spark, data_dir), data_dir, sql)


# Made-up delivered lines for the test, one per parsing rule.
LINES = [
    (1, "a-train.csv", 1, "﻿ID,loc,title,bedroom,bathroom,parking_space,price"),
    (2, "a-train.csv", 2, '7,"Lekki, Phase 1","Flat ""big""",3, 2 ,1.0,100.5\r'),
    (3, "a-train.csv", 3, '7,"Lekki, Phase 1","Flat ""big""",3, 2 ,1.0,100.5'),
    (4, "a-train.csv", 4, ""),
    (5, "a-train.csv", 5, "ID,loc,title,bedroom,bathroom,parking_space,price"),
    (6, "a-train.csv", 6, '8,"Ikeja,Flat,1,1,1,5'),
    (7, "a-train.csv", 7, '9,"Ikeja"x,Flat,1,1,1,5'),
    (8, "a-train.csv", 8, "10,Ikeja,Flat,1,1,1"),
    (9, "a-train.csv", 9, "1x1,Ikeja,Flat,1,1,1,5"),
    (10, "a-train.csv", 10, "12,Ikeja,Flat,three,1,1,5"),
    (11, "a-train.csv", 11, "13,NA,,NaN,N/A, ,7"),
    (12, "b-test.csv", 1, "ID,loc,title,bedroom,bathroom,parking_space"),
    (13, "b-test.csv", 2, "14, Ikeja ,flat,2,2,2"),
    (14, "b-test.csv", 3, "15,Ikeja,Flat,2,2,2,9"),
]


def test_hand_made_lines(spark):
    df = spark.createDataFrame(LINES, CSV_LINES_SCHEMA)
    got = {r["line_id"]: r for r in classify_lines(df).collect()}
    assert [got[i]["status"] for i in (1, 4, 5, 12)] == ["skipped"] * 4
    assert got[2]["status"] == "valid" and got[3]["status"] == "valid"
    assert (got[2]["loc"], got[2]["title"], got[2]["bathroom"]) == ("Lekki, Phase 1",
                                                                    'Flat "big"', 2.0)
    reasons = {i: got[i]["reason"] for i in (6, 7, 8, 9, 10, 14)}
    assert reasons == {6: "unclosed_quote", 7: "unclosed_quote", 8: "field_count", 9: "bad_id",
                       10: "bad_number", 14: "field_count"}
    r11 = got[11]
    assert r11["status"] == "valid"
    assert (r11["loc"], r11["title"], r11["bedroom"], r11["bathroom"], r11["parking_space"]) == \
        (None, None, None, None, None)
    assert got[13]["loc"] == " Ikeja " and got[13]["price"] is None and got[13]["split"] == "test"
    summary = {r["file_name"]: r for r in
               g.csv.file_summary(classify_lines(df)).collect()}
    a = summary["a-train.csv"]
    assert (a["lines"], a["records"], a["rejected"], a["skipped"]) == (11, 3, 5, 3)
    assert a["repeated_lines"] == 1 and a["distinct_ids"] == 2


def test_ingest_job_processes_each_file_once(spark, small_dir):
    target = f"{checkpoint_root(spark)}/ingest-test-{uuid.uuid4().hex}"
    lines = read_raw(spark, small_dir, "listing_csv_lines")
    first = g.ingest_csv_files(spark, lines, target)
    assert first["files"] == lines.select("file_name").distinct().count()
    again = g.ingest_csv_files(spark, lines, target)
    assert again == {"files": 0, "records": 0, "rejected": 0}
    records = g.committed(spark, target, "records")
    assert records.count() == g.csv_ingest(spark, small_dir).count() == first["records"]
    assert g.committed(spark, target, "quarantine").count() == first["rejected"]


def test_merge_job_is_idempotent(spark, small_dir):
    target = f"{checkpoint_root(spark)}/merge-test-{uuid.uuid4().hex}"
    once = g.merge_csv_job(spark, small_dir, target).orderBy("id").collect()
    twice = g.merge_csv_job(spark, small_dir, target).orderBy("id").collect()
    assert once == twice
    assert len(once) == len({r["id"] for r in once})
    direct = g.merge_csv_into_train(spark, small_dir)
    assert direct.where(F.col("source") == "csv").count() == sum(r["source"] == "csv" for r in once)


def test_load_listings_rejects_overlapping_ids(spark, small_dir, tmp_path):
    train = read_raw(spark, small_dir, "house_train")
    test = read_raw(spark, small_dir, "house_test")
    clash = test.limit(3).withColumn("price", F.lit(1.0))
    bad = tmp_path / "bad"
    train.unionByName(clash).write.parquet(str(bad / "house_train.parquet"))
    test.write.parquet(str(bad / "house_test.parquet"))
    read_raw(spark, small_dir, "submission_template").write.parquet(
        str(bad / "submission_template.parquet"))
    with pytest.raises(ValueError):
        g.load_listings(spark, str(bad))


def test_empty_ids_and_very_long_fields(spark, tmp_path):
    """Made-up delivery: an empty id, an empty id with a field too many, a very long quoted title."""
    title = "a, \"\"b\"\" " * 20_000
    (tmp_path / "drop-1-train.csv").write_text("\n".join([
        "ID,loc,title,bedroom,bathroom,parking_space,price", ",Lekki,Flat,1,1,1,5", ",Lekki,Flat,1,1,1,5,6",
        f'7,Lekki,"{title}",1,1,1,5']))
    found = {r.line_no: r for r in classify_lines(read_csv_lines(spark, str(tmp_path))).collect()}
    assert [found[i].status for i in (1, 2, 3, 4)] == ["skipped", "rejected", "rejected", "valid"]
    assert (found[2].reason, found[3].reason) == ("bad_id", "field_count")
    assert found[4].title == title.replace('""', '"')


def test_file_summary_moves_no_texts(spark, small_dir, capsys):
    lines = spark.read.parquet(f"{small_dir}/listing_csv_lines.parquet")
    file_summary(classify_lines(lines)).explain("formatted")
    moved = [part for part in capsys.readouterr().out.split("\n\n") if ") Exchange\n" in part]
    assert moved and not any("text#" in part or "line#" in part for part in moved)
