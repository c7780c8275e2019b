"""Parsing delivered CSV files held as a table of raw lines.

Each line is classified with built-in string and regex expressions only (no Python per row):

* ``skipped``  blank lines and repeated header lines;
* ``valid``    records whose quotes close, with the right field count, an all-digit ID and
               decimal (or missing) number fields;
* ``rejected`` everything else, with the first rule broken as the reason.

Lines of one file need no co-location: a line is classified on its own, and the only
cross-line rule (a record repeating the line before it) is a self-join on ``line_no``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.functions.missing import MISSING_TOKENS

# Header lines of delivered files, by kind.
TRAIN_HEADER = "ID,loc,title,bedroom,bathroom,parking_space,price"
TEST_HEADER = "ID,loc,title,bedroom,bathroom,parking_space"
TRAIN_SUFFIX = "-train.csv"

# One CSV field: a quoted field (doubled quotes inside) or unquoted text not starting with a quote.
# Possessive repeats keep the matcher from stacking up a frame for every character.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf'(?:{_QUOTED}|[^",][^,]*+|)'
LINE_PATTERN = rf"^{_FIELD}(?:,{_FIELD})*+$"
# Fields of a line that a comma was put before, so that an empty first field counts.
FIELD_PATTERN = rf",({_QUOTED}|[^,]*+)"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
ID_PATTERN = r"^[0-9]+$"

NUMBER_FIELDS = {"bedroom": 3, "bathroom": 4, "parking_space": 5, "price": 6}
STRING_FIELDS = {"loc": 1, "title": 2}


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of a folder's CSV files as ``line_id``, ``file_name``, ``line_no`` and ``line``.

    Files are read in parallel, large ones in parts. Line numbers count from 1 within a file.
    """
    lines = spark.read.text(folder, pathGlobFilter="*.csv").select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    in_part = F.row_number().over(Window.partitionBy("file_name", "part").orderBy("at"))
    sizes = lines.groupBy("file_name", "part").agg(F.count("*").alias("n"))
    order = Window.partitionBy("file_name").orderBy("part")
    before = sizes.select("file_name", "part", (F.sum("n").over(order) - F.col("n")).alias("before"))
    return lines.withColumn("in_part", in_part).join(before, ["file_name", "part"]).select(
        F.xxhash64("file_name", F.col("before") + F.col("in_part")).alias("line_id"), "file_name",
        (F.col("before") + F.col("in_part")).cast("int").alias("line_no"), "line")


def clean_text(line: Column) -> Column:
    """The line without a trailing carriage return and a leading byte order mark."""
    return F.regexp_replace(F.regexp_replace(line, r"\r$", ""), r"^\uFEFF", "")


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _number_ok(field: Column) -> Column:
    t = F.trim(field)
    return field.isNull() | t.isin(*MISSING_TOKENS) | t.rlike(DECIMAL_PATTERN)


def _number_value(field: Column) -> Column:
    t = F.trim(field)
    return F.when(t.isin(*MISSING_TOKENS), F.lit(None).cast("double")).otherwise(
        t.try_cast("double"))


def _string_value(field: Column) -> Column:
    return F.when(field.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(field)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``text``, ``split``, ``status`` ('valid', 'rejected', 'skipped'), ``reason`` and the
    typed listing fields (NULL unless valid) to a table of (line_id, file_name, line_no, line)."""
    text = clean_text(F.col("line"))
    is_train = F.col("file_name").endswith(TRAIN_SUFFIX)
    header = F.when(is_train, F.lit(TRAIN_HEADER)).otherwise(F.lit(TEST_HEADER))
    step = lines.select("*", text.alias("text"),
                        F.when(is_train, F.lit("train")).otherwise(F.lit("test")).alias("split"),
                        F.when(is_train, F.lit(7)).otherwise(F.lit(6)).alias("_width"),
                        header.alias("_header"))
    fields = F.transform(F.regexp_extract_all(F.concat(F.lit(","), "text"), F.lit(FIELD_PATTERN), 1), _unquote)
    step = step.withColumn("_f", fields)
    f = F.col("_f")
    skipped = (F.trim(F.col("text")) == "") | (F.col("text") == F.col("_header"))
    closed = F.col("text").rlike(LINE_PATTERN)
    count_ok = F.size(f) == F.col("_width")
    raw_id = F.get(f, 0)
    id_value = raw_id.try_cast("bigint")
    id_ok = raw_id.rlike(ID_PATTERN) & id_value.isNotNull()
    numbers_ok = F.lit(True)
    for name, i in NUMBER_FIELDS.items():
        cell = F.get(f, i)
        ok = _number_ok(cell) if name != "price" else (~is_train | _number_ok(cell))
        numbers_ok = numbers_ok & ok
    reason = (F.when(skipped, F.lit(None))
              .when(~closed, F.lit("unclosed_quote"))
              .when(~count_ok, F.lit("field_count"))
              .when(~id_ok, F.lit("bad_id"))
              .when(~numbers_ok, F.lit("bad_number")))
    status = (F.when(skipped, F.lit("skipped")).when(reason.isNotNull(), F.lit("rejected"))
              .otherwise(F.lit("valid")))
    step = step.select("*", status.alias("status"), reason.alias("reason"))
    valid = F.col("status") == "valid"
    typed = {"id": F.when(valid, id_value)}
    for name, i in STRING_FIELDS.items():
        typed[name] = F.when(valid, _string_value(F.get(f, i)))
    for name, i in NUMBER_FIELDS.items():
        value = _number_value(F.get(f, i))
        if name == "price":
            value = F.when(is_train, value)
        typed[name] = F.when(valid, value)
    return step.withColumns(typed).drop("_f", "_width", "_header")


def valid_records(classified: DataFrame) -> DataFrame:
    """Typed listing records of valid lines, repeated lines included."""
    return classified.where(F.col("status") == "valid").select(
        "file_name", "line_no", "split", "id", "loc", "title", "bedroom", "bathroom",
        "parking_space", "price")


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines as stored, with the first rule each breaks."""
    return classified.where(F.col("status") == "rejected").select(
        "line_id", "file_name", "line_no", "line", "reason")


def file_summary(classified: DataFrame) -> DataFrame:
    """Per file: lines, valid records, rejected and skipped lines, distinct ids, and valid records
    repeating the text of the line just before them."""
    # A digest stands for the text, so that the join sorts short rows however long the lines are.
    digest = F.unhex(F.sha2("text", 256))
    prev = classified.select("file_name", (F.col("line_no") + 1).alias("line_no"), digest.alias("_previous"))
    with_prev = classified.select("file_name", "line_no", "split", "status", "id", digest.alias("_own")).join(
        prev, ["file_name", "line_no"], "left")
    valid = F.col("status") == "valid"
    return with_prev.groupBy("file_name").agg(
        F.first("split").alias("split"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(valid).cast("bigint").alias("records"),
        F.count_if(F.col("status") == "rejected").cast("bigint").alias("rejected"),
        F.count_if(F.col("status") == "skipped").cast("bigint").alias("skipped"),
        F.count_distinct(F.when(valid, F.col("id"))).cast("bigint").alias("distinct_ids"),
        F.count_if(valid & (F.col("_own") == F.col("_previous"))).cast("bigint")
        .alias("repeated_lines"))
