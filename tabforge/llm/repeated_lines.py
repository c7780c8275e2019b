"""Removal of passages of lines that repeat across a corpus.

What is looked up elsewhere are chunks of two lines in a row, at every line, and single lines that have
``min_words`` words by themselves. A passage is therefore found from its first to its last line,
whatever stands around it, while lines that other documents have apart from each other stay. Lines that repeat stay in the document with the smallest
id, at their first place, and go everywhere else. Short repeats, such as a heading or a licence
line, stay: what goes is a run of repeated lines with ``min_words`` words in all. Blank lines do not
end a run, and go with the line before them.

Everything is a DataFrame expression. Lines are compared by their SHA-256 digests; texts themselves
are shuffled only where a document changes.

Missing and empty texts stay as they are. A missing id counts as larger than all others. Rows that
share an id, repeated rows among them, never give way to each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tabforge.session import stored

BLANKS = r"[\x20\x09-\x0D]+"
#: A newline before a line that has words.
NEXT_LINE = r"\n(?=[\x20\x09\x0B-\x0D]*+[^\x20\x09-\x0D])"


def _let(value: Column, body) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def line_chunks(text: Column) -> Column:
    """The text's chunks in order, each with its text, its line's digest and number of words.

    A chunk is a line and the blank lines after it; blank lines at the start are one of their own.
    Joined by newlines the chunks give the text again.
    """
    def chunk(part: Column) -> Column:
        return _let(F.substring_index(part, "\n", 1), lambda line: F.struct(
            part.alias("text"), F.unhex(F.sha2(line, 256)).alias("digest"),
            F.size(F.filter(F.split(line, BLANKS), lambda w: w != "")).alias("words")))

    return F.transform(F.split(text, NEXT_LINE, -1), chunk)


def _comparable(chunks: Column, min_words: int) -> Column:
    """What is looked up elsewhere: every two lines in a row, and lines that are a passage by themselves."""
    def at(chunk: Column, i: Column) -> Column:
        def line(of: Column, place: Column) -> Column:
            return F.struct(place.alias("place"), of["words"].alias("words"))

        before = F.get(chunks, i - 1)
        alone = F.when(chunk["words"] >= min_words, F.struct(
            chunk["digest"].alias("digest"), F.array(line(chunk, i)).alias("lines")))
        pair = F.when(before["words"] > 0, F.struct(
            F.unhex(F.sha2(F.concat(before["digest"], chunk["digest"]), 256)).alias("digest"),
            F.array(line(before, i - 1), line(chunk, i)).alias("lines")))
        return F.array_compact(F.array(alone, pair))

    return F.flatten(F.transform(chunks, at))


def repeated_chunks(docs: DataFrame, min_words: int) -> DataFrame:
    """``doc_id``, ``text_key``, and the places and words of the chunks that have to go."""
    found = stored(docs.select(
        "doc_id", F.xxhash64("text").alias("text_key"),
        F.explode(_let(line_chunks(F.col("text")), lambda chunks: _comparable(chunks, min_words))
                  ).alias("part")).select("doc_id", "text_key", "part.*"), "repeated-lines")
    first = (found.groupBy("digest").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id"))
             .where("n > 1").drop("n"))
    copies = found.join(first, "digest").select(
        "doc_id", "text_key", "digest", "lines",
        F.coalesce(F.col("first_id") < F.col("doc_id"), F.col("first_id").isNotNull()).alias("later"))
    start = F.col("lines")[0]["place"]
    again = F.rank().over(W.partitionBy("doc_id", "text_key", "digest").orderBy(start)) > 1
    in_doc = W.partitionBy("doc_id", "text_key")
    gone = (copies.withColumn("again", again).where("later OR again")
            .select("doc_id", "text_key", F.inline("lines")).distinct()
            .withColumn("run", F.col("place") - F.row_number().over(in_doc.orderBy("place")))
            .withColumn("run_words", F.sum("words").over(W.partitionBy("doc_id", "text_key", "run")))
            .where(F.col("run_words") >= min_words))
    return gone.groupBy("doc_id", "text_key").agg(
        F.collect_set("place").alias("places"), F.sum("words").alias("removed_words"))


def without_repeated_lines(docs: DataFrame, min_words: int = 40) -> DataFrame:
    """``row`` (the given columns, with the text that is left) and ``removed_words`` per document."""
    gone = repeated_chunks(docs.select("doc_id", "text"), min_words)
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("text").alias("key"))
    left = _let(line_chunks(F.col("row.text")), lambda chunks: F.array_join(F.filter(
        chunks, lambda c, i: ~F.array_contains("places", i))["text"], "\n"))
    return rows.join(gone, F.col("row.doc_id").eqNullSafe(gone.doc_id) & (rows.key == gone.text_key),
                     "left").select(
        F.when(F.col("places").isNull(), F.col("row"))
        .otherwise(F.col("row").withField("text", left)).alias("row"),
        F.coalesce("removed_words", F.lit(0)).alias("removed_words"))
