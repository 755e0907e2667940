"""Removal of lines that many documents hold, wherever they come from.

Hashes of all lines are range-partitioned and sorted by line, document and place. The first line of each
document is then found in passing, and a very common line spreads over as many partitions as it needs.
What comes back per document is a bitmap of the lines to keep, compressed to the runs of lines that it
keeps; texts never take part in the counting.

Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.sinks.staging import stage

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _lower(text: Column) -> Column:
    """A-Z in lower case; other letters stay."""
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def _identity(docs: DataFrame) -> list[Column]:
    """What makes rows one document: their id and text."""
    return [F.col("doc_id"), F.hash("text").alias("copy")]


def line_places(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """doc_id, copy, place and line (a hash) of every line with ``min_chars`` characters between its blanks."""
    keys = F.transform(_lines(_lower("text")), lambda x, i: F.struct(i.alias("place"), F.btrim(x, F.lit(BLANKS)).alias("key")))
    long_enough = F.filter(keys, lambda x: F.length(x["key"]) >= max(min_chars, 1))
    hashed = F.transform(long_enough, lambda x: F.struct(x["place"], F.xxhash64(x["key"]).alias("line")))
    return docs.select(*_identity(docs), F.inline(hashed))


def common_places(places: DataFrame, min_docs: int) -> DataFrame:
    """The given places whose line stands in at least ``min_docs`` documents.

    A common line may fill many partitions. They are counted apart and then told the sum, so no task ever
    gets more of one line than the range partitioning gave it.
    """
    order = ["line", "doc_id", "copy"]
    ranged = places.repartitionByRange(*order).sortWithinPartitions(*order, "place")
    nth = F.row_number().over(Window.partitionBy(*order).orderBy("place"))
    ranged = stage(ranged.select("*", (nth == 1).alias("first"), F.spark_partition_id().alias("part")), "lines")
    counted = ranged.filter("first").groupBy("line", "part").agg(F.count("*").alias("n"))
    common = counted.groupBy("line").agg(F.sum("n").alias("n"), F.collect_list("part").alias("parts"))
    common = common.filter(F.col("n") >= min_docs).select("line", F.explode("parts").alias("part"))
    return ranged.join(common, ["line", "part"], "left_semi").select("doc_id", "copy", "place")


def _runs(dropped: Column, n_lines: Column) -> Column:
    """Runs (start, length) of the lines between the dropped ones, whose places are in order."""
    before = F.concat(F.array(F.lit(-1)), dropped)
    after = F.concat(dropped, F.array(n_lines))
    gaps = F.zip_with(before, after, lambda a, b: F.struct((a + 1).alias("start"), (b - a - 1).alias("length")))
    return F.filter(gaps, lambda run: run["length"] > 0)


def with_kept_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """doc_id, text, n_lines, n_dropped and ``keep``: runs (start, length) of the lines that stay.

    Lines end at each line feed. They are compared without the blanks around them and with A-Z in lower
    case; a line with fewer than ``min_chars`` characters left always stays. A null or empty text is one
    empty line. Rows that repeat an id with the same text count as one document and each get its runs; other
    texts under that id, or under none, are documents of their own. Other columns are neither read nor
    returned.
    """
    dropped = common_places(line_places(docs, min_chars), min_docs)
    dropped = dropped.groupBy("doc_id", "copy").agg(F.sort_array(F.collect_set("place")).alias("dropped"))
    given = docs.select(*_identity(docs), "text", F.size(_lines(F.col("text"))).alias("n_lines")).alias("given")
    same = F.col("given.doc_id").eqNullSafe(F.col("lost.doc_id")) & (F.col("given.copy") == F.col("lost.copy"))
    lost = F.coalesce("lost.dropped", F.array().cast("array<int>"))
    return given.join(dropped.alias("lost"), same, "left").select(
        "given.doc_id",
        "text",
        F.col("n_lines").cast("long"),
        F.size(lost).cast("long").alias("n_dropped"),
        _runs(lost, F.col("n_lines")).alias("keep"),
    )


def kept_text(text: Column, keep: Column) -> Column:
    """The text with only the lines in ``keep``, joined by line feeds."""

    def kept(lines: Column) -> Column:
        return F.flatten(F.transform(keep, lambda run: F.slice(lines, run["start"] + 1, run["length"])))

    # As an element of an array, the text is split once and not once for every run.
    return F.array_join(F.transform(F.array(_lines(text)), kept)[0], "\n")
