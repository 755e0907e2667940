"""Quality rules: per-document text statistics and the frequency of lines across a host's documents.

A line that many documents of one host carry is page furniture (a menu, a notice, a footer). Such
lines are removed, and a document of which little is left is rejected. Exact copies of a text count
as one document, so they alone never make a line furniture; finding copies is left to deduplication.

Everything is a DataFrame expression. Null or empty texts have no words and fail the base rules.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetfold.llm.components import saved

SPACE = r"\x20\x09-\x0D"
WINDOW = 5


def _words(text: Column) -> Column:
    return F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, wherever the optimizer moves the expression."""
    return F.transform(F.array(value), use)[0]


def _windows(hashes: Column) -> Column:
    """A hash for each run of five words."""
    windows = F.transform(hashes, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, WINDOW))))
    return F.slice(windows, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))


def _covered(ordered: Column) -> Column:
    """Words under the windows that are found twice or more; ``ordered`` sorts (hash, place) of all windows."""
    before = F.concat(F.array(F.lit(None)), ordered)
    after = F.slice(ordered, 2, F.size(ordered))
    zipped = F.arrays_zip(ordered.alias("a"), before.alias("b"), after.alias("c"))
    twice = F.filter(
        zipped, lambda x: x["a"].isNotNull() & (x["a"]["h"].eqNullSafe(x["b"]["h"]) | x["a"]["h"].eqNullSafe(x["c"]["h"]))
    )
    # In text order, each window adds the words up to the next one, at most five.
    return F.aggregate(
        F.sort_array(F.transform(twice, lambda x: x["a"]["i"])),
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(i - s["last"], F.lit(WINDOW))).alias("n")),
        lambda s: s["n"],
    )


def _repeated_words(words: Column) -> Column:
    """Words inside the 5-word windows that a text holds twice or more, the first time included."""

    def count(windows: Column) -> Column:
        placed = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        repeats = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(repeats, _with(F.sort_array(placed), _covered)).otherwise(0)

    return _with(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: _with(_windows(hashes), count))


def text_statistics(docs: DataFrame, max_repeated_percent: int = 20, min_words: int = 10) -> DataFrame:
    """doc_id with word, symbol and repetition counts, and ``base_failed`` for texts too short or repetitive."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    counted = (
        docs.select("doc_id", text.alias("text"), _words(text).alias("words"), lines.alias("lines"))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.aggregate("words", F.lit(0), lambda a, w: a + F.length(w)).cast("long").alias("word_chars"),
            F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        )
    )
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")
    return counted.withColumn("base_failed", (F.col("n_words") < min_words) | too_repetitive)


def _normalised(line: Column) -> Column:
    """Lower case, digits alike, single spaces: what makes two lines the same to a reader."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"\d+", "0"), f"[{SPACE}]+", " "))


def document_lines(docs: DataFrame) -> DataFrame:
    """One row per line of a document: host, hash of the text, place, hash of the normalised line and its words."""
    lines = F.filter(
        F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), _normalised), lambda x: x != ""
    )
    placed = F.transform(
        lines,
        lambda x, i: F.struct(i.alias("place"), F.xxhash64(x).alias("line"), F.size(F.split(x, " ")).alias("words")),
    )
    exploded = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("host"), F.xxhash64("text").alias("copy"), F.explode(placed).alias("x")
    )
    return exploded.select("doc_id", "host", "copy", "x.*")


def frequent_lines(lines: DataFrame, max_docs: int) -> DataFrame:
    """Lines of a host that more than ``max_docs`` documents with different texts carry.

    Counted in two steps, so that a line of a third of all documents is summed before it moves.
    """
    once = lines.select("host", "line", "copy").distinct()
    return once.groupBy("host", "line").agg(F.count("*").alias("n")).filter(F.col("n") > max_docs).select("host", "line")


def line_verdicts(docs: DataFrame, max_docs: int = 50) -> DataFrame:
    """doc_id, hashes of its frequent lines and the words in them, for documents that have any."""
    lines = document_lines(docs)
    return (
        lines.join(frequent_lines(lines, max_docs), ["host", "line"])
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("place", "line", "words")).alias("lines"))  # a repeated row adds nothing
        .select(
            "doc_id",
            F.aggregate("lines", F.lit(0), lambda n, x: n + x["words"]).alias("frequent_words"),
            F.array_distinct(F.transform("lines", lambda x: x["line"])).alias("frequent"),
        )
    )


def judge(docs: DataFrame, max_docs: int = 50, min_left: float = 0.3, min_words: int = 10) -> DataFrame:
    """Text statistics with ``kept``: the base rules hold, and enough text is left without frequent lines."""
    judged = text_statistics(docs, min_words=min_words).join(line_verdicts(docs, max_docs), "doc_id", "left")
    left = F.col("n_words") - F.coalesce("frequent_words", F.lit(0))
    depleted = (left < min_words) | (left < min_left * F.col("n_words"))
    return judged.withColumn("frequent_words", F.coalesce("frequent_words", F.lit(0)).cast("long")).withColumn(
        "kept", ~F.col("base_failed") & ~depleted
    )


def keep_good(docs: DataFrame, **limits) -> DataFrame:
    """The kept documents with their frequent lines removed from the text and ``n_chars`` counted anew."""
    verdicts = saved(judge(docs, **limits).select("doc_id", "kept", "frequent")).filter("kept").dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("_id"), F.col("frequent").alias("_lines"))
    kept = docs.join(verdicts, docs["doc_id"] == verdicts["_id"])
    lines = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("_lines", F.xxhash64(_normalised(x))))
    text = F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join(lines, "\n"))
    return kept.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)
