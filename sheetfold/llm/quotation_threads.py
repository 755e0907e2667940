"""Rebuilds conversations from messages that quote each other.

The lines of a message are sorted by quote level (``>``, ``>>``, ...). The passage of the first level
is what the message answers. Its normalised hash is joined with the hashes of the unquoted texts of
earlier messages, at best together with all deeper levels, which a full quotation repeats. Of several
equal originals the latest one before the reply is taken. A message that quotes only parts is joined by
single paragraphs, and answers the original that holds most of them. Following the replies gives each message its
conversation and its place in it, and its text is kept without quotes.

Everything is a DataFrame expression. A text that very many messages share is never one task: the
latest original is sought in blocks of messages, and only each block's last one is carried on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.llm.components import saved

MARK = r"^[\s>]*>\s*"
INTRODUCTION = r"(?i)^.*(?:wrote|schrieb|écrit|escribió)\s*:\s*$"


def _passage(lines: Column, level: Column) -> Column:
    return F.trim(F.array_join(F.transform(F.filter(lines, lambda x: x["level"] == level), lambda x: x["text"]), "\n"))


def _normalised(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _paragraphs(lines: Column, level: int) -> Column:
    """Hashes of the paragraphs of one level, which end at blank lines and at lines of other levels."""
    text = F.array_join(F.transform(lines, lambda x: F.when(x["level"] == level, x["text"]).otherwise("")), "\n")
    parts = F.filter(F.transform(F.split(text, r"\n\s*\n"), _normalised), lambda x: x != "")
    return F.array_distinct(F.transform(parts, lambda x: F.xxhash64(F.lit(2), x)))


def quote_levels(messages: DataFrame) -> DataFrame:
    """Adds ``own``, the unquoted text, and ``quotes``, the passages of the first level and of all deeper ones that occur.

    ``own_parts`` and ``quoted_parts`` are the paragraphs of the unquoted text and of the first level.
    """
    lines = F.transform(
        F.filter(F.split(F.coalesce("text", F.lit("")), "\r?\n"), lambda x: ~x.rlike(INTRODUCTION)),
        lambda x: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(x, MARK, 0), "[^>]", "")).alias("level"),
            F.regexp_replace(x, MARK, "").alias("text"),
        ),
    )
    parsed = messages.withColumn("_lines", lines)
    deeper = F.array_distinct(F.filter(F.transform("_lines", lambda x: x["level"]), lambda level: level > 0))
    levels = F.when(F.size(deeper) > 0, F.array_sort(F.array_union(F.array(F.lit(1)), deeper))).otherwise(deeper)
    quotes = F.transform(levels, lambda level: _passage(F.col("_lines"), level))
    parts = {"own_parts": _paragraphs(F.col("_lines"), 0), "quoted_parts": _paragraphs(F.col("_lines"), 1)}
    return parsed.withColumns({"own": _passage(F.col("_lines"), F.lit(0)), "quotes": quotes} | parts).drop("_lines")


def latest_before(originals: DataFrame, replies: DataFrame, width: int) -> DataFrame:
    """``id``, ``kind`` and ``parent`` of every reply (key, kind, id) that an earlier original (key, id) matches."""
    none = F.lit(None).cast("long")
    events = originals.select("key", F.col("id").alias("at"), F.col("id").alias("original"), F.lit(None).cast("int").alias("kind")).union(
        replies.select("key", "id", none, "kind")
    )
    events = events.withColumn("block", F.floor(F.col("at") / width))
    inside = Window.partitionBy("key", "block").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("key", "block").agg(F.max("original").alias("last")).select("key", "block", F.max("last").over(before).alias("carried"))
    near = events.withColumn("near", F.max("original").over(inside)).filter("kind is not null")
    found = near.join(carried, ["key", "block"]).withColumn("parent", F.coalesce("near", "carried"))
    return found.filter("parent is not null").select(F.col("at").alias("id"), "kind", "parent")


def roots(parents: DataFrame) -> DataFrame:
    """``thread_id`` and ``depth`` of every id, from ``id`` and ``parent`` (null for the first message).

    Each round doubles the distance that a message looks back, so rounds grow with the logarithm of
    the longest conversation. Messages that have found their first one take no part in later rounds, so one
    very long conversation costs the others nothing.
    """
    known = saved(parents.select("id", F.coalesce("parent", "id").alias("up"), F.col("parent").isNotNull().cast("int").alias("depth")))
    found, looking = known.filter("depth = 0"), known.filter("depth > 0")
    while not looking.isEmpty():
        above = found.union(looking).select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        moved = saved(
            looking.join(above, "up").select("id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), (F.col("more") == 0).alias("done"))
        )
        found, looking = found.union(moved.filter("done").drop("done")), moved.filter("not done").drop("done")
    return found.select("id", F.col("up").alias("thread_id"), "depth")


def most_quoted(parsed: DataFrame, candidates: DataFrame) -> DataFrame:
    """``id`` and ``parent``: of the candidates, the one that holds most of the quoted paragraphs, at best the latest."""
    held = candidates.join(parsed.select("id", "quoted_parts"), "id").join(
        parsed.select(F.col("id").alias("parent"), "own_parts"), "parent"
    )
    rank = F.struct(F.size(F.array_intersect("quoted_parts", "own_parts")).alias("n"), F.col("parent"))
    return held.groupBy("id").agg(F.max(rank)["parent"].alias("parent"))


def link_quotations(messages: DataFrame, width: int = 1 << 20) -> DataFrame:
    """One row per message id: thread_id, depth, parent_id and text without quotes.

    ``id`` grows with the time of sending; ``width`` is the range of ids in one block. Ordered by
    thread_id, depth and id, a conversation reads as it was written. Messages that quote nothing
    known begin a conversation. Null texts count as empty; empty texts are never matched. Rows that
    repeat an id are one message, with the text that sorts first; rows without an id are left out.
    """
    single = messages.filter("id is not null").groupBy(F.col("id").cast("long").alias("id")).agg(F.min("text").alias("text"))
    parsed = saved(quote_levels(single).withColumns({"own_key": _normalised(F.col("own")), "quoted": F.transform("quotes", _normalised)}))
    # Kind 0 compares the passage and all deeper ones, kind 1 the passage alone, each further kind one paragraph.
    filled = F.filter("quoted", lambda x: x != "")
    keys = F.array(
        F.struct(F.lit(0).alias("kind"), F.xxhash64(F.lit(0), F.concat(F.array("own_key"), filled)).alias("key")),
        F.struct(F.lit(1).alias("kind"), F.xxhash64(F.lit(1), F.array("own_key")).alias("key")),
    )
    sought = F.array(
        F.struct(F.lit(0).alias("kind"), F.xxhash64(F.lit(0), filled).alias("key")),
        F.struct(F.lit(1).alias("kind"), F.xxhash64(F.lit(1), F.slice("quoted", 1, 1)).alias("key")),
    )
    keys = F.concat(keys, F.transform("own_parts", lambda x: F.struct(F.lit(2).alias("kind"), x.alias("key"))))
    sought = F.concat(sought, F.transform("quoted_parts", lambda x, i: F.struct((i + 2).alias("kind"), x.alias("key"))))
    originals = parsed.filter("own_key != ''").select("id", F.explode(keys).alias("k")).select("id", "k.key")
    replies = parsed.filter("size(quoted) > 0 and quoted[0] != ''").select("id", F.explode(sought).alias("k")).select("id", "k.*")
    found = saved(latest_before(originals, replies, width))
    whole = found.filter("kind < 2").groupBy("id").agg(F.min_by("parent", "kind").alias("parent"))
    candidates = found.filter("kind >= 2").select("id", "parent").distinct().join(whole, "id", "left_anti")
    matches = whole.union(most_quoted(parsed, candidates))
    linked = parsed.select("id", F.col("own").alias("text")).join(matches, "id", "left")
    return linked.join(roots(linked.select("id", "parent")), "id").select(
        F.col("id").alias("message_id"), "thread_id", "depth", F.col("parent").alias("parent_id"), "text"
    )
