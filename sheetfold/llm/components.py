"""Connected components of links, and comparisons of all members of a group in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetfold.operators.cells import BROADCAST_MAX_ROWS, broadcast_if_small, sized
from sheetfold.session import checkpoint_root

ANCHORS = 16  # members of a large group that meet all others


def saved(df: DataFrame) -> DataFrame:
    """The table computed once and kept in the shared checkpoint folder, without its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def component_ids(links: DataFrame) -> DataFrame:
    """id and component (smallest id reachable) for every id in the links ``a``, ``b``.

    Randomised contraction: each round replaces every id by the first of its neighbours in an order
    that changes with the round, and drops the links that fall together. The number of links
    shrinks by a constant factor, so rounds grow with the logarithm of the input. The first round
    uses the ids themselves, which ends the search at once where links lead to a smallest member.
    Only the links of each round are stored; the replacements follow from them.
    """
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long")).filter("a != b")
    links = saved(links.distinct())
    steps: list[DataFrame] = []
    while not steps or not links.isEmpty():
        salt = len(steps)

        def order(c, salt=salt):
            return F.struct((F.xxhash64(c, F.lit(salt)) if salt else F.lit(0)).alias("o"), c.alias("id"))

        both = links.union(links.select("b", "a"))
        near = both.groupBy("a").agg(F.min(order(F.col("b"))).alias("near"))
        step = near.select(F.col("a").alias("id"), F.least("near", order(F.col("a")))["id"].alias("to"))
        steps.append(step)
        moved = links.join(step.toDF("a", "x"), "a").join(step.toDF("b", "y"), "b").filter("x != y")
        links = saved(moved.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    found = steps[0]
    for step in steps[1:]:
        found = found.join(step.toDF("to", "next"), "to", "left").select("id", F.coalesce("next", "to").alias("to"))
    found = saved(found)
    smallest = found.groupBy("to").agg(F.min("id").alias("component"))
    return found.join(smallest, "to").select("id", "component")


def cells(members: DataFrame, group: str, weight: str, limit: int) -> DataFrame:
    """Deals the members of each group to cells, so that every two members meet in exactly one cell
    where their blocks differ or, within a block, in that block's own cell.

    A group whose weights add up to at most ``limit`` is one cell. A larger one is cut into blocks by
    a hash of the id, and each pair of blocks is a cell. Adds ``cell`` and ``side``: 0 or 1 for
    members of the first or second block, which are compared with each other; 2 for the members of
    one block, all of which are compared.
    """
    sizes = members.groupBy(group).agg(F.sum(weight).alias("_weight"), F.count("*").alias("_n")).filter("_n > 1")
    blocks = F.ceil(F.col("_weight") / limit).cast("int")
    dealt = members.join(sizes, group).withColumn("_blocks", blocks)
    dealt = dealt.withColumn("_own", F.pmod(F.xxhash64("id", F.lit(7)), F.col("_blocks")).cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    own, other = F.col("_own"), F.col("_other")
    side = F.when(own == other, 2).when(own < other, 0).otherwise(1)
    cell = F.xxhash64(group, F.least(own, other), F.greatest(own, other))
    return dealt.withColumns({"cell": cell, "side": side}).drop("_weight", "_n", "_blocks", "_own", "_other")


def by_cell(rows: DataFrame, key: str = "cell") -> DataFrame:
    """Rows of one key in one partition, one after the other, by id."""
    return rows.repartition(key).sortWithinPartitions(key, "id")


def joined_up(members: DataFrame, values: DataFrame, limit: int, compare: Callable, schema: str) -> DataFrame:
    """What ``compare`` finds among the members (id, group, weight) of each group, enough to join up all that link.

    A group whose weights add up to at most ``limit`` is compared whole. A larger one is cut into
    blocks by a hash of the id, and about 16 anchors join every block, which joins up most of it in
    linear space. Members that are not yet joined up with the largest part of their group then meet all
    members of the group. A link between two parts has at least one end among them, so none is missed.

    ``compare`` reads cell, late, id and the columns of ``values``, one cell after the other and anchors first,
    and returns links from similar rows ``a`` to the first row ``b`` that they are joined up with, which
    links with itself.
    """

    def compared(dealt: DataFrame) -> DataFrame:
        rows = dealt.join(values, "id").select("cell", "late", "id", *[c for c in values.columns if c != "id"])
        return saved(rows.repartition("cell").sortWithinPartitions("cell", "late", "id").mapInArrow(compare, schema))

    sizes = members.groupBy("group").agg(F.sum("weight").alias("_weight"), F.count("*").alias("_n")).filter("_n > 1")
    large = F.col("_weight") > limit
    blocks = F.when(large, F.ceil(F.least(2 * F.col("_weight") / limit, F.col("_n") / ANCHORS))).otherwise(1).cast("int")
    anchor = large & (F.pmod(F.xxhash64("group", "id", F.lit(1)), F.col("_n")) < ANCHORS)
    placed = saved(members.join(sizes, "group").select("id", "group", "weight", blocks.alias("_blocks"), (~anchor).alias("late")))
    places = F.when(F.col("late"), F.array(_block("_blocks"))).otherwise(F.sequence(F.lit(0), F.col("_blocks") - 1))
    dealt = placed.select("id", "group", "late", F.explode(places).alias("_block"))
    found = compared(dealt.select("id", "late", F.xxhash64("group", "_block").alias("cell")))

    divided = placed.filter("_blocks > 1").select("id", "group", "weight")
    if divided.isEmpty():
        return found
    rest, n = sized(_apart(divided, found, limit))
    if not n:
        return found
    # few as a rule: the values of all others then stay where they are
    return found.union(compared(F.broadcast(rest) if n <= BROADCAST_MAX_ROWS else rest))


def _block(number: str) -> F.Column:
    return F.pmod(F.xxhash64("id", "group"), F.col(number)).cast("int")


def _parts(links: DataFrame) -> DataFrame:
    """id and part of every linked member; links join up all members of a part, and may join up two parts.

    Each takes over the smallest of the rows it links with, twice. Nearly all that anchors join up is a few
    links apart, so this needs no search for whole components.
    """
    first = links.groupBy("a").agg(F.min("b").alias("to"))
    low = links.select("a", "b").join(first, "a").groupBy("b").agg(F.min("to").alias("low"))
    return links.select("a", "b").join(low, "b").groupBy(F.col("a").alias("id")).agg(F.min("low").alias("part"))


def _apart(members: DataFrame, links: DataFrame, limit: int) -> DataFrame:
    """Cells (id, cell) in which members that links do not join up with the largest part of their group
    meet all members of the group. Both are cut into blocks, and each pair of blocks is a cell."""
    parts = saved(members.join(_parts(links), "id", "left").withColumn("part", F.coalesce("part", "id")))
    sizes = parts.groupBy("group", "part").agg(F.count("*").alias("n"), F.sum("weight").alias("weight"))
    largest = F.max(F.struct("n", "part", "weight"))
    groups = sizes.groupBy("group").agg(largest.alias("main"), F.sum("weight").alias("all")).filter("all > main.weight")
    number = {"_blocks": F.col("all"), "_others": F.col("all") - F.col("main.weight")}
    groups = groups.select("group", F.col("main.part").alias("main"), *[F.ceil(2 * w / limit).cast("int").alias(c) for c, w in number.items()])
    placed = parts.join(broadcast_if_small(groups), "group")
    met = F.transform(F.sequence(F.lit(0), F.col("_others") - 1), lambda other: F.struct(_block("_blocks").alias("block"), other.alias("other")))
    meets = F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda block: F.struct(block.alias("block"), _block("_others").alias("other")))
    places = F.when(F.col("part") == F.col("main"), met).otherwise(F.array_union(met, meets))
    return placed.select("id", "group", F.explode(places).alias("at")).select("id", F.lit(True).alias("late"), F.xxhash64("group", "at", F.lit(2)).alias("cell"))


def runs(batches: Iterator[pa.RecordBatch], key: int = 0) -> Iterator[pa.Table]:
    """The rows of each key as a table; batches hold equal keys one after the other."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        bounds = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(bounds, bounds[1:], strict=False):
            if held and keys[a] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = keys[a]
    if held:
        yield pa.Table.from_batches(held)


def spanning_links(similar: np.ndarray) -> list[tuple[int, int]]:
    """Links (first row, other row) that join up all rows joined by a symmetric matrix."""
    left = np.ones(len(similar), bool)
    found = []
    for root in range(len(similar)):
        if not left[root]:
            continue
        left[root] = False
        reached = [root]
        while reached:
            near = np.flatnonzero(similar[reached.pop()] & left)
            left[near] = False
            reached.extend(near.tolist())
            found.extend((root, int(x)) for x in near)
    return found
