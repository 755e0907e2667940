"""Comparing a fresh mart with an earlier state: change feeds and upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetfold.functions import round2


def differs(a, b):
    """Values differ after half-even rounding to 2 decimals; null equals only null."""
    return ~round2(a).eqNullSafe(round2(b))


def change_feed(cur: DataFrame, prev: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Current rows that are new or changed against ``prev``, with a ``CHANGE`` column.

    Keys only in ``prev`` are not reported; equal inputs give no rows.
    """
    old = prev.select(*keys, *[F.col(v).alias(f"_old_{v}") for v in values], F.lit(True).alias("_seen"))
    joined = cur.join(old, list(keys), "left")
    changed = F.lit(False)
    for v in values:
        changed = changed | differs(F.col(v), F.col(f"_old_{v}"))
    kind = F.when(F.col("_seen").isNull(), F.lit("new")).when(changed, F.lit("changed"))
    return joined.withColumn("CHANGE", kind).where(F.col("CHANGE").isNotNull()).select(*cur.columns, "CHANGE")


def upsert(base: DataFrame, cur: DataFrame, keys: Sequence[str], values: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """Merge ``cur`` into ``base`` by key: inserted, updated (values differ) or kept, in a ``source`` column.

    ``carry`` columns (such as the package id) travel with whichever side supplies the values.
    """
    cols = [*values, *carry]
    b = base.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in cols], F.lit(True).alias("_in_b"))
    c = cur.select(*keys, *[F.col(x).alias(f"_c_{x}") for x in cols], F.lit(True).alias("_in_c"))
    j = b.join(c, list(keys), "full")
    changed = F.lit(False)
    for v in values:
        changed = changed | differs(F.col(f"_b_{v}"), F.col(f"_c_{v}"))
    source = (
        F.when(F.col("_in_b").isNull(), F.lit("inserted"))
        .when(F.col("_in_c").isNull(), F.lit("kept"))
        .when(changed, F.lit("updated"))
        .otherwise(F.lit("kept"))
    )
    take_cur = source.isin("inserted", "updated")
    return j.select(
        *keys, *[F.when(take_cur, F.col(f"_c_{x}")).otherwise(F.col(f"_b_{x}")).alias(x) for x in cols],
        source.alias("source"),
    )
