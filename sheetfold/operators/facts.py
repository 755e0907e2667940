"""Operators over fact rows: choosing among releases, year rollups and package stamping."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.functions import round2, sum_exact


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], last: bool) -> DataFrame:
    rest = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ordering = F.struct(*order_cols)
    payload = F.struct(*[F.col(c) for c in rest])
    agg = F.max_by(payload, ordering) if last else F.min_by(payload, ordering)
    return df.groupBy(*keys).agg(agg.alias("_kept")).select(*keys, *[F.col(f"_kept.{c}").alias(c) for c in rest])


def dedup_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep, per key, the row that comes first in ``order`` (never an arbitrary row)."""
    return _pick(df, keys, order, last=False)


def dedup_last(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep, per key, the row that comes last in ``order``."""
    return _pick(df, keys, order, last=True)


def first_so_far(df: DataFrame, keys: Sequence[str], order: Sequence[str], step: str, last_step: int) -> DataFrame:
    """What :func:`dedup_first` would keep after every step up to ``last_step``, from one pass.

    ``step`` (a whole number) tells when a row arrived. The result has each key's first row among those
    that have arrived, for every step from the key's first one on. Rows of a key are reduced to one per step
    before they are ordered, so no task holds more of a key than there are steps.
    """
    rest = [c for c in df.columns if c not in (*keys, step)]
    best = F.min(F.struct(F.struct(*order).alias("order"), F.struct(*rest).alias("row")))
    arrived = df.groupBy(*keys, step).agg(best.alias("best"))
    by_step = Window.partitionBy(*keys).orderBy(step)
    until = F.coalesce(F.lead(step).over(by_step) - 1, F.lit(last_step))
    running = arrived.select(*keys, step, F.min("best").over(by_step).alias("best"), until.alias("until"))
    held = running.withColumn(step, F.explode(F.sequence(F.col(step), F.col("until"))))
    return held.select(*keys, step, *[F.col(f"best.row.{c}").alias(c) for c in rest])


def rollup_years(
    months: DataFrame,
    keys: Sequence[str],
    value: str = "value",
    complete_only: bool = True,
    rounded: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Sum month rows per ``keys`` and calendar year, dated 31 December.

    With ``complete_only`` a year needs all 12 distinct months. ``carry`` columns take the value
    of the year's earliest month. Sums are exact (decimal); ``rounded`` rounds half-even to 2.
    """
    year = F.year("PERIOD")
    total = sum_exact(F.col(value))
    aggs = [
        (round2(total) if rounded else total).alias(value),
        F.count_distinct(F.month("PERIOD")).alias("_months"),
    ] + [F.min_by(F.col(c), F.col("PERIOD")).alias(c) for c in carry]
    out = months.groupBy(*keys, year.alias("_year")).agg(*aggs)
    if complete_only:
        out = out.where(F.col("_months") == 12)
    return out.select(*keys, F.make_date(F.col("_year"), F.lit(12), F.lit(31)).alias("PERIOD"), value, *carry)


def stamp_package(df: DataFrame, load_date: dt.datetime, package_id: int, columns: Sequence[str]) -> DataFrame:
    """Add the audit columns and project to the mart's column order."""
    return df.withColumns(
        {"LOAD_DATE": F.lit(load_date).cast("timestamp_ntz"), "PACKAGE_ID": F.lit(package_id).cast("bigint")}
    ).select(*columns)


def next_package_id(loads: DataFrame, mart: str) -> int:
    """Highest package id loaded for ``mart`` plus one, or 1 for an empty mart."""
    row = loads.where(F.col("mart") == mart).agg(F.coalesce(F.max("package_id"), F.lit(0)) + 1).first()
    return int(row[0])


def default_load_date() -> dt.datetime:
    """The run's local wall-clock time to the second."""
    return dt.datetime.now().replace(microsecond=0)
