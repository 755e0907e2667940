"""Replay of all monthly runs: the packages that each mart would hold had it been loaded every month.

Reports are read once. A run sees the files landed until its month, so what it loads per key is the best
release so far; that is followed over the months instead of running one load for each of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.operators.facts import first_so_far
from sheetfold.plans import agri, industry, total
from sheetfold.session import scratch_dir
from sheetfold.sinks.staging import Scratch
from sheetfold.sinks.warehouse import write_package
from sheetfold.sources.tables import Inputs

COLUMNS = ["mart", "run_month", "PACKAGE_ID", "TYPE", "TYPE_DESCRIPTION", "PERIOD", "PERIOD_TYPE", "amount", "rate"]
SCHEMA = (
    "mart string, run_month date, PACKAGE_ID bigint, TYPE int, TYPE_DESCRIPTION string, PERIOD date, PERIOD_TYPE string, "
    "amount double, rate double"
)
KEY = ["TYPE", "PERIOD", "PERIOD_TYPE"]


def run_months(landed: DataFrame) -> list[dt.date]:
    """The calendar months in which files landed, in order; at most twelve a year reach the driver."""
    months = landed.select(F.to_date(F.date_trunc("month", "landed_at")).alias("month")).distinct()
    return sorted(r["month"] for r in months.where("month is not null").collect())


def _agri_runs(facts: DataFrame, codes: DataFrame, last: int) -> DataFrame:
    chosen = first_so_far(facts, ["TYPE", "PERIOD"], ["file_rank", "file_id"], "run", last)
    named = chosen.join(F.broadcast(agri.agri_codes(codes).drop("label")), "TYPE")
    months = named.select("run", "TYPE", "TYPE_DESCRIPTION", "PERIOD", F.lit("month").alias("PERIOD_TYPE"),
                          F.col("value").alias("AGRICULTURAL_INDUSTRY"))
    years = agri.agri_years(months, keys=("run", "TYPE"))
    return months.unionByName(years).withColumnRenamed("AGRICULTURAL_INDUSTRY", "amount")


def monthly_backfill(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild every monthly package of the three marts and write them to ``{warehouse}/backfill``.

    A run gives the rows of the three loads over the files landed in its month or earlier. Packages are
    numbered from 1 per mart, from its first run with rows. Each is a partition of its own that a rerun
    replaces, so a run repeated after a stop neither doubles nor loses a package.
    """
    t = Inputs(spark, base)
    target = f"{(warehouse or scratch_dir(spark, 'backfill')).rstrip('/')}/backfill"
    months = run_months(t.landed_files)
    if not months:
        return spark.createDataFrame([], SCHEMA)
    runs = F.broadcast(spark.createDataFrame(list(enumerate(months, 1)), "run int, run_month date"))
    landed = t.landed_files.select("file_id", F.to_date(F.date_trunc("month", "landed_at")).alias("run_month"))
    arrival = landed.join(runs, "run_month").select("file_id", "run")
    last, codes = len(months), t.series_codes

    with Scratch(spark, "backfill-facts") as scratch:

        def facts(name: str, rows: DataFrame) -> DataFrame:
            """The rows of every file with the run that sees it first."""
            return scratch.stage(rows.join(arrival, "file_id"), name)

        agri_facts = facts("agri", agri.agri_file_facts(agri.read_agri(t.sheet_cells, agri.agri_files(t.landed_files)), codes))
        report = industry.read_industry(t.sheet_cells, industry.industry_files(t.landed_files))
        industry_facts = facts("industry", industry.industry_file_facts(report, codes))
        report = total.read_total(t.sheet_cells, total.total_files(t.landed_files))
        total_facts = facts("total", total.total_fan_out(report, codes).withColumn("PERIOD_TYPE", F.lit("month")))

        rows = {
            agri.MART: _agri_runs(agri_facts, codes, last),
            industry.MART: first_so_far(industry_facts, KEY, ["file_rank", "file_id"], "run", last).withColumnRenamed("value", "amount"),
            total.MART: first_so_far(total_facts, KEY, ["file_rank", "file_id", "col"], "run", last),
        }
        every = None
        for mart, found in rows.items():
            found = found.withColumn("mart", F.lit(mart))
            every = found if every is None else every.unionByName(found, allowMissingColumns=True)
        every = scratch.stage(every, "runs")
        first = F.broadcast(every.groupBy("mart").agg(F.min("run").alias("first")))  # one row for each mart
        numbered = every.join(first, "mart").join(runs, "run").withColumn("PACKAGE_ID", (F.col("run") - F.col("first") + 1).cast("bigint"))
        packages = numbered.select(COLUMNS).repartition("mart", "PACKAGE_ID")
        write_package(packages, target, ["mart", "PACKAGE_ID"])
    return spark.read.schema(SCHEMA).parquet(target).select(COLUMNS)
