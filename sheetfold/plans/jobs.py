"""Scheduled jobs with their side effects: build a mart, validate it, write it, record rejects.

Every job stages its result once in the shared checkpoint folder, so validating and writing read
the same rows and never recompute the plan. Only small counts reach the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sheetfold import reports
from sheetfold.operators.cells import ReportSheets
from sheetfold.operators.facts import default_load_date, next_package_id
from sheetfold.plans import agri, industry, layout, total, warehouse
from sheetfold.sinks.files import read_csv, read_snapshot, write_csv, write_snapshot
from sheetfold.sinks.staging import Scratch, stage
from sheetfold.sinks.storage import exists
from sheetfold.sinks.warehouse import append_rows, judge_rows, max_package_id, write_package
from sheetfold.session import scratch_dir
from sheetfold.sources.tables import Inputs

MART_SCHEMAS = {
    agri.MART: "LOAD_DATE timestamp_ntz, PACKAGE_ID bigint, TYPE int, TYPE_DESCRIPTION string, "
               "AGRICULTURAL_INDUSTRY double, PERIOD date, PERIOD_TYPE string",
    industry.MART: "LOAD_DATE timestamp_ntz, TYPE int, TYPE_DESCRIPTION string, PERIOD date, PERIOD_TYPE string, "
                   "ISSUED_LOAN_SUM double, PACKAGE_ID bigint",
    total.MART: "LOAD_DATE timestamp_ntz, PACKAGE_ID bigint, TYPE int, TYPE_DESCRIPTION string, "
                "ISSUED_MONTH_KZT double, RATE_PERCENTAGE double, PERIOD date",
}
AMOUNT = {agri.MART: "AGRICULTURAL_INDUSTRY", industry.MART: "ISSUED_LOAN_SUM", total.MART: "ISSUED_MONTH_KZT"}


EXPORT_SCHEMA = (
    "mart string, package_id bigint, load_date timestamp_ntz, type int, type_description string, period date, "
    "period_type string, amount double, rate_percentage double"
)


class EmptyLoad(RuntimeError):
    """A load produced no rows where the mart requires some."""


@dataclass
class LoadResult:
    mart: str
    status: str
    package_id: int | None
    n_loaded: int
    n_rejected: int
    n_skipped_files: int
    message: str = ""


def constraint_rules(mart: str) -> dict:
    """Constraints every warehouse row must meet."""
    amount = F.col(AMOUNT[mart])
    rules = {
        "null_amount": amount.isNull() | F.isnan(amount),
        "not_month_end": F.col("PERIOD") != F.last_day("PERIOD"),
        "null_type": F.col("TYPE").isNull(),
    }
    if mart == total.MART:
        rules["nan_rate"] = F.coalesce(F.isnan("RATE_PERCENTAGE"), F.lit(False))
    return rules


@dataclass(frozen=True)
class Mart:
    """The steps that build one mart: which reports, what to read of them, the package, what was rejected."""

    files: Callable[[DataFrame], DataFrame]
    read: Callable[..., ReportSheets]
    package: Callable[..., DataFrame]
    rejects: Callable[[ReportSheets, DataFrame], DataFrame]


MARTS = {
    agri.MART: Mart(agri.agri_files, agri.read_agri, agri.agri_package, layout.agri_rejects),
    industry.MART: Mart(industry.industry_files, industry.read_industry, industry.industry_package, layout.industry_rejects),
    total.MART: Mart(total.total_files, total.read_total, total.total_package, layout.total_rejects),
}


def run_load(spark: SparkSession, base: str, mart: str, warehouse_dir: str,
             load_date: dt.datetime | None = None) -> LoadResult:
    """Build the next package of ``mart`` and append it to ``{warehouse_dir}/{mart}``.

    The package id continues both the loaded history (``mart_loads``) and the target folder.
    agri and total fail when nothing results (total also when no report matches); industry
    skips the write. Rejected cells and skipped files go to ``{warehouse_dir}/rejects``. The cells are
    staged once for the package and the rejects, and removed at the end; rows are counted as they are written.
    """
    t = Inputs(spark, base)
    load_date = load_date or default_load_date()
    target = f"{warehouse_dir.rstrip('/')}/{mart}"
    steps = MARTS[mart]
    with Scratch(spark, f"load-{mart}") as scratch:
        report = steps.read(t.sheet_cells, steps.files(t.landed_files), scratch)
        if mart == total.MART and report.files.isEmpty():
            raise EmptyLoad("no report link matches the total mart")
        package_id = max(next_package_id(t.mart_loads, mart), max_package_id(spark, target) + 1)
        built = judge_rows(steps.package(report, t.series_codes, load_date, package_id), constraint_rules(mart))
        rows = Observation(f"{mart} rows")
        good = F.col("reason").isNull()
        staged = scratch.stage(built.observe(rows, F.count_if(good).alias("good"), F.count_if(~good).alias("bad")), "package")
        if not rows.get["good"]:
            if mart == industry.MART:
                return LoadResult(mart, "skipped", None, 0, rows.get["bad"], 0, "no rows, write skipped")
            raise EmptyLoad(f"no {mart} rows resulted")
        write_package(staged.where(good).drop("reason"), target)

        bad_rows = staged.where(~good).select(
            F.lit(mart).alias("mart"), F.lit("row").alias("scope"), F.col("PERIOD").cast("string").alias("text"), "reason"
        )
        rejected = steps.rejects(report, t.series_codes).unionByName(bad_rows, allowMissingColumns=True)
        found = Observation(f"{mart} rejects")
        of_file = F.col("scope") == "file"
        counts = F.count_if(~of_file).alias("cells"), F.count_if(of_file).alias("files")
        append_rows(rejected.withColumn("package_id", F.lit(package_id).cast("bigint")).observe(found, *counts),
                    f"{warehouse_dir.rstrip('/')}/rejects")
        return LoadResult(mart, "loaded", package_id, rows.get["good"], found.get["cells"], found.get["files"])


def monthly_refresh(spark: SparkSession, base: str, warehouse_dir: str | None = None,
                    load_date: dt.datetime | None = None) -> DataFrame:
    """Run the agri, industry and total loads, each independently: one failure never stops the others.

    Returns one row per mart with its status, package id and counts.
    """
    warehouse_dir = warehouse_dir or scratch_dir(spark, "warehouse")
    load_date = load_date or default_load_date()
    results = []
    for mart in (agri.MART, industry.MART, total.MART):
        try:
            results.append(run_load(spark, base, mart, warehouse_dir, load_date))
        except Exception as exc:
            results.append(LoadResult(mart, "failed", None, 0, 0, 0, f"{type(exc).__name__}: {exc}"))
    schema = ("mart string, status string, package_id bigint, n_loaded bigint, n_rejected bigint, "
              "n_skipped_files bigint, message string")
    return spark.createDataFrame([tuple(asdict(r).values()) for r in results], schema)


def export_mart_csv(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write each mart's current contents as one CSV folder with a header, and read them back."""
    out_dir = out_dir or scratch_dir(spark, "mart-csv")
    latest = stage(warehouse.latest_package_rows(Inputs(spark, base).mart_loads), "latest-rows")
    marts = [r[0] for r in latest.select("mart").distinct().collect()]
    for m in marts:
        write_csv(latest.where(F.col("mart") == m), f"{out_dir}/{m}")
    if not marts:
        return spark.createDataFrame([], EXPORT_SCHEMA)
    frames = [read_csv(spark, f"{out_dir}/{m}", EXPORT_SCHEMA) for m in marts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def run_total_change_feed(spark: SparkSession, base: str, out_dir: str, snapshot_root: str,
                          load_date: dt.datetime | None = None, seed_from_loads: bool = False) -> dict:
    """Compare the current total mart with the latest snapshot, write the change feed as CSV and the
    full current result as the next snapshot.

    Without previous rows every row is new, unless ``seed_from_loads`` takes the warehouse's latest
    package as the first snapshot. Nothing is written when no current row results.
    """
    from sheetfold.operators.changes import change_feed

    cur = stage(reports.total_current_snapshot(spark, base, load_date), "total-current")
    if cur.isEmpty():
        return {"status": "skipped", "n_new": 0, "n_changed": 0}
    prev = read_snapshot(spark, snapshot_root, MART_SCHEMAS[total.MART])
    if seed_from_loads and prev.isEmpty():
        prev = reports.previous_total_snapshot(Inputs(spark, base).mart_loads)
    feed = stage(change_feed(cur, prev, total.KEY, ["ISSUED_MONTH_KZT", "RATE_PERCENTAGE"]), "total-feed")
    write_csv(feed, out_dir)
    snap = write_snapshot(cur, snapshot_root)
    counts = feed.agg(F.count_if(F.col("CHANGE") == "new"), F.count_if(F.col("CHANGE") == "changed")).first()
    return {"status": "written", "n_new": int(counts[0]), "n_changed": int(counts[1]), "snapshot": snap}


def run_warehouse_upsert(spark: SparkSession, base: str, state_root: str, load_date: dt.datetime | None = None) -> str:
    """Merge the fresh total mart into the current-state table, written as a new version folder.

    The merge reads the latest state version (or the warehouse's latest total package when none
    exists), so rerunning after a stop recomputes the same state.
    """
    from sheetfold.operators.changes import upsert
    from sheetfold.sinks.storage import versions

    vs = versions(spark, state_root)
    if vs:
        base_rows = spark.read.parquet(f"{state_root}/v={vs[-1]}").drop("source")
    else:
        base_rows = reports.previous_total_snapshot(Inputs(spark, base).mart_loads)
    cur = reports.total_lending_load(spark, base, load_date)
    merged = upsert(base_rows, cur, total.KEY, ["ISSUED_MONTH_KZT", "RATE_PERCENTAGE"], ["TYPE_DESCRIPTION", "PACKAGE_ID"])
    path = f"{state_root}/v={(vs[-1] + 1) if vs else 1}"
    merged.write.mode("overwrite").parquet(path)
    return path


def remove_repeats(spark: SparkSession, target: str) -> int:
    """Remove repeated rows from a loads table partitioned by mart and package, in place.

    Only packages that hold repeats are staged and overwritten; the files of all others stay. Returns how many
    were rewritten. A run repeated after a stop finds the packages that are left.
    """
    loads = spark.read.parquet(target).select(*warehouse.LOAD_COLUMNS)
    package = ["mart", "package_id"]
    repeats = loads.groupBy(*warehouse.LOAD_COLUMNS).agg(F.count("*").alias("n")).where("n > 1")
    with Scratch(spark, "repeats") as scratch:
        affected = scratch.stage(repeats.select(*package).distinct(), "packages")
        n = affected.count()
        if n:
            clean = warehouse.load_duplicate_cleanup(loads.join(affected, package, "left_semi"))
            write_package(scratch.stage(clean, "clean"), target, package)
    return n


def run_report_landing(spark: SparkSession, base: str, landing_dir: str, register_path: str,
                       landed_at: dt.datetime | None = None) -> dict:
    """Land new report bodies under dated file names and append them to the landed register.

    Files already in ``landed_files`` or in the register at ``register_path`` are not landed again,
    so a rerun after a stop lands nothing twice and loses nothing. Skipped links are appended with
    their reason to a log beside the register, ``<register_path>-skipped``.
    """
    from sheetfold.plans import discovery
    from sheetfold.sinks.landing import dated, write_bodies

    t = Inputs(spark, base)
    landed_at = landed_at or default_load_date()
    held = t.landed_files.select("file_id")
    if exists(spark, register_path):
        held = held.unionByName(spark.read.parquet(register_path).select("file_id"))
    fresh = discovery.report_landing(t.rubric_pages, t.fetched_docs, held)
    staged = stage(
        fresh.join(t.fetched_docs.select("doc_id", "body"), "doc_id").withColumn(
            "file_name", dated(F.col("file_name"), F.lit(landed_at.date()))
        ),
        "landing",
    )
    written = stage(write_bodies(staged, landing_dir), "landing-written")
    register = staged.join(written.select("file_id", "path", "n_bytes"), "file_id").select(
        "file_id", "url", "doc_id", "file_name", F.lit(landed_at).cast("timestamp_ntz").alias("landed_at"), "path", "n_bytes"
    )
    append_rows(register, register_path)
    skipped = stage(discovery.skipped_links(t.rubric_pages, t.fetched_docs), "landing-skipped")
    append_rows(skipped.withColumn("logged_at", F.lit(landed_at).cast("timestamp_ntz")), f"{register_path.rstrip('/')}-skipped")
    return {"landed": written.count(), "skipped": skipped.count()}


def export_all_years(spark: SparkSession, base: str, out_dir: str, load_date: dt.datetime | None = None) -> dict:
    """Write the all-years agri and industry marts as CSV folders with a header."""
    for name, build in (("agri", reports.agri_lending_all_years), ("industry", reports.industry_lending_all_years)):
        write_csv(build(spark, base, load_date), f"{out_dir}/{name}")
    return {m: f"{out_dir}/{m}" for m in ("agri", "industry")}


def rewrite_cells_without_repeats(spark: SparkSession, base: str, out_path: str) -> DataFrame:
    """Write the cells table with each (file, sheet, row, col) once, partitioned by file, and read it back.

    Copies from workbooks decoded twice are identical, so keeping any one of them loses nothing.
    """
    cells = Inputs(spark, base).sheet_cells
    deduped = reports.decoded_duplicate_cleanup(spark, base)
    deduped.write.mode("errorifexists").partitionBy("file_id").parquet(out_path)
    return spark.read.schema(cells.schema).parquet(out_path).select(*cells.columns)
