"""Every job of the library as a function of ``(spark, base)``, where ``base`` is the folder
holding the input tables (``sheet_cells``, ``landed_files``, ``series_codes``, ``mart_loads``,
``rubric_pages``, ``fetched_docs``). Each returns a lazy DataFrame. Only single values reach
the driver while a plan is built: the next package id of a mart, the row counts that decide
whether a per-file table is broadcast, and the run day of a rerun check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.functions import locale_number, period_of, unicode_trim
from sheetfold.functions.periods import MODES
from sheetfold.layouts import ALL_LOANS_RATE_KEYWORD
from sheetfold.operators import cells as grid
from sheetfold.operators.cells import ReportSheets
from sheetfold.operators.changes import change_feed, upsert
from sheetfold.operators.facts import default_load_date, dedup_first, next_package_id
from sheetfold.plans import agri, discovery, history, industry, layout, published, total, warehouse
from sheetfold.sources import fetch
from sheetfold.sources.tables import Inputs
from sheetfold.sources.xlsx import decode_bodies

HEADER_ROWS = (3, 4, 5, 6)


def _inputs(spark: SparkSession, base: str) -> Inputs:
    return Inputs(spark, base)


def _agri(t: Inputs) -> ReportSheets:
    return agri.read_agri(t.sheet_cells, agri.agri_files(t.landed_files))


def _industry(t: Inputs) -> ReportSheets:
    return industry.read_industry(t.sheet_cells, industry.industry_files(t.landed_files))


def _total(t: Inputs) -> ReportSheets:
    return total.read_total(t.sheet_cells, total.total_files(t.landed_files))


# ---------------------------------------------------------------- cells and grids


def decoded_duplicate_cleanup(spark: SparkSession, base: str) -> DataFrame:
    """``sheet_cells`` with the copies of workbooks decoded twice removed."""
    return grid.dedup_cells(_inputs(spark, base).sheet_cells).select(*Inputs.cell_columns())


def sheet_selection(spark: SparkSession, base: str) -> DataFrame:
    """Per workbook, the sheet each report role reads."""
    return grid.sheet_roles(_inputs(spark, base).sheet_cells).select("file_id", "role", "sheet_idx", "sheet")


def header_fill(spark: SparkSession, base: str, rows: tuple[int, ...] = HEADER_ROWS) -> DataFrame:
    """Header rows of every sheet filled rightwards to the sheet width."""
    cells = _inputs(spark, base).sheet_cells
    sheets = cells.groupBy("file_id", "sheet_idx").agg(F.max("n_cols").alias("n_cols"))
    return grid.fill_headers(cells, sheets, rows).select("file_id", "sheet_idx", "row", "col", "filled", "own")


def header_names(spark: SparkSession, base: str) -> DataFrame:
    """Unique ``period_metric`` column names of industry issued sheets."""
    return industry.industry_names(_industry(_inputs(spark, base))).select("file_id", "col", "name", "amount")


def crosstab_unpivot(spark: SparkSession, base: str) -> DataFrame:
    """Industry cross-tabs as long (row label, column name, value) rows."""
    return industry.crosstab_unpivot(_industry(_inputs(spark, base)))


def series_keywords(codes: DataFrame) -> DataFrame:
    """Body-row keywords: total series labels and the all-loans rate row, lower-cased and trimmed."""
    labels = codes.where((F.col("mart") == total.MART) & F.col("label").isNotNull()).select(
        F.lower(unicode_trim(F.col("label"))).alias("keyword")
    )
    extra = codes.sparkSession.createDataFrame([(ALL_LOANS_RATE_KEYWORD,)], "keyword string")
    return labels.unionByName(extra).distinct()


def keyword_rows(spark: SparkSession, base: str) -> DataFrame:
    """First body row of every sheet that holds each series keyword."""
    t = _inputs(spark, base)
    return grid.keyword_rows(t.sheet_cells, series_keywords(t.series_codes), min_row=1)


def period_label_dates(spark: SparkSession, base: str) -> DataFrame:
    """Every header-row label parsed under each period rule."""
    cells = _inputs(spark, base).sheet_cells
    labels = cells.where(F.col("row").isin(3, 4) & (F.col("kind") == "text") & F.col("text").isNotNull()).select(
        F.col("text").alias("label")
    ).distinct()
    modes = F.explode(F.array(*[F.lit(m) for m in MODES])).alias("mode")
    exploded = labels.select("label", modes)
    period = F.when(F.col("mode") == "named", period_of(F.col("label"), "named"))
    for m in MODES[1:]:
        period = period.when(F.col("mode") == m, period_of(F.col("label"), m))
    return exploded.select("label", "mode", period.alias("period"))


def locale_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Body texts read as numbers the agri way (spaces dropped, comma as point, blank as 0)."""
    cells = _inputs(spark, base).sheet_cells
    texts = cells.where((F.col("row") >= 5) & (F.col("kind") == "text") & F.col("text").isNotNull()).select(
        "text"
    ).distinct()
    return texts.select("text", locale_number(F.col("text")).alias("value"))


def _industry_labels(t: Inputs) -> DataFrame:
    report = _industry(t)
    return industry.row_labels(report).select("file_id", "label").join(report.files, "file_id")


def label_code_match(spark: SparkSession, base: str) -> DataFrame:
    """Industry row labels with their normalised description and series code."""
    t = _inputs(spark, base)
    labels = _industry_labels(t).select("label").distinct()
    return industry.label_matches(labels, t.series_codes).select("label", "description", "TYPE")


def unmatched_series_labels(spark: SparkSession, base: str) -> DataFrame:
    """Row and header labels that match no series code, with how many files carry them."""
    t = _inputs(spark, base)
    ind = industry.label_matches(_industry_labels(t), t.series_codes).where(F.col("TYPE").isNull()).select(
        F.lit("industry").alias("mart"), "label", "file_id", "file_rank"
    )
    heads = agri.agri_columns(_agri(t)).where(F.col("label").isNotNull())
    known = agri.agri_codes(t.series_codes).where(F.col("label").isNotNull()).select("label")
    ag = heads.join(F.broadcast(known), "label", "left_anti").select(
        F.lit("agri").alias("mart"), "label", "file_id", "file_rank"
    )
    return ind.unionByName(ag).groupBy("mart", "label").agg(
        F.count_distinct("file_id").alias("n_files"), F.min("file_rank").alias("first_rank")
    )


def agri_header_names(spark: SparkSession, base: str) -> DataFrame:
    """Composed three-level agri headers split into period and series label."""
    return agri.agri_headers(_agri(_inputs(spark, base))).select(
        "file_id", "col", "header", "period", "label", "spacer"
    )


# ---------------------------------------------------------------- total report pieces


def period_column_blocks(spark: SparkSession, base: str) -> DataFrame:
    """National and foreign currency columns of each period of total issued sheets."""
    return total.period_blocks(_total(_inputs(spark, base))).where(F.col("PERIOD").isNotNull()).select(
        "file_id", "col", "label", "PERIOD", "nat_col", "for_col"
    )


def period_rate_match(spark: SparkSession, base: str) -> DataFrame:
    """Rates of each period of a total report, from its rates sheet."""
    report = _total(_inputs(spark, base))
    return total.period_rates(report, total.period_blocks(report).where(F.col("PERIOD").isNotNull()))


def static_rate_pairs(spark: SparkSession, base: str) -> DataFrame:
    """One national and one foreign rate per total report, from its all-loans row."""
    t = _inputs(spark, base)
    return total.static_rates(grid.read_sheets(t.sheet_cells, total.total_files(t.landed_files), ("rates",)))


def total_series_fan_out(spark: SparkSession, base: str) -> DataFrame:
    """Every period of every total report as its nine series with rates."""
    t = _inputs(spark, base)
    return total.total_fan_out(_total(t), t.series_codes)


def agri_file_facts(spark: SparkSession, base: str) -> DataFrame:
    """Per agri report, the month details and their total."""
    t = _inputs(spark, base)
    return agri.agri_file_facts(_agri(t), t.series_codes)


def industry_file_facts(spark: SparkSession, base: str) -> DataFrame:
    """Per industry report, its month rows and complete-year rows."""
    t = _inputs(spark, base)
    return industry.industry_file_facts(_industry(t), t.series_codes)


def legacy_annual_replay(spark: SparkSession, base: str) -> DataFrame:
    """Legacy agri year sums taken before choosing among releases."""
    t = _inputs(spark, base)
    return agri.legacy_annual_replay(agri.agri_file_facts(_agri(t), t.series_codes))


def industry_legacy_annual_replay(spark: SparkSession, base: str) -> DataFrame:
    """Legacy industry year sums taken before removing repeated periods within a report."""
    t = _inputs(spark, base)
    return industry.legacy_annual_replay(_industry(t), t.series_codes)


def file_layout_validation(spark: SparkSession, base: str) -> DataFrame:
    """Each mart's report files checked against the layout it expects."""
    t = _inputs(spark, base)
    return layout.check_agri(_agri(t)).unionByName(layout.check_industry(_industry(t))).unionByName(layout.check_total(_total(t)))


def period_source_files(spark: SparkSession, base: str) -> DataFrame:
    """Which release supplies each mart series and month, and how many releases disagree."""
    t = _inputs(spark, base)
    a = agri.agri_file_facts(_agri(t), t.series_codes).select(
        F.lit("agri").alias("mart"), "file_id", "file_rank", "PERIOD", "TYPE", "value"
    )
    i = industry.industry_file_facts(_industry(t), t.series_codes).where(
        F.col("PERIOD_TYPE") == "month"
    ).select(F.lit("industry").alias("mart"), "file_id", "file_rank", "PERIOD", "TYPE", "value")
    fan = total.total_fan_out(_total(t), t.series_codes)
    tt = dedup_first(fan.select("file_id", "file_rank", "PERIOD", "TYPE", "col", F.col("amount").alias("value")),
                     ["file_id", "PERIOD", "TYPE"], ["col"]).select(
        F.lit("total").alias("mart"), "file_id", "file_rank", "PERIOD", "TYPE", "value"
    )
    facts = a.unionByName(i).unionByName(tt)
    return facts.groupBy("mart", "PERIOD", "TYPE").agg(
        F.min_by(F.struct("file_id", "file_rank"), F.struct("file_rank", "file_id")).alias("s"),
        F.count_distinct("file_id").alias("n_files"),
        F.count_distinct(F.bround("value", 2)).alias("n_values"),
    ).select("mart", "PERIOD", "TYPE", "s.file_id", "s.file_rank", "n_files", "n_values")


def load_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Every cell, column and file the three loads reject, with its scope and reason."""
    t = _inputs(spark, base)
    out = layout.agri_rejects(_agri(t), t.series_codes)
    out = out.unionByName(layout.industry_rejects(_industry(t), t.series_codes))
    return out.unionByName(layout.total_rejects(_total(t), t.series_codes))


def mart_rejects_by_reason(spark: SparkSession, base: str) -> DataFrame:
    """How many files, columns and cells each load rejects for each reason: a jump tells of a new layout."""
    return layout.count_by_reason(load_rejects(spark, base))


def published_total_audit(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative figures that agri and industry reports publish, against the months read from them."""
    t = _inputs(spark, base)
    return published.published_total_audit(_agri(t), _industry(t), t.series_codes)


# ---------------------------------------------------------------- the three loads


def _package(t: Inputs, mart: str, package_id: int | None) -> int:
    return package_id if package_id is not None else next_package_id(t.mart_loads, mart)


def agri_lending_load(spark: SparkSession, base: str, load_date: dt.datetime | None = None,
                      package_id: int | None = None) -> DataFrame:
    """The agri mart as the next package of the warehouse table."""
    t = _inputs(spark, base)
    return agri.agri_package(_agri(t), t.series_codes,
                          load_date or default_load_date(), _package(t, agri.MART, package_id))


def industry_lending_load(spark: SparkSession, base: str, load_date: dt.datetime | None = None,
                          package_id: int | None = None) -> DataFrame:
    """The industry mart as the next package of the warehouse table."""
    t = _inputs(spark, base)
    return industry.industry_package(_industry(t), t.series_codes,
                                  load_date or default_load_date(), _package(t, industry.MART, package_id))


def total_lending_load(spark: SparkSession, base: str, load_date: dt.datetime | None = None,
                       package_id: int | None = None) -> DataFrame:
    """The total mart as the next package of the warehouse table."""
    t = _inputs(spark, base)
    return total.total_package(_total(t), t.series_codes,
                            load_date or default_load_date(), _package(t, total.MART, package_id))


def agri_lending_all_years(spark: SparkSession, base: str, load_date: dt.datetime | None = None) -> DataFrame:
    """Agri mart with a year row for every year seen, complete or not (package 1)."""
    t = _inputs(spark, base)
    return agri.agri_package(_agri(t), t.series_codes,
                          load_date or default_load_date(), 1, complete_years=False)


def industry_lending_all_years(spark: SparkSession, base: str, load_date: dt.datetime | None = None) -> DataFrame:
    """Industry mart summing every year seen, complete or not (package 1)."""
    t = _inputs(spark, base)
    return industry.industry_package(_industry(t), t.series_codes,
                                  load_date or default_load_date(), 1, complete_years=False)


def total_current_snapshot(spark: SparkSession, base: str, load_date: dt.datetime | None = None) -> DataFrame:
    """The total mart as the comparison run builds it: strict periods, one static rate pair per
    file, the latest release winning; package 1."""
    t = _inputs(spark, base)
    return total.total_package(_total(t), t.series_codes,
                            load_date or default_load_date(), 1, period_mode="strict", rates="static",
                            latest_release=True)


def previous_total_snapshot(loads: DataFrame) -> DataFrame:
    """The total rows of the highest loaded package, in the mart's columns."""
    latest = warehouse.latest_package_rows(loads).where(F.col("mart") == total.MART)
    return latest.select(
        F.col("load_date").alias("LOAD_DATE"), F.col("package_id").alias("PACKAGE_ID"), F.col("type").alias("TYPE"),
        F.col("type_description").alias("TYPE_DESCRIPTION"), F.col("amount").alias("ISSUED_MONTH_KZT"),
        F.col("rate_percentage").alias("RATE_PERCENTAGE"), F.col("period").alias("PERIOD"),
    )


def total_change_feed(spark: SparkSession, base: str, load_date: dt.datetime | None = None) -> DataFrame:
    """New and changed total rows against the previous snapshot."""
    t = _inputs(spark, base)
    cur = total_current_snapshot(spark, base, load_date)
    return change_feed(cur, previous_total_snapshot(t.mart_loads), total.KEY, ["ISSUED_MONTH_KZT", "RATE_PERCENTAGE"])


def warehouse_upsert(spark: SparkSession, base: str, load_date: dt.datetime | None = None) -> DataFrame:
    """The fresh total mart merged into the current-state total table."""
    t = _inputs(spark, base)
    base_rows = previous_total_snapshot(t.mart_loads)
    cur = total_lending_load(spark, base, load_date)
    return upsert(base_rows, cur, total.KEY, ["ISSUED_MONTH_KZT", "RATE_PERCENTAGE"],
                  ["TYPE_DESCRIPTION", "PACKAGE_ID"]).select(
        "PERIOD", "TYPE", "TYPE_DESCRIPTION", "ISSUED_MONTH_KZT", "RATE_PERCENTAGE", "PACKAGE_ID", "source"
    )


# ---------------------------------------------------------------- warehouse audits


def next_package_ids(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.next_package_ids(_inputs(spark, base).mart_loads)


def latest_package_rows(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.latest_package_rows(_inputs(spark, base).mart_loads)


def latest_values_by_key(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.latest_values_by_key(_inputs(spark, base).mart_loads)


def load_duplicate_cleanup(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.load_duplicate_cleanup(_inputs(spark, base).mart_loads)


def load_metrics(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.load_metrics(_inputs(spark, base).mart_loads)


def missing_month_audit(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.missing_month_audit(_inputs(spark, base).mart_loads)


def complete_year_rollup(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.complete_year_rollup(_inputs(spark, base).mart_loads)


def year_row_audit(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.year_row_audit(_inputs(spark, base).mart_loads)


def total_row_audit(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.total_row_audit(_inputs(spark, base).mart_loads)


def package_revisions(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.package_revisions(_inputs(spark, base).mart_loads)


def load_validation(spark: SparkSession, base: str) -> DataFrame:
    t = _inputs(spark, base)
    return warehouse.load_validation(t.mart_loads, t.series_codes)


# ---------------------------------------------------------------- listing pages and fetches


def listing_anchors(spark: SparkSession, base: str) -> DataFrame:
    return discovery.listing_anchors(_inputs(spark, base).rubric_pages)


def scoped_report_links(spark: SparkSession, base: str) -> DataFrame:
    return discovery.scoped_report_links(_inputs(spark, base).rubric_pages)


def report_link_discovery(spark: SparkSession, base: str) -> DataFrame:
    return discovery.report_link_discovery(_inputs(spark, base).rubric_pages)


def unlanded_reports(spark: SparkSession, base: str) -> DataFrame:
    t = _inputs(spark, base)
    return discovery.unlanded_reports(t.rubric_pages, t.landed_files)


def rerun_skip_landed(spark: SparkSession, base: str, run_day: dt.date | None = None) -> DataFrame:
    """Fetch-or-skip per agri link; ``run_day`` defaults to the day of the latest landing."""
    t = _inputs(spark, base)
    if run_day is None:
        last = t.landed_files.agg(F.max(F.to_date("landed_at"))).first()[0]
        run_day = last or dt.date.today()
    return discovery.rerun_skip_landed(t.rubric_pages, t.landed_files, run_day)


def report_landing(spark: SparkSession, base: str) -> DataFrame:
    t = _inputs(spark, base)
    return discovery.report_landing(t.rubric_pages, t.fetched_docs, t.landed_files)


def skipped_links(spark: SparkSession, base: str) -> DataFrame:
    """Discovered report links whose body cannot be resolved, with the reason."""
    t = _inputs(spark, base)
    return discovery.skipped_links(t.rubric_pages, t.fetched_docs)


def content_routing(spark: SparkSession, base: str) -> DataFrame:
    return fetch.content_routing(_inputs(spark, base).fetched_docs)


def fetch_failures(spark: SparkSession, base: str) -> DataFrame:
    return fetch.fetch_failures(_inputs(spark, base).fetched_docs)


def report_file_names(spark: SparkSession, base: str) -> DataFrame:
    return fetch.report_file_names(_inputs(spark, base).fetched_docs)


def landing_page_links(spark: SparkSession, base: str) -> DataFrame:
    return fetch.landing_page_links(_inputs(spark, base).fetched_docs)


def workbook_decoding(spark: SparkSession, base: str) -> DataFrame:
    """Cells of every fetched workbook body (quarantined bodies give no cells)."""
    decoded = decode_bodies(fetch.spreadsheet_docs(_inputs(spark, base).fetched_docs))
    return decoded.where(F.col("error").isNull()).drop("error")


def workbook_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Fetched spreadsheet bodies that are not readable workbooks: ``doc_id, reason``."""
    decoded = decode_bodies(fetch.spreadsheet_docs(_inputs(spark, base).fetched_docs))
    return decoded.where(F.col("error").isNotNull()).select("doc_id", F.col("error").alias("reason"))


# ---------------------------------------------------------------- streaming, exports and the schedule


def _stream_source(base: str, name: str) -> str:
    """A file-stream path for one stored table. The file source needs a folder or a pattern;
    a one-character class (``[t]``) turns the single Parquet file into a pattern matching only it."""
    return f"{base.rstrip('/')}/{name}.parque[t]"


def streaming_landing(spark: SparkSession, base: str) -> DataFrame:
    """First workbook download per URL, kept by a streaming job over ``fetched_docs``."""
    from sheetfold.streaming.jobs import streaming_landing as run

    return run(spark, _stream_source(base, "fetched_docs"))


def streaming_latest_values(spark: SparkSession, base: str) -> DataFrame:
    """Latest value of every series key, kept by a streaming job over ``mart_loads``."""
    from sheetfold.streaming.jobs import streaming_latest_values as run

    return run(spark, _stream_source(base, "mart_loads"))


def mart_csv_export(spark: SparkSession, base: str) -> DataFrame:
    """Each mart's current contents written as CSV with a header and read back."""
    from sheetfold.plans.jobs import export_mart_csv

    return export_mart_csv(spark, base)


def monthly_refresh(spark: SparkSession, base: str) -> DataFrame:
    """The three monthly loads, run independently into a fresh warehouse folder."""
    from sheetfold.plans.jobs import monthly_refresh as run

    return run(spark, base)


# ---------------------------------------------------------------- reports over the load history


def value_history(spark: SparkSession, base: str) -> DataFrame:
    """Every value of the longer load history and the packages between which it held."""
    return history.value_history(_inputs(spark, base).table("mart_history"))


def revision_size_by_age(spark: SparkSession, base: str) -> DataFrame:
    """How far published figures still move, by their age in months."""
    return history.revision_size_by_age(_inputs(spark, base).table("mart_history"))


def lending_overview(spark: SparkSession, base: str) -> DataFrame:
    """Lending issued per month, its growth, shares and average rate."""
    return history.lending_overview(_inputs(spark, base).mart_loads)
