"""Industry lending mart: loans to four industries, by month and complete year.

Industry reports carry, in sheet ``Выдано``, a period row (``MM.YY`` per 2-column block) over a
metric row (``Количество`` / ``Сумма``), and one body row per industry from row 5.

Plan: select files and sheet -> map normalised row labels to codes, so that only their rows go on ->
fill rows 3-4 rightwards -> ``period_metric`` names -> keep amount columns -> drop files with a text
amount -> leftmost column, then topmost row, per file -> per-file complete years ->
lowest file_rank per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.functions import collapse_ws, mm_yy_period, plain_decimal, strip_ordinal, unicode_trim
from sheetfold.layouts import AMOUNT_SUFFIX, CUMULATIVE_PREFIX, INDUSTRY, INDUSTRY_TITLE
from sheetfold.operators.cells import (
    CELL_KEY, SHEET_KEY, ReportSheets, broadcast_if_small, fill_headers, filled_columns, header_levels, keep, read_sheets,
    unique_names,
)
from sheetfold.operators.facts import dedup_first, rollup_years, stamp_package
from sheetfold.sinks.staging import Scratch

MART = "industry"
COLUMNS = ["LOAD_DATE", "TYPE", "TYPE_DESCRIPTION", "PERIOD", "PERIOD_TYPE", "ISSUED_LOAN_SUM", "PACKAGE_ID"]
KEY = ["TYPE", "PERIOD", "PERIOD_TYPE"]


def industry_title(title):
    """Link titles of industry reports (case-sensitive)."""
    return title.contains(INDUSTRY_TITLE)


def industry_files(landed: DataFrame) -> DataFrame:
    """``file_id, file_rank`` of landed industry reports."""
    return landed.where(industry_title(F.col("title"))).select("file_id", "file_rank")


def read_industry(cells: DataFrame, files: DataFrame, scratch: Scratch | None = None) -> ReportSheets:
    """What an industry job reads: header and body rows of each issued sheet."""
    return read_sheets(cells, files, ("issued_exact",), F.col("row") >= INDUSTRY.header_rows[0], scratch)


def _column_name() -> Column:
    """``period_metric`` of a column; null where one of them is missing."""
    period, metric = (unicode_trim(F.col(f"level_{r}")) for r in INDUSTRY.header_rows)
    return F.concat(period, F.lit("_"), metric)


def _is_amount(name: Column) -> Column:
    return name.endswith(AMOUNT_SUFFIX) & ~name.startswith(CUMULATIVE_PREFIX)


def industry_names(report: ReportSheets) -> DataFrame:
    """Unique names of all sheet columns: ``file_id, sheet_idx, col, name, amount``."""
    levels = header_levels(fill_headers(report.cells, report.sheets, INDUSTRY.header_rows), INDUSTRY.header_rows)
    base = F.coalesce(_column_name(), F.concat(F.lit("col_"), F.col("col").cast("string")))
    named = unique_names(levels.select(*SHEET_KEY, "col", base.alias("base")))
    return named.select(*SHEET_KEY, "col", "name", _is_amount(F.col("name")).alias("amount"))


def sum_columns(report: ReportSheets) -> DataFrame:
    """Columns of sums, cumulative ones included: ``file_id, sheet_idx, file_rank, col, name``.

    Of equal names in a sheet only the leftmost column counts. It always has a header cell of its own.
    """
    heads = report.cells.where(F.col("row").isin(list(INDUSTRY.header_rows)))
    named = filled_columns(heads, INDUSTRY.header_rows).withColumn("name", _column_name())
    nth = F.row_number().over(Window.partitionBy(*SHEET_KEY, "name").orderBy("col"))
    sums = named.where(F.col("name").endswith(AMOUNT_SUFFIX)).withColumn("nth", nth)
    return sums.where((F.col("nth") == 1) & (F.col("col") >= 1)).select(*SHEET_KEY, "file_rank", "col", "name")


def amount_columns(report: ReportSheets) -> DataFrame:
    """The columns of a single month's sums."""
    return sum_columns(report).where(_is_amount(F.col("name")))


def row_labels(report: ReportSheets) -> DataFrame:
    """``file_id, sheet_idx, row, label`` of every body row with a text in column 0."""
    labels = report.cells.where((F.col("row") >= INDUSTRY.body_from) & (F.col("col") == 0) & (F.col("kind") == "text"))
    return labels.select(*SHEET_KEY, "row", F.col("text").alias("label")).dropDuplicates([*SHEET_KEY, "row"])


def body_cells(report: ReportSheets, columns: DataFrame, labels: DataFrame) -> DataFrame:
    """Body cells where the given columns and labelled rows cross, each once, with what both carry."""
    body = report.cells.where((F.col("row") >= INDUSTRY.body_from) & (F.col("col") >= 1))
    crossed = (
        body.select(*CELL_KEY, "file_rank", "kind", "text", "num")
        .join(labels, [*SHEET_KEY, "row"])
        .join(broadcast_if_small(columns.drop("file_rank")), [*SHEET_KEY, "col"])
    )
    return crossed.dropDuplicates(CELL_KEY)


def cell_number(kind, text, num, outer_space: bool = True):
    """A body cell's number: the number itself, or text holding a plain decimal."""
    return F.when(kind == "number", num).otherwise(plain_decimal(text, outer_space=outer_space))


def crosstab_unpivot(report: ReportSheets) -> DataFrame:
    """Long rows ``file_id, file_rank, row, col, label, name, value`` of every numeric amount cell."""
    value = cell_number(F.col("kind"), F.col("text"), F.col("num"))
    body = body_cells(report, amount_columns(report), row_labels(report)).withColumn("value", value)
    return body.where(F.col("value").isNotNull()).select("file_id", "file_rank", "row", "col", "label", "name", "value")


def industry_codes(codes: DataFrame) -> DataFrame:
    return codes.where((F.col("mart") == MART) & F.col("label").isNotNull()).select(
        F.col("type").alias("TYPE"), F.lower("label").alias("match_key")
    ).dropDuplicates(["match_key"])


def name_period(name: Column) -> Column:
    """The month of a column name that begins with ``MM.YY``."""
    return mm_yy_period(F.substring_index(name, "_", 1), "prefix")


def label_matches(labels: DataFrame, codes: DataFrame, label: str = "label") -> DataFrame:
    """Add ``description`` (clean label, no ordinal, sheet's case) and ``TYPE`` (null if unknown)."""
    desc = strip_ordinal(collapse_ws(F.col(label)))
    return labels.withColumn("description", desc).join(
        F.broadcast(industry_codes(codes)), F.lower(F.col("description")) == F.col("match_key"), "left"
    ).drop("match_key")


def known_rows(report: ReportSheets, codes: DataFrame) -> DataFrame:
    """``file_id, sheet_idx, row, label, description, TYPE`` of the body rows of known industries."""
    return label_matches(row_labels(report), codes).where(F.col("TYPE").isNotNull())


def industry_cells(report: ReportSheets, codes: DataFrame) -> DataFrame:
    """Every amount cell of a known industry with its period and verdict.

    Columns: ``file_id, file_rank, row, col, label, name, description, TYPE, PERIOD, kind, text,
    value, reason``. ``reason`` is ``bad_period`` (column rejected), ``text_value`` (file
    dropped) or null (usable). Blank cells and ``-`` give no row.
    """
    columns = amount_columns(report).withColumn("PERIOD", name_period(F.col("name")))
    value = cell_number(F.col("kind"), F.col("text"), F.col("num"))
    reason = F.when(F.col("PERIOD").isNull(), F.lit("bad_period")).when(F.col("value").isNull(), F.lit("text_value"))
    body = body_cells(report, columns, known_rows(report, codes))
    return body.where(~((F.col("kind") == "text") & (F.col("text") == "-"))).withColumn("value", value).withColumn("reason", reason)


def industry_month_rows(report: ReportSheets, codes: DataFrame) -> DataFrame:
    """All month rows before any choice: ``file_id, file_rank, row, col, label, TYPE, description, PERIOD, value``.

    Files holding a text amount are left out whole, as the report cannot be trusted.
    """
    judged = keep(industry_cells(report, codes))
    bad_files = judged.where(F.col("reason") == "text_value").select("file_id").distinct()
    return (
        judged.where(F.col("reason").isNull())
        .join(bad_files, "file_id", "left_anti")
        .select("file_id", "file_rank", "row", "col", "label", "TYPE", "description", "PERIOD", "value")
    )


def industry_file_facts(report: ReportSheets, codes: DataFrame, complete_years: bool = True) -> DataFrame:
    """Per file: month rows (leftmost column, then topmost row, per TYPE and PERIOD) and year rows.

    Columns: ``file_id, file_rank, TYPE, TYPE_DESCRIPTION, PERIOD, PERIOD_TYPE, value``.
    """
    rows = industry_month_rows(report, codes)
    months = dedup_first(
        rows.select("file_id", "file_rank", "TYPE", "PERIOD", "col", "row", F.col("description").alias("TYPE_DESCRIPTION"), "value"),
        ["file_id", "TYPE", "PERIOD"],
        ["col", "row"],
    ).drop("col", "row")
    years = rollup_years(
        months, ["file_id", "file_rank", "TYPE"], value="value", complete_only=complete_years, carry=["TYPE_DESCRIPTION"]
    )
    both = months.withColumn("PERIOD_TYPE", F.lit("month")).unionByName(years.withColumn("PERIOD_TYPE", F.lit("year")))
    return both.select("file_id", "file_rank", "TYPE", "TYPE_DESCRIPTION", "PERIOD", "PERIOD_TYPE", "value")


def industry_package(report: ReportSheets, codes: DataFrame, load_date: dt.datetime, package_id: int,
                     complete_years: bool = True) -> DataFrame:
    """The industry mart for one package, from staged reports; the lowest file_rank wins per key."""
    facts = industry_file_facts(report, codes, complete_years=complete_years)
    chosen = dedup_first(facts, KEY, ["file_rank", "file_id"])
    return stamp_package(chosen.withColumnRenamed("value", "ISSUED_LOAN_SUM"), load_date, package_id, COLUMNS)


def industry_mart(cells: DataFrame, files: DataFrame, codes: DataFrame, load_date: dt.datetime, package_id: int,
                  complete_years: bool = True) -> DataFrame:
    """The industry mart for one package, from decoded cells."""
    return industry_package(read_industry(cells, files), codes, load_date, package_id, complete_years)


def legacy_annual_replay(report: ReportSheets, codes: DataFrame) -> DataFrame:
    """Year sums per file, TYPE and raw label, taken before removing repeated periods.

    Reproduces old warehouse figures: a period repeated in a sheet counts more than once.
    Columns ``file_id, TYPE, label, PERIOD, amount``.
    """
    rows = industry_month_rows(report, codes).withColumn("label", collapse_ws(F.col("label")))
    return rollup_years(rows, ["file_id", "TYPE", "label"], value="value", complete_only=True).select(
        "file_id", "TYPE", "label", "PERIOD", F.col("value").alias("amount")
    )
