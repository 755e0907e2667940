"""Agricultural lending mart.

Agri reports carry, in sheet ``Выдано``, a three-row header (period, firm size, currency) over
6-column month blocks, and one body row for agriculture. The mart has detail types 2-7 (size x
currency), their total as type 1, and year rows for complete years.

Plan: select files and sheet, and find the agriculture row in the same scan -> stage the header rows
and that row -> fill header rows 4-6 rightwards -> compose ``period | size currency`` -> read the
agriculture cells (blank = 0) -> map labels to codes -> rightmost column per file -> per-file total
-> lowest file_rank per key -> complete-year sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetfold.functions import locale_number, named_period, round2, sum_exact, unicode_trim
from sheetfold.layouts import AGRI, AGRI_ROW_KEYWORD, AGRI_TITLE, AGRI_TITLE_EXCLUDES
from sheetfold.operators.cells import (
    SHEET_KEY, ReportSheets, fill_headers, filled_columns, header_levels, keep, read_sheets,
)
from sheetfold.operators.facts import dedup_first, rollup_years, stamp_package
from sheetfold.sinks.staging import Scratch

MART = "agri"
COLUMNS = ["LOAD_DATE", "PACKAGE_ID", "TYPE", "TYPE_DESCRIPTION", "AGRICULTURAL_INDUSTRY", "PERIOD", "PERIOD_TYPE"]
KEY = ["PERIOD", "TYPE", "PERIOD_TYPE"]


def agri_title(title):
    """Link titles of agri reports (case-sensitive)."""
    cond = title.contains(AGRI_TITLE)
    for phrase in AGRI_TITLE_EXCLUDES:
        cond = cond & ~title.contains(phrase)
    return cond


def agri_files(landed: DataFrame) -> DataFrame:
    """``file_id, file_rank`` of landed agri reports."""
    return landed.where(agri_title(F.col("title"))).select("file_id", "file_rank")


def read_agri(cells: DataFrame, files: DataFrame, scratch: Scratch | None = None) -> ReportSheets:
    """What an agri job reads: of each issued sheet the header rows and ``data_row``, the first row
    whose column 0 mentions agriculture in any case (null if there is none)."""
    mentions = (F.col("col") == 0) & (F.col("kind") == "text") & F.lower("text").contains(AGRI_ROW_KEYWORD)
    wanted = F.col("row").isin(list(AGRI.header_rows)) | (F.col("row") == F.col("data_row"))
    data_row = F.when(mentions, F.col("row"))
    return read_sheets(cells, files, ("issued_exact",), wanted, scratch, data_row=data_row)


def _header_parts() -> dict[str, Column]:
    """``period | size currency`` from the three header levels, and its parts if none holds a bar itself."""
    period, size, currency = (unicode_trim(F.col(f"level_{r}")) for r in AGRI.header_rows)
    series = F.concat(size, F.lit(" "), currency)
    header = F.concat(period, F.lit(" | "), series)
    two = header.isNotNull() & ~period.contains("|") & ~series.contains("|")
    return {"header": header, "period_label": F.when(two, period), "label": F.when(two, unicode_trim(series))}


def agri_headers(report: ReportSheets) -> DataFrame:
    """Composed headers of every column: ``file_id, sheet_idx, col, header, period, label, spacer``."""
    filled = fill_headers(report.cells, report.sheets, AGRI.header_rows)
    own = [F.col(f"own_{r}") for r in AGRI.header_rows]
    return header_levels(filled, AGRI.header_rows).withColumns(_header_parts()).select(
        *SHEET_KEY, "col", "header", named_period(F.col("period_label")).alias("period"), "label",
        (~F.coalesce(own[0] | own[1] | own[2], F.lit(False))).alias("spacer"),
    )


def agri_columns(report: ReportSheets) -> DataFrame:
    """Every column with a cell in the header or the agriculture row, and what that row holds there.

    Columns: ``file_id, file_rank, sheet_idx, data_row, col, header, period_label, period, label, kind,
    text, num``; the last three are null for a blank.
    """
    cell = F.max(F.when(F.col("row") == F.col("data_row"), F.struct("kind", "text", "num")))
    columns = filled_columns(report.cells, AGRI.header_rows, cell=cell, data_row=F.max("data_row"))
    return keep(columns.where(F.col("col") >= 1).withColumns(_header_parts()).select(
        *SHEET_KEY, "file_rank", "data_row", "col", "header", "period_label",
        named_period(F.col("period_label")).alias("period"), "label", "cell.*",
    ))


def agri_cell_values(report: ReportSheets) -> DataFrame:
    """The columns of sheets with an agriculture row, with the value read there and why it was not used.

    Adds ``value`` and ``reason`` to :func:`agri_columns`; ``reason`` is null for usable cells.
    """
    value = (
        F.when(F.col("kind").isNull(), F.lit(0.0))
        .when(F.col("kind") == "number", F.col("num"))
        .otherwise(locale_number(F.col("text")))
    )
    reason = (
        F.when(F.col("header").isNull(), F.lit("no_header"))
        .when(F.col("period").isNull(), F.lit("no_period"))
        .when(F.col("value").isNull(), F.lit("not_a_number"))
    )
    return agri_columns(report).where("data_row is not null").withColumn("value", value).withColumn("reason", reason)


def agri_codes(codes: DataFrame) -> DataFrame:
    return codes.where(F.col("mart") == MART).select(
        F.col("type").alias("TYPE"), "label", F.col("description").alias("TYPE_DESCRIPTION")
    ).dropDuplicates(["TYPE"])


def agri_file_facts(report: ReportSheets, codes: DataFrame) -> DataFrame:
    """Per file month rows: details 2-7 (rightmost column wins) and their total as type 1.

    Columns: ``file_id, file_rank, PERIOD, TYPE, value``.
    """
    dim = agri_codes(codes)
    usable = agri_cell_values(report).where(F.col("reason").isNull())
    details = (
        usable.join(F.broadcast(dim.where(F.col("label").isNotNull())), "label")
        .groupBy("file_id", "file_rank", F.col("period").alias("PERIOD"), "TYPE")
        .agg(F.max_by(round2(F.col("value")), F.col("col")).alias("value"))
    )
    totals = details.groupBy("file_id", "file_rank", "PERIOD").agg(round2(sum_exact(F.col("value"))).alias("value"))
    return details.unionByName(totals.withColumn("TYPE", F.lit(1)))


def agri_months(facts: DataFrame, codes: DataFrame) -> DataFrame:
    """Month rows chosen across files: lowest file_rank per (PERIOD, TYPE)."""
    chosen = dedup_first(facts, ["PERIOD", "TYPE"], ["file_rank", "file_id"])
    return chosen.join(F.broadcast(agri_codes(codes).drop("label")), "TYPE").select(
        "TYPE", "TYPE_DESCRIPTION", F.col("value").alias("AGRICULTURAL_INDUSTRY"), "PERIOD",
        F.lit("month").alias("PERIOD_TYPE"),
    )


def agri_years(months: DataFrame, keys: tuple[str, ...] = ("TYPE",), complete_years: bool = True) -> DataFrame:
    """Year rows of the chosen months.

    ``complete_years`` keeps only years with all 12 months, rounded; otherwise every year seen
    is summed unrounded.
    """
    return rollup_years(
        months, list(keys), value="AGRICULTURAL_INDUSTRY", complete_only=complete_years, rounded=complete_years,
        carry=["TYPE_DESCRIPTION"],
    ).withColumn("PERIOD_TYPE", F.lit("year"))


def agri_package(report: ReportSheets, codes: DataFrame, load_date: dt.datetime, package_id: int,
                 complete_years: bool = True) -> DataFrame:
    """The agri mart for one package, from staged reports: month rows plus year rows."""
    months = agri_months(agri_file_facts(report, codes), codes)
    return stamp_package(months.unionByName(agri_years(months, complete_years=complete_years)), load_date, package_id, COLUMNS)


def agri_mart(cells: DataFrame, files: DataFrame, codes: DataFrame, load_date: dt.datetime, package_id: int,
              complete_years: bool = True) -> DataFrame:
    """The agri mart for one package, from decoded cells."""
    return agri_package(read_agri(cells, files), codes, load_date, package_id, complete_years)


def legacy_annual_replay(facts: DataFrame) -> DataFrame:
    """Year sums over every file's month rows, before choosing among releases.

    A month carried by two releases counts twice, as old warehouse figures did; only years
    whose rows cover 12 distinct months give a row. Columns ``TYPE, PERIOD, amount``.
    """
    return rollup_years(facts, ["TYPE"], value="value", complete_only=True, rounded=True).select(
        "TYPE", "PERIOD", F.col("value").alias("amount")
    )
