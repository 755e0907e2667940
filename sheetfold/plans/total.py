"""Total lending mart: loans to the economy by currency and firm size, with interest rates.

Total reports carry an issued sheet (row 3: ``MM.YY`` in column c; c+1 national, c+2 foreign
currency; body rows found by keyword) and a rates sheet (row 3: period labels, row 4: currency
of each column, row 5: the all-loans rates).

Plan: select files and both sheets -> period blocks from issued row 3 -> keyword rows once per
sheet -> probe the (row, column) cells of the nine series -> totals and type 1 -> rates per
period label (or one static pair per file) -> lowest file_rank, then column, per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetfold.functions import mm_yy_period, nan_to_null, unicode_trim
from sheetfold.layouts import (
    ALL_LOANS_RATE_KEYWORD,
    FOR_RATE_TYPES,
    NAT_RATE_TYPES,
    TOTAL_ISSUED,
    TOTAL_TITLE,
    TOTALS_TYPES,
)
from sheetfold.operators.cells import SHEET_KEY, ReportSheets, keep, keyword_rows, lookup_cells, read_sheets
from sheetfold.operators.facts import dedup_first, dedup_last, stamp_package
from sheetfold.sinks.staging import Scratch

MART = "total"
COLUMNS = ["LOAD_DATE", "PACKAGE_ID", "TYPE", "TYPE_DESCRIPTION", "ISSUED_MONTH_KZT", "RATE_PERCENTAGE", "PERIOD"]
KEY = ["PERIOD", "TYPE"]
PERIOD_ROW = 3
RATE_CURRENCY_ROW = 4
RATE_VALUE_ROW = 5
STATIC_NAT_COL = 7
STATIC_FOR_COL = 8


def total_title(title):
    """Link titles of total reports (case-sensitive)."""
    return title.contains(TOTAL_TITLE)


def total_files(landed: DataFrame) -> DataFrame:
    """``file_id, file_rank`` of landed total reports."""
    return landed.where(total_title(F.col("title"))).select("file_id", "file_rank")


def read_total(cells: DataFrame, files: DataFrame, scratch: Scratch | None = None) -> ReportSheets:
    """What a total job reads: issued and rates sheets of the files that have both."""
    return read_sheets(cells, files, ("issued", "rates"), scratch=scratch)


def period_columns(report: ReportSheets, mode: str = "clean") -> DataFrame:
    """Columns of issued row 3 with a period label: ``file_id, file_rank, sheet_idx, n_cols, col, label, PERIOD``.

    PERIOD is null for a label that does not parse.
    """
    heads = report.of("issued").where((F.col("row") == PERIOD_ROW) & (F.col("col") >= 1) & (F.col("kind") == "text"))
    labels = heads.where(F.col("text").contains(".")).dropDuplicates([*SHEET_KEY, "col"])
    return labels.select(
        *SHEET_KEY, "file_rank", "n_cols", "col", F.col("text").alias("label"), mm_yy_period(F.col("text"), mode).alias("PERIOD")
    )


def period_blocks(report: ReportSheets, mode: str = "clean") -> DataFrame:
    """The national and foreign currency columns of each period, ``nat_col`` and ``for_col``.

    Labels that do not parse are kept with a null PERIOD so they can be recorded as rejects;
    blocks running past the sheet width are dropped.
    """
    sides = {"nat_col": F.col("col") + 1, "for_col": F.col("col") + 2}
    return keep(period_columns(report, mode).withColumns(sides).where(F.col("for_col") < F.col("n_cols")))


def total_series(codes: DataFrame) -> DataFrame:
    """The nine series: ``TYPE, TYPE_DESCRIPTION, keyword, currency`` (keyword null for type 1)."""
    return codes.where(F.col("mart") == MART).select(
        F.col("type").alias("TYPE"),
        F.col("description").alias("TYPE_DESCRIPTION"),
        F.lower(unicode_trim(F.col("label"))).alias("keyword"),
        "currency",
    ).dropDuplicates(["TYPE"])


def label_key(c):
    """Period label as rates and issued sheets are matched: outer white space, then ``*``, removed."""
    return F.replace(unicode_trim(c), F.lit("*"), F.lit(""))


def _number(kind, num):
    return F.when(kind == "number", num)


def series_amounts(report: ReportSheets, blocks: DataFrame, codes: DataFrame) -> DataFrame:
    """Amounts of types 1-9 per period block, with the cell each came from.

    Columns: ``file_id, file_rank, sheet_idx, col, PERIOD, TYPE, TYPE_DESCRIPTION, amount, cell_row,
    cell_col, kind, text``. A missing totals row reads 0; a blank cell null; a text cell null (and is a reject).
    """
    series = total_series(codes)
    keywords = series.where(F.col("keyword").isNotNull()).select("keyword").distinct()
    found = keyword_rows(report.of("issued"), keywords, min_row=TOTAL_ISSUED.body_from)
    detail = F.broadcast(series.where(F.col("keyword").isNotNull()))
    probes = (
        blocks.where(F.col("PERIOD").isNotNull())
        .select(*SHEET_KEY, "file_rank", F.col("col").alias("block_col"), "PERIOD", "nat_col", "for_col",
                F.explode(F.array(*[F.lit(t) for t in range(2, 10)])).alias("TYPE"))
        .join(detail, "TYPE")
        .join(found, [*SHEET_KEY, "keyword"], "left")
        .select(
            *SHEET_KEY, "file_rank", "block_col", "PERIOD", "TYPE", "TYPE_DESCRIPTION",
            F.col("row"),
            F.when(F.col("currency") == "nat", F.col("nat_col")).otherwise(F.col("for_col")).alias("col"),
        )
    )
    looked = lookup_cells(report.of("issued"), probes)
    is_total = F.col("TYPE").isin(list(TOTALS_TYPES))
    amount = (
        F.when(F.col("row").isNull(), F.when(is_total, F.lit(0.0)))
        .otherwise(_number(F.col("kind"), F.col("num")))
    )
    details = looked.select(
        *SHEET_KEY, "file_rank", F.col("block_col").alias("col"), "PERIOD", "TYPE", "TYPE_DESCRIPTION",
        amount.alias("amount"), F.col("row").alias("cell_row"), F.col("col").alias("cell_col"), "kind", "text",
    )
    t1 = series.where(F.col("TYPE") == 1).select("TYPE_DESCRIPTION").first()
    t1_desc = t1[0] if t1 else None
    ones = (
        details.where(is_total)
        .groupBy(*SHEET_KEY, "file_rank", "col", "PERIOD")
        .agg(
            F.max(F.when(F.col("TYPE") == TOTALS_TYPES[0], F.col("amount"))).alias("a"),
            F.max(F.when(F.col("TYPE") == TOTALS_TYPES[1], F.col("amount"))).alias("b"),
        )
        .select(
            *SHEET_KEY, "file_rank", "col", "PERIOD", F.lit(1).alias("TYPE"), F.lit(t1_desc).alias("TYPE_DESCRIPTION"),
            (F.col("a") + F.col("b")).alias("amount"), F.lit(None).cast("int").alias("cell_row"),
            F.lit(None).cast("int").alias("cell_col"), F.lit(None).cast("string").alias("kind"),
            F.lit(None).cast("string").alias("text"),
        )
    )
    return details.unionByName(ones)


def period_rates(report: ReportSheets, blocks: DataFrame) -> DataFrame:
    """Rates per period block from the rates sheet: ``file_id, col, PERIOD, rate_nat, rate_for``.

    The leftmost rates column whose row-3 label matches the period label (outer white space, then
    ``*`` removed) gives c; row 4 at c naming the national currency means (nat, for) = row 5 at
    (c, c+1), otherwise swapped. No match or no column c+1 gives nulls.
    """
    heads = (
        report.of("rates").where((F.col("row") == PERIOD_ROW) & (F.col("kind") == "text"))
        .groupBy("file_id", label_key(F.col("text")).alias("label_key"))
        .agg(F.min("col").alias("c"), F.max("n_cols").alias("rates_cols"))
    )
    matched = blocks.select("file_id", "col", "PERIOD", label_key(F.col("label")).alias("label_key")).join(
        heads, ["file_id", "label_key"], "left"
    )
    rate_cells = report.of("rates").where(F.col("row").isin(RATE_CURRENCY_ROW, RATE_VALUE_ROW)).dropDuplicates(
        ["file_id", "row", "col"]
    )
    cur = rate_cells.where(F.col("row") == RATE_CURRENCY_ROW).select(
        "file_id", F.col("col").alias("c"), F.col("text").alias("currency_text")
    )
    val = rate_cells.where(F.col("row") == RATE_VALUE_ROW).select(
        "file_id", "col", F.when(F.col("kind") == "number", F.col("num")).alias("v")
    )
    at_c = val.select("file_id", F.col("col").alias("c"), F.col("v").alias("v0"))
    at_c1 = val.select("file_id", (F.col("col") - 1).alias("c"), F.col("v").alias("v1"))
    joined = matched.join(cur, ["file_id", "c"], "left").join(at_c, ["file_id", "c"], "left").join(
        at_c1, ["file_id", "c"], "left"
    )
    usable = F.col("c").isNotNull() & (F.col("c") + 1 < F.col("rates_cols"))
    nat_first = F.lower(F.coalesce(F.col("currency_text"), F.lit(""))).contains("нац")
    return joined.select(
        "file_id", "col", "PERIOD",
        F.when(usable, F.when(nat_first, F.col("v0")).otherwise(F.col("v1"))).alias("rate_nat"),
        F.when(usable, F.when(nat_first, F.col("v1")).otherwise(F.col("v0"))).alias("rate_for"),
    )


def static_rates(report: ReportSheets) -> DataFrame:
    """One rate pair per file: columns 7 and 8 of the first all-loans row of the rates sheet.

    Columns ``file_id, rate_nat, rate_for``; a blank or text cell, a missing row or a narrow
    sheet gives nulls without dropping the file.
    """
    scoped = report.of("rates")
    keywords = scoped.sparkSession.createDataFrame([(ALL_LOANS_RATE_KEYWORD,)], "keyword string")
    row = keyword_rows(scoped, keywords, min_row=1).select("file_id", "sheet_idx", "row")
    probes = row.select(*SHEET_KEY, "row", F.explode(F.array(F.lit(STATIC_NAT_COL), F.lit(STATIC_FOR_COL))).alias("col"))
    looked = lookup_cells(scoped, probes).groupBy("file_id").agg(
        F.max(F.when(F.col("col") == STATIC_NAT_COL, _number(F.col("kind"), F.col("num")))).alias("rate_nat"),
        F.max(F.when(F.col("col") == STATIC_FOR_COL, _number(F.col("kind"), F.col("num")))).alias("rate_for"),
    )
    return report.sheets.where("role = 'rates'").select("file_id").join(looked, "file_id", "left")


def assign_rates(amounts: DataFrame, rates_by: DataFrame, on: list[str]) -> DataFrame:
    """National rate for types 2, 4, 5, 6; foreign for 3, 7, 8, 9; none for type 1."""
    rate = (
        F.when(F.col("TYPE").isin(list(NAT_RATE_TYPES)), F.col("rate_nat"))
        .when(F.col("TYPE").isin(list(FOR_RATE_TYPES)), F.col("rate_for"))
    )
    return amounts.join(rates_by, on, "left").withColumn("rate", nan_to_null(rate)).drop("rate_nat", "rate_for")


def total_fan_out(report: ReportSheets, codes: DataFrame, period_mode: str = "clean", rates: str = "period") -> DataFrame:
    """Every series of every period block of every file, before choosing among releases.

    Columns ``file_id, file_rank, col, PERIOD, TYPE, TYPE_DESCRIPTION, amount, rate``; rows with
    a null amount are left out.
    """
    blocks = period_blocks(report, period_mode)
    amounts = series_amounts(report, blocks, codes).where(F.col("amount").isNotNull())
    if rates == "period":
        with_rates = assign_rates(amounts, period_rates(report, blocks).drop("PERIOD"), ["file_id", "col"])
    elif rates == "static":
        with_rates = assign_rates(amounts, static_rates(report), ["file_id"])
    else:
        raise ValueError(f"unknown rate rule {rates!r}")
    return with_rates.select(
        "file_id", "file_rank", "col", "PERIOD", "TYPE", "TYPE_DESCRIPTION",
        nan_to_null(F.col("amount")).alias("amount"), "rate",
    )


def total_rejects(report: ReportSheets, codes: DataFrame, period_mode: str = "clean") -> DataFrame:
    """Cells the total load rejects: unparsable period labels and text amounts.

    Columns ``file_id, sheet_idx, row, col, text, reason``.
    """
    bad_periods = period_columns(report, period_mode).where(F.col("PERIOD").isNull()).select(
        "file_id", "sheet_idx", F.lit(PERIOD_ROW).alias("row"), "col", F.col("label").alias("text"),
        F.lit("bad_period").alias("reason"),
    )
    amounts = series_amounts(report, period_blocks(report, period_mode), codes)
    bad_cells = (
        amounts.where(F.col("kind") == "text")
        .select("file_id", "sheet_idx", F.col("cell_row").alias("row"), F.col("cell_col").alias("col"), "text",
                F.lit("text_value").alias("reason"))
        .dropDuplicates(["file_id", "sheet_idx", "row", "col"])
    )
    return bad_periods.unionByName(bad_cells)


def total_package(report: ReportSheets, codes: DataFrame, load_date: dt.datetime, package_id: int,
                  period_mode: str = "clean", rates: str = "period", latest_release: bool = False) -> DataFrame:
    """The total mart for one package, from staged reports.

    By default the lowest file_rank, then the leftmost column, wins per (PERIOD, TYPE);
    ``latest_release`` keeps the highest file_rank and rightmost column instead.
    """
    facts = total_fan_out(report, codes, period_mode, rates).select(
        "file_rank", "file_id", "col", "PERIOD", "TYPE", "TYPE_DESCRIPTION",
        F.col("amount").alias("ISSUED_MONTH_KZT"), F.col("rate").alias("RATE_PERCENTAGE"),
    )
    order = ["file_rank", "file_id", "col"]
    chosen = dedup_last(facts, KEY, order) if latest_release else dedup_first(facts, KEY, order)
    return stamp_package(chosen, load_date, package_id, COLUMNS)


def total_mart(cells: DataFrame, files: DataFrame, codes: DataFrame, load_date: dt.datetime, package_id: int,
               period_mode: str = "clean", rates: str = "period", latest_release: bool = False) -> DataFrame:
    """The total mart for one package, from decoded cells."""
    return total_package(read_total(cells, files), codes, load_date, package_id, period_mode, rates, latest_release)


# SQL statement of the period blocks over the stored tables, used to check the job.

PERIOD_COLUMN_BLOCKS_SQL = """
WITH f AS (SELECT file_id FROM landed_files WHERE contains(title, 'Кредиты банковского сектора экономике')),
c AS (
  SELECT s.* FROM sheet_cells s JOIN f USING (file_id)
  WHERE s.text IS NOT NULL OR (s.num IS NOT NULL AND NOT isnan(s.num))
),
w AS (SELECT file_id, sheet_idx, MIN(sheet) AS sheet, MAX(n_cols) AS n_cols FROM c GROUP BY file_id, sheet_idx),
iss AS (SELECT file_id, MIN(sheet_idx) AS sheet_idx FROM w WHERE contains(lower(sheet), 'выдано') GROUP BY file_id),
rat AS (SELECT file_id FROM w WHERE contains(lower(sheet), 'ставк') GROUP BY file_id),
i AS (SELECT iss.file_id, iss.sheet_idx, w.n_cols FROM iss JOIN rat USING (file_id) JOIN w USING (file_id, sheet_idx)),
lab AS (
  SELECT c.file_id, c.col, MIN(c.text) AS label, MIN(i.n_cols) AS n_cols
  FROM c JOIN i USING (file_id, sheet_idx)
  WHERE c.row = 3 AND c.col >= 1 AND c.kind = 'text' AND contains(c.text, '.')
  GROUP BY c.file_id, c.col
),
p AS (SELECT *, regexp_replace(label, '[^0-9.]', '', 'g') AS s FROM lab),
q AS (
  SELECT *,
         CASE WHEN regexp_full_match(s, '[0-9]+\\.[0-9]{2}') THEN TRY_CAST(split_part(s, '.', 1) AS INTEGER) END AS m,
         CASE WHEN regexp_full_match(s, '[0-9]+\\.[0-9]{2}') THEN 2000 + CAST(split_part(s, '.', 2) AS INTEGER) END AS y
  FROM p
)
SELECT file_id, col, label, last_day(make_date(y, m, 1)) AS "PERIOD", col + 1 AS nat_col, col + 2 AS for_col
FROM q
WHERE m BETWEEN 1 AND 12 AND col + 2 < n_cols
"""
