"""Operators over decoded workbook cells.

``cells`` is the long form of every sheet: one row per non-blank cell with
``file_id, sheet_idx, sheet, n_cols, row, col, text, num, kind``. Blank cells have no row, so
operators that depend on blanks (header fill, blank-as-zero values) densify only the few
header rows and matched body rows they need, never a whole sheet.

Keys always include ``sheet_idx`` and ``col`` or ``row`` next to ``file_id``: one archive
workbook can hold a large share of all cells, and keying by file alone would send it to a
single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from sheetfold.functions import number_text, unicode_trim
from sheetfold.layouts import ISSUED_FRAGMENT, ISSUED_SHEET, RATES_FRAGMENT
from sheetfold.sinks.staging import Scratch, stage

CELL_KEY = ["file_id", "sheet_idx", "row", "col"]
SHEET_KEY = ["file_id", "sheet_idx"]
# Largest per-file table that is broadcast; the number of sheets or files is checked first.
BROADCAST_MAX_ROWS = 200_000
PARTS = 16


def keep(df: DataFrame) -> DataFrame:
    """Compute a small derived table once and read it back from the shared checkpoint folder.

    Per-file tables (chosen sheets, headers, period blocks) are read by several branches of a plan;
    storing them turns each into one relation of known size instead of a subtree that every later
    plan would re-analyse and re-run, and it survives the loss of an executor.
    """
    return stage(df, "kept")


def sized(df: DataFrame) -> tuple[DataFrame, int]:
    """``df`` kept, with its row count, which is observed while it is stored and costs no extra job."""
    size = Observation("rows")
    kept = keep(df.observe(size, F.count(F.lit(1)).alias("n")))
    return kept, size.get["n"]


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Keep ``df`` and broadcast it when its row count proves it small; otherwise a shuffle join.

    Used for per-file tables (one row per report, sheet or column), whose size grows with the number
    of reports, not with their cells.
    """
    kept, n = sized(df)
    return F.broadcast(kept) if n <= max_rows else kept


def has_value() -> Column:
    """A cell holds a value: text, or a number that is not NaN. Cells without one are blanks."""
    return F.col("text").isNotNull() | (F.col("num").isNotNull() & ~F.isnan("num"))


def dedup_cells(cells: DataFrame) -> DataFrame:
    """Cells of workbooks decoded twice, each kept once (copies share file, sheet, row and col)."""
    return cells.dropDuplicates(CELL_KEY)


def cell_text(cells_text: Column, cells_num: Column) -> Column:
    """What a cell shows as header text: its string, or its number as decimal text."""
    return F.coalesce(cells_text, number_text(cells_num))


def _role_rules() -> dict[str, Column]:
    """Which sheet names can play each role; the first such sheet of a workbook does."""
    low = F.lower("sheet")
    return {
        "issued_exact": F.col("sheet") == ISSUED_SHEET,
        "issued": low.contains(ISSUED_FRAGMENT),
        "rates": low.contains(RATES_FRAGMENT),
    }


def sheet_roles(cells: DataFrame, roles: Sequence[str] = ("issued_exact", "issued", "rates"), **marks: Column) -> DataFrame:
    """Per file and role, the sheet that plays it: ``file_id, role, sheet_idx, sheet, n_cols`` and marks.

    ``issued_exact`` is the sheet named exactly like the issued sheet, ``issued`` the first whose
    lower-cased name contains the issued fragment, ``rates`` the first containing the rates
    fragment. ``marks`` are numbers of cells, such as the row of its figures, of which a sheet gets the smallest.
    """
    rules = _role_rules()
    named = cells.where(reduce(or_, (rules[r] for r in roles)))
    # names are grouped by, not aggregated: only numbers are summed up in place, without sorting every cell
    names = named.groupBy(*SHEET_KEY, "sheet").agg(F.max("n_cols").alias("n_cols"), *[F.min(value).alias(name) for name, value in marks.items()])
    facts = {"sheet": F.min("sheet"), "n_cols": F.max("n_cols"), **{name: F.min(name) for name in marks}}
    sheets = names.groupBy(*SHEET_KEY).agg(*[value.alias(name) for name, value in facts.items()])
    first = [F.min(F.when(rules[r], F.struct("sheet_idx", *facts))).alias(r) for r in roles]
    by_role = F.array(*[F.struct(F.lit(r).alias("role"), F.col(r).alias("s")) for r in roles])
    found = sheets.groupBy("file_id").agg(*first).select("file_id", F.inline(by_role))
    return found.where(F.col("s").isNotNull()).select("file_id", "role", "s.*")


@dataclass(frozen=True)
class ReportSheets:
    """What a job reads of its reports, staged once for all its steps.

    ``files`` lists every report (``file_id, file_rank``), ``sheets`` the sheet that plays each role in
    it. ``cells`` are the cells of these sheets; each carries its file's rank and its sheet's role, width
    and marks, so that no later step has to join cells with files or sheets.
    """

    files: DataFrame
    sheets: DataFrame
    cells: DataFrame

    def of(self, role: str) -> DataFrame:
        return self.cells.where(F.col("role") == role)


def read_sheets(cells: DataFrame, files: DataFrame, roles: Sequence[str], rows: Column | None = None,
                scratch: Scratch | None = None, **marks: Column) -> ReportSheets:
    """Stage the cells of the sheets that play ``roles``, for files that have them all.

    A first scan reads sheet names and marks, a second one the cells. ``rows`` limits the cells and can use
    the marks. The staged table is removed with ``scratch``; without one it stays in the checkpoint folder.
    """
    files = files.select("file_id", "file_rank")
    found = sheet_roles(cells.where(has_value()), roles, **marks).drop("sheet")
    if len(roles) > 1:
        whole = found.groupBy("file_id").agg(F.count("*").alias("n")).where(F.col("n") == len(roles))
        found = found.join(whole.select("file_id"), "file_id", "left_semi")
    sheets, n = sized(found.join(files, "file_id"))
    grid = cells.where(has_value()).select(*CELL_KEY, "text", "num", "kind")
    if n <= BROADCAST_MAX_ROWS:
        joined = grid.join(F.broadcast(sheets), SHEET_KEY)
    else:  # one workbook may hold a large share of all cells, so its rows are dealt to several tasks
        dealt = sheets.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
        joined = grid.withColumn("part", F.pmod("row", F.lit(PARTS))).join(dealt, [*SHEET_KEY, "part"]).drop("part")
    scoped = joined if rows is None else joined.where(rows)
    return ReportSheets(files, sheets, scratch.stage(scoped, "cells") if scratch else stage(scoped, "job-cells"))


def fill_headers(cells: DataFrame, sheets: DataFrame, rows: tuple[int, ...]) -> DataFrame:
    """Forward-fill header rows rightwards to the sheet width.

    ``sheets`` holds ``file_id, sheet_idx, n_cols`` of the sheets in ``cells``. Returns one row per sheet, header row and
    column ``0 .. n_cols-1``: ``filled`` is the text of the nearest own cell at or left of the
    column, ``own`` whether the column has its own cell. Rows fill independently.
    """
    own = (
        cells.where(F.col("row").isin(list(rows)) & has_value())
        .groupBy(*CELL_KEY)
        .agg(F.first(cell_text(F.col("text"), F.col("num"))).alias("own_text"))
    )
    # the few bytes of all sheets fit one task, but not their columns
    parts = int(sheets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grid = (
        sheets.where(F.col("n_cols") > 0)
        .repartition(parts, *SHEET_KEY)
        .select(*SHEET_KEY, "n_cols", F.explode(F.array(*[F.lit(r) for r in rows])).alias("row"))
        .select(*SHEET_KEY, "row", F.explode(F.sequence(F.lit(0), F.col("n_cols") - 1)).alias("col"))
    )
    w = Window.partitionBy("file_id", "sheet_idx", "row").orderBy("col").rowsBetween(Window.unboundedPreceding, 0)
    return (
        grid.join(own, CELL_KEY, "left")
        .select(
            *CELL_KEY,
            F.last("own_text", ignorenulls=True).over(w).alias("filled"),
            F.col("own_text").isNotNull().alias("own"),
        )
    )


def filled_columns(cells: DataFrame, rows: Sequence[int], **more: Column) -> DataFrame:
    """One row per column that has a cell: its header texts ``level_<row>``, filled rightwards.

    Like :func:`fill_headers`, but without the columns between cells, which only repeat their left
    neighbour. ``cells`` holds few rows of each sheet; ``more`` are further aggregates over a column's cells.
    """
    own = [F.min(F.when(F.col("row") == r, cell_text(F.col("text"), F.col("num")))).alias(f"level_{r}") for r in rows]
    columns = cells.groupBy(*SHEET_KEY, "file_rank", "col").agg(*own, *[value.alias(name) for name, value in more.items()])
    left = Window.partitionBy(*SHEET_KEY).orderBy("col").rowsBetween(Window.unboundedPreceding, 0)
    return columns.withColumns({f"level_{r}": F.last(f"level_{r}", ignorenulls=True).over(left) for r in rows})


def header_levels(filled: DataFrame, rows: tuple[int, ...]) -> DataFrame:
    """One row per sheet column with one ``level_<row>`` and ``own_<row>`` column per header row."""
    aggs = []
    for r in rows:
        aggs.append(F.max(F.when(F.col("row") == r, F.col("filled"))).alias(f"level_{r}"))
        aggs.append(F.max(F.when(F.col("row") == r, F.col("own"))).alias(f"own_{r}"))
    return filled.groupBy("file_id", "sheet_idx", "col").agg(*aggs)


def unique_names(headers: DataFrame, base: str = "base", out: str = "name") -> DataFrame:
    """Repeats of a name, left to right, become ``name_1``, ``name_2`` and so on."""
    w = Window.partitionBy("file_id", "sheet_idx", base).orderBy("col")
    k = F.row_number().over(w) - 1
    return headers.withColumn(
        out, F.when(k == 0, F.col(base)).otherwise(F.concat(F.col(base), F.lit("_"), k.cast("string")))
    )


def keyword_rows(cells: DataFrame, keywords: DataFrame, min_row: int = 1) -> DataFrame:
    """The first row from ``min_row`` whose column-0 text, lower-cased and trimmed, contains each keyword.

    ``keywords`` has one column ``keyword`` (already lower-cased) and is small and fixed, so it
    is broadcast and the containment test runs as a nested-loop join against column-0 cells only.
    Returns ``file_id, sheet_idx, keyword, row``.
    """
    labels = cells.where(
        (F.col("col") == 0) & (F.col("row") >= min_row) & (F.col("kind") == "text")
    ).select("file_id", "sheet_idx", "row", F.lower(unicode_trim(F.col("text"))).alias("label"))
    hits = labels.join(F.broadcast(keywords), F.col("label").contains(F.col("keyword")))
    return hits.groupBy("file_id", "sheet_idx", "keyword").agg(F.min("row").alias("row"))


def lookup_cells(cells: DataFrame, probes: DataFrame) -> DataFrame:
    """Left-join probes ``(file_id, sheet_idx, row, col, ...)`` to the cell at that position.

    Adds ``text``, ``num`` and ``kind`` (null for a blank cell).
    """
    wanted = probes.select(*CELL_KEY).distinct()
    found = (
        cells.join(wanted, CELL_KEY, "left_semi")
        .groupBy(*CELL_KEY)
        .agg(F.first("text").alias("text"), F.first("num").alias("num"), F.first("kind").alias("kind"))
    )
    return probes.join(found, CELL_KEY, "left")


# SQL statements of the same results over the stored tables, used to check the jobs.

DECODED_DUPLICATE_CLEANUP_SQL = """
SELECT DISTINCT file_id, file_rank, sheet_idx, sheet, n_cols, row, col, text, num, kind FROM sheet_cells
"""

SHEET_SELECTION_SQL = """
WITH s AS (SELECT DISTINCT file_id, sheet_idx, sheet FROM sheet_cells)
SELECT file_id, 'issued_exact' AS role, MIN(sheet_idx) AS sheet_idx, arg_min(sheet, sheet_idx) AS sheet
FROM s WHERE sheet = 'Выдано' GROUP BY file_id
UNION ALL
SELECT file_id, 'issued', MIN(sheet_idx), arg_min(sheet, sheet_idx)
FROM s WHERE contains(lower(sheet), 'выдано') GROUP BY file_id
UNION ALL
SELECT file_id, 'rates', MIN(sheet_idx), arg_min(sheet, sheet_idx)
FROM s WHERE contains(lower(sheet), 'ставк') GROUP BY file_id
"""

KEYWORD_ROWS_SQL = """
WITH k AS (
  SELECT DISTINCT lower(trim(label)) AS keyword FROM series_codes WHERE mart = 'total' AND label IS NOT NULL
  UNION SELECT 'по всем кредитам'
)
SELECT c.file_id, c.sheet_idx, k.keyword, MIN(c.row) AS row
FROM sheet_cells c JOIN k ON contains(lower(c.text), k.keyword)
WHERE c.col = 0 AND c.row >= 1 AND c.kind = 'text'
GROUP BY c.file_id, c.sheet_idx, k.keyword
"""

LOCALE_NUMBERS_SQL = """
WITH t AS (
  SELECT DISTINCT text FROM sheet_cells WHERE row >= 5 AND kind = 'text' AND text IS NOT NULL
),
s AS (SELECT text, replace(replace(text, ' ', ''), ',', '.') AS s FROM t)
SELECT text,
       CASE WHEN s IN ('', 'nan') THEN 0.0
            WHEN regexp_full_match(s, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(s AS DOUBLE) END AS value
FROM s
"""

HEADER_FILL_SQL = """
WITH sheets AS (SELECT file_id, sheet_idx, MAX(n_cols) AS n_cols FROM sheet_cells GROUP BY file_id, sheet_idx),
grid AS (
  SELECT s.file_id, s.sheet_idx, r.row, c.col
  FROM sheets s, (VALUES (3), (4), (5), (6)) r(row), LATERAL (SELECT unnest(range(s.n_cols)) AS col) c
),
own AS (
  SELECT file_id, sheet_idx, row, col,
         MIN(CASE WHEN text IS NOT NULL THEN text
                  WHEN num IS NOT NULL AND NOT isnan(num) THEN CAST(num AS VARCHAR) END) AS own_text
  FROM sheet_cells WHERE row IN (3, 4, 5, 6)
  GROUP BY file_id, sheet_idx, row, col
)
SELECT g.file_id, g.sheet_idx, g.row, g.col,
       last_value(o.own_text IGNORE NULLS) OVER (
         PARTITION BY g.file_id, g.sheet_idx, g.row ORDER BY g.col
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled,
       o.own_text IS NOT NULL AS own
FROM grid g LEFT JOIN own o USING (file_id, sheet_idx, row, col)
"""
