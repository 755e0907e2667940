"""Check of parsed reports against the cumulative figures that the reports publish themselves.

The loads skip the columns that cover several months. Here they are read on their own and compared with
the sum of the months that the loads took from the same file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetfold.functions import cumulative_period, locale_number, sum_exact
from sheetfold.operators.cells import ReportSheets
from sheetfold.plans import agri, industry

TOLERANCE = 1.0  # published figures are rounded
KEY = ["file_id", "TYPE", "PERIOD"]


def agri_published(report: ReportSheets, codes: DataFrame) -> DataFrame:
    """``file_id, TYPE, PERIOD, published`` of cumulative agri columns; of repeats the rightmost counts."""
    blank = F.translate(F.col("text"), " ", "").isin("", "nan")
    number = F.when(F.col("kind") == "number", F.col("num")).when(~blank, locale_number(F.col("text")))
    known = agri.agri_codes(codes).where("label is not null")
    cells = agri.agri_columns(report).where("kind is not null").withColumns(
        {"PERIOD": cumulative_period(F.col("period_label")), "number": number}
    )
    read = cells.where("PERIOD is not null and number is not null").join(F.broadcast(known), "label")
    return read.groupBy(*KEY).agg(F.max_by("number", "col").alias("published"))


def industry_published(report: ReportSheets, codes: DataFrame) -> DataFrame:
    """The same of cumulative industry columns; of repeats the leftmost column, then the topmost row counts."""
    columns = industry.sum_columns(report).withColumn("PERIOD", cumulative_period(F.substring_index("name", "_", 1)))
    cells = industry.body_cells(report, columns.where("PERIOD is not null"), industry.known_rows(report, codes))
    return cells.where("kind = 'number'").groupBy(*KEY).agg(F.min_by("num", F.struct("col", "row")).alias("published"))


def compare(published: DataFrame, months: DataFrame) -> DataFrame:
    """Add ``computed``, the sum of the file's months from January on, ``n_months`` and ``status``.

    ``months`` holds ``file_id, TYPE, PERIOD, value``. A figure meets the months of its own year only.
    """
    of_year = months.select("file_id", "TYPE", F.year("PERIOD").alias("year"), F.col("PERIOD").alias("month"), "value")
    covered = (
        (F.col("p.file_id") == F.col("m.file_id")) & (F.col("p.TYPE") == F.col("m.TYPE"))
        & (F.year("p.PERIOD") == F.col("m.year")) & (F.col("m.month") <= F.col("p.PERIOD"))
    )
    joined = published.alias("p").join(of_year.alias("m"), covered, "left")
    sums = joined.groupBy("p.file_id", "p.TYPE", "p.PERIOD", "published").agg(
        sum_exact(F.col("value")).alias("computed"), F.count("value").alias("n_months")
    )
    close = F.abs(F.col("published") - F.col("computed")) <= TOLERANCE
    status = F.when(F.col("n_months") < F.month("PERIOD"), "incomplete").when(close, "ok").otherwise("mismatch")
    return sums.withColumn("status", status)


def published_total_audit(agri_report: ReportSheets, industry_report: ReportSheets, codes: DataFrame) -> DataFrame:
    """Every cumulative figure of agri and industry reports next to the sum of the months read."""
    found = compare(agri_published(agri_report, codes), agri.agri_file_facts(agri_report, codes))
    months = industry.industry_file_facts(industry_report, codes).where("PERIOD_TYPE = 'month'")
    other = compare(industry_published(industry_report, codes), months)
    columns = [*KEY, "published", "computed", "n_months", "status"]
    return found.select(F.lit(agri.MART).alias("mart"), *columns).unionByName(
        other.select(F.lit(industry.MART).alias("mart"), *columns)
    )
