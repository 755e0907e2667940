"""Access to the stored input tables by name.

Every reader returns a lazy DataFrame, so the columns and filters a job uses are pushed into
the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CELL_COLUMNS = ("file_id", "file_rank", "sheet_idx", "sheet", "n_cols", "row", "col", "text", "num", "kind")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table ``name`` stored as Parquet under the folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


class Inputs:
    """The input tables of one data folder, read on first use."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    @staticmethod
    def cell_columns() -> tuple[str, ...]:
        return CELL_COLUMNS

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @property
    def sheet_cells(self) -> DataFrame:
        return self.table("sheet_cells")

    @property
    def landed_files(self) -> DataFrame:
        return self.table("landed_files")

    @property
    def series_codes(self) -> DataFrame:
        return self.table("series_codes")

    @property
    def mart_loads(self) -> DataFrame:
        return self.table("mart_loads")

    @property
    def rubric_pages(self) -> DataFrame:
        return self.table("rubric_pages")

    @property
    def fetched_docs(self) -> DataFrame:
        return self.table("fetched_docs")
