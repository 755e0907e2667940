"""Staged tables in the shared checkpoint folder.

Results of Python-side steps (decoded workbooks, parsed pages) are written once and read back,
so later stages neither re-run the decoder nor depend on a long lineage when an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetfold.session import scratch_dir
from sheetfold.sinks import storage


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under a new folder of the checkpoint root and read it back."""
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


class Scratch:
    """Staged tables of one run in a folder of its own, removed once nothing reads them any more.

    As a context manager it removes them all at the end, also after an error; what the block returns must
    not read them.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = scratch_dir(spark, name)

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` under ``name``, once, and read it back."""
        df.write.mode("errorifexists").parquet(f"{self.root}/{name}")
        return self.spark.read.parquet(f"{self.root}/{name}")

    def remove(self, name: str) -> None:
        storage.remove(self.spark, f"{self.root}/{name}")

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        storage.remove(self.spark, self.root)
