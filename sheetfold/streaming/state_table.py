"""An upserted key-value table written by ``foreachBatch``.

Each micro-batch appends only its changed keys, as ``changes/v=<batch_id>``; a reader takes every key's
row from its latest batch. Now and then all of them are merged into ``whole/v=<batch_id>``, from which
readers go on, so that neither a batch nor a reader ever handles more than a bounded number of folders.
A batch replayed after a restart writes the same folders from the same inputs, so the table never holds
duplicates or gaps, and the streaming checkpoint decides which batches still need to run. Folders older
than the latest merge are no longer read and can be deleted at any time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.sinks.storage import versions

MERGE_EVERY = 20


def _folders(spark: SparkSession, root: str, until: int | None) -> tuple[list[int], list[int]]:
    """The latest merge (none or one) and the batches after it, up to ``until``."""
    whole = [v for v in versions(spark, f"{root}/whole") if until is None or v < until][-1:]
    changes = versions(spark, f"{root}/changes", after=whole[0] if whole else -1)
    return whole, [v for v in changes if until is None or v <= until]


def read_state(spark: SparkSession, root: str, schema: str, keys: Sequence[str], until: int | None = None) -> DataFrame:
    """The current row of every key, or that after batch ``until``; an empty table if there is none."""
    whole, changes = _folders(spark, root, until)
    parts = [(f"{root}/whole", v) for v in whole] + [(f"{root}/changes", v) for v in changes]
    rows = spark.createDataFrame([], schema)
    columns = rows.columns
    rows = rows.withColumn("batch", F.lit(-1))
    for folder, v in parts:
        rows = rows.unionByName(spark.read.schema(schema).parquet(f"{folder}/v={v}").withColumn("batch", F.lit(v)))
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*columns), "batch").alias("row"))
    return latest.select("row.*")


def upsert_batches(root: str, keys: Sequence[str], schema: str, merge_every: int = MERGE_EVERY):
    """A ``foreachBatch`` function that puts each batch's rows in place of the keys' earlier ones."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        columns = spark.createDataFrame([], schema).columns
        batch.select(columns).write.mode("overwrite").parquet(f"{root}/changes/v={batch_id}")
        if len(_folders(spark, root, batch_id)[1]) >= merge_every:
            read_state(spark, root, schema, keys, batch_id).write.mode("overwrite").parquet(f"{root}/whole/v={batch_id}")

    return write
