"""Streaming variants of landing and latest-value tracking.

Both read their input table as a file stream, keep per-key state in Spark's state store and
write every micro-batch's changed keys into an upserted state table. Their aggregates (earliest
success, highest package) are order-independent, so the final table does not depend on arrival
order or batch sizes, and late rows are always applied (no watermark drops them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.functions import nan_to_null
from sheetfold.session import scratch_dir
from sheetfold.sources.fetch import route
from sheetfold.streaming.state_table import read_state, upsert_batches

LANDING_SCHEMA = "url string, doc_id bigint, requested_at timestamp_ntz"
LATEST_SCHEMA = (
    "mart string, type int, period date, period_type string, package_id bigint, type_description string, "
    "amount double, rate_percentage double"
)
SERIES_KEY = ["mart", "type", "period", "period_type"]
BATCH_BYTES = 1 << 30  # new files that one micro-batch takes, unless their number is given


def _stream(spark: SparkSession, path: str, files_per_trigger: int | None) -> DataFrame:
    """New files as a stream. Every micro-batch runs a task per part of the state, so by default their number
    follows the size of the input, not the number of its files."""
    schema = spark.read.parquet(path.replace("[t]", "t")).schema if "[t]" in path else spark.read.parquet(path).schema
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).parquet(path)


def first_workbook_downloads(fetches: DataFrame) -> DataFrame:
    """Per URL, the earliest status-200 workbook fetch (ties: lowest doc_id)."""
    ok = fetches.where((F.col("status") == 200) & (route(F.col("content_type")) == "xlsx"))
    first = ok.groupBy("url").agg(
        F.min(F.struct(F.col("requested_at").cast("timestamp_ntz").alias("requested_at"), "doc_id")).alias("f")
    )
    return first.select("url", "f.doc_id", "f.requested_at")


def latest_by_key(loads: DataFrame) -> DataFrame:
    """Per series key, the row of the highest package carrying it."""
    kept = loads.groupBy("mart", "type", "period", "period_type").agg(
        F.max_by(
            F.struct("package_id", "type_description", nan_to_null(F.col("amount")).alias("amount"),
                     nan_to_null(F.col("rate_percentage")).alias("rate_percentage")),
            F.col("package_id"),
        ).alias("k")
    )
    return kept.select("mart", "type", "period", "period_type", "k.package_id", "k.type_description", "k.amount",
                       "k.rate_percentage")


def run_to_state(df: DataFrame, keys: list[str], schema: str, state_root: str, checkpoint: str) -> None:
    """Drain the stream now (``availableNow``) into the upserted state table."""
    q = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_batches(state_root, keys, schema))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def streaming_landing(spark: SparkSession, source: str, state_root: str | None = None,
                      checkpoint: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Stream fetch results from ``source`` and return the first workbook download per URL."""
    root = scratch_dir(spark, "stream-landing") if state_root is None else state_root
    ckpt = checkpoint or f"{root}/_checkpoint"
    stream = _stream(spark, source, files_per_trigger).select("doc_id", "url", "requested_at", "status", "content_type")
    run_to_state(first_workbook_downloads(stream), ["url"], LANDING_SCHEMA, f"{root}/state", ckpt)
    return read_state(spark, f"{root}/state", LANDING_SCHEMA, ["url"])


def streaming_latest_values(spark: SparkSession, source: str, state_root: str | None = None,
                            checkpoint: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Stream warehouse rows from ``source`` and return the latest value of every series key."""
    root = scratch_dir(spark, "stream-latest") if state_root is None else state_root
    ckpt = checkpoint or f"{root}/_checkpoint"
    stream = _stream(spark, source, files_per_trigger)
    run_to_state(latest_by_key(stream), SERIES_KEY, LATEST_SCHEMA, f"{root}/state", ckpt)
    return read_state(spark, f"{root}/state", LATEST_SCHEMA, SERIES_KEY)
