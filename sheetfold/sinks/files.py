"""CSV exports and versioned snapshots.

CSV folders carry a header row and are read back with an explicit schema, so a round trip returns
the same rows and values: outer spaces, line breaks, empty texts, nulls and fractions of a second
are kept. A snapshot is never overwritten in place: each run writes a new version folder and readers
take the highest complete one, so the running plan never reads a folder it is replacing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from sheetfold.sinks.storage import sizes, versions

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "escape": '"',
    "nullValue": "",
}
# Stands for a quoted empty text while a file is parsed, because the parser takes "" for a null. Unicode
# reserves this code point for such internal use, so no text consists of it.
EMPTY_TEXT = "\uffff"


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV with a header in UTF-8; nulls are empty fields, empty texts are ``""``."""
    df.write.mode(mode).options(emptyValue='""', **CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A CSV folder written by :func:`write_csv`, read with the given schema.

    A table of one column loses its null rows, since their lines are blank.
    """
    rows = spark.read.schema(schema).options(multiLine=True, mode="FAILFAST", emptyValue=EMPTY_TEXT, **CSV_OPTIONS).csv(path)
    texts = [f.name for f in rows.schema if isinstance(f.dataType, StringType)]
    return rows.withColumns({name: F.when(F.col(name) == EMPTY_TEXT, "").otherwise(F.col(name)) for name in texts})


def read_snapshot(spark: SparkSession, root: str, schema: StructType | str) -> DataFrame:
    """The latest snapshot version; missing, empty or header-only snapshots give no rows."""
    found = versions(spark, root)
    path = f"{root.rstrip('/')}/v={found[-1]}" if found else None
    if path and any(n for name, n in sizes(spark, path).items() if name.endswith(".csv")):
        return read_csv(spark, path, schema)
    return spark.createDataFrame([], schema)


def write_snapshot(df: DataFrame, root: str) -> str:
    """Write the full current result as the next snapshot version and return its folder."""
    path = f"{root.rstrip('/')}/v={max(versions(df.sparkSession, root), default=0) + 1}"
    write_csv(df, path)
    return path
