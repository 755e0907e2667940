"""Audit of the landing folder: are the report bodies still there as they were registered?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.sources.tables import Inputs


def audit_landing(register: DataFrame, folder: DataFrame) -> DataFrame:
    """One row per file name in the register or the folder, with ``status``.

    ``lost`` files are missing from the folder, ``unregistered`` ones from the register, ``changed`` ones have
    another digest than their latest entry or, where that has none, another size; the others are ``ok``. A
    renamed file is both lost and unregistered. Contents are reduced to digests before the tables meet.
    """
    entry = F.struct("landing_id", "n_bytes", F.lower("sha256").alias("sha256"))
    entries = register.groupBy("file_name").agg(F.max_by(entry, F.struct("landed_at", "landing_id")).alias("entry"))
    found = folder.select(
        "file_name", F.length("content").cast("bigint").alias("found_bytes"), F.sha2("content", 256).alias("found_sha256")
    )
    same = F.when(F.col("entry.sha256").isNotNull(), F.col("entry.sha256") == F.col("found_sha256")).otherwise(
        F.col("entry.n_bytes") == F.col("found_bytes")
    )
    status = (
        F.when(F.col("found_bytes").isNull(), "lost").when(F.col("entry").isNull(), "unregistered").when(same, "ok").otherwise("changed")
    )
    return entries.join(found, "file_name", "full").select(
        "file_name", status.alias("status"), F.col("entry.landing_id").alias("landing_id"), "found_bytes", "found_sha256"
    )


def landing_audit(spark: SparkSession, base: str) -> DataFrame:
    """Lost, changed and unregistered report bodies of the landing folder."""
    t = Inputs(spark, base)
    return audit_landing(t.table("landing_register"), t.table("landing_folder"))


LANDING_AUDIT_SQL = """
WITH entry AS (
  SELECT * FROM landing_register
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, landing_id DESC) = 1
)
SELECT coalesce(e.file_name, f.file_name) AS file_name,
       CASE WHEN f.file_name IS NULL THEN 'lost'
            WHEN e.file_name IS NULL THEN 'unregistered'
            WHEN lower(e.sha256) = sha256(f.content) THEN 'ok'
            WHEN e.sha256 IS NULL AND e.n_bytes = octet_length(f.content) THEN 'ok'
            ELSE 'changed' END AS status,
       e.landing_id, octet_length(f.content) AS found_bytes, sha256(f.content) AS found_sha256
FROM entry e FULL JOIN landing_folder f ON e.file_name = f.file_name
"""
