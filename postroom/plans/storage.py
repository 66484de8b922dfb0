"""Reports over the object-store listing (``stored_objects``) and its match with the intake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postroom.operators.dedupe import dedupe
from postroom.sources.tables import load_table

INTAKE_BUCKET = "intake-store"
SMALL_FILE_BYTES = 1_048_576


def _objects(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored object (repeated listing rows of a key are exact copies)."""
    return dedupe(load_table(spark, root, "stored_objects"), ["bucket", "object_key"])


def storage_usage_by_prefix(spark: SparkSession, root: str) -> DataFrame:
    o = _objects(spark, root)
    folder = F.substring_index("object_key", "/", 1)
    return o.groupBy("bucket", folder.alias("folder")).agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.sum("size_bytes").cast("bigint").alias("total_bytes"),
        F.count_if(F.col("size_bytes") == 0).alias("n_empty"),
    )


def duplicate_objects_by_etag(spark: SparkSession, root: str) -> DataFrame:
    o = _objects(spark, root).where(~F.col("object_key").endswith("/"))
    g = o.groupBy("bucket", "etag").agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.max("size_bytes").alias("size_bytes"),
        F.min("object_key").alias("first_key"),
    )
    return g.where(F.col("n_objects") >= 2)


def small_file_report(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    o = _objects(spark, root).where(
        ~F.col("object_key").endswith("/") & (F.col("size_bytes") > 0) & (F.col("size_bytes") < SMALL_FILE_BYTES)
    )
    folder = F.regexp_extract("object_key", r"^(.*/)", 1)
    g = o.groupBy("bucket", folder.alias("folder")).agg(
        F.count(F.lit(1)).alias("n_small"), F.sum("size_bytes").cast("bigint").alias("small_bytes")
    )
    return g.where(F.col("n_small") >= k)


def unprocessed_objects(spark: SparkSession, root: str) -> DataFrame:
    o = _objects(spark, root).where(
        (F.col("bucket") == INTAKE_BUCKET)
        & F.col("object_key").startswith("inbox/")
        & ~F.col("object_key").endswith("/")
        & (F.col("size_bytes") > 0)
    )
    taken = load_table(spark, root, "inbound_messages").select(F.col("source_id").alias("object_key"))
    return o.join(taken, "object_key", "left_anti").select("object_key", "size_bytes", "last_modified")


def missing_objects(spark: SparkSession, root: str) -> DataFrame:
    d = dedupe(load_table(spark, root, "inbound_messages").select("source_id"), ["source_id"])
    keys = _objects(spark, root).where(F.col("bucket") == INTAKE_BUCKET).select("object_key")
    missing = d.join(keys, d.source_id == keys.object_key, "left_anti")
    archived = keys.where(F.col("object_key").startswith("archive/")).select(
        F.substring("object_key", len("archive/") + 1, 1 << 30).alias("archived_id")
    )
    j = missing.join(archived, missing.source_id == archived.archived_id, "left")
    return j.select("source_id", F.col("archived_id").isNotNull().alias("archived"))


# Reference SQL (DuckDB dialect) stating each report's result directly over the listing.

STORAGE_USAGE_BY_PREFIX_SQL = """
WITH o AS (SELECT DISTINCT * FROM stored_objects)
SELECT bucket, split_part(object_key, '/', 1) AS folder, count(*) AS n_objects,
       sum(size_bytes) AS total_bytes, count(*) FILTER (WHERE size_bytes = 0) AS n_empty
FROM o GROUP BY 1, 2
"""

DUPLICATE_OBJECTS_BY_ETAG_SQL = """
WITH o AS (SELECT DISTINCT * FROM stored_objects WHERE NOT ends_with(object_key, '/'))
SELECT bucket, etag, count(*) AS n_objects, max(size_bytes) AS size_bytes, min(object_key) AS first_key
FROM o GROUP BY 1, 2 HAVING count(*) >= 2
"""

SMALL_FILE_REPORT_SQL = """
WITH o AS (SELECT DISTINCT * FROM stored_objects
           WHERE NOT ends_with(object_key, '/') AND size_bytes > 0 AND size_bytes < 1048576)
SELECT bucket, regexp_extract(object_key, '^(.*/)', 1) AS folder, count(*) AS n_small,
       sum(size_bytes) AS small_bytes
FROM o GROUP BY 1, 2 HAVING count(*) >= 5
"""

UNPROCESSED_OBJECTS_SQL = """
SELECT DISTINCT object_key, size_bytes, last_modified FROM stored_objects
WHERE bucket = 'intake-store' AND starts_with(object_key, 'inbox/') AND NOT ends_with(object_key, '/')
  AND size_bytes > 0 AND object_key NOT IN (SELECT source_id FROM inbound_messages)
"""

MISSING_OBJECTS_SQL = """
WITH d AS (SELECT DISTINCT source_id FROM inbound_messages),
     k AS (SELECT DISTINCT object_key FROM stored_objects WHERE bucket = 'intake-store')
SELECT source_id, ('archive/' || source_id) IN (SELECT object_key FROM k) AS archived
FROM d WHERE source_id NOT IN (SELECT object_key FROM k)
"""
