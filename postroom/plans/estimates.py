"""Approximate measures of the intake, sized for very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postroom.operators.dedupe import dedupe
from postroom.operators.sketches import approx_distinct, approx_quantiles
from postroom.plans.intake import assessed_deliveries, mutations_of
from postroom.sources.tables import load_table


def approx_distinct_entities(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct entities per document sender of accepted files (HLL, lg_k = 14)."""
    m = mutations_of(assessed_deliveries(spark, root), extra=())
    return m.groupBy("sender_id").agg(approx_distinct("entity_id", 14).cast("bigint").alias("approx_entities"))


def approx_quantity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    m = mutations_of(assessed_deliveries(spark, root), extra=())
    q = m.groupBy(F.coalesce("action", F.lit("none")).alias("action")).agg(
        F.count(F.lit(1)).alias("n_mutations"), approx_quantiles("quantity", [0.5, 0.95]).alias("q")
    )
    return q.select("action", "n_mutations", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p95"))


def approx_heavy_senders(spark: SparkSession, root: str, share: float = 0.05) -> DataFrame:
    """Envelope senders holding at least ``share`` of all distinct files.

    Counts per sender are combined map-side, so each task holds one counter per sender it
    sees; the total is a single number computed first.
    """
    d = dedupe(load_table(spark, root, "inbound_messages").select("source_id", "sender_id"), ["source_id"])
    total = d.count()
    counts = d.where(F.col("sender_id").isNotNull()).groupBy("sender_id").agg(
        F.count(F.lit(1)).alias("approx_deliveries")
    )
    return counts.where(F.col("approx_deliveries") >= F.lit(share * total))


def approx_distinct_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct non-null document texts (HLL over the UTF-8 bytes)."""
    inbound = load_table(spark, root, "inbound_messages")
    return inbound.agg(approx_distinct("xml", 16).cast("bigint").alias("approx_distinct"))


# Reference SQL (DuckDB dialect): the exact heavy senders.
APPROX_HEAVY_SENDERS_SQL = """
WITH d AS (SELECT DISTINCT source_id, sender_id FROM inbound_messages)
SELECT sender_id, count(*) AS approx_deliveries FROM d WHERE sender_id IS NOT NULL
GROUP BY 1 HAVING count(*) >= 0.05 * (SELECT count(*) FROM d)
"""
