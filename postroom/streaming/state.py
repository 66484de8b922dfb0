"""State store choice for the streaming jobs.

De-duplication keeps every seen source_id and the monitors keep one entry per window, sender or
session, so state grows with the input. Spark's default store keeps all of it in executor
memory; the RocksDB store keeps it on local disk and checkpoints it to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
IN_MEMORY = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_disk_backed_state(spark: SparkSession) -> None:
    """Use the RocksDB state store for new streaming queries, unless a store was chosen."""
    if spark.conf.get(PROVIDER_KEY, IN_MEMORY) == IN_MEMORY:
        spark.conf.set(PROVIDER_KEY, ROCKSDB)


def default_state_partitions(spark: SparkSession) -> int:
    """Twice the cluster's parallelism: state partitions are fixed for the life of a query's
    checkpoint, so they follow the cores available rather than a per-query default."""
    return 2 * spark.sparkContext.defaultParallelism


def start_with_state_partitions(spark: SparkSession, start, partitions: int | None = None):
    """Call ``start()`` (which starts a streaming query) with ``partitions`` state partitions.

    A query takes its configuration when it starts and records the partition count in its
    checkpoint, so the session setting is restored right after the start.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions or default_state_partitions(spark)))
    try:
        return start()
    finally:
        spark.conf.set(key, before)
