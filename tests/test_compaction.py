"""Merging small files: every row stays, at any time."""

import pytest
from pyspark.sql import functions as F

from helpers import canon_rows
from postroom.plans import compaction
from postroom.plans.compaction import compact_store, file_sizes, read_store


@pytest.fixture()
def store(spark, scratch):
    """Three crowded folders, one of them for rows without a value, and two with a single small file."""
    rows = spark.range(3000).select(
        (F.col("id") % 700).alias("n"), F.lit("é").alias("text"), F.array(F.col("id") % 3).alias("list"),
        F.when(F.col("id") % 3 > 0, F.date_add(F.lit("2025-01-01").cast("date"), (F.col("id") % 3).cast("int"))).alias("day"),
    )
    rows.repartition(5).write.partitionBy("day").parquet(f"{scratch}/store")
    for day in ("2025-02-01", "2025-02-02"):
        rows.limit(9).withColumn("day", F.lit(day).cast("date")).coalesce(1).write.partitionBy("day").mode("append").parquet(f"{scratch}/store")
    return f"{scratch}/store"


def files(spark, store):
    return {(r.path, r.modificationTime) for r in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(store).drop("content").collect()}


def test_rows_stay_and_a_second_run_rewrites_nothing(spark, store):
    before, schema, old = canon_rows(spark.read.parquet(store).collect()), spark.read.parquet(store).schema, files(spark, store)
    assert compact_store(spark, store, "day") == ["2025-01-02", "2025-01-03", "__HIVE_DEFAULT_PARTITION__"]
    after = spark.read.parquet(store)
    assert canon_rows(after.collect()) == before and after.schema == schema
    assert canon_rows(read_store(spark, store, "day").collect()) == before
    assert file_sizes(spark, store, "day").groupBy("folder").count().where("count > 1").isEmpty()
    new = files(spark, store)
    assert {p for p, _ in new & old} == {p for p, _ in old if "2025-02" in p}
    assert compact_store(spark, store, "day") == []
    assert files(spark, store) == new


@pytest.mark.parametrize("step", ["_note", "_replace"])
def test_a_run_that_stops_halfway(spark, store, monkeypatch, step):
    before = canon_rows(spark.read.parquet(store).collect())

    def stops(*args):
        if step == "_replace":  # only a part of one folder is written again
            half = spark.read.parquet(args[3]).where("day = '2025-01-02'").limit(7)
            half.write.partitionBy("day").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(store)
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(compaction, step, stops)
        compact_store(spark, store, "day")
    assert canon_rows(read_store(spark, store, "day").collect()) == before
    compact_store(spark, store, "day")
    assert canon_rows(spark.read.parquet(store).collect()) == before
    assert compact_store(spark, store, "day") == []


def test_large_folders_get_files_of_equal_size(spark, store, monkeypatch):
    before = canon_rows(spark.read.parquet(store).collect())
    monkeypatch.setattr(compaction, "MERGED_BYTES", 2_000)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # which would join such tiny parts
    try:
        compact_store(spark, store, "day")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    counts = {r.folder: r["count"] for r in file_sizes(spark, store, "day").groupBy("folder").count().collect()}
    assert counts["2025-01-02"] > 1 and counts["2025-02-01"] == 1
    assert canon_rows(spark.read.parquet(store).collect()) == before
