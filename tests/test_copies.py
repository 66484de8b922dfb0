"""Repeated copies of a growing source. All rows are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import canon_rows
from postroom.plans import copies
from postroom.plans.copies import CopyRun, copy_changes
from postroom.plans.intake import ReconciliationError


@pytest.fixture()
def places(spark, scratch):
    def put(*rows):
        """Replace the folders of the days given."""
        df = spark.createDataFrame(rows, "id bigint, text string, day string").withColumn("day", F.col("day").cast("date"))
        df.write.partitionBy("day").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(f"{scratch}/source")

    return put, f"{scratch}/source", f"{scratch}/target"


def same(spark, source, target):
    a, b = spark.read.parquet(source), spark.read.parquet(target)
    return a.schema == b.schema and canon_rows(a.collect()) == canon_rows(b.collect())


def files(target):
    return {f"{d}/{n}": os.stat(f"{d}/{n}").st_mtime_ns for d, _, names in os.walk(target) for n in names if "day=" in d}


def test_only_changes_are_copied(spark, places):
    put, source, target = places
    put((1, "a", "2025-01-01"), (1, "a", "2025-01-01"), (2, None, None))
    assert copy_changes(spark, "copy", source, target, "day") == CopyRun(2, 0) and same(spark, source, target)
    first = files(target)
    put((2, "late", None), (3, "", "2025-01-02"))
    assert copy_changes(spark, "copy", source, target, "day") == CopyRun(1, 1) and same(spark, source, target)
    untouched = {p: t for p, t in first.items() if "day=2025-01-01" in p}
    assert untouched and untouched.items() <= files(target).items()
    second = files(target)
    assert copy_changes(spark, "copy", source, target, "day") == CopyRun(0, 0) and files(target) == second
    # Another job has read nothing yet, whatever the target holds.
    assert copy_changes(spark, "other", source, target, "day") == CopyRun(3, 0) and same(spark, source, target)


def test_next_run_makes_up_for_a_stopped_one(spark, places, monkeypatch):
    put, source, target = places
    put((1, "a", "2025-01-01"))
    copy_changes(spark, "copy", source, target, "day")
    put((1, "b", "2025-01-01"), (2, "c", "2025-01-02"))
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        def stops(_):
            raise KeyboardInterrupt
        patched.setattr(copies, "folder_name", stops)
        copy_changes(spark, "copy", source, target, "day")
    assert copy_changes(spark, "copy", source, target, "day") == CopyRun(1, 1) and same(spark, source, target)


def test_what_cannot_be_copied(spark, places):
    put, source, target = places
    put((1, "a", "2025-01-01"), (2, "b", "2025-01-02"))
    copy_changes(spark, "copy", source, target, "day")
    with pytest.raises(ValueError, match="nested"):
        copy_changes(spark, "copy", source, f"{source}/day=2025-01-01", "day")
    spark.read.parquet(source).where("day = '2025-01-01'").write.partitionBy("day").parquet(f"{source}-less")
    with pytest.raises(ReconciliationError, match="1 folders are no longer"):
        copy_changes(spark, "copy", f"{source}-less", target, "day")
