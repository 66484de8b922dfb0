"""Repeated copies of a partitioned source that grows and whose older parts are still corrected.

A run lists the source's files, reads the folders that are new or were written anew since the job's last
committed run, and replaces the same folders of the target. What it has copied is noted last, in one
line per folder, so the next run makes up for one that stopped before.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from postroom.plans.compaction import file_sizes, folder_name
from postroom.plans.intake import ReconciliationError
from postroom.sources.tables import read_or_empty, same_or_nested

#: In the target, and hidden from Spark's readers like everything that begins with an underscore.
COPIED = "_copied"
COPIED_FOLDERS = "job string, run int, folder string, digest bigint"


@dataclass(frozen=True)
class CopyRun:
    """How many folders of the source a run read."""

    n_new: int
    n_changed: int


def copy_changes(spark: SparkSession, job: str, source: str, target: str, column: str) -> CopyRun:
    """Bring the Parquet table ``target`` up to date with ``source``; both are partitioned by ``column``.

    Only names, sizes and times of files tell whether a folder has changed. One run of a job at a time
    may write to a target. A folder that vanished or lost all its rows is an error, because the
    target would keep the rows; nothing is noted then."""
    if same_or_nested(spark, source, target):
        raise ValueError(f"source {source!r} and target {target!r} are the same or nested")
    log = f"{target.rstrip('/')}/{COPIED}"
    copied = read_or_empty(spark, log, COPIED_FOLDERS).where(F.col("job") == job)
    before = copied.groupBy("folder").agg(F.max_by("digest", "run").alias("was"), F.max("run").alias("run"))
    now = file_sizes(spark, source, column).groupBy("folder").agg(
        F.bit_xor(F.xxhash64("path", "size_bytes", "written_at")).alias("digest"), F.min(F.regexp_replace("path", r"/[^/]*\z", "")).alias("path")
    )
    # Names of folders only: as many as were written since the last run.
    changed = now.join(before, "folder", "full").where("NOT digest <=> was").collect()
    if gone := sorted(r.folder for r in changed if r.digest is None):
        raise ReconciliationError(f"{len(gone)} folders are no longer in {source}, the first is {gone[0]}")
    if not changed:
        return CopyRun(0, 0)

    whole = spark.read.parquet(source)
    rows = spark.read.schema(whole.schema).option("basePath", source).parquet(*[r.path for r in changed])
    rows.write.partitionBy(column).mode("overwrite").options(partitionOverwriteMode="dynamic", compression="zstd").parquet(target)
    held = spark.read.schema(whole.schema).parquet(target).where(folder_name(column).isin([r.folder for r in changed]))
    if (n_read := rows.count()) != (n_held := held.count()):
        raise ReconciliationError(f"{n_held} rows in the target for {n_read} in the source")

    run = (copied.agg(F.max("run")).first()[0] or 0) + 1
    lines = [(job, run, r.folder, r.digest) for r in changed]
    spark.createDataFrame(lines, COPIED_FOLDERS).coalesce(1).write.mode("append").parquet(log)
    n_new = sum(r.was is None for r in changed)
    return CopyRun(n_new, len(changed) - n_new)
