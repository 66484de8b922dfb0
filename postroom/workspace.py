"""Where jobs keep intermediate and output tables.

Jobs write staged tables, outboxes and streaming checkpoints below the session's checkpoint
directory (``spark.checkpoint.dir``), which on a cluster must be a shared folder (HDFS, S3, ...).
A local session without one gets a fresh temporary folder; a cluster session without one is an
error, because executors cannot share a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set up from configuration when still unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="postroom-"))
    else:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for postroom jobs")
    return sc.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path that no earlier run has used, below the work root; nothing is created yet."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def passing_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A new folder like that of ``new_folder``, removed with all that was saved in it once the block ends.
    Tables that are used later must not read from it."""
    folder = new_folder(spark, purpose)
    try:
        yield folder
    finally:
        place = spark._jvm.org.apache.hadoop.fs.Path(folder)
        place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(place, True)


def saved(df: DataFrame, path: str, **options) -> DataFrame:
    """Write a table to a new folder and read it back: a cut in the lineage that survives lost
    executors and gives Spark the real size of what follows. ``options`` are those of the writer."""
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
