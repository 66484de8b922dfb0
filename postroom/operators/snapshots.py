"""A Parquet table updated by whole snapshots, each published by an entry in a commit log.

A merge writes the complete new state as a new snapshot folder and only then appends its
number to the log. Readers use the newest logged snapshot, so a merge that fails half way
leaves the table as it was: the partial folder is never logged and the next attempt replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class SnapshotTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._committed: int | None = None

    @property
    def _log(self) -> str:
        return f"{self.path}/commits"

    def _data(self, version: int) -> str:
        return f"{self.path}/snapshots/{version:08d}"

    def version(self) -> int | None:
        """The newest committed snapshot number, or None for a table never committed.

        A table object remembers the snapshots it committed itself (one writer per table).
        """
        if self._committed is not None:
            return self._committed
        try:
            row = self.spark.read.parquet(self._log).agg(F.max("version")).first()
        except AnalysisException:
            return None
        return row[0]

    def read(self) -> DataFrame:
        v = self.version()
        if v is None:
            raise FileNotFoundError(f"no committed snapshot in {self.path}")
        return self.spark.read.parquet(self._data(v))

    def commit(self, state: DataFrame) -> int:
        """Write ``state`` as the next snapshot, then publish it. Returns its number."""
        v = (self.version() or 0) + 1
        state.write.mode("overwrite").parquet(self._data(v))
        self.spark.createDataFrame([(v,)], "version int").write.mode("append").parquet(self._log)
        self._committed = v
        return v
