"""A lasting store of verdicts, which repeated intake runs extend.

The delivery table grows; each run is given all of it and validates only files that no earlier run
has seen. A run writes its verdicts, with the typed documents, to a folder of its own and then adds
one line to the store's log. Readers take the folders named there, so a run that stops halfway leaves
the store as it was. One run at a time may write to a store.

Reports read a store once :func:`report_from` has named it for a table folder.
"""

from __future__ import annotations

import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postroom.operators.validation import SchemaRegistry
from postroom.plans import intake
from postroom.sources.tables import read_or_empty
from postroom.workspace import new_folder, saved


@dataclass(frozen=True)
class IntakeRun:
    """What one run added, and how many files have a verdict after it."""

    n_validated: int
    n_accepted: int
    n_rejected: int
    n_mutations: int
    n_known: int


RUN_LOG = "run int, folder string, n_validated bigint, n_accepted bigint, n_rejected bigint, n_mutations bigint, n_known bigint"


class VerdictStore:
    """The verdicts kept below ``path``, one per ``source_id``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def runs(self) -> DataFrame:
        """The log: one row per run that added verdicts."""
        return read_or_empty(self.spark, f"{self.path}/runs", RUN_LOG)

    def folders(self) -> list[str]:
        """Where the verdicts lie, one folder per run."""
        return [r.folder for r in self.runs().select("folder", "run").orderBy("run").collect()]

    def verdicts(self) -> DataFrame:
        """All verdicts (see :func:`postroom.plans.intake.verdict_plan`)."""
        folders = self.folders()
        if not folders:
            raise FileNotFoundError(f"no run has written to {self.path}")
        return self.spark.read.parquet(*folders)

    def extend(self, messages: DataFrame, registry: SchemaRegistry) -> IntakeRun:
        """Validate the files of ``messages`` that have no verdict yet. A later run without any writes
        nothing; the first one always writes, so that an empty store can be read."""
        last = self.runs().orderBy(F.desc("run")).first()
        fresh = self._unseen(messages) if last else messages
        if fresh is None:
            return IntakeRun(0, 0, 0, 0, last.n_known)
        folder = f"{self.path}/verdicts/{uuid.uuid4().hex}"
        intake.stage_batch(fresh, registry, folder)
        n_mutations = F.coalesce(F.sum(F.when(F.col("is_valid"), F.size("doc.items"))), F.lit(0))
        n, accepted, mutations = self.spark.read.parquet(folder).agg(F.count(F.lit(1)), F.count_if("is_valid"), n_mutations).first()
        run = IntakeRun(n, accepted, n - accepted, mutations, n + (last.n_known if last else 0))
        line = {"run": last.run + 1 if last else 1, "folder": folder, **asdict(run)}
        self.spark.createDataFrame([line], RUN_LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/runs")
        return run

    def _unseen(self, messages: DataFrame) -> DataFrame | None:
        """The rows of files without a verdict; None if there are none.

        Only ids and arrival times are compared with the store. The span of the new arrivals then goes
        to the scan as a filter, so the text of the history is hardly read again."""
        known = self.verdicts().select("source_id")
        arrival = F.col("received_at") if "received_at" in messages.columns else F.lit(None)
        ids = messages.select("source_id", arrival.cast("string").alias("at")).join(known, "source_id", "left_anti")
        ids = saved(ids.distinct(), new_folder(self.spark, "unseen"))
        n, dated, first, last = ids.agg(F.count(F.lit(1)), F.count("at"), F.min("at"), F.max("at")).first()
        if not n:
            return None
        if n == dated:
            kind = messages.schema["received_at"].dataType
            messages = messages.where(F.col("received_at").between(F.lit(first).cast(kind), F.lit(last).cast(kind)))
        return messages.join(ids.select("source_id").distinct(), "source_id", "left_semi")


def report_from(spark: SparkSession, root: str, store: VerdictStore) -> None:
    """Let this session's reports over the table folder ``root`` read the verdicts of ``store``."""
    intake.keep_verdicts(spark, root, store.verdicts)
