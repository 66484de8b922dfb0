"""Taking in a batch anew after a wrongly registered schema was corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postroom.operators.validation import SchemaRegistry
from postroom.plans.intake import IntakeResult, ingest, publish_batch, stage_batch
from postroom.workspace import new_folder, saved


def ingest_by_version(messages: DataFrame, registry: SchemaRegistry, out_dir: str) -> dict[int | None, IntakeResult]:
    """Take in messages as one batch per declared schema version, so that a version can be revised
    without touching what the others have published. Messages without a registered version make up
    the batch ``None``."""
    version = F.col("schema_id")
    batches = {i: ingest(messages.where(version == i), registry, out_dir, batch=f"schema-{i}") for i in registry.schema_ids}
    return batches | {None: ingest(messages.where(~registry.known(version)), registry, out_dir, batch="schema-none")}


def revise_batch(batch: IntakeResult, messages: DataFrame, registry: SchemaRegistry) -> tuple[IntakeResult, DataFrame]:
    """Validate the messages of a batch again, and publish it anew if any verdict differs.

    Returns the batch as it now stands and one row per file with another verdict: ``source_id,
    old_status, new_status, old_code, new_code, n_mutations``. The last is the number of mutations that
    the outbox gained or lost by it.

    Verdicts are compared with the staged table of ``batch``, which stays as it is. After a run that
    stopped halfway, the same call therefore finds the same changes and replaces what was left. Receipts
    are written last. If no verdict differs, no output is written."""
    spark = messages.sparkSession
    staged = new_folder(spark, "revised")
    n_rows = stage_batch(messages, registry, staged)

    def verdicts(path: str, age: str) -> DataFrame:
        status = F.when(F.col("is_valid"), "ACCEPTED").otherwise("REJECTED")
        return spark.read.parquet(path).select(
            "source_id", status.alias(f"{age}_status"), F.col("error_code").alias(f"{age}_code"), F.size("doc.items").alias(f"{age}_items")
        )

    differs = ~F.col("old_status").eqNullSafe(F.col("new_status")) | ~F.col("old_code").eqNullSafe(F.col("new_code"))
    n_mutations = F.when(F.col("old_status").eqNullSafe(F.col("new_status")), 0).otherwise(F.greatest("old_items", "new_items", F.lit(0)))
    both = verdicts(batch.staged_path, "old").join(verdicts(staged, "new"), "source_id", "full")
    changes = both.where(differs).select(
        "source_id", "old_status", "new_status", "old_code", "new_code", n_mutations.cast("bigint").alias("n_mutations")
    )
    changes = saved(changes, new_folder(spark, "revision"))
    if changes.isEmpty():
        return batch, changes
    return publish_batch(spark, staged, batch.out_dir, n_rows, batch=batch.batch), changes
