"""What resent and rejected messages put right: corrections, repairs, and files taken in after all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postroom.functions.calendar import day_of, seconds_between
from postroom.operators.messages import generate_mutations
from postroom.operators.records import mutation_records, publish, to_records
from postroom.operators.validation import SchemaRegistry, with_matching_version
from postroom.plans.intake import (
    IntakeResult,
    ReconciliationError,
    assessed_deliveries,
    publish_batch,
    registry_of,
    staged_batch,
)
from postroom.sources.tables import read_or_empty
from postroom.workspace import new_folder, saved

# --- resent messages --------------------------------------------------------------------------


def item_changes(deliveries: DataFrame) -> DataFrame:
    """Compare each accepted delivery of a message with the one before it, item by item.

    ``message_id, source_id, mutation_index, change`` and the items ``old`` and ``new``; one row per
    position that differs. Deliveries follow each other by ``received_at``, then ``source_id``.

    Only ids and times are sorted by message. The items are joined by file, so a message that is
    resent very often brings no task more than its ids."""
    accepted = deliveries.where("is_valid").select("source_id", "received_at", "doc.message_id", "doc.items")
    before = F.lag("source_id").over(Window.partitionBy("message_id").orderBy("received_at", "source_id"))
    resent = accepted.select("message_id", "source_id", before.alias("previous_id")).where("previous_id IS NOT NULL")
    now = accepted.select("source_id", F.col("items").alias("new"))
    then = accepted.select(F.col("source_id").alias("previous_id"), F.col("items").alias("old"))
    places = resent.join(now, "source_id").join(then, "previous_id").select(
        "message_id", "source_id", F.posexplode(F.arrays_zip("old", "new")).alias("mutation_index", "item")
    ).select("message_id", "source_id", F.col("mutation_index").cast("int").alias("mutation_index"), "item.*")
    change = F.when(F.col("old").isNull(), "ADDED").when(F.col("new").isNull(), "REMOVED").otherwise("CHANGED")
    return places.where(~F.col("old").eqNullSafe(F.col("new"))).select("message_id", "source_id", "mutation_index", change.alias("change"), "old", "new")


def publish_corrections(deliveries: DataFrame, out_dir: str, topic: str = "corrections") -> DataFrame:
    """Write the item changes of all resends below ``out_dir``, publish them to its outbox under
    the keys of the mutations they correct, and return them."""
    changes = saved(item_changes(deliveries), f"{out_dir}/changes")
    records = to_records(changes, topic, ["message_id", "mutation_index"], ["source_id", "message_id", "mutation_index", "change", "old", "new"])
    publish(records, "parquet", f"{out_dir}/outbox")
    return changes


def resend_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Publish what each resent message adds, changes or withdraws against its last delivery, so
    that consumers can also remove what it no longer holds."""
    changes = publish_corrections(assessed_deliveries(spark, root), new_folder(spark, "corrections"))
    return changes.select(
        "message_id", "source_id", "mutation_index", "change",
        F.col("old.entity_id").alias("old_entity_id"), F.col("new.entity_id").alias("new_entity_id"),
        F.col("old.quantity").alias("old_quantity"), F.col("new.quantity").alias("new_quantity"),
    )


# --- repairs of rejected files ----------------------------------------------------------------


def named_message(source_id: Column | str) -> Column:
    """The message id in a file name ``<message_id>-<n>.xml``; null for other names."""
    return F.regexp_extract(source_id, r"^(?:(?s:.*)/)?([0-9]+)-[0-9]+\.xml\z", 1).try_cast("bigint")


def first_later(events: DataFrame, key: str, at: str, name: str, is_answer: str) -> DataFrame:
    """Add to the events that are no answers the first later answer of their key: ``answer``, a
    struct of ``at`` and ``name``, null if there is none. Of answers at one time the smallest name counts.

    Events are sorted within days only. What later days hold is looked up in one row per key and day,
    so neither pairs of events nor all events of a key ever meet."""
    answer = F.when(F.col(is_answer), F.struct(at, name))
    events = events.withColumn("_day", day_of(at))
    # From late to early; at the same time the questions come first, as only later answers count.
    backwards = Window.partitionBy(key, "_day").orderBy(F.desc(at), F.asc(is_answer), F.desc(name))
    same_day = F.last(answer, ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0))
    days = events.groupBy(key, "_day").agg(F.min(answer).alias("first"))
    days_back = Window.partitionBy(key).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(F.col(key).alias("_key"), F.col("_day").alias("_on"), F.last("first", ignorenulls=True).over(days_back).alias("_later"))
    asked = events.withColumn("_same_day", same_day).where(~F.col(is_answer))
    joined = asked.join(days, (F.col(key) == F.col("_key")) & (F.col("_day") == F.col("_on")), "left")
    return joined.withColumn("answer", F.coalesce("_same_day", "_later")).drop("_key", "_on", "_day", "_later", "_same_day")


def rejection_repair_tracking(spark: SparkSession, root: str) -> DataFrame:
    """Follow each rejected file to the accepted delivery of the same message that put it right."""
    message = F.when(F.col("is_valid"), F.col("doc.message_id")).otherwise(named_message("source_id"))
    files = assessed_deliveries(spark, root).select("source_id", "sender_id", "received_at", "is_valid", message.alias("message_id"))
    return first_later(files, "message_id", "received_at", "source_id", "is_valid").select(
        "source_id", "sender_id", "message_id", F.col("answer.source_id").alias("repaired_by"),
        seconds_between(F.col("received_at"), F.col("answer.received_at")).alias("repair_seconds"),
    )


# --- quarantined files ------------------------------------------------------------------------

NEW_RECEIPTS = "source_id string, schema_id int, status string, mutation_count bigint, run int"


def reaccept_quarantined(spark: SparkSession, batch: IntakeResult, registry: SchemaRegistry, topic: str = "mutations") -> DataFrame:
    """Take in the quarantined files of a batch that conform to another registered schema version.

    Their mutations join the batch's outbox, and new receipts ``source_id, schema_id, status,
    mutation_count`` are written last, to ``new_receipts``. A file with a new receipt is done, so a second
    run adds nothing; one that was stopped before its receipts is done over, in the same folders.
    Returned are all new receipts of the batch. It must have been published with a batch label, since
    its outbox grows by folders."""
    if batch.batch is None:
        raise ValueError("only a batch with a label can be added to")
    receipts = f"{batch.out_dir}/new_receipts"
    done = read_or_empty(spark, receipts, NEW_RECEIPTS)
    run = (done.agg(F.max("run")).first()[0] or 0) + 1

    staged = spark.read.parquet(batch.staged_path).where(F.col("error_code").isin("XSD_VIOLATION", "UNKNOWN_SCHEMA"))
    waiting = staged.select("source_id", "xml").join(done, "source_id", "left_anti")
    matched = with_matching_version(waiting, registry).where("match IS NOT NULL").select("source_id", "match.schema_id", "match.doc")
    matched = saved(matched, new_folder(spark, "reaccepted"))
    n_items = F.coalesce(F.size("doc.items"), F.lit(0)).cast("bigint")
    n_files, n_mutations = matched.agg(F.count(F.lit(1)), F.sum(n_items)).first()
    if n_files:
        outbox = f"{batch.out_dir}/outbox/batch={batch.batch}-reaccepted-{run}"
        publish(mutation_records(generate_mutations(matched.select("source_id", "doc.*")), topic), "parquet", outbox)
        if (sent := spark.read.parquet(outbox).count()) != n_mutations:
            raise ReconciliationError(f"{sent} outbox records for {n_mutations} mutations")
        new = matched.select("source_id", "schema_id", F.lit("ACCEPTED").alias("status"), n_items.alias("mutation_count"))
        new.write.mode("overwrite").parquet(f"{receipts}/run={run}")
        done = read_or_empty(spark, receipts, NEW_RECEIPTS)
    return done.drop("run")


def quarantine_reprocessing_run(spark: SparkSession, root: str) -> DataFrame:
    """One complete intake, then the run that takes in its quarantined files; returns their receipts."""
    staged_path, n_rows = staged_batch(spark, root)
    batch = publish_batch(spark, staged_path, new_folder(spark, "intake"), n_rows, batch="first")
    return reaccept_quarantined(spark, batch, registry_of(spark, root))
