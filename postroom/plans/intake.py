"""The batch message intake and its building blocks as jobs over the intake tables.

Every job takes the Spark session and the folder ``root`` that holds the intake tables
(``inbound_messages``, ``xsd_schemas`` and, where needed, the registries) as Parquet.

The flow of one batch::

    inbound_messages -> assess (one XSD parse per row) -> dedupe by source_id -> staged table
        staged -> rejected -> quarantine
        staged -> accepted -> mutations -> outbox records -> outbox (Parquet or Kafka)
        staged -> receipts, written last

Deliveries are validated before repeats are removed: the parse is a narrow, per-row step, so
the de-duplication shuffle then moves only the compact verdict and typed document, never the
text of accepted documents.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postroom.operators.dedupe import dedupe
from postroom.operators.messages import fan_out, generate_mutations, process_messages
from postroom.operators.receipts import return_message_xml, return_messages, validation_errors
from postroom.operators.records import mutation_records, publish
from postroom.operators.routing import tag_sides
from postroom.operators.validation import (
    SchemaRegistry,
    assess,
    explain_rejections,
    spread,
    stage_registry,
)
from postroom.sources.tables import load_table
from postroom.workspace import new_folder

ENVELOPE = ["source_id", "received_at", "sender_id", "schema_id", "channel", "sent_at"]


def registry_of(spark: SparkSession, root: str) -> SchemaRegistry:
    return stage_registry(load_table(spark, root, "xsd_schemas"))


def assessed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every inbound row (repeats kept) with ``doc`` and ``is_valid``."""
    inbound = load_table(spark, root, "inbound_messages")
    return assess(spread(inbound), registry_of(spark, root))


_MATERIALIZED: dict[tuple, tuple[str, int]] = {}


def table_fingerprint(spark: SparkSession, path: str) -> tuple:
    """Count, total size, newest modification time and a hash of the paths of a table's files,
    read from the file listing only (no content)."""
    listing = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
    row = listing.agg(
        F.count(F.lit(1)), F.sum("length"), F.max("modificationTime"), F.bit_xor(F.xxhash64("path"))
    ).first()
    return tuple(str(v) for v in row)


def verdict_plan(messages: DataFrame, registry: SchemaRegistry) -> DataFrame:
    """Validate every row once, de-duplicate by source_id, then explain the rejected rows.

    The result holds the envelope columns present, ``doc``, ``is_valid``, ``error_code`` and,
    for rejected rows only, the document text.
    """
    envelope = [c for c in ENVELOPE if c in messages.columns]
    rows = assess(spread(messages), registry).select(
        *envelope, "doc", "is_valid", F.when(~F.col("is_valid"), F.col("xml")).alias("xml")
    )
    return explain_rejections(dedupe(rows, ["source_id"]), registry)


def delivery_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """:func:`verdict_plan` over the delivery table of ``root``."""
    return verdict_plan(load_table(spark, root, "inbound_messages"), registry_of(spark, root))


def stage_batch(messages: DataFrame, registry: SchemaRegistry, staged_path: str) -> int:
    """Write the staged table of one batch (see :func:`verdict_plan`); returns the number of
    input rows, counted while the batch is read."""
    if messages.isEmpty():  # nothing is read, so nothing could be counted on the way
        verdict_plan(messages, registry).write.mode("overwrite").parquet(staged_path)
        return 0
    seen = Observation("intake_input")
    counted = messages.observe(seen, F.count(F.lit(1)).alias("n_rows"))
    verdict_plan(counted, registry).write.mode("overwrite").parquet(staged_path)
    return int(seen.get["n_rows"])


def staged_batch(spark: SparkSession, root: str) -> tuple[str, int]:
    """Path of the staged deliveries of ``root`` and the number of rows they were read from."""
    root = root.rstrip("/")
    key = (
        spark.sparkContext.applicationId,
        root,
        table_fingerprint(spark, f"{root}/inbound_messages.parquet"),
        table_fingerprint(spark, f"{root}/xsd_schemas.parquet"),
    )
    if key not in _MATERIALIZED:
        path = new_folder(spark, "deliveries")
        n_rows = stage_batch(load_table(spark, root, "inbound_messages"), registry_of(spark, root), path)
        _MATERIALIZED[key] = (path, n_rows)
    return _MATERIALIZED[key]


def staged_deliveries(spark: SparkSession, root: str) -> str:
    """Path of the staged deliveries of ``root`` (see :func:`verdict_plan`), written once per
    session and rewritten when the input files change (fingerprinted by their listing).
    Reports and the intake job read it instead of validating again."""
    return staged_batch(spark, root)[0]


_KEPT: dict[tuple[str, str], Callable[[], DataFrame]] = {}


def keep_verdicts(spark: SparkSession, root: str, verdicts: Callable[[], DataFrame]) -> None:
    """Let this session's reports over ``root`` read ``verdicts()`` instead of validating by themselves."""
    _KEPT[spark.sparkContext.applicationId, root.rstrip("/")] = verdicts


def assessed_deliveries(spark: SparkSession, root: str, keep_xml: bool = False, codes: bool = False) -> DataFrame:
    """One assessed row per distinct source_id: envelope, ``doc``, ``is_valid``, and
    ``error_code`` when ``codes`` is set; the text of rejected documents with ``keep_xml``."""
    kept = _KEPT.get((spark.sparkContext.applicationId, root.rstrip("/")))
    staged = kept() if kept else spark.read.parquet(staged_deliveries(spark, root))
    cols = ENVELOPE + ["doc", "is_valid"] + (["error_code"] if codes else []) + (["xml"] if keep_xml else [])
    return staged.select(*cols)


def mutations_of(deliveries: DataFrame, extra=("received_at",)) -> DataFrame:
    """One row per item of each accepted delivery, with the document header fields."""
    accepted = deliveries.where("is_valid").select(
        "source_id", *extra, "doc.message_id", "doc.sender_id", "doc.period", "doc.items"
    )
    return generate_mutations(accepted, "items")


# ---------------------------------------------------------------------------------------------
# Jobs returning the building blocks' results


def row_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """``source_id, is_valid`` for every delivered row, repeats kept. Each row is validated where
    it is read, so nothing is joined."""
    return assessed_rows(spark, root).select("source_id", "is_valid")


def xsd_validate(spark: SparkSession, root: str) -> DataFrame:
    """Verdict for every delivered row, repeats kept."""
    return row_verdicts(spark, root)


def route_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered row tagged with the side it is routed to."""
    rows = row_verdicts(spark, root)
    return tag_sides(rows, F.col("is_valid"), "accepted", "rejected").select("source_id", "side")


def processed_messages(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per accepted distinct file."""
    return process_messages(assessed_deliveries(spark, root))


def message_mutations(spark: SparkSession, root: str) -> DataFrame:
    """One row per item of each accepted distinct file, indexed in document order."""
    muts = mutations_of(assessed_deliveries(spark, root), extra=())
    return muts.select(
        "source_id", "message_id", "mutation_index", "mutation_name",
        "line_no", "entity_id", "action", "quantity", "note",
    )


def fan_out_slots(spark: SparkSession, root: str) -> DataFrame:
    """The first three items of each accepted file in three fixed slots."""
    processed = process_messages(assessed_deliveries(spark, root))
    return fan_out(processed.select("source_id", "items"), "items", 3, ["line_no", "entity_id", "quantity"])


def publish_mutations(spark: SparkSession, root: str) -> DataFrame:
    """Write the mutation outbox of one batch and read it back."""
    deliveries = assessed_deliveries(spark, root)
    out = new_folder(spark, "outbox")
    publish(mutation_records(mutations_of(deliveries, extra=())), "parquet", out)
    return spark.read.parquet(out)


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write the quarantine of one batch and read it back."""
    out = new_folder(spark, "quarantine")
    validation_errors(assessed_deliveries(spark, root, keep_xml=True, codes=True)).write.parquet(out)
    return spark.read.parquet(out)


def receipts(spark: SparkSession, root: str) -> DataFrame:
    """Write one receipt per distinct delivered file and read them back."""
    out = new_folder(spark, "receipts")
    return_messages(assessed_deliveries(spark, root, codes=True)).write.parquet(out)
    return spark.read.parquet(out)


def receipt_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write the return-message XML documents of one batch and read them back."""
    out = new_folder(spark, "return-messages")
    return_message_xml(return_messages(assessed_deliveries(spark, root, codes=True))).write.parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------------------------------------
# The whole batch


@dataclass(frozen=True)
class IntakeResult:
    """Where one intake batch wrote its tables, and the counts it reconciled.

    With a ``batch`` label (streaming micro-batches) each table gets one sub-folder per batch,
    ``<table>/batch=<label>``, so that a replayed batch replaces exactly its own output.
    """

    out_dir: str
    counts: dict
    batch: str | None = None
    staged: str | None = None

    def path(self, table: str) -> str:
        base = f"{self.out_dir}/{table}"
        return base if self.batch is None else f"{base}/batch={self.batch}"

    @property
    def receipts_path(self) -> str:
        return self.path("receipts")

    @property
    def quarantine_path(self) -> str:
        return self.path("quarantine")

    @property
    def outbox_path(self) -> str:
        return self.path("outbox")

    @property
    def staged_path(self) -> str:
        return self.staged or self.path("staged")


class ReconciliationError(RuntimeError):
    """The counts of an intake batch do not add up; its receipts are not trusted."""


def ingest(
    messages: DataFrame,
    registry: SchemaRegistry,
    out_dir: str,
    topic: str = "mutations",
    sink: str = "parquet",
    sink_options: dict | None = None,
    batch: str | None = None,
) -> IntakeResult:
    """Take in one batch of messages (``source_id, received_at, sender_id, schema_id, channel,
    sent_at, xml``) and write its staged table, quarantine, outbox and receipts below
    ``out_dir``, which belongs to this batch: a rerun replaces all four.

    Each document is validated once, into the staged table; every later write reads that
    table. See :func:`publish_batch` for the order of the writes and the checks.
    """
    staged_path = IntakeResult(out_dir.rstrip("/"), {}, batch).staged_path
    n_rows = stage_batch(messages, registry, staged_path)
    return publish_batch(messages.sparkSession, staged_path, out_dir, n_rows, topic, sink, sink_options, batch)


def publish_batch(
    spark: SparkSession,
    staged_path: str,
    out_dir: str,
    n_rows: int,
    topic: str = "mutations",
    sink: str = "parquet",
    sink_options: dict | None = None,
    batch: str | None = None,
) -> IntakeResult:
    """Write quarantine, outbox and, last, receipts of a staged batch.

    Receipts are written only after the outbox write succeeded and the counts agree, so a
    receipt never acknowledges an unpublished mutation. Raises ReconciliationError when
    accepted + rejected != distinct files, outbox records != mutations, or receipts != files.
    """
    out_dir = out_dir.rstrip("/")
    result = IntakeResult(out_dir, {}, batch, staged_path)
    staged = spark.read.parquet(staged_path)
    verdicts = Observation("intake_verdicts")
    observed = staged.observe(
        verdicts,
        F.count(F.lit(1)).alias("n_files"),
        F.count_if("is_valid").alias("n_accepted"),
        F.count_if(~F.col("is_valid")).alias("n_rejected"),
        F.coalesce(F.sum(F.when(F.col("is_valid"), F.size("doc.items"))), F.lit(0)).cast("bigint").alias("n_mutations"),
    )
    validation_errors(observed).write.mode("overwrite").parquet(result.quarantine_path)

    sent = Observation("intake_outbox")
    records = mutation_records(mutations_of(staged, extra=()), topic).observe(sent, F.count(F.lit(1)).alias("n_outbox"))
    if sink == "parquet":
        publish(records, "parquet", result.outbox_path)
    else:
        publish(records, sink, **(sink_options or {}))

    counts = {"n_rows": n_rows, **verdicts.get, **sent.get}
    if counts["n_accepted"] + counts["n_rejected"] != counts["n_files"]:
        raise ReconciliationError(f"accepted + rejected != files: {counts}")
    if counts["n_outbox"] != counts["n_mutations"]:
        raise ReconciliationError(f"outbox records != mutations: {counts}")

    written = Observation("intake_receipts")
    return_messages(staged).observe(written, F.count(F.lit(1)).alias("n_receipts")).write.mode(
        "overwrite"
    ).parquet(result.receipts_path)
    counts.update(written.get)
    if counts["n_receipts"] != counts["n_files"]:
        raise ReconciliationError(f"receipts != files: {counts}")
    return IntakeResult(out_dir, {k: int(v) for k, v in counts.items()}, batch, staged_path)


def intake_of(spark: SparkSession, root: str) -> IntakeResult:
    """One intake batch over the delivery table of ``root``, published from its staged
    deliveries (validated once per session, shared with the reports)."""
    staged_path, n_rows = staged_batch(spark, root)
    return publish_batch(spark, staged_path, new_folder(spark, "intake"), n_rows)


def message_ingestion(spark: SparkSession, root: str) -> DataFrame:
    """Run one intake batch over ``inbound_messages`` and return its stored receipts."""
    return spark.read.parquet(intake_of(spark, root).receipts_path)


RECONCILIATION_COLUMNS = ["n_rows", "n_files", "n_accepted", "n_rejected", "n_mutations", "n_outbox", "n_receipts"]


def ingestion_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Run one intake batch and report the counts that must add up (one row)."""
    result = intake_of(spark, root)
    row = tuple(result.counts[c] for c in RECONCILIATION_COLUMNS)
    return spark.createDataFrame([row], ", ".join(f"{c} bigint" for c in RECONCILIATION_COLUMNS))


def distinct_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """The delivery table without exact redeliveries: one row per source_id, all columns."""
    return dedupe(load_table(spark, root, "inbound_messages"), ["source_id"])
