"""Reports over the intake: volumes, rejections, mutations, resends and registry checks.

All reports start from the assessed, de-duplicated deliveries (one row per distinct file) and
aggregate with partial, map-side combining. Where a report needs the latest delivery of a
message or of a key, it takes ``max`` over a struct led by the ordering columns rather than a
window, so a message or key with very many deliveries is reduced inside each task first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postroom.functions.calendar import day_of, month_of, seconds_between, weekday_of
from postroom.functions.text import strip_space
from postroom.functions.xmlcheck import xml_header
from postroom.operators.dedupe import dedupe
from postroom.operators.history import distinct_versions, latest_versions, validity_intervals
from postroom.operators.joins import as_of_join
from postroom.operators.validation import with_matching_version
from postroom.plans.intake import assessed_deliveries, mutations_of, registry_of
from postroom.sources.tables import load_table

DAY_SECONDS = 86_400


def _deliveries(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """Distinct delivered files, envelope columns only (no validation needed)."""
    return dedupe(load_table(spark, root, "inbound_messages").select("source_id", *cols), ["source_id"])


def _accepted(spark: SparkSession, root: str) -> DataFrame:
    return assessed_deliveries(spark, root).where("is_valid")


# --- volumes and rejections -------------------------------------------------------------------


def sender_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    d = assessed_deliveries(spark, root)
    return d.groupBy("sender_id", day_of("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.count_if("is_valid").alias("n_accepted"),
        F.count_if(~F.col("is_valid")).alias("n_rejected"),
        F.coalesce(F.sum(F.when(F.col("is_valid"), F.size("doc.items"))), F.lit(0)).cast("bigint").alias("n_mutations"),
    )


def rejection_rate_by_sender(spark: SparkSession, root: str) -> DataFrame:
    d = assessed_deliveries(spark, root).where(F.col("sender_id").isNotNull())
    agg = d.groupBy("sender_id").agg(
        F.count(F.lit(1)).alias("n_deliveries"), F.count_if(~F.col("is_valid")).alias("n_rejected")
    )
    return agg.withColumn("rejection_rate", F.col("n_rejected").cast("double") / F.col("n_deliveries"))


def error_code_daily(spark: SparkSession, root: str) -> DataFrame:
    d = assessed_deliveries(spark, root, codes=True).where(~F.col("is_valid"))
    return d.groupBy(day_of("received_at").alias("day"), "error_code").agg(F.count(F.lit(1)).alias("n_rejected"))


def top_senders(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` document senders with the most accepted files (a distributed top-k)."""
    counts = _accepted(spark, root).groupBy(F.col("doc.sender_id").alias("sender_id")).agg(
        F.count(F.lit(1)).alias("n_accepted")
    )
    top = counts.orderBy(F.desc("n_accepted"), F.asc("sender_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n_accepted"), F.asc("sender_id")))
    return top.select(rank.cast("int").alias("rank"), "sender_id", "n_accepted")


def channel_mix(spark: SparkSession, root: str) -> DataFrame:
    d = assessed_deliveries(spark, root)
    channel = F.coalesce(F.lower(strip_space("channel")), F.lit("unknown"))
    return d.groupBy(month_of("received_at").alias("month"), channel.alias("channel")).agg(
        F.count(F.lit(1)).alias("n_deliveries"), F.count_if(~F.col("is_valid")).alias("n_rejected")
    )


def items_per_message_stats(spark: SparkSession, root: str) -> DataFrame:
    n = F.size("doc.items").cast("bigint")
    return _accepted(spark, root).groupBy("schema_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min(n).alias("min_items"),
        F.max(n).alias("max_items"),
        F.avg(n).cast("double").alias("avg_items"),
    )


def hourly_arrivals(spark: SparkSession, root: str) -> DataFrame:
    d = _deliveries(spark, root, "received_at")
    return d.groupBy(
        weekday_of("received_at").alias("weekday"), F.hour("received_at").cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("n_deliveries"))


def message_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Document sizes in power-of-two buckets; the bucket comes from the bit length, exactly.
    Documents are measured where they are read, and only their sizes are de-duplicated."""
    measured = F.coalesce(F.octet_length("xml"), F.lit(0)).cast("bigint").alias("size")
    d = dedupe(load_table(spark, root, "inbound_messages").select("source_id", measured), ["source_id"])
    size = F.col("size")
    bucket = F.when(size == 0, F.lit(0).cast("bigint")).otherwise(
        F.pow(F.lit(2), F.length(F.bin(size)) - 1).cast("bigint")
    )
    return d.select(size.alias("size"), bucket.alias("bucket")).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n_deliveries"), F.sum("size").cast("bigint").alias("total_bytes")
    )


def late_messages(spark: SparkSession, root: str) -> DataFrame:
    d = _deliveries(spark, root, "sender_id", "received_at", "sent_at")
    lag_micros = F.timestamp_diff("MICROSECOND", F.col("sent_at"), F.col("received_at"))
    return d.where(F.col("sent_at").isNotNull() & (lag_micros > DAY_SECONDS * 1_000_000)).select(
        "source_id", "sender_id", seconds_between("sent_at", "received_at").alias("lag_seconds")
    )


def retired_schema_usage(spark: SparkSession, root: str) -> DataFrame:
    d = _deliveries(spark, root, "schema_id", "received_at")
    versions = load_table(spark, root, "xsd_schemas").select("schema_id", "published_at", "retired_at")
    joined = d.join(versions, "schema_id")
    out_of_force = (F.col("received_at") < F.col("published_at")) | (
        F.col("retired_at").isNotNull() & (F.col("received_at") >= F.col("retired_at"))
    )
    return joined.where(out_of_force).groupBy("schema_id", month_of("received_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_deliveries")
    )


def sender_volume_anomalies(
    spark: SparkSession, root: str, first_day: str = "2025-01-01", last_day: str = "2025-06-30", k: float = 3.0
) -> DataFrame:
    """Sender-days above the sender's mean + ``k`` population standard deviations, over every
    day of the period (days without deliveries count 0).

    Per-sender statistics come from the per-day counts (at most one row per sender and day),
    with exact integer sums, so no zero-filled calendar is ever materialised.
    """
    d = _deliveries(spark, root, "sender_id", "received_at").where(F.col("sender_id").isNotNull())
    day = day_of("received_at")
    d = d.where((day >= F.lit(first_day).cast("date")) & (day <= F.lit(last_day).cast("date")))
    daily = d.groupBy("sender_id", day.alias("day")).agg(F.count(F.lit(1)).alias("n_deliveries"))
    n_days = F.datediff(F.lit(last_day).cast("date"), F.lit(first_day).cast("date")) + 1
    stats = daily.groupBy("sender_id").agg(
        F.sum("n_deliveries").cast("decimal(38,0)").alias("s1"),
        F.sum(F.col("n_deliveries") * F.col("n_deliveries")).cast("decimal(38,0)").alias("s2"),
    )
    nd = n_days.cast("decimal(38,0)")
    spread_num = (nd * F.col("s2") - F.col("s1") * F.col("s1")).cast("double")
    stats = stats.select(
        "sender_id",
        (F.col("s1").cast("double") / n_days.cast("double")).alias("mean_daily"),
        F.sqrt(spread_num / (n_days.cast("double") * n_days.cast("double"))).alias("sd_daily"),
    )
    return daily.join(stats, "sender_id").where(
        F.col("n_deliveries") > F.col("mean_daily") + F.lit(k) * F.col("sd_daily")
    ).select("sender_id", "day", "n_deliveries", "mean_daily", "sd_daily")


# --- mutations and message versions -----------------------------------------------------------


def mutation_action_counts(spark: SparkSession, root: str) -> DataFrame:
    m = mutations_of(assessed_deliveries(spark, root))
    return m.groupBy(month_of("received_at").alias("month"), F.coalesce("action", F.lit("none")).alias("action")).agg(
        F.count(F.lit(1)).alias("n_mutations"), F.sum("quantity").cast("bigint").alias("total_quantity")
    )


def _latest_versions(spark: SparkSession, root: str) -> DataFrame:
    """Per message_id, its latest accepted delivery (greatest received_at, then source_id)."""
    acc = _accepted(spark, root)
    order = F.struct("received_at", "source_id")
    latest = acc.groupBy(F.col("doc.message_id").alias("message_id")).agg(
        F.max_by(F.struct("source_id", "received_at", "doc.items"), order).alias("v"),
        F.count(F.lit(1)).alias("n_deliveries"),
    )
    return latest.select("message_id", "v.source_id", "v.received_at", "v.items", "n_deliveries")


def latest_message_version(spark: SparkSession, root: str) -> DataFrame:
    return _latest_versions(spark, root).select("message_id", "source_id", "received_at", "n_deliveries")


def entity_quantity_totals(spark: SparkSession, root: str) -> DataFrame:
    items = _latest_versions(spark, root).select(F.explode("items").alias("it"))
    return items.groupBy(F.col("it.entity_id").alias("entity_id")).agg(
        F.count(F.lit(1)).alias("n_mutations"), F.sum("it.quantity").cast("bigint").alias("total_quantity")
    )


def entity_latest_quantity(spark: SparkSession, root: str) -> DataFrame:
    latest = _latest_versions(spark, root).select(
        "message_id", "source_id", "received_at", F.posexplode("items").alias("pos", "it")
    )
    last = latest.groupBy(F.col("it.entity_id").alias("entity_id")).agg(
        F.max(F.struct("received_at", "source_id", "pos", "it.action", "it.quantity", "message_id")).alias("m")
    )
    return last.select("entity_id", "m.action", "m.quantity", "m.message_id", "m.received_at")


def outbox_latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    m = mutations_of(assessed_deliveries(spark, root))
    key = F.concat_ws(":", F.col("message_id").cast("string"), F.col("mutation_index").cast("string"))
    last = m.groupBy(key.alias("key")).agg(
        F.max(F.struct("received_at", "source_id", "entity_id", "quantity")).alias("m")
    )
    return last.select("key", "m.source_id", "m.entity_id", "m.quantity")


def resend_history(spark: SparkSession, root: str) -> DataFrame:
    """Messages carried by several accepted files; content compared as canonical JSON text of
    the item list (absent elements are omitted, so absent equals absent)."""
    acc = _accepted(spark, root)
    content = F.to_json("doc.items")
    g = acc.groupBy(F.col("doc.message_id").alias("message_id")).agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        (F.min(content) != F.max(content)).alias("content_changed"),
    )
    return g.where(F.col("n_deliveries") >= 2)


def duplicate_line_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Repeated line numbers within one document.

    Whether a document repeats any shows within its row, so only items of those that do are counted.
    """
    lines = _accepted(spark, root).select("source_id", F.col("doc.items.line_no").alias("lines"))
    repeating = lines.where(F.size(F.array_distinct("lines")) < F.size("lines"))
    return repeating.select("source_id", F.explode("lines").alias("line_no")).groupBy("source_id", "line_no").agg(
        F.count(F.lit(1)).alias("occurrences")
    ).where(F.col("occurrences") > 1)


def sender_monthly_coverage(spark: SparkSession, root: str) -> DataFrame:
    m = mutations_of(assessed_deliveries(spark, root))
    period = F.coalesce(F.col("period"), month_of("received_at"))
    return m.groupBy("sender_id", period.alias("period")).agg(
        F.countDistinct("message_id").alias("n_messages"), F.countDistinct("entity_id").alias("n_entities")
    )


def sender_envelope_mismatch(spark: SparkSession, root: str) -> DataFrame:
    acc = _accepted(spark, root)
    return acc.where(F.col("sender_id").isNotNull() & (F.col("sender_id") != F.col("doc.sender_id"))).select(
        "source_id", F.col("sender_id").alias("envelope_sender_id"), F.col("doc.sender_id").alias("document_sender_id")
    )


def rejected_message_headers(spark: SparkSession, root: str) -> DataFrame:
    """Identifiers of rejected but well-formed documents, read without any schema."""
    d = assessed_deliveries(spark, root, keep_xml=True, codes=True)
    wf = d.where(F.col("error_code").isin("UNKNOWN_SCHEMA", "XSD_VIOLATION"))
    h = wf.select("source_id", xml_header("xml").alias("h"))

    def whole(c):
        return F.when(F.regexp_like(c, F.lit(r"^\s*[+-]?[0-9]+\s*$")), F.btrim(c, F.lit(" \t\r\n")).try_cast("bigint"))

    return h.select("source_id", F.col("h.root").alias("root"), whole(F.col("h.message_id")).alias("message_id"),
                    whole(F.col("h.sender_id")).alias("sender_id"))


def reprocess_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Files rejected by their declared version's XSD that conform to another registered one.

    Only XSD-rejected files are parsed again, once per registered version, behind the same
    DOCTYPE guard as the first validation.
    """
    rejected = assessed_deliveries(spark, root, keep_xml=True, codes=True).where(F.col("error_code") == "XSD_VIOLATION")
    return with_matching_version(rejected, registry_of(spark, root)).where(F.col("match").isNotNull()).select(
        "source_id", F.col("schema_id").alias("declared_schema_id"), F.col("match.schema_id").alias("matching_schema_id")
    )


# --- registry checks --------------------------------------------------------------------------


def _sender_intervals(spark: SparkSession, root: str) -> DataFrame:
    senders = distinct_versions(load_table(spark, root, "senders"), "sender_id", "updated_at")
    return validity_intervals(senders, "sender_id", "updated_at")


def unknown_sender_messages(spark: SparkSession, root: str) -> DataFrame:
    d = _deliveries(spark, root, "sender_id", "received_at")
    iv = _sender_intervals(spark, root).select(
        F.col("sender_id").alias("v_sender"), "valid_from", "valid_to", F.col("is_active").alias("v_active")
    )
    known = load_table(spark, root, "senders").groupBy(F.col("sender_id").alias("k_sender")).agg(F.lit(True).alias("known"))
    j = as_of_join(d, iv, "sender_id", "received_at", "v_sender").join(
        known, F.col("sender_id") == F.col("k_sender"), "left"
    )
    reason = (
        F.when(F.col("sender_id").isNull(), "NULL_SENDER")
        .when(F.col("known").isNull(), "UNKNOWN_SENDER")
        .when(F.col("v_sender").isNull(), "NOT_YET_REGISTERED")
        .when(~F.col("v_active"), "INACTIVE_SENDER")
    )
    return j.select("source_id", "sender_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def mutations_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Mutations with the sender version in force at arrival and the entity's registry status.

    The as-of join runs per delivery, before the items are expanded, so it touches one row
    per file rather than one per item.
    """
    acc = _accepted(spark, root).select(
        "source_id", "received_at", F.col("doc.sender_id").alias("doc_sender"), F.col("doc.items").alias("items")
    )
    iv = _sender_intervals(spark, root).select(
        F.col("sender_id").alias("v_sender"), "valid_from", "valid_to",
        F.col("name").alias("sender_name"), F.col("is_active").alias("sender_active"),
    )
    enriched = as_of_join(acc, iv, "doc_sender", "received_at", "v_sender")
    items = enriched.select(
        "source_id", "sender_name", "sender_active", F.posexplode("items").alias("mutation_index", "it")
    )
    entities = load_table(spark, root, "entities").select(F.col("entity_id").alias("e_id"), F.col("status").alias("entity_status"))
    out = items.join(entities, F.col("it.entity_id") == F.col("e_id"), "left")
    return out.select(
        "source_id", F.col("mutation_index").cast("int").alias("mutation_index"),
        F.col("it.entity_id").alias("entity_id"), F.col("it.quantity").alias("quantity"),
        "sender_name", "sender_active", "entity_status",
    )


def entity_reference_check(spark: SparkSession, root: str) -> DataFrame:
    m = mutations_of(assessed_deliveries(spark, root), extra=())
    owners = load_table(spark, root, "entities").select(F.col("entity_id").alias("e_id"), F.col("sender_id").alias("owner"))
    j = m.join(owners, F.col("entity_id") == F.col("e_id"), "left")
    reason = F.when(F.col("e_id").isNull(), "UNKNOWN_ENTITY").when(
        ~F.col("owner").eqNullSafe(F.col("sender_id")), "OTHER_SENDER"
    )
    return j.select("source_id", "mutation_index", "entity_id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def silent_senders(spark: SparkSession, root: str, first_month: str = "2025-01", last_month: str = "2025-06") -> DataFrame:
    """Active senders without an accepted file in a month of the period.

    Each active sender is expanded to the period's months by a generator (not a cross join),
    then accepted sender-months are removed with an anti join.
    """
    latest = latest_versions(
        distinct_versions(load_table(spark, root, "senders"), "sender_id", "updated_at"), "sender_id", "updated_at"
    )
    start = F.to_date(F.lit(first_month + "-01"))
    end = F.to_date(F.lit(last_month + "-01"))
    months = F.transform(F.sequence(start, end, F.expr("INTERVAL 1 MONTH")), lambda m: F.date_format(m, "yyyy-MM"))
    expected = latest.where("is_active").select("sender_id", F.explode(months).alias("month"))
    seen = _accepted(spark, root).select(
        F.col("doc.sender_id").alias("sender_id"), month_of("received_at").alias("month")
    ).distinct()
    return expected.join(seen, ["sender_id", "month"], "left_anti")


def entity_missing_declarations(spark: SparkSession, root: str) -> DataFrame:
    """Active entities of a sender that none of its accepted files for a declared period name."""
    m = mutations_of(assessed_deliveries(spark, root), extra=()).where(F.col("period").isNotNull())
    declared = m.select("sender_id", "period").distinct()
    named = m.select("sender_id", "period", "entity_id").distinct()
    active = load_table(spark, root, "entities").where(
        F.lower(strip_space("status")) == "active"
    ).select("entity_id", "sender_id")
    expected = declared.join(active, "sender_id")
    return expected.join(named, ["sender_id", "period", "entity_id"], "left_anti").select(
        "sender_id", "period", "entity_id"
    )


def intake_latency_daily(spark: SparkSession, root: str) -> DataFrame:
    d = _deliveries(spark, root, "received_at")
    objs = load_table(spark, root, "stored_objects").where(F.col("bucket") == "intake-store").select(
        F.col("object_key").alias("source_id"), "last_modified"
    ).dropDuplicates(["source_id"])
    j = d.join(objs, "source_id")
    lat = seconds_between("last_modified", "received_at")
    return j.groupBy(day_of("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_files"), F.max(lat).alias("max_latency_s"), F.avg(lat).cast("double").alias("avg_latency_s")
    )


# Reference SQL (DuckDB dialect) for the reports that need no XML parsing.

DEDUPE_REDELIVERIES_SQL = "SELECT DISTINCT * FROM inbound_messages"

HOURLY_ARRIVALS_SQL = """
SELECT CAST(isodow(received_at) AS INTEGER) AS weekday, CAST(hour(received_at) AS INTEGER) AS hour,
       count(DISTINCT source_id) AS n_deliveries
FROM inbound_messages GROUP BY 1, 2
"""

MESSAGE_SIZE_HISTOGRAM_SQL = """
WITH d AS (SELECT DISTINCT source_id, coalesce(strlen(xml), 0) AS size FROM inbound_messages)
SELECT CASE WHEN size = 0 THEN 0 ELSE CAST(1 AS BIGINT) << (length(bin(size)) - 1) END AS bucket,
       count(*) AS n_deliveries, sum(size) AS total_bytes
FROM d GROUP BY 1
"""

LATE_MESSAGES_SQL = """
WITH d AS (SELECT DISTINCT source_id, sender_id, received_at, sent_at FROM inbound_messages WHERE sent_at IS NOT NULL)
SELECT source_id, sender_id,
       CAST(floor(date_diff('microsecond', sent_at, received_at) / 1000000.0) AS BIGINT) AS lag_seconds
FROM d WHERE date_diff('microsecond', sent_at, received_at) > 86400000000
"""

RETIRED_SCHEMA_USAGE_SQL = """
WITH d AS (SELECT DISTINCT source_id, schema_id, received_at FROM inbound_messages)
SELECT d.schema_id, strftime(d.received_at, '%Y-%m') AS month, count(*) AS n_deliveries
FROM d JOIN xsd_schemas x ON x.schema_id = d.schema_id
WHERE d.received_at < x.published_at OR (x.retired_at IS NOT NULL AND d.received_at >= x.retired_at)
GROUP BY 1, 2
"""

SENDER_VOLUME_ANOMALIES_SQL = """
WITH d AS (SELECT DISTINCT source_id, sender_id, CAST(received_at AS DATE) AS day FROM inbound_messages
           WHERE sender_id IS NOT NULL AND received_at >= TIMESTAMP '2025-01-01' AND received_at < TIMESTAMP '2025-07-01'),
days AS (SELECT CAST(range AS DATE) AS day FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2025-07-01', INTERVAL 1 DAY)),
grid AS (SELECT s.sender_id, days.day FROM (SELECT DISTINCT sender_id FROM d) s CROSS JOIN days),
counts AS (SELECT g.sender_id, g.day, count(d.source_id) AS n FROM grid g LEFT JOIN d USING (sender_id, day) GROUP BY 1, 2),
stats AS (SELECT sender_id, avg(n) AS mean_daily, stddev_pop(n) AS sd_daily FROM counts GROUP BY 1)
SELECT c.sender_id, c.day, c.n AS n_deliveries, s.mean_daily, s.sd_daily
FROM counts c JOIN stats s USING (sender_id) WHERE c.n > s.mean_daily + 3 * s.sd_daily
"""

INTAKE_LATENCY_DAILY_SQL = """
WITH d AS (SELECT DISTINCT source_id, received_at FROM inbound_messages),
     o AS (SELECT DISTINCT object_key, last_modified FROM stored_objects WHERE bucket = 'intake-store'),
     j AS (SELECT d.received_at,
                  CAST(floor(date_diff('microsecond', o.last_modified, d.received_at) / 1000000.0) AS BIGINT) AS lat
           FROM d JOIN o ON o.object_key = d.source_id)
SELECT CAST(received_at AS DATE) AS day, count(*) AS n_files, max(lat) AS max_latency_s, avg(lat) AS avg_latency_s
FROM j GROUP BY 1
"""

UNKNOWN_SENDER_MESSAGES_SQL = """
WITH d AS (SELECT DISTINCT source_id, sender_id, received_at FROM inbound_messages),
     s AS (SELECT DISTINCT sender_id, updated_at, is_active FROM senders),
     f AS (SELECT d.source_id, d.sender_id,
                  (SELECT count(*) FROM s WHERE s.sender_id = d.sender_id) AS n_versions,
                  (SELECT arg_max(s.is_active, s.updated_at) FROM s
                   WHERE s.sender_id = d.sender_id AND s.updated_at <= d.received_at) AS active,
                  (SELECT count(*) FROM s WHERE s.sender_id = d.sender_id AND s.updated_at <= d.received_at) AS n_in_force
           FROM d),
     r AS (SELECT source_id, sender_id,
                  CASE WHEN sender_id IS NULL THEN 'NULL_SENDER'
                       WHEN n_versions = 0 THEN 'UNKNOWN_SENDER'
                       WHEN n_in_force = 0 THEN 'NOT_YET_REGISTERED'
                       WHEN NOT active THEN 'INACTIVE_SENDER' END AS reason
           FROM f)
SELECT * FROM r WHERE reason IS NOT NULL
"""



# --- further intake reports -------------------------------------------------------------------


def sender_rejection_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Rejected distinct files per envelope sender and reason, with the sender's share of its
    own deliveries, so that support can tell each sender what to fix first."""
    d = assessed_deliveries(spark, root, codes=True)
    per_sender = d.groupBy("sender_id").agg(F.count(F.lit(1)).alias("n_deliveries"))
    reasons = d.where(~F.col("is_valid")).groupBy("sender_id", "error_code").agg(F.count(F.lit(1)).alias("n_rejected"))
    return reasons.join(per_sender, reasons.sender_id.eqNullSafe(per_sender.sender_id)).select(
        reasons.sender_id, "error_code", "n_rejected",
        (F.col("n_rejected").cast("double") / F.col("n_deliveries")).alias("share_of_deliveries"),
    )


def schema_version_adoption(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival month and declared schema version: distinct files, accepted files, and the
    version's share of the month's files, to follow the migration off retired versions."""
    d = assessed_deliveries(spark, root).select("schema_id", "is_valid", month_of("received_at").alias("month"))
    per_version = d.groupBy("month", "schema_id").agg(
        F.count(F.lit(1)).alias("n_deliveries"), F.count_if("is_valid").alias("n_accepted")
    )
    per_month = d.groupBy("month").agg(F.count(F.lit(1)).alias("n_month"))
    return per_version.join(per_month, "month").select(
        "month", "schema_id", "n_deliveries", "n_accepted",
        (F.col("n_deliveries").cast("double") / F.col("n_month")).alias("share_of_month"),
    )


def message_status_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current state per message, kept by merging each arrival month's accepted deliveries
    into a snapshot table in month order; a later delivery (received_at, then source_id)
    replaces an earlier one."""
    from postroom.operators.dedupe import upsert_latest
    from postroom.operators.snapshots import SnapshotTable
    from postroom.workspace import new_folder

    acc = _accepted(spark, root).select(
        F.col("doc.message_id").alias("message_id"), "source_id", "received_at",
        F.size("doc.items").cast("bigint").alias("mutation_count"), month_of("received_at").alias("month"),
    )
    months = [r[0] for r in acc.select("month").distinct().orderBy("month").collect()]
    table = SnapshotTable(spark, new_folder(spark, "message-status"))
    state = acc.drop("month").limit(0)
    for month in months:
        batch = acc.where(F.col("month") == month).drop("month")
        current = table.read() if table.version() is not None else state
        table.commit(upsert_latest(current, batch, ["message_id"], ["received_at", "source_id"]))
    return table.read() if table.version() is not None else state
