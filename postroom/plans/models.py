"""Learned models over the intake: rejection risk and delivery volume forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postroom.functions.calendar import day_of, weekday_of
from postroom.functions.text import strip_space
from postroom.operators.dedupe import dedupe
from postroom.operators.history import distinct_versions, validity_intervals
from postroom.operators.joins import as_of_join
from postroom.plans.intake import assessed_deliveries
from postroom.sources.tables import load_table
from postroom.workspace import new_folder

RISK_CATEGORIES = ["channel_n", "schema_n", "sender_state", "hour_n", "sender_n"]
RISK_NUMBERS = ["is_late", "no_sent_at", "log_size", "out_of_force"]


def envelope_features(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct file: traits known before validation, and the verdict as ``label``."""
    d = assessed_deliveries(spark, root).select("source_id", "received_at", "sender_id", "schema_id", "channel",
                                                "sent_at", "is_valid")
    sizes = dedupe(load_table(spark, root, "inbound_messages").select(
        "source_id", F.coalesce(F.octet_length("xml"), F.lit(0)).alias("size")), ["source_id"])
    d = d.join(sizes, "source_id")
    senders = distinct_versions(load_table(spark, root, "senders"), "sender_id", "updated_at")
    iv = validity_intervals(senders, "sender_id", "updated_at").select(
        F.col("sender_id").alias("v_sender"), "valid_from", "valid_to", F.col("is_active").alias("v_active"))
    d = as_of_join(d, iv, "sender_id", "received_at", "v_sender")
    versions = load_table(spark, root, "xsd_schemas").select(
        F.col("schema_id").alias("x_id"), "published_at", "retired_at")
    d = d.join(versions, d.schema_id == versions.x_id, "left")
    lag = F.timestamp_diff("SECOND", F.col("sent_at"), F.col("received_at"))
    state = (F.when(F.col("sender_id").isNull(), "null").when(F.col("v_sender").isNull(), "unregistered")
             .when(F.col("v_active"), "active").otherwise("inactive"))
    out_of_force = F.coalesce(
        (F.col("received_at") < F.col("published_at"))
        | (F.col("retired_at").isNotNull() & (F.col("received_at") >= F.col("retired_at"))), F.lit(False))
    return d.select(
        "source_id", "received_at",
        F.coalesce(F.lower(strip_space("channel")), F.lit("unknown")).alias("channel_n"),
        F.coalesce(F.col("schema_id").cast("string"), F.lit("none")).alias("schema_n"),
        state.alias("sender_state"),
        F.hour("received_at").cast("string").alias("hour_n"),
        F.coalesce(F.col("sender_id").cast("string"), F.lit("none")).alias("sender_n"),
        F.coalesce(lag > 86_400, F.lit(False)).cast("double").alias("is_late"),
        F.col("sent_at").isNull().cast("double").alias("no_sent_at"),
        F.log1p("size").alias("log_size"),
        out_of_force.cast("double").alias("out_of_force"),
        (~F.col("is_valid")).cast("double").alias("label"),
    )


def rejection_risk_model(spark: SparkSession, root: str, cutoff: str = "2025-05-01") -> DataFrame:
    """Train a logistic regression on files received before ``cutoff`` and score the later
    ones: ``source_id, received_at, risk_score, predicted_reject, is_rejected``."""
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    feats = envelope_features(spark, root).checkpoint()
    train = feats.where(F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz"))
    test = feats.where(F.col("received_at") >= F.lit(cutoff).cast("timestamp_ntz"))
    idx = [StringIndexer(inputCol=c, outputCol=c + "_i", handleInvalid="keep") for c in RISK_CATEGORIES]
    enc = OneHotEncoder(inputCols=[c + "_i" for c in RISK_CATEGORIES], outputCols=[c + "_v" for c in RISK_CATEGORIES],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[c + "_v" for c in RISK_CATEGORIES] + RISK_NUMBERS, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    # There is a weight for every sender, so vectors stay sparse. A stored model comes back without its
    # training summary, which cannot be sent to tasks.
    stored = new_folder(spark, "risk-model")
    Pipeline(stages=[*idx, enc, vec, lr]).fit(train).save(stored)
    scored = PipelineModel.load(stored).transform(test)
    risk = F.lit(1.0) / (F.lit(1.0) + F.exp(-vector_to_array("rawPrediction")[1]))
    return scored.select(
        "source_id", "received_at", risk.alias("risk_score"), (risk >= 0.5).alias("predicted_reject"),
        (F.col("label") == 1.0).alias("is_rejected"),
    )


def sender_volume_forecast(
    spark: SparkSession, root: str, horizon_days: int = 28, fading: float = 0.8, as_of: str | None = None
) -> DataFrame:
    """Forecast each sender's daily deliveries for ``horizon_days`` after ``as_of`` (default: the last
    arrival day) as the weighted mean of the same weekday over the whole history, days without
    deliveries counting 0. Each week weighs ``fading`` times the next one. ``sender_id, day,
    forecast``."""
    d = dedupe(load_table(spark, root, "inbound_messages").select("source_id", "sender_id", "received_at"),
               ["source_id"]).where(F.col("sender_id").isNotNull())
    first, last = d.agg(F.min(day_of("received_at")), F.max(day_of("received_at"))).first()
    end = F.lit(as_of or last).cast("date")
    age = F.floor(F.date_diff(end, day_of("received_at")) / 7)
    past = d.where(day_of("received_at") <= end)
    per_weekday = past.groupBy("sender_id", weekday_of("received_at").alias("weekday")).agg(
        F.sum(F.pow(F.lit(fading), age)).alias("n")
    )
    weeks = F.floor(F.date_diff(end, F.lit(first).cast("date")) / 7) + 1
    weight = (1 - F.pow(F.lit(fading), weeks)) / (1 - fading)
    senders = d.select("sender_id").distinct()
    future = senders.select("sender_id", F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, horizon_days))).alias("day"))
    future = future.withColumn("weekday", weekday_of("day"))
    j = future.join(per_weekday, ["sender_id", "weekday"], "left")
    return j.select("sender_id", "day", (F.coalesce("n", F.lit(0.0)) / weight).cast("double").alias("forecast"))
