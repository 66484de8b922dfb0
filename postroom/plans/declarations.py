"""What changes from one declared period of a sender to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postroom.plans.intake import assessed_deliveries

_XML_SPACE = " \t\r\n"


def latest_versions(deliveries: DataFrame) -> DataFrame:
    """The accepted delivery of each message that came last, by ``received_at``, then ``source_id``."""
    accepted = deliveries.where("is_valid")
    last = accepted.groupBy("doc.message_id").agg(F.max(F.struct("received_at", "source_id"))["source_id"].alias("source_id"))
    return accepted.join(last.select("source_id"), "source_id", "left_semi")


def declared_entities(deliveries: DataFrame) -> DataFrame:
    """``sender_id, period, entity_id, quantity``: what each sender's last word on an entity in a period
    was. The quantity is null where that was a deletion."""
    period = F.coalesce(F.btrim("doc.period", F.lit(_XML_SPACE)), F.date_format("received_at", "yyyy-MM"))
    items = latest_versions(deliveries).select(
        "doc.sender_id", period.alias("period"), "received_at", "source_id", F.posexplode("doc.items").alias("position", "item")
    )
    quantity = F.when(~F.col("item.action").eqNullSafe("delete"), F.col("item.quantity"))
    last = F.max_by(F.struct(quantity.alias("quantity")), F.struct("received_at", "source_id", "position"))
    return items.groupBy("sender_id", "period", F.col("item.entity_id").alias("entity_id")).agg(last["quantity"].alias("quantity"))


def entity_changes(declared: DataFrame) -> DataFrame:
    """Compare each period of a sender with the one before it: ``change`` is STARTED, ENDED or CHANGED.

    Every declaration counts as the new state of its own period and as the old state of the next, so one
    grouping brings both together. Only the periods of a sender are sorted, not what they declare."""
    in_order = Window.partitionBy("sender_id").orderBy("period")
    periods = declared.select("sender_id", "period").distinct().select(
        "sender_id", "period", F.lead("period").over(in_order).alias("next"), F.row_number().over(in_order).alias("number")
    )
    none = F.lit(None).cast("bigint")
    new = F.when(F.col("number") > 1, F.struct("period", none.alias("old"), F.col("quantity").alias("new")))
    old = F.when(F.col("next").isNotNull(), F.struct(F.col("next").alias("period"), F.col("quantity").alias("old"), none.alias("new")))
    states = declared.where("quantity IS NOT NULL").join(periods, ["sender_id", "period"]).select(
        "sender_id", "entity_id", F.explode(F.array_compact(F.array(new, old))).alias("state")
    )
    both = states.groupBy("sender_id", "state.period", "entity_id").agg(
        F.max("state.old").alias("old_quantity"), F.max("state.new").alias("new_quantity")
    )
    change = F.when(F.col("old_quantity").isNull(), "STARTED").when(F.col("new_quantity").isNull(), "ENDED").otherwise("CHANGED")
    return both.where("NOT old_quantity <=> new_quantity").select(
        "sender_id", "period", "entity_id", change.alias("change"), "old_quantity", "new_quantity"
    )


def declaration_changes(spark: SparkSession, root: str) -> DataFrame:
    """Entities that started, ended or changed between a sender's successive periods, so that back
    offices need not work through full declarations."""
    return entity_changes(declared_entities(assessed_deliveries(spark, root)))
