"""Accepted messages as typed rows, their mutations, and the fixed three-slot fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postroom.operators.validation import ITEM_FIELDS


def process_messages(assessed: DataFrame, key_cols=("source_id",)) -> DataFrame:
    """One typed row per accepted message: the key columns, header fields and ``items``."""
    return assessed.where("is_valid").select(*key_cols, "doc.*")


def generate_mutations(df: DataFrame, items_col: str = "items") -> DataFrame:
    """One row per element of ``items_col``, replacing it, with ``mutation_index`` (0-based, in
    document order), ``mutation_name`` (``mutation_<index + 1>``) and the element's fields.

    A null or empty array yields no rows.
    """
    keep = [c for c in df.columns if c != items_col]
    exploded = df.select(*keep, F.posexplode(items_col).alias("mutation_index", "_item"))
    return exploded.select(
        *keep,
        F.col("mutation_index").cast("int").alias("mutation_index"),
        F.concat(F.lit("mutation_"), (F.col("mutation_index") + 1).cast("string")).alias("mutation_name"),
        "_item.*",
    )


def fan_out(df: DataFrame, items_col: str = "items", slots: int = 3, fields=None) -> DataFrame:
    """Exactly ``slots`` rows per input row: slot ``i`` carries element ``i`` of ``items_col``
    (its fields null when the array is shorter); later elements are dropped."""
    if slots < 1:
        raise ValueError("slots must be at least 1")
    fields = list(fields or [n for n, _ in ITEM_FIELDS])
    keep = [c for c in df.columns if c != items_col]
    slotted = df.select(*keep, items_col, F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"))
    picked = F.get(F.col(items_col), F.col("slot"))
    return slotted.select(*keep, F.col("slot").cast("int").alias("slot"), *[picked[f].alias(f) for f in fields])
