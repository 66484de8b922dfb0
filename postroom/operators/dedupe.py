"""Removing repeats and keeping the latest version per key.

Both are aggregations, so Spark combines partial results map-side before the shuffle: a key that
repeats millions of times is collapsed inside each task, never gathered into one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows sharing a key are exact copies."""
    return df.dropDuplicates(list(key_cols))


def latest_by(df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """Per key, the row with the greatest ``order_cols`` (compared left to right).

    Implemented as ``max`` over a struct led by the order columns, which aggregates partially
    on the map side instead of sorting whole key groups as a window would.
    """
    keys = list(key_cols)
    rest = [c for c in df.columns if c not in keys and c not in order_cols]
    ordered = F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in rest])
    top = df.groupBy(*keys).agg(F.max(ordered).alias("_top"))
    return top.select(*keys, *[F.col(f"_top.{c}").alias(c) for c in list(order_cols) + rest]).select(
        *df.columns
    )


def upsert_latest(target: DataFrame, batch: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """Merge ``batch`` into ``target``: unseen keys are inserted, and a key's row is replaced
    only by a row that is later by ``order_cols``. Merging the same batch again changes
    nothing, and merging batches one by one equals one pass over all of them."""
    return latest_by(target.unionByName(batch.select(*target.columns)), key_cols, order_cols)
