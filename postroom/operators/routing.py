"""Splitting a table in two by a condition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """``(matched, rest)``: disjoint sides that together cover ``df``.

    A null condition counts as false, so undecidable rows go to ``rest``. The condition must be
    deterministic, since each side evaluates it separately.
    """
    decided = F.coalesce(condition, F.lit(False))
    return df.where(decided), df.where(~decided)


def tag_sides(df: DataFrame, condition: Column, matched: str, rest: str, name: str = "side") -> DataFrame:
    """The same split as :func:`route`, as a tag column instead of two tables."""
    return df.withColumn(name, F.when(F.coalesce(condition, F.lit(False)), matched).otherwise(rest))
