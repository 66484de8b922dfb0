"""Word tallies: normalised forms, totals and the merge of a new batch into known totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postroom.functions.text import normalized_form


def word_totals(tallies: DataFrame, word_col: str = "word", count_col: str = "count") -> DataFrame:
    """``word, total, n_rows`` per normalised form (NFC, trimmed, lower-cased); rows whose form
    is null or empty are dropped; ``total`` sums the non-null counts (null when all are null)."""
    forms = tallies.select(normalized_form(word_col).alias("word"), F.col(count_col).alias("c"))
    return forms.where(F.col("word").isNotNull()).groupBy("word").agg(
        F.sum("c").cast("bigint").alias("total"), F.count(F.lit(1)).alias("n_rows")
    )


def merge_totals(target: DataFrame, batch_totals: DataFrame) -> DataFrame:
    """Add a batch's per-word totals to a totals table: known words grow, new ones are inserted."""
    t = target.alias("t")
    b = batch_totals.alias("b")
    j = t.join(b, F.col("t.word") == F.col("b.word"), "full_outer")
    total = F.when(F.col("t.total").isNull(), F.col("b.total")).when(
        F.col("b.total").isNull(), F.col("t.total")
    ).otherwise(F.col("t.total") + F.col("b.total"))
    return j.select(
        F.coalesce("t.word", "b.word").alias("word"),
        total.cast("bigint").alias("total"),
        (F.coalesce("t.n_rows", F.lit(0)) + F.coalesce("b.n_rows", F.lit(0))).cast("bigint").alias("n_rows"),
    )


def top_words(totals: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` forms with the greatest total (nulls last), ties by form in code-point order."""
    order = [F.desc_nulls_last("total"), F.asc("word")]
    top = totals.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "total")
