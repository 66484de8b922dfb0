"""Mix sources to target shares by repeating and leaving out whole documents.

Each source should give a target number of words. Its documents therefore share one fractional
number of copies, and pivotal rounding makes those numbers whole: two documents at a time, words
move from one to the other, in a direction drawn so that expectations hold, until one of them has
a whole number of copies. What a source gives in total never changes on the way.

The documents of a source are rounded in blocks of bounded size, which leaves at most one
fractional document a block. Those residuals meet in further blocks, level by level, until each
source has one left, whose copies are drawn. A source thus misses its target by less than one
document, however large it is.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postroom.workspace import new_folder, saved

BLOCK_ROWS = 8192
WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
WHOLE = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``source, n_documents, source_size, target`` from ``source, size``.

    Sources take the weights in turn, in code-point order with null last, and share all words by
    them. No target exceeds ``most`` times its source's size; what is cut off is shared again by
    weight among the others. One row a source is sorted in one task."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    totals = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("n_documents"), F.sum("size").alias("source_size"))
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    weighted = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
    # A source is cut if its most words lie below its share once all sources before it, which
    # reach their limits earlier, are cut too.
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    level = weighted.withColumn("level", left / F.sum("weight").over(after))
    fits = F.col("level") * F.col("weight") <= most * F.col("source_size")
    final = F.max(F.when(fits, F.col("level"))).over(Window.partitionBy())
    target = F.least(final * F.col("weight"), (most * F.col("source_size")).cast("double"))
    return level.select("source", "n_documents", "source_size", target.alias("target"))


def _round_block(rows: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Pivotal rounding of one block. ``left`` of the result is the share still to be rounded."""
    rows = rows.sort_values(["size", "doc_id"], ignore_index=True)
    draws = np.random.default_rng([seed, int(rows["block"][0]) & (2**63 - 1), len(rows)]).random(len(rows)).tolist()
    sizes, shares, copies = rows["size"].tolist(), rows["share"].tolist(), [0] * len(rows)
    held = None
    for k, size in enumerate(sizes):
        if held is None:
            held = k
            continue
        a, b = shares[held] * sizes[held], shares[k] * size
        up = min(sizes[held] - a, b)  # words that the held document can take from this one
        down = min(a, size - b)
        move = up if draws[k] * (up + down) < down else -down
        shares[held], shares[k] = (a + move) / sizes[held], (b - move) / size
        open_ = [i for i in (held, k) if WHOLE < shares[i] < 1 - WHOLE]
        for i in {held, k} - set(open_):
            copies[i], shares[i] = round(shares[i]), 0.0
        held = open_[0] if open_ else None
    return rows.assign(copies=copies, share=shares)


def round_copies(shares: DataFrame, seed: int) -> DataFrame:
    """``row_id, copies`` (0 or 1) from ``source, doc_id, row_id, size, share``, with sizes above 0
    and shares between 0 and 1. The words of each source keep their sum but for one document."""
    folder, kinds = new_folder(shares.sparkSession, "mixing"), "source string, doc_id long, row_id long, size long, share double, block long, copies long"

    def rounded(rows: pd.DataFrame) -> pd.DataFrame:
        return _round_block(rows, seed)

    per_source = shares.groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
    blocks = F.ceil(F.col("rows") / BLOCK_ROWS)
    rows = shares.withColumnRenamed("source", "of").join(per_source, F.col("of").eqNullSafe(F.col("source"))).withColumn(
        "block", F.pmod(F.xxhash64("row_id", F.lit(seed)), blocks)
    ).select("source", "doc_id", "row_id", "size", "share", "block")
    done = []
    for level in count():
        result = saved(rows.groupBy("source", "block").applyInPandas(rounded, kinds), f"{folder}/level-{level}")
        done.append(result.where("share = 0").select("row_id", "copies"))
        left = result.where("share > 0").drop("copies")
        if left.agg(F.max("block")).first()[0] in (None, 0):
            drawn = F.pmod(F.xxhash64("row_id", F.lit(seed + 1)), F.lit(1 << 30)) / float(1 << 30)
            done.append(left.select("row_id", (drawn < F.col("share")).cast("long").alias("copies")))
            return reduce(DataFrame.unionByName, done)
        rows = left.withColumn("block", F.floor(F.col("block") / BLOCK_ROWS))


def mix_sources(docs: DataFrame, seed: int = 17, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies, taken`` for every row of ``docs``
    (``doc_id``, ``text``, ``source``; other columns are ignored).

    ``size`` counts words, the runs between ASCII white space; a null or blank text has none and is
    taken once, which adds no word. ``taken`` is ``size`` times ``copies``. A null source is a
    source of its own. Repeated rows are rounded each. The same rows and seed give the same mix,
    however they are partitioned. An empty table gives an empty result."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), words.alias("size"))
    repeats = Window.partitionBy("doc_id").orderBy("source", "size")
    sized = saved(
        sized.withColumn("row_id", F.xxhash64("doc_id", F.row_number().over(repeats))),
        f"{new_folder(docs.sparkSession, 'mixing')}/sizes",
    )
    targets = source_targets(sized, weights, most).withColumnRenamed("source", "of")
    shared = sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "each", F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    ).withColumn("sure", F.floor(F.col("each") + WHOLE))
    shared = saved(
        shared.select("doc_id", "row_id", "source", "size", "source_size", "target", "sure", (F.col("each") - F.col("sure")).alias("share")),
        f"{new_folder(docs.sparkSession, 'mixing')}/shares",
    )
    drawn = round_copies(shared.where(F.col("share") > WHOLE).select("source", "doc_id", "row_id", "size", "share"), seed)
    copies = F.col("sure") + F.coalesce("copies", F.lit(0))
    return shared.join(drawn, "row_id", "left").select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken")
    )


def mixed_documents(spark, root: str) -> DataFrame:
    """How often each document enters the training mix."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
