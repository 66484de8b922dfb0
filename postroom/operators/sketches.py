"""Mergeable sketches for cheap estimates at scale.

Sketch aggregates combine per task and merge after the shuffle, so memory per group stays
fixed however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def approx_distinct(col: Column | str, lg_k: int = 12) -> Column:
    """Distinct count estimate from an HLL sketch of ``2**lg_k`` buckets.

    Relative standard error is about ``1.04 / sqrt(2**lg_k)``: 1.6 % at 12, 0.4 % at 16.
    Small cardinalities are counted exactly by the sketch's list and set modes.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def approx_quantiles(col: Column | str, probs: list[float], accuracy: int = 10_000) -> Column:
    """Quantile estimates with rank error at most ``1 / accuracy`` of the group's rows."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile_approx(c, probs, accuracy)
