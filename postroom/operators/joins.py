"""The as-of (validity interval) join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def as_of_join(
    left: DataFrame,
    intervals: DataFrame,
    left_key: str,
    left_time: str,
    right_key: str,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    how: str = "left",
) -> DataFrame:
    """Join each left row to the interval of its key that contains its time.

    ``intervals`` holds non-overlapping ``[valid_from, valid_to)`` per key, ``valid_to`` null for
    the open last one, so every left row meets at most one interval: the version in force.
    """
    right = intervals
    cond: Column = (
        (left[left_key] == right[right_key])
        & (right[valid_from] <= left[left_time])
        & (right[valid_to].isNull() | (left[left_time] < right[valid_to]))
    )
    return left.join(right, cond, how)
