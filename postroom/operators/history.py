"""Registries kept as change feeds: latest versions and validity-interval histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postroom.operators.dedupe import latest_by


def distinct_versions(feed: DataFrame, key: str, version_col: str) -> DataFrame:
    """One row per key and version (repeated rows of a change feed are exact copies)."""
    return feed.dropDuplicates([key, version_col])


def latest_versions(feed: DataFrame, key: str, version_col: str) -> DataFrame:
    """The current row of each key: the one with the greatest version."""
    return latest_by(feed, [key], [version_col])


def validity_intervals(versions: DataFrame, key: str, version_col: str) -> DataFrame:
    """Each version with ``valid_from`` (its own time), ``valid_to`` (the next version's time,
    null for the last) and ``is_current``. Versions must already be distinct per key."""
    w = Window.partitionBy(key).orderBy(version_col)
    nxt = F.lead(version_col).over(w)
    return versions.select(
        *versions.columns,
        F.col(version_col).alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


def merge_versions(history: DataFrame, changes: DataFrame, key: str, version_col: str) -> DataFrame:
    """Merge new versions into a validity-interval history, closing the versions they follow.

    Keys without changes keep their rows untouched; only the changed keys' intervals are
    recomputed. Re-merging versions already present changes nothing.
    """
    base_cols = [c for c in history.columns if c not in ("valid_from", "valid_to", "is_current")]
    changed = changes.select(key).distinct()
    untouched = history.join(changed, key, "left_anti")
    affected = history.join(changed, key, "left_semi").select(*base_cols)
    versions = distinct_versions(affected.unionByName(changes.select(*base_cols)), key, version_col)
    return untouched.unionByName(validity_intervals(versions, key, version_col))
