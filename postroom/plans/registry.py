"""Jobs over the sender registry change feed and the entity registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postroom.functions.text import normalized_form, only_digits
from postroom.operators.graph import bipartite_components
from postroom.operators.history import distinct_versions, latest_versions, merge_versions, validity_intervals
from postroom.operators.snapshots import SnapshotTable
from postroom.plans.intake import assessed_deliveries
from postroom.sources.tables import load_table, preview
from postroom.workspace import new_folder

SENDER_COLUMNS = ["sender_id", "registration_no", "name", "sector", "country", "is_active", "updated_at"]


def _versions(spark: SparkSession, root: str) -> DataFrame:
    return distinct_versions(load_table(spark, root, "senders").select(*SENDER_COLUMNS), "sender_id", "updated_at")


def sender_registry_latest(spark: SparkSession, root: str) -> DataFrame:
    return latest_versions(_versions(spark, root), "sender_id", "updated_at")


def sender_registry_history(spark: SparkSession, root: str) -> DataFrame:
    """Build the validity-interval history in two steps: the versions before the newest year
    form the history table, then the newest year's versions are merged in, closing the
    versions they follow."""
    versions = _versions(spark, root)
    newest = versions.agg(F.max(F.year("updated_at"))).first()[0]
    if newest is None:
        return validity_intervals(versions, "sender_id", "updated_at")
    recent = F.year("updated_at") == newest
    table = SnapshotTable(spark, new_folder(spark, "sender-history"))
    table.commit(validity_intervals(versions.where(~recent), "sender_id", "updated_at"))
    table.commit(merge_versions(table.read(), versions.where(recent), "sender_id", "updated_at"))
    return table.read()


def sender_registration_duplicates(spark: SparkSession, root: str) -> DataFrame:
    current = sender_registry_latest(spark, root)
    reg = only_digits("registration_no")
    g = current.where(reg.isNotNull()).groupBy(reg.alias("registration_no")).agg(
        F.count(F.lit(1)).alias("n_senders"), F.sort_array(F.collect_list("sender_id")).alias("sender_ids")
    )
    return g.where(F.col("n_senders") >= 2)


def sender_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Senders linked by a shared registration number (digits only) or an equal name (NFC,
    trimmed, case-folded), transitively."""
    v = _versions(spark, root)
    by_reg = v.select("sender_id", F.concat(F.lit("r:"), only_digits("registration_no")).alias("key"))
    by_name = v.select("sender_id", F.concat(F.lit("n:"), normalized_form("name", casefold=True)).alias("key"))
    links = by_reg.unionByName(by_name).where(F.col("key").isNotNull())
    comps = bipartite_components(links, "sender_id", "key", nodes=v.select("sender_id"))
    return comps.select("sender_id", F.col("component_id").alias("cluster_id"), F.col("component_size").alias("cluster_size"))


def sender_entity_components(spark: SparkSession, root: str) -> DataFrame:
    """Document senders of accepted files, linked when their items name the same entity."""
    acc = assessed_deliveries(spark, root).where("is_valid")
    links = acc.select(F.col("doc.sender_id").alias("sender_id"), F.explode("doc.items.entity_id").alias("key"))
    return bipartite_components(links, "sender_id", "key")


def table_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Print and return the first ``n`` senders rows in (sender_id, updated_at) order."""
    rows = preview(load_table(spark, root, "senders"), n, ["sender_id", "updated_at"])
    rows.show(n, truncate=False)
    return rows


# Reference SQL (DuckDB dialect) for the registry jobs.

SENDER_REGISTRY_LATEST_SQL = """
SELECT DISTINCT s.* FROM senders s
WHERE s.updated_at = (SELECT max(x.updated_at) FROM senders x WHERE x.sender_id = s.sender_id)
"""

SENDER_REGISTRY_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * FROM senders)
SELECT *, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY sender_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY sender_id ORDER BY updated_at) IS NULL AS is_current
FROM v
"""

SENDER_REGISTRATION_DUPLICATES_SQL = """
WITH cur AS (
  SELECT DISTINCT s.* FROM senders s
  WHERE s.updated_at = (SELECT max(x.updated_at) FROM senders x WHERE x.sender_id = s.sender_id)
), r AS (SELECT sender_id, regexp_replace(registration_no, '[^0-9]', '', 'g') AS reg FROM cur)
SELECT reg AS registration_no, count(*) AS n_senders, list_sort(list(sender_id)) AS sender_ids
FROM r WHERE reg IS NOT NULL AND reg <> '' GROUP BY 1 HAVING count(*) >= 2
"""

TABLE_PREVIEW_SQL = "SELECT * FROM senders ORDER BY sender_id, updated_at LIMIT 20"
