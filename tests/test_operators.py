"""Mutation generation, fan-out, routing, records and receipts on small invented rows."""

import json

from pyspark.sql import functions as F

from postroom.operators.messages import fan_out, generate_mutations
from postroom.operators.routing import route

MUTATIONS = ["mutation_1", "mutation_2", "mutation_3"]


def _lists(spark):
    rows = [(1, MUTATIONS), (2, None), (3, []), (4, MUTATIONS[:2]), (5, MUTATIONS + ["m4", "m5"])]
    return spark.createDataFrame(rows, "id int, items array<string>")


def test_generate_mutations_indexes_in_order(spark):
    df = generate_mutations(spark.createDataFrame([(1, [{"v": m} for m in MUTATIONS])],
                                                  "id int, items array<struct<v:string>>"))
    rows = sorted((r.mutation_index, r.mutation_name, r.v) for r in df.collect())
    assert rows == [(0, "mutation_1", "mutation_1"), (1, "mutation_2", "mutation_2"), (2, "mutation_3", "mutation_3")]


def test_generate_mutations_counts(spark):
    lists = _lists(spark).select("id", F.transform("items", lambda x: F.struct(x.alias("v"))).alias("items"))
    counts = {r.id: r["count"] for r in generate_mutations(lists).groupBy("id").count().collect()}
    assert counts == {1: 3, 4: 2, 5: 5}


def test_fan_out_gives_exactly_three_slots(spark):
    lists = _lists(spark).select("id", F.transform("items", lambda x: F.struct(x.alias("v"))).alias("items"))
    out = fan_out(lists, "items", 3, ["v"]).collect()
    by_id = {}
    for r in out:
        by_id.setdefault(r.id, {})[r.slot] = r.v
    assert by_id[1] == {0: "mutation_1", 1: "mutation_2", 2: "mutation_3"}
    assert by_id[2] == {0: None, 1: None, 2: None} == by_id[3]
    assert by_id[4] == {0: "mutation_1", 1: "mutation_2", 2: None}
    assert by_id[5] == {0: "mutation_1", 1: "mutation_2", 2: "mutation_3"}


def test_route_sends_null_to_rest(spark):
    df = spark.createDataFrame([(1, True), (2, False), (3, None)], "id int, ok boolean")
    matched, rest = route(df, F.col("ok"))
    assert sorted(r.id for r in matched.collect()) == [1]
    assert sorted(r.id for r in rest.collect()) == [2, 3]


def test_normalized_form_matches_python(spark):
    import unicodedata

    from postroom.functions.text import normalized_form

    # Invented words: ASCII and non-ASCII, odd white space, decomposed and special-cased letters.
    words = ["Hello", "  World\t", "\x1cGlue\x1f", "", "   ", None, "éte", " Café ", "STRASSE",
             "Straße", "İstanbul", " x ", "MiXeD Case", "tab\tinside"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = df.select("w", normalized_form("w").alias("f"), normalized_form("w", casefold=True).alias("c")).collect()
    for r in got:
        if r.w is None:
            assert r.f is None and r.c is None
            continue
        base = unicodedata.normalize("NFC", r.w).strip()
        assert r.f == (base.lower() or None), r.w
        assert r.c == (base.casefold() or None), r.w


def test_history_merge_closes_versions_and_is_idempotent(spark):
    import datetime as dt

    from postroom.operators.history import merge_versions, validity_intervals

    t = [dt.datetime(2025, m, 1) for m in (1, 2, 3, 4)]
    # Invented change feed: sender 1 changes twice, sender 2 once.
    first = spark.createDataFrame([(1, "a", t[0]), (2, "x", t[0])], "sender_id bigint, name string, updated_at timestamp_ntz")
    later = spark.createDataFrame([(1, "b", t[2]), (1, "c", t[3])], "sender_id bigint, name string, updated_at timestamp_ntz")
    history = validity_intervals(first, "sender_id", "updated_at")
    merged = merge_versions(history, later, "sender_id", "updated_at")
    rows = sorted((r.sender_id, r.name, r.valid_from, r.valid_to, r.is_current) for r in merged.collect())
    assert rows == [(1, "a", t[0], t[2], False), (1, "b", t[2], t[3], False), (1, "c", t[3], None, True),
                    (2, "x", t[0], None, True)]
    again = merge_versions(merged, later, "sender_id", "updated_at")
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in merged.collect())


def test_failed_snapshot_commit_leaves_table_unchanged(spark, scratch):
    import pytest

    from postroom.operators.snapshots import SnapshotTable

    table = SnapshotTable(spark, scratch + "/totals")
    table.commit(spark.createDataFrame([("a", 1)], "word string, total bigint"))
    broken = spark.createDataFrame([("b", 2)], "word string, total bigint").withColumn(
        "total", F.when(F.raise_error(F.lit("merge failed")).isNull(), F.col("total")))
    with pytest.raises(Exception, match="merge failed"):
        table.commit(broken)
    assert table.version() == 1
    assert [tuple(r) for r in table.read().collect()] == [("a", 1)]


def test_components_on_a_long_chain(spark):
    from postroom.operators.graph import bipartite_components

    # An invented path graph: node i and node i + 1 share key i; plus one isolated node.
    n = 200
    links = [(i, i) for i in range(n)] + [(i + 1, i) for i in range(n)]
    df = spark.createDataFrame(links, "node bigint, key bigint")
    isolated = spark.createDataFrame([(10_000,)], "node bigint")
    rows = {r.node: (r.component_id, r.component_size) for r in bipartite_components(df, nodes=isolated).collect()}
    assert len(rows) == n + 2
    assert all(v == (0, n + 1) for k, v in rows.items() if k != 10_000)
    assert rows[10_000] == (10_000, 1)


def test_upsert_is_idempotent_and_keeps_later_rows(spark):
    from postroom.operators.dedupe import upsert_latest

    schema = "message_id bigint, source_id string, received_at int, mutation_count bigint"
    target = spark.createDataFrame([(1, "a", 5, 2), (2, "b", 5, 1)], schema)
    batch = spark.createDataFrame([(1, "c", 4, 9), (2, "d", 6, 3), (3, "e", 1, 1)], schema)
    once = upsert_latest(target, batch, ["message_id"], ["received_at", "source_id"])
    twice = upsert_latest(once, batch, ["message_id"], ["received_at", "source_id"])
    expected = [(1, "a", 5, 2), (2, "d", 6, 3), (3, "e", 1, 1)]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected
