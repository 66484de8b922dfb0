"""Tables stored as folders of several files, empty batches, and other ways that input may lie."""

import pytest
from pyspark.sql import functions as F
from postroom.functions.text import normalized_form, strip_space
from postroom.operators.graph import connected_components
from postroom.plans import intake, reports
from postroom.sources.files import _relative
from postroom.sources.tables import load_table

TABLES = ["inbound_messages", "xsd_schemas", "senders", "entities"]


@pytest.fixture(scope="module")
def in_folders(spark, sf0001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    for name in TABLES:
        load_table(spark, sf0001, name).repartition(8).write.parquet(f"{root}/{name}.parquet")
    return root


def test_empty_batch_leaves_readable_outputs(spark, sf0001, scratch):
    none = load_table(spark, sf0001, "inbound_messages").limit(0)
    result = intake.ingest(none, intake.registry_of(spark, sf0001), f"{scratch}/out")
    assert set(result.counts.values()) == {0}
    for name in ("receipts", "quarantine", "outbox"):
        assert spark.read.parquet(f"{scratch}/out/{name}").count() == 0


def test_sizes_are_taken_before_the_shuffle(spark, sf0001):
    plan = reports.message_size_histogram(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert not any("xml" in line for line in plan.splitlines() if "Exchange" in line or "Aggregate" in line)


def test_line_ends_beyond_ascii_are_white_space(spark):
    for end in ("\x85", "\u2028"):
        row = spark.range(1).select(normalized_form(F.lit("Hello" + end)), strip_space(F.lit("a" + end))).first()
        assert tuple(row) == ("hello", "a")


@pytest.mark.parametrize("root,path", [
    ("s3a://intake/intake", "s3a://intake/intake/a.xml"), ("/x/y/", "file:/x/y/a.xml"), ("file:///x", "file:///x/a.xml"),
])
def test_keys_are_relative_to_the_root(spark, root, path):
    assert spark.range(1).select(_relative(F.lit(path), root)).first()[0] == "a.xml"


def test_long_paths_fold_in_few_rounds(spark, monkeypatch):
    from postroom.operators import graph

    rounds = []
    monkeypatch.setattr(graph, "_contract", lambda links, f=graph._contract: rounds.append(1) or f(links))
    order = [0, *range(999, 0, -1)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    found = connected_components(edges).collect()
    assert len(found) == 1000 and {r.component_id for r in found} == {0} and len(rounds) <= 20
