"""The physical plans keep the properties the jobs rely on at scale."""

from postroom.operators.validation import spread
from postroom.plans import reports, storage


def _physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _physical(reports.hourly_arrivals(spark, sf001))
    assert "ReadSchema: struct<source_id:string,received_at:timestamp_ntz>" in plan
    plan = _physical(reports.late_messages(spark, sf001))
    assert "xml" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_filters_reach_the_scan(spark, sf001):
    plan = _physical(storage.missing_objects(spark, sf001))
    assert "EqualTo(bucket,intake-store)" in plan
    assert "StringStartsWith(object_" in plan


def test_spread_only_under_partitioned_input(spark):
    target = spark.sparkContext.defaultParallelism
    one = spark.range(100).coalesce(1)
    assert spread(one).rdd.getNumPartitions() == target
    many = spark.range(100).repartition(target + 3)
    assert spread(many).rdd.getNumPartitions() == target + 3


def test_latest_per_key_is_a_partial_aggregate(spark, sf001):
    plan = _physical(reports.latest_message_version(spark, sf001))
    assert "partial_max_by" in plan
    assert "Window" not in plan


def test_only_documents_with_repeats_are_taken_apart(spark, monkeypatch):
    # Made-up documents: line numbers repeat, are all different, are missing twice, or belong to a rejected file.
    rows = [("a", True, ([(1,), (2,), (1,), (1,)],)), ("b", True, ([(1,), (2,)],)), ("c", True, ([(None,), (None,)],)), ("d", False, None)]
    held = spark.createDataFrame(rows, "source_id string, is_valid boolean, doc struct<items: array<struct<line_no: int>>>")
    monkeypatch.setattr(reports, "assessed_deliveries", lambda *_: held)
    found = reports.duplicate_line_numbers(spark, "")
    assert sorted(map(tuple, found.collect())) == [("a", 1, 3), ("c", None, 2)]
    explode = found._jdf.queryExecution().optimizedPlan().toString().partition("Generate explode")[2]
    assert "array_distinct" in explode
