"""The lasting store of verdicts: runs over a growing delivery table."""

import pytest
from pyspark.sql import functions as F

from helpers import canon_rows
from postroom.plans import intake, reports, verdicts
from postroom.plans.verdicts import VerdictStore, report_from
from postroom.sources.tables import load_table


@pytest.fixture(scope="module")
def tables(spark, odd, tmp_path_factory):
    """The messy tables in a folder of their own, whose reports read the store."""
    root = str(tmp_path_factory.mktemp("tables"))
    for name in ("inbound_messages", "xsd_schemas"):
        load_table(spark, odd, name).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture(scope="module")
def store(spark, tables):
    return VerdictStore(spark, f"{tables}/store")


def verdict_rows(df):
    return canon_rows(df.select("source_id", "received_at", "is_valid", "error_code", "doc.message_id", F.size("doc.items")).collect())


def test_runs_validate_new_files_only(spark, tables, store, monkeypatch):
    inbound, registry = load_table(spark, tables, "inbound_messages"), intake.registry_of(spark, tables)
    day = F.date_format("received_at", "yyyy-MM-dd")
    known = 0
    for until in ("2025-02-28", "2025-04-15", "2025-12-31"):
        run = store.extend(inbound.where(day <= until), registry)
        n_files = inbound.where(day <= until).select("source_id").distinct().count()
        assert run.n_validated == n_files - known == run.n_accepted + run.n_rejected
        known = run.n_known
        assert known == n_files
    assert verdict_rows(store.verdicts()) == verdict_rows(intake.verdict_plan(inbound, registry))

    folders = store.folders()
    monkeypatch.setattr(intake, "stage_batch", None)  # nothing may be validated again
    assert store.extend(inbound, registry).n_validated == 0
    assert store.folders() == folders


def test_reports_read_the_store(spark, odd, tables, store, monkeypatch):
    expected = canon_rows(reports.sender_daily_volume(spark, odd).collect())
    report_from(spark, tables, store)
    monkeypatch.setattr(intake, "stage_batch", None)
    assert canon_rows(reports.sender_daily_volume(spark, tables).collect()) == expected


def test_a_run_that_stops_halfway_adds_nothing(spark, odd, scratch, monkeypatch):
    inbound, registry = load_table(spark, odd, "inbound_messages").limit(50), intake.registry_of(spark, odd)
    store = VerdictStore(spark, scratch)
    store.extend(inbound.limit(0), registry)
    assert store.verdicts().count() == 0

    def stops(*args):
        intake.verdict_plan(*args[:2]).write.parquet(args[2])
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(verdicts.intake, "stage_batch", stops)
        store.extend(inbound, registry)
    assert store.verdicts().count() == 0
    run = store.extend(inbound, registry)
    assert run.n_known == store.verdicts().count() == inbound.select("source_id").distinct().count()


def test_history_is_left_out_of_the_scan(spark, tables, store):
    inbound = load_table(spark, tables, "inbound_messages")
    late = inbound.orderBy(F.desc("received_at")).limit(40).withColumn("source_id", F.concat(F.lit("new "), "source_id"))
    late.write.parquet(f"{tables}/late")
    grown = spark.read.parquet(f"{tables}/inbound_messages.parquet", f"{tables}/late")
    unseen = store._unseen(grown)
    assert {r.source_id for r in unseen.collect()} == {r.source_id for r in late.collect()}
    plan = unseen._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(received_at" in plan
