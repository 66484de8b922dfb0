"""A batch revised after a schema was corrected equals one that was taken in under the right schema."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import canon_rows, duck
from postroom.operators.validation import stage_registry
from postroom.plans import intake
from postroom.plans.revisions import ingest_by_version, revise_batch
from postroom.sources.tables import load_table
from xml_oracle import verdict

TABLES = ("receipts", "quarantine", "outbox")


def published(spark, folder):
    return {t: canon_rows(spark.read.parquet(f"{folder}/{t}").drop("batch").collect()) for t in TABLES}


def written(folder):
    """When each published file was written."""
    return {p: os.stat(p).st_mtime_ns for t in TABLES for d, _, names in os.walk(f"{folder}/{t}") for p in (f"{d}/{n}" for n in names)}


@pytest.mark.parametrize("name", ["sf0001", "odd"])
def test_revised_batch(spark, request, name, scratch, monkeypatch):
    root = request.getfixturevalue(name)
    inbound = load_table(spark, root, "inbound_messages")
    schemas = load_table(spark, root, "xsd_schemas").select("schema_id", "xsd")
    wrong = schemas.where("schema_id != 2").unionByName(schemas.where("schema_id = 3").withColumn("schema_id", F.lit(2)))
    right = intake.registry_of(spark, root)
    batches = ingest_by_version(inbound, stage_registry(wrong), scratch)
    concerned = inbound.where("schema_id = 2")
    before = written(scratch)

    # The first attempt stops before its receipts.
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        def stops(_):
            raise KeyboardInterrupt
        patched.setattr(intake, "return_messages", stops)
        revise_batch(batches[2], concerned, right)
    revised, changes = revise_batch(batches[2], concerned, right)

    expected = []
    for source_id, xml in duck(root).execute("SELECT DISTINCT source_id, xml FROM inbound_messages WHERE schema_id = 2").fetchall():
        (old, old_content), (new, new_content) = verdict(xml, 3), verdict(xml, 2)
        if (old is None) != (new is None):
            status = ["REJECTED" if code else "ACCEPTED" for code in (old, new)]
            expected.append((source_id, *status, len((old_content or new_content)[1])))
    assert expected and canon_rows(changes.select("source_id", "old_status", "new_status", "n_mutations").collect()) == canon_rows(expected)

    single = intake.ingest(inbound, right, f"{scratch}/single")
    assert published(spark, scratch) == published(spark, single.out_dir)
    after = written(scratch)
    others = {p for p in before if "batch=schema-2/" not in p}
    assert others and {p: after[p] for p in others} == {p: before[p] for p in others}

    again, changes = revise_batch(revised, concerned, right)
    assert changes.isEmpty() and again == revised and written(scratch) == after
