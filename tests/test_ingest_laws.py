"""Laws of one intake batch: reruns replace outputs identically; a failed publish writes no receipts."""

import os

import pytest

from helpers import canon_rows
from postroom.operators.validation import stage_registry
from postroom.plans.intake import ingest
from postroom.sources.tables import load_table


def _tables(spark, path):
    return {t: canon_rows(spark.read.parquet(os.path.join(path, t)).collect())
            for t in ("receipts", "quarantine", "outbox")}


def test_rerun_gives_identical_outputs(spark, odd, scratch):
    messages = load_table(spark, odd, "inbound_messages")
    registry = stage_registry(load_table(spark, odd, "xsd_schemas"))
    out = os.path.join(scratch, "batch")
    first = ingest(messages, registry, out)
    before = _tables(spark, out)
    second = ingest(messages, registry, out)
    assert _tables(spark, out) == before
    assert first.counts == second.counts
    c = first.counts
    assert c["n_accepted"] + c["n_rejected"] == c["n_files"] == c["n_receipts"]
    assert c["n_outbox"] == c["n_mutations"]
    import json

    pairs = [(json.loads(r.value)["source_id"], r.key) for r in spark.read.parquet(first.outbox_path).collect()]
    assert len(pairs) == len(set(pairs))


def test_failed_publish_writes_no_receipts(spark, sf0001, scratch):
    messages = load_table(spark, sf0001, "inbound_messages")
    registry = stage_registry(load_table(spark, sf0001, "xsd_schemas"))
    out = os.path.join(scratch, "batch")
    # No broker or connector is available here, so publishing to Kafka fails.
    with pytest.raises(Exception):
        ingest(messages, registry, out, sink="kafka", sink_options={"kafka.bootstrap.servers": "localhost:1"})
    assert os.path.isdir(os.path.join(out, "quarantine"))
    assert not os.path.exists(os.path.join(out, "receipts"))
