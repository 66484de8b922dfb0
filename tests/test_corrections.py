"""Corrections of resends, repairs of rejected files, and quarantined files taken in after all, on the
messy tables, against plain Python over the verdicts of the brute-force checker."""

import datetime as dt
import json
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import canon_rows, duck
from postroom.plans import corrections, intake
from postroom.plans.corrections import first_later, item_changes, quarantine_reprocessing_run, reaccept_quarantined
from xml_oracle import VERSIONS, verdict


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def files(root):
    """``source_id: (received_at, sender_id, schema_id, xml, error_code, header, items)``."""
    rows = duck(root).execute("SELECT DISTINCT source_id, received_at, sender_id, schema_id, xml FROM inbound_messages").fetchall()
    found = {}
    for source_id, at, sender, schema_id, xml in rows:
        code, content = verdict(xml, schema_id)
        found[source_id] = (at, sender, schema_id, xml, code, *(content or (None, [])))
    return found


def fields(item):
    return tuple(int(v) if k not in ("action", "note") and v is not None else v for k, v in
                 ((k, item.get(k)) for k in ("line_no", "entity_id", "action", "quantity", "note")))


def by_message(files):
    messages = defaultdict(list)
    for source_id, (at, _, _, _, code, header, items) in files.items():
        if code is None:
            messages[int(header["message_id"])].append((at, source_id, [fields(i) for i in items]))
    return {message: sorted(versions) for message, versions in messages.items()}


def test_resend_corrections(spark, root, files):
    expected = []
    for message, versions in by_message(files).items():
        for (_, _, old), (_, source_id, new) in zip(versions, versions[1:]):
            for k in range(max(len(old), len(new))):
                a, b = (x[k] if k < len(x) else None for x in (old, new))
                if a != b:
                    change = "ADDED" if a is None else "REMOVED" if b is None else "CHANGED"
                    expected.append((message, source_id, k, change, a and a[1], b and b[1], a and a[3], b and b[3]))
    assert canon_rows(corrections.resend_corrections(spark, root).collect()) == canon_rows(expected)


def test_corrections_lead_to_the_latest_version(spark, root, files, scratch):
    """A consumer that applies the outbox to the first delivery ends with the last one."""
    corrections.publish_corrections(intake.assessed_deliveries(spark, root), scratch)
    values = [(r.key, json.loads(r.value)) for r in spark.read.parquet(f"{scratch}/outbox").collect()]
    assert all(key == f"{v['message_id']}:{v['mutation_index']}" for key, v in values)
    changed = defaultdict(dict)
    for _, v in values:
        changed[v["source_id"]][v["mutation_index"]] = v["new"] and tuple(v["new"].values())
    for versions in by_message(files).values():
        held = dict(enumerate(versions[0][2]))
        for _, source_id, _ in versions[1:]:
            held |= changed[source_id]
        assert [x for _, x in sorted(held.items()) if x is not None] == versions[-1][2]


def test_rejection_repair_tracking(spark, root, files):
    messages, expected = by_message(files), []
    for source_id, (at, sender, _, _, code, _, _) in files.items():
        if code is None:
            continue
        name = re.fullmatch(r"([0-9]+)-[0-9]+\.xml", source_id.rpartition("/")[2])
        message = int(name[1]) if name and int(name[1]) < 1 << 63 else None
        later = next(((t, s) for t, s, _ in messages.get(message, []) if t > at), None)
        expected.append((source_id, sender, message, later and later[1], later and (later[0] - at) // dt.timedelta(seconds=1)))
    assert canon_rows(corrections.rejection_repair_tracking(spark, root).collect()) == canon_rows(expected)


def test_first_later_of_a_busy_key(spark):
    """Made-up events: one key with many at the same few times, others with none or without a key."""
    start = dt.datetime(2025, 1, 1, 20)
    events = [("busy", start + dt.timedelta(hours=i % 40), f"e{i:04}", i % 7 == 0) for i in range(2000)]
    events += [("lone", start, "x", False), (None, start, "y", False), (None, start, "z", False)]
    df = spark.createDataFrame(events, "key string, at timestamp_ntz, name string, answers boolean")
    got = {r.name: r.answer and r.answer.name for r in first_later(df, "key", "at", "name", "answers").collect()}
    expected = {}
    for key, at, name, answers in events:
        if not answers:
            later = [(t, n) for k, t, n, a in events if a and k == key and t > at]
            expected[name] = min(later)[1] if later else None
    assert got == expected


def test_quarantined_files_are_taken_in_once(spark, root, files, scratch, monkeypatch):
    expected = []
    for source_id, (_, _, _, xml, code, _, _) in files.items():
        if code in ("XSD_VIOLATION", "UNKNOWN_SCHEMA"):
            fits = [(i, len(verdict(xml, i)[1][1])) for i in sorted(VERSIONS) if verdict(xml, i)[0] is None]
            expected += [(source_id, fits[0][0], "ACCEPTED", fits[0][1])] if fits else []
    assert canon_rows(quarantine_reprocessing_run(spark, root).collect()) == canon_rows(expected)

    registry = intake.registry_of(spark, root)
    staged, n_rows = intake.staged_batch(spark, root)
    batch = intake.publish_batch(spark, staged, scratch, n_rows, batch="first")

    def outbox():
        return canon_rows(spark.read.parquet(f"{scratch}/outbox").select("key", "value").collect())

    before = outbox()
    # A run that stops before its receipts leaves records that the next one replaces.
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        def stops(records, *args):
            records.limit(3).write.mode("overwrite").parquet(args[1])
            raise KeyboardInterrupt
        patched.setattr(corrections, "publish", stops)
        reaccept_quarantined(spark, batch, registry)
    assert canon_rows(reaccept_quarantined(spark, batch, registry).collect()) == canon_rows(expected)
    after = outbox()
    assert before <= after and (after - before).total() == sum(r[3] for r in expected)
    assert reaccept_quarantined(spark, batch, registry).count() == len(expected)
    assert outbox() == after
    known = {r.source_id for r in intake.assessed_deliveries(spark, root).where(~F.col("is_valid")).collect()}
    assert {r[0] for r in expected} <= known


def test_equal_items_with_nulls_are_no_change(spark, root):
    unchanged = intake.assessed_deliveries(spark, root).where("is_valid")
    again = unchanged.withColumn("source_id", F.concat("source_id", F.lit("-again")))
    first = unchanged.groupBy("doc.message_id").agg(F.max_by("source_id", F.struct("received_at", "source_id")).alias("source_id"))
    pair = unchanged.join(first, "source_id", "left_semi")
    assert item_changes(pair.unionByName(again.join(first.select(F.concat("source_id", F.lit("-again")).alias("source_id")), "source_id", "left_semi"))).count() == 0
