"""Changes between a sender's periods, against plain Python over the verdicts of the brute-force checker."""

from collections import defaultdict

import pytest

from helpers import canon_rows, duck
from postroom.plans.declarations import declaration_changes, entity_changes
from xml_oracle import WS, verdict


@pytest.mark.parametrize("name", ["sf0001", "odd"])
def test_declaration_changes(spark, request, name):
    root = request.getfixturevalue(name)
    latest = {}
    for source_id, at, schema_id, xml in duck(root).execute("SELECT DISTINCT source_id, received_at, schema_id, xml FROM inbound_messages").fetchall():
        code, content = verdict(xml, schema_id)
        if code is None:
            message = int(content[0]["message_id"])
            latest[message] = max(latest.get(message, (at, "")), (at, source_id, content), key=lambda x: x[:2])
    states = defaultdict(lambda: defaultdict(dict))
    for at, _, (header, items) in sorted(latest.values(), key=lambda x: x[:2]):
        period = header["period"].strip(WS) if "period" in header else f"{at:%Y-%m}"
        for item in items:
            quantity = None if item.get("action") == "delete" else int(item["quantity"])
            states[int(header["sender_id"])][period][int(item["entity_id"])] = quantity
    expected = []
    for sender, periods in states.items():
        for before, period in zip(sorted(periods), sorted(periods)[1:]):
            for entity in periods[before].keys() | periods[period].keys():
                old, new = periods[before].get(entity), periods[period].get(entity)
                if old != new:
                    expected.append((sender, period, entity, "STARTED" if old is None else "ENDED" if new is None else "CHANGED", old, new))
    assert expected and canon_rows(declaration_changes(spark, root).collect()) == canon_rows(expected)


def test_a_period_of_deletions_ends_everything(spark):
    """Made-up declarations: the second period only deletes, so the third starts anew."""
    rows = [(1, "2025-01", 7, 3), (1, "2025-02", 8, None), (1, "2025-03", 7, 3), (2, "2025-03", 7, 3)]
    declared = spark.createDataFrame(rows, "sender_id bigint, period string, entity_id bigint, quantity bigint")
    assert canon_rows(entity_changes(declared).collect()) == canon_rows([(1, "2025-02", 7, "ENDED", 3, None), (1, "2025-03", 7, "STARTED", None, 3)])
    assert entity_changes(declared.limit(0)).count() == 0
