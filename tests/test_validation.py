"""Validation edge cases, error-code order, text fidelity and the shape of the plan."""

import os

import pytest
from postroom.operators.validation import assess, explain_rejections, stage_registry, with_matching_version
from postroom.sources.tables import load_table

VALID = ("<message><message_id>2</message_id><sender_id>9</sender_id><item><line_no>1</line_no>"
         "<entity_id>7</entity_id><quantity>5</quantity></item></message>")
ITEM = "<item><line_no>{n}</line_no><entity_id>7</entity_id><quantity>5</quantity></item>"


@pytest.fixture(scope="module")
def registry(spark, sf0001):
    return stage_registry(load_table(spark, sf0001, "xsd_schemas"))


def _verdicts(spark, registry, rows):
    df = spark.createDataFrame(rows, "source_id string, schema_id int, xml string")
    assessed = explain_rejections(assess(df, registry), registry)
    return {r.source_id: (r.is_valid, r.error_code, r.doc) for r in assessed.collect()}


def test_edge_cases(spark, registry, scratch):
    secret = os.path.join(scratch, "entity.txt")
    with open(secret, "w") as out:
        out.write("7")
    # Invented documents: each varies the valid message in one way.
    cases = {
        "valid": (1, VALID, None),
        "three_items": (1, VALID.replace("</item>", "</item>" + ITEM.format(n=2) + ITEM.format(n=3), 1), None),
        "declaration": (1, '<?xml version="1.0" encoding="UTF-8"?>\n' + VALID, None),
        "pretty": (1, VALID.replace("><", ">\n  <"), None),
        "no_items": (1, VALID[: VALID.index("<item>")] + "</message>", "XSD_VIOLATION"),
        "quantity_50": (1, VALID.replace("<quantity>5", "<quantity>50"), "XSD_VIOLATION"),
        "quantity_abc": (1, VALID.replace("<quantity>5", "<quantity>abc"), "XSD_VIOLATION"),
        "extra_element": (1, VALID.replace("</sender_id>", "</sender_id><x>1</x>"), "XSD_VIOLATION"),
        "other_root": (1, VALID.replace("message>", "notice>"), "XSD_VIOLATION"),
        "v2_fields_under_v1": (1, VALID.replace("</quantity>", "</quantity><note>n</note>"), "XSD_VIOLATION"),
        "cut_off": (1, VALID[: VALID.index("</sender_id>") + len("</sender_id>")], "MALFORMED"),
        "trailing_garbage": (1, VALID + "garbage", "MALFORMED"),
        "second_root": (1, VALID + VALID, "MALFORMED"),
        "empty": (1, "", "EMPTY"),
        "blank": (1, " \n\t ", "EMPTY"),
        "null": (1, None, "EMPTY"),
        "doctype_entity": (1, f'<!DOCTYPE message [<!ENTITY e SYSTEM "file://{secret}">]>'
                              + VALID.replace("<entity_id>7", "<entity_id>&e;"), "DOCTYPE_FORBIDDEN"),
        "unknown_schema": (9, VALID, "UNKNOWN_SCHEMA"),
        "null_schema": (None, VALID, "UNKNOWN_SCHEMA"),
        "unknown_and_malformed": (9, VALID + "<", "MALFORMED"),
        "empty_before_unknown": (None, "", "EMPTY"),
    }
    got = _verdicts(spark, registry, [(k, s, x) for k, (s, x, _) in cases.items()])
    for name, (_, _, code) in cases.items():
        is_valid, error_code, doc = got[name]
        assert error_code == code, name
        assert is_valid == (code is None), name
        assert (doc is None) == (code is not None), name
    assert len(got["three_items"][2].items) == 3
    assert got["pretty"][2].message_id == 2


def test_text_fidelity(spark, registry):
    # An invented version-2 document whose notes carry white space, entities, CDATA and emoji.
    doc = ("<message><message_id>5</message_id><sender_id>6</sender_id><period>2025-03</period>"
           "<item><line_no>1</line_no><entity_id>1</entity_id><action>insert</action><quantity>3</quantity>"
           "<note>  a &amp; b  </note></item>"
           "<item><line_no>2</line_no><entity_id>2</entity_id><quantity>4</quantity>"
           "<note><![CDATA[<x> 😀 ]]></note></item>"
           "<item><line_no>2</line_no><entity_id>3</entity_id><quantity>4</quantity><note></note></item></message>")
    got = _verdicts(spark, registry, [("d", 2, doc)])["d"]
    assert got[0] and got[1] is None
    items = got[2].items
    assert [i.note for i in items] == ["  a & b  ", "<x> 😀 ", ""]
    assert [i.action for i in items] == ["insert", None, None]
    assert got[2].period == "2025-03"


def test_one_parse_per_row_and_no_python_on_the_accepted_path(spark, registry, sf0001):
    from postroom.plans.intake import delivery_verdicts, mutations_of

    def plan_of(df):
        return df._jdf.queryExecution().optimizedPlan().toString()

    accepted_path = plan_of(mutations_of(delivery_verdicts(spark, sf0001).drop("error_code")))
    assert accepted_path.count("from_xml(") == len(registry.xsd_paths)
    assert "ArrowEvalPython" not in accepted_path and "BatchEvalPython" not in accepted_path
    full = plan_of(delivery_verdicts(spark, sf0001))
    assert full.count("from_xml(") == len(registry.xsd_paths)


@pytest.fixture(scope="module")
def large_registry(spark, sf0001):
    """300 versions: the three registered ones, again and again."""
    rows = load_table(spark, sf0001, "xsd_schemas").orderBy("schema_id").collect()
    table = spark.createDataFrame([(i, rows[i % 3].xsd) for i in range(300)], "schema_id int, xsd string")
    return stage_registry(table)


def test_large_registry(spark, large_registry):
    rows = [(f"{i}", i, VALID) for i in (0, 1, 63, 64, 128, 299, 300, None)]
    rows += [("bad", 150, VALID.replace("<quantity>5", "<quantity>50"))]
    got = _verdicts(spark, large_registry, rows)
    # Every third version is the first registered one, which the valid message was written for.
    for name, schema_id, xml in rows:
        known = schema_id is not None and schema_id < 300
        assert got[name][0] == (known and schema_id % 3 == 0 and xml == VALID) or schema_id % 3 == 1, name


def test_matching_version(spark, registry):
    second = VALID.replace("</quantity>", "</quantity><note>n</note>")
    rows = [("first", VALID), ("second", second), ("none", VALID.replace("item>", "thing>")), ("cut", VALID[:50]), ("null", None)]
    df = with_matching_version(spark.createDataFrame(rows, "source_id string, xml string"), registry)
    got = {r.source_id: r.match and (r.match.schema_id, len(r.match.doc["items"])) for r in df.collect()}
    assert got == {"first": (1, 1), "second": (2, 1), "none": None, "cut": None, "null": None}
