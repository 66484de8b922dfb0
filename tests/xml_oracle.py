"""A brute-force, single-process re-statement of message validation, used only as a test oracle.

It reads documents with the standard library's expat-based ElementTree and checks the message
format of the three registered schema versions by hand: header elements, repeated items, the
integer ranges, the action enumeration, the period format and the note length.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

LONG = re.compile(r"^[+-]?\d+$")
YEAR_MONTH = re.compile(r"^-?\d{4,}-(0[1-9]|1[0-2])(Z|[+-]\d{2}:\d{2})?$")
WS = " \t\r\n"

# Per version: header (name, kind, required) and item (name, kind, required) in sequence order.
VERSIONS = {
    1: (
        [("message_id", "long", True), ("sender_id", "long", True)],
        [("line_no", "int", True), ("entity_id", "long", True), ("quantity", "q49", True)],
    ),
    2: (
        [("message_id", "long", True), ("sender_id", "long", True), ("period", "ym", False)],
        [("line_no", "int", True), ("entity_id", "long", True), ("action", "action", False),
         ("quantity", "q49", True), ("note", "note", False)],
    ),
    3: (
        [("message_id", "long", True), ("sender_id", "long", True), ("period", "ym", True)],
        [("line_no", "int", True), ("entity_id", "long", True), ("action", "action", True),
         ("quantity", "q99", True), ("note", "note", False)],
    ),
}


def _simple_ok(el, kind):
    if len(el) or el.attrib:
        return False
    text = el.text or ""
    if kind == "note":
        return len(text) <= 500
    value = text.strip(WS)
    if kind == "action":
        return value in ("insert", "update", "delete") and text == value
    if kind == "ym":
        return bool(YEAR_MONTH.match(value))
    if not LONG.match(value):
        return False
    n = int(value)
    if kind == "int":
        return -(2**31) <= n < 2**31
    if kind == "long":
        return -(2**63) <= n < 2**63
    if kind == "q49":
        return 1 <= n <= 49
    if kind == "q99":
        return 1 <= n <= 99
    return False


def _sequence_ok(el, spec):
    if el.attrib or (el.text or "").strip(WS):
        return None
    kids = list(el)
    if any((k.tail or "").strip(WS) for k in kids):
        return None
    pos = 0
    for name, kind, required in spec:
        if pos < len(kids) and kids[pos].tag == name:
            if not _simple_ok(kids[pos], kind):
                return None
            pos += 1
        elif required:
            return None
    return kids[pos:]


def parse(text):
    try:
        return ET.fromstring(text)
    except ET.ParseError:
        return None


def verdict(xml_text, schema_id):
    """(error_code or None, items) for one delivery."""
    if xml_text is None or not xml_text.strip():
        return "EMPTY", None
    if "<!DOCTYPE" in xml_text:
        return "DOCTYPE_FORBIDDEN", None
    root = parse(xml_text)
    if root is None:
        return "MALFORMED", None
    if schema_id not in VERSIONS:
        return "UNKNOWN_SCHEMA", None
    header, item_spec = VERSIONS[schema_id]
    if root.tag != "message":
        return "XSD_VIOLATION", None
    rest = _sequence_ok(root, header)
    if rest is None or not rest or any(k.tag != "item" for k in rest):
        return "XSD_VIOLATION", None
    items = []
    for it in rest:
        tail = _sequence_ok(it, item_spec)
        if tail is None or tail:
            return "XSD_VIOLATION", None
        fields = {k.tag: k.text or "" for k in it}
        items.append(fields)
    doc = {k.tag: (k.text or "") for k in root if k.tag != "item"}
    return None, (doc, items)


def oracle_tables(con, root):
    """Register the oracle's verdicts (``oracle_docs``) and items (``oracle_items``) in DuckDB,
    one docs row per inbound row and one items row per item of an accepted document."""
    import pandas as pd

    rows = con.execute(f"SELECT source_id, xml, schema_id FROM read_parquet('{root}/inbound_messages.parquet')").fetchall()
    docs, items = [], []
    seen = set()
    for source_id, text, schema_id in rows:
        code, res = verdict(text, schema_id)
        if code is None:
            header, its = res
            docs.append((source_id, None, int(header["message_id"].strip(WS)), int(header["sender_id"].strip(WS)),
                         header.get("period"), len(its)))
            if source_id not in seen:
                for pos, it in enumerate(its):
                    items.append((source_id, pos, int(it["line_no"].strip(WS)), int(it["entity_id"].strip(WS)),
                                  it.get("action"), int(it["quantity"].strip(WS)), it.get("note")))
        else:
            docs.append((source_id, code, None, None, None, 0))
        seen.add(source_id)
    docs_df = pd.DataFrame(docs, columns=["source_id", "error_code", "message_id", "sender_id", "period", "n_items"])
    items_df = pd.DataFrame(items, columns=["source_id", "pos", "line_no", "entity_id", "action", "quantity", "note"])
    docs_df = docs_df.astype({"message_id": "Int64", "sender_id": "Int64", "n_items": "int64"})
    con.register("oracle_docs_raw", docs_df)
    con.register("oracle_items_raw", items_df)
    con.execute("CREATE VIEW oracle_docs AS SELECT DISTINCT * FROM oracle_docs_raw")
    con.execute("CREATE VIEW oracle_items AS SELECT * FROM oracle_items_raw")
    con.execute("""CREATE VIEW deliveries AS
        SELECT DISTINCT i.source_id, i.received_at, i.sender_id AS env_sender, i.schema_id, i.channel, i.sent_at,
               o.error_code, o.error_code IS NULL AS is_valid, o.message_id, o.sender_id AS doc_sender, o.period, o.n_items
        FROM inbound_messages i JOIN oracle_docs o USING (source_id)""")
