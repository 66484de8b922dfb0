"""Checks on raw XML text.

Spark's XML reader parses leniently: it stops at the end of the root element, so content after
the root goes unnoticed. Whether a rejected document is well-formed XML is therefore decided by
the expat parser of the standard library, run in Arrow batches. Callers pass null for rows that
need no check, so the helper does work only for the (few) rejected documents. Documents that
carry a DOCTYPE must never be handed to a parser; callers exclude them with :func:`has_doctype`.

The helpers are built inside factory functions so that Spark ships them to the Python workers
by value: the workers need no installed copy of this package.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

DOCTYPE_MARK = "<!DOCTYPE"


def has_doctype(text: Column | str) -> Column:
    """True when the text contains a DOCTYPE declaration anywhere."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.instr(col, DOCTYPE_MARK) > 0, F.lit(False))


def _well_formed_udf():
    mark = DOCTYPE_MARK

    def check(texts: pd.Series) -> pd.Series:
        import xml.parsers.expat

        def one(text):
            if mark in text:
                return False
            parser = xml.parsers.expat.ParserCreate()
            try:
                parser.Parse(text, True)
            except xml.parsers.expat.ExpatError:
                return False
            return True

        return texts.map(one, na_action="ignore").astype("boolean")

    return pandas_udf(check, T.BooleanType())


_well_formed_batch = _well_formed_udf()


def xml_well_formed(text: Column | str) -> Column:
    """Whether the text is a well-formed XML document; null for null input."""
    col = F.col(text) if isinstance(text, str) else text
    return _well_formed_batch(col)


HEADER_FIELDS = ("root", "message_id", "sender_id")
HEADER_TYPE = T.StructType([T.StructField(n, T.StringType()) for n in HEADER_FIELDS])


def _header_udf():
    mark = DOCTYPE_MARK
    fields = HEADER_FIELDS

    def headers(texts: pd.Series) -> pd.DataFrame:
        import xml.parsers.expat

        import pandas

        names = fields[1:]

        def one(text):
            if not isinstance(text, str) or mark in text:
                return None
            state = {"root": None, "depth": 0, "current": None}
            found: dict[str, list[str]] = {}

            def start(name, attrs):
                state["depth"] += 1
                if state["depth"] == 1:
                    state["root"] = name
                elif state["depth"] == 2:
                    state["current"] = found.setdefault(name, []) if name in names and name not in found else None

            def end(name):
                if state["depth"] == 2:
                    state["current"] = None
                state["depth"] -= 1

            def chars(data):
                if state["current"] is not None and state["depth"] >= 2:
                    state["current"].append(data)

            parser = xml.parsers.expat.ParserCreate()
            parser.StartElementHandler = start
            parser.EndElementHandler = end
            parser.CharacterDataHandler = chars
            try:
                parser.Parse(text, True)
            except xml.parsers.expat.ExpatError:
                return None
            return {"root": state["root"], **{n: "".join(found[n]) if n in found else None for n in names}}

        empty = dict.fromkeys(fields)
        return pandas.DataFrame([one(t) or empty for t in texts], columns=list(fields))

    return pandas_udf(headers, HEADER_TYPE)


_header_batch = _header_udf()


def xml_header(text: Column | str) -> Column:
    """Root element name and the text of the root's first message_id and sender_id children.

    Null fields for malformed, DOCTYPE-bearing or null input.
    """
    col = F.col(text) if isinstance(text, str) else text
    return _header_batch(col)
