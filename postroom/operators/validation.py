"""Validation of XML messages against the XSD of their declared schema version.

Each delivered document is parsed once, in the JVM, by ``from_xml`` with the XSD of its declared
schema version (``rowValidationXSDPath``); the XSD validator and the parser both run inside the
same expression. A row is accepted when its text is non-blank, carries no DOCTYPE, names a
registered schema version and conforms to that version's XSD.

Rejected rows get the first reason that applies, in this order:

``EMPTY``             null or white-space-only text
``DOCTYPE_FORBIDDEN`` the text contains ``<!DOCTYPE``; such text never reaches a parser, because
                      the XSD validator would resolve external entities named in it
``MALFORMED``         not well-formed XML
``UNKNOWN_SCHEMA``    schema version null or not registered
``XSD_VIOLATION``     every other failure

The parse wraps ``from_xml`` in ``explode(array(...))``: the generator is an optimisation barrier,
so later filters and projections on the parsed value do not copy the (expensive) parse into
several places of the plan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postroom.functions.text import is_blank
from postroom.functions.xmlcheck import has_doctype, xml_well_formed
from postroom.workspace import new_folder

ERROR_CODES = ("EMPTY", "DOCTYPE_FORBIDDEN", "MALFORMED", "UNKNOWN_SCHEMA", "XSD_VIOLATION")

# The message format: header elements, then repeated item elements.
ITEM_ELEMENT = "item"
HEADER_FIELDS = (("message_id", T.LongType()), ("sender_id", T.LongType()), ("period", T.StringType()))
ITEM_FIELDS = (
    ("line_no", T.IntegerType()),
    ("entity_id", T.LongType()),
    ("action", T.StringType()),
    ("quantity", T.LongType()),
    ("note", T.StringType()),
)

ITEM_TYPE = T.StructType([T.StructField(n, t) for n, t in ITEM_FIELDS])
DOC_TYPE = T.StructType(
    [T.StructField(n, t) for n, t in HEADER_FIELDS]
    + [T.StructField("items", T.ArrayType(ITEM_TYPE))]
)

_CORRUPT = "_corrupt_record"
_TEXT = T.StringType()
# Every leaf is read as text: the XSD has already checked the lexical form, and text keeps
# notes byte for byte (no trimming) while numbers are cast after trimming.
_PARSE_SCHEMA = T.StructType(
    [T.StructField(n, _TEXT) for n, _ in HEADER_FIELDS]
    + [
        T.StructField(
            ITEM_ELEMENT,
            T.ArrayType(T.StructType([T.StructField(n, _TEXT) for n, _ in ITEM_FIELDS])),
        ),
        T.StructField(_CORRUPT, _TEXT),
    ]
)
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false", "columnNameOfCorruptRecord": _CORRUPT}
_XML_SPACE = " \t\r\n"

# Versions that one expression chooses from. Larger registries validate group by group.
VERSIONS_PER_PLAN = 64


@dataclass(frozen=True)
class SchemaRegistry:
    """Registered schema versions, each with its XSD staged as a file every executor can read."""

    xsd_paths: dict[int, str]

    @property
    def schema_ids(self) -> list[int]:
        return sorted(self.xsd_paths)

    def known(self, schema_id: Column) -> Column:
        """True when the schema id is registered; false for null."""
        return F.coalesce(schema_id.isin(self.schema_ids), F.lit(False))


_STAGED: dict[tuple, dict[int, str]] = {}


def stage_registry(xsd_table: DataFrame, id_col: str = "schema_id", xsd_col: str = "xsd") -> SchemaRegistry:
    """Stage the XSDs of a schema registry table for validation.

    The XSD texts are written in one job below the session's work folder, one file per version. The
    Spark driver sees only ids, digests and paths, and the paths are inlined into the validation
    expressions. Staged files are reused for identical registry content within one application.
    """
    spark = xsd_table.sparkSession
    table = xsd_table.select(F.col(id_col).cast("int").alias("schema_id"), F.col(xsd_col).alias("value"))
    rows = table.select("schema_id", F.sha2("value", 256).alias("digest")).collect()
    ids = [r.schema_id for r in rows]
    if any(i is None for i in ids) or len(set(ids)) != len(ids):
        raise ValueError("schema registry ids must be non-null and unique")
    if any(r.digest is None for r in rows):
        raise ValueError("every registered schema version needs its XSD text")
    key = (spark.sparkContext.applicationId, tuple(sorted(map(tuple, rows))))
    if key not in _STAGED:
        _STAGED[key] = _write_xsd_files(table, set(ids))
    return SchemaRegistry(dict(_STAGED[key]))


def _write_xsd_files(table: DataFrame, ids: set[int]) -> dict[int, str]:
    if not ids:
        return {}
    spark = table.sparkSession
    folder = new_folder(spark, "xsd")
    # A file holds one row, so the lines of an XSD stay together.
    table.repartition("schema_id").write.partitionBy("schema_id").text(folder)
    listing = spark.read.format("binaryFile").load(folder).select("path", "schema_id").collect()
    paths = {r.schema_id: r.path for r in listing}
    if missing := ids - set(paths):
        raise RuntimeError(f"staging XSD files failed for schema versions {sorted(missing)}")
    return paths


def typed_document(parsed: Column) -> Column:
    """Header fields and items of a parsed document, with numbers as numbers."""

    def number(c: Column, t: T.DataType) -> Column:
        return F.btrim(c, F.lit(_XML_SPACE)).try_cast(t)

    def item(x: Column) -> Column:
        return F.struct(
            *[
                (number(x[n], t) if not isinstance(t, T.StringType) else x[n]).alias(n)
                for n, t in ITEM_FIELDS
            ]
        )

    header = [
        (number(parsed[n], t) if not isinstance(t, T.StringType) else parsed[n]).alias(n)
        for n, t in HEADER_FIELDS
    ]
    return F.struct(*header, F.transform(parsed[ITEM_ELEMENT], item).alias("items"))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over all cores when the scan yields fewer partitions than cores.

    Validation is CPU-bound; a table stored as one large row group would otherwise be validated
    by a single task. Large inputs already have enough splits and are left alone.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def assess(
    messages: DataFrame,
    registry: SchemaRegistry,
    xml_col: str = "xml",
    schema_col: str = "schema_id",
) -> DataFrame:
    """Attach ``doc`` and ``is_valid`` to every row, dropping none.

    ``doc`` is the typed document (header fields and ``items`` in document order) for accepted
    rows and null otherwise; ``is_valid`` is never null. Reasons for rejection are added by
    :func:`explain_rejections`, which only rejected rows need.
    """
    groups = [sorted(registry.xsd_paths)[k : k + VERSIONS_PER_PLAN] for k in range(0, len(registry.xsd_paths), VERSIONS_PER_PLAN)]
    if len(groups) < 2:
        return _assess(messages, registry.xsd_paths, xml_col, schema_col)
    # Each row is in one group only, and the scan leaves out those of the others.
    in_group = [F.coalesce(F.col(schema_col).isin(ids), F.lit(False)) for ids in groups]
    parts = [_assess(messages.where(own), {i: registry.xsd_paths[i] for i in ids}, xml_col, schema_col) for own, ids in zip(in_group, groups)]
    return reduce(DataFrame.unionByName, parts, _assess(messages.where(~registry.known(F.col(schema_col))), {}, xml_col, schema_col))


def _assess(messages: DataFrame, xsd_paths: dict[int, str], xml_col: str, schema_col: str) -> DataFrame:
    xml = F.col(xml_col)
    sid = F.col(schema_col)
    parse = None
    for schema_id, path in sorted(xsd_paths.items()):
        expr = parsed_by(path, safe_text(xml))
        parse = (F.when(sid == schema_id, expr) if parse is None else parse.when(sid == schema_id, expr))
    if parse is None:
        parse = F.lit(None).cast(_PARSE_SCHEMA)
    cols = messages.columns
    parsed = messages.select(*cols, F.explode(F.array(parse)).alias("_parsed"))
    valid = conforms(F.col("_parsed"))
    return parsed.select(
        *cols,
        F.when(valid, typed_document(F.col("_parsed"))).alias("doc"),
        valid.alias("is_valid"),
    )


def safe_text(xml: Column) -> Column:
    """The text if a parser may see it: not blank, and without a DOCTYPE. Else null."""
    return F.when(~is_blank(xml) & ~has_doctype(xml), xml)


def parsed_by(xsd_path: str, text: Column) -> Column:
    """A document parsed under one XSD, for :func:`conforms` and :func:`typed_document`."""
    return F.from_xml(text, _PARSE_SCHEMA, {**_PARSE_OPTIONS, "rowValidationXSDPath": xsd_path})


def conforms(parsed: Column) -> Column:
    """Whether a parsed document conforms to its XSD; false for null."""
    return parsed.isNotNull() & parsed[_CORRUPT].isNull()


def with_matching_version(messages: DataFrame, registry: SchemaRegistry, xml_col: str = "xml") -> DataFrame:
    """Add ``match``: the smallest registered ``schema_id`` whose XSD the text conforms to, whatever
    version it declares, with the typed ``doc``. Null if there is none."""
    ids = registry.schema_ids
    if not ids:
        empty = F.lit(None).cast(T.StructType([T.StructField("schema_id", T.IntegerType()), T.StructField("doc", DOC_TYPE)]))
        return messages.withColumn("match", empty)
    parsed = F.array(*[parsed_by(registry.xsd_paths[i], safe_text(F.col(xml_col))) for i in ids])
    number = F.array(*map(F.lit, ids))
    under = F.transform(parsed, lambda x, k: F.struct(F.get(number, k).alias("schema_id"), F.when(conforms(x), typed_document(x)).alias("doc")))
    first = F.get(F.filter(under, lambda x: x["doc"].isNotNull()), F.lit(0))
    return messages.select("*", F.explode(F.array(first)).alias("match"))


def rejection_code(
    registry: SchemaRegistry, xml_col: str = "xml", schema_col: str = "schema_id", valid_col: str = "is_valid"
) -> Column:
    """Null for accepted rows; for rejected rows the first failing reason, in order.

    Whether a text is well-formed is decided by a Python helper, which receives the text of
    rejected rows only (null otherwise), so accepted documents are never parsed twice.
    """
    xml = F.col(xml_col)
    valid = F.col(valid_col)
    blank = is_blank(xml)
    doctype = has_doctype(xml)
    well_formed = xml_well_formed(F.when(~valid & ~blank & ~doctype, xml))
    return (
        F.when(valid, F.lit(None).cast("string"))
        .when(blank, "EMPTY")
        .when(doctype, "DOCTYPE_FORBIDDEN")
        .when(~F.coalesce(well_formed, F.lit(False)), "MALFORMED")
        .when(~registry.known(F.col(schema_col)), "UNKNOWN_SCHEMA")
        .otherwise("XSD_VIOLATION")
    )


def explain_rejections(assessed: DataFrame, registry: SchemaRegistry, **kwargs) -> DataFrame:
    """Add ``error_code``: null for accepted rows, the first failing reason for rejected ones."""
    return assessed.withColumn("error_code", rejection_code(registry, **kwargs))
