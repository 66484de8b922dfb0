"""Table sources and the Parquet sink."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def from_rows(spark: SparkSession, rows: Sequence[Sequence], schema) -> DataFrame:
    """A table from literal rows.

    ``schema`` is either a list of column names (types inferred, every column nullable) or a
    StructType. An empty table needs a StructType.
    """
    if isinstance(schema, T.StructType):
        return spark.createDataFrame(list(rows), schema)
    names = list(schema)
    if not rows:
        raise ValueError("an empty literal table needs a StructType schema")
    return spark.createDataFrame([tuple(r) for r in rows], names)


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """At most ``n`` rows, in ``order_by`` order when given (a top-n sort, not a full sort)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at ``path``, empty as long as nobody has written there."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(place):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


#: Formats whose files carry their own column types.
TYPED_FORMATS = ("parquet", "orc", "avro")


def read_table(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
    **options,
) -> DataFrame:
    """Read a stored table, failing clearly when the path is missing or the schema disagrees.

    With a declared schema, every declared column must be present in every file with exactly the
    declared type; a mismatch raises instead of silently yielding nulls. Of Parquet files only the
    footers are read for this, by the executors. Text formats have no types of their own: the declared
    ones are applied, names in a header must agree, and a value that doesn't fit fails the read.
    """
    reader = spark.read.format(fmt).options(**options)
    found = reader.load(path)  # raises AnalysisException (PATH_NOT_FOUND) for a missing path
    if schema is None:
        return found
    if fmt not in TYPED_FORMATS:
        strict = {"mode": "FAILFAST", "enforceSchema": "false", **options}
        return spark.read.format(fmt).options(**strict).schema(schema).load(path)
    _check_schema(path, found.schema, schema)
    if fmt == "parquet":
        for file in schema_examples(spark, path):
            in_path = {part.partition("=")[0] for part in file.split("/") if "=" in part}
            own = spark.read.options(**options).parquet(file).schema
            _check_schema(file, T.StructType([*own, *(f for f in found.schema if f.name in in_path)]), schema)
    return reader.schema(schema).load(path).select(*schema.fieldNames())


def _check_schema(path: str, found: T.StructType, declared: T.StructType) -> None:
    actual = {f.name: f.dataType for f in found}
    problems = [
        f"missing column {f.name}" if f.name not in actual
        else f"column {f.name} is {actual[f.name].simpleString()}, declared {f.dataType.simpleString()}"
        for f in declared
        if actual.get(f.name) != f.dataType
    ]
    if problems:
        raise ValueError(f"{path}: schema mismatch: " + "; ".join(problems))


def schema_examples(spark: SparkSession, path: str) -> list[str]:
    """One Parquet file for each different schema among a table's files.

    The footers are read in parallel, and only the examples come back to the Spark driver. A table of
    one file needs no look, so it may be on storage that only Spark can open."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path")
    if len(files.take(2)) < 2:
        return []

    def footers(batches):
        import re

        import pandas as pd
        from pyarrow import fs, parquet

        for batch in batches:
            texts = []
            for uri in batch["path"]:
                system, name = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))
                with system.open_input_file(name) as source:
                    texts.append(parquet.ParquetFile(source).schema_arrow.remove_metadata().to_string(show_field_metadata=False))
            yield pd.DataFrame({"path": batch["path"], "text": texts})

    found = files.mapInPandas(footers, "path string, text string")
    return [r.path for r in found.groupBy("text").agg(F.min("path").alias("path")).collect()]


def _qualified(spark: SparkSession, path: str) -> str:
    """A path as Hadoop resolves it: with scheme and authority, ``..`` folded, links of local
    folders followed. Aliases of one folder compare equal."""
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsparkSession.sessionState().newHadoopConf()
    given = hadoop.Path(path)
    working = given if given.isAbsolute() else hadoop.FileSystem.get(conf).getWorkingDirectory()
    uri = given.makeQualified(hadoop.FileSystem.getDefaultUri(conf), working).toUri()
    scheme, place = uri.getScheme().lower(), uri.getPath()
    if scheme == "file":
        place = os.path.realpath(place)
    return f"{scheme}://{(uri.getAuthority() or '').lower()}{place.rstrip('/')}/"


def same_or_nested(spark: SparkSession, a: str, b: str) -> bool:
    """True when two paths are equal or one lies inside the other."""
    qa, qb = _qualified(spark, a), _qualified(spark, b)
    return qa.startswith(qb) or qb.startswith(qa)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Replace the Parquet folder at ``path`` with ``df`` (an empty table keeps its schema)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
