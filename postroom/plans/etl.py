"""The source-to-target ETL job and the word tally jobs built on it.

Run as a script::

    python -m postroom.plans.etl --JOB_NAME copy --source_path SRC --target_path DST
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postroom.operators.snapshots import SnapshotTable
from postroom.operators.words import merge_totals, top_words, word_totals
from postroom.sources.csv import read_csv_text, split_by_type
from postroom.sources.tables import load_table, read_table, same_or_nested
from postroom.workspace import new_folder, saved


def parse_job_args(argv: Sequence[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(description="Copy a source table to a Parquet target.")
    p.add_argument("--JOB_NAME", required=True)
    p.add_argument("--source_path", required=True)
    p.add_argument("--target_path", required=True)
    p.add_argument("--source_format", default="parquet")
    return p.parse_known_args(list(argv))[0]


def run_etl(
    spark: SparkSession,
    source: str,
    target: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    fmt: str = "parquet",
) -> int:
    """Read ``source``, apply ``transform`` (identity by default) and replace ``target`` with the
    result as Parquet. Returns the number of rows written, counted during the write.

    Refuses, before reading, a target equal to or nested with the source: overwriting a folder
    the same job reads would delete its input before it is read.
    """
    if same_or_nested(spark, source, target):
        raise ValueError(f"source {source!r} and target {target!r} are the same or nested")
    df = read_table(spark, source, fmt)
    if transform is not None:
        df = transform(df)
    written = Observation("etl_rows")
    df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(target)
    return int(written.get["rows"])


def load_csv(spark: SparkSession, source: str, target: str, rejects: str, schema: StructType) -> tuple[int, int]:
    """Replace ``target`` with the records of a CSV export, typed by ``schema``, and ``rejects`` with
    those that hold a field of another type, as text. Returns how many were loaded and rejected.

    The files are parsed once; both tables are written from the parsed text."""
    places = (source, target, rejects)
    if any(same_or_nested(spark, a, b) for a, b in combinations(places, 2)):
        raise ValueError(f"source, target and rejects must be apart: {places}")
    texts = saved(read_csv_text(spark, source, schema.fieldNames()), new_folder(spark, "csv-text"))
    counts = []
    for part, place in zip(split_by_type(texts, schema), (target, rejects)):
        part.write.mode("overwrite").parquet(place)
        counts.append(spark.read.parquet(place).count())
    return tuple(counts)


def main(argv: Sequence[str] | None = None) -> int:
    import sys

    args = parse_job_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName(args.JOB_NAME).getOrCreate()
    rows = run_etl(spark, args.source_path, args.target_path, fmt=args.source_format)
    print(f"{args.JOB_NAME}: wrote {rows} rows to {args.target_path}")
    return rows


def etl_job(spark: SparkSession, root: str) -> DataFrame:
    """Copy the word tally table to a fresh target and return what the target holds."""
    target = new_folder(spark, "etl-target")
    args = parse_job_args(["--JOB_NAME", "word-count-copy", "--source_path", f"{root.rstrip('/')}/word_counts.parquet",
                           "--target_path", target])
    run_etl(spark, args.source_path, args.target_path)
    return spark.read.parquet(target)


def word_count_normalize(spark: SparkSession, root: str) -> DataFrame:
    """The ETL job with the word-normalising transform; returns the written totals."""
    target = new_folder(spark, "word-totals")
    run_etl(spark, f"{root.rstrip('/')}/word_counts.parquet", target, transform=word_totals)
    return spark.read.parquet(target)


def word_count_merge(spark: SparkSession, root: str, split: int = 100) -> DataFrame:
    """Totals of the low-count batch (count null or below ``split``), then the rest merged in.

    The target is a snapshot table: the merge writes a complete new snapshot and publishes it
    only when written, so a failed merge leaves the target unchanged.
    """
    tallies = load_table(spark, root, "word_counts")
    low = F.col("count").isNull() | (F.col("count") < split)
    table = SnapshotTable(spark, new_folder(spark, "word-totals"))
    table.commit(word_totals(tallies.where(low)))
    table.commit(merge_totals(table.read(), word_totals(tallies.where(~low))))
    return table.read()


def top_word_forms(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return top_words(word_totals(load_table(spark, root, "word_counts")), k)


def parquet_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Write every delivery row to a folder, overwrite it with the 'portal' rows, read back."""
    inbound = load_table(spark, root, "inbound_messages")
    target = new_folder(spark, "overwrite")
    inbound.write.mode("overwrite").parquet(target)
    inbound.where(F.col("channel") == "portal").write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


STORED_OBJECTS_SCHEMA = (
    "bucket string, object_key string, size_bytes bigint, last_modified timestamp_ntz, etag string, storage_class string"
)


def source_scan(spark: SparkSession, root: str) -> DataFrame:
    """Read the object listing with its declared schema, checking the files against it."""
    schema = StructType.fromDDL(STORED_OBJECTS_SCHEMA)
    return read_table(spark, f"{root.rstrip('/')}/stored_objects.parquet", "parquet", schema)


if __name__ == "__main__":
    main()


# Reference SQL (DuckDB dialect) for the ETL and word jobs.

ETL_JOB_SQL = 'SELECT word, "count" FROM word_counts'

WORD_TOTALS_SQL = r"""
WITH f AS (SELECT lower(regexp_replace(nfc_normalize(word), '^\s+|\s+$', '', 'g')) AS form, "count" AS c
           FROM word_counts)
SELECT form AS word, sum(c) AS total, count(*) AS n_rows FROM f
WHERE form IS NOT NULL AND form <> '' GROUP BY 1
"""

TOP_WORDS_SQL = r"""
WITH f AS (SELECT lower(regexp_replace(nfc_normalize(word), '^\s+|\s+$', '', 'g')) AS form, "count" AS c
           FROM word_counts),
     t AS (SELECT form AS word, sum(c) AS total FROM f WHERE form IS NOT NULL AND form <> '' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, word) AS INTEGER) AS rank, word, total
FROM t ORDER BY rank LIMIT 20
"""

PARQUET_OVERWRITE_SQL = "SELECT * FROM inbound_messages WHERE channel = 'portal'"

SOURCE_SCAN_SQL = "SELECT * FROM stored_objects"
