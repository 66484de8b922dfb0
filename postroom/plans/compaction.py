"""Merging the small files of a partitioned Parquet store.

A run copies the folders that hold several small files, notes the copy in a journal, and only then
lets Spark replace those folders. Until the journal says that this is done, readers take the rows of
these folders from the copy. So every row is read exactly once at any time, and the next run finishes
what a stopped one began. Nobody else may write to these folders meanwhile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postroom.sources.tables import read_or_empty
from postroom.workspace import new_folder

SMALL_BYTES = 1 << 20
#: Bytes that a merged file should have.
MERGED_BYTES = 128 << 20
#: Beside the folders, and hidden from Spark's readers like everything that begins with an underscore.
JOURNAL = "_compaction/journal"
ENTRY = "copy string, folders array<string>, is_replaced boolean"
#: The folder of rows without a value, as Spark names it.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def file_sizes(spark: SparkSession, store: str, column: str) -> DataFrame:
    """``folder, size_bytes, path, written_at`` of every data file, by the value of the partition ``column``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(store)
    value = F.url_decode(F.regexp_replace(F.regexp_extract("path", rf"/{column}=([^/]*)/[^/]*\z", 1), r"\+", "%2B"))
    return files.select(value.alias("folder"), F.col("length").alias("size_bytes"), "path", F.col("modificationTime").alias("written_at"))


def _unfinished(spark: SparkSession, store: str) -> list:
    """The copies that still stand for their folders, with these folders."""
    journal = read_or_empty(spark, f"{store}/{JOURNAL}", ENTRY)
    return journal.groupBy("copy").agg(F.first("folders").alias("folders"), F.bool_or("is_replaced").alias("done")).where("NOT done").collect()


def _note(spark: SparkSession, store: str, *entry) -> None:
    spark.createDataFrame([entry], ENTRY).coalesce(1).write.mode("append").parquet(f"{store}/{JOURNAL}")


def folder_name(column: str) -> Column:
    """The name that :func:`file_sizes` gives to a row's folder."""
    return F.coalesce(F.col(column).cast("string"), F.lit(NO_VALUE))


def read_store(spark: SparkSession, store: str, column: str) -> DataFrame:
    """All rows of a store, also while a compaction runs or after one has stopped halfway."""
    store = store.rstrip("/")
    rows = spark.read.parquet(store)
    for copy, folders, _ in _unfinished(spark, store):
        rest = rows.where(~folder_name(column).isin(folders))
        rows = rest.unionByName(spark.read.schema(rows.schema).parquet(copy))
    return rows


def compact_store(spark: SparkSession, store: str, column: str) -> list[str]:
    """Merge the files of every folder with several small ones, and return these folders.

    ``store`` is partitioned by ``column``. Folders with at most one small file aren't touched, so a
    second run rewrites nothing. Rows, repeated ones included, and types stay as they are."""
    store = store.rstrip("/")
    for copy, folders, _ in _unfinished(spark, store):
        _replace(spark, store, column, copy, folders)
    small = F.count_if(F.col("size_bytes") < SMALL_BYTES)
    crowded = file_sizes(spark, store, column).groupBy("folder").agg(small.alias("n_small")).where("n_small > 1")
    folders = sorted(r.folder for r in crowded.select("folder").collect())
    if folders:
        copy = new_folder(spark, "compaction")
        spark.read.parquet(store).where(folder_name(column).isin(folders)).write.parquet(copy)
        _note(spark, store, copy, folders, False)
        _replace(spark, store, column, copy, folders)
    return folders


def _replace(spark: SparkSession, store: str, column: str, copy: str, folders: list[str]) -> None:
    """Write the rows of a copy in place of their folders, in files of about equal size."""
    rows = spark.read.parquet(copy)
    sizes = file_sizes(spark, store, column).groupBy("folder").agg(F.ceil(F.sum("size_bytes") / MERGED_BYTES).alias("n_files"))
    numbered = rows.select(F.struct("*").alias("row"), folder_name(column).alias("folder"), F.monotonically_increasing_id().alias("number"))
    part = F.pmod("number", F.coalesce("n_files", F.lit(1)))
    merged = numbered.join(sizes, "folder", "left").repartition("folder", part).select("row.*")
    merged.write.partitionBy(column).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(store)
    _note(spark, store, copy, folders, True)
