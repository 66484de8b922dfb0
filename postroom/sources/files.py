"""File-based sources: listings and whole-file XML extraction.

Both read through Spark's file sources, so listing and reading are distributed; ``binaryFile``
listings never touch file content when only ``path`` and ``length`` are selected. Spark's file
sources skip zero-byte files, so such files yield no row.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _path_part(uri: str) -> str:
    """The path of a location without scheme or authority, and without surrounding '/'."""
    if "://" in uri:
        uri = uri.split("://", 1)[1]
        uri = uri.split("/", 1)[1] if "/" in uri else ""
    elif uri.startswith("file:"):
        uri = uri[len("file:"):]
    return uri.strip("/")


def decoded_path(path_col):
    """A file path as text sources report it (URI-encoded) decoded back to plain text; '+' is
    kept, since paths use URI rather than form encoding."""
    return F.url_decode(F.regexp_replace(path_col, r"\+", "%2B"))


def _relative(path_col, root: str):
    """The part of a file path below ``root`` (paths as Spark reports them, '/' separators)."""
    plain = F.regexp_replace(path_col, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?)?/*", "")
    return F.substring(plain, len(_path_part(root)) + 2, 1 << 30)


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def listing_tasks(spark: SparkSession) -> str:
    """The value of ``LISTING_TASKS`` for a few tasks per core. Spark's default is a task for every folder, up to
    10,000 at once, which takes far longer to schedule than to run when folders hold a file or two."""
    return str(min(int(spark.conf.get(LISTING_TASKS)), 2 * spark.sparkContext.defaultParallelism))


@contextmanager
def listing_many_folders(spark: SparkSession) -> Iterator[None]:
    """List folders in a few tasks per core, whatever the session has set."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, listing_tasks(spark))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def list_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """``key, size_bytes`` of every non-empty file below ``root`` whose relative key starts
    with ``prefix``. Only the prefix's own folder is listed, when the prefix names one."""
    root = root.rstrip("/")
    folder, _, leaf = prefix.rpartition("/")
    base = f"{root}/{folder}" if folder else root
    try:
        with listing_many_folders(spark):
            found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base)
        listing = found.select("path", "length")
    except Exception as err:  # a prefix folder that does not exist lists nothing
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], "key string, size_bytes bigint")
        raise
    keyed = listing.select(_relative(F.col("path"), root).alias("key"), F.col("length").alias("size_bytes"))
    if prefix:
        keyed = keyed.where(F.col("key").startswith(prefix))
    return keyed.where(F.col("size_bytes") > 0)


def extract_xml(spark: SparkSession, root: str) -> DataFrame:
    """``source_id, xml``: one row per non-empty file below ``root``, its whole text unparsed.

    ``source_id`` is the file's path relative to ``root``. Files are read whole, as UTF-8.
    """
    root = root.rstrip("/")
    with listing_many_folders(spark):
        texts = spark.read.option("recursiveFileLookup", "true").text(root, wholetext=True)
    files = texts.select(decoded_path(F.col("_metadata.file_path")).alias("path"), F.col("value").alias("xml"))
    return files.select(_relative(F.col("path"), root).alias("source_id"), "xml")
