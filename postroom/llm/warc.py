"""Web captures in WARC archives: written as transactions of records, and assembled again.

A capture is a transaction of up to three records: the ``request``, the ``response`` (or a ``revisit``
that names an earlier response with the same payload), and ``metadata``. Requests and metadata name
the response that they belong to in ``WARC-Concurrent-To``.

Archives are gzip files with one member a record, so each record can be read by itself. A table lists
the archives that finished tasks reported; leftovers of lost executors aren't in it and never read.
"""

from __future__ import annotations

import gzip
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from os.path import join
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postroom.llm.token_files import _file_system
from postroom.workspace import new_folder, saved

#: A new archive begins beyond so many bytes.
ARCHIVE_BYTES = 256 << 20
#: Payload bytes that a reading task hands on at once.
BATCH_BYTES = 8 << 20
#: Shorter payloads are always stored again.
REVISIT_BYTES = 1000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = "application/http;msgtype="
VISIBLE = "".join(map(chr, range(33, 127)))

RECORD = (
    "record_id string, type string, concurrent_to array<string>, refers_to string, target_uri string, date string, "
    "http_header string, fields array<struct<name: string, value: string>>, payload binary, payload_bytes long, payload_digest string"
)
ARROW_RECORD = pa.schema([
    *[(name, pa.string()) for name in ("record_id", "type")], ("concurrent_to", pa.list_(pa.string())),
    *[(name, pa.string()) for name in ("refers_to", "target_uri", "date", "http_header")],
    ("fields", pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))),
    ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
])


def _record(kind: str, key: tuple, uri: str | None, date: str, content: str, block: bytes, headers: dict[str, str | None]) -> bytes:
    """One gzip member."""
    named = {"WARC-Type": kind, "WARC-Record-ID": _record_id(key), "WARC-Date": date, "WARC-Target-URI": uri, **headers}
    named |= {"Content-Type": content, "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in named.items() if value is not None)
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def _record_id(key: tuple) -> str:
    """The same for the same record, however often a task is repeated."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key)).urn}>"


def _transaction(page_id: int | None, url: str | None, payload: bytes, digest: str, first: dict | None, date: str) -> bytes:
    """The records of one capture. ``first`` is the page whose response it repeats, if any."""
    # No character of an address may end a header line.
    uri = None if url is None else quote(url, safe=VISIBLE)
    own = ("response", page_id, url, digest)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {"WARC-Payload-Digest": f"sha1:{digest}"}
    if first:
        headers |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": _record_id(("response", first["page_id"], first["url"], digest))}
    host, _, path = (uri or "").partition("://")[2].partition("/")
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    notes = {"page-id": page_id, "first-page-id": first and first["page_id"]}
    fields = "".join(f"{name}: {value}\r\n" for name, value in notes.items() if value is not None).encode()
    beside = {"WARC-Concurrent-To": _record_id(own)}
    return b"".join([
        _record("request", ("request", *own), uri, date, HTTP + "request", request, beside),
        _record("revisit" if first else "response", own, uri, date, HTTP + "response", http if first else http + payload, headers),
        _record("metadata", ("metadata", *own), uri, date, "application/warc-fields", fields, beside),
    ])


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write every row of ``pages`` (``page_id``, ``url``, ``html``; other columns are ignored) as a
    transaction, and return the table of ``archive, n_captures``.

    The payload is the page in UTF-8, empty for null. Of equal payloads of at least ``REVISIT_BYTES``
    only the one with the largest ``page_id`` is stored, and the others revisit it. A null ``page_id`` or
    ``url`` is left out of the records and read as null again. Rows that are equal in all three are one
    capture: they are written each, but with the same identifiers. An empty table writes no archives.
    ``date`` is the time of capture, by default now. ``folder`` must be new, and on storage that all
    executors share and pyarrow can write to."""
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    run = uuid.uuid4().hex[:8]
    page = F.struct(F.col("page_id").cast("long").alias("page_id"), "url")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(page.alias("page"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    stored = rows.where(F.length("payload") >= REVISIT_BYTES).groupBy("digest").agg(F.max("page").alias("first"), F.min("page").alias("last"))
    stored = saved(stored.where("first <> last").drop("last"), f"{new_folder(pages.sparkSession, 'repeated-payloads')}/first")
    first = F.when(~F.col("page").eqNullSafe(F.col("first")), F.col("first"))
    marked = rows.join(stored, "digest", "left").select("page.page_id", "page.url", "payload", "digest", first.alias("first"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task = TaskContext.get()
        stem = f"{task.partitionId():05d}-{run}-{task.taskAttemptId()}"
        archives, out, size = [], None, 0
        for batch in batches:
            for values in zip(*batch.columns):
                if out is None or size > ARCHIVE_BYTES:
                    if out:
                        out.close()
                    archives.append({"archive": join(folder, f"captures-{stem}-{len(archives):03d}.warc.gz"), "n_captures": 0})
                    system, name = _file_system(archives[-1]["archive"])
                    system.create_dir(name.rpartition("/")[0], recursive=True)
                    out, size = system.open_output_stream(name, compression=None), 0
                packed = _transaction(*(v.as_py() for v in values), date)
                out.write(packed)
                size += len(packed)
                archives[-1]["n_captures"] += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_pylist(archives)

    return saved(marked.mapInArrow(written, "archive string, n_captures long"), f"{new_folder(pages.sparkSession, 'archives')}/list")


def _named(lines: bytes) -> list[tuple[str, str]]:
    """The ``name: value`` lines of a header, in order."""
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").splitlines())
    return [(name.strip(), value.strip()) for name, colon, value in pairs if colon]


def _records(path: str, payloads: bool) -> Iterator[dict]:
    """The records of one archive, packed or plain. One record is held at a time."""
    system, name = _file_system(path)
    with system.open_input_stream(name, compression=None) as stream:
        source = io.BufferedReader(stream)
        lines = gzip.GzipFile(fileobj=source) if source.peek(2).startswith(b"\x1f\x8b") else source
        while line := lines.readline():
            if not line.startswith(b"WARC/"):
                continue  # the empty lines behind a record
            head = []
            while (line := lines.readline()).strip():
                head.append(line)
            pairs = [(name.lower(), value) for name, value in _named(b"".join(head))]
            header = dict(pairs)
            size = int(header["content-length"])
            block = lines.read(size)
            if len(block) < size:
                raise EOFError(f"{path} ends within a record")
            record = {
                "record_id": header["warc-record-id"], "type": header["warc-type"],
                "concurrent_to": [value for name, value in pairs if name == "warc-concurrent-to"],
                "refers_to": header.get("warc-refers-to"), "target_uri": header.get("warc-target-uri"), "date": header.get("warc-date"),
            }
            content = header.get("content-type", "")
            if content.startswith("application/warc-fields"):
                record["fields"] = [{"name": name, "value": value} for name, value in _named(block)]
            elif content.startswith("application/http"):
                http, _, payload = block.partition(b"\r\n\r\n")
                record["http_header"] = http.decode("utf-8", "replace")
                if record["type"] == "revisit":
                    length = {name.lower(): value for name, value in _named(http)}.get("content-length", "")
                    record["payload_bytes"] = int(length) if length.isdecimal() else None
                    record["payload_digest"] = header.get("warc-payload-digest", "").removeprefix("sha1:") or None
                elif record["type"] == "response":
                    record |= {"payload": payload if payloads else None, "payload_bytes": len(payload), "payload_digest": sha1(payload).hexdigest()}
            yield record


def read_records(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the archives listed in the column ``archive``.

    Sizes and digests of responses are taken from their payloads, those of revisits from their headers,
    which describe the payload not stored again. With ``payloads`` off, the payloads themselves are left
    out. An archive cut off within a record is an error."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for path in batch["archive"].to_pylist():
                for record in _records(path, payloads):
                    held.append(record)
                    size += 500 + len(record.get("payload") or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(held, ARROW_RECORD)
                        held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, ARROW_RECORD)

    paths = archives.select("archive")
    return paths.repartition(max(1, paths.count()), "archive").mapInArrow(read, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One row for each capture: the columns of its response or revisit, and the ``requests`` and
    ``metadata`` that belong to it, which may name the response or be named by it.

    Requests and metadata whose response isn't among the records make a row each, with nulls in the
    columns of the response. A record found twice counts once. Records of other types are left out."""
    found = records.where(F.col("type").isin("response", "revisit", "resource")).dropDuplicates(["record_id"])
    beside = records.where(F.col("type").isin("request", "metadata"))
    one, other = F.col("record_id"), F.explode("concurrent_to")
    links = beside.select(one.alias("record_id"), other.alias("of")).unionByName(found.select(other.alias("record_id"), one.alias("of")))
    links = links.join(found.select(one.alias("of")), "of", "left_semi").distinct()
    record = F.struct("record_id", "type", "target_uri", "http_header", "fields")
    beside = beside.select("record_id", record.alias("record")).join(links, "record_id", "left").groupBy(
        F.coalesce("of", "record_id").alias("record_id")
    ).agg(F.collect_set("record").alias("beside"))

    def of_type(name: str) -> Column:
        return F.filter("beside", lambda x: x["type"] == name)

    whole = found.join(beside, "record_id", "full")
    return whole.select(*[c for c in found.columns if c not in ("concurrent_to", "fields")], of_type("request").alias("requests"), of_type("metadata").alias("metadata"))


def noted(name: str) -> Column:
    """The first value that a capture's metadata give under a name."""
    fields = F.flatten(F.transform("metadata", lambda x: x["fields"]))
    return F.get(F.filter(fields, lambda x: x["name"] == name)["value"], F.lit(0))


def archived_pages(spark, root: str) -> DataFrame:
    """Write all pages to archives, and return what the archives say of each."""
    folder = new_folder(spark, "warc")
    archives = write_archives(spark.read.parquet(f"{root}/pages.parquet"), f"{folder}/archives")
    records = saved(read_records(archives, payloads=False), f"{folder}/records")
    return captures(records).select(
        noted("page-id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        F.col("type").alias("record_type"), noted("first-page-id").cast("long").alias("refers_to"),
    )
