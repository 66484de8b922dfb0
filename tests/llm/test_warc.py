import gzip
from hashlib import sha1

from postroom.llm import warc
from postroom.llm.warc import archived_pages, captures, noted, read_records, write_archives

SCHEMA = "page_id long, url string, html string, payload string"
LONG = "<p>é</p>" * 200


def pages():
    rows = [(i, f"http://site{i % 3}.example/a b?q={i}\r\nX: y", f"<html>{i}" + "x" * (i % 7) * 300, "z") for i in range(60)]
    rows += [(i, f"https://copy.example/{i}", LONG, None) for i in (100, 300, 200)]
    rows += [(i, None, "short", None) for i in (400, 401)] + [(402, "http://[odd", None, None), (403, "", "\r\n\r\nWARC/1.1\r\n\r\n", None)]
    return [*rows, (None, "http://no.id", LONG, None), (404, "http://last.example", "big " * 3_000_000, None)]


def expected(rows):
    first = {}
    for page_id, _, html, _ in rows:
        if len((html or "").encode()) >= 1000:
            first[html] = max(first.get(html, -1), page_id if page_id is not None else -1)
    found = []
    for page_id, _, html, _ in rows:
        data, own = (html or "").encode(), first.get(html, page_id)
        again = own != page_id
        found.append((page_id, len(data), sha1(data).hexdigest(), "revisit" if again else "response", own if again else None))
    return found


def test_archives_hold_every_page(spark, scratch, monkeypatch):
    rows = pages()
    spark.createDataFrame([*rows, rows[2]], SCHEMA).repartition(5).write.parquet(f"{scratch}/pages.parquet")
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 5_000)
    got = [tuple(r) for r in archived_pages(spark, scratch).collect()]
    assert sorted(got, key=str) == sorted(expected(rows), key=str)


def test_captures_are_nested(spark, scratch):
    rows = pages()
    archives = write_archives(spark.createDataFrame(rows, SCHEMA), f"{scratch}/archives", "2025-01-02T03:04:05Z")
    records = read_records(archives)
    got = {r.page_id: r for r in captures(records).withColumn("page_id", noted("page-id").cast("long")).collect()}
    assert len(got) == len(rows)
    for page_id, url, html, _ in rows:
        r = got[page_id]
        assert len(r.requests) == len(r.metadata) == 1
        assert r.date == "2025-01-02T03:04:05Z"
        if r.type == "response":
            assert r.payload.decode() == (html or "")
        else:
            assert r.payload is None and r.refers_to == got[300].record_id
    assert got[5].target_uri == "http://site2.example/a%20b?q=5%0D%0AX:%20y"
    assert got[5].requests[0].http_header.startswith("GET /a%20b?q=5%0D%0AX:%20y HTTP/1.1\r\nHost: site2.example")


def record(kind, record_id, headers="", block=b""):
    return f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{record_id}>\r\n{headers}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def test_transactions_of_other_writers(spark, scratch):
    """Plain and packed archives, made up for the test. Links run either way; some have lost their response."""
    http = "Content-Type: application/http\r\n"
    plain = [
        record("warcinfo", "info"),
        record("request", "ask", http, b"GET / HTTP/1.1\r\n\r\n"),
        record("response", "answer", http + "WARC-Concurrent-To: <ask>\r\n", b"HTTP/1.1 200 OK\r\n\r\n\x00\xff"),
        record("metadata", "note", "WARC-Concurrent-To: <ask>\r\nWARC-Concurrent-To: <answer>\r\n"),
    ]
    packed = [record("request", "lone", http + "WARC-Concurrent-To: <lost>\r\n", b"GET / HTTP/1.1\r\n\r\n"), plain[2]]
    with open(f"{scratch}/a.warc", "wb") as a, open(f"{scratch}/b.warc.gz", "wb") as b:
        a.write(b"".join(plain))
        b.write(b"".join(map(gzip.compress, packed)))
    archives = spark.createDataFrame([(f"{scratch}/a.warc",), (f"{scratch}/b.warc.gz",)], "archive string")
    got = {r.record_id: r for r in captures(read_records(archives)).collect()}
    assert set(got) == {"<answer>", "<lone>"}
    answer, lone = got["<answer>"], got["<lone>"]
    assert bytes(answer.payload) == b"\x00\xff"
    assert [x.record_id for x in answer.requests + answer.metadata] == ["<ask>", "<note>"]
    assert lone.type is None and [x.record_id for x in lone.requests] == ["<lone>"]


def test_empty_table(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/pages.parquet")
    assert archived_pages(spark, scratch).collect() == []
