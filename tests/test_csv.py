"""Loading CSV exports: exact round trips, and damaged records set aside. All rows are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from helpers import canon_rows
from postroom.plans.etl import load_csv

SCHEMA = StructType().add("id", LongType()).add("at", TimestampNTZType()).add("note", StringType())
HEADER = "id,at,note\n"


def load(spark, scratch, **files):
    os.mkdir(f"{scratch}/in")
    for name, text in files.items():
        with open(f"{scratch}/in/{name}.csv", "w", encoding="utf-8", newline="") as out:
            out.write(text)
    counts = load_csv(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/rejects", SCHEMA)
    return counts, spark.read.parquet(f"{scratch}/out"), spark.read.parquet(f"{scratch}/rejects")


def test_texts_stay_as_they_are(spark, scratch):
    notes = ["", " both ends ", 'a "quoted" word', '"', "comma, and\nline\r\nbreaks\n", "é  ü 👍", "null", "\\", '\\"', "#x", "x" * 200_000]
    quoted = ['"' + n.replace('"', '""') + '"' for n in notes] + [""]
    lines = [f'"{k}","2025-01-02 03:04:05.000006",{q}\n' for k, q in enumerate(quoted)]
    counts, loaded, _ = load(spark, scratch, a=HEADER + "".join(lines), b=HEADER + lines[0] + ",,\n", c=HEADER)
    at = dt.datetime(2025, 1, 2, 3, 4, 5, 6)
    expected = [(k, at, n) for k, n in enumerate([*notes, None])] + [(0, at, ""), (None, None, None)]
    assert counts == (len(expected), 0) and loaded.schema == SCHEMA
    assert canon_rows(loaded.collect()) == canon_rows(expected)


def test_damaged_records_are_kept_as_text(spark, scratch):
    text = HEADER + '1,2025-01-02 03:04:05,good\n1.5,2025-01-02 03:04:05,half\n2,unknown,"a\nb"\n"",,no number\n3,short\n4,,long,er\n5,,\n'
    counts, loaded, rejects = load(spark, scratch, a=text)
    assert counts == (2, 5) and sorted(r.id for r in loaded.collect()) == [1, 5]
    kept = {tuple(r)[:3] for r in rejects.where("_record IS NULL").collect()}
    assert kept == {("1.5", "2025-01-02 03:04:05", "half"), ("2", "unknown", "a\nb"), ("", None, "no number")}
    assert {r._record.strip() for r in rejects.where("_record IS NOT NULL").collect()} == {"3,short", "4,,long,er"}


def test_other_names_are_an_error(spark, scratch):
    with pytest.raises(Exception, match="(?i)header"):
        load(spark, scratch, a="id,note,at\n1,x,2025-01-02 03:04:05\n")


def test_places_must_be_apart(spark, scratch):
    with pytest.raises(ValueError, match="apart"):
        load_csv(spark, scratch, f"{scratch}/out", "/elsewhere", SCHEMA)
    with pytest.raises(ValueError, match="apart"):
        load_csv(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/out/rejects", SCHEMA)
