"""Order MinHash fingerprints, whose likeness follows the edit distance of texts.

Each run of ``K`` characters is numbered by how often it occurred before in its text. A random
function of run and number deals these out to ``LANES`` lanes and ranks them there. Each lane keeps
its ``TUPLE`` lowest, puts them back in text order and hashes the tuple. Two texts agree in a lane
if they share its lowest runs and have them in the same order, which edits and moved passages break
in proportion. A signature is the list of lane hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postroom.llm.shingles import BASE, mixed

K = 6
LANES = 64  # a power of two
TUPLE = 2
#: In texts of fewer than 2 ** PLACE_BITS characters, a run's rank and its place share one 64-bit
#: value, so that plain sorting orders both. Longer texts are sorted by rank with the places beside.
PLACE_BITS = 20
NO_PLACE = np.uint64((1 << PLACE_BITS) - 1)


def _runs(codes: np.ndarray) -> np.ndarray:
    """A value for the run at every place."""
    span = min(K, len(codes))
    runs = np.zeros(len(codes) - span + 1, np.uint64)
    for k in range(span):
        runs *= np.uint64(BASE)
        runs += codes[k : len(runs) + k]
    return runs


def _lowest_of_long(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What ``_lowest`` gives, for any length, and the places of those runs."""
    ranks = mixed(_runs(codes)) & ~NO_PLACE
    order = np.argsort(ranks, kind="stable")
    runs = ranks[order]
    again = np.append(False, runs[1:] == runs[:-1])
    at = np.arange(len(runs), dtype=np.uint64)
    number = (at - np.maximum.accumulate(np.where(again, np.uint64(0), at)))[again]
    ranks[order[again]] = mixed((runs[again] | NO_PLACE) + number * np.uint64(BASE)) & ~NO_PLACE
    order = np.argsort(ranks, kind="stable")
    runs = ranks[order]
    begins = np.searchsorted(runs, np.arange(LANES, dtype=np.uint64) << np.uint64(64 - LANES.bit_length() + 1))
    taken = begins[:, None] + np.arange(TUPLE)
    held = taken < np.append(begins[1:], len(runs))[:, None]
    taken = np.minimum(taken, len(runs) - 1)
    return np.where(held, runs[taken], ~np.uint64(0)), order[taken].astype(np.uint64)


def _lowest(codes: np.ndarray) -> np.ndarray:
    """The lowest ``TUPLE`` runs of each lane, a row a lane; all ones where there are none."""
    runs = _runs(codes)
    at = np.arange(len(runs), dtype=np.uint64)
    runs = mixed(runs) & ~NO_PLACE | at
    runs.sort()
    again = np.append(False, (runs[1:] ^ runs[:-1]) <= NO_PLACE)
    if again.any():
        number = (at - np.maximum.accumulate(np.where(again, np.uint64(0), at)))[again]
        runs[again] = mixed((runs[again] | NO_PLACE) + number * np.uint64(BASE)) & ~NO_PLACE | runs[again] & NO_PLACE
        runs.sort()
    begins = np.searchsorted(runs, np.arange(LANES, dtype=np.uint64) << np.uint64(64 - LANES.bit_length() + 1))
    taken = begins[:, None] + np.arange(TUPLE)
    held = taken < np.append(begins[1:], len(runs))[:, None]
    return np.where(held, runs[np.minimum(taken, len(runs) - 1)], ~np.uint64(0))


def signature(text: str) -> np.ndarray:
    """``LANES`` hashes of 32 bits; 0 marks a lane without runs, as short texts have them."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32) + np.uint64(1)
    if not len(codes):
        return np.zeros(LANES, np.uint32)
    if len(codes) >> PLACE_BITS:
        low, places = _lowest_of_long(codes)
    else:
        low = _lowest(codes)
        places = low & NO_PLACE
    none = low == ~np.uint64(0)
    order = np.argsort(np.where(none, ~np.uint64(0), places), axis=1, kind="stable")
    ranks = np.take_along_axis(low | NO_PLACE, order, 1)
    total = ranks[:, 0]
    for k in range(1, TUPLE):
        total = np.where(ranks[:, k] == ~np.uint64(0), total, mixed(total * np.uint64(BASE) + ranks[:, k]))
    return np.where(none.all(axis=1), np.uint64(0), np.maximum(total >> np.uint64(32), np.uint64(1))).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of lanes in which two signatures agree, of those that either text fills. Two empty
    texts are alike."""
    filled = (a != 0) | (b != 0)
    return float(np.mean(a[filled] == b[filled])) if filled.any() else 1.0


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` for every row of ``docs`` (``doc_id``, ``text``; other columns are
    ignored): the signature in hexadecimal. Equal texts have equal fingerprints; null counts as
    empty; repeated rows are returned each."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [signature(x.as_py() or "").tobytes().hex() for x in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(marks, pa.string())], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(signed, "doc_id long, fingerprint string")


def _stretches(docs: DataFrame, number: int) -> DataFrame:
    """``stretch, doc_id, text, is_copy``: the documents in ``number`` stretches of descending
    ``doc_id``. Each stretch also gets a copy of the next one's first document, and the last stretch
    one of the first document of all. Only one id a stretch is gathered."""
    shares = [k / number for k in range(1, number)]
    bounds = sorted({int(b) for b in docs.approxQuantile("doc_id", shares, 0.2 / number)}) if shares else []
    above = F.filter(F.lit(bounds), lambda bound: F.col("doc_id") <= bound) if bounds else F.array()
    placed = docs.withColumn("stretch", F.size(above))
    firsts = sorted(placed.groupBy("stretch").agg(F.max("doc_id")).collect())
    if not firsts:
        return placed.withColumn("is_copy", F.lit(False))
    before = {first: firsts[k - 1][0] for k, (_, first) in enumerate(firsts)}
    copied = F.element_at(F.create_map(*(F.lit(x) for item in before.items() for x in item)), F.col("doc_id"))
    places = F.array_compact(F.array(F.col("stretch"), copied))
    return placed.select("doc_id", "text", F.posexplode(places).alias("is_copy", "stretch"))


def edit_likeness(docs: DataFrame) -> DataFrame:
    """How well fingerprints tell an edited text from another one.

    In descending ``doc_id`` order, the last third of each text is replaced by as many characters
    from the start of the next text (after the last, the first text comes next). For every row of
    ``docs`` (``doc_id``, ``text``; other columns are ignored) this returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint``, and the likeness of the text's fingerprint to
    that of the edited text, ``near_edited``, and of the next text, ``near_next``.

    A null text counts as empty. Rows that share a ``doc_id`` follow each other in text order. An
    empty table gives an empty result. Each text is shuffled once and held only until the next."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    number = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = []
            for stretch, doc_id, text, is_copy in zip(*(batch[c] for c in ("stretch", "doc_id", "text", "is_copy"))):
                place, text = stretch.as_py(), text.as_py()
                mark = signature(text)
                if last and last[0] == place:
                    _, own_id, own, own_mark = last
                    cut = len(own) // 3
                    edited = own[: len(own) - cut] + text[:cut]
                    edited_mark = signature(edited)
                    rows.append({
                        "doc_id": own_id,
                        "n_chars": len(own),
                        "edited_sha256": sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                        "fingerprint": own_mark.tobytes().hex(),
                        "edited_fingerprint": edited_mark.tobytes().hex(),
                        "near_edited": likeness(own_mark, edited_mark),
                        "near_next": likeness(own_mark, mark),
                    })
                last = None if is_copy.as_py() else (place, doc_id.as_py(), text, mark)
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return (
        _stretches(docs, number)
        .repartitionById(number, F.col("stretch").cast("int"))
        .sortWithinPartitions("stretch", "is_copy", F.desc("doc_id"), "text")
        .mapInArrow(
            compared,
            "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
            " near_edited double, near_next double",
        )
    )


def document_fingerprints(spark, root: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited copy and to another text."""
    return edit_likeness(spark.read.parquet(f"{root}/documents.parquet"))
