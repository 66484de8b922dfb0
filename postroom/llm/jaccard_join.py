"""Groups of documents whose sets of word shingles are nearly equal, by a size-aware set join.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold. The
result is the groups that all such links form, not the links: once sets are known to be in one
group, the other pairs among them are not compared. The join treats sets by size:

- **Light sets** enumerate their subsets of fixed sizes. Two similar sets share one of them.
- **Heavy sets** are looked up in inverted lists. A list holds the sets that agree on one block
  of shingles, where blocks cut the range of shingle hashes. Similar sets differ in few shingles,
  so they agree on most blocks, and each set needs to enter only as many lists as it may have
  differing blocks, and one more. A passage that many documents share hardly ever fills a block
  by itself, so it makes no long list.
- **The boundary** is the smallest size for which enumerating subsets costs more than the lists.

Within a list, all sets are first compared with the most central one, which joins large groups of near
copies without all their pairs. What the list holds of other groups is then compared in chunks. In the
first rounds each set is paired only with the nearest set of another group: one link joins two groups as
well as all links between them. The last round pairs what still lies in different groups, so none is lost.

A set's sketch has four to eight bits for each of its shingles: whether an even or odd number of them
falls on it. Sketches differ in no more bits than their sets differ in shingles, so most candidates can be
ruled out by sketches alone, without losing a link. The others are verified on their whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postroom.llm.bits import bit_table, may_hold
from postroom.llm.shingles import BASE, WordHasher, mixed, shingle_set
from postroom.operators.graph import connected_components
from postroom.workspace import new_folder, passing_folder, saved

#: Looking a set up in its lists also means verifying what is found: about so many rows' work.
VERIFY_ROWS = 4
#: Sets of a list that are compared at once, and the bytes that their sketches are folded to.
CHUNK_SETS = 128
CHUNK_SKETCH_BYTES = 2048
#: How often each set is first paired with the nearest one of another group only.
NEAREST_ROUNDS = 1


class SetKeys:
    """The keys under which a shingle set is looked up: two sets whose similarity is at least
    ``percent`` / 100 share one."""

    def __init__(self, percent: int):
        self.percent = percent
        self.light_below = next(n for n in range(2, 1 << 20) if self._subsets(n) > self._differing(n) + 1 + VERIFY_ROWS)

    def _least(self, size: int) -> int:
        """The smallest size that a set similar to one of ``size`` may have."""
        return -(-size * self.percent // 100)

    def _subsets(self, size: int) -> int:
        return sum(comb(size, k) for k in range(size - self._least(size) + 1))

    def _differing(self, size: int, most: int | None = None) -> int:
        """How many shingles two similar sets may have in one of them only, if one has ``size``
        and the other at most ``most``."""
        other = min(size * 100 // self.percent, most or size * 100)
        return (size + other) * (100 - self.percent) // (100 + self.percent)

    def of(self, shingles: np.ndarray) -> np.ndarray:
        size = len(shingles)
        if not size:
            return shingles
        values, largest = mixed(shingles), size * 100 // self.percent
        found = [self._light(values)] if size < self.light_below else []
        if largest >= self.light_below:
            level = max(size, self.light_below).bit_length()
            found += [self._heavy(shingles, values, k) for k in range(level, largest.bit_length() + 1)]
        return np.concatenate(found)

    def _light(self, values: np.ndarray) -> np.ndarray:
        size = len(values)
        kept = [k for n in range(self._least(size), size + 1) for k in combinations(range(size), n)]
        return np.concatenate([mixed(np.array([values[list(k)].sum(dtype=np.uint64) + np.uint64(len(k))])) for k in kept])

    def _heavy(self, shingles: np.ndarray, values: np.ndarray, level: int) -> np.ndarray:
        """Keys for pairs whose larger set has ``level`` binary digits in its size."""
        most = (1 << level) - 1
        blocks = self._differing(most, most) * 26 // 25 + 4
        block = ((shingles >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
        first = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
        sums = np.add.reduceat(values, first)
        differing, number = self._differing(len(shingles), most), block[first]
        if len(first) <= differing:
            # So few blocks hold anything that two sets may agree on empty blocks only.
            empty = np.setdiff1d(np.arange(blocks, dtype=np.uint64), number)
            number, sums = np.append(number, empty), np.append(sums, np.zeros(len(empty), np.uint64))
        else:
            number, sums = number[: differing + 1], sums[: differing + 1]
        return mixed(sums + number * np.uint64(BASE) + np.uint64(level << 40))


def _set_id(shingles: np.ndarray) -> int:
    """A 64-bit fingerprint of the whole set."""
    return int(mixed(mixed(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _sketch(shingles: np.ndarray) -> bytes:
    """Which of 64 or more bits an odd number of the shingles falls on."""
    bits = max(64, 4 << len(shingles).bit_length())
    return np.packbits(np.bincount((shingles & np.uint64(bits - 1)).view(np.int64), minlength=bits) & 1 == 1).tobytes()


def _folded(sketch: bytes, size: int) -> np.ndarray:
    """The sketch that the same set has in ``size`` bytes, a power of two."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(-1, size // 8), axis=0)


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    flat = np.concatenate([*values, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, values)], dtype=np.int32), flat)


def _shingled(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, sketch, keys``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, keys = WordHasher(), SetKeys(percent)
        for batch in batches:
            found = [(len(s), _set_id(s), _sketch(s), keys.of(s)) for w in hasher.many(x.as_py() for x in batch["text"]) for s in [shingle_set(w, length)]]
            sizes, ids, sketches, held = zip(*found) if found else ((), (), (), ())
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(sketches, pa.binary()), _lists(list(held))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "sketch", "keys"])

    return docs.mapInArrow(sets, "doc_id long, n_shingles long, set_id long, sketch binary, keys array<long>")


def _members(sets: DataFrame, shared: DataFrame) -> DataFrame:
    """``key, set_id`` of the lists in ``shared``."""
    table = bit_table(shared, "key")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["keys"].flatten().to_numpy(zero_copy_only=False)
            ids = np.repeat(batch["set_id"].to_numpy(), batch["keys"].value_lengths().to_numpy(zero_copy_only=False))
            held = may_hold(table, keys)
            yield pa.RecordBatch.from_arrays([pa.array(keys[held]), pa.array(ids[held])], ["key", "set_id"])

    rows = sets.select("set_id", "keys").mapInArrow(members, "key long, set_id long").distinct()
    return rows.join(shared, "key")


def _with_centres(members: DataFrame) -> DataFrame:
    """Add to each list its ``centre``, the set that meets most others over all of its lists. Of an
    original and its edited copies that is the original, which resembles each copy more than the
    copies resemble each other."""
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("size"))
    met = members.join(sizes, "key").groupBy("set_id").agg(F.sum("size").alias("met"))
    centres = members.join(met, "set_id").groupBy("key").agg(F.max(F.struct("met", "set_id"))["set_id"].alias("centre"))
    return members.join(centres, "key")


def _whole_sets(docs: DataFrame, holders: DataFrame, length: int) -> DataFrame:
    """``set_id, shingles`` of the sets in ``holders``, each from the one document named there."""
    table = bit_table(holders, "doc_id")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(table, batch["doc_id"].to_numpy())))
            found = [shingle_set(w, length) for w in hasher.many(x.as_py() for x in batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], _lists(found)], ["doc_id", "shingles"])

    return docs.mapInArrow(whole, "doc_id long, shingles array<long>").join(holders, "doc_id").select("set_id", "shingles")


def _may_be_similar(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` that their sketches do not rule out."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differing = [
                int(np.bitwise_count(_folded(x, size) ^ _folded(y, size)).sum())
                for x, y in zip(batch["sketch_a"].to_pylist(), batch["sketch_b"].to_pylist())
                for size in [min(len(x), len(y))]
            ]
            close = np.array(differing, np.int64) * (100 + percent) <= batch["size"].to_numpy() * (100 - percent)
            yield batch.select(["a", "b"]).filter(pa.array(close))

    a, b = (sketches.select(F.col("set_id").alias(x), F.col("sketch").alias(f"sketch_{x}"), F.col("n_shingles").alias(f"n_{x}")) for x in "ab")
    joined = pairs.join(a, "a").join(b, "b").select("a", "b", "sketch_a", "sketch_b", (F.col("n_a") + F.col("n_b")).alias("size"))
    return joined.mapInArrow(kept, "a long, b long")


def _similar(pairs: DataFrame, docs: DataFrame, sketches: DataFrame, length: int, percent: int, folder: str) -> DataFrame:
    """The pairs ``a, b`` whose whole sets are similar."""
    pairs = saved(_may_be_similar(pairs, sketches, percent), f"{folder}/pairs")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    holders = saved(sketches.join(needed, "set_id").select("set_id", "doc_id"), f"{folder}/holders")
    sets = saved(_whole_sets(docs, holders, length), f"{folder}/shingles")
    common = F.size(F.array_intersect("in_a", "in_b"))
    verified = (
        pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("in_a")), "a")
        .join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("in_b")), "b")
        .where((100 + percent) * common >= percent * (F.size("in_a") + F.size("in_b")))
    )
    return saved(verified.select("a", "b"), f"{folder}/links")


def _between_groups(members: DataFrame, groups: DataFrame, sketches: DataFrame, percent: int, folder: str, nearest: bool) -> DataFrame:
    """Pairs ``a, b`` of sets that share a list, lie in different groups, and may be similar. With
    ``nearest``, each set is paired with the nearest of a chunk only.

    Chunks of a list's largest group are compared with the rest only, never with each other."""
    sizes = groups.groupBy("component_id").agg(F.count(F.lit(1)).alias("group_size"))
    placed = members.where("centre != set_id").join(groups.join(sizes, "component_id"), members.set_id == groups.node, "left").select(
        "key", "set_id", F.coalesce("component_id", "set_id").alias("group"), F.coalesce("group_size", F.lit(1)).alias("group_size")
    )
    placed = saved(placed, f"{folder}/placed")
    mixed_lists = placed.groupBy("key").agg(
        F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("set_id")).alias("content"),
        F.min("group").alias("least"), F.max("group").alias("most"), F.max(F.struct("group_size", "group"))["group"].alias("largest"),
    ).where("least < most")
    # Lists that hold the same sets need one look only.
    single = mixed_lists.groupBy("size", "content", "largest").agg(F.min("key").alias("key"))

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [_folded(x, min(len(x), CHUNK_SKETCH_BYTES)).tobytes() for x in batch["sketch"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["set_id"], batch["n_shingles"], pa.array(held, pa.binary())], ["set_id", "n", "sketch"])

    folded = sketches.select("set_id", "n_shingles", "sketch").mapInArrow(short, "set_id long, n long, sketch binary")
    chunk = F.pmod(F.xxhash64("set_id"), F.ceil(F.col("size") / CHUNK_SETS))
    chunks = placed.join(single, "key").join(folded, "set_id").groupBy(
        "key", (F.col("group") == F.col("largest")).alias("in_largest"), chunk.alias("chunk")
    ).agg(F.collect_list(F.struct("set_id", "group", "n", "sketch")).alias("sets"))
    chunks = saved(chunks, f"{folder}/chunks")
    x = chunks.select("key", F.col("in_largest").alias("x_largest"), F.col("chunk").alias("x_chunk"), F.col("sets").alias("x"))
    y = chunks.where("NOT in_largest").select("key", F.col("chunk").alias("y_chunk"), F.col("sets").alias("y"))

    def unpacked(sets: list[pa.Array], size: int) -> tuple[np.ndarray, ...]:
        *numbers, sketches = sets
        held = [x if len(x) == size else _folded(x, size).tobytes() for x in sketches.to_pylist()]
        return *(x.to_numpy() for x in numbers), np.frombuffer(b"".join(held), np.uint64).reshape(len(held), -1)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["x"], batch["y"]):
                left, right = left.values.flatten(), right.values.flatten()
                size = min(pc.min(pc.binary_length(sets[-1])).as_py() for sets in (left, right))
                ids, in_group, n, sketch = unpacked(right, size)
                found = []
                for a, group, n_a, sketch_a in zip(*unpacked(left, size)):
                    differing = np.bitwise_count(sketch ^ sketch_a).sum(axis=1, dtype=np.int64)
                    near = np.flatnonzero((in_group != group) & (differing * (100 + percent) <= (n + n_a) * (100 - percent)))
                    if len(near):
                        b = ids[near[[np.argmin(differing[near])]] if nearest else near]
                        found.append((np.minimum(a, b), np.maximum(a, b)))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["a", "b"])

    return x.join(y, "key").where("x_largest OR x_chunk <= y_chunk").select("x", "y").mapInArrow(compared, "a long, b long").distinct()


def _lists_of_sets(docs: DataFrame, length: int, percent: int, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``doc_id, n_shingles, set_id`` of all documents; the lists that hold different sets; and the sketches
    of those sets. The keys of all sets take much room, and are gone afterwards."""
    with passing_folder(docs.sparkSession, "set-keys") as keyed:
        sets = saved(_shingled(docs, length, percent), f"{keyed}/sets")
        filled = sets.where("n_shingles > 0")
        # A list is of interest once it holds two different sets.
        shared = filled.select("set_id", F.explode("keys").alias("key")).groupBy("key").agg(
            F.min("set_id").alias("first"), F.max("set_id").alias("last")
        ).where("first < last").select("key")
        shared = saved(shared, f"{keyed}/lists")
        members = saved(_members(filled, shared), f"{keyed}/members")
        members = saved(_with_centres(members), f"{folder}/centred")
        sketches = members.select("set_id").distinct().join(
            filled.groupBy("set_id").agg(F.min(F.struct("doc_id", "n_shingles", "sketch")).alias("first")), "set_id"
        ).select("set_id", "first.*")
        return saved(sets.select("doc_id", "n_shingles", "set_id"), f"{folder}/sizes"), members, saved(sketches, f"{folder}/sketches")


def _linked_groups(docs: DataFrame, members: DataFrame, sketches: DataFrame, length: int, percent: int, folder: str) -> DataFrame:
    """``node, component_id`` of the sets that links reach."""
    central = members.where("centre != set_id").select(F.col("centre").alias("a"), F.col("set_id").alias("b")).distinct()
    links = _similar(central, docs, sketches, length, percent, f"{folder}/central")
    groups = connected_components(links)
    for number in range(NEAREST_ROUNDS + 1):
        work = f"{folder}/others-{number}"
        others = saved(_between_groups(members, groups, sketches, percent, work, number < NEAREST_ROUNDS), f"{work}/candidates")
        if others.isEmpty():
            break
        found = _similar(others, docs, sketches, length, percent, work)
        if not found.isEmpty():
            links = links.unionByName(found)
            groups = connected_components(links)
    return groups


def similar_groups(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id``, ``text``; other
    columns are ignored).

    Documents link when 100 * shared shingles >= ``percent`` * all shingles of both. A component
    is everything that links reach, named by its smallest ``doc_id``. A text with fewer words than
    ``length`` has one shingle of all of them. Null, empty and blank texts have none and link with
    nothing. Repeated rows are returned as often as they come; rows that share a ``doc_id`` but
    not a text belong to the group of each text. An empty table gives an empty result."""
    docs, spark = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), docs.sparkSession
    with passing_folder(spark, "similar-groups") as folder:
        sizes, members, sketches = _lists_of_sets(docs, length, percent, folder)
        groups = _linked_groups(docs, members, sketches, length, percent, folder)
        placed = sizes.where("n_shingles > 0").join(groups, sizes.set_id == groups.node, "left").select(
            "doc_id", "n_shingles", F.coalesce("component_id", "set_id").alias("group")
        )
        names = placed.groupBy("group").agg(F.min("doc_id").alias("component_id"))
        found = placed.join(names, "group").select("doc_id", "n_shingles", "component_id").unionByName(
            sizes.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
        )
        return saved(found, new_folder(spark, "document-groups"))


def near_copy_groups(spark, root: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return similar_groups(spark.read.parquet(f"{root}/documents.parquet"), length=3, percent=90)
