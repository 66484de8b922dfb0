"""A Merkle manifest of a table of documents: one root digest for all, and a proof for each.

Every document is a leaf. The leaves of a language stand in ascending ``doc_id`` order, and every
``RUN`` consecutive nodes are hashed to one, until one is left: the subroot. The subroots, ordered
by language, are reduced to the root in the same way. Whoever holds the root can check any single
document with its leaf and the digests beside its path.

A leaf's place is not found by sorting but by rank in a bitmap:

- Each language has a bitmap of its ids, held as words of 64 ids; words without ids aren't stored.
- Directories hold how many ids come before a word, in steps of ``FAN`` words, so no window ever
  spans more than that many rows.
- A leaf's place is the directory's count plus the bits below its own in its word.

Places are the keys of slot arrays. ``BLOCK`` neighbouring slots meet in one row, which climbs three
levels at once, so a table of billions of documents takes four shuffles of ever fewer rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postroom.workspace import new_folder, saved

#: Nodes that are hashed to one, as a number of bits, and the levels that a slot array climbs.
RUN_BITS, CLIMBED = 3, 3
RUN, BLOCK_BITS = 1 << RUN_BITS, RUN_BITS * CLIMBED
BLOCK = 1 << BLOCK_BITS
#: Ids in a word of the bitmap and words under an entry of the directory, as numbers of bits.
WORD_BITS, FAN_BITS = 6, 10

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ADDED = ("subroot", "root", "path")
NO_PATH = "CAST(array() AS array<struct<left: string, right: string>>)"


def leaf_digest(*fields: Column | str) -> Column:
    """SHA-256 of the fields, each written as its length in bytes, a colon and the value; ``-`` if
    null. No two different rows give the same input."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _with_ids_before(words: DataFrame, least: int, most: int) -> DataFrame:
    """Add to words (``key, place, n``) how many ids of the key come ``before``, and its ``total``."""
    span = Window.partitionBy("key", F.shiftright("place", FAN_BITS))
    inside = span.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    counted = words.withColumn("before", F.coalesce(F.sum("n").over(inside), F.lit(0))).withColumn("total", F.sum("n").over(span))
    if least >> FAN_BITS == most >> FAN_BITS:
        return counted
    entries = words.groupBy("key", F.shiftright("place", FAN_BITS).alias("place")).agg(F.sum("n").alias("n"))
    entries = _with_ids_before(entries, least >> FAN_BITS, most >> FAN_BITS).select(
        "key", F.col("place").alias("entry"), F.col("before").alias("earlier"), F.col("total").alias("all")
    )
    return counted.withColumn("entry", F.shiftright("place", FAN_BITS)).join(entries, ["key", "entry"]).select(
        *words.columns, (F.col("before") + F.col("earlier")).alias("before"), F.col("all").alias("total")
    )


def _with_slots(leaves: DataFrame, folder: str) -> DataFrame:
    """Add each leaf's ``slot`` among the ``total`` of its key, and whether its word has ``repeats``."""
    # Flipping the sign bit makes the order of unsigned words that of signed ids.
    place = F.shiftrightunsigned(F.col("doc_id").bitwiseXOR(F.lit(-(1 << 63))), WORD_BITS)
    bit = f"int(doc_id & {(1 << WORD_BITS) - 1})"
    words = leaves.where("doc_id IS NOT NULL").groupBy("key", place.alias("place")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, {bit})")).alias("bits"), F.count(F.lit(1)).alias("rows")
    )
    words = saved(words.withColumn("n", F.bit_count("bits").cast("long")), f"{folder}/words")
    least, most = words.agg(F.min("place"), F.max("place")).first()
    index = _with_ids_before(words, least or 0, most or 0)
    slot = F.col("before") + F.bit_count(F.expr(f"bits & ~shiftleft(-1L, {bit})"))
    return leaves.withColumn("place", place).join(index, ["key", "place"], "left").select(
        *leaves.columns, slot.alias("slot"), "total", (F.col("rows") > F.col("n")).alias("repeats")
    )


def _hashed_runs(nodes: str) -> Column:
    last = F.shiftright(F.size(nodes) - 1, RUN_BITS)
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.sha2(F.array_join(F.slice(nodes, i * RUN + 1, RUN), ""), 256))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Slot arrays of nodes (``key, total, slot, digest``): the ``levels`` that each climbs, null
    beyond a key's last node, and the digest on ``top``."""
    slots = F.array_sort(F.collect_list(F.struct("slot", "digest")))
    blocks = nodes.groupBy("key", "total", F.shiftright("slot", BLOCK_BITS).alias("block")).agg(slots["digest"].alias("at_0"))
    for level in range(CLIMBED):
        more = F.col("total") > (1 << RUN_BITS * level)
        blocks = blocks.withColumn(f"at_{level + 1}", F.when(more, _hashed_runs(f"at_{level}")))
    levels = [F.col(f"at_{k}") for k in range(CLIMBED + 1)]
    return blocks.select("key", "total", "block", F.array(*levels).alias("levels"), F.coalesce(*levels[::-1])[0].alias("top"))


def _climbed(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """The slot arrays over the nodes, over their tops, and so on, until each key has one array."""
    found = []
    while True:
        found.append(saved(_blocks(nodes), f"{folder}/{len(found)}"))
        if found[-1].where(F.col("total") > BLOCK).isEmpty():
            return found
        total = F.shiftright(F.col("total") + (BLOCK - 1), BLOCK_BITS)
        nodes = found[-1].select("key", total.alias("total"), F.col("block").alias("slot"), F.col("top").alias("digest"))


def _beside(level: int) -> Column:
    """What stands left and right of a node's path in its run at a level; null above the last."""
    place = F.col("slot").bitwiseAND(F.lit(BLOCK - 1)).cast("int")
    own = F.shiftright(place, RUN_BITS * level).bitwiseAND(F.lit(RUN - 1))
    run = F.slice(F.col("levels_above")[level], F.shiftright(place, RUN_BITS * (level + 1)) * RUN + 1, RUN)
    left, right = F.slice(run, F.lit(1), own), F.slice(run, own + 2, F.lit(RUN))
    sides = F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))
    return F.when(F.col("levels_above")[level + 1].isNotNull(), sides)


def _with_paths(rows: DataFrame, arrays: list[DataFrame]) -> DataFrame:
    """Add to rows with a ``key`` and ``slot`` their ``path`` through the arrays and its end, ``apex``."""
    above = arrays[-1].select("key", "block", "levels", F.col("top").alias("apex"), F.expr(NO_PATH).alias("path"))
    for lower in [*(x.select("key", "block", "levels", F.col("block").alias("slot")) for x in arrays[-2::-1]), rows]:
        held = above.select("key", "block", F.col("levels").alias("levels_above"), "apex", F.col("path").alias("rest"))
        path = F.concat(F.array_compact(F.array(*[_beside(k) for k in range(CLIMBED)])), "rest")
        placed = lower.withColumnRenamed("block", "own_block").withColumn("block", F.shiftright("slot", BLOCK_BITS))
        own = [F.col("own_block").alias("block") if c == "block" else F.col(c) for c in lower.columns]
        above = placed.join(held, ["key", "block"], "left").select(*own, "apex", path.alias("path"))
    return above


def with_proofs(leaves: DataFrame) -> DataFrame:
    """Add to leaves (``doc_id``, ``lang``, ``leaf``; other columns are kept) the ``subroot`` of their
    language, the ``root`` of all, and the ``path`` between: for every level the digests ``left`` and
    ``right`` of the leaf's own. Columns of these names are replaced.

    A null language is one of its own, and the first. Rows that repeat a language and ``doc_id``
    share one place, held by the smallest of their digests: equal rows are all proved, and others
    fail. A row without ``doc_id`` has no place, so its added columns are null. An empty table gives
    an empty result."""
    folder = new_folder(leaves.sparkSession, "manifest")
    # The mark keeps a null language apart from an empty one, and before it.
    key = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    row = F.struct(*[c for c in leaves.columns if c not in ADDED]).alias("row")
    placed = _with_slots(leaves.select(key.alias("key"), F.col("doc_id").cast("long").alias("doc_id"), F.col("leaf").alias("digest"), row), folder)
    placed = saved(placed.drop("doc_id"), f"{folder}/placed")

    nodes = placed.where("slot IS NOT NULL").select("key", "total", "slot", "digest", "repeats")
    repeated = nodes.where("repeats").groupBy("key", "total", "slot").agg(F.min("digest").alias("digest"))
    arrays = _climbed(nodes.where("NOT repeats").drop("repeats").unionByName(repeated), f"{folder}/documents")

    # One row a language: few enough to be numbered by one task.
    number = F.row_number().over(Window.orderBy("key")) - 1
    subroots = arrays[-1].select(F.col("key").alias("name"), F.col("top").alias("digest"), number.cast("long").alias("slot"))
    subroots = subroots.withColumn("key", F.lit("")).withColumn("total", F.count(F.lit(1)).over(Window.partitionBy("key")))
    subroots = saved(subroots, f"{folder}/subroots")
    over = _with_paths(subroots, _climbed(subroots.drop("name"), f"{folder}/languages"))
    over = saved(over.select(F.col("name").alias("key"), F.col("apex").alias("root"), F.col("path").alias("to_root")), f"{folder}/roots")

    proved = _with_paths(placed.select("key", "slot", "row"), arrays)
    return proved.join(over, "key", "left").select("row.*", F.col("apex").alias("subroot"), F.when(F.col("apex").isNotNull(), F.col("root")).alias("root"), F.concat("path", "to_root").alias("path"))


def folded(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that a leaf leads to along a path."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda digest, beside: F.sha2(F.concat(beside["left"], digest, beside["right"]), 256))


def path_digest(path: Column | str = "path") -> Column:
    """SHA-256 of all digests of a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)
