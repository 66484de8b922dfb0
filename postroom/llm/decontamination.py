"""Find benchmark questions in documents, also with other numbers, units and names in them.

Texts are first brought to templates: numbers, units and names become typed slots, all else lower-case
words. The windows of template words at every place of a document and of a question are hashed, and the
hashes are joined, so no common passage of a window's length is missed.

Where a document and a question share a window, the question is laid over the document at that place.
Words agree if they are the same. Slots agree if they are of one type and filled consistently: each
value of the question stands for one value of the document, and the other way round. An inserted or
dropped word moves the rest of the question, so what agrees at nearby places is added up.

Everything runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postroom.workspace import new_folder, saved

WINDOW = 6
#: The share of a question's words and slots that must agree.
LEAST_AGREEMENT = 0.5
#: Common units of measure and money.
UNITS = (
    "mm cm m km inches inch feet foot miles mile mg g kg pounds lb ml l litres liters seconds s minutes min"
    " hours h days weeks months years kmh mph dollars euros cents percent % € £ °"
).split()
#: Any set of keys, brought down to at most so many values of 8 bytes, can be sent to every task.
SIEVE = 1 << 20
#: Places of a question in a document that are looked at together.
PLACES = 4096


def template_words(text: Column, with_values: bool = False) -> Column:
    """The words and slots of a text. A slot is a ``#`` and its type: ``n`` for a number, ``u`` for the
    unit behind it, which may be none, and ``a`` for a name, which is one or more words with
    a capital in mid-sentence. ``with_values`` adds the slots' values and changes nothing else."""
    name, number = ("#a$0|", " #n$1 #u$2 ") if with_values else ("#a|", " #n #u ")
    units = "|".join(sorted(UNITS, key=len, reverse=True))
    text = F.translate(F.coalesce(text, F.lit("")), "#", " ")
    text = F.regexp_replace(text, F.lit(r"\p{Lu}(?<=[\p{L}\p{M}0-9,;] .)\p{Ll}+(?!\p{L})"), F.lit(name))
    text = F.replace(text, F.lit("| #a"), F.lit(""))  # the words of one name
    text = F.regexp_replace(text, F.lit(rf"([0-9]+(?:[.,][0-9]+)*)(?: ?({units})(?!\p{{L}}))?"), F.lit(number))
    # Points and commas inside of numbers are part of their value.
    words = F.split(F.lower(text), r"(?:[^#\p{L}\p{M}0-9.,%€£°]|(?<![0-9])[.,]|[.,](?![0-9])|(?<![u0-9])[%€£°])+")
    return F.filter(words, lambda word: word != "")


def _sieved(rows: DataFrame, column: str, keys: DataFrame, key: str, size: int = SIEVE) -> DataFrame:
    """Most of the rows that match no key are left out before they are shuffled. The exact join that
    follows removes the rest."""
    remainders = keys.select(F.pmod(key, F.lit(size)).alias("remainder")).distinct()
    return rows.join(F.broadcast(remainders), F.pmod(column, F.lit(size)) == F.col("remainder"), "left_semi")


def _windows() -> Column:
    """``place, hash`` of the window at every place of ``words``."""
    starts = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(0), F.greatest(F.size("words") - WINDOW, F.lit(0))))
    return F.transform(starts, lambda k: F.struct(k.alias("place"), F.xxhash64(F.slice("words", k + 1, WINDOW)).alias("hash")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_AGREEMENT) -> DataFrame:
    """``doc_id, item_id, agreement, other_values`` for every document (``doc_id``, ``text``) that holds
    at least the share ``least`` of a benchmark item (``item_id``, ``text``); other columns are ignored.

    ``other_values`` tells a question with other numbers, units or names from a plain copy. Null texts
    are empty and match nothing. Items with fewer than six words and slots are no proof of a leak and
    match nothing either. Repeated rows give one row a ``doc_id`` and
    ``item_id``, that of the best agreement."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.select("item_id", F.col("text").alias("question"))

    asked = items.select("item_id", template_words(F.col("question")).alias("words")).select("item_id", F.inline(_windows()))
    read = docs.select("doc_id", template_words(F.col("text")).alias("words")).select("doc_id", F.inline(_windows()))
    places = (
        _sieved(read, "hash", asked, "hash").withColumnRenamed("place", "read_at").join(asked, "hash")
        .select("doc_id", "item_id", (F.col("read_at") - F.col("place")).alias("shift")).distinct()
    )
    places = saved(places, f"{new_folder(docs.sparkSession, 'leaks')}/places")  # it is used twice

    # Only the documents with a shared window are read again, with the values of their slots.
    words = _sieved(docs, "doc_id", places, "doc_id").select("doc_id", template_words(F.col("text"), True).alias("words"))
    # The words of a document are held once for many places, of which a list of numbers has thousands.
    shifts = places.groupBy("doc_id", "item_id", F.floor(F.col("shift") / PLACES).alias("stretch")).agg(F.collect_list("shift").alias("shifts"))
    laid = shifts.join(words, "doc_id").join(
        items.select("item_id", template_words(F.col("question"), True).alias("question")), "item_id"
    )

    def kind(word: Column) -> Column:
        return F.when(word.startswith("#"), F.substring(word, 1, 2)).otherwise(word)

    def pairs(shift: Column) -> Column:
        beside = F.transform("question", lambda word, k: F.struct(k.alias("k"), word.alias("q"), F.get("words", (k + shift).cast("int")).alias("d")))
        return F.struct(shift.alias("shift"), F.filter(beside, lambda p: kind(p.q) == kind(p.d)).alias("pairs"))

    def slots(at: Column) -> Column:
        found = F.transform(F.filter(at.pairs, lambda p: p.q.startswith("#")), lambda p: F.struct(p.q.alias("q"), p.d.alias("d")))
        return F.struct(at.shift.alias("shift"), at.pairs.alias("pairs"), F.array_distinct(found).alias("slots"))

    def agreeing(at: Column) -> Column:
        held = F.filter(at.pairs, lambda p: ~F.exists(at.slots, lambda s: (s.q == p.q) != (s.d == p.d)))
        return F.struct(
            at.shift.alias("shift"), F.transform(held, lambda p: p.k).alias("held"), F.exists(at.slots, lambda s: s.q != s.d).alias("other")
        )

    at = F.transform(F.transform(F.transform("shifts", pairs), slots), agreeing)
    laid = laid.select("doc_id", "item_id", F.size("question").alias("size"), F.inline(at))

    # Single words agree by chance at many places. Of the places beside the best one, only runs of three count.
    def in_run(k: Column, i: Column) -> Column:
        before, after = (lambda n: F.get("held", i - n) == k - n), (lambda n: F.get("held", i + n) == k + n)
        return before(2) | after(2) | (before(1) & after(1))

    laid = laid.withColumn("runs", F.filter("held", in_run))
    # Half-overlapping blocks as wide as the question: places up to half its length apart share one.
    block = F.floor(2 * F.col("shift") / F.col("size"))
    near = laid.withColumn("block", F.explode(F.array(block, block - 1))).groupBy("doc_id", "item_id", "size", "block").agg(
        F.max(F.struct(F.size("held").alias("n"), (~F.col("other")).alias("same"), "shift", "held")).alias("best"),
        F.flatten(F.collect_list("runs")).alias("asked"),
        F.flatten(F.collect_list(F.transform("runs", lambda k: k + F.col("shift")))).alias("read"),
        F.bool_or("other").alias("other"),
    )
    # A passage that the question repeats and the document does not counts once.
    read = F.array_union("read", F.transform("best.held", lambda k: k + F.col("best.shift")))
    near = near.withColumn("n", F.least(F.size(F.array_union("asked", "best.held")), F.size(read)))
    near = near.select(
        "doc_id", "item_id", (F.col("n") / F.col("size")).alias("agreement"),
        F.when(F.col("n") > F.col("best.n"), ~F.col("other")).otherwise(F.col("best.same")).alias("same_values"),
    )
    best = F.max(F.struct("agreement", "same_values")).alias("best")
    return near.where(F.col("agreement") >= least).groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.agreement", (~F.col("best.same_values")).alias("other_values")
    )


def leaked_benchmark_items(spark, root: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
