"""Find secrets in texts, with a random forest that sorts out false alarms.

A candidate is a long run of the characters that keys are made of. Words of many languages, file
names and digests look the same. The forest tells them apart by the candidate's length and make-up,
by how often its characters change kind, by how much of it a dictionary covers, and by the words around
it and the path of its document. It learns from findings that reviewers labelled.

Everything runs in Spark's own functions and its machine-learning library.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postroom.llm.decontamination import _sieved
from postroom.workspace import new_folder, saved

LEAST_LENGTH = 16
VALUE = rf"([A-Za-z0-9+/_-]{{{LEAST_LENGTH},}})"
#: A word is in the dictionary if all documents together hold it so often.
DICTIONARY_COUNT = 5
#: At most so many values of 8 bytes are sent to every task, to keep words out that no candidate holds.
SIEVE = 1 << 23
NAMES_SECRET = r"(?i)(pass|pwd|secret|token|key|auth|cred|bearer)"
NAMES_EXAMPLE = r"(?i)(test|example|sample|dummy|fixture|placeholder|mock)"
TREES, DEPTH, SEED = 24, 7, 11
TRAITS = [
    "length", "digits", "capitals", "changes", "variety", "hexadecimal", "covered", "named_secret", "assigned",
    "quoted", "example_path", "example_near", "begins_capital",
]


def find_candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, path, place, before, after, number, value, word``: a row for each candidate.

    ``place`` counts the document's words from 0, ``number`` the candidates of that word. ``word`` is
    what the word holds from the candidate before to the one behind, so that long lines of many keys
    are not repeated for each. For the same reason only a word's first candidate has the two words
    ``before`` it, and only its last the one ``after`` it."""
    words = F.split("text", r"\s+")
    long = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda k: F.length(F.get("words", k)) >= LEAST_LENGTH)
    around = F.transform(
        long,
        lambda k: F.struct(
            k.alias("place"),
            F.get("words", k).alias("word"),
            F.concat_ws(" ", F.get("words", k - 2), F.get("words", k - 1)).alias("before"),
            F.coalesce(F.get("words", k + 1), F.lit("")).alias("after"),
        ),
    )
    rows = docs.where("text IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("path").cast("string"), F.lit("")).alias("path"), words.alias("words")
    )
    held = rows.select("doc_id", "path", F.inline(around)).select(
        "*", F.regexp_extract_all("word", F.lit(VALUE), 1).alias("values"), F.split("word", VALUE, -1).alias("between")
    )
    each = F.transform(
        "values",
        lambda value, k: F.struct(
            F.when(k == 0, F.col("before")).otherwise("").alias("before"),
            F.when(k == F.size("values") - 1, F.col("after")).otherwise("").alias("after"),
            k.alias("number"),
            value.alias("value"),
            F.concat(F.when(k > 0, F.get("values", k - 1)).otherwise(""), F.get("between", k), value, F.get("between", k + 1)).alias("word"),
        ),
    )
    return held.select("doc_id", "path", "place", F.inline(each))


def _letter_runs(text: str | Column) -> Column:
    """Runs of at least three letters in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{3,}"), 0)


def describe(candidates: DataFrame, docs: DataFrame, folder: str) -> DataFrame:
    """Add the forest's traits. ``covered`` is the share of the candidate in letter runs that all of
    ``docs`` together hold as words ``DICTIONARY_COUNT`` times or more."""
    runs = saved(candidates.select("value", F.explode(F.array_distinct(_letter_runs("value"))).alias("run")).distinct(), f"{folder}/runs")
    words = docs.select(F.explode(F.split("text", r"\s+")).alias("word"))
    words = words.select(F.regexp_extract(F.lower("word"), r"^\P{L}*(\p{L}{3,})\P{L}*$", 1).alias("run")).where("run != ''")
    # Only words that some candidate contains are of interest. Of the others hardly any is shuffled.
    asked = runs.select("run", F.xxhash64("run").alias("hash")).distinct()
    found = _sieved(words.withColumn("hash", F.xxhash64("run")), "hash", asked, "hash", SIEVE)
    known = found.groupBy("run").count().where(F.col("count") >= DICTIONARY_COUNT)
    covered = runs.join(known.select("run"), "run").groupBy("value").agg(F.sum(F.length("run")).alias("letters"))
    size = F.length("value")

    def count(pattern: str) -> Column:
        return F.regexp_count("value", F.lit(pattern)) / size

    traits = {
        "length": size,
        "digits": count("[0-9]"),
        "capitals": count("[A-Z]"),
        "changes": count("(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]"),
        "variety": F.size(F.array_distinct(F.split("value", ""))) / size,
        "hexadecimal": F.regexp_like("value", F.lit("^([0-9a-f]+|[0-9A-F]+)$")),
        "covered": F.least(F.coalesce("letters", F.lit(0)) / size, F.lit(1.0)),
        "named_secret": F.regexp_like(F.concat_ws(" ", "before", F.expr("replace(word, value, '')")), F.lit(NAMES_SECRET)),
        "assigned": F.regexp_like(F.concat("before", F.expr("replace(word, value, '')")), F.lit("[=:]")),
        "quoted": F.regexp_like("word", F.lit("[\"'`]")),
        "example_path": F.regexp_like("path", F.lit(NAMES_EXAMPLE)),
        "example_near": F.regexp_like(F.concat_ws(" ", "before", "after"), F.lit(NAMES_EXAMPLE)),
        "begins_capital": F.regexp_like("value", F.lit("^[A-Z]{4}")),
    }
    return candidates.join(covered, "value", "left").withColumns({k: v.cast("double") for k, v in traits.items()}).drop("letters")


def learn_forest(described: DataFrame, findings: DataFrame) -> PipelineModel | None:
    """Learn from ``findings``: ``doc_id``, ``place``, ``number`` and ``is_secret`` (0 or 1) of reviewed
    candidates; those without a decision are left out. None if there are none."""
    labelled = described.join(
        findings.select("doc_id", "place", "number", F.col("is_secret").cast("double").alias("label")).dropna().distinct(),
        ["doc_id", "place", "number"],
    ).select("label", *TRAITS)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, featuresCol="traits", probabilityCol="chances")
    if labelled.select(F.max("label")).first()[0] is None:
        return None
    return Pipeline(stages=[VectorAssembler(inputCols=TRAITS, outputCol="traits"), forest]).fit(labelled)


def scan_secrets(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """``doc_id, place, number, length, value_sha256, probability, is_secret`` for every candidate in ``docs``
    (``doc_id``, ``text``, ``path``; other columns are ignored), judged by a forest that learned from
    ``findings``. The secrets themselves are not repeated in the result.

    Null and empty texts have no candidates, and a null path counts as empty. Repeated rows are scanned
    each. Without reviewed findings every candidate is reported with probability 1."""
    folder = new_folder(docs.sparkSession, "secret-scan")
    candidates = saved(find_candidates(docs), f"{folder}/candidates")
    described = saved(describe(candidates, docs, folder), f"{folder}/described")
    model = learn_forest(described, findings)
    judged = described.withColumn("probability", F.lit(1.0)) if model is None else model.transform(described).withColumn(
        "probability", F.get(vector_to_array("chances"), F.lit(1))
    )
    return judged.select(
        "doc_id", F.col("place").cast("long").alias("place"), F.col("number").cast("long").alias("number"), F.length("value").cast("long").alias("length"),
        F.sha2("value", 256).alias("value_sha256"), F.coalesce("probability", F.lit(0.0)).alias("probability"),
    ).withColumn("is_secret", F.col("probability") >= 0.5)
