"""Turn a table of documents into packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and the folder that holds the
other tables. All stages but the last return documents with all their columns. A null text is an empty one,
and stages keep it; an empty table of documents gives an empty result. Each result is written to
the session's shared work folder and read again by the next stage, so a lost executor never costs more
than the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postroom.llm.decontamination import find_leaks
from postroom.llm.jaccard_join import similar_groups
from postroom.llm.mixing import mix_sources
from postroom.llm.token_files import tokenized_documents
from postroom.llm.toxicity import CATEGORIES, learn_chain, score_toxicity, toxicity_labels
from postroom.workspace import new_folder, saved


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out the documents that the classifier chain finds toxic."""
    labels = toxicity_labels(spark.read.parquet(f"{root}/labels.parquet"))
    toxic = score_toxicity(docs, learn_chain(docs, labels, CATEGORIES)).where("is_toxic")
    return docs.join(toxic.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def _new_name(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't have yet."""
    taken = {c.lower() for c in docs.columns}
    return next(x for x in (name + "_" * k for k in range(len(taken) + 1)) if x not in taken)


def _with_row_ids(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add an id that only rows with the same id, text and source share; also returns its name."""
    name = _new_name(docs, "row_id")
    return docs.withColumn(name, F.xxhash64("doc_id", "text", "source")), name


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents that share at least 80 % of their five-word shingles, keep the one with the smallest
    id. Of repeated rows one is kept, and all documents without words stay."""
    rows, row_id = _with_row_ids(docs)
    ids = rows.select(F.col(row_id).alias("row"), "doc_id")
    groups = similar_groups(rows.select(F.col(row_id).alias("doc_id"), "text"), length=5, percent=80)
    first = ids.join(groups.select(F.col("doc_id").alias("row"), "component_id").distinct(), "row")
    kept = first.groupBy("component_id").agg(F.min(F.struct("doc_id", "row"))["row"].alias(row_id))
    return rows.join(kept, row_id, "left_semi").dropDuplicates([row_id]).select(docs.columns)


def drop_leaked_questions(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out the documents that hold a benchmark question."""
    leaks = find_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def repeat_by_weight(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and leave out documents so that each source comes near its target."""
    rows, row_id = _with_row_ids(docs)
    mixed = mix_sources(rows.select(F.col(row_id).alias("doc_id"), "text", "source"))
    copies = mixed.groupBy(F.col("doc_id").alias(row_id)).agg(F.sum("copies").cast("int").alias("n")).where("n > 0")
    copies = copies.select(row_id, F.explode(F.sequence(F.lit(1), F.col("n")))).select(row_id)
    return rows.dropDuplicates([row_id]).join(copies, row_id).select(docs.columns)


def write_token_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the training sequences, and return what each document takes in them. Documents come in
    random order, so that copies of a text hardly ever share a sequence."""
    # The table was written before, so a row has the same number whenever it is read.
    order = F.xxhash64("doc_id", F.monotonically_increasing_id())
    return tokenized_documents(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), order)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaked_questions),
    ("source mix", repeat_by_weight),
    ("token sequences", write_token_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table below ``root``."""
    folder = new_folder(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = saved(stage(spark, docs, root), f"{folder}/{number}")
    return docs
