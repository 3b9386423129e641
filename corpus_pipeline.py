"""From raw documents to token files: the stages that prepare a training corpus, in order.

Each stage gets the documents that its predecessor kept and returns those that go on; the last one
writes token files and returns what they hold. Between stages the documents are written to shared
storage, so a lost executor or a stop costs one stage at most. What a stage wrote for its own use is deleted once its result is there.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagtrends.llm import decontamination, mixing, nearduplicates, queries, toxicity
from tagtrends.llm.tables import ROW_KEY, saved, saved_alone, table, with_row_keys


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the rows whose keys are the ids in ``rejected``, which is written first: Spark then knows its size and can spare the texts a shuffle."""
    return docs.join(saved(rejected.select(F.col("id").alias(ROW_KEY)), "rejected"), ROW_KEY, "left_anti").drop(ROW_KEY)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier chain, learnt from the labelled ones, finds toxic go."""
    chain, rows = queries.toxicity_chain(docs, table(spark, root, "labels")), with_row_keys(docs)
    return without(rows, toxicity.score_toxicity(rows, chain, id_column=ROW_KEY).where("toxic"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near-duplicate documents the first by id stays, one without an id only if none has any."""
    rows = with_row_keys(docs)
    groups = saved(nearduplicates.near_duplicates(rows, id_column=ROW_KEY).select("id", "component"), "near-duplicates")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "id")
    first = groups.join(rows.select(F.col(ROW_KEY).alias("id"), "doc_id"), "id").groupBy("component").agg(F.min(order)["id"].alias("id"))
    return without(rows, groups.join(first, "id", "left_anti"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of which a twentieth or more is benchmark text go."""
    rows = with_row_keys(docs)
    found = decontamination.find_benchmark_items(rows, table(spark, root, "benchmark"), id_column=ROW_KEY)
    return without(rows, found.where(decontamination.contaminated(F.col("n_hit"), F.col("n_words"))))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in the numbers that bring each source to its share; some go, some are repeated.

    A hash of the id decides which, and for documents without an id one of the text: else all of them would go or stay together.
    """
    keyed = docs.withColumn(ROW_KEY, F.coalesce("doc_id", F.xxhash64("text")))
    return mixing.mix(keyed, id_column=ROW_KEY).drop(ROW_KEY)


def write_token_files(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents in binary records."""
    return queries.written_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved_alone(spark, partial(stage, spark, docs, root), name.replace(" ", "-"))
    return docs
