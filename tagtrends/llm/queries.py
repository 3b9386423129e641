"""The corpus operators applied to the tables under a folder, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tagtrends.llm import decontamination, language, mixing, nearduplicates, neighbours, periodicruns, personaldata, phrasededup, quality, records, suffixdedup, toxicity
from tagtrends.llm.tables import id_bucket, map_rows, saved, shared_folder, table

TOKENIZER = "byte_bpe_50k.json"
#: The token that ends every document.
END_OF_TEXT = 2


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that occur more than once."""
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return suffixdedup.remove_repeated_strings(table(spark, root, "documents"), 400).select(
        F.col("id").alias("doc_id"), "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256")
    )


def recurring_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages of 35 words that occur more than once."""
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return phrasededup.remove_recurring_passages(table(spark, root, "documents"), 35).select(
        F.col("id").alias("doc_id"), "n_words", length.alias("n_removed"), F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in 13-word windows of benchmark items, and the items found."""
    found = decontamination.find_benchmark_items(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"), "spans",
    )


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token ids and return what the files hold."""
    return written_tokens(table(spark, root, "documents"), memory=800_000)


def written_tokens(docs: DataFrame, memory: int = 200_000) -> DataFrame:
    """Write ``docs`` as token ids and return what the files hold; ``memory`` is the number of words each Python worker remembers."""
    folder = shared_folder(docs.sparkSession, "tokens")
    manifest = records.write_tokens(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_OF_TEXT, memory=memory)
    rows = records.read_tokens(docs.sparkSession, folder, manifest)
    return rows.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Probability that a document is of good quality; a fifth of the documents is held out of the training."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    features = saved(quality.document_statistics(docs), "quality-statistics")
    learn = labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label")).where(id_bucket(F.col("id"), 5) != 0)
    model = quality.fit(features.join(learn, "id"))
    held_out = F.coalesce(id_bucket(F.col("id"), 5) == 0, F.lit(False))
    return quality.score_quality(features, model).select(
        F.col("id").alias("doc_id"), held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def toxicity_chain(docs: DataFrame, labels: DataFrame) -> toxicity.Chain:
    """The chain learnt from labelled documents: first whether a text has several abusive words, then whether it is toxic.

    The labels only say whether a document is toxic. An abusive word is one that several toxic documents
    and no clean one have; a toxic document with at least three of them counts as severe.
    """
    rows = toxicity.training_sample(docs, labels, ["toxic"])
    abusive = frozenset(toxicity.learn_terms(rows, "toxic"))

    def severity(ids, texts, toxic):
        severe = [int(y and len({t[:4] for t in toxicity.terms_of(text) & abusive}) >= 3) for text, y in zip(texts, toxic)]
        return {"id": ids, "text": texts, "severe": severe, "toxic": toxic}

    kind = rows.schema["id"].dataType.simpleString()
    rows = saved(map_rows(rows, severity, f"id {kind}, text string, severe int, toxic int"), "toxicity-categories")
    return toxicity.fit_chain(rows, ["severe", "toxic"])


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Probabilities that a document is severely abusive and that it is toxic, and the verdict."""
    docs = table(spark, root, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_chain(docs, table(spark, root, "labels")))
    p: Column = F.col("probabilities")
    return scored.select(F.col("id").alias("doc_id"), p[0].alias("severe_probability"), p[1].alias("toxic_probability"), "toxic")


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out of the profiles."""
    docs = table(spark, root, "documents")
    held_out = F.coalesce(id_bucket(F.col("doc_id"), 4) == 2, F.lit(False))
    found = language.identify_language(docs, language.learn_profiles(docs.where(~held_out)))
    return found.select(F.col("id").alias("doc_id"), F.coalesce(id_bucket(F.col("id"), 4) == 2, F.lit(False)).alias("held_out"), F.col("language").alias("lang_pred"), "score")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix of sources takes, with weights 5, 2 and 1 in turn."""
    return mixing.mix_report(table(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their runs of four words; the first document of each group is kept."""
    found = nearduplicates.near_duplicates(table(spark, root, "documents"), size=4)
    return found.select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"), F.col("first").alias("kept")
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    found = neighbours.nearest_neighbours(table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: how much the patterns find of each kind, and where all of it stands."""
    docs = table(spark, root, "documents")
    found = personaldata.find_personal_data(docs, personaldata.fit_field(personaldata.training_tokens(docs)))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(F.col("id").alias("doc_id"), *map(number, personaldata.KINDS), F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document: their number, the strongest one, and checksums of all runs and of the words left without them."""
    found = periodicruns.find_periodic_runs(docs)
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))), "")
    best: Column = F.col("strongest")
    return found.select(
        F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"), best["period"].alias("period"),
        F.expr("1000 * strongest.length DIV strongest.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
