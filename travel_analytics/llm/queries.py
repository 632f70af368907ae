"""The operators applied to whole tables: one function of (spark, data_dir) each.

``data_dir`` holds the tables as Parquet: documents, embeddings, pages, benchmark
and labels. Texts too long to compare by eye come back as SHA-256 digests.
"""

from __future__ import annotations

import hashlib
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from travel_analytics.llm import (
    bpe_codec,
    decontamination,
    exact_copies,
    language_id,
    lexical_search,
    near_duplicates,
    quality_classifier,
    substring_dedup,
    suffix_dedup,
    top_k_search,
    vector_clusters,
    web_archive,
)
from travel_analytics.llm.held_out import held_out
from travel_analytics.llm.stages import stored
from travel_analytics.llm.tokenizers_cache import tokenizer_path
from travel_analytics.operators.staging import scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def reference_sql(name: str) -> str:
    """DuckDB SQL over the same tables that gives a query's result."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text()


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, what is left without 13-word passages that an earlier document holds."""
    out = substring_dedup.remove_repeated_passages(table(spark, data_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def deduplicated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, what is left without 100-byte strings that occurred earlier."""
    out = suffix_dedup.remove_repeated_strings(table(spark, data_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again."""
    path = tokenizer_path(WORD_TOKENIZER)
    out = bpe_codec.decode(bpe_codec.encode(table(spark, data_dir, "documents"), path), path)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return out.select("doc_id", n_tokens, F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of documents that are not held out."""
    docs = table(spark, data_dir, "documents")
    net = quality_classifier.train(docs, table(spark, data_dir, "labels").where(~held_out()))
    out = quality_classifier.score(docs.select("doc_id", "text"), net)
    predicted = (F.col("quality_score") >= 0.7).cast("int").alias("predicted")
    return out.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"), predicted)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from documents that are not held out."""
    docs = table(spark, data_dir, "documents")
    model = language_id.train(docs.where(~held_out()))
    return language_id.predict(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, with the question found."""
    return decontamination.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return top_k_search.top_k(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its web archive gives it back."""
    files = web_archive.archive(table(spark, data_dir, "pages"), scratch_path(spark, "web_archive"))
    return web_archive.read_records(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of all that differ from it in white space only."""
    return exact_copies.exact_copies(table(spark, data_dir, "documents"))


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item's terms best."""
    return lexical_search.rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def clusters_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, with how far the vectors of its cluster and all vectors lie from their centroids."""
    found, centroids = vector_clusters.cluster(table(spark, data_dir, "embeddings"))
    found = stored(found)
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = spark.createDataFrame([(k, inertia.get(k, 0), sum(inertia.values()), name) for k, name in enumerate(names)], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
