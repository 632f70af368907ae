"""From raw documents to token ids for training, in stages that each read what the last one kept.

Every stage is a function of (spark, docs, data_dir) and returns a DataFrame; all but
the last return the columns of ``docs``, whatever their names. ``run`` writes each result
as Parquet before the next stage starts, so a failure costs one stage only.

Null texts count as empty and pass all stages. Rows without a doc_id cannot be compared
with others and stay. Rows that repeat a doc_id stay or go together. Empty tables stay
empty; without labels no document is taken for junk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from travel_analytics.llm import bpe_codec, decontamination, near_duplicates, quality_classifier, suffix_dedup
from travel_analytics.llm.queries import WORD_TOKENIZER, table
from travel_analytics.llm.tokenizers_cache import tokenizer_path
from travel_analytics.operators.staging import scratch_path

#: Documents that are less likely than this to be of good quality go.
LEAST_QUALITY = 0.5


def apart(docs: DataFrame) -> DataFrame:
    """``docs`` as (doc_id, text, others), so that operators can add columns of any name."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", (F.struct(*others) if others else F.lit(0)).alias("others"))


def together(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` that ``apart`` was given, without those added since."""
    return rows.select(*(c if c in ("doc_id", "text") else F.col("others")[c].alias(c) for c in columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labels takes for junk."""
    net = quality_classifier.train(docs, table(spark, data_dir, "labels"))
    return together(quality_classifier.score(apart(docs), net).where(F.col("quality_score") >= LEAST_QUALITY), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least doc_id of each group of near-duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs)
    return docs.join(groups.where("doc_id <> group_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*(f"`{c}`" for c in docs.columns))


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut byte strings that occurred earlier, and what a cut leaves of a character; texts may end up empty."""
    cut = suffix_dedup.remove_repeated_strings(apart(docs))
    whole = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    cut = cut.withColumn("text", F.when(F.col("n_removed") > 0, whole).otherwise(F.col("kept").cast("string")))
    out = together(cut, docs.columns)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    return decontamination.without_leaks(docs, table(spark, data_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids (little-endian unsigned 32-bit integers) and their number, per document."""
    ids = bpe_codec.encode(docs, tokenizer_path(WORD_TOKENIZER))
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_each_group),
    ("repeated string removal", cut_repeated_strings),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; returns what the last one wrote."""
    docs, folder = table(spark, data_dir, "documents"), scratch_path(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
