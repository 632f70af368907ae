"""Structured Streaming jobs over monthly record files landing in a folder.

Each monthly file dropped into the landing folder is picked up by a file-source
stream, a set number of part files per micro-batch, and transformed exactly as the batch fact
build does (the code lists are a static table joined to the stream). Progress
lives in a checkpoint folder on shared storage: after a stop, a restart with
the same checkpoint resumes after the last committed file, and the sinks commit
each batch once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from travel_analytics.operators.staging import session_setting
from travel_analytics.plans.arrivals import build_arrivals
from travel_analytics.plans.tourism import DEFAULT_VISA, tourists

#: Parts of the running counts. They hold a row per group, not per record, and each part costs time in every batch.
STATE_PARTS = 16


def landing_stream(spark: SparkSession, landing_dir: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Raw records from Parquet files landing in ``landing_dir``, ``files_per_batch`` files per micro-batch.

    ``landing_dir`` is a folder or a glob pattern such as ``landing/*`` when each
    monthly file arrives as a folder of parts; the pattern is re-evaluated every
    batch, so folders that appear later are picked up.
    """
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)


def ingest_arrivals(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    labels: DataFrame,
    output_path: str,
    checkpoint_path: str,
    files_per_batch: int = 1,
) -> None:
    """Append the fact rows of every monthly file that has landed, then stop.

    The Parquet file sink records each committed batch in its own log, so a
    batch replayed after a failure is never written twice and readers of
    ``output_path`` see only committed files.
    """
    fact = build_arrivals(landing_stream(spark, landing_dir, schema, files_per_batch), labels)
    query = (
        fact.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(output_path)
    )
    query.awaitTermination()


def update_state_tourist_counts(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    labels: DataFrame,
    output_path: str,
    checkpoint_path: str,
    visa: str = DEFAULT_VISA,
    files_per_batch: int = 1,
) -> None:
    """Keep running tourist counts per (address, month) as files land, then stop.

    The running counts live in the stream's state store, keyed by (address,
    month), so state grows with the number of groups, not records. After every
    batch the full table of counts replaces the output; replaying a batch
    rewrites the same table, so no file is ever counted twice.
    """
    fact = build_arrivals(landing_stream(spark, landing_dir, schema, files_per_batch), labels)
    counts = tourists(fact, visa).groupBy("address", "month").agg(F.count(F.lit(1)).alias("tourists"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(publish)
        .trigger(availableNow=True)
    )
    with session_setting(spark, "spark.sql.shuffle.partitions", STATE_PARTS):
        query = writer.start()
    query.awaitTermination()


def windowed_port_arrivals(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    labels: DataFrame,
    output_path: str,
    checkpoint_path: str,
    window: str = "1 day",
    watermark: str = "7 days",
    files_per_batch: int = 1,
) -> None:
    """Count arrivals per port in event-time windows of arrival day, dropping records behind the watermark.

    After each batch the watermark is the latest arrival seen minus
    ``watermark``. A record is dropped as late when its arrival lies before the
    watermark in force for late rows (Spark's, one batch behind the eviction
    watermark). Every batch writes the new counts of the windows it changed, so the
    last days appear without waiting for later records; ``latest_window_counts``
    reads them. Each batch has its own folder, which a replay after a failure
    replaces. State holds only the windows still open.
    """
    fact = build_arrivals(landing_stream(spark, landing_dir, schema, files_per_batch), labels)
    events = fact.where(F.col("arrival_date").isNotNull()).withColumn(
        "arrival_time", F.col("arrival_date").cast("timestamp")
    )
    counts = (
        events.withWatermark("arrival_time", watermark)
        .groupBy(F.window("arrival_time", window).alias("window"), "port_city", "port_state")
        .agg(F.count(F.lit(1)).alias("arrivals"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "port_city",
            "port_state",
            "arrivals",
        )
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_path}/batch={batch_id}")

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(publish)
        .trigger(availableNow=True)
    )
    with session_setting(spark, "spark.sql.shuffle.partitions", STATE_PARTS):
        query = writer.start()
    query.awaitTermination()


def latest_window_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """The last count that ``windowed_port_arrivals`` wrote for each window and port."""
    keys = ["window_start", "window_end", "port_city", "port_state"]
    return spark.read.parquet(output_path).groupBy(*keys).agg(F.max_by("arrivals", "batch").alias("arrivals"))
