"""Batch jobs that build, check and write the star schema.

Each job takes input and output locations. Checks run as one aggregate over the
table before anything is written, so a failed check raises and leaves the
previous output in place. The aggregate also yields the row count reported by
the job, so checking costs one pass over the columns the checks read.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from travel_analytics.operators import quality
from travel_analytics.operators.buckets import bucket_count, read_buckets, write_buckets
from travel_analytics.operators.staging import stage
from travel_analytics.plans.airlines import airline_dimension
from travel_analytics.plans.arrivals import FACT_COLUMNS, FACT_SCHEMA, build_arrivals, fact_ids
from travel_analytics.plans.audits import file_month, monthly_file_names
from travel_analytics.plans.temperatures import DEFAULT_COUNTRY, DEFAULT_SINCE, TEMPERATURE_SCHEMA, build_temperatures
from travel_analytics.sources import tables
from travel_analytics.sources.code_labels import extract_code_labels
from travel_analytics.sources.sinks import folders_side_by_side, read_csv, write_csv, write_table


class MissingMonthlyFile(RuntimeError):
    """A monthly record file the load needs is absent."""


def arrival_checks() -> tuple[quality.Check, ...]:
    """Checks the arrivals fact must pass before it is written."""
    return (quality.non_empty(), quality.key_not_null("id"))


def temperature_checks() -> tuple[quality.Check, ...]:
    """Checks the temperature table must pass before it is written."""
    return (quality.non_empty(), quality.at_most("month", 12, "month_at_most_12"))


def label_checks() -> tuple[quality.Check, ...]:
    return (quality.non_empty(),)


def airline_checks() -> tuple[quality.Check, ...]:
    return (quality.non_empty(), quality.key_not_null("id"))


def checked_count(df: DataFrame, checks: Sequence[quality.Check], target: str) -> int:
    """Enforce ``checks`` on ``df`` and return its row count, from the same aggregate."""
    counted = (*checks, quality.Check("rows", F.count(F.lit(1)), "row count"))
    counts = quality.evaluate(df, counted)
    failed = [c for c in checks if counts[c.name]]
    if failed:
        detail = "; ".join(f"{c.name}: {c.message} ({counts[c.name]})" for c in failed)
        raise quality.QualityCheckFailed(f"{target} failed its checks: {detail}")
    return counts["rows"]


def require_monthly_files(raw: DataFrame, names: Iterable[str] | None = None) -> None:
    """Raise MissingMonthlyFile unless every expected monthly file holds rows."""
    expected = list(names) if names is not None else monthly_file_names()
    present = {
        r["src_file"]
        for r in raw.where(F.col("src_file").isin(expected)).groupBy("src_file").agg(F.count(F.lit(1))).collect()
    }
    missing = [n for n in expected if n not in present]
    if missing:
        raise MissingMonthlyFile(f"monthly record files missing: {', '.join(missing)}")


def load_code_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the code lists from the code-list lines and stage them once for reuse."""
    return stage(extract_code_labels(tables.label_lines(spark, input_dir)))


@dataclass(frozen=True)
class WriteResult:
    target: str
    rows: int
    path: str


def arrivals_etl(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    labels: DataFrame | None = None,
    fmt: str = "csv",
) -> tuple[DataFrame, WriteResult]:
    """Build the arrivals fact from the twelve monthly files and the code lists, check it, write it.

    Fails if a monthly file is missing, if the fact is empty or if any id is
    NULL; a failure leaves earlier output in place. ``labels`` are the staged
    code lists when the caller has them already. ``fmt`` is ``csv`` (with a
    header) or ``parquet``, which lets later queries prune columns. Returns the
    table as it was written.
    """
    raw = tables.arrival_records(spark, input_dir)
    require_monthly_files(raw)
    rows = checked_count(fact_ids(raw), arrival_checks(), "arrivals")
    fact = build_arrivals(raw, labels if labels is not None else load_code_labels(spark, input_dir))
    path = f"{output_dir}/arrivals"
    if fmt == "parquet":
        write_table(fact, path)
        return spark.read.parquet(path), WriteResult("arrivals", rows, path)
    write_csv(fact, path)
    return read_csv(spark, path, FACT_SCHEMA), WriteResult("arrivals", rows, path)


def temperature_etl(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    country: str = DEFAULT_COUNTRY,
    since: datetime.date = DEFAULT_SINCE,
) -> tuple[DataFrame, WriteResult]:
    """Build the US temperature table since 2000, check it and write CSV; returns it as written."""
    temps = build_temperatures(tables.city_temperatures(spark, input_dir), country, since)
    rows = checked_count(temps, temperature_checks(), "temperatures")
    path = f"{output_dir}/temperatures"
    write_csv(temps, path)
    return read_csv(spark, path, TEMPERATURE_SCHEMA), WriteResult("temperatures", rows, path)


def airline_load(spark: SparkSession, input_dir: str, output_dir: str) -> tuple[DataFrame, WriteResult]:
    """Load the airline directory as the five-column airline dimension and write it."""
    airlines = airline_dimension(tables.airline_directory(spark, input_dir))
    rows = checked_count(airlines, airline_checks(), "airlines")
    path = f"{output_dir}/airlines"
    write_table(airlines, path)
    return airlines, WriteResult("airlines", rows, path)


def code_labels_load(spark: SparkSession, input_dir: str, output_dir: str) -> tuple[DataFrame, WriteResult]:
    """Extract the code lists, check them and write them as the lookup table."""
    labels = load_code_labels(spark, input_dir)
    rows = checked_count(labels, label_checks(), "code_labels")
    path = f"{output_dir}/code_labels"
    write_table(labels, path)
    return labels, WriteResult("code_labels", rows, path)


def star_schema_build(spark: SparkSession, input_dir: str, output_dir: str) -> list[WriteResult]:
    """Build, check and write all four tables of the star schema; return what was written."""
    labels, code_lists = code_labels_load(spark, input_dir, output_dir)
    return [
        code_lists,
        arrivals_etl(spark, input_dir, output_dir, labels)[1],
        temperature_etl(spark, input_dir, output_dir)[1],
        airline_load(spark, input_dir, output_dir)[1],
    ]


def write_partitioned_by_month(fact: DataFrame, path: str) -> None:
    """Write the fact partitioned by month, each file ordered by address (NULLs first).

    Rebalancing by month gives each month files of the advisory size and splits a
    busy month over several tasks; sorting each task's rows keeps every written
    file in address order.
    """
    keys = ["month", "address", "id"]
    (
        fact.hint("rebalance", "month")
        .sortWithinPartitions(*keys)
        .write.mode("overwrite")
        .partitionBy("month")
        .parquet(path)
    )


def read_fact_table(spark: SparkSession, path: str, extra: Sequence[str] = ()) -> DataFrame:
    """Read a written fact table back with the fact's columns and types in order."""
    types = dict(part.strip().split(" ", 1) for part in FACT_SCHEMA.split(","))
    df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in FACT_COLUMNS], *extra)


def arrivals_month_replace(
    spark: SparkSession,
    input_dir: str,
    table_path: str,
    files: Iterable[str] | None = None,
) -> DataFrame:
    """Rebuild the rows of the chosen monthly files in a fact written by this job.

    The table is partitioned by source file and written with dynamic partition
    overwrite, so only the chosen files' partitions are replaced; the rows of
    other files stay as they were, and running twice changes nothing. A chosen
    file with no rows left in the input loses its earlier rows. The table is
    created from all files when it does not exist yet.
    """
    chosen = list(files) if files is not None else monthly_file_names()
    raw = tables.arrival_records(spark, input_dir)
    labels = load_code_labels(spark, input_dir)
    if not _table_exists(spark, table_path):
        _write_by_file(build_arrivals(raw, labels, keep=("src_file",)), table_path, "overwrite")
        return read_fact_table(spark, table_path)
    rebuilt = build_arrivals(raw.where(F.col("src_file").isin(chosen)), labels, keep=("src_file",))
    if chosen:
        _write_by_file(rebuilt, table_path, "dynamic")
        present = {r[0] for r in raw.where(F.col("src_file").isin(chosen)).select("src_file").distinct().collect()}
        _empty_partitions(spark, table_path, [f for f in chosen if f not in present])
    return read_fact_table(spark, table_path)


def _empty_partitions(spark: SparkSession, table_path: str, files: list[str]) -> None:
    """Remove the rows of ``files`` from the table: their files vanished from the input.

    A dynamic overwrite only replaces partitions it writes, so an emptied file
    is cleared with a static-partition INSERT OVERWRITE of no rows through a
    temporary external table over the same location (dropping it keeps the data).
    """
    if not files:
        return
    schema = spark.read.parquet(table_path).schema
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name != "src_file")
    data_columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in schema.fields if f.name != "src_file")
    name = f"arrivals_replace_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TABLE {name} ({columns}, src_file STRING) USING parquet PARTITIONED BY (src_file) "
        f"LOCATION '{_sql_text(table_path)}'"
    )
    try:
        for file_name in files:
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION (src_file = :file) SELECT {data_columns} WHERE false",
                args={"file": file_name},
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _sql_text(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def _write_by_file(fact: DataFrame, path: str, mode: str) -> None:
    writer = fact.write.partitionBy("src_file")
    if mode == "dynamic":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    with folders_side_by_side(fact.sparkSession):
        writer.mode("overwrite").parquet(path)


def _table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise


# Fact columns compared last when ranking duplicate records of one id.
_REMAINING_COLUMNS = tuple(c for c in FACT_COLUMNS if c not in ("id", "arrival_date", "departure_date"))


def latest_per_id(rows: DataFrame) -> DataFrame:
    """Reduce rows with a ``file_no`` column to one row per id: the latest record.

    Latest means the highest file number, then the latest arrival and departure
    dates (NULLs lowest), then the least remaining columns in output order
    (NULLs first). Spark keeps each task's first row per id before the one shuffle,
    so an id repeated in a third of all rows does not land whole in one task.
    """
    latest = [F.desc_nulls_last(c) for c in ("file_no", "arrival_date", "departure_date")]
    place = F.row_number().over(Window.partitionBy("id").orderBy(*latest, *map(F.asc_nulls_first, _REMAINING_COLUMNS)))
    return rows.withColumn("place", place).where("place = 1").select(*FACT_COLUMNS, "file_no")


def merge_latest(stored: DataFrame, new: DataFrame, buckets: int | None) -> DataFrame:
    """The latest record per id of a stored table and new rows, which join its ``buckets`` if it has any."""
    return latest_per_id(stored.unionByName(new if buckets is None else new.repartition(buckets, "id")))


def fact_upsert_latest(
    spark: SparkSession,
    input_dir: str,
    table_path: str,
    files: Iterable[str] | None = None,
    earlier: str | None = None,
) -> DataFrame:
    """Upsert monthly files into an id-keyed fact where a later file's record wins; write it.

    ``files`` are all by default. ``earlier`` is the path of the stored table to merge
    them into, if there is one; the merged table goes to ``table_path``, which must be
    a new path, so a failure leaves the stored table as it was. Upserting files one
    by one, in any order, gives the same table as merging them all at once.

    The table is kept in buckets of id, as many as the session had shuffle partitions
    when it was first written. Merging shuffles the new files' rows only.
    """
    raw = tables.arrival_records(spark, input_dir)
    if files is not None:
        raw = raw.where(F.col("src_file").isin(list(files)))
    rows = build_arrivals(raw, load_code_labels(spark, input_dir), keep=("src_file",))
    rows = rows.withColumn("file_no", file_month("src_file")).drop("src_file")
    merged, buckets = latest_per_id(rows), None
    if earlier is not None:
        buckets = bucket_count(spark, earlier, "id")
        merged = merge_latest(read_buckets(spark, earlier, "id"), merged, buckets)
    write_buckets(merged, table_path, "id", buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    return spark.read.parquet(table_path).select(*FACT_COLUMNS)


def write_sorted_temperatures(temperatures: DataFrame, path: str) -> None:
    """Write the temperature table in (month, City) order, City in byte order with NULLs first.

    A global sort range-partitions the rows, so part files follow one another in
    key order and each is sorted inside; the sort itself is spread over tasks.
    """
    temperatures.orderBy(F.asc("month"), F.asc_nulls_first("City")).write.mode("overwrite").parquet(path)
