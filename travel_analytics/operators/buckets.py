"""Tables kept in buckets of a key, so that a merge moves only the new rows.

Equal keys of a bucketed table lie in one file group, which Spark reads as if it had
just been shuffled by the key. A table names its number of buckets in the metadata of
its key column: a path is all that a later run needs, with or without a shared catalog.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = "buckets"


@contextmanager
def _table_name(spark: SparkSession) -> Iterator[str]:
    """A name in the catalog for one statement; the files of a table at a path outlive it."""
    name = f"bucketed_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def bucket_count(spark: SparkSession, path: str, key: str) -> int | None:
    """The number of buckets of the table at ``path``, or None if it has none.

    A plain copy of a bucketed table keeps the metadata but not the buckets, which file names show.
    """
    rows = spark.read.parquet(path)
    if not all(re.search(r"_\d{5,}\.[^/]*$", name) for name in rows.inputFiles()):
        return None
    return rows.schema[key].metadata.get(BUCKETS)


def write_buckets(rows: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write a new Parquet table in ``buckets`` buckets of ``key``; fails where ``path`` holds files.

    Rows partitioned by ``key`` into as many partitions give one file per bucket.
    """
    named = rows.withColumn(key, F.col(key).alias(key, metadata={BUCKETS: buckets}))
    with _table_name(rows.sparkSession) as name:
        named.write.bucketBy(buckets, key).option("path", path).saveAsTable(name)


def read_buckets(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Read a table of ``write_buckets``; grouping it by ``key`` needs no shuffle. Other Parquet tables are read as they are."""
    rows, buckets = spark.read.parquet(path), bucket_count(spark, path, key)
    if buckets is None:
        return rows
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _table_name(spark) as name:
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{location}'")
        return spark.table(name)
