"""Staging of intermediate results in the cluster's shared checkpoint folder.

Jobs that reuse a result (a grand total and the groups it divides, a fact that
is checked and then written) stage it once with a reliable checkpoint instead of
recomputing its lineage. The folder is the one the cluster names in
``spark.checkpoint.dir``; it must be shared storage, since executors can be lost
and their local disks with them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


class MissingSharedFolder(RuntimeError):
    """The session names no shared folder in spark.checkpoint.dir."""


def shared_folder(spark: SparkSession) -> str:
    """The shared folder for staging and job outputs.

    ``spark.checkpoint.dir`` when the session names one, else the context's
    checkpoint directory if one was set. When neither is set, a folder under the
    session's warehouse directory (shared storage on a cluster by convention) is
    taken and made the context's checkpoint directory.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise MissingSharedFolder("set spark.checkpoint.dir to a folder on shared storage")
        path = warehouse.rstrip("/") + "/_travel_analytics_checkpoints"
        spark.sparkContext.setCheckpointDir(path)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext's checkpoint directory at the shared folder."""
    path = shared_folder(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique path under the shared folder for one run's outputs."""
    return os.path.join(shared_folder(spark), "travel_analytics", *parts, uuid.uuid4().hex)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Give the session one other setting for a while, then its own again."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def stage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint and return the staged copy."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
