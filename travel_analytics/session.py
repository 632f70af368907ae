"""Session settings for large runs.

The library takes the caller's session as it is; these are the settings it is
designed for at full scale. Shuffles in the queries are small (they follow
partial aggregation), but the partitioned write, the upsert merge and the
duplicate audits move the whole fact, so shuffle partitions are sized from the
input volume and adaptive execution coalesces the small ones and splits skewed
ones.
"""

from __future__ import annotations

import math

MIB = 1024 * 1024

# Bytes a shuffle partition or an input split aims to hold: large enough for
# efficient I/O, small enough to sort and aggregate in executor memory.
TARGET_PARTITION_BYTES = 256 * MIB


def cluster_settings(input_bytes: int, target_partition_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Spark settings for a run over ``input_bytes`` of raw input."""
    partitions = max(200, math.ceil(input_bytes / target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        # Day numbers become dates and, in the streams, event times at UTC midnight.
        "spark.sql.session.timeZone": "UTC",
    }


def apply_settings(spark, settings: dict[str, str]) -> None:
    """Set runtime SQL settings on a session."""
    for key, value in settings.items():
        spark.conf.set(key, value)
