"""Data-quality checks that guard a table before it is written.

All checks of one table are evaluated together in a single aggregate, so a gate
costs one pass over the data; the counts come back as one small row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class QualityCheckFailed(RuntimeError):
    """A table failed a check and must not be written."""


@dataclass(frozen=True)
class Check:
    """A named check: ``violations`` is an aggregate counting violating rows."""

    name: str
    violations: Column
    message: str


def non_empty() -> Check:
    return Check("non_empty", F.when(F.count(F.lit(1)) == 0, 1).otherwise(0).cast("long"), "the table has no rows")


def key_not_null(key: str) -> Check:
    return Check("key_not_null", F.count_if(F.col(key).isNull()).cast("long"), f"some rows have a NULL {key}")


def at_most(column: str, high: int, name: str | None = None) -> Check:
    """Rows whose ``column`` exceeds ``high``; NULL and low values pass."""
    return Check(
        name or f"{column}_at_most_{high}",
        F.count_if(F.col(column) > high).cast("long"),
        f"some rows have {column} above {high}",
    )


def evaluate(df: DataFrame, checks: Sequence[Check]) -> dict[str, int]:
    """Violation count of every check, from one aggregate over ``df``."""
    row = df.agg(*[c.violations.alias(f"c{i}") for i, c in enumerate(checks)]).first()
    return {c.name: int(row[f"c{i}"]) for i, c in enumerate(checks)}


def enforce(df: DataFrame, checks: Sequence[Check], target: str = "table") -> dict[str, int]:
    """Raise QualityCheckFailed if any check has violations; return the counts otherwise."""
    counts = evaluate(df, checks)
    failed = [c for c in checks if counts[c.name]]
    if failed:
        detail = "; ".join(f"{c.name}: {c.message} ({counts[c.name]})" for c in failed)
        raise QualityCheckFailed(f"{target} failed its checks: {detail}")
    return counts


def violations_table(df: DataFrame, target: str, checks: Sequence[Check]) -> DataFrame:
    """One row per check: ``(target, check, violations, passed)``, from one aggregate."""
    entries = [
        F.struct(F.lit(target).alias("target"), F.lit(c.name).alias("check"), c.violations.alias("violations"))
        for c in checks
    ]
    return (
        df.agg(F.array(*entries).alias("checks"))
        .select(F.inline("checks"))
        .withColumn("passed", F.col("violations") == 0)
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str], count: str = "occurrences") -> DataFrame:
    """Key values held by two or more rows, with how many; NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count)).where(F.col(count) > 1)
