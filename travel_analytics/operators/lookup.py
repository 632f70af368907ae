"""Lookups of small dimension tables from large fact tables.

A lookup is broadcast only after its row count has been checked against a bound;
above it the join is left to a shuffle, where adaptive execution can still split
skewed keys. Code lists and the airline directory are small, so in practice every
decode below is a broadcast hash join inside the fact's scan stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped whole to every task.
MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def one_row_per_key(lookup: DataFrame, key: str, *, broadcast: bool) -> DataFrame:
    """``lookup``, broadcast if asked to, in a form that shows Spark its keys are unique.

    Only then does Spark leave out the join when no decoded column is used. A lookup
    that is broadcast is small, so one task can hold it and nothing is shuffled.
    """
    return F.broadcast(lookup.coalesce(1).dropDuplicates([key])) if broadcast else lookup.dropDuplicates([key])


def decode_codes(
    df: DataFrame,
    lookups: Sequence[tuple[str, Column, str]],
    labels: DataFrame,
    *,
    broadcast: bool = True,
) -> tuple[DataFrame, dict[str, Column]]:
    """Join ``df`` once per decoded column to the code list it needs.

    ``lookups`` holds ``(section, key, out)``: ``out`` is the label of ``key`` in
    code list ``section`` of ``labels(section, code, label)``, or ``key`` itself
    when unmapped (NULL stays NULL). Each join matches the key to the code
    directly, so a record pays for one hash probe per column and builds no
    composite key; each code list is a separate small broadcast. Returns the
    joined DataFrame and the decoded columns as expressions over it, for the
    caller's single final projection.
    """
    decoded: dict[str, Column] = {}
    for section, key, out in lookups:
        right = labels.where(F.col("section") == section).select(
            F.col("code").alias(f"__{out}_code"), F.col("label").alias(f"__{out}_label")
        )
        right = one_row_per_key(right, f"__{out}_code", broadcast=broadcast)
        df = df.join(right, key == F.col(f"__{out}_code"), "left")
        decoded[out] = F.coalesce(F.col(f"__{out}_label"), key)
    return df, decoded


def decode_numeric_codes(
    df: DataFrame,
    lookups: Sequence[tuple[str, Column, str]],
    labels: DataFrame,
    *,
    broadcast: bool = True,
) -> tuple[DataFrame, dict[str, Column]]:
    """Decode integer codes, joining on integers instead of integer text.

    ``lookups`` holds ``(section, key, out)`` with an int ``key``. Only codes
    written as canonical integer text ('101', not '0101' or '+101') can equal an
    integer rendered as text, so those are the codes kept and joined as ints:
    the result equals matching the key's text exactly, without building text on
    every record. ``out`` is the label, or the key as text when unmapped.
    """
    decoded: dict[str, Column] = {}
    canonical = F.col("code").try_cast("int").cast("string") == F.col("code")
    for section, key, out in lookups:
        right = labels.where((F.col("section") == section) & canonical).select(
            F.col("code").cast("int").alias(f"__{out}_code"), F.col("label").alias(f"__{out}_label")
        )
        right = one_row_per_key(right, f"__{out}_code", broadcast=broadcast)
        df = df.join(right, key == F.col(f"__{out}_code"), "left")
        decoded[out] = F.coalesce(F.col(f"__{out}_label"), key.cast("string"))
    return df, decoded
