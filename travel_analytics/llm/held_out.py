"""The split between rows that models learn from and rows kept to judge them, and bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of all documents, by a checksum of the id; a null id is held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(True))


def sample_per_class(rows: DataFrame, label: str, most: int) -> tuple[DataFrame, dict]:
    """About ``most`` rows of each class, chosen by a hash of doc_id, and all rows' number by class."""
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    wanted = F.lit(False)
    for value, n in counts.items():
        wanted = wanted | ((F.col(label) == F.lit(value)) & (place < most / n))
    return rows.where(wanted), counts
