"""Find exact copies of texts by merging sorted runs of digests in a tree.

Every partition of the table starts with a run: the digests of its texts in order. In
each round FAN_IN neighbouring runs merge into one, which keeps a single row per
digest: how many texts have it, and the one that stays. A merged run is dealt over the
tasks by digest, so no task ever holds a whole run, and a text that fills a third of
the table sends one row per run and not one per copy. Rounds grow with the logarithm
of the number of partitions. All of it is sorting, grouping and joining by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travel_analytics.llm.stages import stored

FAN_IN = 16
#: White space that does not count when texts are compared.
IGNORED = r"[\x20\x09-\x0D]+"
#: monotonically_increasing_id() holds the partition above this bit.
PARTITION_BIT = 33


def digests(docs: DataFrame) -> DataFrame:
    """(row, doc_id, digest, n_bytes, place) per row; the least ``place`` of a group's rows is that of the one that stays."""
    text = F.coalesce(F.col("text"), F.lit(""))
    compared = F.regexp_replace(text, IGNORED, "")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.length(text).alias("chars"), compared.alias("compared"))
    # Rows without an id come last among those of the same length.
    place = F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    return rows.select("row", "doc_id", F.unhex(F.sha2("compared", 256)).alias("digest"), F.octet_length("compared").alias("n_bytes"), place.alias("place"))


def merged_runs(rows: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """(digest, n_bytes, place, n) per distinct text of ``digests`` rows, after merging the runs of all partitions.

    Digests are the same only together with the texts' lengths, in every round.
    """
    run = F.shiftright("row", PARTITION_BIT)
    last = rows.agg(F.max(run)).first()[0] or 0
    merged = rows.select(run.alias("run"), "digest", "n_bytes", "place", F.lit(1).cast("long").alias("n"))
    while True:
        last //= fan_in
        merged = merged.withColumn("run", F.floor(F.col("run") / fan_in)).groupBy("run", "digest", "n_bytes").agg(F.min("place").alias("place"), F.sum("n").alias("n"))
        if not last:
            return merged.drop("run")


def exact_copies(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when nothing but ASCII white space tells them apart; ``text_sha256``
    is the digest of what is left without it. Of equal texts the longest original stays
    (in characters), of those the one with the least doc_id; ``keep_id`` names it. A null
    text counts as empty. Repeated rows are copies of each other, of which one is
    ``kept``. Rows without a doc_id take part and stay only where no other is as long.
    Other columns are left out.
    """
    rows = stored(digests(docs))
    # Texts without a copy need no partner, so the smaller side of the join holds the repeated ones only.
    groups = merged_runs(rows, fan_in).where("n > 1").select("digest", "n_bytes", F.col("place").alias("stays"), "n")
    alone = F.col("n").isNull()
    return rows.join(groups, ["digest", "n_bytes"], "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("stays.doc_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("stays.row") == F.col("row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
