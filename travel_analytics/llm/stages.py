"""Stored results between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from travel_analytics.operators.staging import ensure_checkpoint_dir

#: Shuffle files go when the step ends. What Spark infers about the rows is not kept with
#: them: in loops over stored results it would multiply and slow down planning.
SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", "spark.sql.constraintPropagation.enabled": "false"}


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, with its shuffle files deleted at once.

    Later steps read the stored rows, so a lost executor costs no earlier step, and
    the disk never holds the shuffles of two steps together.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    before = {key: spark.conf.get(key) for key in SETTINGS}
    try:
        for key, value in SETTINGS.items():
            spark.conf.set(key, value)
        return df.select("*").checkpoint()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
