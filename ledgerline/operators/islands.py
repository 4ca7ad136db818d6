"""Gaps and islands over calendar days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_day_islands(
    df: DataFrame, keys: Sequence[str], day: str
) -> DataFrame:
    """Merge the distinct days of each key into maximal runs of consecutive days.

    Every day ``d`` is the span ``[d, d + 1)``; touching spans merge. Returns
    ``keys..., start_day, end_day`` (exclusive: last day plus one) and ``days``.

    The rows are first reduced to distinct (key, day) pairs, so a key's window
    partition is bounded by the number of calendar days in the data rather than by
    its number of rows; a very active key therefore cannot blow up one task. Within a
    key, ``day - row_number`` is constant along a run, which labels the islands.
    """
    keys = list(keys)
    days = df.select(*keys, F.col(day).alias("__day")).where(F.col("__day").isNotNull()).distinct()
    w = Window.partitionBy(*keys).orderBy("__day")
    labelled = days.withColumn("__island", F.date_sub("__day", F.row_number().over(w)))
    return labelled.groupBy(*keys, "__island").agg(
        F.min("__day").alias("start_day"),
        F.date_add(F.max("__day"), 1).alias("end_day"),
        F.count(F.lit(1)).cast("int").alias("days"),
    ).drop("__island")
