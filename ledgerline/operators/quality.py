"""Key checks that stand in for database constraints.

Parquet tables enforce no keys, so loads check them as jobs and refuse to write
on any violation. Every check is a grouped aggregate or an anti join: partial
aggregation runs before the shuffle and nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_text(keys: Sequence[str]) -> Column:
    """A key as text, parts joined by ``':'`` (null parts are skipped)."""
    return F.concat_ws(":", *[F.col(k).cast("string") for k in keys])


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Non-null keys held by two or more rows: ``violation, key_value, rows``."""
    keys = list(keys)
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    return (
        df.where(complete)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit("duplicate_key").alias("violation"), key_text(keys).alias("key_value"), "rows")
    )


def null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows with a null key part, grouped by key: ``violation, key_value, rows``."""
    keys = list(keys)
    incomplete = F.lit(False)
    for k in keys:
        incomplete = incomplete | F.col(k).isNull()
    return (
        df.where(incomplete)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("null_key").alias("violation"), key_text(keys).alias("key_value"), "rows")
    )


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All primary-key violations of ``df``: duplicate and null keys."""
    return duplicate_keys(df, keys).unionByName(null_keys(df, keys))


def check_foreign_key(
    child: DataFrame, parent: DataFrame, keys: Sequence[str], parent_keys: Sequence[str] | None = None
) -> DataFrame:
    """Child rows whose complete key has no parent row (null keys pass, as in SQL)."""
    keys = list(keys)
    parent_keys = list(parent_keys or keys)
    present = parent.select([F.col(p).alias(k) for p, k in zip(parent_keys, keys)]).distinct()
    return child.dropna(subset=keys).join(present, keys, "left_anti")
