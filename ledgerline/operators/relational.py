"""Relational building blocks that are more than one Spark call.

* :func:`distinct_by_key` drops exact copies of rows that share a unique key.
* :func:`not_in_anti_join` keeps SQL ``NOT IN`` semantics (one NULL in the subquery
  empties the result) without forcing a broadcast of the subquery.
* :func:`exists_flag` marks each row by whether a key exists elsewhere.
* :func:`top_n` keeps the first ``n`` rows of an order with a 1-based position.
* :func:`global_row_number` numbers a whole table in an order without pulling it
  into one partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage


# So many order lines take a few hundred MB in the task that de-duplicates, sorts and joins them.
ROWS_PER_TASK = 500_000


def tasks_for(df: DataFrame) -> int:
    """The number of partitions to deal the rows of ``df`` to: the session's number of shuffle
    partitions, or more where a task would get over ``ROWS_PER_TASK`` rows. Counts ``df``, which
    is cheap for a stored table."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // ROWS_PER_TASK))


def distinct_by_key(
    df: DataFrame, cluster_by: Sequence[str] | str | None = None, tasks: int | None = None
) -> DataFrame:
    """Drop exact repeated rows.

    With ``cluster_by``, rows are first hash-partitioned on those columns, so a later
    aggregation or join on the same columns reuses the partitioning and the
    de-duplication costs no extra shuffle. Exact copies always share the cluster
    columns, so de-duplicating inside each partition is complete.

    The number of partitions (``tasks``, by default :func:`tasks_for` the rows) is named
    explicitly, which keeps adaptive execution from merging them: it goes by compressed bytes,
    and narrow rows take many times that in the memory of the task that holds them for
    de-duplication and joins.
    """
    if cluster_by:
        cols = [cluster_by] if isinstance(cluster_by, str) else list(cluster_by)
        df = df.repartition(tasks or tasks_for(df), *cols)
    return df.distinct()


def not_in_anti_join(
    df: DataFrame, column: str, subquery: DataFrame, sub_column: str | None = None
) -> DataFrame:
    """Rows of ``df`` whose ``column`` is ``NOT IN`` the values of ``subquery``.

    Three-valued logic as in SQL: when the subquery holds a NULL no row survives, and
    a NULL in ``column`` survives only when the subquery is empty. The anti join is an
    ordinary shuffled (or adaptively broadcast) join; the two guards are one-row
    scalar subqueries, so nothing is broadcast that grows with the data.
    """
    sub_column = sub_column or column
    keys = subquery.select(F.col(sub_column).alias("__key"))
    stats = keys.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("__key").isNull()).alias("nulls")
    )
    sub_has_null = stats.select(F.col("nulls") > 0).scalar()
    sub_is_empty = stats.select(F.col("n") == 0).scalar()
    kept = df.join(
        keys.where(F.col("__key").isNotNull()).distinct(),
        F.col(column) == F.col("__key"),
        "left_anti",
    )
    return kept.where(~sub_has_null & (F.col(column).isNotNull() | sub_is_empty))


def exists_flag(
    df: DataFrame, other: DataFrame, on: Sequence[str] | str, name: str = "exists"
) -> DataFrame:
    """Add a boolean column ``name``: does the row's key occur in ``other``?

    ``other`` is reduced to its distinct keys before the join, so the join never
    multiplies rows.
    """
    keys = [on] if isinstance(on, str) else list(on)
    marker = other.select(*keys).distinct().withColumn(name, F.lit(True))
    return df.join(marker, keys, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def top_n(df: DataFrame, order: Sequence[Column], n: int, position: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``position`` column.

    ``order`` must end in a unique key so ties are settled. The limit runs as a
    distributed top-k (``TakeOrderedAndProject``); only the ``n`` survivors are
    numbered.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def global_row_number(
    df: DataFrame, order: Sequence[str], name: str = "position"
) -> DataFrame:
    """Number every row of ``df`` 1, 2, ... in ``order`` (ascending, nulls first,
    which must make a total order).

    A plain ``row_number().over(Window.orderBy(...))`` moves the whole table into
    one task. Instead the rows are range-partitioned and sorted inside each
    partition; every row gets its ordinal inside its partition, a tiny per-partition
    count table is turned into offsets, and each row adds its partition's offset.
    The numbered rows are checkpointed when the session names a checkpoint folder,
    so both passes see the same partitioning even if an executor is lost.
    """
    cols = list(order)
    ranged = df.repartitionByRange(*cols).sortWithinPartitions(*cols)
    tagged = ranged.withColumn("__part", F.spark_partition_id()).withColumn(
        "__mid", F.monotonically_increasing_id()
    )
    tagged = cut_lineage(tagged)
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part")) - F.col("__n")).alias("__offset"),
    )
    # one row per partition: bounded by the shuffle partition count, not by the data
    numbered = tagged.join(F.broadcast(offsets), "__part")
    local = F.col("__mid") - F.shiftleft(F.col("__part").cast("long"), 33)
    return numbered.withColumn(name, F.col("__offset") + local + 1).drop(
        "__part", "__mid", "__offset"
    )


def rank_within_groups(
    df: DataFrame, group: str, key: str, bucket_width: int, name: str = "rank"
) -> DataFrame:
    """1-based rank of each row inside its ``group`` (never null) by a unique
    integer ``key``.

    A window over each group would put a group holding a third of all rows into
    one task. Instead keys are cut into buckets of ``bucket_width`` consecutive
    values: a small (group, bucket) count table gives each bucket's offset inside
    its group, and rows are numbered only inside their (group, bucket), which holds
    at most ``bucket_width`` rows. The result is deterministic, so it needs no
    checkpoint to be recomputed consistently.
    """
    bucketed = df.withColumn("__b", F.floor(F.col(key) / bucket_width).cast("long"))
    counts = bucketed.groupBy(group, "__b").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(group).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        group, "__b", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off")
    )
    inner = Window.partitionBy(group, "__b").orderBy(key)
    return (
        bucketed.withColumn("__r", F.row_number().over(inner))
        .join(offsets, [group, "__b"])
        .withColumn(name, F.col("__off") + F.col("__r"))
        .drop("__b", "__r", "__off")
    )


def dealt_in_order(df: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Range-partition rows on (group, order), so a large group spans several partitions,
    and add each row's partition as ``__part``. The rows are checkpointed, so every later
    use sees the same partitions even if an executor is lost."""
    return cut_lineage(
        df.repartitionByRange(group, *order).withColumn("__part", F.spark_partition_id())
    )


def running_sums(
    dealt: DataFrame, group: str, order: Sequence[str], sums: Mapping[str, Column]
) -> DataFrame:
    """Add, for every ``name: value`` of ``sums``, the sum of ``value`` over the rows of
    the row's ``group`` up to and including the row, in ``order``.

    ``dealt`` comes from :func:`dealt_in_order`, or is any part of its rows. A window per
    group would put a group holding a third of all rows into one task. Instead each
    partition sums its own stretch of every group, and a small (group, partition) table
    of stretch totals gives each stretch its offset.
    """
    stretch = Window.partitionBy("__part", group).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    summed = dealt.withColumns({f"__local_{n}": F.sum(v).over(stretch) for n, v in sums.items()})
    totals = dealt.groupBy(F.col(group).alias("__g"), F.col("__part").alias("__p")).agg(
        *[F.sum(v).alias(f"__total_{n}") for n, v in sums.items()]
    )
    before = Window.partitionBy("__g").orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "__g",
        "__p",
        *[
            F.coalesce(F.sum(f"__total_{n}").over(before), F.lit(0)).alias(f"__before_{n}")
            for n in sums
        ],
    )
    joined = summed.join(
        offsets, F.col(group).eqNullSafe(F.col("__g")) & (F.col("__part") == F.col("__p"))
    )
    return joined.select(
        *[F.col(c) for c in dealt.columns],
        *[(F.col(f"__before_{n}") + F.col(f"__local_{n}")).alias(n) for n in sums],
    )


def running_sum_within_groups(
    df: DataFrame, group: str, order: Sequence[str], value: str, name: str = "running"
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the row's ``group`` up to
    and including the row, in ``order`` (ties are summed in an arbitrary order), with no
    group's rows in one task (see :func:`running_sums`)."""
    dealt = dealt_in_order(df, group, order)
    return running_sums(dealt, group, order, {name: F.col(value)}).drop("__part")
