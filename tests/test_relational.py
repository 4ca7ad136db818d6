"""Skew-free ranking and running sums against brute-force per-group loops."""

import random

from pyspark.sql import functions as F

from ledgerline.operators.relational import (
    distinct_by_key,
    global_row_number,
    rank_within_groups,
    running_sum_within_groups,
)


def skewed_rows(seed, n=3000):
    """Rows where group 'hot' holds about a third of all rows; keys are unique."""
    rng = random.Random(seed)
    keys = rng.sample(range(1, 50 * n), n)
    rows = []
    for k in keys:
        g = "hot" if rng.random() < 0.34 else rng.choice(["a", "b", "c", None])
        rows.append((g, k, rng.randint(-5, 9)))
    return rows


def test_running_sum_matches_loop(spark):
    rows = skewed_rows(1)
    df = spark.createDataFrame(rows, "g string, k long, v long").repartition(7)
    got = {
        (r.g, r.k): r.total
        for r in running_sum_within_groups(df, "g", ["k"], "v", "total").collect()
    }
    want, acc = {}, {}
    for g, k, v in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1])):
        acc[g] = acc.get(g, 0) + v
        want[(g, k)] = acc[g]
    assert got == want


def test_rank_within_groups_matches_loop(spark):
    rows = [r for r in skewed_rows(2) if r[0] is not None]
    df = spark.createDataFrame(rows, "g string, k long, v long")
    got = {(r.g, r.k): r.rank for r in rank_within_groups(df, "g", "k", 97).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        for i, k in enumerate(sorted(r[1] for r in rows if r[0] == g), start=1):
            want[(g, k)] = i
    assert got == want


def test_global_row_number_is_a_permutation_in_order(spark):
    rows = skewed_rows(3)
    df = spark.createDataFrame(rows, "g string, k long, v long")
    got = sorted((r.position, r.k) for r in global_row_number(df, ["k"]).collect())
    assert [p for p, _ in got] == list(range(1, len(rows) + 1))
    assert [k for _, k in got] == sorted(r[1] for r in rows)


def test_distinct_rows_stay_in_all_shuffle_partitions(spark):
    rows = spark.range(4000).select((F.col("id") % 1000).alias("order_id"), (F.col("id") % 2000).alias("line_id"))
    found = distinct_by_key(rows, "order_id").withColumn("part", F.spark_partition_id()).collect()
    assert len(found) == 2000
    assert len({r.part for r in found}) == int(spark.conf.get("spark.sql.shuffle.partitions"))
