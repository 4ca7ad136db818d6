"""Walks over a functional graph (every node has at most one successor).

:func:`follow_links` answers, for every node, where a walk along the successor
links stops and after how many moves, using pointer doubling: each round composes
every node's jump with the jump of its target, so ``k`` rounds cover ``2**k``
moves. The number of rounds is logarithmic in the node count, and each round is one
equi-join of two node-sized DataFrames, so no chain is ever walked inside one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage as _cut


def _double(jumps: DataFrame, rounds: int) -> DataFrame:
    """Compose ``(node, target, dist, low)`` jumps with themselves ``rounds`` times.

    ``target`` is where ``dist`` counted moves lead; a node whose walk must stop
    points at itself with distance 0. ``low`` is the smallest node id passed.
    """
    for _ in range(rounds):
        nxt = jumps.select(
            F.col("node").alias("__t"),
            F.col("target").alias("__t2"),
            F.col("dist").alias("__d2"),
            F.col("low").alias("__l2"),
        )
        jumps = _cut(
            jumps.join(nxt, F.col("target") == F.col("__t"), "left").select(
                "node",
                F.coalesce("__t2", "target").alias("target"),
                (F.col("dist") + F.coalesce("__d2", F.lit(0))).alias("dist"),
                F.least("low", F.coalesce("__l2", "low")).alias("low"),
            )
        )
    return jumps


def follow_links(edges: DataFrame, node: str, link: str) -> DataFrame:
    """For every row of ``edges`` (one per node), follow ``link`` to other nodes.

    A move is made while the next node is a known node not yet visited on this
    walk. Returns ``node, root, steps``:

    * the walk ends at a node whose link is null or unknown: ``root`` is that node;
    * the walk would re-enter a visited node (a cycle): ``root`` is the smallest
      node id on the cycle.

    ``steps`` counts the moves made. For a cycle reached after ``t`` moves with
    ``c`` nodes, the walk visits ``t + c`` distinct nodes, so ``steps = t + c - 1``.
    """
    nodes = edges.select(F.col(node).alias("node"), F.col(link).alias("link")).dropDuplicates(
        ["node"]
    )
    known = nodes.select(F.col("node").alias("__k"))
    succ = nodes.join(known, F.col("link") == F.col("__k"), "left").select(
        "node", F.col("__k").alias("next")
    )
    n = max(1, succ.count())
    rounds = max(1, math.ceil(math.log2(n + 1)))

    # phase 1: walk 2**rounds >= n moves; a stop is a self-link with distance 0
    first = succ.select(
        "node",
        F.coalesce("next", "node").alias("target"),
        F.when(F.col("next").isNull(), 0).otherwise(1).alias("dist"),
        F.least("node", F.coalesce("next", "node")).alias("low"),
    )
    far = _double(first, rounds)
    ends = succ.where(F.col("next").isNull()).select(F.col("node").alias("__end"))
    far = far.join(ends, F.col("target") == F.col("__end"), "left").withColumn(
        "on_chain", F.col("__end").isNotNull()
    )

    # nodes on cycles: where walks that never stop end up after >= n moves
    cyc = (
        far.where(~F.col("on_chain"))
        .select(F.col("target").alias("cnode"))
        .distinct()
    )
    # every cycle node passed through its whole cycle, so "low" is the cycle minimum
    cyc = cyc.join(
        far.select(F.col("node").alias("cnode"), F.col("low").alias("cycle_min")), "cnode"
    )
    cyc_len = cyc.groupBy("cycle_min").agg(F.count(F.lit(1)).alias("cycle_len"))
    cyc = _cut(cyc.join(cyc_len, "cycle_min"))

    # phase 2: distance from each node to the first cycle node on its walk
    on_cycle = cyc.select(F.col("cnode").alias("__c"))
    second = (
        succ.join(on_cycle, F.col("node") == F.col("__c"), "left")
        .select(
            "node",
            F.when(F.col("__c").isNotNull() | F.col("next").isNull(), F.col("node"))
            .otherwise(F.col("next"))
            .alias("target"),
            F.when(F.col("__c").isNotNull() | F.col("next").isNull(), 0).otherwise(1).alias("dist"),
            F.col("node").alias("low"),
        )
    )
    tail = _double(second, rounds)
    entry = cyc.select(F.col("cnode").alias("target"), "cycle_min", "cycle_len")
    out = (
        far.select("node", "on_chain", F.col("target").alias("chain_end"), F.col("dist").alias("chain_dist"))
        .join(tail.select("node", F.col("target").alias("entry"), F.col("dist").alias("tail_len")), "node")
        .join(entry.withColumnRenamed("target", "entry"), "entry", "left")
    )
    return out.select(
        F.col("node"),
        F.when(F.col("on_chain"), F.col("chain_end")).otherwise(F.col("cycle_min")).alias("root"),
        F.when(F.col("on_chain"), F.col("chain_dist"))
        .otherwise(F.col("tail_len") + F.col("cycle_len") - 1)
        .cast("int")
        .alias("steps"),
    )
