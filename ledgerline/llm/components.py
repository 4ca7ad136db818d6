"""Connected components of an undirected graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import written


def roots(parents: DataFrame) -> DataFrame:
    """Follow ``parents`` (node, label), where labels never exceed their node, to the end.
    Each round doubles the distance covered."""
    while True:
        ahead = parents.select(F.col("node").alias("named"), F.col("label").alias("further"))
        moved = written(
            parents.join(ahead, F.col("label") == F.col("named")).select("node", "label", "further")
        )
        parents = moved.select("node", F.col("further").alias("label"))
        if moved.where("further < label").isEmpty():
            return parents


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is known by its
    smallest node.

    In each round every node points to its smallest neighbour or itself, the nodes of each
    tree that results become one, and links within a tree disappear. Few links are left
    after the first round, and none at the end.
    """
    pair = F.struct(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).alias("pair")
    links = written(links.where("a != b").select(pair).distinct().select("pair.*"))
    found = None
    while found is None or not links.isEmpty():
        ends = F.array(
            F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
            F.struct(F.col("b").alias("node"), F.col("a").alias("other")),
        )
        nearest = links.select(F.inline(ends)).groupBy("node").agg(F.min("other").alias("other"))
        tree = roots(written(nearest.select("node", F.least("node", "other").alias("label"))))
        one, two = (tree.select(F.col("node").alias(f"at_{c}"), F.col("label").alias(f"of_{c}")) for c in "ab")
        links = (
            links.join(one, F.col("a") == F.col("at_a"))
            .join(two, F.col("b") == F.col("at_b"))
            .select(F.col("of_a").alias("a"), F.col("of_b").alias("b"))
        )
        links = written(links.where("a != b").select(pair).distinct().select("pair.*"))
        if found is None:
            found = tree
        else:
            later = tree.select(F.col("node").alias("named"), F.col("label").alias("further"))
            found = written(
                found.join(later, F.col("label") == F.col("named"), "left").select(
                    "node", F.coalesce("further", "label").alias("label")
                )
            )
    return found.withColumnRenamed("label", "component")
