"""Nearest neighbours through an inverted multi-index.

Both halves of a vector are quantised separately with k centroids each, so k * k cells
divide the space at the cost of two small codebooks. A query visits cells in ascending
order of summed distance to its own halves (a heap walks over pairs of centroids) until
they hold enough entries, and the entries found are ranked by exact distance.

Entries are stored by their first centroid, in blocks of bounded size; a query goes to
the blocks of the centroids it visits and brings the best entries of each back.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.batches import table_of, written

BLOCK_ROWS = 4096


def usable(vector: Column) -> Column:
    """Neither null nor zero, and without null or non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    cross = points @ centres.T
    return (points**2).sum(axis=1)[:, None] - 2 * cross + (centres**2).sum(axis=1)


def codebook(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Up to ``k`` centroids by k-means, started from evenly spaced points of the sample."""
    distinct = np.unique(points, axis=0)
    centres = distinct[np.linspace(0, len(distinct) - 1, min(k, len(distinct))).astype(int)]
    for _ in range(rounds):
        nearest = squared_distances(points, centres).argmin(axis=1)
        size = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres


def cells_by_distance(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of centroids in ascending order of summed distance (the multi-sequence walk)."""
    a, b = first.argsort(kind="stable"), second.argsort(kind="stable")
    heap, seen = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(a[i]), int(b[j])
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(heap, (first[a[x]] + second[b[y]], x, y))


def nearest(
    vectors: DataFrame,
    queries: Column,
    k: int = 10,
    centroids: int = 64,
    share: float = 0.45,
    sample: int = 20_000,
) -> DataFrame:
    """The ``k`` nearest other rows of ``vectors`` (vec_id, embedding) to each row where
    ``queries`` holds: query_id, rank, vec_id, score (Euclidean distance).

    Ties go to the smaller vec_id. Codebooks are learned from about ``sample`` vectors, all
    vectors are indexed, and each query visits cells until they hold ``share`` of all entries.
    Data without structure needs a large share: on isotropic clusters in 64 dimensions 0.45
    finds 95 in 100 true neighbours; data with structure needs far less.
    Vectors that are null, zero or not finite, or whose length is not the most common one,
    take no part. Repeated rows are separate candidates, but none of a query's own id.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    lengths = rows.groupBy(F.size("embedding").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), "length").first()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if common is None:
        return empty
    rows = rows.where(F.size("embedding") == common["length"]).select(
        F.col("vec_id").cast("long"), "embedding", F.coalesce(queries, F.lit(False)).alias("asks")
    )
    half = common["length"] // 2
    total = lengths.agg(F.sum("count")).first()[0]
    draw = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) / float(1 << 30)
    drawn = rows.where(draw < sample / total).orderBy("vec_id").select("embedding").toArrow()
    if not len(drawn):
        drawn = rows.orderBy("vec_id").limit(sample).select("embedding").toArrow()
    points = matrix(drawn.column("embedding"))
    books = spark.sparkContext.broadcast(
        (codebook(points[:, :half], centroids), codebook(points[:, half:], centroids))
    )

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = books.value
        for batch in batches:
            if not batch.num_rows:
                continue
            points = matrix(batch.column("embedding"))
            cells = [
                pa.array(squared_distances(part, book).argmin(axis=1), pa.int32())
                for part, book in ((points[:, :half], one), (points[:, half:], two))
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *cells], names=[*batch.schema.names, "first", "second"]
            )

    kind = rows.schema["embedding"].dataType.simpleString()
    entries = written(
        rows.mapInArrow(assign, f"vec_id long, embedding {kind}, asks boolean, first int, second int")
    )
    sizes = np.zeros((centroids, centroids), np.int64)  # at most this many rows come back
    for r in entries.groupBy("first", "second").count().collect():
        sizes[r["first"], r["second"]] = r["count"]

    candidates = max(k, int(share * sizes.sum()))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = books.value
        for batch in batches:
            if not batch.num_rows:
                continue
            points = matrix(batch.column("embedding"))
            near = squared_distances(points[:, :half], one), squared_distances(points[:, half:], two)
            out = []
            for q, vector in enumerate(batch.column("embedding").to_pylist()):
                reached, lists = 0, {}
                for i, j in cells_by_distance(near[0][q], near[1][q]):
                    if sizes[i, j]:
                        lists.setdefault(i, []).append(j)
                        reached += int(sizes[i, j])
                    if reached > candidates:
                        break
                out += [(batch.column("vec_id")[q].as_py(), vector, i, js) for i, js in lists.items()]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(column, kind)
                    for column, kind in zip(
                        zip(*out, strict=True),
                        (pa.int64(), batch.schema.field("embedding").type, pa.int32(), pa.list_(pa.int32())),
                        strict=True,
                    )
                ],
                names=["query_id", "query", "first", "visited"],
            )

    asked = written(
        entries.where("asks")
        .select("vec_id", "embedding")
        .mapInArrow(visit, f"query_id long, query {kind}, first int, visited array<int>")
    )

    # Both sides of a centroid are cut into blocks, and every pair of blocks meets once.
    def block_counts(df: DataFrame) -> dict[int, int]:
        return {r["first"]: -(-r["count"] // BLOCK_ROWS) for r in df.groupBy("first").count().collect()}

    def among(counts: dict[int, int]) -> Column:
        pairs = [F.lit(x) for pair in counts.items() for x in pair]
        return F.coalesce(F.create_map(*pairs)[F.col("first")], F.lit(1)) if pairs else F.lit(1)

    entry_blocks, query_blocks = among(block_counts(entries)), among(block_counts(asked))

    def own_block(column: str, blocks: Column) -> Column:
        return F.pmod(F.xxhash64(column), blocks).cast("int")

    def all_blocks(blocks: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), blocks - 1))

    keys = ["first", "block", "query_block"]
    stored = entries.select(
        "vec_id", "embedding", "first", "second", own_block("vec_id", entry_blocks).alias("block"),
        all_blocks(query_blocks).alias("query_block"),
    )
    sent = asked.select(
        "query_id", "query", "visited", "first", all_blocks(entry_blocks).alias("block"),
        own_block("query_id", query_blocks).alias("query_block"),
    )
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def rank(queries: pa.Table, found: pa.Table) -> pa.Table:
        if not queries.num_rows or not found.num_rows:
            return schema.empty_table()
        points, asking = matrix(found.column("embedding")), matrix(queries.column("query"))
        ids, second = found.column("vec_id").to_numpy(), found.column("second").to_numpy()
        visited, query_ids = queries.column("visited").to_pylist(), queries.column("query_id").to_numpy()
        out = []
        for start in range(0, len(asking), 256):
            part = slice(start, start + 256)
            near = squared_distances(asking[part], points)
            margin = 1e-9 * (near.max() + (asking[part] ** 2).sum(axis=1).max())
            for q, row in enumerate(near, start):
                open_cells = np.zeros(centroids, bool)
                open_cells[visited[q]] = True
                row[~open_cells[second] | (ids == query_ids[q])] = np.inf
                # The product form rounds; whatever may be among the best is measured exactly.
                limit = np.partition(row, k - 1)[k - 1] if len(row) > k else np.inf
                at = np.flatnonzero((row <= limit + margin) & (row < np.inf))
                score = np.sqrt(((points[at] - asking[q]) ** 2).sum(axis=1))
                best = np.lexsort((ids[at], score))[:k]
                out.append((np.full(len(best), query_ids[q]), ids[at][best], score[best]))
        return pa.table([np.concatenate(c) for c in zip(*out, strict=True)], schema=schema)

    found = (
        sent.groupBy(*keys)
        .cogroup(stored.groupBy(*keys))
        .applyInArrow(rank, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest neighbours of every hundredth row of ``embeddings``."""
    vectors = table_of(spark, tables_dir, "embeddings")
    return nearest(vectors, F.col("vec_id") % 100 == 0)
