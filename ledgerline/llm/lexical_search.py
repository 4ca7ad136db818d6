"""Ranked word search with upper bounds from hashed sketches.

A document's impact for a term grows with the term's share of the text. All impacts of a
document are folded into a sketch of fixed width: each term is hashed to one coordinate,
which keeps the largest impact that falls there. Looking a query's terms up in the
sketch therefore never gives less than the document's true score. Documents are
rescored exactly in descending order of that bound, until no bound left can reach the query's
k best so far.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.batches import small_slices, table_of
from ledgerline.llm.words import as_bytes, in_blocks, word_lists

BLOCK_BYTES = 1 << 20
COORDINATES = 4096
LENGTH_SHARE = 75  # per cent of the length norm that depends on the document's length


def term_counts(text: bytes) -> Counter[bytes]:
    """Terms of a text in lower case with their occurrences."""
    counts: Counter[bytes] = Counter()
    for words in word_lists(text):
        counts.update(words)
    return counts


class Corpus(NamedTuple):
    """Documents with a term, the terms of all documents, and documents by query term."""

    documents: int
    terms: int
    holding: dict[bytes, int]

    def weight(self, term: bytes) -> int:
        """Rare terms weigh more."""
        found = self.holding.get(term, 0)
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * found + 1)))

    def norm(self, length: int) -> int:
        """The length norm of a document with this many terms, about 100 on average."""
        return 100 - LENGTH_SHARE + LENGTH_SHARE * length * self.documents // self.terms


def impact(count, norm: int):
    """The share of a term's weight that a document earns; rises with ``count``."""
    return 1_000_000_000 * count // (1000 * count + 8 * norm)


def statistics(docs: DataFrame, terms: set[bytes]) -> Corpus:
    """Counts over all documents, with documents by term for ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, total = Counter(), 0, 0
        for part in small_slices(batches):
            for text in as_bytes(part.column("text")):
                found, length = set(), 0
                for words in word_lists(text):
                    length += len(words)
                    found |= shared.value.intersection(words)
                holding.update(found)
                documents += length > 0
                total += length
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([None, *holding], pa.binary()),
                pa.array([documents, *holding.values()], pa.int64()),
                pa.array([total, *[0] * len(holding)], pa.int64()),
            ],
            names=["term", "documents", "total"],
        )

    counted = docs.select("text").mapInArrow(count, "term binary, documents long, total long")
    rows = counted.groupBy("term").agg(F.sum("documents"), F.sum("total")).collect()
    found = {None if r[0] is None else bytes(r[0]): (r[1], r[2]) for r in rows}
    documents, total = found.pop(None, (0, 0))
    return Corpus(documents, total, {term: n for term, (n, _) in found.items()})


class Best:
    """The ``k`` best documents of one query so far: highest scores, then smallest ids."""

    def __init__(self, k: int) -> None:
        self.k, self.heap = k, []

    def add(self, score: int, doc_id: int | None) -> None:
        entry = (score, -math.inf if doc_id is None else -doc_id)
        if len(self.heap) < self.k:
            heapq.heappush(self.heap, entry)
        else:
            heapq.heappushpop(self.heap, entry)

    def threshold(self) -> int:
        """No document with a lower score can still be among the best."""
        return self.heap[0][0] if len(self.heap) == self.k else 1


def coordinates(terms, n: int) -> np.ndarray:
    return np.fromiter(map(crc32, terms), np.int64, n) % COORDINATES


def rank_block(docs: DataFrame, items: list[Row], k: int) -> DataFrame:
    """The ``k`` best documents of every task for each of these items: item_id, doc_id, score."""
    queries: dict = {}
    for row in items:
        queries.setdefault(row["item_id"], Counter()).update(term_counts((row["text"] or "").encode()))
    corpus = statistics(docs, set().union(*queries.values()))
    weighted = [{t: n * corpus.weight(t) for t, n in terms.items()} for terms in queries.values()]
    shared = docs.sparkSession.sparkContext.broadcast((corpus._replace(holding={}), weighted))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, weighted = shared.value
        lookups = [
            (coordinates(terms, len(terms)), np.fromiter(terms.values(), np.int64, len(terms)))
            for terms in weighted
        ]
        best = [Best(k) for _ in weighted]
        for part in small_slices(batches, max_rows=256):
            ids, texts = part.column("doc_id").to_pylist(), as_bytes(part.column("text"))
            counts = [term_counts(text) for text in texts]
            norms = [corpus.norm(c.total()) if c else 1 for c in counts]
            sketch = np.zeros((len(ids), COORDINATES), np.int64)
            for row, (terms, norm) in enumerate(zip(counts, norms, strict=True)):
                found = np.fromiter(terms.values(), np.int64, len(terms))
                np.maximum.at(sketch[row], coordinates(terms, len(terms)), impact(found, norm))
            for query, (places, weights) in enumerate(lookups):
                bounds = sketch[:, places] @ weights
                reaching = np.flatnonzero(bounds >= best[query].threshold())
                for row in reaching[np.argsort(-bounds[reaching], kind="stable")].tolist():
                    if bounds[row] < best[query].threshold():
                        break
                    terms, norm = counts[row], norms[row]
                    score = sum(
                        w * impact(terms[t], norm) for t, w in weighted[query].items() if t in terms
                    )
                    if score:
                        best[query].add(score, ids[row])
        out = [(q, None if d == -math.inf else -d, s) for q, b in enumerate(best) for s, d in b.heap]
        columns = zip(*out, strict=True) if out else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in columns], names=["query", "doc_id", "score"]
        )

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rank, "query long, doc_id long, score long"
    )
    names = F.array(*[F.lit(item) for item in queries])
    return found.select(F.get(names, F.col("query")).alias("item_id"), "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) that score highest for each of ``items``
    (item_id, text), as item_id, rank, doc_id, score.

    Every term of an item adds its weight times the document's impact for it, once for each
    occurrence in the item. Equal scores rank by ascending doc_id, null last; scores of 0 are
    left out. Texts of different rows that share an item_id count as one item, and repeated
    rows of ``items`` once. Each row of ``docs`` is a document of its own, also when
    ids repeat. Null texts have no terms. Other columns are ignored.

    Items are sent to the tasks in blocks of bounded size, each of which reads the documents twice.
    """
    spark = docs.sparkSession
    kind = items.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {kind}, doc_id long, score long")
    for block in in_blocks(items.select("item_id", "text").distinct(), "text", "item_id", BLOCK_BYTES):
        found = found.union(rank_block(docs, block, k))
    # Every task sends k rows for an item; they are thinned out before they meet in one task.
    found = found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64)))
    for keys in (["item_id", "part"], ["item_id"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 documents of ``documents`` that match each item of ``benchmark`` best."""
    return search(table_of(spark, tables_dir, "documents"), table_of(spark, tables_dir, "benchmark"))
