"""Language identification by the nearest of several centroids per language.

A text is a normalised TF-IDF vector of its letter trigrams, hashed into a fixed number of
dimensions. Each language has a few centroids, found by clustering a bounded sample of
labelled texts, so that registers of one language need not share a centre. A text gets
the language of the centroid nearest by cosine; one that is farther from all of them than
any training text by a margin is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.batches import small_slices, table_of, utf8_bytes

DIMENSIONS = 4096
UNKNOWN = "und"


class Model(NamedTuple):
    """Centroids (one row each) with their languages, the weights of the dimensions, and
    the cosine below which a text is rejected."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    least: float


def _letters() -> np.ndarray:
    """Every byte as itself if it can be part of a letter, else as a blank."""
    table = np.full(256, 32, np.uint32)
    table[ord("a") : ord("z") + 1] = range(ord("a"), ord("z") + 1)
    table[128:] = range(128, 256)
    return table


LETTERS = _letters()


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """Counts of hashed byte trigrams in lower case, one row per text. Everything but
    letters counts as a blank, and trigrams with two blanks in a row as nothing."""
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(pc.fill_null(texts, "")), " ", "")
    data, starts = utf8_bytes(padded)
    row = np.repeat(np.arange(len(texts)), np.diff(starts))
    code = LETTERS[data]
    a, b, c = code[:-2], code[1:-1], code[2:]
    keep = (row[:-2] == row[2:]) & (b + c != 64) & (a + b != 64)
    hashed = ((a + (b << 8) + (c << 16)) * np.uint32(2654435761)) >> np.uint32(20)
    cells = row[:-2][keep] * DIMENSIONS + hashed[keep]
    return np.bincount(cells, minlength=len(texts) * DIMENSIONS).reshape(-1, DIMENSIONS)


def vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length 1; texts without trigrams give zero vectors."""
    weighted = np.log1p(counts).astype(np.float32) * weights
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def cluster(points: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Up to ``k`` unit centroids of unit vectors by cosine k-means, started from points
    that lie far apart."""
    centres = points[:1]
    while len(centres) < min(k, len(points)):
        farthest = (points @ centres.T).max(axis=1).argmin()
        centres = np.vstack([centres, points[farthest]])
    for _ in range(rounds):
        nearest = (points @ centres.T).argmax(axis=1)
        sums = np.vstack([points[nearest == c].sum(axis=0) for c in np.unique(nearest)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def fit(labelled: DataFrame, sample: int = 2000, per_language: int = 3) -> Model:
    """Learn from ``labelled`` (doc_id, lang, text), with about ``sample`` texts in all.

    Every language gives the same number of texts, chosen by a hash of their ids, or all
    it has. Rows with a null language or text are not used.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share: Column = F.lit(0.0)
    for lang, count in sizes.items():
        share = F.when(F.col("lang") == lang, F.lit(sample / len(sizes) / count)).otherwise(share)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = labelled.where(draw < share).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_slices(batches, max_rows=256):
            rows = trigram_counts(part.column("text")).astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [part.column("lang").cast(pa.string()), pa.array([r.tobytes() for r in rows], pa.binary())],
                names=["lang", "counts"],
            )

    rows = chosen.mapInArrow(count, "lang string, counts binary").collect()
    if not rows:
        return Model([], np.zeros((0, DIMENSIONS)), np.ones(DIMENSIONS), 0.0)
    rows.sort(key=lambda r: (r["lang"], bytes(r["counts"])))
    counts = np.vstack([np.frombuffer(r["counts"], np.uint32) for r in rows])
    found = (counts > 0).sum(axis=0)
    weights = (np.log((1 + len(rows)) / (1 + found)) + 1).astype(np.float32)
    points, langs = vectors(counts, weights), np.array([r["lang"] for r in rows])
    names, centres = [], []
    for lang in sorted(sizes):
        own = points[langs == lang]
        if len(own):
            centres.append(cluster(own, per_language))
            names += [lang] * len(centres[-1])
    centroids = np.vstack(centres).astype(np.float32)
    nearest = (points @ centroids.T).max(axis=1)
    return Model(names, centroids, weights, float(nearest[nearest > 0].min(initial=1.0)) / 2)


def identify(docs: DataFrame, model: Model, *keep: str) -> DataFrame:
    """The columns ``keep`` of ``docs`` with lang_pred, score and rejected, one row per input row.

    ``score`` is the cosine to the nearest centroid. A null text or one without any letter
    is ``und`` with score 0. ``rejected`` is true for these and for texts that lie
    farther from every centroid than the model allows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    narrow = docs.select(*dict.fromkeys((*keep, "text")))
    kept = narrow.select(*keep).schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Model(*shared.value)
        for part in small_slices(batches, max_rows=256):
            text = part.column("text")
            best = np.zeros(len(text), int)
            score = np.zeros(len(text))
            if known.languages:
                near = vectors(trigram_counts(text), known.weights) @ known.centroids.T
                best, score = near.argmax(axis=1), near.max(axis=1).clip(0, 1).astype(float)
            lettered = [bool(known.languages) and any(map(str.isalpha, t or "")) for t in text.to_pylist()]
            names = [known.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)]
            score = np.where(lettered, score, 0.0)
            yield pa.RecordBatch.from_arrays(
                [
                    *[part.column(c) for c in keep],
                    pa.array(names, pa.string()),
                    pa.array(score),
                    pa.array(~np.array(lettered) | (score < known.least)),
                ],
                names=[*keep, "lang_pred", "score", "rejected"],
            )

    schema = kept.add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    return narrow.mapInArrow(predict, schema)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents that a model never learns from; rows without an
    id belong to it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(True))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model learned from the labelled ones that are
    not held out."""
    docs = table_of(spark, tables_dir, "documents")
    model = fit(docs.where(~is_held_out()))
    return identify(docs, model, "doc_id").select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )
