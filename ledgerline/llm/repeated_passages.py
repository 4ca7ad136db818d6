"""Removal of long passages that occur more than once, by refining an interleaved suffix order.

Every byte covered by a string of ``length`` bytes that also starts elsewhere is a repeat.
Suffixes with equal beginnings form a block in which the suffixes of all shards interleave;
comparing more of them refines the blocks, and only blocks that could still hold both
repeats and non-repeats are refined again. No suffix array is ever sorted as a whole:

1. Neighbouring starts are treated together, 128 at a time, aligned to sampled positions.
   A position is sampled where the hash of its next few bytes is the smallest among 128
   neighbours, so equal passages are sampled equally, wherever they lie.
2. The bytes common to all strings of such a group (its core) put it into a block. A core that
   occurs once has no repeats. If all groups of a block also agree on every byte around
   it (their span), all their strings repeat.
3. The other groups are cut into smaller ones and compared again, down to single starts. A
   span already known to repeat goes on once, as a witness for the others of its block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.batches import mix, powers, small_slices, table_of, utf8_bytes, written

WIDTHS = (128, 32, 8, 1)
SAMPLED_BYTES = 12
GROUPS = "doc_id long, start long, core long, span long"
STEP = 0x5851F42D4C957F2D
BYTE_CODES = mix(np.arange(256), 3)


class Substrings:
    """Hashes of any substring of a byte array, from running sums."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * powers(STEP, len(data)), out=self.sums[1:])
        self.back = powers(pow(STEP, -1, 1 << 64), len(data) + 1)

    def code(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[begin]) * self.back[begin])


def slide(values: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` (minimum or maximum) of each value and the ``width`` - 1 after it; near the
    end, of as many as there are. ``width`` is a power of two."""
    out, step = values.copy(), 1
    while step < width:
        out[:-step] = best(out[:-step], out[step:])
        step *= 2
    return out


def sampled(text: Substrings, starts: np.ndarray, length: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sampled positions of all documents and the document of each. Every string of
    ``length`` bytes has one among its first ``width`` bytes."""
    n = len(text.sums) - 1
    if n < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = (text.sums[SAMPLED_BYTES:] - text.sums[:-SAMPLED_BYTES]) * text.back[: n - SAMPLED_BYTES + 1]
    order = (mix(grams) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    least = slide(order, width, np.minimum)
    # Only positions where a whole string starts choose a sample.
    fits = np.zeros(n + 1, np.int32)
    long = np.flatnonzero(np.diff(starts) >= length)
    fits[starts[long]] += 1
    fits[starts[long + 1] - length + 1] -= 1
    least[np.cumsum(fits)[: len(least)] == 0] = 0
    chosen = np.flatnonzero(slide(least[::-1], width, np.maximum)[::-1] == order)
    return chosen, np.searchsorted(starts, chosen, side="right") - 1


def groups_of(
    text: Substrings, starts: np.ndarray, doc: np.ndarray, at: np.ndarray, width: int, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which groups of ``width`` starts from ``at`` hold a string, with their cores and spans."""
    begin, end = starts[doc], starts[doc + 1]
    there = np.flatnonzero((at + width > begin) & (at + length <= end))
    at, begin, end = at[there], begin[there], end[there]
    core = text.code(at + width - 1, at + length)
    first, last = np.maximum(at, begin), np.minimum(at + width - 1 + length, end)
    # A span cut off by the ends of its document equals only spans cut off alike.
    cut = ((first - at) * 2 * length + at + width - 1 + length - last).astype(np.uint64)
    return there, core, mix(text.code(first, last) + mix(cut, 5))


def group_rows(doc_ids: pa.Array, doc: np.ndarray, at: np.ndarray, core: np.ndarray, span: np.ndarray):
    return pa.RecordBatch.from_arrays(
        [doc_ids.take(pa.array(doc)), pa.array(at), pa.array(core.view(np.int64)), pa.array(span.view(np.int64))],
        names=["doc_id", "start", "core", "span"],
    )


def first_groups(docs: DataFrame, length: int) -> DataFrame:
    """The groups of starts around all sampled positions of ``docs`` (doc_id, text)."""
    width = WIDTHS[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_slices(batches):
            data, starts = utf8_bytes(part.column("text"))
            text = Substrings(data)
            at, doc = sampled(text, starts, length, width)
            at = at - width + 1
            there, core, span = groups_of(text, starts, doc, at, width, length)
            doc, at = doc[there], at[there]
            yield group_rows(part.column("doc_id"), doc, at - starts[doc], core, span)

    return docs.mapInArrow(run, GROUPS)


def smaller_groups(texts: DataFrame, width: int, smaller: int, length: int) -> DataFrame:
    """The groups of ``texts`` (doc_id, text, starts), each cut into groups of ``smaller`` starts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_slices(batches):
            data, starts = utf8_bytes(part.column("text"))
            lists = part.column("starts")
            counts = np.diff(lists.offsets.to_numpy())
            doc = np.repeat(np.arange(part.num_rows), counts)
            at = lists.flatten().to_numpy() + starts[doc]
            doc = np.repeat(doc, width // smaller)
            at = (at[:, None] + np.arange(0, width, smaller)).ravel()
            # Groups overlap, and their parts may coincide: each start counts once.
            order = np.lexsort((at, doc))
            doc, at = doc[order], at[order]
            new = np.ones(len(at), bool)
            new[1:] = (doc[1:] != doc[:-1]) | (at[1:] != at[:-1])
            doc, at = doc[new], at[new]
            text = Substrings(data)
            there, core, span = groups_of(text, starts, doc, at, smaller, length)
            doc, at = doc[there], at[there]
            yield group_rows(part.column("doc_id"), doc, at - starts[doc], core, span)

    return texts.mapInArrow(run, GROUPS)


def cut_out(texts: DataFrame, length: int) -> DataFrame:
    """``texts`` (doc_id, text, repeats: first and last start of repeated strings) without
    the bytes of these strings: doc_id, n_removed, n_spans, kept."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_slices(batches):
            out = []
            columns = (part.column(c).to_pylist() for c in ("doc_id", "text", "repeats"))
            for doc_id, text, repeats in zip(*columns, strict=True):
                data = np.frombuffer((text or "").encode(), np.uint8)
                first = np.array([r["first"] for r in repeats])
                last = np.array([r["last"] for r in repeats])
                depth = np.zeros(len(data) + 1, np.int64)
                np.add.at(depth, np.maximum(first, 0), 1)
                np.add.at(depth, np.minimum(last + length, len(data)), -1)
                gone = np.cumsum(depth)[:-1] > 0
                runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                out.append((doc_id, int(gone.sum()), runs, data[~gone].tobytes()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)],
                names=["doc_id", "n_removed", "n_spans", "kept"],
            )

    return texts.mapInArrow(run, "doc_id long, n_removed long, n_spans long, kept binary")


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """What is left of each text of ``docs`` (doc_id, text) that holds repeats: doc_id,
    n_removed, n_spans, kept (bytes, which may end within a character).

    Texts are judged as UTF-8 bytes, all on the input and not on what is left; strings may
    overlap and may repeat within one document. Null text counts as empty. Texts without
    repeats give no row. Rows that repeat a doc_id must be copies of each other, and rows without
    one take no part; ``repeats_by_row`` takes any rows.
    """
    if length < 2 * WIDTHS[0]:
        raise ValueError(f"repeats must be at least {2 * WIDTHS[0]} bytes long")
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    groups = written(first_groups(docs, length))
    repeats, texts = None, None
    for width, smaller in zip(WIDTHS, (*WIDTHS[1:], 0), strict=True):
        shared = (
            groups.groupBy("core")
            .agg(F.count(F.lit(1)).alias("n"), (F.min("span") != F.max("span")).alias("mixed"))
            .where("n > 1")
        )
        met = written(groups.join(shared, "core").select("doc_id", "start", "span", "mixed"))
        spans = met.where("mixed").groupBy("span").agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "start")).alias("witness")
        )
        mixed = written(met.where("mixed").join(spans, "span").drop("mixed"))
        found = (
            met.where("not mixed")
            .select("doc_id", "start")
            .union(mixed.where("n > 1").select("doc_id", "start"))
            .select("doc_id", F.col("start").alias("first"), (F.col("start") + width - 1).alias("last"))
        )
        repeats = found if repeats is None else repeats.union(found)
        if texts is None:
            texts = written(docs.join(met.select("doc_id").distinct(), "doc_id", "left_semi"))
        if smaller:
            again = mixed.where((F.col("n") == 1) | (F.struct("doc_id", "start") == F.col("witness")))
            starts = again.groupBy("doc_id").agg(F.collect_set("start").alias("starts"))
            groups = written(smaller_groups(texts.join(starts, "doc_id"), width, smaller, length))
    ranges = repeats.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("repeats"))
    return cut_out(texts.dropDuplicates(["doc_id"]).join(ranges, "doc_id"), length)


def repeats_by_row(docs: DataFrame, length: int = 400) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): doc_id, n_bytes, n_removed, n_spans and
    kept_sha256, the SHA-256 of the bytes that are left (lowercase hex).

    Rows are judged one by one, also where they share a doc_id or have none; a repeated row
    holds repeats of the other. Null text counts as empty. Other columns are ignored.
    """
    rows = written(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")))
    left = without_repeats(rows.select(F.col("row").alias("doc_id"), "text"), length).select(
        F.col("doc_id").alias("row"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept")
    )
    text = F.coalesce(F.col("text"), F.lit(""))
    whole = rows.select(
        "row", "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole")
    )
    return whole.join(left, "row", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept", "whole").alias("kept_sha256"),
    )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere in strings of 400 bytes, and the digest of the rest."""
    return repeats_by_row(table_of(spark, tables_dir, "documents"))
