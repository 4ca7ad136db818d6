"""Jaccard join of word n-gram sets by prefix trees.

Every text is the set of its distinct word n-grams, each a 64-bit hash; their numeric order
is the global order in which all sets are stored. Two steps find the linked texts:

1. The order is cut into ranges, one more than a linked pair can have different n-grams, so
   a pair agrees completely on at least one range. Texts that agree on a range
   are candidates, and connected candidates form a family. Ranges depend on the size of a
   set, in classes so narrow that linked sets are in the same or in neighbouring ones.
2. The sets of a family are stored in a prefix tree and joined against it. Partial overlaps
   on a shared path are counted once, and a path is left as soon as its remaining n-grams
   cannot bring the overlap up to what the sizes require. Large families are joined in
   pairs of blocks, so a task's memory does not depend on their size.

Large sets have many more ranges than needed to meet once. Only the first ``RANGES`` of them
are compared, and only those with ``LEAST`` n-grams or more, since fewer may all come from a
passage that unrelated texts share. As the order is random, a pair at a threshold of 80% or
more is missed with a probability below 1e-8, and closer pairs with far less.

The few ranges of small sets would often all be too small. A set of which a linked one can
lack at most ``LEFT_OUT`` n-grams is therefore also compared with that many or fewer left
out: what two linked sets have in common is such a rest of both, so no pair of them is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.batches import (
    ROW_KEY,
    keyed_rows,
    mix,
    once,
    powers,
    row_key,
    small_slices,
    table_of,
    utf8_bytes,
    written,
)
from ledgerline.llm.components import components

RANGES = 60
LEAST = 3
LEFT_OUT = 2
BLOCK_SETS, BLOCK_GRAMS = 256, 1 << 17
FEATURES = "doc_id long, row_a long, row_b long, n_shingles long, key_a long, key_b long, ranges array<long>"

BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((BYTES >= 65) & (BYTES <= 90), BYTES + 32, BYTES).astype(np.uint8)
BLANK = (BYTES == 32) | ((BYTES >= 9) & (BYTES <= 13))


BYTE_CODES = mix(BYTES)
STEP = 0x5851F42D4C957F2D
BACK = pow(STEP, -1, 1 << 64)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram sets of all texts, one after the other, each in ascending order; and for
    every n-gram the row it belongs to.

    Words are runs of anything but ASCII white space, A-Z in lower case. A text of fewer
    words than ``width`` has its whole sequence as its only n-gram; without words, none.
    """
    data, starts = utf8_bytes(pc.binary_join_element_wise(pc.fill_null(texts, ""), "", " "))
    inside = np.concatenate([[False], ~BLANK[data]])
    begin = np.flatnonzero(inside[1:] & ~inside[:-1])
    end = np.flatnonzero(~inside[1:] & inside[:-1])
    total = np.concatenate(
        [[np.uint64(0)], np.cumsum(BYTE_CODES[LOWER[data]] * powers(STEP, len(data)), dtype=np.uint64)]
    )
    words = mix((total[end] - total[begin]) * powers(BACK, len(data) + 1)[begin])
    row = np.searchsorted(starts, begin, side="right") - 1
    per_row = np.bincount(row, minlength=len(texts))
    place = np.arange(len(words)) - (np.cumsum(per_row) - per_row)[row]
    grams = np.zeros(len(words), np.uint64)
    for k in range(width):
        # Words beyond the end of a short text count as nothing.
        at = np.arange(len(words)) + k
        there = (at < len(words)) & (place + k < per_row[row])
        grams[there] += mix(words[at[there]], k + 1)
    whole = (place + width <= per_row[row]) | (place == 0)
    grams, row = mix(grams[whole]), row[whole]
    order = np.lexsort((grams, row))
    grams, row = grams[order], row[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
    return grams[new], row[new]


def size_classes(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Upper set size of each class, and the number of ranges that sets meeting there need."""
    tops = [1]
    while tops[-1] < 1 << 31:
        tops.append(max(tops[-1] + 1, tops[-1] * 100 // percent))
    top = np.array(tops, dtype=np.int64)
    return top, 2 * top * (100 - percent) // (100 + percent) + 1


def lacking(size: np.ndarray, percent: int) -> np.ndarray:
    """How many n-grams of a set of this size a linked one can lack."""
    return size * (100 - percent) // 100


def rest_codes(grams: np.ndarray, size: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of what small sets are without the n-grams that a linked one can lack, in every
    way to choose them, and the row of each."""
    codes, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    values, starts = mix(grams, 7), np.cumsum(size) - size
    for n in np.unique(size[(size > 0) & (lacking(size, percent) <= LEFT_OUT)]):
        at = np.flatnonzero(size == n)
        each = values[starts[at][:, None] + np.arange(n)]
        total = each.sum(axis=1, dtype=np.uint64)[:, None]
        one, two = np.triu_indices(n, 1)
        rests = [total, total - each, total - each[:, one] - each[:, two]]
        code = np.concatenate(rests[: lacking(n, percent) + 1], axis=1)
        codes.append(mix(code.ravel(), 10))
        rows.append(np.repeat(at, code.shape[1]))
    return np.concatenate(codes), np.concatenate(rows)


def range_codes(
    grams: np.ndarray, row: np.ndarray, size: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each set's n-grams by range, and the row of each; small sets also have
    those of ``rest_codes``, or only them if no linked set is too large for it.

    A set takes part in its own size class and the next, where larger partners are. With
    few ranges the only one a pair agrees on may hold too few n-grams, so small sets are cut
    anew in several independent orders.
    """
    top, ranges = size_classes(percent)
    codes, rows = ([part] for part in rest_codes(grams, size, percent))
    large = lacking(size * 100 // percent, percent) > LEFT_OUT
    for up in (0, 1):
        kind = np.searchsorted(top, size) + up
        turns = np.select([top[kind] <= most for most in (32, 50, 100, 200)], [16, 8, 4, 2], 1)
        for turn in range(16):
            take = ((turns > turn) & large)[row]
            values, at = grams[take], row[take]
            spread = values if turn == 0 else mix(values, turn)
            part = ((spread >> np.uint64(32)) * ranges[kind][at].astype(np.uint64)) >> np.uint64(32)
            near = part < RANGES
            cell = at[near] * RANGES + part[near].astype(np.int64)
            if not len(cell):
                continue
            sums = np.zeros(len(size) * RANGES, np.uint64)
            np.add.at(sums, cell, mix(values[near], 7))
            filled = np.flatnonzero(np.bincount(cell) >= LEAST)
            code = mix(sums[filled] + mix(kind[filled // RANGES] * 16 + turn, 8)) + mix(filled % RANGES, 9)
            codes.append(mix(code))
            rows.append(filled // RANGES)
    code, row = np.concatenate(codes), np.concatenate(rows)
    order = np.argsort(row, kind="stable")
    return code[order], row[order]


def features(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): its key, set size, a 128-bit key of the set, range hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_slices(batches):
            n = part.num_rows
            grams, row = shingle_sets(part.column("text"), width)
            size = np.bincount(row, minlength=n)
            keys = np.zeros((2, n), np.uint64)
            for salt in (0, 1):
                np.add.at(keys[salt], row, mix(grams, 20 + salt))
            code, at = range_codes(grams, row, size, percent)
            ends = np.concatenate([[0], np.cumsum(np.bincount(at, minlength=n))])
            yield pa.RecordBatch.from_arrays(
                [
                    *[part.column(c) for c in ("doc_id", *ROW_KEY)],
                    pa.array(size, pa.int64()),
                    *[pa.array(k.view(np.int64)) for k in keys],
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(code.view(np.int64))),
                ],
                names=["doc_id", *ROW_KEY, "n_shingles", "key_a", "key_b", "ranges"],
            )

    keyed = docs.select(F.col("doc_id").cast("long"), "text", *row_key("doc_id", "text"))
    return keyed.mapInArrow(run, FEATURES)


def tree_join(stored: list[np.ndarray], asking: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs (stored, asking) of ascending n-gram sets whose similarity is high enough.

    ``stored`` becomes a prefix tree: in lexicographic order, each set shares with the one
    before it the path of their common prefix and adds the rest as a branch. All asking sets
    walk the tree together.
    """
    if not stored or not asking:
        return
    known = np.unique(np.concatenate(asking))
    holds = np.zeros((len(asking), len(known) + 1), bool)
    for q, grams in enumerate(asking):
        holds[q, np.searchsorted(known, grams)] = True
    sizes = np.array([len(a) for a in asking])
    order = sorted(range(len(stored)), key=lambda s: stored[s].astype(">u8").tobytes())
    before = np.zeros(0, np.uint64)
    # Overlaps of all asking sets on the current path, at every depth that is a multiple of 64.
    path = [np.zeros(len(asking), np.int64)]
    for s in order:
        grams = stored[s]
        least = -(-percent * (len(grams) + sizes) // (100 + percent))
        short = min(len(grams), len(before))
        differ = np.flatnonzero(grams[:short] != before[:short])
        shared = int(differ[0]) if len(differ) else short
        del path[min(shared // 64, len(path) - 1) + 1 :]
        before = grams
        depth = (len(path) - 1) * 64
        overlap = path[-1].copy()
        at = np.searchsorted(known, grams)
        at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != grams)] = len(known)
        walking = np.flatnonzero(overlap + len(grams) - depth >= least)
        complete = len(walking) == len(asking)
        while depth < len(grams) and len(walking):
            step = at[depth : depth + 64]
            overlap[walking] += holds[walking[:, None], step].sum(axis=1)
            depth += len(step)
            if complete and len(step) == 64:
                path.append(overlap.copy())
            walking = walking[overlap[walking] + len(grams) - depth >= least[walking]]
            complete = complete and len(walking) == len(asking)
        for q in walking:
            yield s, int(q)


def forest(pairs: Iterator[tuple[int, int]], n: int) -> list[tuple[int, int]]:
    """Those pairs that connect what earlier ones did not: at most n - 1."""
    root = list(range(n))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    kept = []
    for a, b in pairs:
        x, y = find(a), find(b)
        if x != y:
            root[max(x, y)] = min(x, y)
            kept.append((a, b))
    return kept


def linked_rows(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, row key, n_shingles, component_id, first.

    ``component_id`` is the smallest doc_id of the rows that links connect, and ``first`` is
    true for one row that has it, or for any one of them if none has a doc_id.
    """
    # Rows are told apart by numbers of their own, since a doc_id can be shared or missing.
    sets = written(features(docs, width, percent).withColumn("number", F.monotonically_increasing_id()))
    key = ["n_shingles", "key_a", "key_b"]
    # Equal sets are one: only the row with the smallest number of each goes on.
    distinct = written(
        sets.where("n_shingles > 0")
        .groupBy(*key)
        .agg(
            F.min("number").alias("node"),
            *[F.min_by(c, "number").alias(c) for c in ROW_KEY],
            F.min("doc_id").alias("first_id"),
            F.coalesce(F.min_by("number", "doc_id"), F.min("number")).alias("first_number"),
        )
    )
    single = distinct.select("node", "n_shingles", *ROW_KEY)

    each = sets.select("number", F.explode("ranges").alias("code"))
    hubs = (
        each.groupBy("code")
        .agg(F.min("number").alias("hub"), F.max("number").alias("last"))
        .where("hub < last")
        .drop("last")
    )
    # Of the texts that a text shares ranges with, the first stands for all others: links
    # between these few replace one from each of them to the text.
    met = each.join(hubs, "code").groupBy("number").agg(F.min("hub").alias("a"), F.collect_set("hub").alias("hubs"))
    others = F.array_append("hubs", F.col("number"))
    candidates = met.select("a", F.explode(others).alias("b")).where("a < b").distinct()
    families = (
        components(candidates)
        .join(single, "node")
        .select("node", F.col("component").alias("family"), "n_shingles", *ROW_KEY)
    )
    blocks = (
        families.groupBy("family")
        .agg(F.count(F.lit(1)).alias("members"), F.sum("n_shingles").alias("grams"))
        .where("members > 1")
        .select(
            "family",
            F.ceil(F.greatest(F.col("members") / BLOCK_SETS, F.col("grams") / BLOCK_GRAMS))
            .cast("int")
            .alias("blocks"),
        )
    )
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    members = (
        families.join(blocks, "family")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "node",
            *ROW_KEY,
            "family",
            "block",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
        )
    )

    def join(group: pa.Table) -> pa.Table:
        ids, own = group.column("node").to_numpy(), group.column("block").to_numpy()
        grams, row = shingle_sets(group.column("text").combine_chunks(), width)
        found = np.split(grams, np.cumsum(np.bincount(row, minlength=len(ids)))[:-1])
        low = np.flatnonzero(own == own.min())
        high = np.flatnonzero(own == own.max())
        pairs = tree_join([found[i] for i in low], [found[i] for i in high], percent)
        links = forest(((int(low[s]), int(high[q])) for s, q in pairs), len(ids))
        a, b = (np.array([ids[p[k]] for p in links], np.int64) for k in (0, 1))
        return pa.table({"a": a, "b": b})

    texts = docs.select("text", *row_key("doc_id", "text")).join(members, ROW_KEY).drop(*ROW_KEY)
    links = texts.groupBy("family", "low", "high").applyInArrow(join, "a long, b long")
    linked = written(components(links).join(distinct.select("node", "first_id", "first_number"), "node"))
    named = linked.groupBy("component").agg(
        F.min("first_id").alias("component_id"),
        F.coalesce(F.min_by("first_number", "first_id"), F.min("first_number")).alias("component_first"),
    )
    groups = linked.join(named, "component").select("node", "component_id", "component_first")
    return (
        sets.drop("ranges")
        .join(distinct.drop(*ROW_KEY), key, "left")
        .join(groups, "node", "left")
        .select(
            "doc_id",
            *ROW_KEY,
            "n_shingles",
            F.coalesce("component_id", "first_id", "doc_id").alias("component_id"),
            (F.col("number") == F.coalesce("component_first", "first_number", "number")).alias("first"),
        )
    )


def linked_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    Two texts are linked when the Jaccard similarity of their sets of ``width``-word n-grams
    is at least ``percent`` / 100. ``component_id`` is the smallest doc_id reachable by links,
    or null if no row there has one. Null and empty texts have no n-grams and are linked with
    nothing. Rows that share a doc_id are each judged by their own text.
    """
    return linked_rows(docs, width, percent).select("doc_id", "n_shingles", "component_id")


def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each group of rows that links connect, directly or not: one with
    the smallest doc_id. Rows linked with nothing stay, those without n-grams included."""
    verdicts = linked_rows(docs, width, percent).where("n_shingles > 0")
    less = written(
        verdicts.groupBy(*ROW_KEY)
        .agg(F.count(F.lit(1)).alias("there"), F.count_if("first").alias("staying"))
        .where("staying < there")
    )
    gone = less.where("staying = 0").select(*ROW_KEY)
    rows = keyed_rows(docs, "doc_id", "text").join(gone, ROW_KEY, "left_anti")
    return once(rows, less.where("staying > 0").select(*ROW_KEY)).select("row.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, by 4-word n-grams and 85% similarity."""
    return linked_groups(table_of(spark, tables_dir, "documents"), width=4, percent=85)
