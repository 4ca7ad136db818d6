"""Passages of benchmark items inside documents, for keeping test questions out of training.

Every run of ``width`` consecutive words of an item is a window. All windows form one
Aho-Corasick automaton whose letters are whole words, so one pass over a document's words
finds every occurrence of every window, whatever their number. Words are compared in lower case
without punctuation; the passages found are given by their place in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.batches import small_slices, table_of, written
from ledgerline.llm.words import WORD_BYTES, as_bytes, in_blocks, word_lists

BLOCK_BYTES = 1 << 20
PIECE_WORDS = 1000
UNKNOWN = chr(0)

SPAN = ["first_word", "after_word", "start", "end"]
SPANS = f"array<struct<{', '.join(f'{name}: long' for name in SPAN)}>>"


def pieces(items: DataFrame, width: int) -> DataFrame:
    """The words of every item, joined by blanks, in pieces that overlap so that each
    window lies in one of them. Items without words give none."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_slices(batches):
            ids, out = part.column("item_id").to_pylist(), []
            for item, text in zip(ids, as_bytes(part.column("text")), strict=True):
                words = [w for some in word_lists(text) for w in some]
                for start in range(0, max(len(words) - width + 1, min(len(words), 1)), PIECE_WORDS):
                    out.append((item, b" ".join(words[start : start + PIECE_WORDS + width - 1])))
            yield pa.RecordBatch.from_arrays(
                [pa.array([i for i, _ in out], pa.string()), pa.array([w for _, w in out], pa.binary())],
                names=["item_id", "words"],
            )

    rows = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    return rows.mapInArrow(cut, "item_id string, words binary").distinct()


class Windows:
    """An automaton over the windows of some pieces, and the letter that stands for each word."""

    def __init__(self, rows: list[tuple[str | None, bytes]], width: int) -> None:
        self.letters: dict[bytes, str] = {}
        owners: dict[str, set[str]] = {}
        for item, words in rows:
            written_out = "".join(
                self.letters.setdefault(w, chr(len(self.letters) + 1)) for w in words.split()
            )
            for start in range(max(1, len(written_out) - width + 1)):
                found = owners.setdefault(written_out[start : start + width], set())
                if item is not None:
                    found.add(item)
        self.automaton = ahocorasick.Automaton()
        for window, found in owners.items():
            self.automaton.add_word(window, (len(window), found))
        self.automaton.make_automaton()

    def search(self, text: bytes) -> tuple[int, np.ndarray, set[str]]:
        """The number of words, the maximal runs of words inside windows (first, after), and
        the items whose windows occur."""
        spelled = "".join(
            "".join([self.letters.get(w, UNKNOWN) for w in words]) for words in word_lists(text)
        )
        ends, lengths, items = [], [], set()
        for end, (length, owners) in self.automaton.iter(spelled) if self.letters else ():
            ends.append(end + 1)
            lengths.append(length)
            items |= owners
        after = np.array(ends, np.int64)
        return len(spelled), joined(after - np.array(lengths, np.int64), after), items


def joined(first: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Runs of words as few as possible: those that overlap or touch become one."""
    order = np.argsort(first, kind="stable")
    first, reach = first[order], np.maximum.accumulate(after[order])
    opens = np.flatnonzero(np.r_[True, first[1:] > reach[:-1]][: len(first)])
    closes = np.r_[opens[1:], len(first)][: len(opens)] - 1
    return np.stack([first[opens], reach[closes]], axis=1)


def places(text: bytes, runs: np.ndarray) -> np.ndarray:
    """Where runs of words start and end in the original text, in characters."""
    data = np.frombuffer(text, np.uint8)
    inside = np.frombuffer(text.translate(WORD_BYTES), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.r_[False, inside, False].astype(np.int8)))
    characters = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    return np.stack([characters[edges[0::2][runs[:, 0]]], characters[edges[1::2][runs[:, 1] - 1]]], axis=1)


def benchmark_passages(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): doc_id, n_words, the spans found and the
    sorted item_ids they come from.

    A span is a maximal run of words that lie in occurrences of windows of ``items`` (item_id,
    text): first_word and after_word count words, start and end characters. An item shorter than
    ``width`` words is one window, and one without words is never found. Items that
    share an id count as one; passages of items without an id are found, but not listed. Null
    texts have no words. Repeated rows give repeated results, and other columns are ignored.

    Items are sent to the tasks in blocks of bounded size; documents pass one automaton for each.
    """
    found = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast(SPANS).alias("spans"),
        F.array().cast("array<string>").alias("item_ids"),
    )
    context = docs.sparkSession.sparkContext
    blocks = in_blocks(written(pieces(items, width)), "words", "words", BLOCK_BYTES)
    shared = [context.broadcast([tuple(r) for r in rows]) for rows in blocks] or [context.broadcast([])]
    for block in shared:

        def scan(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            windows = Windows(block.value, width)
            for part in small_slices(batches):
                counts, spans, item_ids = (part.column(c).to_pylist() for c in ("n_words", "spans", "item_ids"))
                for row, text in enumerate(as_bytes(part.column("text"))):
                    counts[row], runs, more = windows.search(text)
                    if len(runs):
                        earlier = [(s["first_word"], s["after_word"]) for s in spans[row]]
                        runs = joined(*np.vstack([runs, *earlier]).T)
                        found = np.hstack([runs, places(text, runs)]).tolist()
                        spans[row] = [dict(zip(SPAN, s, strict=True)) for s in found]
                        item_ids[row] = sorted(more.union(item_ids[row]))
                # Only a later block's pass needs the text again.
                text = part.column("text") if block is not shared[-1] else pa.nulls(len(part), pa.string())
                columns = [part.column("doc_id"), text, counts, spans, item_ids]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) if isinstance(c, list) else c for c, f in zip(columns, part.schema, strict=True)],
                    names=part.schema.names,
                )

        found = found.mapInArrow(scan, found.schema)
    return found.drop("text")


def document_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document of ``documents`` comes from items of ``benchmark``."""
    docs, items = (table_of(spark, tables_dir, name) for name in ("documents", "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["after_word"] - s["first_word"])
    return benchmark_passages(docs, items).select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
