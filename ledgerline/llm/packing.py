"""Packing documents into training sequences of balanced attention cost.

A piece of n tokens costs ``linear * n + quadratic * n**2``, as attention does. Pieces
are placed in descending order of cost, each in the sequence of lowest cost so far
that still has room for it. Documents may be cut: whole multiples of the sequence length
become sequences of their own, and a piece that fits nowhere whole fills the gaps left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.batches import small_slices, table_of
from ledgerline.llm.tokenizers_io import default_tokenizer, encoder, read_tokenizer

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)


def balance(
    lengths: np.ndarray, sequence_length: int, linear: float, quadratic: float
) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given token counts: (document, start, length, sequence, offset).

    Sequences are filled completely: what is left over after the full ones goes to
    sequences whose lengths are powers of two, so no padding is needed.
    """
    whole = lengths // sequence_length
    placed = []
    count = 0
    for doc in np.flatnonzero(whole):
        for k in range(int(whole[doc])):
            placed.append((int(doc), k * sequence_length, sequence_length, count, 0))
            count += 1
    rest = lengths % sequence_length
    total = int(rest.sum())
    tail = total % sequence_length
    room = np.array(
        [sequence_length] * (total // sequence_length)
        + [1 << b for b in reversed(range(tail.bit_length())) if tail >> b & 1],
        dtype=np.int64,
    )
    size, cost = room.copy(), np.zeros(len(room))
    for doc in np.argsort(-rest, kind="stable"):
        start, left = int(whole[doc]) * sequence_length, int(rest[doc])
        while left:
            fits = np.where(room >= left, cost, np.inf)
            target = int(fits.argmin())
            if room[target] < left:
                target = int(room.argmax())
            part = min(left, int(room[target]))
            placed.append((int(doc), start, part, count + target, int(size[target] - room[target])))
            room[target] -= part
            cost[target] += linear * part + quadratic * part * part
            start, left = start + part, left - part
    return placed


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = 1024,
    end_id: int = 0,
    linear: float = 1.0,
    quadratic: float = 1 / 1024,
    block_tokens: int = 1 << 20,
) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``sequence_length`` tokens.

    A document is its token ids followed by ``end_id``; null text counts as empty, so
    every row has at least one token. Returns one row per piece with its ids as
    little-endian unsigned 32-bit integers. Each task packs the documents it reads in
    blocks of about ``block_tokens``, so nothing is shuffled and memory stays bounded;
    sequences never span blocks. Blocks are numbered in the order of ``docs``. Repeated rows are packed as often as they occur.
    """
    file = read_tokenizer(tokenizer_path)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(type(file)(*shared.value))
        end = np.array([end_id], dtype=np.uint32)
        next_id = TaskContext.get().partitionId() << 40
        names, block, tokens = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal next_id
            lengths = np.array([len(b) for b in block], dtype=np.int64)
            placed = balance(lengths, sequence_length, linear, quadratic)
            columns = list(zip(*placed, strict=True))
            out = pa.RecordBatch.from_arrays(
                [
                    pa.array([names[d] for d in columns[0]], pa.int64()),
                    pa.array(columns[1], pa.int64()),
                    pa.array(columns[2], pa.int64()),
                    pa.array(
                        [block[d][s : s + n].astype("<u4").tobytes() for d, s, n, _, _ in placed],
                        pa.binary(),
                    ),
                    pa.array(lengths[list(columns[0])], pa.int64()),
                    pa.array([next_id + s for s in columns[3]], pa.int64()),
                    pa.array(columns[4], pa.int64()),
                ],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )
            next_id += max(columns[3]) + 1
            return out

        for part in small_slices(batches):
            for doc_id, text in zip(
                part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True
            ):
                ids = np.concatenate([ids_of(text or ""), end])
                names.append(doc_id)
                block.append(ids)
                tokens += len(ids)
                if tokens >= block_tokens:
                    yield packed()
                    names, block, tokens = [], [], 0
        if block:
            yield packed()

    narrow = docs.select(F.col("doc_id").cast("long"), "text")
    return narrow.mapInArrow(run, PIECE_SCHEMA)


def pack_documents(
    spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Where every token of every document goes: one row per piece, with a checksum of its ids."""
    docs = table_of(spark, tables_dir, "documents")
    return pack(docs, tokenizer_path or default_tokenizer()).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
