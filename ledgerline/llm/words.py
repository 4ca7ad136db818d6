"""Words of a text as lower-case bytes, and small tables dealt into blocks for broadcasting."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def _word_bytes() -> bytes:
    """Every byte as itself if it can be part of a word, letters A-Z in lower case, and all
    other ASCII as a blank. Bytes of characters beyond ASCII are part of words."""
    table = bytearray(b" " * 128 + bytes(range(128, 256)))
    for first, last in ("09", "az"):
        table[ord(first) : ord(last) + 1] = range(ord(first), ord(last) + 1)
    table[ord("A") : ord("Z") + 1] = range(ord("a"), ord("z") + 1)
    return bytes(table)


WORD_BYTES = _word_bytes()


def word_lists(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text in order, in lists for about ``size`` bytes each, so that a
    very long text never becomes one list."""
    text = text.translate(WORD_BYTES)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + size)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def as_bytes(column: pa.Array) -> list[bytes]:
    """A column of texts as UTF-8; null counts as empty."""
    return pc.fill_null(column, "").cast(pa.large_binary()).to_pylist()


def in_blocks(table: DataFrame, text: str, key: str, most: int) -> Iterator[list[Row]]:
    """The rows of ``table`` on the driver, in blocks of about ``most`` bytes of ``text``.

    For tables such as benchmarks, which usually fit one block. Rows with the same ``key``
    share a block.
    """
    total = table.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = max(1, -(-total // most))
    block: Column = F.pmod(F.xxhash64(key), F.lit(blocks))
    for number in range(blocks):
        rows = table.where(block == number).collect()
        if rows:
            yield rows
