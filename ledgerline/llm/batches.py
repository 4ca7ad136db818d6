"""Helpers for functions that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import require_checkpoint_dir


def small_slices(
    batches: Iterator[pa.RecordBatch],
    text: str = "text",
    max_bytes: int = 1 << 20,
    max_rows: int = 10_000,
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about ``max_bytes`` of text in ``max_rows``.

    Working arrays are several times as large as the text they describe; this keeps a
    Python worker's memory bounded whatever the batch size. A text longer than the
    limit gets a slice of its own.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            stop = min(stop, start + max_rows)
            yield batch.slice(start, stop - start)
            start = stop


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's texts as one byte array, and where each text starts in it (one
    more entry closes the last). Null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit numbers (the finaliser of splitmix64)."""
    x = x.astype(np.uint64) + np.uint64((0x9E3779B97F4A7C15 * (salt + 1)) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2 ... modulo 2**64, by doubling."""
    out = np.ones(max(n, 1), np.uint64)
    done = 1
    while done < n:
        more = min(done, n - done)
        out[done : done + more] = out[:more] * np.uint64(pow(base, done, 1 << 64))
        done += more
    return out


def written(df: DataFrame) -> DataFrame:
    """The rows of ``df``, stored as Parquet in the session's checkpoint folder.

    Like a checkpoint it cuts the lineage and survives lost executors. A table also drops
    the constraints that the optimiser carries from plan to plan, which pile up when a job
    works in rounds, and later reads take only the columns they need.
    """
    spark = df.sparkSession
    path = f"{require_checkpoint_dir(spark)}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table_of(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder as it is stored, on any file system Spark can read."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def in_stored_order(table: DataFrame, *columns: str) -> DataFrame:
    """These columns of a Parquet table in the order in which its rows were written.

    Spark reads the largest files first, so a table that was sorted when written is not
    sorted when read. ``table`` must be read from Parquet files as they are.
    """
    name = F.col("_metadata.file_name")
    # Spark numbers the files by partition, with five digits or more.
    number = F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("long")
    place = {"file_number": number, "file_name": name, "file_row": F.col("_metadata.row_index")}
    rows = table.select(F.struct(*columns).alias("row"), *[c.alias(n) for n, c in place.items()])
    return rows.repartitionByRange(*place).sortWithinPartitions(*place).select("row.*")


ROW_KEY = ["row_a", "row_b"]


def row_key(*columns: str) -> list[Column]:
    """A 128-bit hash of these columns as two numbers, ``ROW_KEY``. Rows that share it are
    equal in all of them; unlike an identifier it also tells rows apart that share theirs or have none."""
    missing = F.array(*[F.isnull(F.col(c)) for c in columns])
    return [F.xxhash64(F.lit(salt), missing, *columns).alias(name) for salt, name in enumerate(ROW_KEY)]


def keyed_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Each row of ``docs`` as one column ``row``, with the ``row_key`` of these columns."""
    return docs.select(F.struct(*docs.columns).alias("row"), *row_key(*columns))


def once(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """``rows``, with only one for each key of ``repeated``. Both have the columns ``ROW_KEY``."""
    if repeated.isEmpty():
        return rows
    single = rows.join(repeated, ROW_KEY, "left_semi").dropDuplicates(ROW_KEY)
    return rows.join(repeated, ROW_KEY, "left_anti").unionByName(single)
