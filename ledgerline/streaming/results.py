"""Streams of table files whose results are stored by micro-batch.

Everything a job must remember of earlier rows is kept in Spark's own state store: which
lines it has seen, running aggregates, or the rows of each key (:func:`with_history`). A
micro-batch adds the result rows that it changed; :func:`latest` reads, per key, the last ones. The
streaming checkpoint runs an unfinished micro-batch again under its number, which
replaces what it had written, so a restart neither loses rows nor applies them twice.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import require_checkpoint_dir
from ledgerline.sources import TABLE_DDL, table_path

BATCH = "micro_batch"
# A micro-batch costs seconds whatever it holds, so files of a table at rest are taken together up to this size.
MICRO_BATCH_BYTES = 512 * 1024 * 1024
# Part of the state folder's name; state of an earlier layout cannot be resumed.
LAYOUT = "2"


def file_stream(
    spark: SparkSession,
    name: str,
    tables_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Table ``name`` read as a stream of Parquet files with its declared schema.

    ``source`` is a folder receiving the table's files, one to a micro-batch unless
    ``max_files_per_trigger`` says otherwise. Without it the table in ``tables_dir`` is
    streamed; its files are then taken by size (``MICRO_BATCH_BYTES``), so the number of
    micro-batches follows the amount of data and not the number of files.
    """
    reader = spark.readStream.schema(TABLE_DDL[name])
    if source is None and max_files_per_trigger is None:
        reader = reader.option("maxBytesPerTrigger", MICRO_BATCH_BYTES)
    else:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger or 1)
    if source is not None:
        return reader.parquet(source)
    path = table_path(tables_dir, name)
    if "://" in path or os.path.isdir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def default_state_dir(spark: SparkSession, job: str, *inputs: str | None) -> str:
    """A state folder for ``job`` in the shared folder named for checkpoints, distinct for
    distinct inputs. Spark gives every session a folder of its own in there; the state lies
    beside these, so a later session resumes."""
    digest = hashlib.sha1("|".join(str(i) for i in (LAYOUT, *inputs)).encode()).hexdigest()[:12]
    shared = os.path.dirname(require_checkpoint_dir(spark).rstrip("/"))
    return os.path.join(shared, "ledgerline-streams", f"{job}-{digest}")


def with_history(stream: DataFrame, key: str) -> DataFrame:
    """For every key with new rows, all its rows so far, as the array ``rows``.

    The rows are kept in Spark's state store. A job that depends on the order of a key's rows
    can so be redone for the keys a micro-batch touches, however late a row arrives.
    """
    return stream.groupBy(F.col(key).alias("key")).agg(F.collect_list(F.struct(*stream.columns)).alias("rows"))


def rows_of(histories: DataFrame) -> DataFrame:
    """The rows of :func:`with_history` with their columns."""
    return histories.select(F.inline("rows"))


def store_results(
    stream: DataFrame, state_dir: str, results: Callable[[DataFrame], DataFrame] = lambda rows: rows, mode: str = "update"
) -> None:
    """Process every file available now, and store ``results`` of each micro-batch's rows."""

    def store(rows: DataFrame, number: int) -> None:
        results(rows).write.mode("overwrite").parquet(os.path.join(state_dir, "results", f"{BATCH}={number}"))

    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(store)
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def appended(spark: SparkSession, state_dir: str) -> DataFrame:
    """All stored result rows, of a stream in append mode: it never changes a row, so no
    micro-batch replaces those of another."""
    return spark.read.parquet(os.path.join(state_dir, "results")).drop(BATCH)


def latest(spark: SparkSession, state_dir: str, keys: Sequence[str]) -> DataFrame:
    """The stored result rows of the last micro-batch that had any for their key."""
    results = spark.read.parquet(os.path.join(state_dir, "results"))
    last = results.groupBy(*[F.col(k).alias(f"last_{k}") for k in keys]).agg(F.max(BATCH).alias("last"))
    match = F.col(BATCH) == F.col("last")
    for k in keys:
        match &= F.col(k).eqNullSafe(F.col(f"last_{k}"))
    return results.join(last, match, "left_semi").drop(BATCH)
