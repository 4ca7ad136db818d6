"""Token counts through a cache keyed by content and tokenizer digests.

A text's count never changes for one tokenizer, so counts are stored under the pair
(SHA-256 of the text, SHA-256 of the tokenizer file). A run joins its documents to the
stored counts, encodes each missing text once however many documents hold it, appends
the new counts to the cache and reads all counts from there.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.batches import small_slices, table_of
from ledgerline.llm.tokenizers_io import default_tokenizer, encoder, read_tokenizer
from ledgerline.session import require_checkpoint_dir

CACHE_SCHEMA = "content string, tokenizer string, n_tokens long"


def stored_counts(spark: SparkSession, cache_dir: str) -> DataFrame:
    """All counts of a cache folder; none if nothing was ever written there."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(cache_dir)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return spark.createDataFrame([], CACHE_SCHEMA)
    return spark.read.schema(CACHE_SCHEMA).parquet(cache_dir)


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str) -> DataFrame:
    """``docs`` (doc_id, text) with n_bytes and n_tokens, filling the cache on the way.

    Null text counts as empty. Each input row gives one output row, repeated rows and
    null doc_ids included. Two runs that append the same text store the same count twice,
    which a later run reads as one. Other columns are ignored.
    """
    spark = docs.sparkSession
    file = read_tokenizer(tokenizer_path)
    version = file.digest
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.sha2(text, 256).alias("content"))
    known = stored_counts(spark, cache_dir).where(F.col("tokenizer") == version)
    misses = (
        keyed.join(known, "content", "left_anti")
        .groupBy("content")
        .agg(F.first("text").alias("text"))
    )
    shared = spark.sparkContext.broadcast(tuple(file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(type(file)(*shared.value))
        for part in small_slices(batches):
            counts = [len(ids_of(t)) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("content").cast(pa.string()),
                    pa.array([version] * len(counts), pa.string()),
                    pa.array(counts, pa.int64()),
                ],
                names=["content", "tokenizer", "n_tokens"],
            )

    misses.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_dir)
    counts = (
        stored_counts(spark, cache_dir)
        .where(F.col("tokenizer") == version)
        .groupBy("content")
        .agg(F.max("n_tokens").alias("n_tokens"))
    )
    return (
        keyed.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content")
        .join(counts, "content")
        .select("doc_id", "n_bytes", "n_tokens")
    )


def document_token_counts(
    spark: SparkSession,
    tables_dir: str,
    tokenizer_path: str | None = None,
    cache_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    Name a ``cache_dir`` on shared storage to keep counts between runs; without one the
    run starts from an empty cache beside the session's checkpoints.
    """
    cache_dir = cache_dir or f"{require_checkpoint_dir(spark)}/token-counts-{uuid.uuid4().hex}"
    docs = table_of(spark, tables_dir, "documents")
    counted = count_tokens(docs, tokenizer_path or default_tokenizer(), cache_dir)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
