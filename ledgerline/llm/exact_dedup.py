"""Exact de-duplication by content-defined chunk recipes.

A text is cut where its content says so (after a full stop or line break, once a chunk
is long enough), so equal texts always give equal chunks and texts that share passages
share chunks. Each chunk is known by its SHA-256 digest; a text's recipe is the ordered
list of its chunks' digests. Documents are compared by recipe, so long texts never move:
only 32 bytes for each chunk do. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.batches import table_of, written

# At least 1,024 characters up to a full stop or line break; without one within 8,192
# characters, or near the end of the text, as much as there is.
CHUNK_PATTERN = r"(?s).{1023,8191}?[.\n]|.{1,8192}"


def chunks(text: Column) -> Column:
    """The chunks of a text in order; joined they give the text again. Null and empty
    texts have none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(CHUNK_PATTERN), F.lit(0))


def recipe(text: Column) -> Column:
    """The ordered chunk identifiers of a text."""
    return F.transform(chunks(text), lambda chunk: F.unhex(F.sha2(chunk, 256)))


def chunk_store(docs: DataFrame) -> DataFrame:
    """Every distinct chunk once: its identifier, text and number of uses. With the
    recipes it holds the whole corpus without repeats."""
    each = docs.select(F.explode(chunks(F.col("text"))).alias("chunk"))
    return (
        each.groupBy("chunk")
        .count()
        .select(F.unhex(F.sha2("chunk", 256)).alias("chunk_id"), "chunk", "count")
    )


def exact_groups(docs: DataFrame, *more: Column) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept, ``more``.

    Equal texts form a group and the row with the largest doc_id is kept. Null counts as
    empty text. ``group_size`` counts rows; exact repeats of a row have one doc_id and
    so one verdict. In a group without any doc_id, keep_id is null and its rows are kept.
    ``more`` are named expressions over the columns of ``docs``.
    """
    recipes = docs.select("doc_id", recipe(F.col("text")).alias("recipe"), *more)
    groups = (
        docs.select("doc_id", recipe(F.col("text")).alias("recipe"))
        .groupBy("recipe")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    return recipes.join(groups, "recipe").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        *[c for c in recipes.columns if c not in ("doc_id", "recipe")],
    )


def digest(text: Column) -> Column:
    """SHA-256 of a text in UTF-8, as lowercase hex digits. Null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each distinct text, with all its columns: one with the largest
    doc_id, or one without any where no equal text has one.

    A doc_id usually says which row is meant. Rows that share theirs, repeated ones and
    those without any included, are told apart by the digest of their text.
    """
    verdicts = written(exact_groups(docs, digest(F.col("text")).alias("digest")))
    shared = written(
        verdicts.groupBy("doc_id").count().where("count > 1 or doc_id is null").select("doc_id")
    )
    elsewhere = written(verdicts.where("not kept").select("doc_id").union(shared))
    sole = docs.where(F.col("doc_id").isNotNull()).join(elsewhere, "doc_id", "left_anti")

    staying = verdicts.where("kept").select(F.col("doc_id").alias("keep_id"), "digest").distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    apart = (
        rows.join(shared, F.col("row.doc_id").eqNullSafe(F.col("doc_id")), "left_semi")
        .select("row", F.col("row.doc_id").alias("doc_id"), digest(F.col("row.text")).alias("text_digest"))
        .join(
            staying,
            F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("text_digest") == F.col("digest")),
            "left_semi",
        )
        .dropDuplicates(["doc_id", "text_digest"])
    )
    return sole.select(docs.columns).union(apart.select("row.*"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays, the size of its group and its text's digest."""
    docs = table_of(spark, tables_dir, "documents")
    return exact_groups(docs, digest(F.col("text")).alias("text_sha256"))
