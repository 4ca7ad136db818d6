"""Mixing sources to target shares along a time-varying curriculum.

Every source has a target number of words and a schedule that says how fast it is used
up over the training time from 0 to 1. The integral of the schedule is the source's
cumulative demand; inverting it at a document's place in its source's word count gives
the document's training position. Sorting all documents by position yields the mix.
Everything runs as DataFrame expressions.

A source's running word count is a sum over two levels, buckets of a few thousand
documents and the documents of one bucket, so a source that holds most rows is spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.batches import ROW_KEY, keyed_rows, once, row_key, table_of, written

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Relative weights, dealt to the sources in order of their names, again and again.
WEIGHTS = (5.0, 2.0, 1.0)
# How each of them moves: a source's rate is its mean times 1 + drift * (2 * time - 1).
DRIFTS = (-0.5, 0.0, 0.5)
BUCKET_ROWS = 4096


def source_targets(
    sizes: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    drifts: tuple[float, ...] = DRIFTS,
    share: float = 1.5,
    most: float = 2.0,
) -> DataFrame:
    """One row per source of ``sizes`` (source, size): its rows, words, target and drift.

    All targets together come to ``share`` times all words, in proportion to the weights,
    but none exceeds ``most`` times its source's words: the excess goes to the others by
    weight until none is above. That is ``min(most * words, level * weight)`` for one
    common level, found by filling the sources in order of their limit per weight.
    The windows hold one row per source. A null source comes last.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit_per_weight", "place")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    def cycle(values: tuple[float, ...]) -> Column:
        at = (F.col("place") % len(values) + 1).cast("int")
        return F.element_at(F.array(*map(F.lit, values)), at)

    return (
        sizes.groupBy("source")
        .agg(F.count(F.lit(1)).alias("source_rows"), F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", cycle(weights))
        .withColumn("drift", cycle(drifts))
        .withColumn("limit_per_weight", most * F.col("source_size") / F.col("weight"))
        .withColumn("filled", F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0.0)))
        .withColumn(
            "open_weight",
            F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)),
        )
        .withColumn(
            "level",
            (share * F.sum("source_size").over(everything) - F.col("filled")) / F.col("open_weight"),
        )
        # The common level is the first that the next source's limit is not below.
        .withColumn(
            "level",
            F.min(F.when(F.col("level") <= F.col("limit_per_weight"), F.struct("limit_per_weight", "level")))
            .over(everything)
            .getField("level"),
        )
        .withColumn(
            "target",
            F.least(most * F.col("source_size"), F.coalesce("level", F.lit(float("inf"))) * F.col("weight")),
        )
        .select("source", "place", "source_rows", "source_size", "target", "drift")
    )


def position(reached: Column, target: Column, drift: Column) -> Column:
    """The time at which a source's cumulative demand comes to ``reached`` words: the
    inverse of ``target * (t + drift * (t**2 - t))``."""
    part = F.when(target > 0, F.least(reached / target, F.lit(1.0)))
    linear = 1 - drift
    return F.when(drift == 0, part).otherwise(
        (F.sqrt(linear * linear + 4 * drift * part) - linear) / (2 * drift)
    )


def curriculum(docs: DataFrame, *more: Column, **targets) -> DataFrame:
    """The mix of ``docs`` (doc_id, source, text), one row per input row.

    Returns doc_id, size, source_size, target, taken, and passes: for each time the
    document is used, the words taken and their training position; and ``more``, named
    expressions over the columns of ``docs``. Within a source, documents come in the order of
    a hash of their doc_id, or of their text without one, so reruns agree; after the last
    one the source starts again, until its target is reached. The document at that border
    is taken whole or not at all, whichever comes nearer to the target. Texts without words, null ones included, take part with size 0 and
    are never used.
    """
    size = F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(WORD_PATTERN))
    place = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    sized = written(
        docs.select(
            "doc_id",
            "source",
            size.cast("long").alias("size"),
            F.shiftrightunsigned(place, 1).alias("order"),
            F.struct(F.xxhash64("text").alias("text_hash"), *more).alias("more"),
        )
    )
    sources = source_targets(sized, **targets)
    buckets = F.ceil(F.col("source_rows") / BUCKET_ROWS)
    placed = sized.join(
        sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))
    ).withColumn("bucket", F.floor(F.col("order") / float(1 << 63) * buckets))
    totals = placed.groupBy("place", "bucket").agg(F.sum("size").alias("bucket_size"))
    earlier = (
        Window.partitionBy("place").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = totals.select(
        "place", "bucket", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("earlier")
    )
    within = (
        Window.partitionBy("place", "bucket")
        .orderBy("order", "doc_id", "more")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    before = F.col("earlier") + F.sum("size").over(within) - F.col("size")

    def used(begin: Column) -> Column:
        words = F.when(2 * (F.col("target") - begin) >= F.col("size"), F.col("size")).otherwise(0)
        return F.struct(
            words.alias("words"),
            position(begin + words / 2, F.col("target"), F.col("drift")).alias("position"),
        )

    both = F.array(used(F.col("before")), used(F.col("before") + F.col("source_size")))
    return (
        placed.join(totals, ["place", "bucket"])
        .withColumn("before", before)
        .withColumn("passes", F.filter(both, lambda p: p.getField("words") > 0))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.aggregate("passes", F.lit(0).cast("long"), lambda n, p: n + p.getField("words")).alias("taken"),
            "passes",
            *[F.col("more").getField(c).alias(c) for c in sized.schema["more"].dataType.names[1:]],
        )
    )


def mixed_documents(docs: DataFrame, **targets) -> DataFrame:
    """The documents of the mix in training order, with the columns of ``docs``.

    A document used twice appears twice. Rows may share a doc_id or have none, and may be
    repeated.
    """
    plan = written(curriculum(docs, *row_key(*docs.columns), **targets).select(*ROW_KEY, "passes"))
    # Each repeated row has its own part in the plan, which one of them can stand for.
    repeated = plan.groupBy(*ROW_KEY).count().where("count > 1").select(*ROW_KEY)
    rows = once(keyed_rows(docs, *docs.columns), repeated)
    return (
        rows.join(plan.select(*ROW_KEY, F.explode("passes").alias("pass")), ROW_KEY)
        .orderBy("pass.position", "row.doc_id", *ROW_KEY)
        .select("row.*")
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, and when it first uses it."""
    docs = table_of(spark, tables_dir, "documents")
    return (
        curriculum(docs)
        .withColumn("position", F.try_element_at("passes", F.lit(1)).getField("position"))
        .drop("passes")
        .orderBy(F.col("position").asc_nulls_last(), "doc_id")
    )
