"""A run that is sequential per key and resumes where late rows begin.

Placing order lines depends on every earlier request of the product. One product can hold a large
share of all requests, too many to keep and redo as one state value. :class:`OrderedReplay`
therefore logs the requests and redoes a product only from the earliest new one.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.streaming.results import BATCH

BUCKET = "key_bucket"
# tasks writing one bucket of an ordered replay's results
WRITE_SLICES = 4


def _null_safe_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> F.Column:
    match = None
    for k in keys:
        cond = left[k].eqNullSafe(right[k])
        match = cond if match is None else match & cond
    return match


def _read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet rows under ``path``, or None while nothing has been written."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class OrderedReplay:
    """``foreachBatch`` handler for runs that are sequential per key in an order
    column and can resume from the state after any row (a stock fold resumes from
    the stock left after its last accepted request).

    Each micro-batch logs its rows by a hash bucket of the key. A touched key is
    refolded only from ``start``, the smallest order value the micro-batch brought
    for it; results before ``start`` stay as they are. When rows arrive in order,
    a micro-batch folds only its own rows, however long the key's history, and
    Parquet statistics on the order column let the log scan skip older files; a
    late row refolds its key from that row on.

    ``resume(prior, rows)`` receives ``prior`` (None before the first results):
    per touched key, the ``prior_columns`` of its current result row just before
    ``start`` among those where ``prior_filter`` holds, at most one row per key; and
    ``rows``: the logged rows of the touched keys from ``start`` on. It returns
    their result rows, which carry the key columns and the order column. ``rows_schema``
    declares the stream's columns.

    The current result of a (key, order value) is the one written by the latest
    micro-batch whose ``start`` for that key was not after it.

    A micro-batch is folded in the session ``spark``: the stream's own session runs without
    adaptive execution, so every small shuffle there would keep all its tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        keys: Sequence[str],
        order: str,
        resume: Callable[[DataFrame | None, DataFrame], DataFrame],
        prior_filter: F.Column,
        prior_columns: Sequence[str],
        rows_schema: str,
        buckets: int = 64,
    ):
        self.spark = spark
        self.state_dir = state_dir
        self.keys = list(keys)
        self.buckets = buckets
        self.order = order
        self.resume = resume
        self.prior_filter = prior_filter
        self.prior_columns = list(prior_columns)
        self.rows_schema = rows_schema

    def path(self, part: str) -> str:
        return os.path.join(self.state_dir, part)

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets))

    def _current(self, touched: DataFrame, results: DataFrame) -> DataFrame:
        # per (key, micro-batch): the earliest start of any later micro-batch of
        # the key; one row per micro-batch that touched the key
        later = Window.partitionBy(*self.keys).orderBy(F.col(BATCH).desc()).rowsBetween(
            Window.unboundedPreceding, -1
        )
        cuts = touched.select(
            *[F.col(k).alias(f"__c_{k}") for k in self.keys],
            F.col(BATCH).alias("__c_batch"),
            F.min("start").over(later).alias("__cut"),
        )
        cond = results[BATCH] == cuts["__c_batch"]
        for k in self.keys:
            cond = cond & results[k].eqNullSafe(cuts[f"__c_{k}"])
        return (
            results.join(cuts, cond)
            .where(F.col("__cut").isNull() | (F.col(self.order) < F.col("__cut")))
            .drop(*cuts.columns)
        )

    def _prior(self, spark: SparkSession, touched: DataFrame, batch_id: int,
               buckets: list) -> DataFrame | None:
        old_touched = _read_parquet_or_none(spark, self.path("touched"))
        old_results = _read_parquet_or_none(spark, self.path("results"))
        if old_touched is None or old_results is None:
            return None
        in_scope = (F.col(BATCH) < batch_id) & F.col(BUCKET).isin(buckets)
        narrow = [*self.keys, self.order, *self.prior_columns, BATCH, BUCKET]
        current = self._current(
            old_touched.where(in_scope), old_results.where(in_scope).select(narrow)
        )
        before = current.join(
            touched,
            _null_safe_match(current, touched, self.keys)
            & (current[self.order] < touched["start"]),
            "left_semi",
        ).where(self.prior_filter)
        last = F.max_by(F.struct(*self.prior_columns), self.order)
        return before.groupBy(*self.keys).agg(last.alias("__p")).select(*self.keys, "__p.*")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        columns = batch.columns
        where = f"{BATCH}={batch_id}"
        arrived = os.path.join(self.path("log"), where)
        batch.withColumn(BUCKET, self._bucket()).write.mode("overwrite").partitionBy(BUCKET).parquet(arrived)
        logged = spark.read.schema(f"{self.rows_schema}, {BUCKET} LONG").parquet(arrived)
        touched = logged.groupBy(*self.keys, BUCKET).agg(F.min(self.order).alias("start"))
        touched = touched.cache()
        # one scalar and at most one value per bucket: drive static pruning of
        # the log by bucket and by the order column's Parquet statistics
        bounds = touched.groupBy(BUCKET).agg(F.min("start").alias("lo")).collect()
        if not bounds:
            touched.unpersist()
            return
        buckets = [r[0] for r in bounds]
        lows = [r[1] for r in bounds if r[1] is not None]
        log = spark.read.parquet(self.path("log")).where(
            F.col(BUCKET).isin(buckets) & (F.col(BATCH) <= batch_id)
        )
        if lows and len(lows) == len(bounds):
            log = log.where(F.col(self.order) >= min(lows))
        rows = log.join(
            touched,
            _null_safe_match(log, touched, self.keys) & (log[self.order] >= touched["start"]),
            "left_semi",
        ).select(columns)
        result = self.resume(self._prior(spark, touched, batch_id, buckets), rows)
        # one file per bucket (and slice of the order column, so a hot key's
        # bucket is written by several tasks) rather than one per task and bucket
        slices = F.pmod(F.xxhash64(F.col(self.order)), F.lit(WRITE_SLICES))
        result.withColumn(BUCKET, self._bucket()).repartition(BUCKET, slices).write.mode(
            "overwrite"
        ).partitionBy(BUCKET).parquet(os.path.join(self.path("results"), where))
        touched.repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(
            os.path.join(self.path("touched"), where)
        )
        touched.unpersist()

    def current(self, spark: SparkSession) -> DataFrame:
        """The current result rows of every key; none while the stream has brought no rows."""
        touched = _read_parquet_or_none(spark, self.path("touched"))
        if touched is None:
            return self.resume(None, spark.createDataFrame([], self.rows_schema))
        results = spark.read.parquet(self.path("results"))
        return self._current(touched, results).drop(BATCH, BUCKET)


def run_available(source: DataFrame, handler: OrderedReplay) -> None:
    """Process every file available now in micro-batches and stop."""
    query = (
        source.writeStream.foreachBatch(handler)
        .option("checkpointLocation", handler.path("checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
