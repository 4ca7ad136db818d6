"""Maintenance runs fed by Structured Streaming.

Each job streams one table's files (in micro-batches of ``max_files_per_trigger``
files, or by size), keeps its state in ``state_dir`` (by default under the session's
checkpoint folder) and returns the current result once every available file is
processed. Running a job again with the same state folder resumes: files already
processed are skipped and new ones are merged. The final result equals the batch
job over the whole table, whatever the micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import exact_line_amount
from ledgerline.operators import scd
from ledgerline.operators.history import change_history
from ledgerline.plans import dimensions, ingest, orders
from ledgerline.session import stored
from ledgerline.sources import TABLE_DDL, Tables
from ledgerline.streaming.replay import OrderedReplay, run_available
from ledgerline.streaming.results import (
    appended,
    default_state_dir,
    file_stream,
    latest,
    rows_of,
    store_results,
    with_history,
)


def stream_scd_type2(
    spark: SparkSession,
    tables_dir: str,
    source: str | None = None,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge the customer feed, read as a stream, into the versioned dimension.

    The ids a micro-batch touches are derived again from all their feed rows, so a batch
    arriving after a later one still lands in ``feed_date`` order and a re-sent
    batch changes nothing.
    """
    columns = ["id", "version", "name", "address", "city", "start_date", "end_date", "current_flag"]
    state_dir = state_dir or default_state_dir(spark, "stream_scd_type2", tables_dir, source)
    feed = file_stream(spark, "customer_feed", tables_dir, source, max_files_per_trigger)

    def versions(histories: DataFrame) -> DataFrame:
        daily = dimensions.feed_batches(rows_of(histories))
        return scd.type2(daily, "id", "feed_date", dimensions.TRACKED).select(columns)

    store_results(with_history(feed, "id"), state_dir, versions)
    return latest(spark, state_dir, ["id"])


def stream_subject_requests(
    spark: SparkSession,
    tables_dir: str,
    source: str | None = None,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply elective change requests read as a stream; the history of each student with
    new requests is derived again from all the student's requests in ``seq`` order."""
    state_dir = state_dir or default_state_dir(spark, "stream_subject_requests", tables_dir, source)
    requests = file_stream(spark, "subject_requests", tables_dir, source, max_files_per_trigger)
    asked = requests.select("student_id", "subject_id", "seq")

    def assignments(histories: DataFrame) -> DataFrame:
        # numbering reads the rows several times, and each reading would run the stateful stream again
        found = change_history(rows_of(stored(histories, spark)), "student_id", "subject_id", "seq")
        return found.select("student_id", "version", "subject_id", "is_valid")

    store_results(with_history(asked, "student_id"), state_dir, assignments)
    return latest(spark, state_dir, ["student_id"])


def _place_replay(spark, tables_dir, source, state_dir, max_files_per_trigger) -> OrderedReplay:
    products = Tables(spark, tables_dir).products

    def resume(prior: DataFrame | None, rows: DataFrame) -> DataFrame:
        # a product resumes with the stock left after its last accepted request
        opening = products
        if prior is not None:
            opening = (
                products.join(
                    prior.select("product_id", F.col("stock_after").alias("__left")),
                    "product_id",
                    "left",
                )
                .withColumn("stock_qty", F.coalesce(F.col("__left").cast("int"), F.col("stock_qty")))
                .drop("__left")
            )
        return orders.place_order_lines(spark, {"line_requests": rows, "products": opening})

    job = "stream_place_order_lines"
    handler = OrderedReplay(
        spark,
        state_dir or default_state_dir(spark, job, tables_dir, source),
        ["product_id"],
        "seq",
        resume,
        prior_filter=F.col("stock_after").isNotNull(),
        prior_columns=["stock_after"],
        rows_schema=TABLE_DDL["line_requests"],
        # most micro-batches touch most products, so finer buckets would prune
        # little and only multiply the files each micro-batch writes
        buckets=16,
    )
    stream = file_stream(spark, "line_requests", tables_dir, source, max_files_per_trigger)
    run_available(stream.where(F.col("action") == "insert"), handler)
    return handler


def stream_place_order_lines(
    spark: SparkSession,
    tables_dir: str,
    source: str | None = None,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Place insert requests read as a stream. A micro-batch refolds each product
    it touches from the earliest request it brought for it, starting from the
    stock left after the product's last accepted request before that; so requests
    arriving in order are folded once, late or reordered requests land in ``seq``
    order, and no request is placed twice."""
    h = _place_replay(spark, tables_dir, source, state_dir, max_files_per_trigger)
    return h.current(spark)


def stream_place_order_lines_tables(
    spark: SparkSession,
    tables_dir: str,
    source: str | None = None,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> dict[str, DataFrame]:
    """Outcomes and products with lowered stock after the stream run."""
    h = _place_replay(spark, tables_dir, source, state_dir, max_files_per_trigger)
    outcomes = h.current(spark)
    products = orders._final_stock(Tables(spark, tables_dir).products, outcomes)
    return {"outcomes": outcomes, "products": products}


def stream_daily_product_sales(
    spark: SparkSession,
    tables_dir: str,
    source: str | None = None,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per product and calendar day of ``modified_at``: distinct lines, quantity
    and exact revenue. Seen lines and running totals are kept in Spark's state, so a
    late line updates its day."""
    state_dir = state_dir or default_state_dir(spark, "stream_daily_product_sales", tables_dir, source)
    lines = file_stream(spark, "order_lines", tables_dir, source, max_files_per_trigger)
    amount = F.sum(exact_line_amount("order_qty", "unit_price", "discount"))
    sales = (
        lines.dropDuplicates(["line_id"])
        .groupBy("product_id", F.to_date("modified_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum("order_qty"), F.lit(0)).cast("long").alias("quantity"),
            F.coalesce(amount, F.lit(0)).cast("decimal(38,8)").alias("revenue"),
        )
    )
    store_results(sales, state_dir)
    return latest(spark, state_dir, ["product_id", "day"])


def _ingested(spark, tables_dir, source, state_dir, max_files_per_trigger) -> DataFrame:
    """Every line once, with its reasons for quarantine."""
    state_dir = state_dir or default_state_dir(spark, "stream_ingest_order_lines", tables_dir, source)
    t = Tables(spark, tables_dir)
    headers, products = t.order_headers, t.products
    lines = file_stream(spark, "order_lines", tables_dir, source, max_files_per_trigger)
    store_results(
        lines.dropDuplicates(["line_id"]),
        state_dir,
        # the stream has dropped all repeats, so they are not looked for again
        lambda new: ingest.reasons_of(new, headers, products),
        mode="append",
    )
    return appended(spark, state_dir)


def stream_ingest_order_lines(
    spark: SparkSession,
    tables_dir: str,
    source: str | None = None,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest order lines read as a stream: repeats of a line id are dropped across
    micro-batches and invalid lines are kept apart with their reasons."""
    lines = _ingested(spark, tables_dir, source, state_dir, max_files_per_trigger)
    return lines.where(F.size("reasons") == 0).select(ingest.LINE_COLUMNS)


def stream_ingest_order_lines_tables(
    spark: SparkSession,
    tables_dir: str,
    source: str | None = None,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> dict[str, DataFrame]:
    """Clean lines and the quarantine (lines with reasons) after the stream run."""
    cur = _ingested(spark, tables_dir, source, state_dir, max_files_per_trigger)
    return {
        "order_lines": cur.where(F.size("reasons") == 0).select(ingest.LINE_COLUMNS),
        "quarantine": cur.where(F.size("reasons") > 0),
    }
