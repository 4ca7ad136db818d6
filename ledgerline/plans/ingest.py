"""Ingest raw order lines: enforce the declared schema, drop exact repeats and
quarantine invalid rows with their reasons.

A line is invalid when its quantity is missing or below 1, its order is not in
the order headers, or its product is not in the catalogue. Clean lines keep all
their columns unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.relational import distinct_by_key
from ledgerline.sources import Tables

LINE_COLUMNS = [
    "line_id",
    "order_id",
    "product_id",
    "order_qty",
    "unit_price",
    "discount",
    "carrier_tracking",
    "modified_at",
]


def line_reasons(lines: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct lines with a ``reasons`` array (empty for a clean line).

    Exact repeats are dropped clustered on ``order_id``, so the de-duplication and
    the join to the order headers share one shuffle.
    """
    return reasons_of(distinct_by_key(lines.select(LINE_COLUMNS), "order_id"), headers, products)


def reasons_of(unique: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """Lines that hold no repeats, with their ``reasons``. The catalogue join is chosen by size
    (a small catalogue is broadcast)."""
    orders = headers.select("order_id", F.lit(True).alias("__order")).distinct()
    known = products.select("product_id", F.lit(True).alias("__product")).distinct()
    flagged = unique.join(orders, "order_id", "left").join(known, "product_id", "left")
    reasons = F.array_compact(
        F.array(
            F.when(F.col("order_qty").isNull(), F.lit("missing_quantity")),
            F.when(F.col("order_qty") < 1, F.lit("quantity_below_1")),
            F.when(F.col("__order").isNull(), F.lit("unknown_order")),
            F.when(F.col("__product").isNull(), F.lit("unknown_product")),
        )
    )
    return flagged.select(*LINE_COLUMNS, reasons.alias("reasons"))


def ingest_tables(spark: SparkSession, tables) -> dict[str, DataFrame]:
    """Clean lines, quarantined lines with reasons, and a count report
    (``measure, rows``: repeats dropped and rows per reason)."""
    t = Tables(spark, tables)
    raw = t.order_lines
    flagged = line_reasons(raw, t.order_headers, t.products)
    clean = flagged.where(F.size("reasons") == 0).select(LINE_COLUMNS)
    quarantine = flagged.where(F.size("reasons") > 0)
    repeats = raw.groupBy(*LINE_COLUMNS).agg((F.count(F.lit(1)) - 1).alias("extra")).agg(
        F.coalesce(F.sum("extra"), F.lit(0)).cast("long").alias("rows")
    ).select(F.lit("repeats_dropped").alias("measure"), "rows")
    per_reason = quarantine.select(F.explode("reasons").alias("measure")).groupBy("measure").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return {
        "order_lines": clean,
        "quarantine": quarantine,
        "report": repeats.unionByName(per_reason),
    }


def ingest_order_lines(spark: SparkSession, tables) -> DataFrame:
    """The clean order lines: one row per valid line id, columns unchanged."""
    return ingest_tables(spark, tables)["order_lines"]


INGEST_ORDER_LINES_SQL = """
SELECT DISTINCT line_id, order_id, product_id, order_qty, unit_price, discount, carrier_tracking,
       modified_at
FROM order_lines
WHERE order_qty IS NOT NULL AND order_qty >= 1
  AND order_id IN (SELECT order_id FROM order_headers)
  AND product_id IN (SELECT product_id FROM products)
"""


def write_ingest(spark: SparkSession, tables, out_dir: str) -> None:
    """Write clean lines, quarantine and the count report under ``out_dir``."""
    for name, df in ingest_tables(spark, tables).items():
        df.write.mode("overwrite").parquet(os.path.join(out_dir, name))
