"""Sales over time: price changes between order days, open orders by day, and monthly totals
that late orders still change."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.relational import distinct_by_key, tasks_for
from ledgerline.session import require_checkpoint_dir
from ledgerline.sources import Tables
from ledgerline.sources.snapshots import publish, published


def line_price_changes(spark: SparkSession, tables) -> DataFrame:
    """Every order line's unit price beside the product's latest price from an earlier day.

    The earlier price is that of the last line of the product's previous order day (by order
    date, then line id). Lines are reduced to one row per product and day before any
    window, so even the most sold product's window is bounded by the calendar. They are dealt
    out by product and day once, for this and for the join with the earlier prices.
    """
    t = Tables(spark, tables)
    orders = t.order_headers.select("order_id", "order_date", F.to_date("order_date").alias("order_day"))
    columns = ["line_id", "order_id", "product_id", "unit_price"]
    tasks = tasks_for(t.order_lines)
    unique = distinct_by_key(t.order_lines.select(columns), "order_id", tasks)
    lines = unique.join(orders, "order_id").repartition(tasks, "product_id", "order_day")
    last = F.max_by("unit_price", F.struct("order_date", "line_id")).alias("price")
    before = Window.partitionBy("product_id").orderBy("order_day")
    days = lines.groupBy("product_id", "order_day").agg(last)
    earlier = days.select(
        "product_id",
        "order_day",
        F.lag("order_day").over(before).alias("previous_day"),
        F.lag("price").over(before).alias("previous_price"),
    )
    return lines.join(earlier, ["product_id", "order_day"]).select(
        "line_id",
        "product_id",
        "order_day",
        "unit_price",
        "previous_day",
        "previous_price",
        (F.col("unit_price") - F.col("previous_price")).alias("price_change"),
    )


LINE_PRICE_CHANGES_SQL = """
WITH l AS (SELECT DISTINCT line_id, product_id, unit_price, order_date, CAST(order_date AS DATE) AS day
           FROM order_lines JOIN order_headers USING (order_id)),
p AS (SELECT product_id, day, unit_price FROM l
      QUALIFY row_number() OVER (PARTITION BY product_id, day ORDER BY order_date DESC, line_id DESC) = 1)
SELECT l.line_id, l.product_id, l.day AS order_day, l.unit_price, p.day AS previous_day,
       p.unit_price AS previous_price, l.unit_price - p.unit_price AS price_change
FROM l ASOF LEFT JOIN p ON p.product_id = l.product_id AND p.day < l.day
"""


def open_orders_by_day(spark: SparkSession, tables) -> DataFrame:
    """Per calendar day, the orders placed but not yet shipped, what they are worth, and how
    many of them were overdue.

    An order adds to the day it opens and takes away from the day it ships, and the same for
    being overdue. These changes are summed by day first; the running sums go over one row
    per calendar day, so no order is repeated for the days it stays open.
    """
    orders = Tables(spark, tables).order_headers.select(
        F.to_date("order_date").alias("opened"),
        F.to_date("ship_date").alias("shipped"),
        F.date_add(F.to_date("due_date"), 1).alias("late"),
        "total_due",
    )
    overdue = F.greatest("opened", "late")
    ships = F.col("shipped").isNotNull()

    def change(day: F.Column, open_orders: int, overdue_orders: int) -> F.Column:
        due = (F.col("total_due") * open_orders).cast("decimal(19,4)")
        return F.struct(
            day.alias("day"), F.lit(open_orders).alias("open"), due.alias("due"), F.lit(overdue_orders).alias("overdue")
        )

    gets_overdue = ~ships | (overdue < F.col("shipped"))
    changes = F.array_compact(
        F.array(
            change(F.col("opened"), 1, 0),
            F.when(ships, change(F.col("shipped"), -1, 0)),
            F.when(gets_overdue, change(overdue, 0, 1)),
            F.when(gets_overdue & ships, change(F.col("shipped"), 0, -1)),
        )
    )
    held = orders.where(~ships | (F.col("shipped") > F.col("opened")))
    daily = held.select(F.inline(changes)).groupBy("day").agg(*[F.sum(c).alias(c) for c in ("open", "due", "overdue")])
    spine = orders.agg(F.min("opened").alias("lo"), F.max("opened").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    so_far = Window.orderBy("day")  # one row for each calendar day

    def running(column: str, kind: str) -> F.Column:
        return F.coalesce(F.sum(column).over(so_far), F.lit(0)).cast(kind)

    return spine.join(daily, "day", "left").select(
        "day",
        running("open", "long").alias("open_orders"),
        running("due", "decimal(29,4)").alias("open_total_due"),
        running("overdue", "long").alias("overdue_orders"),
    )


OPEN_ORDERS_BY_DAY_SQL = """
WITH o AS (SELECT CAST(order_date AS DATE) AS opened, CAST(ship_date AS DATE) AS shipped,
                  CAST(due_date AS DATE) AS due, total_due FROM order_headers),
d AS (SELECT CAST(unnest(generate_series(min(opened), max(opened), INTERVAL 1 DAY)) AS DATE) AS day FROM o)
SELECT d.day, count(o.opened) AS open_orders,
       CAST(coalesce(sum(o.total_due), 0) AS DECIMAL(29,4)) AS open_total_due,
       count(*) FILTER (WHERE o.due < d.day) AS overdue_orders
FROM d LEFT JOIN o ON o.opened <= d.day AND (o.shipped IS NULL OR o.shipped > d.day)
GROUP BY d.day
"""


def load_sales_months(spark: SparkSession, tables, store: str, until: str | None = None) -> DataFrame | None:
    """Add newly arrived months (up to the first day ``until``, or all) to the monthly totals in
    the folder ``store``, and return all totals stored so far (None if there are none).

    An order arrives in the month it was last modified, but not before the month it was placed.
    Arrival months are loaded in ascending order; those up to the last one loaded are skipped, so
    running a load again changes nothing. A load reads earlier totals, never earlier orders, and
    appears in the folder whole or not at all.
    """
    loads = published(spark, store)
    earlier = spark.read.parquet(*[f"{store}/{name}/totals" for name in loads]) if loads else None
    placed = F.trunc("order_date", "month")
    orders = Tables(spark, tables).order_headers.select(
        placed.alias("order_month"), F.greatest(placed, F.trunc("modified_at", "month")).alias("arrival_month"), "total_due"
    )
    if loads:
        orders = orders.where(F.col("arrival_month") > F.lit(loads[-1]).cast("date"))
    if until is not None:
        orders = orders.where(F.col("arrival_month") <= F.lit(until).cast("date"))
    newest = orders.agg(F.max("arrival_month")).first()[0]
    if newest is None:
        return earlier
    added = orders.groupBy("order_month", "arrival_month").agg(
        F.count(F.lit(1)).alias("orders_added"), F.sum("total_due").cast("decimal(29,4)").alias("total_due_added")
    )
    # One row for each pair of months.
    so_far = F.sum("total_due_added").over(Window.partitionBy("order_month").orderBy("arrival_month"))
    if earlier is not None:
        stored = earlier.groupBy("order_month").agg(F.max_by("total_due_so_far", "arrival_month").alias("stored"))
        added = added.join(stored, "order_month", "left")
        so_far = so_far + F.coalesce("stored", F.lit(0))
    columns = ["order_month", "arrival_month", "orders_added", "total_due_added"]
    totals = added.select(*columns, so_far.cast("decimal(29,4)").alias("total_due_so_far"))
    publish({"totals": totals}, f"{store}/{newest}")
    return spark.read.parquet(*[f"{store}/{name}/totals" for name in (*loads, str(newest))])


def close_sales_months(spark: SparkSession, tables, store: str | None = None) -> DataFrame:
    """Monthly sales totals and how each month's total grew as its orders arrived late: one row per
    month of order and month of arrival.

    The totals are kept in ``store`` (see :func:`load_sales_months`); without it they start
    afresh in a new folder beside the session's checkpoints.
    """
    store = store or f"{require_checkpoint_dir(spark)}/sales-months-{uuid.uuid4().hex}"
    found = load_sales_months(spark, tables, store)
    if found is None:
        schema = (
            "order_month date, arrival_month date, orders_added long, total_due_added decimal(29,4), "
            "total_due_so_far decimal(29,4)"
        )
        return spark.createDataFrame([], schema)
    return found


CLOSE_SALES_MONTHS_SQL = """
WITH o AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, total_due,
                  CAST(date_trunc('month', greatest(order_date, modified_at)) AS DATE) AS arrival_month
           FROM order_headers)
SELECT order_month, arrival_month, count(*) AS orders_added,
       CAST(sum(total_due) AS DECIMAL(29,4)) AS total_due_added,
       CAST(sum(sum(total_due)) OVER (PARTITION BY order_month ORDER BY arrival_month) AS DECIMAL(29,4))
         AS total_due_so_far
FROM o GROUP BY order_month, arrival_month
"""
