"""Customer behaviour over time: retention by cohort, lapses, pauses after growth, and sales per version of a customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans.dimensions import CUSTOMER_VERSIONS_SQL, scd_type2
from ledgerline.sources import Tables


def _month(column: str) -> F.Column:
    return F.trunc(column, "month")


def customer_cohort_retention(spark: SparkSession, tables) -> DataFrame:
    """Per month of first order, how many of those customers ordered in each later month.

    Every cohort has a row for each month up to the latest order, also where nobody
    ordered. Orders are first reduced to one row per customer and month, so the window over
    a customer is bounded by the calendar.
    """
    orders = Tables(spark, tables).order_headers.select(
        "customer_id", _month("order_date").alias("month"), "total_due"
    )
    monthly = orders.groupBy("customer_id", "month").agg(F.sum("total_due").alias("due"))
    own = Window.partitionBy("customer_id")
    active = (
        monthly.withColumn("cohort_month", F.min("month").over(own))
        .groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("active"), F.sum("due").alias("due"))
    )
    latest = orders.agg(F.max("month")).scalar()
    months = F.sequence("cohort_month", latest, F.expr("interval 1 month"))
    grid = active.where("month = cohort_month").select(
        "cohort_month", F.col("active").alias("cohort_size"), F.posexplode(months).alias("months_since", "month")
    )
    count = F.coalesce("active", F.lit(0))
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        count.alias("active_customers"),
        (count / F.col("cohort_size")).alias("retention"),
        F.coalesce("due", F.lit(0)).cast("decimal(29,4)").alias("total_due_sum"),
    )


CUSTOMER_COHORT_RETENTION_SQL = """
WITH o AS (SELECT customer_id, date_trunc('month', order_date) AS month, total_due FROM order_headers),
first AS (SELECT customer_id, min(month) AS cohort FROM o GROUP BY customer_id),
size AS (SELECT cohort, count(*) AS n FROM first GROUP BY cohort),
grid AS (SELECT cohort, n, unnest(generate_series(cohort, (SELECT max(month) FROM o), INTERVAL 1 MONTH))
                AS month FROM size)
SELECT CAST(g.cohort AS DATE) AS cohort_month,
       CAST(date_diff('month', g.cohort, g.month) AS INTEGER) AS months_since, g.n AS cohort_size,
       count(DISTINCT o.customer_id) AS active_customers,
       count(DISTINCT o.customer_id) / g.n AS retention,
       CAST(coalesce(sum(o.total_due), 0) AS DECIMAL(29,4)) AS total_due_sum
FROM grid g LEFT JOIN (o JOIN first USING (customer_id)) ON o.month = g.month AND first.cohort = g.cohort
GROUP BY g.cohort, g.month, g.n
"""


def customer_lapses(spark: SparkSession, tables, days: int = 90) -> DataFrame:
    """Order days that no order of the same customer follows within ``days`` days, with the
    day the customer returned, if any.

    Days so late that their time is not up yet are left out. Whether an order exists in the
    period is a question to the next order day alone, so no orders are paired: a
    customer's days are read in sequence, and there are no more of them than calendar days.
    """
    orders = Tables(spark, tables).order_headers.select("customer_id", F.to_date("order_date").alias("day"))
    latest = orders.agg(F.max("day")).scalar()
    own = Window.partitionBy("customer_id").orderBy("day")
    following = orders.distinct().withColumn("returned_on", F.lead("day").over(own))
    lapsed = F.col("returned_on").isNull() | (F.date_diff("returned_on", "day") > days)
    return following.where(lapsed & (F.date_diff(latest, "day") >= days)).select(
        "customer_id", F.col("day").alias("last_order_day"), "returned_on"
    )


CUSTOMER_LAPSES_SQL = """
WITH o AS (SELECT DISTINCT customer_id, CAST(order_date AS DATE) AS day FROM order_headers)
SELECT customer_id, day AS last_order_day,
       (SELECT min(n.day) FROM o n WHERE n.customer_id = o.customer_id AND n.day > o.day) AS returned_on
FROM o
WHERE day + 90 <= (SELECT max(day) FROM o)
  AND NOT EXISTS (SELECT 1 FROM o n WHERE n.customer_id = o.customer_id
                                      AND n.day > o.day AND n.day <= o.day + 90)
"""


def customer_growth_pauses(spark: SparkSession, tables, order_days: int = 3, pause: int = 60) -> DataFrame:
    """Customers who ordered more each time, then paused, then came back: one row per pause.

    A rise is a run of at least ``order_days`` order days, each with a higher total than the one
    before and less than ``pause`` days after it; the next order follows ``pause`` days later or
    more. ``return_share`` is the returning order day's total as a part of the last one before the
    pause. Orders without a customer or a date are left out. Orders are summed by customer and
    day first, so a customer's window is bounded by the calendar.
    """
    orders = Tables(spark, tables).order_headers.select("customer_id", F.to_date("order_date").alias("day"), "total_due")
    daily = orders.dropna(subset=["customer_id", "day"]).groupBy("customer_id", "day").agg(F.sum("total_due").alias("total"))
    own = Window.partitionBy("customer_id").orderBy("day")
    rises = (F.col("total") > F.lag("total").over(own)) & (F.date_diff("day", F.lag("day").over(own)) < pause)
    steps = daily.select(
        "*",
        F.when(rises, 0).otherwise(1).alias("starts"),
        F.lead(F.struct("day", "total")).over(own).alias("following"),
    )
    runs = (
        steps.withColumn("run", F.sum("starts").over(own))
        .groupBy("customer_id", "run")
        .agg(
            F.min("day").alias("rise_from"),
            F.max("day").alias("rise_to"),
            F.count(F.lit(1)).alias("order_days"),
            F.min_by("total", "day").alias("first_total"),
            F.max_by("total", "day").alias("last_total"),
            F.max_by("following", "day").alias("following"),
        )
    )
    paused = F.date_diff("following.day", "rise_to")
    return runs.where((F.col("order_days") >= order_days) & (paused >= pause)).select(
        "customer_id",
        "rise_from",
        "rise_to",
        "order_days",
        F.col("first_total").cast("decimal(29,4)").alias("first_total"),
        F.col("last_total").cast("decimal(29,4)").alias("last_total"),
        F.col("following.day").alias("returned_on"),
        paused.alias("pause_days"),
        (F.col("following.total").cast("double") / F.col("last_total").cast("double")).alias("return_share"),
    )


CUSTOMER_GROWTH_PAUSES_SQL = """
WITH d AS (SELECT customer_id, CAST(order_date AS DATE) AS day, sum(total_due) AS total FROM order_headers
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL),
back AS (SELECT n.customer_id, n.day AS returned_on, n.total AS return_total, max(b.day) AS rise_to
         FROM d n JOIN d b ON b.customer_id = n.customer_id AND b.day < n.day
         GROUP BY ALL HAVING n.day - max(b.day) >= 60),
-- A rise begins on the latest day that is no higher step within 60 days of the order day before it.
first AS (SELECT * FROM d WHERE NOT coalesce(total > (
            SELECT max_by(b.total, b.day) FROM d b
            WHERE b.customer_id = d.customer_id AND b.day < d.day
            HAVING d.day - max(b.day) < 60), FALSE)),
rise AS (SELECT back.*, (SELECT max(f.day) FROM first f
                         WHERE f.customer_id = back.customer_id AND f.day <= back.rise_to) AS rise_from FROM back)
SELECT r.customer_id, r.rise_from, r.rise_to, count(*) AS order_days,
       CAST(min_by(d.total, d.day) AS DECIMAL(29,4)) AS first_total,
       CAST(max_by(d.total, d.day) AS DECIMAL(29,4)) AS last_total, r.returned_on,
       CAST(r.returned_on - r.rise_to AS INTEGER) AS pause_days,
       CAST(r.return_total AS DOUBLE) / CAST(max_by(d.total, d.day) AS DOUBLE) AS return_share
FROM rise r JOIN d ON d.customer_id = r.customer_id AND d.day BETWEEN r.rise_from AND r.rise_to
GROUP BY r.customer_id, r.rise_from, r.rise_to, r.returned_on, r.return_total
HAVING count(*) >= 3
"""


def sales_by_customer_version(spark: SparkSession, tables) -> DataFrame:
    """Orders and their total for every version of a customer, by the version valid on the
    order day.

    Orders are summed per customer and day before they meet the versions, so the range
    condition is checked on rows bounded by the calendar.
    """
    t = Tables(spark, tables)
    daily = (
        t.order_headers.groupBy("customer_id", F.to_date("order_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total_due").alias("due"))
    )
    valid = (
        (F.col("id") == F.col("customer_id"))
        & (F.col("start_date") <= F.col("day"))
        & (F.col("end_date").isNull() | (F.col("day") < F.col("end_date")))
    )
    return (
        scd_type2(spark, t)
        .join(daily, valid, "left")
        .groupBy("id", "version", "city")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("orders"),
            F.coalesce(F.sum("due"), F.lit(0)).cast("decimal(29,4)").alias("total_due_sum"),
        )
    )


SALES_BY_CUSTOMER_VERSION_SQL = CUSTOMER_VERSIONS_SQL + """
SELECT v.id, v.version, v.city, count(o.order_id) AS orders,
       CAST(coalesce(sum(o.total_due), 0) AS DECIMAL(29,4)) AS total_due_sum
FROM v LEFT JOIN order_headers o
  ON o.customer_id = v.id AND v.start_date <= CAST(o.order_date AS DATE)
 AND (v.end_date IS NULL OR CAST(o.order_date AS DATE) < v.end_date)
GROUP BY v.id, v.version, v.city
"""
