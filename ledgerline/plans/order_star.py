"""The company's own orders as a star schema at order-line grain."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import exact_line_amount
from ledgerline.session import require_checkpoint_dir, stored
from ledgerline.sources import Tables
from ledgerline.sources.snapshots import publish

DIMENSIONS = {
    "dim_product": ("products", ["product_id", "product_number", "name", "category_name", "subcategory_name", "list_price", "standard_cost"]),
    "dim_customer": ("customers", ["customer_id", "account_number", "store_name", "first_name", "last_name", "city", "country_code", "territory_id"]),
    "dim_employee": ("staff", ["employee_id", "first_name", "last_name", "job_title", "department"]),
}


def _share(amount: str, weight: Column, weights: Column) -> Column:
    """The part of ``amount`` that falls to ``weight`` of ``weights``, rounded down to four
    decimals. Worked out in whole numbers, so nothing is lost before the rounding."""
    units = (F.col(amount) * 10_000).cast("decimal(19,0)") * weight.cast("decimal(19,0)")
    # pmod keeps the division from rounding up where the amount is negative.
    whole = F.call_function("div", F.when(units < 0, units - F.pmod(units, weights)).otherwise(units), weights)
    return (whole.cast("decimal(19,0)") / 10_000).cast("decimal(19,4)")


def checked_lines(t: Tables) -> DataFrame:
    """Every order line once, with what the fact needs of its order and product, and the
    ``reasons`` why it cannot be loaded."""
    headers = t.order_headers.select(
        "order_id", F.to_date("order_date").alias("order_day"), "customer_id", "sales_person_id", "tax_amt", "freight"
    )
    products = t.products.select("product_id", "standard_cost", F.lit(True).alias("in_products"))
    customers = t.customers.select("customer_id", F.lit(True).alias("in_customers")).distinct()
    staff = t.staff.select(F.col("employee_id").alias("sales_person_id"), F.lit(True).alias("in_staff")).distinct()
    # Customers and staff are looked up once for each order, not for each of its lines.
    orders = headers.join(customers, "customer_id", "left").join(staff, "sales_person_id", "left")
    joined = t.order_lines.distinct().join(products, "product_id", "left").join(orders, "order_id", "left")
    known = F.col("order_day").isNotNull()
    reasons = {
        "unknown_order": ~known,
        "unknown_product": F.col("in_products").isNull(),
        "unknown_customer": known & F.col("in_customers").isNull(),
        "unknown_sales_person": F.col("sales_person_id").isNotNull() & F.col("in_staff").isNull(),
    }
    found = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in reasons.items()]))
    return joined.withColumn("reasons", found).drop("in_products", "in_customers", "in_staff")


def order_facts(lines: DataFrame) -> DataFrame:
    """One fact per line, with the order's tax and freight divided over its lines.

    A line's share follows its amount; lines without a positive amount get nothing unless all of
    the order's are so, which then share equally. What rounding leaves goes to the line with the largest
    amount, of equal ones to that with the smallest id, so the shares add up to the order's tax and freight.
    """
    amount = exact_line_amount("order_qty", "unit_price", "discount").cast("decimal(28,8)")
    lines = lines.withColumn("total_excluding_tax", amount)
    positive = (F.greatest(F.coalesce("total_excluding_tax", F.lit(0)), F.lit(0)) * 100_000_000).cast("decimal(19,0)")
    orders = lines.withColumn("weight", positive).groupBy("order_id").agg(
        F.sum("weight").cast("decimal(29,0)").alias("weights"),
        F.count(F.lit(1)).alias("lines"),
        F.max_by("line_id", F.struct("weight", -F.col("line_id"))).alias("largest"),
    )
    weighed = F.col("weights") > 0
    weight = F.when(weighed, positive).otherwise(1)
    weights = F.when(weighed, F.col("weights")).otherwise(F.col("lines")).cast("decimal(38,0)")
    shared = lines.join(orders, "order_id").withColumns(
        {"tax_share": _share("tax_amt", weight, weights), "freight_share": _share("freight", weight, weights)}
    )
    # The join has brought each order's lines together, so this sum needs neither a shuffle nor the shares anew.
    of_order = Window.partitionBy("order_id")
    rest = F.when(F.col("line_id") == F.col("largest"), 1).otherwise(0)
    money = "decimal(19,4)"

    def with_rest(amount: str, share: str) -> Column:
        return (F.col(share) + rest * (F.col(amount) - F.sum(share).over(of_order))).cast(money)

    facts = shared.withColumns(
        {"tax_amount": with_rest("tax_amt", "tax_share"), "freight_amount": with_rest("freight", "freight_share")}
    )
    exact = "decimal(38,8)"
    return facts.select(
        "line_id",
        "order_id",
        "order_day",
        "customer_id",
        "product_id",
        "sales_person_id",
        F.col("order_qty").alias("quantity"),
        "unit_price",
        F.col("total_excluding_tax").cast(exact).alias("total_excluding_tax"),
        "tax_amount",
        "freight_amount",
        (F.col("total_excluding_tax") + F.col("tax_amount")).cast(exact).alias("total_including_tax"),
        (F.col("total_excluding_tax") - F.col("order_qty") * F.col("standard_cost")).cast(exact).alias("profit"),
    )


def load_order_star(spark: SparkSession, tables, out_dir: str | None = None) -> DataFrame:
    """Write the star schema of all orders, all tables or none, to the new folder ``out_dir``
    (without it, to one beside the session's checkpoints), and return the facts.

    Beside ``fact_order_lines`` and three dimensions, the folder holds ``quarantine``, the lines whose
    order, product, customer or salesperson is unknown, with the reasons, and ``unloaded_orders``,
    whose tax and freight are on no loaded line.
    """
    out_dir = out_dir or f"{require_checkpoint_dir(spark)}/order-star-{uuid.uuid4().hex}"
    t = Tables(spark, tables)
    lines = stored(checked_lines(t))
    loaded = lines.where(F.size("reasons") == 0)
    unloaded = t.order_headers.select("order_id", "tax_amt", "freight").join(
        loaded.select("order_id"), "order_id", "left_anti"
    )
    publish(
        {
            "fact_order_lines": order_facts(loaded),
            **{name: t[table].select(columns) for name, (table, columns) in DIMENSIONS.items()},
            "quarantine": lines.where(F.size("reasons") > 0).select(*t.order_lines.columns, "reasons"),
            "unloaded_orders": unloaded,
        },
        out_dir,
    )
    return spark.read.parquet(f"{out_dir}/fact_order_lines")


LOAD_ORDER_STAR_SQL = """
WITH l AS (
  SELECT l.line_id, l.order_id, CAST(h.order_date AS DATE) AS order_day, h.customer_id, l.product_id,
         h.sales_person_id, l.order_qty AS quantity, l.unit_price, h.tax_amt, h.freight, p.standard_cost,
         CAST(l.order_qty * l.unit_price * (1 - l.discount) AS DECIMAL(38,8)) AS amount
  FROM (SELECT DISTINCT * FROM order_lines) l
  JOIN order_headers h ON h.order_id = l.order_id JOIN products p ON p.product_id = l.product_id
  WHERE h.customer_id IN (SELECT customer_id FROM customers)
    AND (h.sales_person_id IS NULL OR h.sales_person_id IN (SELECT employee_id FROM staff))),
w AS (SELECT *, CAST(greatest(coalesce(amount, 0), 0) * 100000000 AS HUGEINT) AS positive FROM l),
v AS (SELECT *, CASE WHEN sum(positive) OVER (PARTITION BY order_id) = 0 THEN 1 ELSE positive END AS weight FROM w),
s AS (SELECT *, CAST(tax_amt * 10000 AS HUGEINT) * weight // CAST(sum(weight) OVER o AS HUGEINT) AS tax,
             CAST(freight * 10000 AS HUGEINT) * weight // CAST(sum(weight) OVER o AS HUGEINT) AS carriage,
             row_number() OVER (PARTITION BY order_id ORDER BY weight DESC, line_id) AS place
      FROM v WINDOW o AS (PARTITION BY order_id)),
f AS (SELECT *, CAST((tax + CASE WHEN place = 1 THEN CAST(tax_amt * 10000 AS HUGEINT) - sum(tax) OVER o ELSE 0 END)
                     AS DECIMAL(19,0)) * 0.0001 AS tax_amount,
             CAST((carriage + CASE WHEN place = 1 THEN CAST(freight * 10000 AS HUGEINT) - sum(carriage) OVER o ELSE 0 END)
                  AS DECIMAL(19,0)) * 0.0001 AS freight_amount
      FROM s WINDOW o AS (PARTITION BY order_id))
SELECT line_id, order_id, order_day, customer_id, product_id, sales_person_id, quantity, unit_price,
       amount AS total_excluding_tax, tax_amount, freight_amount, amount + tax_amount AS total_including_tax,
       amount - quantity * standard_cost AS profit
FROM f
"""
