"""Sales, staff and purchasing reports over the order tables.

Each report is a function ``report(spark, tables, **parameters) -> DataFrame`` where
``tables`` is a tables folder or a mapping of DataFrames (see
:class:`ledgerline.sources.Tables`). Parameters default to the literals the reports
were first written with. Next to each report, a ``*_SQL`` constant states the same
result in portable SQL over the raw tables; tests run it in DuckDB and compare.

Conventions that keep the plans cheap at scale:

* ``order_lines`` may hold exact copies of a line. Reports that count or sum lines
  drop the copies on the columns they need, clustered on the key they aggregate by,
  so the de-duplication and the aggregation share one shuffle. Reports that only
  take a minimum, maximum or existence skip the de-duplication entirely.
* Lookups into ``products`` filter first and use semi joins; the optimiser picks
  broadcast or shuffled joins from sizes (adaptive execution revises the choice at
  run time), so no side is forced into memory.
* Top-k reports use a distributed ``orderBy().limit()`` and number only the
  survivors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerline.functions import (
    ci_contains,
    ci_endswith,
    ci_startswith,
    exact_line_amount,
    format_date_mdy,
    format_date_ymd,
    midnight,
    path_ancestor,
    truncating_average,
)
from ledgerline.operators.relational import (
    distinct_by_key,
    global_row_number,
    not_in_anti_join,
    top_n,
)
from ledgerline.sources import Tables

SUM_MONEY = DecimalType(29, 4)


def _t(spark: SparkSession, tables) -> Tables:
    return Tables(spark, tables)


# ====================================================================== customers


def all_customers(spark: SparkSession, tables) -> DataFrame:
    """Every customer row with all its columns, unchanged."""
    return _t(spark, tables).customers


ALL_CUSTOMERS_SQL = "SELECT * FROM customers"


def stores_by_suffix(spark: SparkSession, tables, suffix: str = "N") -> DataFrame:
    """Store accounts whose store name ends with ``suffix``, ignoring case."""
    c = _t(spark, tables).customers
    return c.where(F.col("store_name").isNotNull() & ci_endswith("store_name", suffix)).select(
        "customer_id", "store_name"
    )


STORES_BY_SUFFIX_SQL = """
SELECT customer_id, store_name FROM customers
WHERE store_name IS NOT NULL AND suffix(lower(store_name), lower('N'))
"""


def customers_in_cities(
    spark: SparkSession, tables, cities: Sequence[str] = ("Berlin", "London")
) -> DataFrame:
    """Customers whose city is exactly one of ``cities``."""
    c = _t(spark, tables).customers
    return c.where(F.col("city").isin(list(cities))).select(
        "customer_id", "first_name", "last_name", "city"
    )


CUSTOMERS_IN_CITIES_SQL = """
SELECT customer_id, first_name, last_name, city FROM customers
WHERE city IN ('Berlin', 'London')
"""


def customers_in_territories(
    spark: SparkSession, tables, territory_ids: Sequence[int] = (9, 7)
) -> DataFrame:
    """Customers of the given sales territories."""
    c = _t(spark, tables).customers
    return c.where(F.col("territory_id").isin(list(territory_ids))).select(
        "customer_id", "territory_id", "account_number"
    )


CUSTOMERS_IN_TERRITORIES_SQL = """
SELECT customer_id, territory_id, account_number FROM customers WHERE territory_id IN (9, 7)
"""


def customers_without_orders(spark: SparkSession, tables, since: str | None = None) -> DataFrame:
    """Customers that never placed an order (orders on or after ``since`` count).

    ``NOT IN`` semantics: a counted order with a null customer id empties the result.
    """
    t = _t(spark, tables)
    orders = t.order_headers
    if since is not None:
        orders = orders.where(F.col("order_date") >= F.lit(since).cast("timestamp_ntz"))
    return not_in_anti_join(
        t.customers.select("customer_id", "account_number"), "customer_id", orders
    )


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT customer_id, account_number FROM customers
WHERE customer_id NOT IN (SELECT customer_id FROM order_headers)
"""


def buyers_by_city_and_product(
    spark: SparkSession, tables, city: str = "London", product: str = "Chai"
) -> DataFrame:
    """Customers with an order shipped to ``city`` that holds a line of a product
    named ``product``."""
    t = _t(spark, tables)
    wanted = t.products.where(F.col("name") == product).select("product_id")
    lines = t.order_lines.select("order_id", "product_id").join(wanted, "product_id", "left_semi")
    orders = (
        t.order_headers.where(F.col("ship_city") == city)
        .select("order_id", "customer_id")
        .join(lines, "order_id", "left_semi")
    )
    return t.customers.join(orders, "customer_id", "left_semi").select(
        "customer_id", "first_name", "last_name"
    )


BUYERS_BY_CITY_AND_PRODUCT_SQL = """
SELECT customer_id, first_name, last_name FROM customers c
WHERE EXISTS (
  SELECT 1 FROM order_headers h JOIN order_lines l ON l.order_id = h.order_id
  JOIN products p ON p.product_id = l.product_id
  WHERE h.customer_id = c.customer_id AND h.ship_city = 'London' AND p.name = 'Chai')
"""


def buyers_of_product(spark: SparkSession, tables, product: str = "Tofu") -> DataFrame:
    """Customers with an order (present in order headers) holding a line of any
    product named ``product``."""
    t = _t(spark, tables)
    wanted = t.products.where(F.col("name") == product).select("product_id")
    lines = t.order_lines.select("order_id", "product_id").join(wanted, "product_id", "left_semi")
    orders = t.order_headers.select("order_id", "customer_id").join(lines, "order_id", "left_semi")
    return t.customers.join(orders, "customer_id", "left_semi").select(
        "customer_id", "account_number", "first_name", "last_name"
    )


BUYERS_OF_PRODUCT_SQL = """
SELECT customer_id, account_number, first_name, last_name FROM customers c
WHERE EXISTS (
  SELECT 1 FROM order_headers h JOIN order_lines l ON l.order_id = h.order_id
  JOIN products p ON p.product_id = l.product_id
  WHERE h.customer_id = c.customer_id AND p.name = 'Tofu')
"""


def orders_without_phone(spark: SparkSession, tables) -> DataFrame:
    """Orders of person customers with a null phone (the empty string is a phone)."""
    t = _t(spark, tables)
    no_phone = t.customers.where(
        F.col("person_id").isNotNull() & F.col("phone").isNull()
    ).select("customer_id")
    return t.order_headers.join(no_phone, "customer_id", "left_semi").select(
        "order_id", "order_date", "customer_id"
    )


ORDERS_WITHOUT_PHONE_SQL = """
SELECT h.order_id, h.order_date, h.customer_id FROM order_headers h
WHERE h.customer_id IN (
  SELECT customer_id FROM customers WHERE person_id IS NOT NULL AND phone IS NULL)
"""


def top_customers_by_sales(spark: SparkSession, tables, n: int = 10) -> DataFrame:
    """The ``n`` person customers with the largest total due, ties to the smaller id.

    Sums are computed per customer id from the order headers alone (partial and
    final aggregation around one shuffle), then joined to the person customers; only
    then is the top ``n`` taken.
    """
    t = _t(spark, tables)
    sums = t.order_headers.groupBy("customer_id").agg(
        F.sum("total_due").cast(SUM_MONEY).alias("total_due_sum")
    )
    people = t.customers.where(F.col("person_id").isNotNull()).select(
        "customer_id", "first_name", "last_name"
    )
    ranked = people.join(sums, "customer_id")
    out = top_n(ranked, [F.col("total_due_sum").desc(), F.col("customer_id").asc()], n)
    return out.select(
        "customer_id",
        "first_name",
        "last_name",
        "total_due_sum",
        F.col("position").cast("int").alias("position"),
    )


TOP_CUSTOMERS_BY_SALES_SQL = """
SELECT customer_id, first_name, last_name, total_due_sum,
       CAST(row_number() OVER (ORDER BY total_due_sum DESC, customer_id) AS INTEGER) AS position
FROM (
  SELECT c.customer_id, c.first_name, c.last_name,
         CAST(sum(h.total_due) AS DECIMAL(29,4)) AS total_due_sum
  FROM customers c JOIN order_headers h ON h.customer_id = c.customer_id
  WHERE c.person_id IS NOT NULL
  GROUP BY c.customer_id, c.first_name, c.last_name)
ORDER BY position
LIMIT 10
"""


def order_count_by_customer(spark: SparkSession, tables) -> DataFrame:
    """Number of orders per customer present in customers."""
    t = _t(spark, tables)
    counts = t.order_headers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count"))
    return counts.join(t.customers.select("customer_id"), "customer_id", "left_semi")


ORDER_COUNT_BY_CUSTOMER_SQL = """
SELECT h.customer_id, count(*) AS order_count FROM order_headers h
WHERE h.customer_id IN (SELECT customer_id FROM customers)
GROUP BY h.customer_id
"""


def repeat_customers(spark: SparkSession, tables, threshold: int = 3) -> DataFrame:
    """Known customers with more than ``threshold`` orders."""
    return order_count_by_customer(spark, tables).where(F.col("order_count") > threshold)


REPEAT_CUSTOMERS_SQL = """
SELECT h.customer_id, count(*) AS order_count FROM order_headers h
WHERE h.customer_id IN (SELECT customer_id FROM customers)
GROUP BY h.customer_id HAVING count(*) > 3
"""


def most_frequent_customer(spark: SparkSession, tables) -> DataFrame:
    """The customer id with the most orders (ties to the smallest id)."""
    counts = _t(spark, tables).order_headers.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count")
    )
    return counts.orderBy(F.col("order_count").desc(), F.col("customer_id").asc()).limit(1)


MOST_FREQUENT_CUSTOMER_SQL = """
SELECT customer_id, count(*) AS order_count FROM order_headers
GROUP BY customer_id ORDER BY order_count DESC, customer_id LIMIT 1
"""


# ====================================================================== orders


def first_order(spark: SparkSession, tables) -> DataFrame:
    """The earliest order (ties to the smallest order id)."""
    h = _t(spark, tables).order_headers
    return (
        h.select("order_id", "customer_id", "order_date", "total_due")
        .orderBy("order_date", "order_id")
        .limit(1)
    )


FIRST_ORDER_SQL = """
SELECT order_id, customer_id, order_date, total_due FROM order_headers
ORDER BY order_date, order_id LIMIT 1
"""


def largest_order_date(spark: SparkSession, tables) -> DataFrame:
    """The order with the largest total due (ties to the smallest order id)."""
    h = _t(spark, tables).order_headers
    return (
        h.select("order_id", "order_date", "total_due")
        .orderBy(F.col("total_due").desc(), F.col("order_id").asc())
        .limit(1)
    )


LARGEST_ORDER_DATE_SQL = """
SELECT order_id, order_date, total_due FROM order_headers
ORDER BY total_due DESC, order_id LIMIT 1
"""


def orders_since(spark: SparkSession, tables, since: str = "1996-12-31") -> DataFrame:
    """Orders placed on or after midnight of ``since``; the bound reaches the scan."""
    h = _t(spark, tables).order_headers
    return h.where(F.col("order_date") >= midnight(since)).select(
        "order_id", "customer_id", "order_date", "total_due"
    )


ORDERS_SINCE_SQL = """
SELECT order_id, customer_id, order_date, total_due FROM order_headers
WHERE order_date >= TIMESTAMP '1996-12-31 00:00:00'
"""


def orders_shipped_to_country(spark: SparkSession, tables, country_code: str = "CA") -> DataFrame:
    """Orders whose ship-to country code is exactly ``country_code``."""
    h = _t(spark, tables).order_headers
    return h.where(F.col("ship_country_code") == country_code).select(
        "order_id", "customer_id", "order_date", "ship_city"
    )


ORDERS_SHIPPED_TO_COUNTRY_SQL = """
SELECT order_id, customer_id, order_date, ship_city FROM order_headers
WHERE ship_country_code = 'CA'
"""


def orders_above_total(spark: SparkSession, tables, threshold: float = 200) -> DataFrame:
    """Orders with total due strictly above ``threshold``."""
    h = _t(spark, tables).order_headers
    return h.where(F.col("total_due") > F.lit(threshold)).select(
        "order_id", "customer_id", "total_due"
    )


ORDERS_ABOVE_TOTAL_SQL = """
SELECT order_id, customer_id, total_due FROM order_headers WHERE total_due > 200
"""


def sales_by_country(spark: SparkSession, tables) -> DataFrame:
    """Exact total due per ship-to country code."""
    h = _t(spark, tables).order_headers
    return h.groupBy("ship_country_code").agg(
        F.sum("total_due").cast(SUM_MONEY).alias("total_due_sum")
    )


SALES_BY_COUNTRY_SQL = """
SELECT ship_country_code, CAST(sum(total_due) AS DECIMAL(29,4)) AS total_due_sum
FROM order_headers GROUP BY ship_country_code
"""


def sales_by_salesperson(spark: SparkSession, tables) -> DataFrame:
    """Exact total due per salesperson; online orders form the null group."""
    h = _t(spark, tables).order_headers
    return h.groupBy("sales_person_id").agg(
        F.sum("total_due").cast(SUM_MONEY).alias("total_due_sum")
    )


SALES_BY_SALESPERSON_SQL = """
SELECT sales_person_id, CAST(sum(total_due) AS DECIMAL(29,4)) AS total_due_sum
FROM order_headers GROUP BY sales_person_id
"""


def top_territories_by_sales(spark: SparkSession, tables, n: int = 10) -> DataFrame:
    """The ``n`` territories with the largest total due, ties to the smaller id."""
    h = _t(spark, tables).order_headers
    sums = h.groupBy("territory_id").agg(F.sum("total_due").cast(SUM_MONEY).alias("total_due_sum"))
    out = top_n(sums, [F.col("total_due_sum").desc(), F.col("territory_id").asc()], n)
    return out.select("territory_id", "total_due_sum", F.col("position").cast("int"))


TOP_TERRITORIES_BY_SALES_SQL = """
SELECT territory_id, total_due_sum,
       CAST(row_number() OVER (ORDER BY total_due_sum DESC, territory_id) AS INTEGER) AS position
FROM (SELECT territory_id, CAST(sum(total_due) AS DECIMAL(29,4)) AS total_due_sum
      FROM order_headers GROUP BY territory_id)
ORDER BY position LIMIT 10
"""


def total_revenue(spark: SparkSession, tables) -> DataFrame:
    """Exact sum of total due over all orders."""
    h = _t(spark, tables).order_headers
    return h.agg(F.sum("total_due").cast(SUM_MONEY).alias("total_due_sum"))


TOTAL_REVENUE_SQL = """
SELECT CAST(sum(total_due) AS DECIMAL(29,4)) AS total_due_sum FROM order_headers
"""


def order_dates_formatted(spark: SparkSession, tables) -> DataFrame:
    """Order dates as ``MM/dd/yyyy`` and ``yyyyMMdd`` text."""
    h = _t(spark, tables).order_headers
    return h.select(
        "order_id",
        format_date_mdy("order_date").alias("date_mdy"),
        format_date_ymd("order_date").alias("date_ymd"),
    )


ORDER_DATES_FORMATTED_SQL = """
SELECT order_id, strftime(CAST(order_date AS DATE), '%m/%d/%Y') AS date_mdy,
       strftime(CAST(order_date AS DATE), '%Y%m%d') AS date_ymd
FROM order_headers
"""


def swap_columns(
    spark: SparkSession, tables, a: str = "tax_amt", b: str = "freight"
) -> DataFrame:
    """Exchange two columns' values in every order; nulls move like any value.

    Both new values are computed from the old row in one projection, so the swap is
    exact for any type and applying it twice gives the input back.
    """
    h = _t(spark, tables).order_headers
    return h.select("order_id", F.col(b).alias(a), F.col(a).alias(b))


SWAP_COLUMNS_SQL = """
SELECT order_id, freight AS tax_amt, tax_amt AS freight FROM order_headers
"""


def number_orders_by_date(spark: SparkSession, tables) -> DataFrame:
    """Every order's 1-based place when sorted by order date, then order id."""
    h = _t(spark, tables).order_headers.select("order_id", "order_date")
    numbered = global_row_number(h, ["order_date", "order_id"], "position")
    return numbered.select("order_id", "position")


NUMBER_ORDERS_BY_DATE_SQL = """
SELECT order_id, row_number() OVER (ORDER BY order_date, order_id) AS position
FROM order_headers
"""


def daily_sales_with_gaps(spark: SparkSession, tables) -> DataFrame:
    """Order count and exact amount per calendar day from the first to the last
    order day, with zero on days without orders.

    The calendar spine is one ``sequence`` between the two bounds, so its size is the
    number of days spanned, never the number of orders.
    """
    h = _t(spark, tables).order_headers.select(
        F.to_date("order_date").alias("day"), "total_due"
    )
    daily = h.groupBy("day").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_due").cast(SUM_MONEY).alias("total_due_sum"),
    )
    spine = h.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    zero = F.lit(0).cast(SUM_MONEY)
    return spine.join(daily, "day", "left").select(
        "day",
        F.coalesce("order_count", F.lit(0).cast("long")).alias("order_count"),
        F.coalesce("total_due_sum", zero).alias("total_due_sum"),
    )


DAILY_SALES_WITH_GAPS_SQL = """
WITH d AS (SELECT CAST(order_date AS DATE) AS day, total_due FROM order_headers),
spine AS (
  SELECT CAST(g AS DATE) AS day FROM (SELECT min(day) lo, max(day) hi FROM d),
  generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) t(g))
SELECT s.day, CAST(count(d.day) AS BIGINT) AS order_count,
       CAST(coalesce(sum(d.total_due), 0) AS DECIMAL(29,4)) AS total_due_sum
FROM spine s LEFT JOIN d ON d.day = s.day GROUP BY s.day
"""


def salesperson_monthly_ranking(spark: SparkSession, tables) -> DataFrame:
    """Salespeople ranked by exact amount due inside each calendar month.

    The window runs over the monthly sums, one row per (month, salesperson), so
    each month's partition is bounded by the number of salespeople.
    """
    h = _t(spark, tables).order_headers.where(F.col("sales_person_id").isNotNull())
    monthly = h.groupBy(
        F.trunc(F.to_date("order_date"), "month").alias("month"), "sales_person_id"
    ).agg(F.sum("total_due").cast(SUM_MONEY).alias("total_due_sum"))
    from pyspark.sql import Window

    w = Window.partitionBy("month").orderBy(F.col("total_due_sum").desc())
    return monthly.withColumn("sales_rank", F.rank().over(w).cast("int"))


SALESPERSON_MONTHLY_RANKING_SQL = """
SELECT month, sales_person_id, total_due_sum,
       CAST(rank() OVER (PARTITION BY month ORDER BY total_due_sum DESC) AS INTEGER) AS sales_rank
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sales_person_id,
             CAST(sum(total_due) AS DECIMAL(29,4)) AS total_due_sum
      FROM order_headers WHERE sales_person_id IS NOT NULL GROUP BY 1, 2)
"""


# ====================================================================== order lines


def _lines(t: Tables, *cols: str, cluster_by: str | None = None) -> DataFrame:
    """Distinct order lines projected on ``cols`` (copies share every column)."""
    return distinct_by_key(t.order_lines.select(*cols), cluster_by)


def largest_order_line(spark: SparkSession, tables) -> DataFrame:
    """The (order, modified time) group holding the largest single line amount
    ``unit_price * order_qty``; ties to the smallest order id, then earliest time.

    The winning group is the one holding the largest line, so this is a top-1 over
    lines: no shuffle of the table and no de-duplication (copies do not change a
    maximum).
    """
    lines = _t(spark, tables).order_lines
    amount = exact_line_amount("order_qty", "unit_price").alias("max_amount")
    return (
        lines.select("order_id", "modified_at", amount)
        .where(F.col("max_amount").isNotNull())
        .orderBy(F.col("max_amount").desc(), F.col("order_id").asc(), F.col("modified_at").asc())
        .limit(1)
    )


LARGEST_ORDER_LINE_SQL = """
SELECT order_id, modified_at, max_amount FROM (
  SELECT order_id, modified_at,
         max(CAST(CAST(order_qty AS DECIMAL(10,0)) * unit_price AS DECIMAL(30,4))) AS max_amount
  FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id, modified_at)
WHERE max_amount IS NOT NULL
ORDER BY max_amount DESC, order_id, modified_at LIMIT 1
"""


def order_average_quantity(spark: SparkSession, tables) -> DataFrame:
    """Truncated integer average line quantity per order."""
    lines = _lines(_t(spark, tables), "line_id", "order_id", "order_qty", cluster_by="order_id")
    return lines.groupBy("order_id").agg(truncating_average("order_qty").alias("avg_qty"))


ORDER_AVERAGE_QUANTITY_SQL = """
SELECT order_id, CAST(trunc(sum(order_qty) / count(order_qty)) AS INTEGER) AS avg_qty
FROM (SELECT DISTINCT line_id, order_id, order_qty FROM order_lines) GROUP BY order_id
"""


def order_quantity_range(spark: SparkSession, tables) -> DataFrame:
    """Smallest and largest non-null line quantity per order (copies change
    neither, so lines are not de-duplicated)."""
    lines = _t(spark, tables).order_lines
    return lines.groupBy("order_id").agg(
        F.min("order_qty").alias("min_qty"), F.max("order_qty").alias("max_qty")
    )


ORDER_QUANTITY_RANGE_SQL = """
SELECT order_id, min(order_qty) AS min_qty, max(order_qty) AS max_qty
FROM order_lines GROUP BY order_id
"""


def high_quantity_orders(spark: SparkSession, tables, threshold: int = 300) -> DataFrame:
    """Orders whose total non-null line quantity is above ``threshold``."""
    lines = _lines(_t(spark, tables), "line_id", "order_id", "order_qty", cluster_by="order_id")
    sums = lines.groupBy("order_id").agg(F.sum("order_qty").cast("long").alias("total_qty"))
    return sums.where(F.col("total_qty") > threshold)


HIGH_QUANTITY_ORDERS_SQL = """
SELECT order_id, CAST(sum(order_qty) AS BIGINT) AS total_qty
FROM (SELECT DISTINCT line_id, order_id, order_qty FROM order_lines)
GROUP BY order_id HAVING sum(order_qty) > 300
"""


def discontinued_products_ordered(
    spark: SparkSession, tables, lo: str = "1997-01-01", hi: str = "1998-01-01"
) -> DataFrame:
    """Lines of discontinued products modified between midnight of ``lo`` and
    midnight of ``hi``, inclusive; the range reaches the Parquet scan."""
    t = _t(spark, tables)
    lines = t.order_lines.where(
        (F.col("modified_at") >= midnight(lo)) & (F.col("modified_at") <= midnight(hi))
    ).select("line_id", "order_id", "product_id")
    gone = t.products.where(F.col("discontinued_date").isNotNull()).select(
        "product_id", F.col("name").alias("product_name")
    )
    return lines.join(gone, "product_id").select("line_id", "order_id", "product_name").distinct()


DISCONTINUED_PRODUCTS_ORDERED_SQL = """
SELECT DISTINCT l.line_id, l.order_id, p.name AS product_name
FROM order_lines l JOIN products p ON p.product_id = l.product_id
WHERE p.discontinued_date IS NOT NULL
  AND l.modified_at BETWEEN TIMESTAMP '1997-01-01 00:00:00' AND TIMESTAMP '1998-01-01 00:00:00'
"""


def order_product_names(spark: SparkSession, tables) -> DataFrame:
    """Product name of every distinct line of a known product."""
    t = _t(spark, tables)
    names = t.products.select("product_id", F.col("name").alias("product_name"))
    lines = t.order_lines.select("line_id", "order_id", "product_id")
    return lines.join(names, "product_id").select("line_id", "order_id", "product_name").distinct()


ORDER_PRODUCT_NAMES_SQL = """
SELECT DISTINCT l.line_id, l.order_id, p.name AS product_name
FROM order_lines l JOIN products p ON p.product_id = l.product_id
"""


def postal_codes_for_product(spark: SparkSession, tables, product: str = "Tofu") -> DataFrame:
    """Distinct ship-to postal codes of orders holding a line of ``product``."""
    t = _t(spark, tables)
    wanted = t.products.where(F.col("name") == product).select("product_id")
    lines = t.order_lines.select("order_id", "product_id").join(wanted, "product_id", "left_semi")
    return (
        t.order_headers.select("order_id", "ship_postal_code")
        .join(lines, "order_id", "left_semi")
        .select("ship_postal_code")
        .distinct()
    )


POSTAL_CODES_FOR_PRODUCT_SQL = """
SELECT DISTINCT h.ship_postal_code FROM order_headers h
WHERE h.order_id IN (SELECT l.order_id FROM order_lines l JOIN products p
                     ON p.product_id = l.product_id WHERE p.name = 'Tofu')
"""


def products_shipped_to_country(
    spark: SparkSession, tables, country_code: str = "FR"
) -> DataFrame:
    """Distinct names of products on orders shipped to ``country_code``."""
    t = _t(spark, tables)
    orders = t.order_headers.where(F.col("ship_country_code") == country_code).select("order_id")
    lines = t.order_lines.select("order_id", "product_id").join(orders, "order_id", "left_semi")
    return (
        t.products.join(lines.select("product_id").distinct(), "product_id", "left_semi")
        .select(F.col("name").alias("product_name"))
        .distinct()
    )


PRODUCTS_SHIPPED_TO_COUNTRY_SQL = """
SELECT DISTINCT p.name AS product_name FROM products p
WHERE p.product_id IN (SELECT l.product_id FROM order_lines l JOIN order_headers h
                       ON h.order_id = l.order_id WHERE h.ship_country_code = 'FR')
"""


def revenue_by_product(spark: SparkSession, tables) -> DataFrame:
    """Exact gross revenue (quantity times price, before discount) per product name.

    Copies are dropped clustered on the evenly spread ``line_id`` (never on the
    product, which may hold a third of all lines); each partition then pre-sums per
    product, so only one partial sum per product and partition crosses the second
    shuffle, and the join to the catalogue sees one row per product.
    """
    t = _t(spark, tables)
    lines = _lines(t, "line_id", "product_id", "order_qty", "unit_price", cluster_by="line_id")
    per_product = lines.groupBy("product_id").agg(
        F.sum(exact_line_amount("order_qty", "unit_price")).alias("revenue")
    )
    names = t.products.select("product_id", F.col("name").alias("product_name"))
    return (
        per_product.join(names, "product_id")
        .groupBy("product_name")
        .agg(F.sum("revenue").cast(DecimalType(38, 4)).alias("revenue"))
    )


REVENUE_BY_PRODUCT_SQL = """
SELECT p.name AS product_name,
       CAST(sum(CAST(l.order_qty AS DECIMAL(10,0)) * l.unit_price) AS DECIMAL(38,4)) AS revenue
FROM (SELECT DISTINCT * FROM order_lines) l JOIN products p ON p.product_id = l.product_id
GROUP BY p.name
"""


def products_never_ordered(spark: SparkSession, tables, since: str | None = None) -> DataFrame:
    """Products on no order line (lines modified on or after ``since`` count)."""
    t = _t(spark, tables)
    lines = t.order_lines
    if since is not None:
        lines = lines.where(F.col("modified_at") >= F.lit(since).cast("timestamp_ntz"))
    sold = lines.select("product_id").distinct()
    return t.products.join(sold, "product_id", "left_anti").select(
        "product_id", F.col("name").alias("product_name")
    )


PRODUCTS_NEVER_ORDERED_SQL = """
SELECT product_id, name AS product_name FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.product_id = p.product_id)
"""


def products_per_vendor(spark: SparkSession, tables) -> DataFrame:
    """Distinct ordered products per vendor."""
    t = _t(spark, tables)
    ordered = t.order_lines.select("product_id").distinct()
    return (
        t.products.where(F.col("vendor_id").isNotNull())
        .join(ordered, "product_id", "left_semi")
        .groupBy("vendor_id")
        .agg(F.count_distinct("product_id").alias("product_count"))
    )


PRODUCTS_PER_VENDOR_SQL = """
SELECT p.vendor_id, count(DISTINCT p.product_id) AS product_count FROM products p
WHERE p.vendor_id IS NOT NULL AND p.product_id IN (SELECT product_id FROM order_lines)
GROUP BY p.vendor_id
"""


def customer_product_lists(spark: SparkSession, tables) -> DataFrame:
    """Per customer, its distinct ordered product names sorted by code point and
    joined with ``', '``.

    Lines are reduced to distinct (order, product) pairs and then to distinct
    (customer, name) pairs before any list is built, so each customer's list is
    bounded by the catalogue, not by how much the customer ordered.
    """
    t = _t(spark, tables)
    pairs = t.order_lines.select("order_id", "product_id").distinct()
    names = t.products.select("product_id", F.col("name").alias("product_name"))
    bought = (
        pairs.join(t.order_headers.select("order_id", "customer_id"), "order_id")
        .join(names, "product_id")
        .select("customer_id", "product_name")
        .distinct()
    )
    return bought.groupBy("customer_id").agg(
        F.array_join(F.array_sort(F.collect_list("product_name")), ", ").alias("products")
    )


CUSTOMER_PRODUCT_LISTS_SQL = """
SELECT customer_id, string_agg(product_name, ', ' ORDER BY product_name) AS products
FROM (SELECT DISTINCT h.customer_id, p.name AS product_name
      FROM order_lines l JOIN order_headers h ON h.order_id = l.order_id
      JOIN products p ON p.product_id = l.product_id)
GROUP BY customer_id
"""


def orphan_order_lines(spark: SparkSession, tables) -> DataFrame:
    """Distinct lines whose order or product is missing, naming what is missing."""
    t = _t(spark, tables)
    lines = t.order_lines.select("line_id", "order_id", "product_id").distinct()
    orders = t.order_headers.select("order_id", F.lit(True).alias("has_order"))
    products = t.products.select("product_id", F.lit(True).alias("has_product"))
    flagged = lines.join(orders, "order_id", "left").join(products, "product_id", "left")
    missing = (
        F.when(F.col("has_order").isNull() & F.col("has_product").isNull(), "both")
        .when(F.col("has_order").isNull(), "order")
        .when(F.col("has_product").isNull(), "product")
    )
    return flagged.select("line_id", "order_id", "product_id", missing.alias("missing")).where(
        F.col("missing").isNotNull()
    )


ORPHAN_ORDER_LINES_SQL = """
SELECT line_id, order_id, product_id,
  CASE WHEN NOT has_o AND NOT has_p THEN 'both' WHEN NOT has_o THEN 'order' ELSE 'product' END
    AS missing
FROM (SELECT DISTINCT line_id, order_id, product_id,
        order_id IN (SELECT order_id FROM order_headers) AS has_o,
        product_id IN (SELECT product_id FROM products) AS has_p
      FROM order_lines)
WHERE NOT has_o OR NOT has_p
"""


def order_line_key_check(spark: SparkSession, tables) -> DataFrame:
    """(order, product) pairs carried by two or more distinct line ids."""
    lines = _t(spark, tables).order_lines.select("order_id", "product_id", "line_id")
    counted = distinct_by_key(lines, ["order_id", "product_id"]).groupBy(
        "order_id", "product_id"
    ).agg(F.count(F.lit(1)).alias("line_count"))
    return counted.where(F.col("line_count") >= 2)


ORDER_LINE_KEY_CHECK_SQL = """
SELECT order_id, product_id, count(DISTINCT line_id) AS line_count FROM order_lines
GROUP BY order_id, product_id HAVING count(DISTINCT line_id) >= 2
"""


def territory_activity_rollup(spark: SparkSession, tables) -> DataFrame:
    """Per territory: orders, exact amount due, distinct lines and quantity, each
    fact aggregated on its own before the two are joined, so neither is multiplied
    by the other's rows; all-zero territories are dropped."""
    t = _t(spark, tables)
    h = t.order_headers
    head = h.groupBy("territory_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_due").cast(SUM_MONEY).alias("total_due_sum"),
    )
    lines = _lines(t, "line_id", "order_id", "order_qty", cluster_by="order_id")
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("order_qty").alias("quantity")
    )
    per_territory = (
        per_order.join(h.select("order_id", "territory_id"), "order_id")
        .groupBy("territory_id")
        .agg(
            F.sum("lines").cast("long").alias("lines"),
            F.sum("quantity").cast("long").alias("quantity"),
        )
    )
    out = head.join(per_territory, "territory_id", "left").select(
        "territory_id",
        "orders",
        "total_due_sum",
        F.coalesce("lines", F.lit(0).cast("long")).alias("lines"),
        F.coalesce("quantity", F.lit(0).cast("long")).alias("quantity"),
    )
    return out.where(
        (F.col("orders") != 0)
        | (F.col("total_due_sum") != 0)
        | (F.col("lines") != 0)
        | (F.col("quantity") != 0)
    )


TERRITORY_ACTIVITY_ROLLUP_SQL = """
WITH h AS (SELECT territory_id, count(*) AS orders,
                  CAST(sum(total_due) AS DECIMAL(29,4)) AS total_due_sum
           FROM order_headers GROUP BY territory_id),
l AS (SELECT oh.territory_id, count(*) AS lines, CAST(sum(d.order_qty) AS BIGINT) AS quantity
      FROM (SELECT DISTINCT line_id, order_id, order_qty FROM order_lines) d
      JOIN order_headers oh ON oh.order_id = d.order_id GROUP BY oh.territory_id)
SELECT h.territory_id, h.orders, h.total_due_sum, CAST(coalesce(l.lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(l.quantity, 0) AS BIGINT) AS quantity
FROM h LEFT JOIN l ON l.territory_id = h.territory_id
WHERE h.orders <> 0 OR h.total_due_sum <> 0 OR coalesce(l.lines, 0) <> 0
   OR coalesce(l.quantity, 0) <> 0
"""


# ====================================================================== products


def product_models_sorted(spark: SparkSession, tables) -> DataFrame:
    """Distinct non-null model names with their 1-based place in code-point order."""
    models = (
        _t(spark, tables).products.where(F.col("model_name").isNotNull()).select("model_name")
    ).distinct()
    numbered = global_row_number(models, ["model_name"], "position")
    return numbered.select("model_name", F.col("position").cast("int"))


PRODUCT_MODELS_SORTED_SQL = """
SELECT model_name, CAST(row_number() OVER (ORDER BY model_name) AS INTEGER) AS position
FROM (SELECT DISTINCT model_name FROM products WHERE model_name IS NOT NULL)
"""


def product_models_by_prefix(spark: SparkSession, tables, prefix: str = "A") -> DataFrame:
    """Distinct non-null model names starting with ``prefix``, ignoring case."""
    p = _t(spark, tables).products
    return (
        p.where(F.col("model_name").isNotNull() & ci_startswith("model_name", prefix))
        .select("model_name")
        .distinct()
    )


PRODUCT_MODELS_BY_PREFIX_SQL = """
SELECT DISTINCT model_name FROM products
WHERE model_name IS NOT NULL AND starts_with(lower(model_name), lower('A'))
"""


def vendor_product_categories(
    spark: SparkSession, tables, vendor: str = "Specialty Biscuits, Ltd."
) -> DataFrame:
    """Products of the vendor named exactly ``vendor`` with their category."""
    p = _t(spark, tables).products
    return p.where(F.col("vendor_name") == vendor).select(
        "product_id", F.col("name").alias("product_name"), "category_name"
    )


VENDOR_PRODUCT_CATEGORIES_SQL = """
SELECT product_id, name AS product_name, category_name FROM products
WHERE vendor_name = 'Specialty Biscuits, Ltd.'
"""


def low_stock_products(spark: SparkSession, tables, threshold: int = 10) -> DataFrame:
    """Products with a stock record below ``threshold``."""
    p = _t(spark, tables).products
    return p.where(F.col("stock_qty") < threshold).select(
        "product_id", F.col("name").alias("product_name"), "stock_qty"
    )


LOW_STOCK_PRODUCTS_SQL = """
SELECT product_id, name AS product_name, stock_qty FROM products WHERE stock_qty < 10
"""


def active_product_catalog(spark: SparkSession, tables) -> DataFrame:
    """Products still sold, with size, list price, vendor and category."""
    p = _t(spark, tables).products
    return p.where(F.col("discontinued_date").isNull()).select(
        "product_id",
        F.col("name").alias("product_name"),
        "size",
        "list_price",
        "vendor_name",
        "category_name",
    )


ACTIVE_PRODUCT_CATALOG_SQL = """
SELECT product_id, name AS product_name, size, list_price, vendor_name, category_name
FROM products WHERE discontinued_date IS NULL
"""


# ====================================================================== order view


def customer_orders_view(spark: SparkSession, tables) -> DataFrame:
    """One row per distinct line of a known order, customer and product, with the
    exact discounted line amount."""
    t = _t(spark, tables)
    lines = _lines(
        t, "line_id", "order_id", "product_id", "order_qty", "unit_price", "discount",
        cluster_by="order_id",
    )
    return _order_view(t, lines, t.order_headers)


def _order_view(t: Tables, lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Lines (de-duplicated clustered on ``order_id``, so the header join reuses
    that partitioning) with their order, customer account and product name. Accounts are
    joined to the orders, which are fewer and narrower than the lines."""
    heads = headers.select("order_id", "customer_id", "order_date")
    accounts = t.customers.select("customer_id", "account_number")
    names = t.products.select("product_id", F.col("name").alias("product_name"))
    joined = lines.join(heads.join(accounts, "customer_id"), "order_id").join(names, "product_id")
    return joined.select(
        "account_number",
        "order_id",
        "order_date",
        "line_id",
        "product_id",
        "product_name",
        "order_qty",
        "unit_price",
        exact_line_amount("order_qty", "unit_price", "discount").alias("line_amount"),
    )


CUSTOMER_ORDERS_VIEW_SQL = """
SELECT c.account_number, h.order_id, h.order_date, l.line_id, l.product_id,
       p.name AS product_name, l.order_qty, l.unit_price,
       CAST(CAST(l.order_qty AS DECIMAL(10,0)) * l.unit_price
            * CAST(1 - l.discount AS DECIMAL(6,4)) AS DECIMAL(38,8)) AS line_amount
FROM (SELECT DISTINCT * FROM order_lines) l
JOIN order_headers h ON h.order_id = l.order_id
JOIN customers c ON c.customer_id = h.customer_id
JOIN products p ON p.product_id = l.product_id
"""


def customer_orders_yesterday(spark: SparkSession, tables, as_of: str | None = None) -> DataFrame:
    """The customer order view for orders placed on the calendar day before
    ``as_of`` (today when not given). The day bound is a timestamp range on
    ``order_date``, so it reaches the scan."""
    t = _t(spark, tables)
    day = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    start = F.date_sub(day, 1).cast("timestamp_ntz")
    end = day.cast("timestamp_ntz")
    headers = t.order_headers.where((F.col("order_date") >= start) & (F.col("order_date") < end))
    # Lines of other days are dropped before the remaining ones are shuffled.
    lines = (
        t.order_lines.select(
            "line_id", "order_id", "product_id", "order_qty", "unit_price", "discount"
        )
        .join(headers.select("order_id"), "order_id", "left_semi")
        .distinct()
    )
    return _order_view(t, lines, headers)


CUSTOMER_ORDERS_YESTERDAY_SQL = """
SELECT c.account_number, h.order_id, h.order_date, l.line_id, l.product_id,
       p.name AS product_name, l.order_qty, l.unit_price,
       CAST(CAST(l.order_qty AS DECIMAL(10,0)) * l.unit_price
            * CAST(1 - l.discount AS DECIMAL(6,4)) AS DECIMAL(38,8)) AS line_amount
FROM (SELECT DISTINCT * FROM order_lines) l
JOIN order_headers h ON h.order_id = l.order_id
JOIN customers c ON c.customer_id = h.customer_id
JOIN products p ON p.product_id = l.product_id
WHERE CAST(h.order_date AS DATE) = current_date - 1
"""


# ====================================================================== staff


def _staff_tree(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(reports, managers): staff with a parent path, and staff that can manage."""
    staff = t.staff.where(F.col("org_node").isNotNull())
    reports = staff.select(
        "employee_id", "first_name", "last_name", path_ancestor("org_node").alias("parent_node")
    )
    managers = staff.select(
        F.col("employee_id").alias("manager_id"),
        F.col("first_name").alias("manager_first_name"),
        F.col("last_name").alias("manager_last_name"),
        F.col("org_node").alias("parent_node"),
    )
    return reports, managers


def employee_supervisors(spark: SparkSession, tables) -> DataFrame:
    """Each employee with its manager(s): staff whose org node is its parent path.
    Employees with no manager get one row of null manager columns."""
    t = _t(spark, tables)
    _, managers = _staff_tree(t)
    staff = t.staff.select(
        "employee_id", "first_name", "last_name", path_ancestor("org_node").alias("parent_node")
    )
    return staff.join(managers, "parent_node", "left").select(
        "employee_id",
        "first_name",
        "last_name",
        "manager_id",
        "manager_first_name",
        "manager_last_name",
    )


EMPLOYEE_SUPERVISORS_SQL = """
SELECT s.employee_id, s.first_name, s.last_name, m.employee_id AS manager_id,
       m.first_name AS manager_first_name, m.last_name AS manager_last_name
FROM staff s LEFT JOIN staff m
  ON len(s.org_node) >= 1 AND m.org_node = s.org_node[1:len(s.org_node) - 1]
"""


def _direct_reports(t: Tables) -> DataFrame:
    """Direct report counts per manager id (with the manager's names)."""
    reports, managers = _staff_tree(t)
    per_node = reports.where(F.col("parent_node").isNotNull()).groupBy("parent_node").agg(
        F.count(F.lit(1)).alias("report_count")
    )
    return managers.join(per_node, "parent_node")


def manager_report_counts(spark: SparkSession, tables) -> DataFrame:
    """Direct reports per manager name; namesakes merge."""
    per_manager = _direct_reports(_t(spark, tables))
    return (
        per_manager.groupBy(
            F.col("manager_first_name").alias("first_name"),
            F.col("manager_last_name").alias("last_name"),
        )
        .agg(F.sum("report_count").cast("long").alias("report_count"))
    )


MANAGER_REPORT_COUNTS_SQL = """
SELECT m.first_name, m.last_name, count(*) AS report_count
FROM staff s JOIN staff m
  ON len(s.org_node) >= 1 AND m.org_node = s.org_node[1:len(s.org_node) - 1]
GROUP BY m.first_name, m.last_name
"""


def managers_with_large_teams(spark: SparkSession, tables, threshold: int = 4) -> DataFrame:
    """Managers, by employee id, with more than ``threshold`` direct reports."""
    per_manager = _direct_reports(_t(spark, tables))
    return per_manager.where(F.col("report_count") > threshold).select(
        F.col("manager_id").alias("employee_id"),
        F.col("manager_first_name").alias("first_name"),
        F.col("manager_last_name").alias("last_name"),
        "report_count",
    )


MANAGERS_WITH_LARGE_TEAMS_SQL = """
SELECT m.employee_id, m.first_name, m.last_name, count(*) AS report_count
FROM staff s JOIN staff m
  ON len(s.org_node) >= 1 AND m.org_node = s.org_node[1:len(s.org_node) - 1]
GROUP BY m.employee_id, m.first_name, m.last_name HAVING count(*) > 4
"""


def employees_by_name_fragment(spark: SparkSession, tables, text: str = "a") -> DataFrame:
    """Employees whose first name contains ``text``, ignoring case."""
    s = _t(spark, tables).staff
    return s.where(ci_contains("first_name", text)).select("employee_id", "first_name", "last_name")


EMPLOYEES_BY_NAME_FRAGMENT_SQL = """
SELECT employee_id, first_name, last_name FROM staff
WHERE contains(lower(first_name), lower('a'))
"""
