"""Star-schema load: split the wide invoice staging extract into four dimensions
and a sales fact, check their keys, and write all five tables or none.

Dimensions are the distinct attribute combinations of their columns. When one id
carries two attribute sets the dimension keeps both rows: that is a key violation,
reported by :func:`star_key_violations` and never resolved by picking a row. The
fact keeps every staging row at (invoice, stock item) grain. :func:`load_repaired_star_schema`
settles such conflicts instead and loads what can be loaded.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.quality import duplicate_keys, null_keys
from ledgerline.session import cut_lineage, require_checkpoint_dir
from ledgerline.sources import Tables
from ledgerline.sources.snapshots import publish

# table name -> (key columns, declared DDL of the target table)
STAR_TABLES = {
    "dim_product": (
        ["stock_item_id"],
        "stock_item_id BIGINT, stock_item_name STRING, stock_item_color STRING, "
        "stock_item_size STRING, item_size STRING, stock_item_price DECIMAL(10,2), "
        "description STRING",
    ),
    "dim_customer": (
        ["customer_id"],
        "customer_id BIGINT, customer_name STRING, customer_category STRING, "
        "customer_contact_name STRING, customer_postal_code STRING, "
        "customer_contact_number STRING",
    ),
    "dim_employee": (
        ["employee_id"],
        "employee_id BIGINT, employee_first_name STRING, employee_last_name STRING, "
        "is_salesperson BOOLEAN",
    ),
    "dim_geography": (
        ["city_id"],
        "city_id BIGINT, city STRING, state_province STRING, country STRING, continent STRING, "
        "region STRING, subregion STRING, sales_territory STRING, "
        "latest_recorded_population BIGINT",
    ),
    "fact_sales": (
        ["invoice_id", "stock_item_id"],
        "invoice_id BIGINT, stock_item_id BIGINT, customer_id BIGINT, employee_id BIGINT, "
        "city_id BIGINT, quantity INT, unit_price DECIMAL(10,2), tax_rate DECIMAL(5,2), "
        "tax_amount DECIMAL(10,2), profit DECIMAL(10,2), total_excluding_tax DECIMAL(10,2), "
        "total_including_tax DECIMAL(10,2)",
    ),
}

# declared maximum text lengths checked before loading: (table, column) -> characters
MAX_LENGTHS = {("dim_product", "description"): 500}


def _columns(ddl: str) -> list[tuple[str, str]]:
    return [tuple(part.strip().split(" ", 1)) for part in ddl.split(", ") if part.strip()]


def _typed(staging: DataFrame, ddl: str) -> DataFrame:
    return staging.select([F.col(c).cast(t).alias(c) for c, t in _columns(ddl)])


def build_table(staging: DataFrame, name: str) -> DataFrame:
    """One star table from staging rows, cast to its declared types."""
    _, ddl = STAR_TABLES[name]
    typed = _typed(staging, ddl)
    return typed if name == "fact_sales" else typed.distinct()


def load_dim_product(spark: SparkSession, tables) -> DataFrame:
    """Distinct stock item attribute combinations."""
    return build_table(Tables(spark, tables).invoice_staging, "dim_product")


def load_dim_customer(spark: SparkSession, tables) -> DataFrame:
    """Distinct customer attribute combinations."""
    return build_table(Tables(spark, tables).invoice_staging, "dim_customer")


def load_dim_employee(spark: SparkSession, tables) -> DataFrame:
    """Distinct employee attribute combinations."""
    return build_table(Tables(spark, tables).invoice_staging, "dim_employee")


def load_dim_geography(spark: SparkSession, tables) -> DataFrame:
    """Distinct city attribute combinations."""
    return build_table(Tables(spark, tables).invoice_staging, "dim_geography")


def load_fact_sales(spark: SparkSession, tables) -> DataFrame:
    """Every staging row's keys and measures, repeats kept."""
    return build_table(Tables(spark, tables).invoice_staging, "fact_sales")


LOAD_DIM_PRODUCT_SQL = """
SELECT DISTINCT stock_item_id, stock_item_name, stock_item_color, stock_item_size, item_size,
       stock_item_price, description FROM invoice_staging
"""
LOAD_DIM_CUSTOMER_SQL = """
SELECT DISTINCT customer_id, customer_name, customer_category, customer_contact_name,
       customer_postal_code, customer_contact_number FROM invoice_staging
"""
LOAD_DIM_EMPLOYEE_SQL = """
SELECT DISTINCT employee_id, employee_first_name, employee_last_name, is_salesperson
FROM invoice_staging
"""
LOAD_DIM_GEOGRAPHY_SQL = """
SELECT DISTINCT city_id, city, state_province, country, continent, region, subregion,
       sales_territory, latest_recorded_population FROM invoice_staging
"""
LOAD_FACT_SALES_SQL = """
SELECT invoice_id, stock_item_id, customer_id, employee_id, city_id, quantity, unit_price,
       tax_rate, tax_amount, profit, total_excluding_tax, total_including_tax
FROM invoice_staging
"""


def build_star(staging: DataFrame) -> dict[str, DataFrame]:
    """All five star tables."""
    return {name: build_table(staging, name) for name in STAR_TABLES}


def violations_of(built: dict[str, DataFrame]) -> DataFrame:
    """Key and length violations of built star tables: ``table_name, violation,
    key_value, rows``."""
    parts = []
    for name, df in built.items():
        keys, _ = STAR_TABLES[name]
        parts.append(duplicate_keys(df, keys).select(F.lit(name).alias("table_name"), "*"))
        parts.append(null_keys(df, keys).select(F.lit(name).alias("table_name"), "*"))
        for (table, column), limit in MAX_LENGTHS.items():
            if table != name:
                continue
            long_rows = df.where(F.length(column) > limit)
            parts.append(
                long_rows.groupBy(
                    F.concat_ws(":", *[F.col(k).cast("string") for k in keys]).alias("key_value")
                )
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(name).alias("table_name"), F.lit("too_long").alias("violation"),
                        "key_value", "rows")
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "violation", "key_value", "rows")


def star_key_violations(spark: SparkSession, tables) -> DataFrame:
    """Violations that would stop the star-schema load."""
    return violations_of(build_star(Tables(spark, tables).invoice_staging))


STAR_KEY_VIOLATIONS_SQL = """
WITH p AS (SELECT DISTINCT stock_item_id, stock_item_name, stock_item_color, stock_item_size,
                  item_size, stock_item_price, description FROM invoice_staging),
c AS (SELECT DISTINCT customer_id, customer_name, customer_category, customer_contact_name,
             customer_postal_code, customer_contact_number FROM invoice_staging),
e AS (SELECT DISTINCT employee_id, employee_first_name, employee_last_name, is_salesperson
      FROM invoice_staging),
g AS (SELECT DISTINCT city_id, city, state_province, country, continent, region, subregion,
             sales_territory, latest_recorded_population FROM invoice_staging)
SELECT 'dim_product' AS table_name, 'duplicate_key' AS violation,
       CAST(stock_item_id AS VARCHAR) AS key_value, count(*) AS rows
FROM p WHERE stock_item_id IS NOT NULL GROUP BY stock_item_id HAVING count(*) > 1
UNION ALL SELECT 'dim_product', 'null_key', '', count(*) FROM p WHERE stock_item_id IS NULL
  HAVING count(*) > 0
UNION ALL SELECT 'dim_product', 'too_long', CAST(stock_item_id AS VARCHAR), count(*)
  FROM p WHERE length(description) > 500 GROUP BY stock_item_id
UNION ALL SELECT 'dim_customer', 'duplicate_key', CAST(customer_id AS VARCHAR), count(*)
  FROM c WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'dim_customer', 'null_key', '', count(*) FROM c WHERE customer_id IS NULL
  HAVING count(*) > 0
UNION ALL SELECT 'dim_employee', 'duplicate_key', CAST(employee_id AS VARCHAR), count(*)
  FROM e WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING count(*) > 1
UNION ALL SELECT 'dim_employee', 'null_key', '', count(*) FROM e WHERE employee_id IS NULL
  HAVING count(*) > 0
UNION ALL SELECT 'dim_geography', 'duplicate_key', CAST(city_id AS VARCHAR), count(*)
  FROM g WHERE city_id IS NOT NULL GROUP BY city_id HAVING count(*) > 1
UNION ALL SELECT 'dim_geography', 'null_key', '', count(*) FROM g WHERE city_id IS NULL
  HAVING count(*) > 0
UNION ALL SELECT 'fact_sales', 'duplicate_key',
  CAST(invoice_id AS VARCHAR) || ':' || CAST(stock_item_id AS VARCHAR), count(*)
  FROM invoice_staging WHERE invoice_id IS NOT NULL AND stock_item_id IS NOT NULL
  GROUP BY invoice_id, stock_item_id HAVING count(*) > 1
UNION ALL SELECT 'fact_sales', 'null_key',
  concat_ws(':', CAST(invoice_id AS VARCHAR), CAST(stock_item_id AS VARCHAR)), count(*)
  FROM invoice_staging WHERE invoice_id IS NULL OR stock_item_id IS NULL
  GROUP BY invoice_id, stock_item_id
"""


def load_star_schema(spark: SparkSession, tables, out_dir: str | None = None) -> DataFrame:
    """Build and check the five tables; write all of them to the new folder ``out_dir`` when
    no table has a violation, and none otherwise. One summary row per table: ``rows``,
    ``violations`` and ``written``. Without ``out_dir`` they go to a new folder beside the
    session's checkpoints.

    The write decision needs one number, the total violation count, computed as a
    distributed aggregate; nothing else reaches the driver.
    """
    built = build_star(Tables(spark, tables).invoice_staging)
    bad = violations_of(built).groupBy("table_name").agg(F.count(F.lit(1)).alias("violations"))
    total = bad.agg(F.coalesce(F.sum("violations"), F.lit(0))).first()[0]
    clean = total == 0
    if clean:
        publish(built, out_dir or f"{require_checkpoint_dir(spark)}/star-{uuid.uuid4().hex}")
    counts = None
    for name, df in built.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts.join(bad, "table_name", "left").select(
        "table_name",
        "rows",
        F.coalesce("violations", F.lit(0)).cast("long").alias("violations"),
        F.lit(clean).alias("written"),
    )


def profit_by_category_and_territory(spark: SparkSession, tables) -> DataFrame:
    """Fact rows (repeats kept) summed per customer category and sales territory;
    nulls form their own groups."""
    s = Tables(spark, tables).invoice_staging
    return s.groupBy("customer_category", "sales_territory").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("profit").cast("decimal(20,2)").alias("profit_sum"),
        F.sum("total_including_tax").cast("decimal(20,2)").alias("total_including_tax_sum"),
    )


PROFIT_BY_CATEGORY_AND_TERRITORY_SQL = """
SELECT customer_category, sales_territory, count(*) AS lines,
       CAST(sum(profit) AS DECIMAL(20,2)) AS profit_sum,
       CAST(sum(total_including_tax) AS DECIMAL(20,2)) AS total_including_tax_sum
FROM invoice_staging GROUP BY customer_category, sales_territory
"""


def resolved(staging: DataFrame, name: str) -> DataFrame:
    """One row per id of a dimension, and ``combinations``, how many attribute combinations
    the id has: the one on most rows of ``staging``, ties going to the greatest.

    Rows are counted per combination before an id's combinations meet.
    """
    (key,), ddl = STAR_TABLES[name]
    typed = _typed(staging, ddl).where(F.col(key).isNotNull())
    attributes = [c for c in typed.columns if c != key]
    most = F.max(F.struct("staged", *attributes)).alias("most")
    counted = typed.groupBy(typed.columns).agg(F.count(F.lit(1)).alias("staged"))
    best = counted.groupBy(key).agg(most, F.count(F.lit(1)).alias("combinations"))

    def kept(column: str) -> F.Column:
        value, longest = F.col(f"most.{column}"), MAX_LENGTHS.get((name, column))
        return (F.substring(value, 1, longest) if longest else value).alias(column)

    return best.select(key, *map(kept, attributes), "combinations")


def repair_staging(staging: DataFrame) -> dict[str, DataFrame]:
    """The star tables without key violations, ``quarantine`` and ``conflicts``.

    Exact repeats of a staging row count once. Conflicting attributes of an id are settled by
    :func:`resolved` and listed in ``conflicts``. Rows that share an invoice and item, or lack
    an id, cannot be settled: they go to ``quarantine``, though they count for the dimensions.
    """
    rows = cut_lineage(staging.distinct())
    dimensions = {n: cut_lineage(resolved(rows, n)) for n in STAR_TABLES if n != "fact_sales"}
    keys, _ = STAR_TABLES["fact_sales"]
    ids = [*keys, *(STAR_TABLES[n][0][0] for n in dimensions if n != "dim_product")]
    complete = F.forall(F.array(*ids), lambda i: i.isNotNull())
    sole = F.count(F.lit(1)).over(Window.partitionBy(*keys)) == 1
    marked = cut_lineage(rows.withColumn("loadable", complete & sole))
    conflicts = [
        d.where("combinations > 1").select(
            F.lit(n).alias("table_name"), F.col(STAR_TABLES[n][0][0]).alias("id"), "combinations"
        )
        for n, d in dimensions.items()
    ]
    return {
        **{n: d.drop("combinations") for n, d in dimensions.items()},
        "fact_sales": build_table(marked.where("loadable"), "fact_sales"),
        "quarantine": marked.where("not loadable").drop("loadable"),
        "conflicts": reduce(DataFrame.unionByName, conflicts),
    }


def load_repaired_star_schema(spark: SparkSession, tables, out_dir: str | None = None) -> DataFrame:
    """Repair the staging extract and write the star schema, the quarantined rows and the
    ids whose attributes conflicted, all together, to the new folder ``out_dir`` (without it,
    to one beside the session's checkpoints).

    Returns the loaded facts with the item's color, price and description and the
    customer's contact number as the dimensions hold them.
    """
    out_dir = out_dir or f"{require_checkpoint_dir(spark)}/star-{uuid.uuid4().hex}"
    publish(repair_staging(Tables(spark, tables).invoice_staging), out_dir)
    fact, item, customer = (
        spark.read.parquet(f"{out_dir}/{n}") for n in ("fact_sales", "dim_product", "dim_customer")
    )
    item = item.select("stock_item_id", "stock_item_color", "stock_item_price", "description")
    return (
        fact.join(item, "stock_item_id")
        .join(customer.select("customer_id", "customer_contact_number"), "customer_id")
        .select(*fact.columns, *item.columns[1:], "customer_contact_number")
    )


LOAD_REPAIRED_STAR_SCHEMA_SQL = """
WITH s AS (SELECT DISTINCT * FROM invoice_staging),
item AS (
  SELECT stock_item_id, stock_item_color, stock_item_price, description,
         row_number() OVER (PARTITION BY stock_item_id ORDER BY count(*) DESC,
           stock_item_name DESC NULLS LAST, stock_item_color DESC NULLS LAST,
           stock_item_size DESC NULLS LAST, item_size DESC NULLS LAST,
           stock_item_price DESC NULLS LAST, description DESC NULLS LAST) AS place
  FROM s GROUP BY stock_item_id, stock_item_name, stock_item_color, stock_item_size, item_size,
                  stock_item_price, description),
customer AS (
  SELECT customer_id, customer_contact_number,
         row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC,
           customer_name DESC NULLS LAST, customer_category DESC NULLS LAST,
           customer_contact_name DESC NULLS LAST, customer_postal_code DESC NULLS LAST,
           customer_contact_number DESC NULLS LAST) AS place
  FROM s GROUP BY customer_id, customer_name, customer_category, customer_contact_name,
                  customer_postal_code, customer_contact_number)
SELECT s.invoice_id, s.stock_item_id, s.customer_id, s.employee_id, s.city_id, s.quantity,
       s.unit_price, s.tax_rate, s.tax_amount, s.profit, s.total_excluding_tax,
       s.total_including_tax, item.stock_item_color, item.stock_item_price,
       left(item.description, 500) AS description, customer.customer_contact_number
FROM s JOIN item ON item.stock_item_id = s.stock_item_id AND item.place = 1
       JOIN customer ON customer.customer_id = s.customer_id AND customer.place = 1
WHERE s.employee_id IS NOT NULL AND s.city_id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY s.invoice_id, s.stock_item_id) = 1
"""
