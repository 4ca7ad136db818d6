"""Customer dimension maintenance from the customer change feed.

The feed holds batches (``feed_date``) applied in ascending order to an initially
empty dimension keyed by ``id``. Within a batch, exact repeats count once and per
id only the greatest row by ``(updated_at, name, address, city)`` is used. A row
changes an id when ``name``, ``address`` or ``city`` differ null-safely (case and
blanks matter). See :mod:`ledgerline.operators.scd` for how the merges run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators import scd
from ledgerline.session import cut_lineage, require_checkpoint_dir
from ledgerline.sources import Tables
from ledgerline.sources.snapshots import publish, published

KEY = "id"
BATCH = "feed_date"
TRACKED = ["name", "address", "city"]
ATTRS = ["name", "address", "city", "updated_at"]
ORDER = ["updated_at", "name", "address", "city"]


def feed_batches(feed: DataFrame) -> DataFrame:
    """The feed reduced to one row per (id, feed_date)."""
    return scd.latest_per_batch(feed.select(KEY, *ATTRS, BATCH), KEY, BATCH, ORDER)


def _daily(spark: SparkSession, tables) -> DataFrame:
    return feed_batches(Tables(spark, tables).customer_feed)


_DAILY_SQL = """
WITH d AS (
  SELECT id, name, address, city, updated_at, feed_date FROM (
    SELECT *, row_number() OVER (PARTITION BY id, feed_date ORDER BY updated_at DESC NULLS LAST,
             name DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST) AS rn
    FROM customer_feed) WHERE rn = 1),
m AS (
  SELECT *, row_number() OVER w AS k, lag(name) OVER w AS pn, lag(address) OVER w AS pa,
         lag(city) OVER w AS pc, lag(updated_at) OVER w AS pu
  FROM d WINDOW w AS (PARTITION BY id ORDER BY feed_date)),
c AS (SELECT * FROM m WHERE k = 1 OR name IS DISTINCT FROM pn OR address IS DISTINCT FROM pa
                            OR city IS DISTINCT FROM pc)
"""


def scd_type0(spark: SparkSession, tables) -> DataFrame:
    """Insert new ids; never change an existing row."""
    return scd.type0(_daily(spark, tables), KEY, BATCH, ATTRS)


SCD_TYPE0_SQL = _DAILY_SQL + """
SELECT id, name, address, city, updated_at FROM m WHERE k = 1
"""


def scd_type1(spark: SparkSession, tables) -> DataFrame:
    """Overwrite each id with its latest batch row (batch order decides, so a
    late-arriving older row still wins)."""
    return scd.type1(_daily(spark, tables), KEY, BATCH, ATTRS)


SCD_TYPE1_SQL = _DAILY_SQL + """
SELECT id, name, address, city, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY feed_date DESC) AS r FROM d) WHERE r = 1
"""


def scd_type2(spark: SparkSession, tables) -> DataFrame:
    """Versioned dimension: each change closes the current row at the batch date
    and opens the next version."""
    out = scd.type2(_daily(spark, tables), KEY, BATCH, TRACKED)
    return out.select(
        "id", "version", "name", "address", "city", "start_date", "end_date", "current_flag"
    )


SCD_TYPE2_SQL = _DAILY_SQL + """
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, name, address, city,
       feed_date AS start_date, lead(feed_date) OVER w AS end_date,
       CASE WHEN lead(feed_date) OVER w IS NULL THEN 1 ELSE 0 END AS current_flag
FROM c WINDOW w AS (PARTITION BY id ORDER BY feed_date)
"""


def scd_type3(spark: SparkSession, tables) -> DataFrame:
    """Current and previous address; name and city keep their first values."""
    out = scd.type3(_daily(spark, tables), KEY, BATCH, ATTRS, "address", "updated_at")
    return out.select("id", "name", "address", "previous_address", "city", "updated_at")


SCD_TYPE3_SQL = _DAILY_SQL + """,
mv AS (SELECT * FROM (
  SELECT id, address, pa, updated_at,
         row_number() OVER (PARTITION BY id ORDER BY feed_date DESC) AS r
  FROM m WHERE k > 1 AND address IS DISTINCT FROM pa) WHERE r = 1)
SELECT f.id, f.name, CASE WHEN mv.id IS NULL THEN f.address ELSE mv.address END AS address,
       mv.pa AS previous_address, f.city,
       CASE WHEN mv.id IS NULL THEN f.updated_at ELSE mv.updated_at END AS updated_at
FROM m f LEFT JOIN mv ON mv.id = f.id WHERE f.k = 1
"""


def scd_type4_tables(spark: SparkSession, tables) -> tuple[DataFrame, DataFrame]:
    """(current, history): a type 1 table plus the rows each change replaced."""
    return scd.type4(_daily(spark, tables), KEY, BATCH, ATTRS, TRACKED)


def scd_type4(spark: SparkSession, tables) -> DataFrame:
    """Current table and history of replaced rows, as one result with a ``part``
    column ('current' or 'history')."""
    current, history = scd_type4_tables(spark, tables)
    cols = ["part", "id", "replaced_on", "name", "address", "city", "updated_at"]
    return (
        current.select(
            F.lit("current").alias("part"), "*", F.lit(None).cast("date").alias("replaced_on")
        )
        .select(cols)
        .unionByName(history.select(F.lit("history").alias("part"), "*").select(cols))
    )


SCD_TYPE4_SQL = _DAILY_SQL + """
SELECT 'current' AS part, id, CAST(NULL AS DATE) AS replaced_on, name, address, city, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY feed_date DESC) AS r FROM d)
WHERE r = 1
UNION ALL
SELECT 'history', id, feed_date, pn, pa, pc, pu FROM m
WHERE k > 1 AND (name IS DISTINCT FROM pn OR address IS DISTINCT FROM pa
                 OR city IS DISTINCT FROM pc)
"""


def scd_type6(spark: SparkSession, tables) -> DataFrame:
    """Type 2 whose new versions also carry the replaced version's address."""
    out = scd.type2(_daily(spark, tables), KEY, BATCH, TRACKED, previous_of="address")
    return out.select(
        "id",
        "version",
        "name",
        "address",
        "previous_address",
        "city",
        "start_date",
        "end_date",
        "current_flag",
    )


SCD_TYPE6_SQL = _DAILY_SQL + """
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, name, address,
       lag(address) OVER w AS previous_address, city,
       feed_date AS start_date, lead(feed_date) OVER w AS end_date,
       CASE WHEN lead(feed_date) OVER w IS NULL THEN 1 ELSE 0 END AS current_flag
FROM c WINDOW w AS (PARTITION BY id ORDER BY feed_date)
"""


def customer_dim_as_of(spark: SparkSession, tables, as_of: str = "2024-02-01") -> DataFrame:
    """The versioned dimension as it stood on ``as_of``: per id, the version whose
    half-open interval contains that date."""
    day = F.lit(as_of).cast("date")
    v = scd_type2(spark, tables)
    return v.where(
        (F.col("start_date") <= day) & (F.col("end_date").isNull() | (day < F.col("end_date")))
    ).select("id", "version", "name", "address", "city")


CUSTOMER_VERSIONS_SQL = _DAILY_SQL + """,
v AS (SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, name, address, city,
             feed_date AS start_date, lead(feed_date) OVER w AS end_date
      FROM c WINDOW w AS (PARTITION BY id ORDER BY feed_date))
"""

CUSTOMER_DIM_AS_OF_SQL = CUSTOMER_VERSIONS_SQL + """
SELECT id, version, name, address, city FROM v
WHERE start_date <= DATE '2024-02-01' AND (end_date IS NULL OR DATE '2024-02-01' < end_date)
"""


# The stored tables: one per dimension type, two for type 4, and the report of all merges.
STORED = {
    "type0": "id long, name string, address string, city string, updated_at timestamp",
    "type1": "id long, name string, address string, city string, updated_at timestamp",
    "type2": "id long, version int, name string, address string, city string, start_date date, "
    "end_date date, current_flag int",
    "type3": "id long, name string, address string, previous_address string, city string, "
    "updated_at timestamp",
    "type4_current": "id long, name string, address string, city string, updated_at timestamp",
    "type4_history": "id long, replaced_on date, name string, address string, city string, "
    "updated_at timestamp",
    "type6": "id long, version int, name string, address string, previous_address string, "
    "city string, start_date date, end_date date, current_flag int",
    "merges": "feed_date date, scd_type int, staged long, inserted long, changed long, "
    "unchanged long, stored_rows long",
}


def stored_dimensions(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The latest published set of the tables in ``STORED``, empty before the first merge."""
    sets = published(spark, out_dir)
    if not sets:
        return {name: spark.createDataFrame([], ddl) for name, ddl in STORED.items()}
    return {n: spark.read.schema(ddl).parquet(f"{out_dir}/{sets[-1]}/{n}") for n, ddl in STORED.items()}


def _merge_report(stored: dict[str, DataFrame], daily: DataFrame) -> DataFrame:
    """One row per new batch and dimension type."""
    counts = scd.merge_counts(stored["type1"], daily, KEY, BATCH, TRACKED, "address")
    none, changed = F.lit(0).cast("long"), F.col("changed")
    # type, keys it changes, rows it adds for a changed key
    kinds = [(0, none, 0), (1, changed, 0), (2, changed, 1), (3, F.col("moved"), 0), (4, changed, 1), (6, changed, 1)]
    each = F.array(
        *[
            F.struct(
                F.lit(kind).alias("scd_type"),
                count.alias("changed"),
                (F.col("inserted") + count * added).alias("added"),
            )
            for kind, count, added in kinds
        ]
    )
    before = stored["merges"].groupBy("scd_type").agg(F.max_by("stored_rows", BATCH).alias("before"))
    so_far = Window.partitionBy("scd_type").orderBy(BATCH)
    return (
        counts.select(BATCH, "staged", "inserted", F.inline(each))
        .join(before, "scd_type", "left")
        .select(
            BATCH,
            "scd_type",
            "staged",
            "inserted",
            "changed",
            (F.col("staged") - F.col("inserted") - F.col("changed")).alias("unchanged"),
            (F.coalesce("before", F.lit(0)) + F.sum("added").over(so_far)).alias("stored_rows"),
        )
    )


def merge_customer_dimensions(spark: SparkSession, tables, out_dir: str | None = None) -> DataFrame:
    """Merge the feed's new batches into the dimensions of all types stored in ``out_dir``
    and report what every merge did, one row per batch and type.

    Batches up to the last one merged are skipped, so a rerun changes nothing. All new ones
    are merged in one pass, starting from the stored rows, and the tables are published
    together as a new set inside ``out_dir``; readers of the set before are not disturbed.
    Without ``out_dir``, a new folder beside the session's checkpoints is used.
    """
    out_dir = out_dir or f"{require_checkpoint_dir(spark)}/dimensions-{uuid.uuid4().hex}"
    stored = stored_dimensions(spark, out_dir)
    merged = stored["merges"].agg(F.max(BATCH)).first()[0]
    feed = Tables(spark, tables).customer_feed
    daily = cut_lineage(feed_batches(feed if merged is None else feed.where(F.col(BATCH) > F.lit(merged))))
    last = daily.agg(F.max(BATCH)).first()[0]
    if last is None:
        return stored["merges"]
    current, history = scd.merge_type4(
        stored["type4_current"], stored["type4_history"], daily, KEY, BATCH, ATTRS, TRACKED
    )
    publish(
        {
            "type0": scd.merge_type0(stored["type0"], daily, KEY, BATCH, ATTRS),
            "type1": scd.merge_type1(stored["type1"], daily, KEY, BATCH, ATTRS),
            "type2": scd.merge_type2(stored["type2"], daily, KEY, BATCH, TRACKED),
            "type3": scd.merge_type3(stored["type3"], daily, KEY, BATCH, ATTRS, "address", "updated_at"),
            "type4_current": current,
            "type4_history": history,
            "type6": scd.merge_type2(stored["type6"], daily, KEY, BATCH, TRACKED, previous_of="address"),
            "merges": stored["merges"].unionByName(_merge_report(stored, daily)),
        },
        f"{out_dir}/through-{last}",
    )
    return stored_dimensions(spark, out_dir)["merges"]


MERGE_CUSTOMER_DIMENSIONS_SQL = _DAILY_SQL + """,
b AS (SELECT feed_date, count(*) AS staged, count(*) FILTER (k = 1) AS inserted,
        count(*) FILTER (k > 1 AND (name IS DISTINCT FROM pn OR address IS DISTINCT FROM pa
                                    OR city IS DISTINCT FROM pc)) AS differing,
        count(*) FILTER (k > 1 AND address IS DISTINCT FROM pa) AS moved
      FROM m GROUP BY feed_date),
t AS (SELECT feed_date, t.scd_type, staged, inserted,
        CASE t.scd_type WHEN 0 THEN 0 WHEN 3 THEN moved ELSE differing END AS changed
      FROM b, (VALUES (0), (1), (2), (3), (4), (6)) t(scd_type))
SELECT feed_date, scd_type, staged, inserted, changed, staged - inserted - changed AS unchanged,
       sum(inserted + CASE WHEN scd_type IN (2, 4, 6) THEN changed ELSE 0 END)
         OVER (PARTITION BY scd_type ORDER BY feed_date) AS stored_rows
FROM t
"""
