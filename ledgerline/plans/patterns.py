"""Analytical patterns: islands, leaders, pivots, trees and mentor links.

Each job is ``job(spark, tables, **parameters) -> DataFrame`` like the reports, and
the ``*_SQL`` constants beside them state the same result for DuckDB.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import path_ancestor, path_depth
from ledgerline.operators.graph import follow_links
from ledgerline.operators.islands import consecutive_day_islands
from ledgerline.operators.relational import running_sum_within_groups, top_n
from ledgerline.sources import Tables


def consecutive_order_day_islands(spark: SparkSession, tables) -> DataFrame:
    """Per customer, runs of consecutive order days: start, exclusive end, length."""
    h = Tables(spark, tables).order_headers.select(
        "customer_id", F.to_date("order_date").alias("day")
    )
    return consecutive_day_islands(h, ["customer_id"], "day")


CONSECUTIVE_ORDER_DAY_ISLANDS_SQL = """
WITH d AS (SELECT DISTINCT customer_id, CAST(order_date AS DATE) AS day FROM order_headers),
g AS (SELECT customer_id, day,
             day - CAST(row_number() OVER (PARTITION BY customer_id ORDER BY day) AS INTEGER) AS grp
      FROM d)
SELECT customer_id, min(day) AS start_day, CAST(max(day) + 1 AS DATE) AS end_day,
       CAST(count(*) AS INTEGER) AS days
FROM g GROUP BY customer_id, grp
"""


def daily_leader_and_reach(spark: SparkSession, tables) -> DataFrame:
    """Per order day: distinct customers reached up to that day, and the day's most
    active customer (ties to the smallest id) with its order count.

    Reach is a running sum of first-order days over the per-day table (one row per
    calendar day), never a triangular join. The leader is a plain aggregate: the
    maximum of ``(count, -customer_id)`` per day, so no window over orders is needed.
    """
    h = Tables(spark, tables).order_headers.select(
        "customer_id", F.to_date("order_date").alias("day")
    )
    per_customer_day = h.groupBy("day", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    leaders = per_customer_day.groupBy("day").agg(
        F.max(F.struct(F.col("n"), (-F.col("customer_id")).alias("neg_id"))).alias("best")
    )
    firsts = (
        h.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("day").alias("day"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )
    # one row per calendar day: the running sum is over the day table, not the orders
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = leaders.join(firsts, "day", "left").select(
        "day",
        F.sum(F.coalesce("new_customers", F.lit(0))).over(running).cast("long").alias("reach"),
        (-F.col("best.neg_id")).alias("leader"),
        F.col("best.n").alias("leader_orders"),
    )
    return out


DAILY_LEADER_AND_REACH_SQL = """
WITH d AS (SELECT customer_id, CAST(order_date AS DATE) AS day FROM order_headers),
c AS (SELECT day, customer_id, count(*) AS n FROM d GROUP BY day, customer_id),
l AS (SELECT day, customer_id AS leader, n AS leader_orders,
             row_number() OVER (PARTITION BY day ORDER BY n DESC, customer_id) AS rk FROM c),
f AS (SELECT customer_id, min(day) AS day FROM d GROUP BY customer_id),
days AS (SELECT DISTINCT day FROM d)
SELECT days.day,
       CAST((SELECT count(*) FROM f WHERE f.day <= days.day) AS BIGINT) AS reach,
       l.leader, CAST(l.leader_orders AS BIGINT) AS leader_orders
FROM days JOIN l ON l.day = days.day AND l.rk = 1
"""


def customer_bounding_box_manhattan(spark: SparkSession, tables, scale: int = 4) -> DataFrame:
    """Latitude range plus longitude range of all customers, rounded half up."""
    c = Tables(spark, tables).customers
    box = c.agg(
        F.min("latitude").alias("lat0"),
        F.max("latitude").alias("lat1"),
        F.min("longitude").alias("lon0"),
        F.max("longitude").alias("lon1"),
    )
    distance = F.abs(F.col("lat1") - F.col("lat0")) + F.abs(F.col("lon1") - F.col("lon0"))
    return box.select(F.round(distance, scale).alias("distance"))


CUSTOMER_BOUNDING_BOX_MANHATTAN_SQL = """
SELECT round((max(latitude) - min(latitude)) + (max(longitude) - min(longitude)), 4) AS distance
FROM customers
"""


PIVOT_TITLES = ("Sales Representative", "Production Technician", "Buyer", "Design Engineer")


def _snake(text: str) -> str:
    return "_".join(text.lower().split())


def staff_names_by_title_pivot(
    spark: SparkSession, tables, titles: Sequence[str] = PIVOT_TITLES
) -> DataFrame:
    """First names pivoted into one code-point-sorted column per listed job title.

    Rows run from 1 to the largest head count of any title, listed or not, so a
    longer unlisted title adds rows of nulls.
    """
    s = Tables(spark, tables).staff.select("job_title", "first_name", F.lit(1).alias("one"))
    counted = running_sum_within_groups(s, "job_title", ["first_name"], "one", "row_num")
    numbered = counted.withColumn("row_num", F.col("row_num").cast("int"))
    pivoted = numbered.groupBy("row_num").pivot("job_title", list(titles)).agg(F.max("first_name"))
    return pivoted.select("row_num", *[F.col(f"`{t}`").alias(_snake(t)) for t in titles])


STAFF_NAMES_BY_TITLE_PIVOT_SQL = """
WITH n AS (SELECT job_title, first_name,
                  CAST(row_number() OVER (PARTITION BY job_title ORDER BY first_name) AS INTEGER)
                    AS row_num FROM staff)
SELECT row_num,
  max(CASE WHEN job_title = 'Sales Representative' THEN first_name END) AS sales_representative,
  max(CASE WHEN job_title = 'Production Technician' THEN first_name END) AS production_technician,
  max(CASE WHEN job_title = 'Buyer' THEN first_name END) AS buyer,
  max(CASE WHEN job_title = 'Design Engineer' THEN first_name END) AS design_engineer
FROM n GROUP BY row_num
"""


def classify_org_nodes(spark: SparkSession, tables) -> DataFrame:
    """Label each placed employee's node Root (empty path, tested first), Leaf (no
    one's parent path equals it) or Inner."""
    s = Tables(spark, tables).staff.where(F.col("org_node").isNotNull())
    parents = (
        s.select(path_ancestor("org_node").alias("org_node"))
        .where(F.col("org_node").isNotNull())
        .distinct()
        .withColumn("has_child", F.lit(True))
    )
    labelled = s.select("employee_id", "org_node").join(parents, "org_node", "left")
    node_type = (
        F.when(F.size("org_node") == 0, "Root")
        .when(F.col("has_child").isNull(), "Leaf")
        .otherwise("Inner")
    )
    return labelled.select("employee_id", node_type.alias("node_type"))


CLASSIFY_ORG_NODES_SQL = """
SELECT s.employee_id,
  CASE WHEN len(s.org_node) = 0 THEN 'Root'
       WHEN NOT EXISTS (SELECT 1 FROM staff c WHERE c.org_node IS NOT NULL
                        AND len(c.org_node) >= 1
                        AND c.org_node[1:len(c.org_node) - 1] = s.org_node) THEN 'Leaf'
       ELSE 'Inner' END AS node_type
FROM staff s WHERE s.org_node IS NOT NULL
"""


def department_level_counts(spark: SparkSession, tables, levels: int = 4) -> DataFrame:
    """Per department, distinct employees at organisation depths 1 to ``levels``
    (0 when none); staff without a node are not counted."""
    s = Tables(spark, tables).staff.select(
        "department", "employee_id", path_depth("org_node").alias("depth")
    )
    counts = [
        F.count_distinct(F.when(F.col("depth") == k, F.col("employee_id"))).alias(f"level{k}")
        for k in range(1, levels + 1)
    ]
    return s.groupBy("department").agg(*counts)


DEPARTMENT_LEVEL_COUNTS_SQL = """
SELECT department,
  count(DISTINCT CASE WHEN len(org_node) = 1 THEN employee_id END) AS level1,
  count(DISTINCT CASE WHEN len(org_node) = 2 THEN employee_id END) AS level2,
  count(DISTINCT CASE WHEN len(org_node) = 3 THEN employee_id END) AS level3,
  count(DISTINCT CASE WHEN len(org_node) = 4 THEN employee_id END) AS level4
FROM staff GROUP BY department
"""


def top_earners(spark: SparkSession, tables, n: int = 5) -> DataFrame:
    """The ``n`` best-paid employees, ties to the smaller id, with positions."""
    s = Tables(spark, tables).staff.select("employee_id", "first_name", "last_name", "salary")
    out = top_n(s, [F.col("salary").desc(), F.col("employee_id").asc()], n)
    return out.select(
        "employee_id", "first_name", "last_name", "salary", F.col("position").cast("int")
    )


TOP_EARNERS_SQL = """
SELECT employee_id, first_name, last_name, salary,
       CAST(row_number() OVER (ORDER BY salary DESC, employee_id) AS INTEGER) AS position
FROM staff ORDER BY position LIMIT 5
"""


def out_earned_by_mentor(spark: SparkSession, tables) -> DataFrame:
    """Employees whose mentor is paid strictly more than they are."""
    s = Tables(spark, tables).staff
    mentors = s.select(
        F.col("employee_id").alias("mentor_id"), F.col("salary").alias("mentor_salary")
    )
    return (
        s.join(mentors, "mentor_id")
        .where(F.col("mentor_salary") > F.col("salary"))
        .select("employee_id", "first_name", "last_name", "mentor_salary")
    )


OUT_EARNED_BY_MENTOR_SQL = """
SELECT s.employee_id, s.first_name, s.last_name, m.salary AS mentor_salary
FROM staff s JOIN staff m ON m.employee_id = s.mentor_id WHERE m.salary > s.salary
"""


def mutual_mentor_pairs(spark: SparkSession, tables) -> DataFrame:
    """Distinct pairs ``a <= b`` of employees naming each other as mentor; a
    self-mentor pairs with itself."""
    s = Tables(spark, tables).staff.where(F.col("mentor_id").isNotNull())
    pairs = s.select(F.col("employee_id").alias("a"), F.col("mentor_id").alias("b")).distinct()
    mirror = pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))
    return (
        pairs.where(F.col("a") <= F.col("b"))
        .join(mirror, ["a", "b"], "left_semi")
        .select(F.col("a").alias("employee_a"), F.col("b").alias("employee_b"))
    )


MUTUAL_MENTOR_PAIRS_SQL = """
SELECT DISTINCT p.employee_id AS employee_a, p.mentor_id AS employee_b FROM staff p
WHERE p.mentor_id IS NOT NULL AND p.employee_id <= p.mentor_id
  AND EXISTS (SELECT 1 FROM staff q WHERE q.employee_id = p.mentor_id
              AND q.mentor_id = p.employee_id)
"""


def org_subtree_sizes(spark: SparkSession, tables) -> DataFrame:
    """Per placed employee, the number of other staff below it in the tree.

    Every node emits its proper ancestors' paths (one row per level of depth), the
    paths are counted, and the counts are joined back to the nodes: work is the
    number of staff times the tree depth, with no self-join of all pairs.
    """
    s = Tables(spark, tables).staff.where(F.col("org_node").isNotNull()).select(
        "employee_id", "org_node"
    )
    ancestors = s.select(
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.greatest(F.size("org_node") - 1, F.lit(0))),
                lambda k: F.slice("org_node", 1, k),
            )
        ).alias("ancestor"),
        F.size("org_node").alias("depth"),
    ).where(F.size("ancestor") < F.col("depth"))
    below = ancestors.groupBy("ancestor").agg(F.count(F.lit(1)).alias("reports"))
    return s.join(below, s["org_node"] == below["ancestor"], "left").select(
        "employee_id", F.coalesce("reports", F.lit(0)).cast("long").alias("reports")
    )


ORG_SUBTREE_SIZES_SQL = """
SELECT s.employee_id,
  (SELECT count(*) FROM staff d WHERE d.org_node IS NOT NULL
     AND len(d.org_node) > len(s.org_node)
     AND d.org_node[1:len(s.org_node)] = s.org_node) AS reports
FROM staff s WHERE s.org_node IS NOT NULL
"""


def mentor_chain_roots(spark: SparkSession, tables) -> DataFrame:
    """Where each employee's chain of mentors ends: its last member, or the
    smallest id of the cycle it falls into, with the number of moves."""
    s = Tables(spark, tables).staff.select("employee_id", "mentor_id")
    walked = follow_links(s, "employee_id", "mentor_id")
    return walked.select(F.col("node").alias("employee_id"), "root", "steps")
