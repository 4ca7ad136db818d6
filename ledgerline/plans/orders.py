"""Order-line maintenance: requests applied in ``seq`` order against order lines and
product stock.

Each job reads the request table (``line_requests``), picks its action and returns
one outcome row per request (or per order, or per batch). The ``*_tables``
functions return the new snapshots a run writes (order lines, products, ...); they
never modify the inputs, so a failed run is simply rerun. Rejections are
``return_code -1``.

Work is shaped so that only genuinely ordered decisions need several passes:

* placing and amending lines follow each product's stock (see ``operators.stock``);
* removing lines, cancelling orders and reading orders are set operations: the
  first delete of an (order, product) pair that finds lines removes them all, so
  no fold is needed;
* admitting whole batches depends on every earlier admitted batch through shared
  products. Bounds on the stock left, from running sums, decide most batches at once
  and the rest in a few more passes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerline.functions import exact_line_amount
from ledgerline.operators.relational import (
    dealt_in_order,
    distinct_by_key,
    global_row_number,
    running_sum_within_groups,
    running_sums,
    tasks_for,
)
from ledgerline.operators.stock import (
    CANCEL,
    DELETE,
    INSERT,
    UPDATE,
    admit_in_sequence,
    amend_in_sequence,
    settle_in_sequence,
)
from ledgerline.session import cut_lineage
from ledgerline.sources import Tables

PRICE = DecimalType(19, 4)
DISCOUNT = DecimalType(5, 4)


def _requests(t: Tables, action: str) -> DataFrame:
    return t.line_requests.where(F.col("action") == action)


LINE_VALUES = ["line_id", "order_id", "product_id", "order_qty", "unit_price", "discount"]


def _distinct_lines(t: Tables, requests: DataFrame | None = None) -> DataFrame:
    """Order lines without exact copies. With ``requests``, only the values of the lines that share
    their order and product with a request. These are found once and kept, so that later uses do
    not read all lines again."""
    if requests is None:
        return t.order_lines.distinct()
    lines = t.order_lines.select(LINE_VALUES)
    return cut_lineage(lines.join(requests, ["order_id", "product_id"], "left_semi")).distinct()


# ====================================================================== placing lines


def _placement(t: Tables) -> DataFrame:
    """Insert requests with their resolved price and discount and fold outcome."""
    req = _requests(t, "insert").select(
        "seq", "order_id", "product_id", "quantity", "unit_price", "discount"
    )
    prod = t.products.select(
        "product_id",
        F.lit(True).alias("__known"),
        "stock_qty",
        "safety_stock_level",
        "list_price",
    )
    r = req.join(prod, "product_id", "left")
    valid = (
        F.col("quantity").isNotNull()
        & (F.col("quantity") >= 1)
        & F.col("__known").isNotNull()
        & F.col("stock_qty").isNotNull()
    )
    folded = admit_in_sequence(
        r.where(valid).select(
            "product_id", "seq", F.col("quantity").alias("qty"), F.col("stock_qty").alias("stock")
        )
    )
    out = r.join(folded, "seq", "left")
    accepted = F.coalesce(F.col("accepted"), F.lit(False))
    after = F.when(accepted, F.col("stock_after")).cast("int")
    return out.select(
        "seq",
        "order_id",
        "product_id",
        "quantity",
        F.coalesce("unit_price", "list_price").cast(PRICE).alias("unit_price"),
        F.coalesce("discount", F.lit(0)).cast(DISCOUNT).alias("discount"),
        after.alias("stock_after"),
        F.when(accepted, 0).otherwise(-1).alias("return_code"),
        F.when(~accepted, "rejected")
        .when(after < F.col("safety_stock_level"), "placed_low_stock")
        .otherwise("placed")
        .alias("status"),
    )


def place_order_lines(spark: SparkSession, tables) -> DataFrame:
    """Place insert requests in sequence against product stock: one outcome per
    request with the resolved price (request's, else list price), discount
    (request's, else 0) and the stock left after placing."""
    return _placement(Tables(spark, tables))


def _final_stock(products: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Products with ``stock_qty`` set to the stock left by their last accepted
    request (unchanged without one)."""
    last = (
        outcomes.where(F.col("return_code") == 0)
        .groupBy("product_id")
        .agg(F.max_by("stock_after", "seq").alias("__after"))
    )
    cols = [
        F.coalesce("__after", "stock_qty").cast("int").alias("stock_qty") if c == "stock_qty" else c
        for c in products.columns
    ]
    return products.join(last, "product_id", "left").select(cols)


def _with_new_line_ids(lines: DataFrame, added: DataFrame) -> DataFrame:
    """Number added lines after the largest existing line id, in ``seq`` order."""
    top = lines.agg(F.coalesce(F.max("line_id"), F.lit(0)).alias("__top"))
    numbered = global_row_number(added, ["seq"], "__n")
    return numbered.join(top).withColumn("line_id", F.col("__top") + F.col("__n"))


def place_order_lines_tables(spark: SparkSession, tables) -> dict[str, DataFrame]:
    """Outcomes plus the new order lines (placed lines appended with new ids) and
    products (stock lowered)."""
    t = Tables(spark, tables)
    outcomes = _placement(t)
    placed = outcomes.where(F.col("return_code") == 0).select(
        "seq", "order_id", "product_id", "quantity", "unit_price", "discount"
    )
    stamp = _requests(t, "insert").select("seq", F.col("requested_at").alias("modified_at"))
    added = _with_new_line_ids(t.order_lines, placed.join(stamp, "seq")).select(
        "line_id",
        "order_id",
        "product_id",
        F.col("quantity").alias("order_qty"),
        "unit_price",
        "discount",
        F.lit(None).cast("string").alias("carrier_tracking"),
        "modified_at",
    )
    return {
        "outcomes": outcomes,
        "order_lines": t.order_lines.unionByName(added),
        "products": _final_stock(t.products, outcomes),
    }


def reorder_after_requests(spark: SparkSession, tables) -> DataFrame:
    """Products whose stock after placing every insert request is below their
    reorder point, with the shortfall."""
    t = Tables(spark, tables)
    final = _final_stock(t.products, _placement(t))
    return final.where(F.col("stock_qty") < F.col("reorder_point")).select(
        "product_id",
        F.col("stock_qty").alias("final_stock"),
        "reorder_point",
        (F.col("reorder_point") - F.col("stock_qty")).alias("shortfall"),
    )


# ====================================================================== amending lines


def _amendment(t: Tables) -> DataFrame:
    req = _requests(t, "update").select(
        "seq",
        "order_id",
        "product_id",
        F.col("quantity").alias("req_qty"),
        F.col("unit_price").alias("req_price"),
        F.col("discount").alias("req_discount"),
    )
    per_pair = _distinct_lines(t, req).groupBy("order_id", "product_id").agg(
        F.count_distinct("line_id").alias("matches"),
        F.min_by(
            F.struct(
                "line_id",
                F.col("order_qty").alias("old_qty"),
                F.col("unit_price").alias("old_price"),
                F.col("discount").alias("old_discount"),
            ),
            "line_id",
        ).alias("__line"),
    )
    stock = t.products.select("product_id", F.col("stock_qty").alias("stock"))
    r = (
        req.join(per_pair, ["order_id", "product_id"], "left")
        .join(stock, "product_id", "left")
        .select(
            "seq",
            "order_id",
            "product_id",
            F.coalesce("matches", F.lit(0)).alias("matches"),
            F.when(F.col("matches") == 1, F.col("__line.line_id")).alias("line_id"),
            F.col("__line.old_qty").alias("old_qty"),
            F.col("__line.old_price").alias("old_price"),
            F.col("__line.old_discount").alias("old_discount"),
            "req_qty",
            "req_price",
            "req_discount",
            "stock",
        )
    )
    candidate = (F.col("matches") == 1) & (F.col("req_qty").isNull() | (F.col("req_qty") >= 1))
    folded = amend_in_sequence(r.where(candidate))
    out = r.join(folded, "seq", "left")
    accepted = F.coalesce(F.col("accepted"), F.lit(False))
    return out.select(
        "seq",
        "order_id",
        "product_id",
        "line_id",
        F.when(accepted, F.col("new_qty")).cast("int").alias("new_quantity"),
        F.when(accepted, F.coalesce("req_price", "old_price")).cast(PRICE).alias("new_unit_price"),
        F.when(accepted, F.coalesce("req_discount", "old_discount"))
        .cast(DISCOUNT)
        .alias("new_discount"),
        F.when(accepted, F.col("stock_after")).cast("int").alias("stock_after"),
        F.when(accepted, 0).otherwise(-1).alias("return_code"),
        F.when(accepted, "updated").otherwise("rejected").alias("status"),
    )


def amend_order_lines(spark: SparkSession, tables) -> DataFrame:
    """Apply update requests in sequence: null fields keep the line's values and
    stock moves by old minus new quantity."""
    return _amendment(Tables(spark, tables))


def amend_order_lines_tables(spark: SparkSession, tables) -> dict[str, DataFrame]:
    """Outcomes plus order lines with amended values and products with adjusted
    stock."""
    t = Tables(spark, tables)
    outcomes = _amendment(t)
    done = outcomes.where(F.col("return_code") == 0).select(
        "line_id", "new_quantity", "new_unit_price", "new_discount", F.lit(True).alias("__done")
    )
    lines = t.order_lines.join(done, "line_id", "left").select(
        "line_id",
        "order_id",
        "product_id",
        F.when(F.col("__done").isNotNull(), F.col("new_quantity"))
        .otherwise(F.col("order_qty"))
        .alias("order_qty"),
        F.coalesce("new_unit_price", "unit_price").alias("unit_price"),
        F.coalesce("new_discount", "discount").alias("discount"),
        "carrier_tracking",
        "modified_at",
    )
    products = _final_stock(
        t.products, outcomes.where(F.col("stock_after").isNotNull())
    )
    return {"outcomes": outcomes, "order_lines": lines, "products": products}


# ====================================================================== reading orders


def get_order_lines(spark: SparkSession, tables) -> DataFrame:
    """Lines of each requested order with product names and exact line totals; an
    unknown order gives one row with return code 1."""
    t = Tables(spark, tables)
    req = _requests(t, "get").select("seq", "order_id")
    known = t.order_headers.select("order_id", F.lit(True).alias("__known"))
    lines = distinct_by_key(
        t.order_lines.select(
            "order_id",
            "line_id",
            "product_id",
            F.col("order_qty").alias("quantity"),
            "unit_price",
            "discount",
        ).join(req.select("order_id").distinct(), "order_id", "left_semi"),
        "order_id",
        tasks_for(t.order_lines),
    )
    names = t.products.select("product_id", F.col("name").alias("product_name"))
    flagged = req.join(known, "order_id", "left")
    found = (
        flagged.where(F.col("__known").isNotNull())
        .join(lines, "order_id")
        .join(names, "product_id", "left")
        .select(
            "seq",
            "order_id",
            "line_id",
            "product_id",
            "product_name",
            "quantity",
            "unit_price",
            "discount",
            exact_line_amount("quantity", "unit_price", "discount").alias("line_total"),
            F.lit(0).alias("return_code"),
        )
    )
    missing = flagged.where(F.col("__known").isNull()).select(
        "seq",
        "order_id",
        F.lit(None).cast("long").alias("line_id"),
        F.lit(None).cast("long").alias("product_id"),
        F.lit(None).cast("string").alias("product_name"),
        F.lit(None).cast("int").alias("quantity"),
        F.lit(None).cast(PRICE).alias("unit_price"),
        F.lit(None).cast(DISCOUNT).alias("discount"),
        F.lit(None).cast("decimal(38,8)").alias("line_total"),
        F.lit(1).alias("return_code"),
    )
    return found.unionByName(missing)


GET_ORDER_LINES_SQL = """
WITH r AS (SELECT seq, order_id FROM line_requests WHERE action = 'get'),
l AS (SELECT DISTINCT order_id, line_id, product_id, order_qty, unit_price, discount
      FROM order_lines)
SELECT r.seq, r.order_id, l.line_id, l.product_id, p.name AS product_name, l.order_qty AS quantity,
       l.unit_price, l.discount,
       CAST(CAST(l.order_qty AS DECIMAL(10,0)) * l.unit_price
            * CAST(1 - l.discount AS DECIMAL(6,4)) AS DECIMAL(38,8)) AS line_total,
       0 AS return_code
FROM r JOIN l ON l.order_id = r.order_id LEFT JOIN products p ON p.product_id = l.product_id
WHERE r.order_id IN (SELECT order_id FROM order_headers)
UNION ALL
SELECT seq, order_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 1 FROM r
WHERE order_id NOT IN (SELECT order_id FROM order_headers)
"""


# ====================================================================== removing lines


def _removal(t: Tables) -> DataFrame:
    req = _requests(t, "delete").select("seq", "order_id", "product_id")
    known = t.order_headers.select("order_id", F.lit(True).alias("__known"))
    pairs = t.order_lines.select("order_id", "product_id", "line_id", "order_qty").distinct()
    per_pair = pairs.groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("__n"), F.sum("order_qty").alias("__q")
    )
    r = req.join(known, "order_id", "left").join(per_pair, ["order_id", "product_id"], "left")
    # the first request that finds lines removes them all; later ones find none
    hits = r.where(F.col("__known").isNotNull() & F.col("__n").isNotNull())
    first = hits.groupBy("order_id", "product_id").agg(F.min("seq").alias("seq")).withColumn(
        "__first", F.lit(True)
    )
    out = r.join(first.select("seq", "__first"), "seq", "left")
    ok = F.col("__first").isNotNull()
    return out.select(
        "seq",
        "order_id",
        "product_id",
        F.when(ok, F.col("__n")).otherwise(0).cast("int").alias("lines_removed"),
        F.when(ok, F.coalesce("__q", F.lit(0))).otherwise(0).cast("long").alias(
            "quantity_restored"
        ),
        F.when(ok, 0).otherwise(-1).alias("return_code"),
        F.when(ok, "deleted").otherwise("rejected").alias("status"),
    )


def remove_order_lines(spark: SparkSession, tables) -> DataFrame:
    """Delete requested products from orders: the first request for an (order,
    product) that still has lines removes them and restores their quantity."""
    return _removal(Tables(spark, tables))


REMOVE_ORDER_LINES_SQL = """
WITH r AS (SELECT seq, order_id, product_id FROM line_requests WHERE action = 'delete'),
p AS (SELECT order_id, product_id, count(*) AS n, sum(order_qty) AS q
      FROM (SELECT DISTINCT order_id, product_id, line_id, order_qty FROM order_lines)
      GROUP BY order_id, product_id),
x AS (SELECT r.*, p.n, p.q, r.order_id IN (SELECT order_id FROM order_headers) AS known
      FROM r LEFT JOIN p ON p.order_id = r.order_id AND p.product_id = r.product_id),
f AS (SELECT order_id, product_id, min(seq) AS seq FROM x WHERE known AND n IS NOT NULL
      GROUP BY order_id, product_id)
SELECT x.seq, x.order_id, x.product_id,
       CAST(CASE WHEN f.seq IS NOT NULL THEN x.n ELSE 0 END AS INTEGER) AS lines_removed,
       CAST(CASE WHEN f.seq IS NOT NULL THEN coalesce(x.q, 0) ELSE 0 END AS BIGINT)
         AS quantity_restored,
       CASE WHEN f.seq IS NOT NULL THEN 0 ELSE -1 END AS return_code,
       CASE WHEN f.seq IS NOT NULL THEN 'deleted' ELSE 'rejected' END AS status
FROM x LEFT JOIN f ON f.seq = x.seq
"""


def remove_order_lines_tables(spark: SparkSession, tables) -> dict[str, DataFrame]:
    """Outcomes plus order lines without the removed ones and products with the
    removed quantity restored (a missing stock record stays missing)."""
    t = Tables(spark, tables)
    outcomes = _removal(t)
    removed = outcomes.where(F.col("return_code") == 0).select("order_id", "product_id")
    lines = t.order_lines.join(removed, ["order_id", "product_id"], "left_anti")
    restored = (
        outcomes.where(F.col("return_code") == 0)
        .groupBy("product_id")
        .agg(F.sum("quantity_restored").alias("__back"))
    )
    products = t.products.join(restored, "product_id", "left").select(
        [
            (F.col("stock_qty") + F.coalesce("__back", F.lit(0))).cast("int").alias("stock_qty")
            if c == "stock_qty"
            else c
            for c in t.products.columns
        ]
    )
    return {"outcomes": outcomes, "order_lines": lines, "products": products}


# ====================================================================== cancelling orders


def cascade_delete_orders(spark: SparkSession, tables) -> DataFrame:
    """Cancel requested orders: count the header and the distinct lines deleted.
    Stock is not restored."""
    t = Tables(spark, tables)
    orders = _requests(t, "cancel").select("order_id").distinct()
    heads = t.order_headers.select("order_id", F.lit(1).alias("__h"))
    lines = (
        t.order_lines.select("order_id", "line_id")
        .join(orders, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.count_distinct("line_id").alias("lines_deleted"))
    )
    return orders.join(heads, "order_id", "left").join(lines, "order_id", "left").select(
        "order_id",
        F.coalesce("__h", F.lit(0)).alias("headers_deleted"),
        F.coalesce("lines_deleted", F.lit(0)).cast("long").alias("lines_deleted"),
    )


CASCADE_DELETE_ORDERS_SQL = """
SELECT o.order_id,
       CASE WHEN o.order_id IN (SELECT order_id FROM order_headers) THEN 1 ELSE 0 END
         AS headers_deleted,
       (SELECT count(DISTINCT line_id) FROM order_lines l WHERE l.order_id = o.order_id)
         AS lines_deleted
FROM (SELECT DISTINCT order_id FROM line_requests WHERE action = 'cancel') o
"""


def cascade_delete_orders_tables(spark: SparkSession, tables) -> dict[str, DataFrame]:
    """Outcomes plus order lines and headers without the cancelled orders."""
    t = Tables(spark, tables)
    orders = _requests(t, "cancel").select("order_id").distinct()
    return {
        "outcomes": cascade_delete_orders(spark, t),
        "order_lines": t.order_lines.join(orders, "order_id", "left_anti"),
        "order_headers": t.order_headers.join(orders, "order_id", "left_anti"),
    }


# ====================================================================== whole batches

def _admitted_batches(demand: DataFrame) -> DataFrame:
    """The admitted ones of the batches in ``demand`` (``first_seq, batch_id, product_id, qty,
    opening``: one row per batch and product, batches in order of ``first_seq``).

    Two running sums per product bound the demand before a batch: the least, of the batches
    known to be admitted, and the most, as if all undecided ones were too. A batch that fits
    after the most is admitted, one with a product that does not fit after the least is
    rejected, and the others wait for the next pass. For the first undecided batch the two are
    equal, so every pass decides some; usually a few passes decide all. Rejected batches, and
    products without undecided batches, drop out of the later passes.
    """
    order = ["first_seq", "batch_id"]
    rows = dealt_in_order(demand.withColumn("known", F.lit(False)), "product_id", order)
    admitted = rows.where("known").select("batch_id")
    while not rows.isEmpty():
        bounds = running_sums(
            rows,
            "product_id",
            order,
            {"most": F.col("qty"), "least": F.when(F.col("known"), F.col("qty")).otherwise(0)},
        )
        verdicts = bounds.where("NOT known").groupBy("batch_id").agg(
            F.bool_and(F.col("most") <= F.col("opening")).alias("fits"),
            F.bool_or(F.col("least") + F.col("qty") > F.col("opening")).alias("fails"),
        )
        verdicts = cut_lineage(verdicts)
        admitted = admitted.unionByName(verdicts.where("fits").select("batch_id"))
        rest = (
            rows.join(verdicts, "batch_id", "left")
            .where("known OR NOT fails")
            .withColumn("known", F.col("known") | F.col("fits"))
            .select(rows.columns)
        )
        undecided = rest.where("NOT known").select("product_id").distinct()
        rows = cut_lineage(rest.join(undecided, "product_id", "left_semi"))
    return admitted


def _batch_verdicts(t: Tables) -> DataFrame:
    """``batch_id, admitted`` for every batch of insert requests.

    Batches are taken in order of their first ``seq``. A batch with a bad row is
    rejected and never touches stock; the others are admitted while stock lasts.
    """
    req = _requests(t, "insert").select("seq", "batch_id", "product_id", "quantity")
    stock = t.products.select("product_id", F.lit(True).alias("__known"), "stock_qty")
    r = req.join(stock, "product_id", "left")
    row_ok = (
        F.col("quantity").isNotNull()
        & (F.col("quantity") >= 1)
        & F.col("__known").isNotNull()
        & F.col("stock_qty").isNotNull()
    )
    # one row per (batch, product): demand is summed before anything is ordered
    demand = r.groupBy("batch_id", "product_id").agg(
        F.min("seq").alias("__seq"),
        F.sum("quantity").alias("qty"),
        F.bool_and(row_ok).alias("row_ok"),
        F.first("stock_qty").alias("opening"),
    )
    batches = demand.groupBy("batch_id").agg(
        F.min("__seq").alias("first_seq"), F.bool_and("row_ok").alias("static_ok")
    )
    valid = demand.join(batches.where("static_ok"), "batch_id").select(
        "first_seq",
        "batch_id",
        "product_id",
        F.col("qty").cast("long").alias("qty"),
        F.col("opening").cast("long").alias("opening"),
    )
    decided = _admitted_batches(valid).withColumn("admitted", F.lit(True))
    return batches.join(decided, "batch_id", "left").select(
        "batch_id", F.coalesce(F.col("admitted"), F.lit(False)).alias("admitted")
    )


def admit_order_batch(spark: SparkSession, tables) -> DataFrame:
    """Admit or reject whole batches of insert requests, in order of their first
    ``seq``: a batch fails if any product is unknown or unstocked, any quantity is
    missing or below 1, or any product's summed demand exceeds the stock left."""
    t = Tables(spark, tables)
    counts = _requests(t, "insert").groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("int").alias("lines")
    )
    verdicts = _batch_verdicts(t)
    return counts.join(verdicts, "batch_id").select(
        "batch_id",
        "lines",
        "admitted",
        F.when(F.col("admitted"), 0).otherwise(-1).alias("return_code"),
    )


def admit_order_batch_tables(spark: SparkSession, tables) -> dict[str, DataFrame]:
    """Outcomes plus order lines with admitted batches appended and products with
    stock lowered by the admitted demand."""
    t = Tables(spark, tables)
    outcomes = admit_order_batch(spark, t)
    admitted = outcomes.where("admitted").select("batch_id")
    req = _requests(t, "insert").join(admitted, "batch_id", "left_semi")
    prices = t.products.select("product_id", "list_price")
    added = _with_new_line_ids(
        t.order_lines,
        req.join(prices, "product_id", "left").select(
            "seq",
            "order_id",
            "product_id",
            F.col("quantity").alias("order_qty"),
            F.coalesce("unit_price", "list_price").cast(PRICE).alias("unit_price"),
            F.coalesce("discount", F.lit(0)).cast(DISCOUNT).alias("discount"),
            F.col("requested_at").alias("modified_at"),
        ),
    ).select(
        "line_id",
        "order_id",
        "product_id",
        "order_qty",
        "unit_price",
        "discount",
        F.lit(None).cast("string").alias("carrier_tracking"),
        "modified_at",
    )
    demand = req.groupBy("product_id").agg(F.sum("quantity").alias("__d"))
    products = t.products.join(demand, "product_id", "left").select(
        [
            (F.col("stock_qty") - F.coalesce("__d", F.lit(0))).cast("int").alias("stock_qty")
            if c == "stock_qty"
            else c
            for c in t.products.columns
        ]
    )
    return {
        "outcomes": outcomes,
        "order_lines": t.order_lines.unionByName(added),
        "products": products,
    }


# ====================================================================== one combined run

RUN_KINDS = {"insert": INSERT, "update": UPDATE, "delete": DELETE}


def _header_now(seq: str = "seq") -> F.Column:
    """The order's header exists when request ``seq`` runs: it was in the headers
    and no cancellation of the order (first one at ``__c1``) came before."""
    return F.coalesce(F.col("__in_headers"), F.lit(False)) & (
        F.col("__c1").isNull() | (F.col("__c1") > F.col(seq))
    )


def _combined_run(t: Tables) -> dict[str, DataFrame]:
    """The decisions of a combined maintenance run (see :func:`process_line_requests`) and
    the lookups built for it: ``outcomes`` (accepted, stock after, lines affected and line
    key per insert, update and delete), ``deaths`` (line key and the seq that removed
    it), ``lines`` (the opening lines), ``prod``, ``in_headers`` and ``first_cancel``.
    """
    req = t.line_requests
    in_headers = t.order_headers.select("order_id", F.lit(True).alias("__in_headers")).distinct()
    cancels = req.where(F.col("action") == "cancel").select("seq", "order_id")
    first_cancel = cancels.groupBy("order_id").agg(F.min("seq").alias("__c1"))
    prod = t.products.select(
        "product_id", F.lit(True).alias("__known"), "stock_qty", "safety_stock_level"
    )
    kind = F.lit(None).cast("int")
    for action, code in RUN_KINDS.items():
        kind = F.when(F.col("action") == action, F.lit(code)).otherwise(kind)
    changes = (
        req.where(F.col("action").isin(list(RUN_KINDS)) & F.col("product_id").isNotNull())
        .join(in_headers, "order_id", "left")
        .join(first_cancel, "order_id", "left")
        .select(
            "product_id", "order_id", "seq", kind.alias("kind"), F.col("quantity").alias("qty"),
            _header_now().alias("header_now"),
        )
    )
    lines = t.order_lines.select("line_id", "order_id", "product_id", "order_qty").distinct()
    requested = lines.join(req.select("order_id").distinct(), "order_id", "left_semi")
    # A cancellation reaches every product that the order has or may have been given.
    pairs = requested.select("order_id", "product_id").union(
        changes.where(F.col("kind") == INSERT).select("order_id", "product_id")
    )
    cancelled = cancels.join(pairs.distinct(), "order_id").select(
        "product_id", "order_id", "seq", F.lit(CANCEL).alias("kind"), F.lit(None).cast("int").alias("qty"),
        F.lit(True).alias("header_now"),
    )
    opening = requested.groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("order_qty").alias("quantity"),
        F.min("line_id").alias("line_key"),
    )
    run = settle_in_sequence(
        changes.unionByName(cancelled)
        .join(prod.select("product_id", F.col("stock_qty").alias("stock")), "product_id", "left")
        .join(opening, ["order_id", "product_id"], "left")
        .withColumn("valid", F.coalesce(F.col("qty") >= 1, F.lit(False)))
    )
    accepted, of_kind = F.col("result.accepted"), F.col("kind")
    seen, found = F.col("result.seen"), F.col("result.found")
    after = F.when(accepted, seen - F.col("result.change")).when(of_kind == INSERT, seen)
    outcomes = run.where(of_kind != CANCEL).select(
        "seq",
        accepted.alias("accepted"),
        F.when(F.col("stock").isNotNull(), after).alias("stock_after"),
        F.when(~accepted, 0).when(of_kind == DELETE, found["lines"]).otherwise(1).alias("lines_affected"),
        F.when(accepted & (of_kind == INSERT), -F.col("seq"))
        .when(of_kind == UPDATE, found["line_key"])
        .alias("line_key"),
    )
    # A deletion or cancellation takes the lines that its pair gained since the last one.
    life = ["order_id", "product_id", "life"]
    born = requested.select(*life[:2], F.lit(0).cast("long").alias("life"), F.col("line_id").alias("line_key")).union(
        run.where(accepted & (of_kind == INSERT)).select(*life[:2], found["life"], -F.col("seq"))
    )
    ends = run.where(accepted & of_kind.isin(DELETE, CANCEL))
    deaths = born.join(ends.select(*life[:2], found["life"].alias("life"), F.col("seq").alias("died")), life)
    return {
        "outcomes": outcomes,
        "deaths": deaths.select("line_key", "died"),
        "lines": lines,
        "prod": prod,
        "in_headers": in_headers,
        "first_cancel": first_cancel,
    }


def process_line_requests(spark: SparkSession, tables) -> DataFrame:
    """Apply every line request (insert, update, delete, get, cancel) in ``seq``
    order as one maintenance run: each request sees the lines, stock and headers
    left by all earlier requests.

    Each action follows its own job's rules: inserts as :func:`place_order_lines`,
    updates as :func:`amend_order_lines`, deletes as :func:`remove_order_lines`;
    a cancel deletes the order's current lines and header without restoring stock
    (return code 1 when the header was already gone); a get finds the order's
    current lines (return code 1 for an order without a header at that point).
    One outcome row per request: ``seq, action, order_id, product_id,
    return_code, status, lines_affected, stock_after``.

    Inserts, updates and deletes touch one product and are settled product by product.
    A cancellation always applies and is expanded to the products with lines on the order.
    Reads and cancellation counts are then joins against line lifetimes ``[born, died)``.
    """
    t = Tables(spark, tables)
    req = t.line_requests
    run = _combined_run(t)
    outcomes, deaths, lines = run["outcomes"], run["deaths"], run["lines"]
    prod, in_headers, first_cancel = run["prod"], run["in_headers"], run["first_cancel"]

    # line lifetimes: every line that ever existed, with the seq it was born and died at
    inserted = outcomes.where(F.col("accepted") & F.col("line_key").isNotNull()).join(
        req.select("seq", "order_id"), "seq"
    ).select("line_key", "order_id", F.col("seq").alias("born"))
    initial = lines.select(
        F.col("line_id").alias("line_key"), "order_id", F.lit(None).cast("long").alias("born")
    )
    lifetimes = inserted.unionByName(initial).join(deaths, "line_key", "left")

    # lines a get finds: births minus deaths of its order before it, a running
    # count over the order's events rather than a pairing of gets with lines
    gets = req.where((F.col("action") == "get") & F.col("order_id").isNotNull()).select(
        "seq", "order_id"
    )
    read = lifetimes.join(gets.select("order_id").distinct(), "order_id", "left_semi")
    no_seq = F.lit(None).cast("long")
    events = (
        read.select(
            "order_id",
            F.coalesce("born", F.lit(-(1 << 62))).alias("__at"),
            F.lit(1).alias("__d"),
            no_seq.alias("__get"),
        )
        .unionByName(
            read.where(F.col("died").isNotNull()).select(
                "order_id", F.col("died").alias("__at"), F.lit(-1).alias("__d"), no_seq.alias("__get")
            )
        )
        .unionByName(
            gets.select("order_id", F.col("seq").alias("__at"), F.lit(0).alias("__d"), F.col("seq").alias("__get"))
        )
    )
    found = (
        running_sum_within_groups(events, "order_id", ["__at", "__d"], "__d", "__n")
        .where(F.col("__get").isNotNull())
        .select(F.col("__get").alias("seq"), "__n")
    )
    removed_at = deaths.groupBy(F.col("died").alias("seq")).agg(F.count(F.lit(1)).alias("__n"))

    base = (
        req.join(prod, "product_id", "left")
        .join(in_headers, "order_id", "left")
        .join(first_cancel, "order_id", "left")
    )
    joined = (
        base.join(outcomes.select("seq", "accepted", "stock_after", F.col("lines_affected").alias("__la")), "seq", "left")
        .join(found.withColumnRenamed("__n", "__found"), "seq", "left")
        .join(removed_at.withColumnRenamed("__n", "__removed"), "seq", "left")
    )
    action = F.col("action")
    ok = F.coalesce(F.col("accepted"), F.lit(False))
    readable = _header_now()
    code = (
        F.when(action.isin("insert", "update", "delete"), F.when(ok, 0).otherwise(-1))
        .when(action == "get", F.when(readable, 0).otherwise(1))
        .when(action == "cancel", F.when(F.col("__c1") == F.col("seq"), F.when(
            F.coalesce("__in_headers", F.lit(False)), 0).otherwise(1)).otherwise(1))
        .otherwise(-1)
    )
    status = (
        F.when((action == "insert") & ok & (F.col("stock_after") < F.col("safety_stock_level")), "placed_low_stock")
        .when((action == "insert") & ok, "placed")
        .when((action == "update") & ok, "updated")
        .when((action == "delete") & ok, "deleted")
        .when(action == "get", F.when(readable, "found").otherwise("unknown_order"))
        .when(action == "cancel", F.when(code == 0, "cancelled").otherwise("unknown_order"))
        .otherwise("rejected")
    )
    affected = (
        F.when(action.isin("insert", "update", "delete"), F.coalesce("__la", F.lit(0)))
        .when(action == "get", F.when(readable, F.coalesce("__found", F.lit(0))).otherwise(0))
        .when(action == "cancel", F.coalesce("__removed", F.lit(0)))
        .otherwise(0)
    )
    return joined.select(
        "seq",
        "action",
        "order_id",
        "product_id",
        code.alias("return_code"),
        status.alias("status"),
        affected.cast("int").alias("lines_affected"),
        F.when(ok, F.col("stock_after")).cast("int").alias("stock_after"),
    )


def stock_shortfall_by_product(spark: SparkSession, tables) -> DataFrame:
    """Per product, the inserts that the run of :func:`process_line_requests` rejected for
    lack of stock: how many, their quantity, and the stock the first of them saw (null
    for a product without a stock record)."""
    t = Tables(spark, tables)
    asked = t.line_requests.where((F.col("action") == "insert") & (F.col("quantity") >= 1)).join(
        t.products.select("product_id"), "product_id", "left_semi"
    )
    rejected = _combined_run(t)["outcomes"].where(~F.col("accepted")).select("seq", "stock_after")
    return (
        asked.join(rejected, "seq")
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("rejected_requests"),
            F.sum("quantity").alias("rejected_quantity"),
            F.min_by("stock_after", "seq").cast("int").alias("stock_at_first_rejection"),
        )
    )


VERSION_EVENTS = ("existing", "placed", "amended", "removed", "cancelled")


def order_line_versions(spark: SparkSession, tables) -> DataFrame:
    """The value history of every order line across the combined maintenance run
    of :func:`process_line_requests`.

    One row per line version: ``existing`` (an opening line, ``seq`` null) or
    ``placed`` (a line an accepted insert created), then ``amended`` (an accepted
    update: quantity, price and discount after it; null request fields keep the
    old values) and ``removed`` or ``cancelled`` (the delete or cancellation that
    took the line away; values null). A line is identified by ``line_id`` (opening
    lines) or by ``placed_seq``, the seq of the insert that created it. Unchanged
    lines pass through as version 1 without a shuffle; only changed lines (at most
    one amendment and one ending each) are joined with their earlier values and
    numbered.
    """
    t = Tables(spark, tables)
    req = t.line_requests.select(
        "seq", "action", "order_id", "product_id", "quantity", "unit_price", "discount"
    )
    run = _combined_run(t)
    outcomes, deaths = run["outcomes"], run["deaths"]
    columns = ["order_id", "product_id", "order_qty", "unit_price", "discount"]

    existing = _distinct_lines(t).select(
        F.col("line_id").alias("line_key"),
        F.lit(None).cast("long").alias("seq"),
        F.lit("existing").alias("event"),
        "order_id",
        "product_id",
        "order_qty",
        F.col("unit_price").cast(PRICE).alias("unit_price"),
        F.col("discount").cast(DISCOUNT).alias("discount"),
    )
    accepted = outcomes.where(F.col("accepted") & F.col("line_key").isNotNull()).select(
        "seq", "line_key"
    )
    placed = (
        accepted.join(req.where(F.col("action") == "insert"), "seq")
        .join(t.products.select("product_id", "list_price"), "product_id", "left")
        .select(
            "line_key",
            "seq",
            F.lit("placed").alias("event"),
            "order_id",
            "product_id",
            F.col("quantity").cast("int").alias("order_qty"),
            F.coalesce("unit_price", "list_price").cast(PRICE).alias("unit_price"),
            F.coalesce("discount", F.lit(0)).cast(DISCOUNT).alias("discount"),
        )
    )
    origin = existing.unionByName(placed)
    amendments = accepted.join(
        req.where(F.col("action") == "update").select(
            "seq",
            F.col("quantity").alias("__q"),
            F.col("unit_price").alias("__p"),
            F.col("discount").alias("__d"),
            F.lit("amended").alias("event"),
        ),
        "seq",
    )
    endings = deaths.join(req.select(F.col("seq").alias("died"), "action"), "died").select(
        "line_key",
        F.col("died").alias("seq"),
        F.lit(None).cast("int").alias("__q"),
        F.lit(None).cast(PRICE).alias("__p"),
        F.lit(None).cast(DISCOUNT).alias("__d"),
        F.when(F.col("action") == "delete", "removed").otherwise("cancelled").alias("event"),
    )
    # only changed lines meet their earlier values; the join's partitioning by
    # line also serves the numbering of a line's (at most two) later versions
    later = Window.partitionBy("line_key").orderBy("seq")
    changed = (
        amendments.unionByName(endings)
        .join(origin.drop("seq", "event"), "line_key")
        .select(
            "line_key",
            "seq",
            "event",
            "order_id",
            "product_id",
            F.when(F.col("event") == "amended", F.coalesce("__q", "order_qty"))
            .cast("int")
            .alias("order_qty"),
            F.when(F.col("event") == "amended", F.coalesce("__p", "unit_price"))
            .cast(PRICE)
            .alias("unit_price"),
            F.when(F.col("event") == "amended", F.coalesce("__d", "discount"))
            .cast(DISCOUNT)
            .alias("discount"),
            (F.row_number().over(later) + 1).alias("version"),
        )
    )
    versions = origin.select(
        "line_key", "seq", "event", *columns, F.lit(1).alias("version")
    ).unionByName(changed.select("line_key", "seq", "event", *columns, "version"))
    born_in_run = F.col("line_key") < 0
    return versions.select(
        F.when(~born_in_run, F.col("line_key")).alias("line_id"),
        F.when(born_in_run, -F.col("line_key")).alias("placed_seq"),
        F.col("version").cast("int").alias("version"),
        "seq",
        "event",
        *columns,
    )


def write_tables(outputs: dict[str, DataFrame], out_dir: str) -> None:
    """Write a run's output tables as Parquet folders under ``out_dir``."""
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(os.path.join(out_dir, name))
