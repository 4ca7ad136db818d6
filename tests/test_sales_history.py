"""Sales over time: hand-made cases, and monthly totals loaded in steps."""

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from compare import normalise
from table_folders import tables_dir

from ledgerline.plans.order_star import load_order_star
from ledgerline.plans.sales_history import close_sales_months, line_price_changes, load_sales_months, open_orders_by_day
from ledgerline.sources.schemas import table_schema

DAY = dt.date


def at(month, day, hour=0):
    return dt.datetime(2024, month, day, hour)


def headers(spark, rows):
    """(order_id, ordered, due, shipped, total, modified)"""
    return spark.createDataFrame(
        [(i, o, d, s, Decimal(t), m) for i, o, d, s, t, m in rows],
        "order_id long, order_date timestamp_ntz, due_date timestamp_ntz, ship_date timestamp_ntz, "
        "total_due decimal(19,4), modified_at timestamp_ntz",
    )


def given(tables):
    """The tables with all declared columns; those that a job does not read are null."""
    return {
        name: df.select([F.col(f.name) if f.name in df.columns else F.lit(None).alias(f.name) for f in table_schema(name)])
        for name, df in tables.items()
    }


def test_price_of_the_last_earlier_day(spark):
    orders = headers(spark, [(i, at(5, d, h), at(6, 1), None, 1, at(5, d)) for i, d, h in ((1, 1, 0), (2, 4, 0), (3, 4, 9), (4, 6, 0))])
    lines = [(10, 1, 10), (11, 2, 12), (12, 2, 9), (13, 4, 9), (13, 4, 9), (14, 3, 7), (99, 8, 1)]
    lines = spark.createDataFrame([(i, o, 5, Decimal(p)) for i, o, p in lines], "line_id long, order_id long, product_id long, unit_price decimal(19,4)")
    found = {r.line_id: r.price_change for r in line_price_changes(spark, given({"order_headers": orders, "order_lines": lines})).collect()}
    # Line 14 is of the later order on 4 May, so its price is the last one before 6 May.
    assert found == {10: None, 11: 2, 12: -1, 14: -3, 13: 2}


def test_open_and_overdue_days(spark):
    orders = headers(spark, [
        (1, at(3, 1, 8), at(3, 3), at(3, 5), 7, at(3, 1)),
        (2, at(3, 6), at(3, 6), at(3, 6), 9, at(3, 6)),
        (3, at(3, 7), at(3, 2), None, 4, at(3, 7)),
    ])
    found = {r.day.day: (r.open_orders, r.open_total_due, r.overdue_orders) for r in open_orders_by_day(spark, given({"order_headers": orders})).collect()}
    assert found == {1: (1, 7, 0), 2: (1, 7, 0), 3: (1, 7, 0), 4: (1, 7, 1), 5: (0, 0, 0), 6: (0, 0, 0), 7: (1, 4, 1)}


def test_months_loaded_in_steps_equal_one_load(spark, scratch_dir):
    where, store = tables_dir("odd"), os.path.join(scratch_dir, f"months-{uuid.uuid4().hex}")
    early = load_sales_months(spark, where, store, until="2022-06-01")
    assert {r.arrival_month for r in early.collect()} <= {DAY(2022, m, 1) for m in range(1, 7)}
    load_sales_months(spark, where, store, until="2023-09-01")
    whole = normalise(close_sales_months(spark, where, store).collect())
    assert whole == normalise(close_sales_months(spark, where).collect())
    assert normalise(close_sales_months(spark, where, store).collect()) == whole
    assert len(os.listdir(store)) == 3


def test_late_orders_add_to_their_month(spark):
    orders = headers(spark, [(1, at(1, 9), at(2, 1), None, 10, at(1, 9)), (2, at(1, 20), at(2, 1), None, 5, at(4, 2)), (3, at(5, 1), at(6, 1), None, 1, at(2, 1))])
    found = sorted(tuple(r) for r in close_sales_months(spark, given({"order_headers": orders})).collect())
    january, may = DAY(2024, 1, 1), DAY(2024, 5, 1)
    assert found == [(january, january, 1, 10, 10), (january, DAY(2024, 4, 1), 1, 5, 15), (may, may, 1, 1, 1)]
    assert close_sales_months(spark, given({"order_headers": orders.where("false")})).count() == 0


def test_order_star_divides_tax_and_freight_exactly(spark, scratch_dir):
    where, out = tables_dir("odd"), os.path.join(scratch_dir, f"order-star-{uuid.uuid4().hex}")
    facts = load_order_star(spark, where, out)
    sums = facts.groupBy("order_id").sum("tax_amount", "freight_amount").collect()
    orders = {r.order_id: (r.tax_amt, r.freight) for r in spark.read.parquet(f"{where}/order_headers.parquet").collect()}
    assert sums and all((r[1], r[2]) == orders[r.order_id] for r in sums)
    lines = spark.read.parquet(f"{where}/order_lines.parquet").distinct().count()
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert facts.count() + quarantine.count() == lines and quarantine.where("size(reasons) = 0").count() == 0
    unloaded = {r.order_id for r in spark.read.parquet(f"{out}/unloaded_orders").collect()}
    assert unloaded == orders.keys() - {r.order_id for r in sums}
    with pytest.raises(FileExistsError):
        load_order_star(spark, where, out)
