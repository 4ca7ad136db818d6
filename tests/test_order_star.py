"""The star schema of orders: how its lines are dealt out, and lines with missing or repeated references."""

import datetime as dt
import re
from decimal import Decimal

import pytest

from ledgerline.plans.order_star import checked_lines, order_facts
from ledgerline.sources import Tables


@pytest.fixture
def tables(spark):
    """Orders 1 to 6: of a known customer, without a customer, of an unknown customer, of an unknown
    salesperson, without lines, and one that is stored twice."""
    day = dt.datetime(2024, 5, 1)
    orders = [(1, 7, 3), (2, None, 3), (3, 8, None), (4, 7, 4), (5, 7, None), (6, 7, 3), (6, 7, 3)]
    lines = [(10, 1, 5), (10, 1, 5), (11, 1, 9), (12, 2, 5), (13, 3, 5), (14, 4, 5), (15, 99, 5), (16, None, None), (17, 6, 5)]
    return {
        "order_headers": spark.createDataFrame(
            [(i, c, s, day, Decimal(-1), Decimal(2)) for i, c, s in orders],
            "order_id long, customer_id long, sales_person_id long, order_date timestamp_ntz, tax_amt decimal(19,4), freight decimal(19,4)",
        ),
        "order_lines": spark.createDataFrame(
            [(i, o, p, 1, Decimal(i), Decimal(0)) for i, o, p in lines],
            "line_id long, order_id long, product_id long, order_qty int, unit_price decimal(19,4), discount decimal(5,4)",
        ),
        "products": spark.createDataFrame([(5, Decimal(1))], "product_id long, standard_cost decimal(19,4)"),
        "customers": spark.createDataFrame([(7,), (7,)], "customer_id long"),
        "staff": spark.createDataFrame([(3,)], "employee_id long"),
    }


def test_reasons_of_lines_with_missing_and_repeated_references(spark, tables):
    found = sorted((r.line_id, *r.reasons) for r in checked_lines(Tables(spark, tables)).collect())
    assert found == [
        (10,),
        (11, "unknown_product"),
        (12, "unknown_customer"),
        (13, "unknown_customer"),
        (14, "unknown_sales_person"),
        (15, "unknown_order"),
        (16, "unknown_order", "unknown_product"),
        (17,),
        (17,),
    ]


def test_customers_are_looked_up_for_orders_not_for_lines(spark, tables):
    plan = checked_lines(Tables(spark, tables))._jdf.queryExecution().optimizedPlan().toString()
    joins = re.findall(r"Join LeftOuter, \((\w+)#\d+L? = ", plan)
    assert joins == ["order_id", "product_id", "sales_person_id", "customer_id"]


@pytest.fixture
def loaded(spark):
    lines = [(1, 1, 1), (2, 1, 1), (3, 1, 1), (4, 2, None), (5, 2, 0)]
    return spark.createDataFrame(lines, "line_id long, order_id long, order_qty int").selectExpr(
        "*", "date'2024-05-01' AS order_day", "7L AS customer_id", "5L AS product_id", "3L AS sales_person_id",
        "CAST(1 AS decimal(19,4)) AS unit_price", "CAST(0 AS decimal(5,4)) AS discount", "CAST(1 AS decimal(19,4)) AS standard_cost",
        "CAST(-1 AS decimal(19,4)) AS tax_amt", "CAST(2 AS decimal(19,4)) AS freight",
    )


def test_shares_are_rounded_down_and_the_rest_goes_to_one_line(loaded):
    found = {r.line_id: (str(r.tax_amount), str(r.freight_amount)) for r in order_facts(loaded).collect()}
    assert found == {
        1: ("-0.3332", "0.6668"),
        2: ("-0.3334", "0.6666"),
        3: ("-0.3334", "0.6666"),
        4: ("-0.5000", "1.0000"),
        5: ("-0.5000", "1.0000"),
    }


def test_facts_read_lines_once_for_totals_and_once_for_shares(loaded):
    plan = order_facts(loaded)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall("LogicalRDD|LocalRelation", plan)) == 2
