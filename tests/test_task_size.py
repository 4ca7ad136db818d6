"""Reports on order lines use more tasks for more lines, so that the memory of a task stays."""

import re

import pytest

from ledgerline.operators import relational
from ledgerline.plans import reports, sales_history

LINES = 400


@pytest.fixture
def tables(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 10)
    ids = spark.range(LINES)
    return {
        "order_lines": ids.selectExpr(
            "id AS line_id", "id div 4 AS order_id", "id % 7 AS product_id", "1 AS order_qty", "2 AS unit_price", "0 AS discount"
        ),
        "order_headers": ids.selectExpr("id AS order_id", "id % 9 AS customer_id", "date_add(date'2025-01-01', int(id % 30)) AS order_date"),
        "customers": ids.selectExpr("id AS customer_id", "string(id) AS account_number"),
        "products": ids.selectExpr("id AS product_id", "string(id) AS name"),
    }


def dealt_by(df, capsys) -> set[tuple[str, int]]:
    """The columns and the number of partitions of every shuffle in the plan."""
    df.explain()
    found = re.findall(r"hashpartitioning\((.*?), (\d+)\)", capsys.readouterr().out)
    return {(re.sub(r"#\d+L?", "", columns), int(n)) for columns, n in found}


def test_order_view(spark, tables, capsys):
    """Lines are dealt out by order only; customers are joined to the orders."""
    view = reports.customer_orders_view(spark, tables)
    assert ("order_id", LINES // 10) in dealt_by(view, capsys)
    assert view.count() == LINES


def test_price_changes(spark, tables, capsys):
    shuffles = dealt_by(sales_history.line_price_changes(spark, tables), capsys)
    assert {("order_id", LINES // 10), ("product_id, order_day", LINES // 10)} <= shuffles
