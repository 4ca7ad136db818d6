from compare import assert_same_rows
from table_folders import duck, tables_dir

from ledgerline.plans import reports


def test_orders_of_the_day_before(spark):
    folder = tables_dir("sf0.01")
    statement = reports.CUSTOMER_ORDERS_YESTERDAY_SQL.replace("current_date", "DATE '2024-06-04'")
    expected = duck(folder).execute(statement).fetchall()
    assert expected
    rows = reports.customer_orders_yesterday(spark, folder, as_of="2024-06-04").collect()
    assert_same_rows(rows, expected)
