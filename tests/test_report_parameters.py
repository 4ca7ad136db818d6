"""Reports whose default parameters match no row of the test tables, compared with their
reference SQL under values that do."""

import pytest

from compare import assert_same_rows
from table_folders import duck, tables_dir

from ledgerline.plans import reports

FOLDER = "sf0.01"
CITY_AND_PRODUCT = """
SELECT h.ship_city, p.name FROM order_headers h JOIN order_lines l ON l.order_id = h.order_id
JOIN products p ON p.product_id = l.product_id JOIN customers c ON c.customer_id = h.customer_id
GROUP BY ALL ORDER BY count(*) DESC, 1, 2 LIMIT 1
"""


def cases():
    con = duck(tables_dir(FOLDER))

    def most_common(table, column):
        return con.execute(
            f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL "
            "GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"
        ).fetchone()[0]

    city, product = con.execute(CITY_AND_PRODUCT).fetchone()
    country = most_common("order_headers", "ship_country_code")
    home = most_common("customers", "city")
    vendor = most_common("products", "vendor_name")
    day = "2025-06-01"
    return {
        "buyers_by_city_and_product": (
            {"city": city, "product": product}, {"London": city, "Chai": product}),
        "buyers_of_product": ({"product": product}, {"Tofu": product}),
        "customers_in_cities": ({"cities": [home, "London"]}, {"Berlin": home}),
        "discontinued_products_ordered": (
            {"lo": "2022-01-01", "hi": "2024-01-01"},
            {"1998-01-01": "2024-01-01", "1997-01-01": "2022-01-01"}),
        "orders_shipped_to_country": ({"country_code": country}, {"'CA'": f"'{country}'"}),
        "postal_codes_for_product": ({"product": product}, {"Tofu": product}),
        "products_never_ordered": (
            {"since": day},
            {"l.product_id = p.product_id":
             f"l.product_id = p.product_id AND l.modified_at >= TIMESTAMP '{day}'"}),
        "products_shipped_to_country": ({"country_code": country}, {"'FR'": f"'{country}'"}),
        "vendor_product_categories": ({"vendor": vendor}, {"Specialty Biscuits, Ltd.": vendor}),
    }


@pytest.mark.parametrize("job", sorted(cases()))
def test_report_with_matching_parameters(spark, job):
    parameters, values = cases()[job]
    statement = getattr(reports, f"{job.upper()}_SQL")
    for default, value in values.items():
        assert default in statement
        statement = statement.replace(default, value)
    want = duck(tables_dir(FOLDER)).execute(statement).fetchall()
    assert want
    assert_same_rows(getattr(reports, job)(spark, tables_dir(FOLDER), **parameters).collect(), want)


def test_default_country_is_a_two_letter_code(spark):
    """Without arguments the report covers orders shipped to FR, as the tables write it."""
    tables = {
        "order_headers": spark.createDataFrame([(1, "FR"), (2, "France"), (3, "DE")], "order_id long, ship_country_code string"),
        "order_lines": spark.createDataFrame([(1, 7), (1, 9), (2, 8), (3, 8)], "order_id long, product_id long"),
        "products": spark.createDataFrame([(7, "Wheel"), (8, "Fork"), (9, "Wheel")], "product_id long, name string"),
    }
    assert [tuple(r) for r in reports.products_shipped_to_country(spark, tables).collect()] == [("Wheel",)]
