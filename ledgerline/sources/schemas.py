"""Declared schemas of the raw tables, as DDL text.

Every table is read with its declared schema instead of the one the file happens to
carry, so a file written with a wider or drifted type fails at read time rather than
deep inside a job. Column order is the order in which the tables are published.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql.types import StructType

CUSTOMERS = (
    "customer_id BIGINT, person_id BIGINT, store_name STRING, account_number STRING, "
    "territory_id INT, first_name STRING, last_name STRING, email STRING, phone STRING, "
    "address_line STRING, city STRING, postal_code STRING, country_code STRING, "
    "latitude DOUBLE, longitude DOUBLE, modified_at TIMESTAMP_NTZ"
)

ORDER_HEADERS = (
    "order_id BIGINT, customer_id BIGINT, order_date TIMESTAMP_NTZ, due_date TIMESTAMP_NTZ, "
    "ship_date TIMESTAMP_NTZ, status INT, online_order BOOLEAN, sales_person_id BIGINT, "
    "territory_id INT, ship_city STRING, ship_postal_code STRING, ship_country_code STRING, "
    "subtotal DECIMAL(19,4), tax_amt DECIMAL(19,4), freight DECIMAL(19,4), "
    "total_due DECIMAL(19,4), modified_at TIMESTAMP_NTZ"
)

ORDER_LINES = (
    "line_id BIGINT, order_id BIGINT, product_id BIGINT, order_qty INT, "
    "unit_price DECIMAL(19,4), discount DECIMAL(5,4), carrier_tracking STRING, "
    "modified_at TIMESTAMP_NTZ"
)

PRODUCTS = (
    "product_id BIGINT, product_number STRING, name STRING, model_name STRING, color STRING, "
    "size STRING, list_price DECIMAL(19,4), standard_cost DECIMAL(19,4), "
    "safety_stock_level INT, reorder_point INT, subcategory_id INT, subcategory_name STRING, "
    "category_name STRING, vendor_id BIGINT, vendor_name STRING, stock_qty INT, "
    "sell_start_date DATE, discontinued_date DATE, description STRING"
)

STAFF = (
    "employee_id BIGINT, first_name STRING, last_name STRING, job_title STRING, "
    "department STRING, org_node ARRAY<INT>, salary DECIMAL(10,2), is_salesperson BOOLEAN, "
    "hire_date DATE, mentor_id BIGINT, modified_at TIMESTAMP_NTZ"
)

LINE_REQUESTS = (
    "seq BIGINT, batch_id BIGINT, action STRING, order_id BIGINT, product_id BIGINT, "
    "unit_price DECIMAL(19,4), quantity INT, discount DECIMAL(5,4), requested_at TIMESTAMP_NTZ"
)

CUSTOMER_FEED = (
    "id BIGINT, name STRING, address STRING, city STRING, updated_at TIMESTAMP_NTZ, feed_date DATE"
)

INVOICE_STAGING = (
    "invoice_id BIGINT, stock_item_id BIGINT, stock_item_name STRING, stock_item_color STRING, "
    "stock_item_size STRING, item_size STRING, stock_item_price DECIMAL(10,2), "
    "description STRING, customer_id BIGINT, customer_name STRING, customer_category STRING, "
    "customer_contact_name STRING, customer_postal_code STRING, "
    "customer_contact_number STRING, employee_id BIGINT, employee_first_name STRING, "
    "employee_last_name STRING, is_salesperson BOOLEAN, city_id BIGINT, city STRING, "
    "state_province STRING, country STRING, continent STRING, region STRING, "
    "subregion STRING, sales_territory STRING, latest_recorded_population BIGINT, "
    "quantity INT, unit_price DECIMAL(10,2), tax_rate DECIMAL(5,2), tax_amount DECIMAL(10,2), "
    "profit DECIMAL(10,2), total_excluding_tax DECIMAL(10,2), total_including_tax DECIMAL(10,2)"
)

STUDENTS = (
    "student_id STRING, student_name STRING, gpa DOUBLE, branch STRING, section STRING"
)

STUDENT_PREFS = "student_id STRING, subject_id STRING, preference INT"

SUBJECTS = (
    "subject_id STRING, subject_name STRING, max_seats INT, remaining_seats INT"
)

SUBJECT_REQUESTS = (
    "seq BIGINT, student_id STRING, subject_id STRING, requested_at TIMESTAMP_NTZ"
)

TABLE_DDL: dict[str, str] = {
    "customers": CUSTOMERS,
    "order_headers": ORDER_HEADERS,
    "order_lines": ORDER_LINES,
    "products": PRODUCTS,
    "staff": STAFF,
    "line_requests": LINE_REQUESTS,
    "customer_feed": CUSTOMER_FEED,
    "invoice_staging": INVOICE_STAGING,
    "students": STUDENTS,
    "student_prefs": STUDENT_PREFS,
    "subjects": SUBJECTS,
    "subject_requests": SUBJECT_REQUESTS,
}


@lru_cache(maxsize=None)
def table_schema(name: str) -> StructType:
    """The declared schema of table ``name`` (parsing needs an active session)."""
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    if spark is None:
        raise RuntimeError("parsing a schema needs an active SparkSession")
    return StructType.fromDDL(TABLE_DDL[name])
