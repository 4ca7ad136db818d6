"""Where the test tables are, and the same tables in DuckDB."""

import os

import duckdb

TABLES = [
    "customers",
    "order_headers",
    "order_lines",
    "products",
    "staff",
    "line_requests",
    "customer_feed",
    "invoice_staging",
    "students",
    "student_prefs",
    "subjects",
    "subject_requests",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    """A tables folder under the test data root: ``sf0.001``, ``sf0.01``, ``odd`` ..."""
    return os.path.join(data_root(), name)


def duck(folder: str):
    """A DuckDB connection with every table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
