"""Every job that has a reference SQL statement beside it must return the same rows
as that statement run by DuckDB over the same Parquet tables.

Jobs are paired with their statements by name: ``top_customers_by_sales`` with
``TOP_CUSTOMERS_BY_SALES_SQL`` in the same module.
"""

import importlib

import pytest

from compare import assert_same_rows
from table_folders import duck, tables_dir

MODULES = [
    "ledgerline.plans.reports",
    "ledgerline.plans.patterns",
    "ledgerline.plans.star",
    "ledgerline.plans.dimensions",
    "ledgerline.plans.customers",
    "ledgerline.plans.orders",
    "ledgerline.plans.electives",
    "ledgerline.plans.analytics",
    "ledgerline.plans.ingest",
    "ledgerline.plans.sales_history",
    "ledgerline.plans.order_star",
]

# jobs whose statement depends on the clock or on approximations are compared elsewhere
SKIP = {"customer_orders_yesterday"}


def _pairs():
    found = []
    for name in MODULES:
        try:
            mod = importlib.import_module(name)
        except ModuleNotFoundError:
            continue
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = attr[: -len("_SQL")].lower()
                if job in SKIP or not callable(getattr(mod, job, None)):
                    continue
                found.append((name.rsplit(".", 1)[-1], job, getattr(mod, job), getattr(mod, attr)))
    return found


PAIRS = _pairs()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,job,fn,sql", PAIRS, ids=[p[1] for p in PAIRS])
def test_job_matches_reference_sql(spark, folder, module, job, fn, sql):
    where = tables_dir(folder)
    got = fn(spark, where).collect()
    con = duck(where)
    want = con.execute(sql).fetchall()
    assert_same_rows(got, want, f"{job} on {folder}")
