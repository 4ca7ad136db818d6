import os
import uuid

import pytest
from pyspark.sql import functions as F
from table_folders import tables_dir

from ledgerline.plans.star import load_repaired_star_schema, load_star_schema, violations_of

TABLES = {"dim_product", "dim_customer", "dim_employee", "dim_geography", "fact_sales"}


def clean_staging(spark):
    """One staging row, which cannot contradict another."""
    staging = spark.read.parquet(os.path.join(tables_dir("sf0.001"), "invoice_staging.parquet"))
    return staging.where(F.length("description") < 500).orderBy("invoice_id", "stock_item_id").limit(1)


def test_clean_staging_is_published_whole(spark, scratch_dir):
    out = os.path.join(scratch_dir, f"star-{uuid.uuid4().hex}")
    rows = load_star_schema(spark, {"invoice_staging": clean_staging(spark)}, out).collect()
    assert {r["table_name"]: (r["rows"], r["violations"], r["written"]) for r in rows} == {
        t: (1, 0, True) for t in TABLES
    }
    assert TABLES <= set(os.listdir(out))
    assert all(spark.read.parquet(os.path.join(out, t)).count() == 1 for t in TABLES)
    with pytest.raises(FileExistsError):
        load_star_schema(spark, {"invoice_staging": clean_staging(spark)}, out)


def test_violations_leave_nothing_behind(spark, scratch_dir):
    out = os.path.join(scratch_dir, f"star-{uuid.uuid4().hex}")
    twice = clean_staging(spark).union(clean_staging(spark))
    rows = load_star_schema(spark, {"invoice_staging": twice}, out).collect()
    assert not any(r["written"] for r in rows) and sum(r["violations"] for r in rows) > 0
    assert not os.path.exists(out)


def test_repaired_load_is_complete_and_clean(spark, scratch_dir):
    out = os.path.join(scratch_dir, f"star-{uuid.uuid4().hex}")
    loaded = load_repaired_star_schema(spark, tables_dir("odd"), out)
    tables = {n: spark.read.parquet(os.path.join(out, n)) for n in (*sorted(TABLES), "quarantine", "conflicts")}
    assert violations_of({n: tables[n] for n in TABLES}).count() == 0
    staging = spark.read.parquet(os.path.join(tables_dir("odd"), "invoice_staging.parquet"))
    assert loaded.count() == tables["fact_sales"].count() > 0
    assert loaded.count() + tables["quarantine"].count() == staging.distinct().count()
    assert tables["conflicts"].where("combinations < 2").count() == 0 < tables["conflicts"].count()
