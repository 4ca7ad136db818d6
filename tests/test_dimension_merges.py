"""Merging the customer feed into stored dimensions gives the tables built from the whole feed."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from ledgerline.plans import dimensions
from table_folders import tables_dir

WHOLE = {
    "type0": dimensions.scd_type0,
    "type1": dimensions.scd_type1,
    "type2": dimensions.scd_type2,
    "type3": dimensions.scd_type3,
    "type4_current": lambda spark, t: dimensions.scd_type4_tables(spark, t)[0],
    "type4_history": lambda spark, t: dimensions.scd_type4_tables(spark, t)[1],
    "type6": dimensions.scd_type6,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_batches_merged_in_three_runs(spark, scratch_dir, folder):
    where = tables_dir(folder)
    feed = spark.read.parquet(f"{where}/customer_feed.parquet")
    out = os.path.join(scratch_dir, f"dimensions-{uuid.uuid4().hex}")
    for until in (dt.date(2024, 1, 20), dt.date(2024, 2, 3), dt.date(2024, 3, 1)):
        part = {"customer_feed": feed.where(F.col("feed_date") <= F.lit(until))}
        report = dimensions.merge_customer_dimensions(spark, part, out).collect()
    assert len(os.listdir(out)) == 3
    stored = dimensions.stored_dimensions(spark, out)
    for name, job in WHOLE.items():
        whole = job(spark, where)
        assert_same_rows(stored[name].select(whole.columns).collect(), whole.collect(), name)
    once = dimensions.merge_customer_dimensions(spark, where).collect()
    assert_same_rows(report, once, "report")
    last = max(r["feed_date"] for r in report)
    for r in report:
        if r["feed_date"] == last and r["scd_type"] != 4:
            assert r["stored_rows"] == stored[f"type{r['scd_type']}"].count()
    # All batches are known by now: nothing is merged or written again.
    assert_same_rows(dimensions.merge_customer_dimensions(spark, where, out).collect(), report, "rerun")
    assert len(os.listdir(out)) == 3
