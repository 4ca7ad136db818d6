"""Dimension jobs against a sequential model that applies one batch at a time."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from table_folders import tables_dir
from ledgerline.operators import scd
from ledgerline.plans import dimensions

TRACKED = ("name", "address", "city")


def _key(v):
    return (v is not None, v)


def batches(rows):
    """{feed_date: {id: row}} keeping the greatest row per id (nulls first)."""
    out = {}
    for r in rows:
        day = out.setdefault(r["feed_date"], {})
        cand = tuple(_key(r[c]) for c in ("updated_at", "name", "address", "city"))
        old = day.get(r["id"])
        if old is None or cand > tuple(_key(old[c]) for c in ("updated_at", "name", "address", "city")):
            day[r["id"]] = r
    return out


def sequential(rows):
    t0, t1, t3, t4_hist, t2 = {}, {}, {}, [], {}
    for day in sorted(batches(rows).items()):
        feed_date, per_id = day
        for i, r in per_id.items():
            vals = {c: r[c] for c in ("name", "address", "city", "updated_at")}
            t0.setdefault(i, vals)
            old = t1.get(i)
            if old is not None and any(old[c] != vals[c] for c in TRACKED):
                t4_hist.append((i, feed_date, old))
            t1[i] = vals
            if i not in t3:
                t3[i] = dict(vals, previous_address=None)
            elif t3[i]["address"] != vals["address"]:
                t3[i]["previous_address"] = t3[i]["address"]
                t3[i]["address"] = vals["address"]
                t3[i]["updated_at"] = vals["updated_at"]
            versions = t2.setdefault(i, [])
            if not versions:
                versions.append(dict(vals, version=1, start=feed_date, end=None, prev=None))
            else:
                cur = versions[-1]
                if any(cur[c] != vals[c] for c in TRACKED):
                    cur["end"] = feed_date
                    versions.append(
                        dict(vals, version=cur["version"] + 1, start=feed_date, end=None,
                             prev=cur["address"])
                    )
    return t0, t1, t3, t4_hist, t2


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request, spark):
    where = tables_dir(request.param)
    rows = [r.asDict() for r in spark.read.parquet(f"{where}/customer_feed.parquet").collect()]
    return where, sequential(rows)


def test_type0_and_type1(spark, case):
    where, (t0, t1, *_rest) = case
    got0 = {r.id: r.asDict() for r in dimensions.scd_type0(spark, where).collect()}
    assert {i: {k: v for k, v in r.items() if k != "id"} for i, r in got0.items()} == t0
    got1 = {r.id: r.asDict() for r in dimensions.scd_type1(spark, where).collect()}
    assert {i: {k: v for k, v in r.items() if k != "id"} for i, r in got1.items()} == t1


def test_type2_and_type6(spark, case):
    where, (_, _, _, _, t2) = case
    want2 = {
        (i, v["version"], v["name"], v["address"], v["city"], v["start"], v["end"],
         int(v["end"] is None))
        for i, vs in t2.items() for v in vs
    }
    assert {tuple(r) for r in dimensions.scd_type2(spark, where).collect()} == want2
    want6 = {
        (i, v["version"], v["name"], v["address"], v["prev"], v["city"], v["start"], v["end"],
         int(v["end"] is None))
        for i, vs in t2.items() for v in vs
    }
    assert {tuple(r) for r in dimensions.scd_type6(spark, where).collect()} == want6
    per_id = {}
    for r in dimensions.scd_type2(spark, where).where("current_flag = 1").collect():
        per_id[r.id] = per_id.get(r.id, 0) + 1
    assert set(per_id.values()) == {1}


def test_type3(spark, case):
    where, (_, _, t3, _, _) = case
    want = {
        (i, v["name"], v["address"], v["previous_address"], v["city"], v["updated_at"])
        for i, v in t3.items()
    }
    assert {tuple(r) for r in dimensions.scd_type3(spark, where).collect()} == want


def test_type4(spark, case):
    where, (_, t1, _, hist, _) = case
    want = {("current", i, None, v["name"], v["address"], v["city"], v["updated_at"])
            for i, v in t1.items()}
    want |= {("history", i, d, v["name"], v["address"], v["city"], v["updated_at"])
             for i, d, v in hist}
    assert {tuple(r) for r in dimensions.scd_type4(spark, where).collect()} == want


def test_incremental_merge_equals_full_replay(spark):
    where = tables_dir("odd")
    feed = spark.read.parquet(f"{where}/customer_feed.parquet")
    daily = dimensions.feed_batches(feed)
    days = sorted(r.feed_date for r in daily.select("feed_date").distinct().collect())
    schema = "id long, version int, name string, address string, city string, " \
             "start_date date, end_date date, current_flag int"
    dim = spark.createDataFrame([], schema)
    # apply the batches in three uneven groups, and one group twice
    groups = [days[:1], days[1:4], days[4:], days[4:]]
    for g in groups:
        part = daily.where(F.col("feed_date").isin(g))
        dim = scd.merge_type2(dim, part, "id", "feed_date", ["name", "address", "city"])
        dim = spark.createDataFrame(dim.collect(), schema)
    full = {tuple(r) for r in dimensions.scd_type2(spark, where).collect()}
    assert {tuple(r) for r in dim.collect()} == full


def test_type2_hand_case(spark):
    # made-up feed rows for the test: a change, a null change, an unchanged re-send
    d1, d2, d3, d4 = (dt.date(2024, 1, k) for k in (1, 2, 3, 4))
    ts = dt.datetime(2024, 1, 1)
    rows = [
        (1, "P", "A", "X", ts, d1),
        (1, "P", "A", "X", ts, d1),
        (1, "P", None, "X", ts, d2),
        (1, "P", None, "X", ts, d3),
        (1, "Q", "B", "X", ts, d4),
    ]
    feed = spark.createDataFrame(
        rows, "id long, name string, address string, city string, updated_at timestamp_ntz, "
              "feed_date date")
    got = sorted(tuple(r) for r in dimensions.scd_type6(spark, {"customer_feed": feed}).collect())
    assert got == [
        (1, 1, "P", "A", None, "X", d1, d2, 0),
        (1, 2, "P", None, "A", "X", d2, d4, 0),
        (1, 3, "Q", "B", None, "X", d4, None, 1),
    ]
