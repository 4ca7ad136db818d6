"""Stream jobs equal their batch jobs whatever the file order and after restarts.

Each test splits a table into several files in random row order, streams the
first files, restarts with the rest added, and compares with the batch job.
"""

import os
import random
import tempfile
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from compare import normalise
from table_folders import tables_dir
from ledgerline.plans import dimensions, electives, ingest, orders
from ledgerline.streaming import jobs


def split_files(table: str, where: str, parts: int, seed: int = 3) -> tuple[str, list[str]]:
    """Write the table's rows, shuffled, as ``parts`` files; return (folder, files)."""
    data = pq.read_table(os.path.join(where, f"{table}.parquet"))
    idx = list(range(data.num_rows))
    random.Random(seed).shuffle(idx)
    folder = tempfile.mkdtemp(prefix=f"stream-{table}-")
    staged = tempfile.mkdtemp(prefix=f"staged-{table}-")
    files = []
    size = -(-len(idx) // parts)
    for k in range(parts):
        chunk = data.take(sorted(idx[k * size:(k + 1) * size]))
        path = os.path.join(staged, f"part-{k:03d}.parquet")
        pq.write_table(chunk, path)
        files.append(path)
    return folder, files


def release(files, folder):
    for f in files:
        os.link(f, os.path.join(folder, os.path.basename(f)))
        time.sleep(0.01)


CASES = [
    ("customer_feed", jobs.stream_scd_type2, dimensions.scd_type2),
    ("subject_requests", jobs.stream_subject_requests, electives.apply_change_requests),
    ("line_requests", jobs.stream_place_order_lines, orders.place_order_lines),
    ("order_lines", jobs.stream_ingest_order_lines, ingest.ingest_order_lines),
]


@pytest.mark.parametrize("table,stream_job,batch_job", CASES, ids=[c[0] for c in CASES])
def test_stream_equals_batch_after_restart(spark, table, stream_job, batch_job):
    where = tables_dir("odd")
    folder, files = split_files(table, where, parts=4)
    state = tempfile.mkdtemp(prefix="state-")
    release(files[:2], folder)
    stream_job(spark, where, source=folder, state_dir=state).collect()
    release(files[2:], folder)
    got = stream_job(spark, where, source=folder, state_dir=state).collect()
    want = batch_job(spark, where).collect()
    assert normalise(got) == normalise(want)
    # a third run with nothing new changes nothing
    again = stream_job(spark, where, source=folder, state_dir=state).collect()
    assert normalise(again) == normalise(want)


def test_daily_product_sales_counts_late_lines(spark):
    where = tables_dir("odd")
    folder, files = split_files("order_lines", where, parts=3, seed=11)
    state = tempfile.mkdtemp(prefix="state-")
    release(files, folder)
    got = jobs.stream_daily_product_sales(spark, where, source=folder, state_dir=state).collect()
    lines = {}
    for r in spark.read.parquet(f"{where}/order_lines.parquet").collect():
        lines[r.line_id] = r
    want = {}
    for r in lines.values():
        key = (r.product_id, r.modified_at.date())
        n, q, rev = want.get(key, (0, 0, 0))
        amount = (
            r.order_qty * r.unit_price * (1 - r.discount) if r.order_qty is not None else 0
        )
        want[key] = (n + 1, q + (r.order_qty or 0), rev + amount)
    assert {(r.product_id, r.day): (r.lines, r.quantity, r.revenue) for r in got} == want


def test_place_in_seq_order_folds_each_request_once(spark):
    where = tables_dir("odd")
    data = pq.read_table(os.path.join(where, "line_requests.parquet")).sort_by("seq")
    folder = tempfile.mkdtemp(prefix="stream-ordered-")
    staged = tempfile.mkdtemp(prefix="staged-ordered-")
    parts = 5
    size = -(-data.num_rows // parts)
    files, inserts = [], []
    for k in range(parts):
        chunk = data.slice(k * size, size)
        path = os.path.join(staged, f"part-{k:03d}.parquet")
        pq.write_table(chunk, path)
        files.append(path)
        inserts.append(sum(1 for a in chunk.column("action").to_pylist() if a == "insert"))
    state = tempfile.mkdtemp(prefix="state-")
    release(files[:3], folder)
    jobs.stream_place_order_lines(spark, where, source=folder, state_dir=state).collect()
    release(files[3:], folder)
    got = jobs.stream_place_order_lines(spark, where, source=folder, state_dir=state).collect()
    want = orders.place_order_lines(spark, where).collect()
    assert normalise(got) == normalise(want)
    # in-order arrival: every micro-batch folded only the requests it brought
    written = spark.read.parquet(os.path.join(state, "results")).groupBy("micro_batch").count()
    assert sorted(r["count"] for r in written.collect()) == sorted(n for n in inserts if n)


def test_stream_without_insert_requests(spark):
    where = tables_dir("odd")
    data = pq.read_table(os.path.join(where, "line_requests.parquet"))
    folder = tempfile.mkdtemp(prefix="stream-no-inserts-")
    pq.write_table(
        data.filter(pc.not_equal(data["action"], "insert")), os.path.join(folder, "part.parquet")
    )
    state = tempfile.mkdtemp(prefix="state-")
    got = jobs.stream_place_order_lines(spark, where, source=folder, state_dir=state)
    assert got.collect() == []
    assert got.columns == orders.place_order_lines(spark, where).columns


TABLE_AT_REST = [
    ("order_lines", jobs.stream_daily_product_sales, None),
    ("order_lines", jobs.stream_ingest_order_lines, ingest.ingest_order_lines),
    ("customer_feed", jobs.stream_scd_type2, dimensions.scd_type2),
    ("subject_requests", jobs.stream_subject_requests, electives.apply_change_requests),
    ("line_requests", jobs.stream_place_order_lines, orders.place_order_lines),
]


@pytest.mark.parametrize("table,stream_job,batch_job", TABLE_AT_REST, ids=[c[1].__name__ for c in TABLE_AT_REST])
def test_small_files_of_a_table_share_a_micro_batch(spark, table, stream_job, batch_job):
    where = tables_dir("odd")
    folder = tempfile.mkdtemp(prefix="many-files-")
    for name in os.listdir(where):
        if name != f"{table}.parquet":
            os.symlink(os.path.join(where, name), os.path.join(folder, name))
    _, files = split_files(table, where, parts=5)
    os.mkdir(os.path.join(folder, f"{table}.parquet"))
    release(files, os.path.join(folder, f"{table}.parquet"))
    state = tempfile.mkdtemp(prefix="state-")
    got = stream_job(spark, folder, state_dir=state).collect()
    if batch_job is None:
        assert sum(r.lines for r in got) == spark.read.parquet(f"{where}/order_lines.parquet").select("line_id").distinct().count()
    else:
        assert normalise(got) == normalise(batch_job(spark, where).collect())
    written = [d for d in os.listdir(os.path.join(state, "results")) if d.startswith("micro_batch=")]
    assert len(written) == 1


def test_ingested_lines_are_read_without_a_shuffle(spark, capsys):
    """A line is stored once and never changes, so reading the result compares no micro-batches."""
    state = tempfile.mkdtemp(prefix="state-")
    got = jobs.stream_ingest_order_lines(spark, tables_dir("odd"), state_dir=state)
    got.explain()
    assert "Exchange" not in capsys.readouterr().out
