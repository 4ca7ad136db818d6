"""Order maintenance jobs against sequential models of one request at a time."""

from decimal import Decimal

import pytest

from table_folders import tables_dir
from ledgerline.plans import orders


def load(spark, where, name):
    return [r.asDict() for r in spark.read.parquet(f"{where}/{name}.parquet").collect()]


def model_place(requests, products):
    prod = {p["product_id"]: p for p in products}
    stock = {pid: p["stock_qty"] for pid, p in prod.items()}
    out = {}
    for r in sorted((r for r in requests if r["action"] == "insert"), key=lambda r: r["seq"]):
        p = prod.get(r["product_id"])
        q = r["quantity"]
        price = r["unit_price"] if r["unit_price"] is not None else (p["list_price"] if p else None)
        disc = r["discount"] if r["discount"] is not None else Decimal(0)
        if q is None or q < 1 or p is None or stock[r["product_id"]] is None or stock[r["product_id"]] < q:
            out[r["seq"]] = (r["order_id"], r["product_id"], q, price, disc, None, -1, "rejected")
            continue
        stock[r["product_id"]] -= q
        after = stock[r["product_id"]]
        status = "placed_low_stock" if after < p["safety_stock_level"] else "placed"
        out[r["seq"]] = (r["order_id"], r["product_id"], q, price, disc, after, 0, status)
    return out, stock


def model_amend(requests, lines, products):
    stock = {p["product_id"]: p["stock_qty"] for p in products}
    by_pair = {}
    for l in {l["line_id"]: l for l in lines}.values():
        by_pair.setdefault((l["order_id"], l["product_id"]), []).append(l)
    done, out = set(), {}
    for r in sorted((r for r in requests if r["action"] == "update"), key=lambda r: r["seq"]):
        match = by_pair.get((r["order_id"], r["product_id"]), [])
        line = match[0] if len(match) == 1 else None
        base = (r["order_id"], r["product_id"], line["line_id"] if line else None)
        q = r["quantity"]
        bad = line is None or (q is not None and q < 1) or (line and line["line_id"] in done)
        if not bad:
            old = line["order_qty"] or 0
            new = q if q is not None else line["order_qty"]
            inc = (new or 0) - old
            s = stock.get(r["product_id"])
            if s is not None and inc > s:
                bad = True
        if bad:
            out[r["seq"]] = base + (None, None, None, None, -1, "rejected")
            continue
        if s is not None:
            stock[r["product_id"]] = s - inc
        done.add(line["line_id"])
        price = r["unit_price"] if r["unit_price"] is not None else line["unit_price"]
        disc = r["discount"] if r["discount"] is not None else line["discount"]
        out[r["seq"]] = base + (new, price, disc, stock.get(r["product_id"]), 0, "updated")
    return out


def model_batches(requests, products):
    prod = {p["product_id"]: p for p in products}
    stock = {pid: p["stock_qty"] for pid, p in prod.items()}
    groups = {}
    for r in requests:
        if r["action"] == "insert":
            groups.setdefault(r["batch_id"], []).append(r)
    out = {}
    for b, rows in sorted(groups.items(), key=lambda kv: min(r["seq"] for r in kv[1])):
        ok = all(
            r["quantity"] is not None and r["quantity"] >= 1 and r["product_id"] in prod
            and stock[r["product_id"]] is not None for r in rows
        )
        demand = {}
        if ok:
            for r in rows:
                demand[r["product_id"]] = demand.get(r["product_id"], 0) + r["quantity"]
            ok = all(q <= stock[p] for p, q in demand.items())
        if ok:
            for p, q in demand.items():
                stock[p] -= q
        out[b] = (len(rows), ok, 0 if ok else -1)
    return out


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def where(request):
    return tables_dir(request.param)


def test_place_order_lines(spark, where):
    want, stock = model_place(load(spark, where, "line_requests"), load(spark, where, "products"))
    got = {r.seq: tuple(r)[1:] for r in orders.place_order_lines(spark, where).collect()}
    assert got == want
    tables = orders.place_order_lines_tables(spark, where)
    new_stock = {r.product_id: r.stock_qty for r in tables["products"].collect()}
    assert new_stock == stock
    placed = sum(1 for v in want.values() if v[6] == 0)
    before = spark.read.parquet(f"{where}/order_lines.parquet").count()
    lines = tables["order_lines"]
    assert lines.count() == before + placed
    assert lines.select("line_id").distinct().count() == lines.distinct().count()


def test_place_hand_case(spark):
    # stock 10, requests of 8, 5 and 2: placed, rejected, placed
    prods = spark.read.parquet(f"{tables_dir('sf0.001')}/products.parquet").limit(1)
    pid, = [r.product_id for r in prods.collect()]
    prods = prods.selectExpr("* except (stock_qty, safety_stock_level)",
                             "10 as stock_qty", "0 as safety_stock_level")
    reqs = spark.createDataFrame(
        [(1, 1, "insert", 5, pid, None, 8, None, None), (2, 1, "insert", 5, pid, None, 5, None, None),
         (3, 1, "insert", 5, pid, None, 2, None, None)],
        "seq long, batch_id long, action string, order_id long, product_id long, "
        "unit_price decimal(19,4), quantity int, discount decimal(5,4), requested_at timestamp_ntz")
    got = [(r.status, r.stock_after) for r in
           orders.place_order_lines(spark, {"products": prods, "line_requests": reqs}).orderBy("seq").collect()]
    assert got == [("placed", 2), ("rejected", None), ("placed", 0)]


def test_amend_order_lines(spark, where):
    want = model_amend(load(spark, where, "line_requests"), load(spark, where, "order_lines"),
                       load(spark, where, "products"))
    got = {r.seq: tuple(r)[1:] for r in orders.amend_order_lines(spark, where).collect()}
    assert got == want


def test_admit_order_batch(spark, where):
    want = model_batches(load(spark, where, "line_requests"), load(spark, where, "products"))
    got = {r.batch_id: tuple(r)[1:] for r in orders.admit_order_batch(spark, where).collect()}
    assert got == want


@pytest.mark.parametrize("seed", range(4))
def test_admit_order_batch_with_short_stock(spark, seed):
    # random batches over a few products with tight stock, so many batches are
    # contested and some products run out; the rows are made up for the test
    import random

    rng = random.Random(seed)
    products = [
        {"product_id": p, "stock_qty": rng.choice([None, 0, 5, 12, 30])} for p in range(1, 6)
    ]
    requests, seq = [], 0
    for batch in range(60):
        for _ in range(rng.randint(1, 4)):
            seq += rng.randint(1, 3)
            requests.append({
                "seq": seq, "batch_id": 1000 - batch if seed % 2 else batch, "action": "insert",
                "order_id": rng.randint(1, 9), "product_id": rng.choice([1, 2, 3, 4, 5, 99]),
                "quantity": rng.choice([None, 0, 1, 2, 3, 4, 6]),
            })
    rng.shuffle(requests)
    prod_df = spark.read.parquet(f"{tables_dir('odd')}/products.parquet").limit(0).unionByName(
        spark.createDataFrame([(p["product_id"], p["stock_qty"]) for p in products],
                              "product_id long, stock_qty int"),
        allowMissingColumns=True,
    )
    req_df = spark.read.parquet(f"{tables_dir('odd')}/line_requests.parquet").limit(0).unionByName(
        spark.createDataFrame(
            [(r["seq"], r["batch_id"], r["action"], r["order_id"], r["product_id"], r["quantity"])
             for r in requests],
            "seq long, batch_id long, action string, order_id long, product_id long, quantity int",
        ),
        allowMissingColumns=True,
    )
    given = {"products": prod_df, "line_requests": req_df}
    want = model_batches(requests, products)
    got = {r.batch_id: tuple(r)[1:] for r in orders.admit_order_batch(spark, given).collect()}
    assert got == want
    assert any(ok for _, ok, _ in want.values()) and not all(ok for _, ok, _ in want.values())


def test_reorder_after_requests(spark, where):
    _, stock = model_place(load(spark, where, "line_requests"), load(spark, where, "products"))
    prods = load(spark, where, "products")
    want = {
        (p["product_id"], stock[p["product_id"]], p["reorder_point"],
         p["reorder_point"] - stock[p["product_id"]])
        for p in prods if stock[p["product_id"]] is not None and stock[p["product_id"]] < p["reorder_point"]
    }
    assert {tuple(r) for r in orders.reorder_after_requests(spark, where).collect()} == want


def test_remove_restores_stock(spark, where):
    t = orders.remove_order_lines_tables(spark, where)
    restored = {}
    for r in t["outcomes"].where("return_code = 0").collect():
        restored[r.product_id] = restored.get(r.product_id, 0) + r.quantity_restored
    before = {p["product_id"]: p["stock_qty"] for p in load(spark, where, "products")}
    after = {r.product_id: r.stock_qty for r in t["products"].collect()}
    for pid, s in before.items():
        assert after[pid] == (None if s is None else s + restored.get(pid, 0))


def model_run(requests, lines, headers, products, versions=None, refused=None):
    """The combined run, one request at a time with the whole state in memory.

    With a ``versions`` list, every line's versions are appended to it as
    ``(line_id, placed_seq, version, seq, event, order_id, product_id, qty, price,
    discount)``. With a ``refused`` dict, it gets the stock that each rejected insert saw."""
    refused = {} if refused is None else refused
    record = versions.append if versions is not None else (lambda v: None)
    values = {l["line_id"]: (l["unit_price"], l["discount"]) for l in lines}
    count = {}

    def note(key, seq, event, o, p, q, price, disc):
        count[key] = count.get(key, 0) + 1
        ident = (key, None) if key > 0 else (None, -key)
        record((*ident, count[key], seq, event, o, p, q, price, disc))

    for l in lines:
        note(l["line_id"], None, "existing", l["order_id"], l["product_id"], l["order_qty"],
             l["unit_price"], l["discount"])
    prod = {p["product_id"]: p for p in products}
    stock = {pid: p["stock_qty"] for pid, p in prod.items()}
    live = {l["line_id"]: (l["order_id"], l["product_id"], l["order_qty"]) for l in lines}
    heads = {h["order_id"] for h in headers}
    amended, out = set(), {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        a, o, p, q, s = r["action"], r["order_id"], r["product_id"], r["quantity"], r["seq"]
        pair = [k for k, v in live.items() if v[0] == o and v[1] == p] if p is not None else []
        if a == "insert":
            if p in prod and stock[p] is not None and q is not None and 1 <= q <= stock[p]:
                stock[p] -= q
                live[-s] = (o, p, q)
                price = r["unit_price"] if r["unit_price"] is not None else prod[p]["list_price"]
                disc = r["discount"] if r["discount"] is not None else Decimal(0)
                values[-s] = (price, disc)
                note(-s, s, "placed", o, p, q, price, disc)
                st = "placed_low_stock" if stock[p] < prod[p]["safety_stock_level"] else "placed"
                out[s] = (0, st, 1, stock[p])
            else:
                out[s] = (-1, "rejected", 0, None)
                refused[s] = stock.get(p)
        elif a == "update":
            ok = len(pair) == 1 and (q is None or q >= 1) and (pair and pair[0] not in amended)
            if ok:
                key = pair[0]
                old = live[key][2]
                new = old if q is None else q
                inc = (new or 0) - (old or 0)
                cur = stock.get(p)
                if cur is not None and inc > cur:
                    ok = False
                else:
                    if cur is not None:
                        stock[p] = cur - inc
                    live[key] = (o, p, new)
                    amended.add(key)
                    price = r["unit_price"] if r["unit_price"] is not None else values[key][0]
                    disc = r["discount"] if r["discount"] is not None else values[key][1]
                    note(key, s, "amended", o, p, new, price, disc)
            out[s] = (0, "updated", 1, stock.get(p)) if ok else (-1, "rejected", 0, None)
        elif a == "delete":
            if o in heads and pair:
                back = sum(live[k][2] for k in pair if live[k][2] is not None)
                for k in pair:
                    note(k, s, "removed", o, p, None, None, None)
                    del live[k]
                if stock.get(p) is not None:
                    stock[p] += back
                out[s] = (0, "deleted", len(pair), stock.get(p))
            else:
                out[s] = (-1, "rejected", 0, None)
        elif a == "get":
            n = sum(1 for v in live.values() if v[0] == o)
            out[s] = (0, "found", n, None) if o in heads else (1, "unknown_order", 0, None)
        elif a == "cancel":
            gone = [k for k, v in live.items() if v[0] == o]
            for k in gone:
                note(k, s, "cancelled", o, live[k][1], None, None, None)
                del live[k]
            had = o in heads
            heads.discard(o)
            out[s] = (0 if had else 1, "cancelled" if had else "unknown_order", len(gone), None)
    return out


def test_process_line_requests_matches_whole_run(spark, where):
    lines = list({l["line_id"]: l for l in load(spark, where, "order_lines")}.values())
    want = model_run(load(spark, where, "line_requests"), lines,
                     load(spark, where, "order_headers"), load(spark, where, "products"))
    got = {
        r.seq: (r.return_code, r.status, r.lines_affected, r.stock_after)
        for r in orders.process_line_requests(spark, where).collect()
    }
    assert got == want


def test_stock_shortfall_matches_whole_run(spark, where):
    lines = list({l["line_id"]: l for l in load(spark, where, "order_lines")}.values())
    requests, products = load(spark, where, "line_requests"), load(spark, where, "products")
    refused, want = {}, {}
    model_run(requests, lines, load(spark, where, "order_headers"), products, refused=refused)
    known = {p["product_id"] for p in products}
    for r in sorted(requests, key=lambda r: r["seq"]):
        if r["seq"] in refused and r["product_id"] in known and (r["quantity"] or 0) >= 1:
            n, total, first = want.get(r["product_id"], (0, 0, refused[r["seq"]]))
            want[r["product_id"]] = (n + 1, total + r["quantity"], first)
    got = {r[0]: tuple(r)[1:] for r in orders.stock_shortfall_by_product(spark, where).collect()}
    assert got == want and want


def test_order_line_versions_match_whole_run(spark, where):
    lines = list({l["line_id"]: l for l in load(spark, where, "order_lines")}.values())
    want = []
    model_run(load(spark, where, "line_requests"), lines, load(spark, where, "order_headers"),
              load(spark, where, "products"), versions=want)
    got = [tuple(r) for r in orders.order_line_versions(spark, where).collect()]
    assert len(got) == len(want)
    assert set(got) == set(want)


def test_order_line_versions_hand_case(spark):
    # line 10 sits on order 1 (product 7, 2 units); the requests are made up for the test
    lines = spark.createDataFrame(
        [(10, 1, 7, 2, Decimal("5.0000"), Decimal("0.1000"), None, None)],
        "line_id long, order_id long, product_id long, order_qty int, unit_price decimal(19,4), "
        "discount decimal(5,4), carrier_tracking string, modified_at timestamp",
    )
    headers = spark.read.parquet(f"{tables_dir('odd')}/order_headers.parquet").limit(0)
    headers = headers.unionByName(
        headers.sparkSession.createDataFrame([(1,), (2,)], "order_id long"), allowMissingColumns=True
    )
    products = spark.read.parquet(f"{tables_dir('odd')}/products.parquet").limit(0).unionByName(
        spark.createDataFrame([(7, 100, 1, Decimal("9.0000"))],
                              "product_id long, stock_qty int, safety_stock_level int, list_price decimal(19,4)"),
        allowMissingColumns=True,
    )
    requests = spark.createDataFrame(
        [
            (1, 1, "update", 1, 7, None, 3, None, None),  # line 10: 2 -> 3 units
            (2, 1, "insert", 2, 7, None, 4, None, None),  # new line on order 2 at list price
            (3, 1, "update", 1, 7, None, 5, None, None),  # line 10 already amended: rejected
            (4, 1, "delete", 1, 7, None, None, None, None),
            (5, 1, "cancel", 2, None, None, None, None, None),
        ],
        "seq long, batch_id long, action string, order_id long, product_id long, "
        "unit_price decimal(19,4), quantity int, discount decimal(5,4), requested_at timestamp",
    )
    given = {"order_lines": lines, "order_headers": headers, "products": products,
             "line_requests": requests}
    got = sorted(
        [tuple(r) for r in orders.order_line_versions(spark, given).collect()],
        key=lambda v: (v[0] or 0, v[1] or 0, v[2]),
    )
    p5, d1 = Decimal("5.0000"), Decimal("0.1000")
    assert got == [
        (None, 2, 1, 2, "placed", 2, 7, 4, Decimal("9.0000"), Decimal("0.0000")),
        (None, 2, 2, 5, "cancelled", 2, 7, None, None, None),
        (10, None, 1, None, "existing", 1, 7, 2, p5, d1),
        (10, None, 2, 1, "amended", 1, 7, 3, p5, d1),
        (10, None, 3, 4, "removed", 1, 7, None, None, None),
    ]


def test_amend_hand_case(spark):
    """Copies of a line count once, two lines of an order and product match no request, and neither does a
    request without a product."""
    lines = [(1, 5, 7, 5), (1, 5, 7, 5), (2, 5, 8, 1), (3, 5, 8, 1), (4, 6, 7, None), (5, 6, None, 1)]
    lines = spark.createDataFrame(
        [(i, o, p, q, Decimal(7), Decimal(0)) for i, o, p, q in lines],
        "line_id long, order_id long, product_id long, order_qty int, unit_price decimal(19,4), discount decimal(5,4)")
    reqs = spark.createDataFrame(
        [(s, "update", o, p, q, None, None) for s, o, p, q in ((1, 5, 7, 8), (2, 5, 7, 1), (3, 5, 8, 1), (4, 6, 7, None), (5, 6, None, 1))],
        "seq long, action string, order_id long, product_id long, quantity int, unit_price decimal(19,4), discount decimal(5,4)")
    stock = spark.createDataFrame([(7, 3)], "product_id long, stock_qty int")
    got = orders.amend_order_lines(spark, {"line_requests": reqs, "order_lines": lines, "products": stock})
    assert sorted((r.seq, r.line_id, r.new_quantity, r.stock_after, r.status) for r in got.collect()) == [
        (1, 1, 8, 0, "updated"), (2, 1, None, None, "rejected"), (3, None, None, None, "rejected"),
        (4, 4, None, 0, "updated"), (5, None, None, None, "rejected")]


def test_amending_does_not_read_lines_again_for_the_outcomes(spark):
    found = orders.amend_order_lines(spark, tables_dir("odd"))
    assert not [f for f in found.inputFiles() if "order_lines" in f]
