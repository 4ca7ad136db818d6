"""Ordered stock admission against a one-request-at-a-time model."""

import random

import pytest

from ledgerline.operators import stock
from ledgerline.operators.stock import CANCEL, DELETE, INSERT, UPDATE, admit_in_sequence, settle_in_sequence


def model(rows):
    stock, out = {}, {}
    for pid, seq, qty, opening in sorted(rows, key=lambda r: (r[0], r[1])):
        left = stock.get(pid, opening)
        if qty <= left:
            left -= qty
            out[seq] = (True, left)
        else:
            out[seq] = (False, left)
        stock[pid] = left
    return out


@pytest.mark.parametrize("seed", range(4))
def test_admission_matches_model(spark, seed):
    rng = random.Random(seed)
    rows, seq = [], 0
    for pid in range(6):
        opening = rng.choice([0, 1, 5, 20, 200])
        hot = 60 if pid == 0 else rng.randint(0, 12)
        for _ in range(hot):
            seq += rng.randint(1, 3)
            rows.append((pid, seq, rng.randint(1, 9), opening))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "product_id long, seq long, qty int, stock int")
    got = {r.seq: (r.accepted, r.stock_after) for r in admit_in_sequence(df).collect()}
    assert got == model(rows)


def test_example_accept_reject_accept(spark):
    df = spark.createDataFrame(
        [(1, 1, 8, 10), (1, 2, 5, 10), (1, 3, 2, 10)], "product_id long, seq long, qty int, stock int"
    )
    got = sorted((r.seq, r.accepted, r.stock_after) for r in admit_in_sequence(df).collect())
    assert got == [(1, True, 2), (2, False, 2), (3, True, 0)]


def test_product_with_large_stock_and_most_requests(spark):
    rng = random.Random(7)
    rows = [(1, seq, int(2 ** rng.uniform(0, 21)), 3_000_000) for seq in range(4000)]
    rows += [(2, seq, rng.randint(1, 9), 40) for seq in range(4000, 4100)]
    rows += [(3, 5000, 1, 0), (4, 5001, 1, -2)]
    df = spark.createDataFrame(rows, "product_id long, seq long, qty int, stock int")
    got = {r.seq: (r.accepted, r.stock_after) for r in admit_in_sequence(df).collect()}
    assert got == model(rows)


def test_no_requests(spark):
    df = spark.createDataFrame([], "product_id long, seq long, qty int, stock int")
    assert admit_in_sequence(df).collect() == []


def one_by_one(events, opening):
    """Handle each event in turn: accepted, and the stock it saw."""
    left, lines, amended, out = {}, {}, set(), {}
    for product, order, seq, kind, qty, start, valid, header in sorted(events, key=lambda e: e[2]):
        seen = left.setdefault(product, start)
        pair = lines.setdefault((product, order), dict(opening.get((product, order), {})))
        known, ok, change = start is not None, False, 0
        if kind == INSERT and valid and known and qty <= seen:
            ok, change, pair[-seq] = True, qty, qty
        elif kind == UPDATE and len(pair) == 1 and not amended & pair.keys():
            (key, old), = pair.items()
            new = old if qty is None else qty
            ok = (qty is None or qty >= 1) and (not known or new - old <= seen)
            if ok:
                change, pair[key] = new - old, new
                amended.add(key)
        elif kind == DELETE and header and pair:
            ok, change = True, -sum(pair.values())
            pair.clear()
        elif kind == CANCEL:
            ok = True
            pair.clear()
        if known:
            left[product] = seen - change
        out[product, seq] = (ok, seen if known else None)
    return out


@pytest.mark.parametrize("stretch, sheet", [(20_000, 7), (60, 8)])
def test_settling_matches_handling_one_by_one(spark, monkeypatch, stretch, sheet):
    """Most events are of one product; its stock is short, and rises when lines are deleted."""
    monkeypatch.setattr(stock, "STRETCH", stretch)
    monkeypatch.setattr(stock, "SHEET", sheet)
    rng = random.Random(11)
    start = {1: 60, 2: None, 3: 0, 4: 10_000, 5: -3}
    opening = {(p, o): {1000 * p + 10 * o + i: rng.randint(0, 9) for i in range(rng.randint(0, 2))} for p in start for o in range(12)}
    events = []
    for seq in range(1, 500):
        product = 1 if rng.random() < 0.7 else rng.randint(2, 5)
        kind = rng.choice([INSERT] * 3 + [UPDATE] * 3 + [DELETE, CANCEL])
        qty = rng.choice([None, 0, *range(1, 30)]) if kind == UPDATE else rng.randint(1, 30)
        events.append((product, rng.randint(0, 15), seq, kind, qty, start[product], rng.random() < 0.9, rng.random() < 0.9))
    rows = []
    for e in events:
        pair = opening.get(e[:2], {})
        rows.append((*e, len(pair), sum(pair.values()), min(pair, default=None)))
    rng.shuffle(rows)
    schema = (
        "product_id long, order_id long, seq long, kind int, qty int, stock int, valid boolean, "
        "header_now boolean, lines long, quantity long, line_key long"
    )
    found = settle_in_sequence(spark.createDataFrame(rows, schema))
    got = {
        (r.product_id, r.seq): (r.result.accepted, r.result.seen if r.stock is not None else None)
        for r in found.collect()
    }
    assert got == one_by_one(events, opening)
    assert settle_in_sequence(spark.createDataFrame([], schema)).count() == 0
