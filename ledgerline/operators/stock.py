"""Ordered stock admission per product.

A request takes stock only if enough is left after the earlier accepted requests of
the same product; a rejected request takes nothing. With 10 in stock, requests of
8, 5 and 2 give accept, reject, accept, so this is a fold, not a running sum.

:func:`admit_in_sequence` needs only running sums and minima. :func:`settle_in_sequence` also
handles stock that rises again and lines that are amended or removed; it folds short
stretches of a product's events side by side. A product holding a third of all requests is no
bottleneck in either.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.relational import dealt_in_order, running_sums
from ledgerline.session import cut_lineage, stored


def admit_in_sequence(requests: DataFrame) -> DataFrame:
    """Fold ``product_id, seq, qty, stock`` (``stock`` = the product's opening stock,
    the same on all its rows; every ``qty`` >= 1) into ``seq, accepted,
    stock_after``; ``stock_after`` is the stock left after the request.

    The fold runs in phases. Each is one running sum and one minimum per product, so no
    product's requests need to sit in one task:

    * the first phase lasts up to a product's first rejection: until then every request
      is accepted, and the stock left is the opening stock minus the running demand;
    * a later phase starts with stock s and takes k, the least integer above s / 2. While k
      or more are left, every request below k is accepted, and a request of k or more that
      fits leaves less than k. So the stock left is s minus the running demand of the
      requests below k, until the first request that leaves less than k ends the phase.

    Each phase at least halves the stock, so there are at most as many as the stock left at
    the first rejection has bits, and each reads only the requests after the last one's end.
    """
    rows = dealt_in_order(
        requests.select(
            "product_id", "seq", F.col("qty").cast("long"), F.col("stock").cast("long")
        ),
        "product_id",
        ["seq"],
    )
    above_half = F.expr("CASE WHEN stock > 0 THEN stock DIV 2 + 1 ELSE 0 END")
    left = F.col("stock") - F.col("demand") + F.col("counted")
    counted, ends = F.col("qty"), ~F.col("accepted")
    settled = None
    while True:
        rows = rows.withColumn("above_half", above_half).withColumn("counted", counted)
        run = (
            running_sums(rows, "product_id", ["seq"], {"demand": F.col("counted")})
            .withColumn("accepted", F.col("qty") <= left)
            .withColumn("stock_after", left - F.when(F.col("accepted"), F.col("qty")).otherwise(0))
        )
        last = run.where(ends).groupBy("product_id").agg(
            F.min("seq").alias("last"), F.min_by("stock_after", "seq").alias("next_stock")
        )
        # The ends are joined by (product, partition), which spreads a hot product's rows.
        marks = rows.select("product_id", "__part").distinct().join(last, "product_id")
        run = cut_lineage(
            run.join(marks, ["product_id", "__part"], "left").select(
                "product_id", "seq", "qty", "__part", "accepted", "stock_after", "last", "next_stock"
            )
        )
        done = run.where("last IS NULL OR seq <= last").select("seq", "accepted", "stock_after")
        settled = done if settled is None else settled.unionByName(done)
        rows = run.where("seq > last").select(
            "product_id", "seq", "qty", F.col("next_stock").alias("stock"), "__part"
        )
        if rows.isEmpty():
            return settled
        counted = F.when(F.col("qty") < F.col("above_half"), F.col("qty")).otherwise(0)
        ends = F.col("stock_after") < F.col("above_half")


# Kinds of event in a maintenance run.
INSERT, UPDATE, DELETE, CANCEL = 1, 2, 3, 4

# Events of a product that are folded together, and how many of them share one array of results:
# adding to an array copies it, so these are kept short.
STRETCH, SHEET = 20_000, 150

# The current lines of a pair of order and product: their number, quantity and (if there is one)
# key, whether it was amended, and how often a deletion or cancellation has ended all of them.
PAIR = "struct<lines: long, held: long, line_key: long, amended: boolean, life: long>"
# The stock and the pair that an event found, what it did, and the pair after it.
RESULT = f"struct<seen: long, found: {PAIR}, accepted: boolean, change: long, after: {PAIR}>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _number(value: int) -> Column:
    return F.lit(value).cast("long")


def _decision(stock: Column, event: Column, pair: Column) -> Column:
    """The result of an event that finds this stock and this pair."""
    insert, update, delete, cancel = (event["kind"] == k for k in (INSERT, UPDATE, DELETE, CANCEL))
    change = (
        F.when(insert, event["qty"])
        .when(update, F.coalesce(event["qty"], pair["held"]) - pair["held"])
        .when(delete, -pair["held"])
        .otherwise(0)
    )
    one_fresh_line = (pair["lines"] == 1) & ~pair["amended"] & (event["qty"].isNull() | (event["qty"] >= 1))

    def accepted(change: Column) -> Column:
        # Without a stock record every update passes, and no insert.
        enough = F.when(event["stock"].isNull(), ~insert).otherwise(stock >= change)
        return (
            F.when(insert, event["valid"] & enough)
            .when(update, one_fresh_line & enough)
            .when(delete, event["header_now"] & (pair["lines"] > 0))
            .otherwise(cancel)
        )

    def result(step: Column) -> Column:
        change, placed = step["change"], step["accepted"] & insert
        going_on = F.struct(
            pair["lines"] + F.when(placed, 1).otherwise(0),
            pair["held"] + F.when(step["accepted"], change).otherwise(0),
            pair["line_key"] - F.when(placed, event["seq"]).otherwise(0),
            pair["amended"] | (step["accepted"] & update),
            pair["life"],
        )
        ended = F.struct(_number(0), _number(0), _number(0), F.lit(False), pair["life"] + 1)
        after = F.when(step["accepted"] & (delete | cancel), ended.cast(PAIR)).otherwise(going_on.cast(PAIR))
        return F.struct(stock, pair, step["accepted"], change, after).cast(RESULT)

    decided = _once(
        F.coalesce(change, F.lit(0)).cast("long"),
        lambda c: F.struct(F.coalesce(accepted(c), F.lit(False)).alias("accepted"), c.alias("change")),
    )
    return _once(decided, result)


def _folded(stretches: DataFrame) -> DataFrame:
    """Decide the ``events`` of every stretch in order, from the stock ``entering`` it."""

    def fold_sheet(done: Column, sheet: Column) -> Column:
        def step(state: Column, event: Column) -> Column:
            before, start = event["before"], event["place"] - F.size(state["results"])
            last = F.when(before >= start, F.get(state["results"], before - start)).otherwise(
                F.get(F.get(done["sheets"], F.floor(before / SHEET).cast("int")), before % SHEET)
            )
            pair = F.when(before.isNull(), event["pair"]).otherwise(last["after"])
            return _once(
                _once(pair, lambda pair: _decision(state["stock"], event, pair)),
                lambda r: F.struct(
                    (state["stock"] - F.when(r["accepted"], r["change"]).otherwise(0)).alias("stock"),
                    F.concat(state["results"], F.array(r)).alias("results"),
                ),
            )

        empty = F.struct(done["stock"].alias("stock"), F.array().cast(f"array<{RESULT}>").alias("results"))
        return _once(
            F.aggregate(sheet, empty, step),
            lambda f: F.struct(
                f["stock"].alias("stock"), F.concat(done["sheets"], F.array(f["results"])).alias("sheets")
            ),
        )

    starts = F.sequence(F.lit(1), F.size("events"), F.lit(SHEET))
    sheets = F.transform(starts, lambda first: F.slice("events", first, SHEET))
    begin = F.struct(F.col("entering").alias("stock"), F.array().cast(f"array<array<{RESULT}>>").alias("sheets"))
    results = F.aggregate(sheets, begin, fold_sheet, lambda done: F.flatten(done["sheets"]))
    each = F.explode(F.arrays_zip(F.col("events").alias("event"), results.alias("result"))).alias("each")
    return stretches.select("product_id", "stretch", each).select("product_id", "stretch", "each.event.*", "each.result")


def _in_stretches(events: DataFrame) -> DataFrame:
    """Number each product's events: their ``stretch``, their ``place`` in it, and the place of the
    last event ``before`` of the same order. ``pair`` is what the order opens with."""
    dealt = dealt_in_order(events, "product_id", ["seq"])
    counted = running_sums(dealt, "product_id", ["seq"], {"position": _number(1)})
    of_order = Window.partitionBy("product_id", "stretch", "order_id").orderBy("seq")
    opening = [F.coalesce(c, _number(0)) for c in ("lines", "quantity", "line_key")]
    return (
        counted.withColumn("stretch", F.floor((F.col("position") - 1) / STRETCH))
        .withColumn("place", ((F.col("position") - 1) % STRETCH).cast("int"))
        .withColumn("before", F.lag("place").over(of_order))
        .withColumn("pair", F.struct(*opening, F.lit(False), _number(0)).cast(PAIR))
        .drop("__part", "position", "lines", "quantity", "line_key")
    )


def _entering(rows: DataFrame) -> DataFrame:
    """The stock that enters each stretch if the events take what ``taken`` says."""
    earlier = Window.partitionBy("product_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.coalesce(F.col("opening"), F.lit(0)).cast("long")
    # Stock never falls below zero, or below a lower opening.
    left = F.greatest(opening - F.coalesce(F.sum("net").over(earlier), F.lit(0)), F.least(opening, F.lit(0)))
    nets = rows.groupBy("product_id", "stretch").agg(F.first("stock").alias("opening"), F.sum("taken").alias("net"))
    return nets.select("product_id", "stretch", left.alias("entering"))


def settle_in_sequence(events: DataFrame) -> DataFrame:
    """Decide inserts, updates, deletions and cancellations of order lines, as if they were
    handled one by one in ``seq`` order.

    ``events``: ``product_id, order_id, seq, kind`` (one of the constants above), ``qty``,
    ``stock`` (the product's opening stock, null without a record), ``valid`` (for inserts),
    ``header_now`` (for deletions), and of the lines that the pair of order and product opens with
    ``lines`` (their number), ``quantity`` (their sum) and ``line_key`` (their id, if it is one).

    * An insert takes its quantity from stock if there is enough. The line's key is ``-seq``.
    * An update needs exactly one line, not amended before, and stock for what it adds; without
      a stock record it always passes.
    * A deletion returns the quantity of all lines of the pair; a cancellation returns nothing.

    Adds ``result`` (see ``RESULT``). ``change`` is what an accepted event takes from stock.

    Stock falls and rises again, so no running sum tells what a request finds. Each product's
    events are folded in stretches of up to ``STRETCH``, all side by side. Most products have one
    stretch and are done. Those of a larger product start from what the last pass leaves for
    them, and passes repeat until nothing changes. At least one more stretch is right after each
    pass, and as a rule nearly all: where stock is ample the sums are exact, and where it is
    short the stock soon no longer depends on where the stretch began.
    """
    guess = F.when(F.col("kind") == INSERT, F.col("qty")).otherwise(0)
    rows = stored(_in_stretches(events).withColumn("taken", F.coalesce(guess, F.lit(0)).cast("long")))
    stretch = ["product_id", "stretch"]
    event = ["place", *[c for c in rows.columns if c not in (*stretch, "place")]]
    taken = F.when(F.col("result.accepted"), F.col("result.change")).otherwise(0)
    left_by_order = F.lag("left").over(Window.partitionBy("product_id", "order_id").orderBy("stretch"))
    while True:
        stretches = rows.groupBy(*stretch).agg(F.array_sort(F.collect_list(F.struct(*event))).alias("events"))
        decided = _folded(stretches.join(_entering(rows), stretch))
        decided = stored(decided.withColumnsRenamed({"taken": "took", "pair": "met"}).withColumn("taken", taken))
        if decided.where("stretch > 0").isEmpty():
            break
        last = decided.groupBy(*stretch, "order_id").agg(F.max_by("result.after", "seq").alias("left"))
        carried = last.select(*stretch, "order_id", left_by_order.alias("carried"))
        opening = F.when(F.col("stretch") == 0, F.col("met"))
        rows = decided.join(carried, [*stretch, "order_id"]).withColumn("pair", F.coalesce("carried", opening, "met"))
        if rows.where("took != taken OR (before IS NULL AND pair != met)").isEmpty():
            break
        rows = stored(rows.drop("carried", "result", "took", "met"))
    return decided.drop("taken", "took", "met", "place", "before", "stretch")


def amend_in_sequence(requests: DataFrame) -> DataFrame:
    """Decide line amendments by product.

    Input columns: ``product_id, seq, line_id`` (the one line the request
    targets), ``old_qty``, ``req_qty`` (null keeps the old quantity, never below 1)
    and ``stock`` (opening stock, null when the product has no stock record, which
    passes every check). A request is rejected when its line was already amended
    or it raises the quantity by more than the stock left. Output: ``seq,
    accepted, stock_after, new_qty``.
    """
    events = requests.select(
        "product_id",
        F.col("line_id").alias("order_id"),
        "seq",
        F.lit(UPDATE).alias("kind"),
        F.col("req_qty").alias("qty"),
        "stock",
        F.lit(True).alias("valid"),
        F.lit(True).alias("header_now"),
        F.lit(1).alias("lines"),
        F.col("old_qty").alias("quantity"),
        F.col("line_id").alias("line_key"),
    )
    accepted, left = F.col("result.accepted"), F.col("result.seen") - F.col("result.change")
    return settle_in_sequence(events.withColumn("old_qty", F.col("quantity"))).select(
        "seq",
        accepted.alias("accepted"),
        F.when(accepted & F.col("stock").isNotNull(), left).alias("stock_after"),
        F.when(accepted, F.coalesce("qty", "old_qty")).alias("new_qty"),
    )
