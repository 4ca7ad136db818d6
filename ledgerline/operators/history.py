"""Assignment history from a sequence of change requests.

A request names a key (a student) and a value (a subject). Requests are applied in
sequence: a key without a current row gets one; a request equal to the current
value changes nothing; any other value closes the current row and appends a new
current row. Since every applied request leaves the key's current value equal to
the request's value, "equal to the current value" is the same as "equal to the
previous request of that key". A row is appended exactly where the value differs
from the key's previous request, and only the last appended row stays valid.

No step groups a key's requests into one task, so a key holding a third of all
requests is still spread over the cluster:

1. all requests are numbered 1..n in (key, order) with a range-partitioned
   numbering; a request's predecessor is the row numbered one less, found by an
   equi-join on that unique number, and it belongs to the same key or to none;
2. the appended rows are numbered again the same way; a row's version is its
   number minus the first number of its key (a plain aggregate) plus one, and the
   valid row is the one holding its key's largest number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.relational import global_row_number


def change_history(requests: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """``key, version, value, is_valid`` from requests ``key, value, order``.

    Requests with a null value are ignored. Versions count 1, 2, ... per key in
    order of creation; ``is_valid`` is 1 on each key's last row only.
    """
    live = requests.where(F.col(value).isNotNull()).select(
        F.col(key).alias("__k"), F.col(value).alias("__v"), F.col(order).alias("__o")
    )
    numbered = global_row_number(live, ["__k", "__o"], "__pos")
    previous = numbered.select(
        (F.col("__pos") + 1).alias("__pos"), F.col("__k").alias("__pk"), F.col("__v").alias("__pv")
    )
    marked = numbered.join(previous, "__pos", "left")
    changes = marked.where(
        F.col("__pk").isNull() | ~F.col("__pk").eqNullSafe(F.col("__k")) | (F.col("__pv") != F.col("__v"))
    ).select("__k", "__v", "__o")
    renumbered = global_row_number(changes, ["__k", "__o"], "__cpos")
    bounds = renumbered.groupBy("__k").agg(
        F.min("__cpos").alias("__first"), F.max("__cpos").alias("__last")
    )
    out = renumbered.join(bounds, "__k")
    return out.select(
        F.col("__k").alias(key),
        (F.col("__cpos") - F.col("__first") + 1).cast("int").alias("version"),
        F.col("__v").alias(value),
        F.when(F.col("__cpos") == F.col("__last"), 1).otherwise(0).alias("is_valid"),
    )
