"""Slowly changing dimensions (types 0, 1, 2, 3, 4 and 6) from staged batches.

Staged rows arrive in batches (one ``batch`` value per load, applied in ascending
order). :func:`latest_per_batch` first reduces every batch to one row per key.

Every type is then a function of each key's sequence of batch rows:

* a row *changes* a key when a tracked attribute differs null-safely from the
  key's current row, and after any row the current attributes equal that row's
  (a change copies them, a non-change means they were equal already); so a row
  changes its key exactly when it differs from the key's **previous batch row**;
* that turns every merge into ``lag``/``lead`` over each key's batch rows, one
  pass for any number of batches. A key's window holds one row per batch, so its
  size is bounded by the number of loads, never by the number of staged rows.

The ``merge_*`` functions apply new batches to a stored dimension: its current row of each
key that the batches touch comes before them in the key's sequence, so earlier batches
are not needed again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _differs(cols: Sequence[str], prefix: str = "__prev_") -> Column:
    """Null-safe "any tracked attribute differs from the previous row"."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(c).eqNullSafe(F.col(prefix + c))
    return cond


def latest_per_batch(
    staged: DataFrame, key: str, batch: str, order: Sequence[str]
) -> DataFrame:
    """One row per (key, batch): the greatest by ``order`` (nulls first), so exact
    repeats count once and ties are settled deterministically.

    Rows are clustered on ``key`` first, so this reduction and the per-key windows
    that follow share one shuffle. A key's rows are bounded by its re-sends per
    batch, not by the table size.
    """
    others = [c for c in staged.columns if c not in (key, batch)]
    ranked = list(order) + [c for c in others if c not in order]
    best = staged.repartition(key).groupBy(key, batch).agg(F.max(F.struct(*ranked)).alias("__best"))
    return best.select(key, batch, *[F.col(f"__best.{c}").alias(c) for c in ranked]).select(
        staged.columns
    )


def _with_previous(daily: DataFrame, key: str, batch: str, cols: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(key).orderBy(batch)
    out = daily.withColumn("__first", F.row_number().over(w) == 1)
    for c in cols:
        out = out.withColumn("__prev_" + c, F.lag(c).over(w))
    return out


def type0(daily: DataFrame, key: str, batch: str, attrs: Sequence[str]) -> DataFrame:
    """Each key keeps the row of the first batch it appears in."""
    first = daily.groupBy(key).agg(F.min(F.struct(batch, *attrs)).alias("__r"))
    return first.select(key, *[F.col(f"__r.{c}").alias(c) for c in attrs])


def type1(daily: DataFrame, key: str, batch: str, attrs: Sequence[str]) -> DataFrame:
    """Each key holds the row of its last batch, overwritten unconditionally."""
    last = daily.groupBy(key).agg(F.max(F.struct(batch, *attrs)).alias("__r"))
    return last.select(key, *[F.col(f"__r.{c}").alias(c) for c in attrs])


def type2(
    daily: DataFrame,
    key: str,
    batch: str,
    tracked: Sequence[str],
    previous_of: str | None = None,
) -> DataFrame:
    """Versioned rows: ``key, version, tracked..., start_date, end_date,
    current_flag`` and, with ``previous_of``, ``previous_<attr>`` holding that
    attribute of the version each row replaced (type 6).

    A changing row closes the current version at its batch date and opens the
    next one; intervals are half-open ``[start_date, end_date)``.
    """
    tracked = list(tracked)
    marked = _with_previous(daily, key, batch, tracked)
    changes = marked.where(F.col("__first") | _differs(tracked))
    w = Window.partitionBy(key).orderBy(batch)
    versions = changes.select(
        key,
        F.row_number().over(w).cast("int").alias("version"),
        *tracked,
        *([F.lag(previous_of).over(w).alias("previous_" + previous_of)] if previous_of else []),
        F.col(batch).alias("start_date"),
        F.lead(batch).over(w).alias("end_date"),
    )
    return versions.withColumn(
        "current_flag", F.when(F.col("end_date").isNull(), 1).otherwise(0)
    )


def type3(
    daily: DataFrame, key: str, batch: str, attrs: Sequence[str], tracked: str, stamp: str
) -> DataFrame:
    """Current and previous value of one attribute.

    The first row sets every attribute. A later row whose ``tracked`` value differs
    null-safely moves the old value to ``previous_<tracked>`` and sets ``tracked``
    and ``stamp`` from the row; other attributes keep their first values. A first row may
    bring a ``previous_<tracked>`` of its own, which stays until the value moves.
    """
    prev = "previous_" + tracked
    earlier = F.col(prev) if prev in daily.columns else F.lit(None)
    marked = _with_previous(daily, key, batch, [tracked])
    firsts = marked.where("__first").select(key, *attrs, earlier.alias("__earlier"))
    moves = marked.where(~F.col("__first") & _differs([tracked])).groupBy(key).agg(
        F.max(F.struct(batch, tracked, "__prev_" + tracked, stamp)).alias("__m")
    )
    out = firsts.join(moves, key, "left")
    cols = []
    for c in attrs:
        if c == tracked:
            cols.append(F.when(F.col("__m").isNull(), F.col(c)).otherwise(F.col(f"__m.{c}")).alias(c))
            before = F.when(F.col("__m").isNull(), F.col("__earlier"))
            cols.append(before.otherwise(F.col(f"__m.__prev_{c}")).alias(prev))
        elif c == stamp:
            cols.append(F.when(F.col("__m").isNull(), F.col(c)).otherwise(F.col(f"__m.{c}")).alias(c))
        else:
            cols.append(F.col(c))
    return out.select(key, *cols)


def type4(
    daily: DataFrame, key: str, batch: str, attrs: Sequence[str], tracked: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """A type 1 current table plus a history of the rows each change replaced,
    with their old values and ``replaced_on`` = the replacing batch."""
    current = type1(daily, key, batch, attrs)
    marked = _with_previous(daily, key, batch, list(attrs))
    history = marked.where(~F.col("__first") & _differs(list(tracked))).select(
        key, F.col(batch).alias("replaced_on"), *[F.col("__prev_" + c).alias(c) for c in attrs]
    )
    return current, history


def _stored_first(stored: DataFrame, daily: DataFrame, key: str, batch: str) -> DataFrame:
    """The new rows, preceded by the stored rows of their keys, which carry no batch."""
    touched = stored.join(daily.select(key).distinct(), key, "left_semi")
    no_batch = F.lit(None).cast(daily.schema[batch].dataType)
    return touched.withColumn(batch, no_batch).unionByName(daily, allowMissingColumns=True)


def _replaced(stored: DataFrame, merged: DataFrame, key: str) -> DataFrame:
    """``stored`` with the rows of all keys in ``merged`` exchanged."""
    return stored.join(merged.select(key), key, "left_anti").unionByName(merged.select(stored.columns))


def merge_type0(dim: DataFrame, daily: DataFrame, key: str, batch: str, attrs: Sequence[str]) -> DataFrame:
    """Add the keys that the dimension lacks."""
    unknown = daily.join(dim.select(key), key, "left_anti")
    return dim.unionByName(type0(unknown, key, batch, attrs))


def merge_type1(dim: DataFrame, daily: DataFrame, key: str, batch: str, attrs: Sequence[str]) -> DataFrame:
    """Overwrite or add every key of the new batches."""
    return _replaced(dim, type1(daily, key, batch, attrs), key)


def merge_type3(
    dim: DataFrame, daily: DataFrame, key: str, batch: str, attrs: Sequence[str], tracked: str, stamp: str
) -> DataFrame:
    """Move the tracked attribute's value where the new batches change it; add new keys."""
    rows = _stored_first(dim, daily, key, batch)
    return _replaced(dim, type3(rows, key, batch, attrs, tracked, stamp), key)


def merge_type4(
    current: DataFrame,
    history: DataFrame,
    daily: DataFrame,
    key: str,
    batch: str,
    attrs: Sequence[str],
    tracked: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """The new current table, and the history with the rows that the new batches replaced."""
    _, replaced = type4(_stored_first(current, daily, key, batch), key, batch, attrs, tracked)
    return merge_type1(current, daily, key, batch, attrs), history.unionByName(replaced)


def merge_type2(
    dim: DataFrame,
    daily: DataFrame,
    key: str,
    batch: str,
    tracked: Sequence[str],
    previous_of: str | None = None,
) -> DataFrame:
    """Apply batch rows newer than the dimension to an existing type 2 dimension (type 6
    with ``previous_of``).

    Keys the new rows do not touch pass through unchanged. For touched keys the
    current version seeds the replay: it is re-derived together with the new rows,
    so a change closes it at the new batch date and versions continue from it.
    Closed history is never rewritten; reloading a batch already applied changes
    nothing because its rows equal the current version.
    """
    tracked = list(tracked)
    touched = daily.select(key).distinct()
    seeds = dim.where(F.col("current_flag") == 1).join(touched, key, "left_semi")
    begun = seeds.select(
        key,
        F.col("start_date").alias("__loaded"),
        (F.col("version") - 1).alias("__offset"),
        *([F.col("previous_" + previous_of).alias("__earlier")] if previous_of else []),
    )
    fresh = daily.join(begun.select(key, "__loaded"), key, "left").where(
        F.col("__loaded").isNull() | (F.col(batch) > F.col("__loaded"))
    )
    rows = seeds.select(key, *tracked, F.col("start_date").alias(batch)).unionByName(
        fresh.select(key, *tracked, batch)
    )
    replayed = type2(rows, key, batch, tracked, previous_of).join(begun, key, "left")
    if previous_of:
        name = "previous_" + previous_of
        seeded = F.col("start_date") == F.col("__loaded")
        replayed = replayed.withColumn(name, F.when(seeded, F.col("__earlier")).otherwise(F.col(name)))
    version = F.col("version") + F.coalesce("__offset", F.lit(0))
    replayed = replayed.withColumn("version", version.cast("int"))
    kept = dim.join(touched, key, "left_anti").unionByName(
        dim.join(touched, key, "left_semi").where(F.col("current_flag") == 0)
    )
    return kept.unionByName(replayed.select(dim.columns))


def merge_counts(
    current: DataFrame, daily: DataFrame, key: str, batch: str, tracked: Sequence[str], moved: str
) -> DataFrame:
    """What each new batch does to the stored type 1 rows ``current``: keys staged, keys
    inserted, keys changed in any tracked attribute, and keys changed in ``moved``."""
    rows = _stored_first(current, daily, key, batch)
    marked = _with_previous(rows, key, batch, list(tracked)).where(F.col(batch).isNotNull())
    return marked.groupBy(batch).agg(
        F.count(F.lit(1)).alias("staged"),
        F.count_if("__first").alias("inserted"),
        F.count_if(~F.col("__first") & _differs(tracked)).alias("changed"),
        F.count_if(~F.col("__first") & _differs([moved])).alias("moved"),
    )
