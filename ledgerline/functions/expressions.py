"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- text matching


def ci_contains(text: ColumnOrName, fragment: str) -> Column:
    """True when ``text`` contains ``fragment`` ignoring case (Unicode lower case).

    The fragment is matched literally, so ``%`` and ``_`` in it are plain characters.
    """
    return F.lower(_col(text)).contains(F.lower(F.lit(fragment)))


def ci_startswith(text: ColumnOrName, prefix: str) -> Column:
    """True when ``text`` starts with ``prefix`` ignoring case."""
    return F.lower(_col(text)).startswith(F.lower(F.lit(prefix)))


def ci_endswith(text: ColumnOrName, suffix: str) -> Column:
    """True when ``text`` ends with ``suffix`` ignoring case; blanks are characters."""
    return F.lower(_col(text)).endswith(F.lower(F.lit(suffix)))


# ---------------------------------------------------------------- numbers


def truncating_average(name: str) -> Column:
    """Integer average that truncates toward zero, as integer ``AVG`` does in some
    databases: the sum of the non-null values of column ``name`` divided by their
    count with integral division (``div``), so no floating point is involved.

    Null when every value is null. Use it inside ``agg``.
    """
    q = f"`{name}`"
    return F.expr(f"CAST(sum(CAST({q} AS BIGINT)) div count({q}) AS INT)")


def code_number(code: ColumnOrName, prefix_length: int = 3) -> Column:
    """The integer formed by ``code`` after its first ``prefix_length`` characters,
    or null when that text is not a plain run of ASCII digits."""
    tail = F.substring(_col(code), prefix_length + 1, 1 << 30)
    return F.when(tail.rlike("^[0-9]+$"), tail.try_cast("long"))


def exact_line_amount(
    qty: ColumnOrName, unit_price: ColumnOrName, discount: ColumnOrName | None = None
) -> Column:
    """``qty * unit_price * (1 - discount)`` in exact decimal arithmetic.

    The operands are widened just enough that Spark never rounds: an int quantity is
    decimal(10,0), a decimal(19,4) price gives decimal(30,4) and a decimal(5,4)
    discount gives a factor of decimal(6,4), so the product is decimal(37,8),
    returned as decimal(38,8). Null when any operand is null. Without ``discount`` the
    gross amount is returned as decimal(30,4).
    """
    gross = _col(qty).cast(DecimalType(10, 0)) * _col(unit_price).cast(DecimalType(19, 4))
    if discount is None:
        return gross.cast(DecimalType(30, 4))
    factor = (F.lit(1).cast(DecimalType(1, 0)) - _col(discount).cast(DecimalType(5, 4))).cast(
        DecimalType(6, 4)
    )
    return (gross * factor).cast(DecimalType(38, 8))


# ---------------------------------------------------------------- dates


def format_date_mdy(ts: ColumnOrName) -> Column:
    """Calendar date as ``MM/dd/yyyy`` text (``11/21/2006``)."""
    return F.date_format(F.to_date(_col(ts)), "MM/dd/yyyy")


def format_date_ymd(ts: ColumnOrName) -> Column:
    """Calendar date as compact ``yyyyMMdd`` text (``20061121``)."""
    return F.date_format(F.to_date(_col(ts)), "yyyyMMdd")


def midnight(day: str) -> Column:
    """A ``yyyy-mm-dd`` date literal as a timestamp at its midnight."""
    return F.lit(day).cast("date").cast("timestamp_ntz")


# ---------------------------------------------------------------- hierarchy paths


def path_ancestor(path: ColumnOrName, n: int = 1) -> Column:
    """The path of the ``n``-th ancestor of a tree node stored as its path of child
    numbers from the root; null above the root or for a null path."""
    p = _col(path)
    return F.when(F.size(p) >= n, F.slice(p, 1, F.size(p) - n))


def path_depth(path: ColumnOrName) -> Column:
    """Depth of a node stored as a path: the root ``[]`` has depth 0."""
    return F.size(_col(path))
