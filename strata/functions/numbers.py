"""Amount repairs, banding and percentage labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repaired_sales(sales: str | Column, qty: str | Column, price: str | Column) -> Column:
    """Line amount: ``qty * |price|`` when the raw amount is NULL, not positive or inconsistent.

    A comparison against a NULL product counts as consistent.  Reads raw values only.
    """
    s, q, p = _col(sales).cast("bigint"), _col(qty).cast("bigint"), _col(price).cast("bigint")
    expected = q * F.abs(p)
    return F.when(s.isNull() | (s <= 0) | F.coalesce(s != expected, F.lit(False)), expected).otherwise(s)


def repaired_price(sales: str | Column, qty: str | Column, price: str | Column) -> Column:
    """Unit price: raw amount / quantity (toward zero) when the raw price is NULL or not positive."""
    s, q, p = _col(sales), _col(qty), _col(price)
    return F.when(p.isNull() | (p <= 0), truncating_div(s, q).cast("int")).otherwise(p)


def truncating_div(num: str | Column, den: str | Column) -> Column:
    """Integer quotient truncated toward zero; NULL when the divisor is 0 or NULL."""
    n, d = _col(num).cast("bigint"), _col(den).cast("bigint")
    # n - n % d is an exact multiple of d (the remainder keeps n's sign), so the decimal
    # quotient is a whole number and no rounding can push it past the true value.
    exact = (n - n % d).cast("decimal(20,0)") / d.cast("decimal(20,0)")
    return F.when(d != 0, exact.cast("bigint"))


def first_match(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """The label of the first rule whose condition holds, else ``default``."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def percent_label(part: str | Column, whole: str | Column, places: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero, printed without trailing zeros, plus '%'.

    NULL when either side is NULL or ``whole`` is 0.
    """
    # decimal(20,0) operands keep 18 fractional digits, so the value is rounded only once.
    p, w = _col(part).cast("decimal(20,0)"), _col(whole).cast("decimal(20,0)")
    pct = F.round(F.try_divide(p * 100, w), places).cast(f"decimal(38,{places})").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(pct, "0+$", ""), "\\.$", "")
    return F.when(w != 0, F.concat(trimmed, F.lit("%")))


def round_half_up(c: str | Column, places: int) -> Column:
    """Rounds half away from zero on the exact decimal value, returned as double."""
    return F.round(_col(c).cast("decimal(38,10)"), places).cast("double")
