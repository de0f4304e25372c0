"""Column expressions shared by the reports, all built from Spark built-ins.

They stay JVM-side and inside whole-stage codegen; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.schema import LINE_AMOUNT, TOTAL

INTEGRAL = T.DecimalType(38, 0)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def full_name(first: Column | str = "first_name", last: Column | str = "last_name") -> Column:
    """First name, a space, last name; a NULL part reads as empty text."""
    return F.concat(F.coalesce(_c(first), F.lit("")), F.lit(" "), F.coalesce(_c(last), F.lit("")))


def line_amount(quantity: Column | str, price: Column | str) -> Column:
    """Quantity times unit price as decimal(18,2); NULL when either factor is NULL."""
    return (_c(quantity).cast(T.DecimalType(10, 0)) * _c(price)).cast(LINE_AMOUNT)


def money(col: Column | str) -> Column:
    """A summed amount in the reports' output type, decimal(38,2)."""
    return _c(col).cast(TOTAL)


def _lit(value: int) -> Column:
    return F.lit(value).cast(INTEGRAL)


def _scaled(col: Column, scale: int) -> Column:
    """An exact decimal with at most ``scale`` fraction digits as an integer: col * 10^scale."""
    return (col.cast(T.DecimalType(38, scale)) * _lit(10**scale)).cast(INTEGRAL)


def _floor_div(p: Column, q: Column) -> Column:
    """floor(p / q) for integral decimals p >= 0, q > 0, exactly.

    Decimal division rounds its quotient at a fixed scale, so ``floor`` of it
    can be one too high; one exact multiplication corrects that.
    """
    k = F.floor(p / q).cast(INTEGRAL)
    return F.when(k * q > p, k - _lit(1)).otherwise(k)


def ratio_half_up(num: Column | str, den: Column | str, scale: int = 2, num_scale: int = 2,
                  den_scale: int = 2, times: int = 1) -> Column:
    """Exact ``times * num / den`` rounded half away from zero to ``scale`` decimals.

    ``num_scale`` and ``den_scale`` bound the fraction digits of the operands
    (exact decimals or integers). Rounding a decimal quotient computed at
    Spark's fixed division scale could round twice; here the quotient becomes a
    ratio of integers P / Q and is rounded once: k = floor(P / Q), plus one
    when the remainder is at least half of Q. NULL when either side is NULL or
    the denominator is zero. The result type is decimal(38, scale).
    """
    p = _scaled(_c(num), num_scale) * _lit(times * 10 ** (scale + den_scale))
    q = _scaled(_c(den), den_scale) * _lit(10**num_scale)
    p_abs, q_abs = F.abs(p), F.abs(q)
    k = _floor_div(p_abs, q_abs)
    rounded = F.when((p_abs - k * q_abs) * _lit(2) >= q_abs, k + _lit(1)).otherwise(k)
    signed = F.when((p < 0) != (q < 0), -rounded).otherwise(rounded)
    result = (signed.cast(T.DecimalType(38, 0)) / _lit(10**scale)).cast(T.DecimalType(38, scale))
    return F.when(q == 0, F.lit(None).cast(T.DecimalType(38, scale))).otherwise(result)


def round_half_up(col: Column | str, scale: int = 2) -> Column:
    """Round an exact decimal half away from zero (Spark's ``round`` on decimals)."""
    return F.round(_c(col), scale).cast(T.DecimalType(38, scale))


def days_between(end: Column | str, start: Column | str) -> Column:
    """Whole days from ``start`` to ``end``; negative when ``end`` is earlier."""
    return F.datediff(_c(end), _c(start)).cast(T.IntegerType())


def as_date(value) -> Column:
    """A date literal from ``datetime.date`` or ISO text."""
    return F.to_date(F.lit(str(value)))
