"""Exact numeric helpers: rounding of integer ratios and decimal-to-text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WIDE = T.DecimalType(38, 0)


def round_ratio(num: Column, den: Column, places: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, exactly.

    ``num`` and ``den`` are integral (``den > 0``). Spark's decimal division
    keeps only a bounded number of digits and would round twice; here the
    quotient is formed with integer division on 38-digit decimals instead:
    ``sign(num) * floor((2|num| 10^p + den) / (2 den)) / 10^p``.
    """
    scale = 10 ** places
    n = num.cast(WIDE)
    d = den.cast(WIDE)
    a = F.abs(n) * F.lit(2 * scale).cast(WIDE) + d
    b = d * F.lit(2).cast(WIDE)
    # floor(a / b) without a rounded decimal quotient: subtract the remainder
    # first, so the division below is exact
    q = ((a - F.pmod(a, b)) / b).cast(WIDE)
    signed = F.when(n < 0, -q).otherwise(q)
    return (signed / F.lit(scale).cast(WIDE)).cast(T.DecimalType(38, places))


def round_half_away(value: Column, places: int = 0) -> Column:
    """Round a decimal half away from zero (Spark's ``round`` is HALF_UP,
    which is the same rule)."""
    return F.round(value, places)


def shortest_decimal_text(value: Column) -> Column:
    """Text of a 2-place decimal without trailing zeros or a leading zero
    before the point: 3000.00 -> '3000', 12.50 -> '12.5', 0.50 -> '.5',
    -0.50 -> '-.5'. NULL stays NULL."""
    text = value.cast(T.DecimalType(38, 2)).cast("string")
    text = F.regexp_replace(text, r"[.]?0{1,2}$", "")
    return F.regexp_replace(text, r"^(-?)0[.]", "$1.")
