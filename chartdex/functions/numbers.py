"""Numbers as text with exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Fractions are counted in units of 2 ** -62, which holds every double's fraction from a thousandth on.
_UNIT_BITS = 62


def fixed_text(value: Column, places: int) -> Column:
    """A number with ``places`` decimals, rounding the stored double's exact value with halves up.

    Spark's own rounding works on the shortest decimal text of a double and so
    turns 1.005, stored slightly lower, into 1.01; here it is 1.00. Below zero
    the rounding is that of the positive number. Valid up to 10 ** 15.
    """
    size, scale = F.abs(value), F.lit(10 ** places).cast("bigint")
    units = ((size - F.floor(size)) * F.lit(2.0 ** _UNIT_BITS)).cast("bigint")
    half, low_bits = _UNIT_BITS // 2, (1 << _UNIT_BITS // 2) - 1
    # (units * scale + 1/2) in whole steps, in two halves because the product is wider than a long.
    low = F.shiftright(units.bitwiseAND(F.lit(low_bits)) * scale, half)
    steps = F.shiftright(F.shiftright(units, half) * scale + F.lit(1 << half - 1) + low, half)
    text = (F.floor(size).cast("bigint") * scale + steps).cast("string")
    if places:
        text = F.lpad(text, F.greatest(F.length(text), F.lit(places + 1)), F.lit("0"))
        text = F.concat(F.substr(text, F.lit(1), F.length(text) - places), F.lit("."), F.right(text, F.lit(places)))
    return F.concat(F.when(value < 0, F.lit("-")).otherwise(F.lit("")), text)


def short_text(value: Column) -> Column:
    """A number in thousands (K), millions (M) or thousand millions (B) with two decimals; smaller ones whole."""
    out = fixed_text(value, 0)
    for unit, letter in ((1e3, "K"), (1e6, "M"), (1e9, "B")):
        out = F.when(value >= unit, F.concat(fixed_text(value / F.lit(unit), 2), F.lit(letter))).otherwise(out)
    return out
