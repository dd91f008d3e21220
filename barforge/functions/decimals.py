"""Fixed-decimal rendering that rounds the exact binary value, halves away from zero.

``format_number`` rounds the exact binary value of a double, but half to
even; ``format_string`` rounds half away from zero, but from the shortest
decimal text. The two agree except on exact ties, which are the values where
``x * 2^(d+1)`` is an odd integer; there ``format_string`` is right. So 1.005
(just below 1.005 in binary) gives ``1.00``, 0.125 gives ``0.13`` and 2.675
gives ``2.67``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _is_tie(x: Column, decimals: int) -> Column:
    scaled = x * float(2 ** (decimals + 1))
    return (scaled == F.floor(scaled)) & (F.pmod(F.floor(scaled), F.lit(2)) == 1)


def fixed_decimals(x: Column, decimals: int) -> Column:
    """Text of ``x`` with exactly ``decimals`` digits, no grouping; NULL stays NULL."""
    pattern = "0." + "0" * decimals if decimals > 0 else "0"
    return F.when(_is_tie(x, decimals), F.format_string(f"%.{decimals}f", x)).otherwise(
        _format_number(x, pattern)
    )


def _format_number(x: Column, pattern: str) -> Column:
    return F.call_function("format_number", x, F.lit(pattern))


def round_exact(x: Column, decimals: int) -> Column:
    """``x`` rounded to ``decimals`` places by its exact binary value, halves away from zero."""
    return fixed_decimals(x, decimals).cast("double")
