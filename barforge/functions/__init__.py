"""Scalar column functions: strict parsing, safe division, time and decimal formatting."""

from barforge.functions.decimals import fixed_decimals, round_exact
from barforge.functions.numeric import finite_or_null, parse_number, safe_divide, strip_space
from barforge.functions.timefmt import epoch_seconds, instant_in_range, timestamp_text, utc_date

__all__ = [
    "epoch_seconds",
    "finite_or_null",
    "fixed_decimals",
    "instant_in_range",
    "parse_number",
    "round_exact",
    "safe_divide",
    "strip_space",
    "timestamp_text",
    "utc_date",
]
