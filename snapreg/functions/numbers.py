"""Number parsing and rounding expressions, all JVM-side built-ins.

Rates use exact integer arithmetic so that rounding is half-up (half away
from zero for the non-negative counts used here):
round(k * 100 / n, 2) == ((20000 * k + n) div (2 * n)) / 100.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapreg.functions.text import col, strip_white

# Optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"
# Optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def parse_decimal(c, dtype: str = "float") -> Column:
    """Text read as a decimal number after stripping white space, else null.

    The pattern guard rejects text a plain cast would still accept
    ('Infinity', '1f', hexadecimal floats); '1,200' and 'N/A' fail too.
    """
    s = strip_white(col(c))
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast(dtype))


def parse_integer(c, dtype: str = "bigint") -> Column:
    """Text read as an integer after stripping white space, else null."""
    s = strip_white(col(c))
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast(dtype))


def _rounded_ratio(part: str, whole: str, places: int) -> Column:
    scale = 10 ** places
    return F.expr(
        f"CASE WHEN `{whole}` = 0 THEN NULL ELSE "
        f"(CAST(`{part}` AS BIGINT) * {200 * scale} + CAST(`{whole}` AS BIGINT)) "
        f"div (CAST(`{whole}` AS BIGINT) * 2) END")


def rate_pct(part: str, whole: str, places: int = 2) -> Column:
    """part * 100 / whole, rounded half-up to ``places``, as a double.

    ``part`` and ``whole`` name integer columns; null when whole is 0.
    """
    return _rounded_ratio(part, whole, places).cast("double") / F.lit(float(10 ** places))


def rate_decimal(part: str, whole: str, places: int = 2, precision: int = 5) -> Column:
    """rate_pct as decimal(precision, places)."""
    q = _rounded_ratio(part, whole, places).cast("decimal(20,0)")
    return (q / F.lit(10 ** places)).cast(f"decimal({precision},{places})")
