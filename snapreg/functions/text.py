"""Text normalisation expressions, all JVM-side built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that the warehouse loader reads as missing (the default
# missing-value tokens of the pandas CSV reader), compared exactly.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Leading or trailing Unicode white space (tabs, no-break spaces, ...).
_SURROUNDING_WS = r"(?U)^\s+|\s+$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 spaces only."""
    return F.trim(col(c))


def strip_white(c) -> Column:
    """Remove all leading and trailing Unicode white space."""
    return F.regexp_replace(col(c), _SURROUNDING_WS, "")


def county_key(c) -> Column:
    """Join key of the cleaning rules: lower-cased, U+0020 spaces trimmed."""
    return trim_spaces(F.lower(col(c)))


def county_key_strict(c) -> Column:
    """Join key of the map: lower-cased, all surrounding white space removed."""
    return strip_white(F.lower(col(c)))


def upper_status(c) -> Column:
    """Status upper-cased without trimming."""
    return F.upper(col(c))


def null_token_to_null(c) -> Column:
    """Null when the value equals one of NULL_TOKENS exactly."""
    c = col(c)
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def is_missing(c) -> Column:
    """True when null or a null token."""
    c = col(c)
    return c.isNull() | c.isin(*NULL_TOKENS)


def normalize_header(name: str) -> str:
    """Header rule: strip, lower-case, space and '-' to '_', drop '(' and ')'."""
    out = name.strip().lower().replace(" ", "_").replace("-", "_")
    return out.replace("(", "").replace(")", "")


def normalize_header_col(c) -> Column:
    """normalize_header as a column expression (for headers held in data)."""
    c = strip_white(col(c))
    c = F.lower(c)
    c = F.translate(c, " -", "__")
    return F.regexp_replace(c, r"[()]", "")


def normalized_names(names: list[str]) -> list[str]:
    """Normalise every header name and raise when two of them collide."""
    out = [normalize_header(n) for n in names]
    seen: dict[str, str] = {}
    for raw, norm in zip(names, out):
        if norm in seen:
            raise ValueError(f"header names {seen[norm]!r} and {raw!r} both normalise to {norm!r}")
        seen[norm] = raw
    return out

