"""Count, licensed count and licensed rate per group.

All of these are plain ``groupBy().agg()`` over already-filtered rows, so
Spark runs a partial HashAggregate before the shuffle: a county holding a
third of all rows costs one row per map task, not a third of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapreg.functions.numbers import rate_decimal, rate_pct

LICENSED = "LICENSED"


def licensed_flag(status: Column, accepted: tuple[str, ...] = (LICENSED,)) -> Column:
    """True on an exact match with an accepted status value."""
    if len(accepted) == 1:
        return status == F.lit(accepted[0])
    return status.isin(*accepted)


def licensing_summary(df: DataFrame, keys: list[str], status: str = "license_status",
                      accepted: tuple[str, ...] = (LICENSED,), as_decimal: bool = False) -> DataFrame:
    """total_facilities, licensed_count and compliance_rate_pct per ``keys``.

    licensed_count is 0, not null, for a group with no match; a null status
    stays in the denominator.
    """
    agg = (df.groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("total_facilities"),
                F.count_if(F.coalesce(licensed_flag(F.col(status), accepted), F.lit(False)))
                .alias("licensed_count")))
    rate = (rate_decimal if as_decimal else rate_pct)("licensed_count", "total_facilities")
    return agg.select(*keys, "total_facilities", "licensed_count", rate.alias("compliance_rate_pct"))


def order_summary(df: DataFrame, group: str = "county", measure: str = "total_facilities",
                  tie: str = "facility_type") -> DataFrame:
    """County ascending, then measure descending; ties by type, nulls last."""
    return df.orderBy(F.col(group).asc_nulls_first(), F.col(measure).desc(),
                      F.col(tie).asc_nulls_last())
