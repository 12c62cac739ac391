"""Join helpers that broadcast only a side whose size has been checked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructField, StructType, TimestampType

# A side with at most this many rows and bytes is shipped to every task; it is
# materialised on the driver first, so the limits bound driver memory too.
BROADCAST_ROW_LIMIT = 100_000
BROADCAST_BYTE_LIMIT = 64 << 20


def _bytes(field: StructField) -> Column:
    """About how many bytes a row's value of one column takes."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        value = F.to_json(F.struct(value))
    elif not isinstance(field.dataType, (StringType, BinaryType)):
        return F.lit(8)
    return F.coalesce(F.octet_length(value), F.lit(0)) + 8


def _collect_within(rows: DataFrame, max_rows: int, max_bytes: int) -> list | None:
    """All rows, or None if there are more rows or bytes than allowed; the surplus never leaves its task."""
    size = sum((_bytes(f) for f in rows.schema.fields), F.lit(0).cast("long"))
    # After the limit all rows are in one task, so the running sum moves none.
    sized = rows.limit(max_rows + 1).select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), size.alias("size"))
    so_far = F.sum("size").over(Window.orderBy(F.monotonically_increasing_id()).rowsBetween(Window.unboundedPreceding, 0))
    sized = sized.withColumn("so_far", so_far).where(F.col("so_far") - F.col("size") <= max_bytes)
    found = sized.select(F.when(F.col("so_far") <= max_bytes, F.col("row")).alias("row")).collect()
    return None if len(found) > max_rows or any(r["row"] is None for r in found) else [r["row"] for r in found]


def localize_if_small(small: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                      max_bytes: int = BROADCAST_BYTE_LIMIT) -> tuple[DataFrame, bool]:
    """Return (side, is_small).

    When ``small`` has at most ``max_rows`` rows and ``max_bytes`` bytes it is
    collected and rebuilt as a local relation, so the later join neither
    rescans its input nor guesses its size.  Otherwise the DataFrame is
    returned unchanged and the caller's join falls back to a shuffle join.
    """
    # Instants travel as epoch microseconds: a Python datetime would pass
    # through the driver's local time zone, where an hour repeated at a
    # daylight-saving change is ambiguous.
    instants = [f.name for f in small.schema.fields if isinstance(f.dataType, TimestampType)]
    plain = small.select(*[F.unix_micros(F.col(f"`{c}`")).alias(c) if c in instants else F.col(f"`{c}`")
                           for c in small.columns])
    rows = _collect_within(plain, max_rows, max_bytes)
    if rows is None:
        return small, False
    spark = small.sparkSession
    local = spark.createDataFrame(rows, plain.schema)
    return local.select(*[F.timestamp_micros(F.col(f"`{c}`")).alias(c) if c in instants else F.col(f"`{c}`")
                          for c in local.columns]), True


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only if its size is proven small."""
    side, is_small = localize_if_small(small, max_rows, max_bytes)
    if is_small:
        side = F.broadcast(side)
    return big.join(side, on, how)
