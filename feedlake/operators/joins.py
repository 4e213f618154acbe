"""Join strategy selection for tables whose size is only known at runtime."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Within both limits, a broadcast table uses a few tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 2**25

_OF_ANY_LENGTH = ("string", "binary", "array", "map", "struct")


def _variable_width_bytes(rows: DataFrame) -> Column:
    """Estimate the bytes in a row's variable-width columns, measuring nested types as strings."""
    columns = (
        rows[name] for name, dtype in rows.dtypes if dtype.startswith(_OF_ANY_LENGTH)
    )
    lengths = (
        F.zeroifnull(F.octet_length(column.cast("string"))) for column in columns
    )
    return sum(lengths, F.lit(0).cast("long"))


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Measure a materialized table and broadcast it if it is within the row and byte limits.

    Larger tables fall back to a shuffle join, where Spark splits skewed partitions.
    """
    n_rows, n_bytes = rows.agg(
        F.count("*"), F.zeroifnull(F.sum(_variable_width_bytes(rows)))
    ).first()
    is_small = n_rows <= MAX_BROADCAST_ROWS and n_bytes <= MAX_BROADCAST_BYTES
    return F.broadcast(rows) if is_small else rows
