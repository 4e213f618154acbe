"""Helpers for expanding numeric and date ranges into rows."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.epoch import floor_div

CHUNK_SIZE = 10_000


def split_range_into_chunks(df: DataFrame, first: Column, last: Column) -> DataFrame:
    """Explode each row into one row per `chunk` that overlaps the range [`first`, `last`].

    Chunk boundaries are the same for all rows. Repartitioning by `chunk` before `explode_chunks`
    therefore co-locates equal numbers and spreads a large range over many tasks.
    """
    chunk_ids = F.sequence(
        floor_div("_first", CHUNK_SIZE), floor_div("_last", CHUNK_SIZE)
    )
    return (
        df.withColumns({"_first": first.cast("bigint"), "_last": last.cast("bigint")})
        .filter("_first <= _last")
        .withColumn("chunk", F.explode(chunk_ids))
    )


def explode_chunks(chunks: DataFrame, name: str) -> DataFrame:
    """Explode `split_range_into_chunks` output into one row per in-range number, as `name`."""
    start = F.col("chunk") * CHUNK_SIZE
    numbers = F.sequence(
        F.greatest("_first", start), F.least("_last", start + (CHUNK_SIZE - 1))
    )
    return chunks.withColumn(name, F.explode(numbers)).drop("_first", "_last")


def explode_range(df: DataFrame, name: str, first: Column, last: Column) -> DataFrame:
    """Explode each row into one row per number in [`first`, `last`], as column `name`.

    Rows with an empty range are dropped. Ranges are chunked first to avoid building large arrays.
    """
    return explode_chunks(split_range_into_chunks(df, first, last), name).drop("chunk")


def date_span(df: DataFrame) -> tuple[date, date]:
    """Return the min and max `date`. For empty input, where any range works, both are the epoch."""
    min_date, max_date = df.agg(F.min("date"), F.max("date")).first()
    return (date(1970, 1, 1),) * 2 if min_date is None else (min_date, max_date)
