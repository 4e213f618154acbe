"""Skew-resistant running totals, lag/lead lookups and consecutive runs over ordered rows.

A plain window sends all rows of a key to one task. Here a key's rows are split into blocks by the
order column. Each block is aggregated, the small table of block summaries supplies the carry-over
from preceding and following blocks, and the windows are then evaluated per block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.epoch import DAY, floor_div


@dataclass(frozen=True)
class Scan:
    """A cumulative aggregate of `value` over the rows preceding or following the current row."""

    value: Column | str
    running: Callable[[str], Column]
    of_block: Callable[[str, str], Column]
    inclusive: bool = True
    backward: bool = False

    def over(
        self, name: str, keys: Sequence[str], order: Sequence[str], inclusive: bool
    ) -> Column:
        direction = F.desc if self.backward else F.asc
        window = (
            Window.partitionBy(*keys)
            .orderBy(*map(direction, order))
            .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        )
        return self.running(name).over(window)


def _last_non_null(name: str) -> Column:
    return F.last(name, ignorenulls=True)


def _last_of_block(name: str, order: str) -> Column:
    return F.max_by(name, F.when(F.isnotnull(name), F.col(order)))


def _first_of_block(name: str, order: str) -> Column:
    return F.min_by(name, F.when(F.isnotnull(name), F.col(order)))


def running_sum(value: Column | str) -> Scan:
    """Build a scan for the sum up to and including the current row."""
    return Scan(value, F.sum, lambda name, _order: F.sum(name))


def remaining_sum(value: Column | str) -> Scan:
    """Build a scan for the sum of the current row and all following rows."""
    return Scan(value, F.sum, lambda name, _order: F.sum(name), backward=True)


def running_max(value: Column | str) -> Scan:
    """Build a scan for the maximum up to and including the current row."""
    return Scan(value, F.max, lambda name, _order: F.max(name))


def forward_fill(value: Column | str) -> Scan:
    """Build a scan for the last non-null value up to and including the current row."""
    return Scan(value, _last_non_null, _last_of_block)


def previous_non_null(value: Column | str) -> Scan:
    """Build a scan for the last non-null value before the current row."""
    return Scan(value, _last_non_null, _last_of_block, inclusive=False)


def next_non_null(value: Column | str) -> Scan:
    """Build a scan for the first non-null value after the current row."""
    return Scan(value, _last_non_null, _first_of_block, inclusive=False, backward=True)


def scan_in_order(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    block_width: int = DAY,
    **scans: Scan
) -> DataFrame:
    """Add a column for each named scan, computed per key and ordered by the integer column `order`.

    `order` must be unique within a key, which callers ensure by aggregating first. Each window
    partition then has at most `block_width` rows, or one row per block of a key.
    """
    scan_inputs = {
        name: F.col(scan.value) if isinstance(scan.value, str) else scan.value
        for name, scan in scans.items()
    }
    blocks = rows.withColumns({**scan_inputs, "_block": floor_div(order, block_width)})
    # Reference every column in the summaries so that both uses of `rows` share one shuffle.
    other_cols = [name for name in rows.columns if name not in (*keys, *scans)]
    summaries = blocks.groupBy(*keys, "_block").agg(
        *(scan.of_block(name, order).alias(name) for name, scan in scans.items()),
        *(F.first(name).alias(name) for name in other_cols),
    )
    # The carry-over from other blocks is added as an extra row at the start or end of each block.
    sides = sorted({1 if scan.backward else -1 for scan in scans.values()})
    carry_rows = summaries.withColumns(
        {
            name: scan.over(name, keys, ["_block"], inclusive=False)
            for name, scan in scans.items()
        }
    ).withColumn("_side", F.explode(F.lit(sides)))
    block_scans = {
        name: scan.over(name, [*keys, "_block"], ["_side", order], scan.inclusive)
        for name, scan in scans.items()
    }
    return (
        blocks.withColumn("_side", F.lit(0))
        .unionByName(carry_rows.dropna(how="all", subset=list(scans)))
        .withColumns(block_scans)
        .filter("_side = 0")
        .drop("_block", "_side")
    )


def find_gaps(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    min_gap: int,
    block_width: int = DAY,
) -> DataFrame:
    """Return rows at least `min_gap` after their key's previous timestamp, added as `gap_start`."""
    lagged = scan_in_order(
        df, keys, time_col, block_width, gap_start=previous_non_null(time_col)
    )
    return lagged.filter(F.col(time_col).cast("bigint") - F.col("gap_start") >= min_gap)


def collapse_consecutive_runs(
    rows: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Collapse a key's consecutive rows with the same non-null `value_col` into one row per run.

    `time_col` must be in seconds and unique within a key. Returns the keys, the value,
    `first_time`, `last_time`, `n_rows` and `next_time`, the start of the key's next run.
    """
    with_neighbours = scan_in_order(
        rows.select(
            *keys, value_col, F.col(time_col).cast("bigint").alias("last_time")
        ),
        keys,
        "last_time",
        _before=previous_non_null(value_col),
        _after=next_non_null(value_col),
        _place=running_sum(F.lit(1)),
        next_time=next_non_null("last_time"),
    )
    is_run_start = ~F.col(value_col).eqNullSafe(F.col("_before"))
    is_run_end = ~F.col(value_col).eqNullSafe(F.col("_after"))
    boundaries = scan_in_order(
        with_neighbours.filter(is_run_start | is_run_end),
        keys,
        "last_time",
        first_time=forward_fill(F.when(is_run_start, F.col("last_time"))),
        _first_place=forward_fill(F.when(is_run_start, F.col("_place"))),
    )
    n_rows = (F.col("_place") - F.col("_first_place") + 1).alias("n_rows")
    return boundaries.filter(is_run_end).select(
        *keys, value_col, "first_time", "last_time", n_rows, "next_time"
    )
