import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedlake.operators import ordered
from feedlake.operators.ranges import explode_range
from tests.comparing import assert_same_rows, final_plan

SCHEMA = "key int, time bigint, value int"


def random_rows(values, time_bound):
    rng = random.Random(3)
    return [
        (key, time, rng.choice(values))
        for key, n_rows in ((None, 30), (1, 150), (2, 1))
        for time in sorted(rng.sample(range(-time_bound, time_bound), n_rows))
    ]


@pytest.mark.parametrize("block_width", [1, 7, 10_000])
def test_scans_match_window_functions_for_any_block_width(spark, block_width):
    df = spark.createDataFrame(random_rows([None, None, None, -2, 1, 5], 100), SCHEMA)
    result = ordered.scan_in_order(
        df,
        ["key"],
        "time",
        block_width,
        total=ordered.running_sum("value"),
        rest=ordered.remaining_sum("value"),
        peak=ordered.running_max("value"),
        latest=ordered.forward_fill("value"),
        previous=ordered.previous_non_null("value"),
        following=ordered.next_non_null("value"),
    )
    window = Window.partitionBy("key").orderBy("time")
    expected = df.select(
        "*",
        F.sum("value").over(window),
        F.sum("value").over(window.rowsBetween(0, Window.unboundedFollowing)),
        F.max("value").over(window),
        F.last("value", True).over(window),
        F.last("value", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.first("value", True).over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    assert_same_rows(result, expected)


def test_scan_computes_input_once(spark):
    time = (F.col("id") % 300).alias("time")
    per_second_df = spark.range(1000).groupBy(time).agg(F.sum("id"), F.max("id"))
    result = ordered.scan_in_order(
        per_second_df.toDF("time", "total", "other"),
        [],
        "time",
        10,
        so_far=ordered.running_sum("total"),
    )
    plan = final_plan(result)
    assert plan.count("Range (") == 1 and "ReusedExchange" in plan


def test_consecutive_runs_span_day_boundaries(spark):
    rows = random_rows([1, 1, 1, 1, 2], 20 * 86400)
    expected = []
    for key, key_rows in groupby(rows, lambda row: row[0]):
        runs = [list(run) for _, run in groupby(key_rows, lambda row: row[2])]
        next_times = [run[0][1] for run in runs[1:]] + [None]
        for run, next_time in zip(runs, next_times, strict=True):
            expected.append(
                (key, run[0][2], run[0][1], run[-1][1], len(run), next_time)
            )
    result = ordered.collapse_consecutive_runs(
        spark.createDataFrame(rows, SCHEMA), ["key"], "time", "value"
    )
    assert_same_rows(result, expected)


def test_explode_range_emits_each_value_once_and_skips_empty_ranges(spark):
    bounds_df = spark.sql(
        "VALUES (-3, 25000), (7, 7), (2, 1), (NULL, 4) AS bounds(low, high)"
    )
    result = explode_range(bounds_df, "n", F.col("low"), F.col("high")).select("n")
    assert_same_rows(result, [(n,) for n in [*range(-3, 25001), 7]])
