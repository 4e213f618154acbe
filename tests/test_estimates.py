"""Test that approximate reports match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from feedlake.audits.log_contents import estimate_distinct_events
from feedlake.plans.activity import approx_active_characters
from feedlake.plans.audits import approx_log_redundancy
from feedlake.plans.feed import approx_delivery_lag
from feedlake.plans.sql_parts import DECODED_CTES, EVENT_COLUMNS_SQL
from feedlake.reports.sketches import (
    SKETCH_LG_K,
    estimate_active_characters,
    store_character_sketches,
)
from feedlake.schema import EVENT_TYPES
from tests.building import DAY, MIDNIGHT, make_dataframe, logged, write_tables
from tests.comparing import assert_same_rows, final_plan, sql_rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty"])
def data_dir(request, tmp_path):
    is_empty = request.param == "empty"
    return (
        write_tables(tmp_path) if is_empty else request.getfixturevalue(request.param)
    )


def test_approx_active_characters_within_tolerance(spark, data_dir):
    exact = sql_rows(
        """
        SELECT world_id, date, count(DISTINCT character_id) FROM event_archive
        WHERE character_id <> 0 AND world_id IS NOT NULL
        GROUP BY CUBE (world_id, date) HAVING count(*) > 0
        """,
        data_dir,
    )
    estimates = {
        row[:2]: row[2] for row in approx_active_characters(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(
        {row[:2]: row[2] for row in exact}, rel=0.03, abs=1
    )


def test_sketch_size_is_bounded_for_a_million_characters(spark, folder):
    characters_df = spark.range(1, 1_000_001).select(
        "id", F.col("id").cast("int") % 2, F.lit(DAY)
    )
    store_character_sketches(
        characters_df.toDF("character_id", "world_id", "date"), folder
    )
    sketch_rows = spark.read.parquet(folder.path).collect()
    assert all(len(row.sketch) <= 2**SKETCH_LG_K + 40 for row in sketch_rows)
    total = (
        estimate_active_characters(folder)
        .filter("world_id IS NULL AND date IS NULL")
        .first()
    )
    assert total.n_characters == pytest.approx(1_000_000, rel=0.03)
    assert "Python" not in final_plan(estimate_active_characters(folder))


def test_approx_distinct_events_per_log_date_within_tolerance(spark, data_dir):
    exact = sql_rows(
        f"""
        SELECT log_date, count(*), count(DISTINCT log_source), count(DISTINCT ({EVENT_COLUMNS_SQL}))
        FROM event_log GROUP BY log_date
        """,
        data_dir,
    )
    estimates = {
        row[:3]: row[3] for row in approx_log_redundancy(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in exact}, rel=0.03, abs=1
    )


def test_same_value_in_different_columns_counts_as_distinct_events(spark):
    int_columns = [name for name, sql_type in EVENT_TYPES.items() if sql_type == "int"]
    rows = [logged("a", MIDNIGHT, **{name: 5}) for name in int_columns] + [
        logged("b", MIDNIGHT)
    ] * 2
    assert_same_rows(
        estimate_distinct_events(make_dataframe(spark, "event_log", rows)),
        [(DAY, 32, 2, 31)],
    )


def test_lag_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = sql_rows(
        f"""
        WITH {DECODED_CTES}
        SELECT log_source, world_id,
               list_sort(list(epoch_us(received_at) // 1000 - 1000 * timestamp::BIGINT))
        FROM events WHERE timestamp IS NOT NULL GROUP BY log_source, world_id
        """,
        data_dir,
    )
    estimates = {
        row[:2]: row[2:] for row in approx_delivery_lag(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for source, world, lags in exact:
        n, *quantiles = estimates[source, world]
        assert n == len(lags) and set(quantiles) <= set(lags)
        rank_tolerance = 0.001 * n + 1
        for probability, lag in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            first_rank = bisect_left(lags, lag) + 1
            last_rank = bisect_right(lags, lag)
            assert (
                first_rank - rank_tolerance
                <= probability * n
                <= last_rank + rank_tolerance
            )
