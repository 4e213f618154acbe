import random
from collections import Counter
from functools import reduce
from operator import or_

import pytest
from pyspark.sql import functions as F

from feedlake.operators.merge import merge_events, merge_sources
from feedlake.operators.packing import pack, prefilter_by_events, unpack
from feedlake.plans.audits import logger_cover_order
from feedlake.plans.sql_parts import EVENT_COLUMNS_SQL
from feedlake.schema import EVENT_TYPES
from feedlake.session import setting
from feedlake.sources.archive import cluster_events
from tests.building import (
    MIDNIGHT,
    make_archive_row,
    make_dataframe,
    logged,
    write_tables,
)
from tests.comparing import assert_same_rows, row_multiset, sql_rows

SCHEMA = "name string, score float, origin string"


def merge_rows(spark, rows, **options):
    df = spark.createDataFrame(rows, SCHEMA)
    return merge_sources(df, ["name", "score"], "origin", **options).drop("n_sources")


def random_rows(seed):
    rng = random.Random(seed)
    values = ([None, "", "a", "A", "a "], [None, 0.5, 1.0], "xyz")
    return [tuple(map(rng.choice, values)) for _ in range(120)]


@pytest.mark.parametrize("seed", range(3))
def test_merge_equals_multiset_union_of_sources(spark, seed):
    rows = random_rows(seed)
    source_counts = (
        Counter(row[:2] for row in rows if row[2] == source) for source in "xyz"
    )
    expected = [(*event, n) for event, n in reduce(or_, source_counts).items()]
    assert_same_rows(merge_rows(spark, rows), expected)
    assert_same_rows(
        merge_rows(spark, rows, cluster=lambda df: df.repartitionByRange("name")),
        expected,
    )


def test_merge_is_unaffected_by_duplicated_or_renamed_sources(spark):
    rows = random_rows(7)
    duplicates = [
        (name, score, "copy") for name, score, origin in rows[::2] if origin == "x"
    ]
    renamed = [(name, score, origin.upper()) for name, score, origin in rows]
    assert_same_rows(merge_rows(spark, renamed + duplicates), merge_rows(spark, rows))


def test_merge_groups_nulls_nans_and_signed_zeros(spark):
    nan = float("nan")
    rows = [(None, score, "x") for score in (None, None, nan, -nan, 0.0, -0.0)]
    rows.append((None, -0.0, "y"))
    result = merge_rows(
        spark, rows, cluster=lambda df: df.repartitionByRange(4, "score")
    )
    assert_same_rows(result, [(None, None, 2), (None, nan, 2), (None, 0.0, 2)])


def test_filtered_subset_is_merged_independently(spark):
    rows = [("a", 1.0, "x")] * 3 + [("a", 1.0, "y")] * 2 + [("b", 1.0, "x")]
    result = merge_rows(spark, rows, without_x=F.col("origin") != "x")
    assert_same_rows(result, [("a", 1.0, 3, 2), ("b", 1.0, 1, 0)])


def test_packing_round_trips_every_column_without_collisions(spark):
    empty_values = {"string": "", "boolean": False, "float": 0.0, "int": 0, "bigint": 0}
    events = [
        {},
        *({name: empty_values[sql_type]} for name, sql_type in EVENT_TYPES.items()),
    ]
    log_df = make_dataframe(
        spark, "event_log", [logged("a", MIDNIGHT, **event) for event in events]
    )
    assert unpack(pack(log_df)).dtypes == log_df.dtypes
    assert_same_rows(unpack(pack(log_df).repartition(2)), log_df)
    assert_same_rows(merge_events(log_df).select("_repeated"), [(1,)] * len(events))


def test_packed_event_equality_ignores_sign_of_zero_and_nan(spark):
    nan = float("nan")
    rows = [
        logged("a", MIDNIGHT, faction_nc=share) for share in (0.0, -0.0, nan, -nan, nan)
    ]
    result = merge_events(make_dataframe(spark, "event_log", rows))
    assert_same_rows(result.select("faction_nc", "_repeated"), [(0.0, 2), (nan, 3)])


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    def pack_events(events):
        return pack(
            make_dataframe(
                spark, "event_log", [logged("a", MIDNIGHT, **event) for event in events]
            )
        )

    nan = float("nan")
    distinct_events = [{"amount": n} for n in range(1000)]
    targets = [{}, {"faction_nc": 0.0}, {"faction_nc": nan}, *distinct_events[:50]]
    matches = [
        {},
        {},
        {"faction_nc": -0.0},
        {"faction_nc": -nan},
        *distinct_events[:50],
    ]
    actual = row_multiset(
        unpack(
            prefilter_by_events(
                pack_events(matches + distinct_events[50:]), pack_events(targets * 2)
            )
        )
    )
    assert (
        actual >= row_multiset(unpack(pack_events(matches)))
        and actual.total() < len(matches) + 5
    )


def test_clustering_spreads_skewed_key_across_all_partitions(spark):
    rows = [
        make_archive_row(MIDNIGHT, world_id=1, character_id=7, item_id=n)
        for n in range(4000)
    ]
    clustered_df = cluster_events(pack(make_dataframe(spark, "event_archive", rows)))
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        partition_sizes = row_multiset(clustered_df.select(F.spark_partition_id()))
    assert len(partition_sizes) == 8 and max(partition_sizes.values()) < len(rows) / 5


def brute_force_cover_order(data_dir):
    source_counts = {}
    rows = sql_rows(f"SELECT log_source, {EVENT_COLUMNS_SQL} FROM event_log", data_dir)
    for (source, *event), n in row_multiset(rows).items():
        source_counts.setdefault(source, Counter())[tuple(event)] = n
    covered, steps = Counter(), []
    while candidates := [
        (-n, name)
        for name, counts in source_counts.items()
        if (n := (counts - covered).total())
    ]:
        negated_gain, best_source = min(candidates)
        covered |= source_counts[best_source]
        steps.append((len(steps) + 1, best_source, -negated_gain, covered.total()))
    return steps


def test_loggers_are_ordered_by_marginal_coverage(
    spark, awkward_dir, empty_dir, tmp_path
):
    source_amounts = {"b": [1, 1, 2], "a": [1, 2, 3], "copy": [1, 2, 3], "c": [4]}
    rows = [
        logged(name, MIDNIGHT, amount=n)
        for name, amounts in source_amounts.items()
        for n in amounts
    ]
    for data_dir in (write_tables(tmp_path, event_log=rows), awkward_dir, empty_dir):
        assert_same_rows(
            logger_cover_order(spark, data_dir), brute_force_cover_order(data_dir)
        )
    assert [step[1] for step in brute_force_cover_order(tmp_path)] == ["a", "b", "c"]
