"""Tests for data skew handling (one hot key holds a third of all rows) and scan pruning.

All events and messages are synthetic test data.
"""

import re

import pytest
from pyspark.sql import functions as F

from feedlake.audits import archive_contents, late_rule, redundancy, timing
from feedlake.functions.epoch import DAY, utc_date, utc_hour
from feedlake.operators.merge import merge_events
from feedlake.reports import activity, combat, sessions, territory
from feedlake.schema import EVENT_SCHEMA
from feedlake.session import cached, setting
from feedlake.sources.scratch import materialize
from feedlake.sources.tables import empty_dataframe
from feedlake.streaming import merged, players
from tests.building import MIDNIGHT, make_event_json
from tests.comparing import assert_same_rows, final_plan, shuffle_sizes

N_ROWS = 150_000
BOT = 1
EVENT_TYPES = [
    "Death",
    "Death",
    "Login",
    "Logout",
    "RankUp",
    "FacilityCredit",
    "FacilityChange",
]


def pseudo_random_int(name, max_value):
    """Return an integer column from 1 to `max_value`, hashed from the row ID and `name`."""
    return (F.pmod(F.hash("id", F.lit(name)), F.lit(max_value)) + 1).alias(name)


def skew_to_hot_value(hot_value, value):
    return F.when(F.col("id") % 3 == 0, hot_value).otherwise(value)


def assert_partitions_balanced(df):
    """Assert that each partition of a large shuffle is under twice its expected 1/8 share."""
    large_shuffles = [sizes for sizes in shuffle_sizes(df) if sum(sizes) > N_ROWS]
    assert large_shuffles
    assert max(max(sizes) / sum(sizes) for sizes in large_shuffles) < 0.25


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture(scope="module")
def archive(spark):
    """Build an archive where a third of the rows share one character, facility and world."""
    events = spark.range(N_ROWS).select(
        "id",
        skew_to_hot_value(BOT, pseudo_random_int("character_id", 2000)).alias(
            "character_id"
        ),
        skew_to_hot_value(1, pseudo_random_int("facility_id", 500)).alias(
            "facility_id"
        ),
        skew_to_hot_value(1, pseudo_random_int("world_id", 20)).alias("world_id"),
        (MIDNIGHT + pseudo_random_int("second", 200 * DAY)).alias("timestamp"),
        F.element_at(
            F.lit(EVENT_TYPES), pseudo_random_int("kind", len(EVENT_TYPES))
        ).alias("event_name"),
        pseudo_random_int("attacker_character_id", 2000),
        *(
            pseudo_random_int(name, 3)
            for name in ("battle_rank", "outfit_id", "new_faction_id")
        ),
        F.lit(1).alias("zone_id"),
    )
    archive_df = empty_dataframe(spark, EVENT_SCHEMA).unionByName(
        events, allowMissingColumns=True
    )
    archive_cols = {"_repeated": F.lit(1).cast("bigint"), "date": utc_date("timestamp")}
    return materialize(archive_df.withColumns(archive_cols))


def to_log_rows(events):
    partition_cols = {"log_date": F.col("date"), "log_hour": utc_hour("timestamp")}
    source = skew_to_hot_value(0, pseudo_random_int("source", 4)).cast("string")
    return events.withColumns({**partition_cols, "log_source": source}).drop(
        "id", "_repeated", "date"
    )


@pytest.fixture(scope="module")
def log(archive):
    """Build a log where a third of the rows are duplicates of one event from one source."""
    ids = F.explode(F.sequence(F.lit(0), F.lit(N_ROWS), F.lit(3)))
    duplicates = archive.filter("id = 0").withColumn("id", ids)
    return materialize(
        to_log_rows(archive.filter("id % 3 > 0").union(duplicates)).repartition(8)
    )


@pytest.fixture(scope="module")
def messages(spark):
    """Build feed messages, a third of which share the same payload."""
    template = make_event_json(timestamp=MIDNIGHT, character_id="%d")
    return spark.range(N_ROWS).select(
        pseudo_random_int("log_source", 3).cast("string"),
        F.expr(
            "TIMESTAMP_NTZ '2024-03-10 00:00:00' + id * INTERVAL '0.01' SECOND AS received_at"
        ),
        F.format_string(
            template, skew_to_hot_value(0, pseudo_random_int("id", N_ROWS // 3))
        ).alias("value"),
    )


@pytest.mark.parametrize(
    "report",
    [
        activity.daily_summary,
        activity.cohort_retention,
        archive_contents.audit_folders,
        archive_contents.silences,
        combat.best_streaks,
        combat.kills_by_rank,
        combat.leaderboard,
        combat.revenges,
        territory.facility_owners,
        territory.outfit_memberships,
    ],
)
def test_reports_avoid_skew_on_hot_character_facility_and_world(archive, report):
    assert_partitions_balanced(report(archive))


def test_bot_timeline_and_sessions_avoid_skew(archive):
    assert_partitions_balanced(activity.timeline(archive, BOT))
    assert_partitions_balanced(
        sessions.hourly_concurrency(sessions.build_login_sessions(archive))
    )


@pytest.mark.parametrize(
    "audit", [merge_events, late_rule.lost_events, redundancy.sole_contribution]
)
def test_merge_avoids_skew_on_duplicate_events(log, audit):
    assert_partitions_balanced(audit(log))


@pytest.mark.parametrize(
    "define",
    [
        merged.live_archive,
        players.activity_sessions,
        players.kill_assists,
        players.world_population,
    ],
)
def test_live_tables_avoid_skew_on_hot_character(archive, define):
    table = define()
    assert_partitions_balanced(
        table.combine(table.summarize(table.narrow(to_log_rows(archive))))
    )


def test_find_deletable_hours_scans_each_table_once_without_join(log, archive):
    hours = archive_contents.find_deletable_hours(log, archive)
    assert set(hours.inputFiles()) == {*log.inputFiles(), *archive.inputFiles()}
    plan = final_plan(hours)
    assert plan.count("FileScan") == 2 and "Join" not in plan
    assert_partitions_balanced(hours)


def test_hot_payload_does_not_skew_partitions(messages):
    assert_partitions_balanced(timing.estimate_clock_offsets(messages))
    feed = merged.merged_feed()
    receipts = materialize(feed.summarize(messages))
    assert_partitions_balanced(feed.combine(receipts))


def test_events_with_few_duplicates_are_numbered_in_one_shuffle(messages):
    feed = merged.merged_feed()
    receipts = materialize(feed.summarize(messages).filter("character_id > 0"))
    *other_sizes, largest_size = sorted(map(sum, shuffle_sizes(feed.combine(receipts))))
    assert sum(other_sizes) < largest_size


def test_cached_receipts_with_few_duplicates_are_numbered_in_one_scan(messages):
    feed = merged.merged_feed()
    with cached(feed.summarize(messages).filter("character_id > 0")) as receipts:
        plan = feed.combine(receipts)._jdf.queryExecution().optimizedPlan()
        assert plan.collectLeaves().size() == 1 and "Join" not in plan.toString()


def test_many_simultaneous_duplicates_can_span_micro_batches(spark):
    messages_df = spark.range(6000).select(
        F.lit(None).cast("string").alias("log_source"),
        F.expr(
            "TIMESTAMP_NTZ '2024-03-10 00:00:00' + id % 2 * INTERVAL 1 SECOND AS received_at"
        ),
        F.lit(make_event_json(timestamp=MIDNIGHT)).alias("value"),
    )
    feed = merged.merged_feed()
    receipts = materialize(feed.summarize(messages_df))
    assert_same_rows(
        feed.combine(receipts.union(receipts)).select(
            "occurrence", "first_heard_us", "log_source"
        ),
        [(n + 1, (MIDNIGHT + n // 6000) * 10**6, None) for n in range(12_000)],
    )


def test_duplicates_are_numbered_consistently_across_chunk_boundary(spark):
    duplicate_counts = {1: 3, 2: 9_999, 3: 10_000, 4: 10_003}
    messages_df = spark.createDataFrame(
        duplicate_counts.items(), "who int, n int"
    ).select(
        F.format_string(
            make_event_json(timestamp=MIDNIGHT, character_id="%d"), "who"
        ).alias("value"),
        F.expr("explode(sequence(1, n)) AS number"),
    )
    received_at = F.expr(
        "TIMESTAMP_NTZ '2024-03-10 00:00:00' + (number div 2) * INTERVAL 1 SECOND"
    )
    feed = merged.merged_feed()
    receipts = feed.summarize(
        messages_df.withColumns({"log_source": F.lit("a"), "received_at": received_at})
    )
    assert_same_rows(
        feed.combine(materialize(receipts)).select(
            "character_id", "occurrence", "first_heard_us"
        ),
        [
            (character_id, occurrence, (MIDNIGHT + occurrence // 2) * 10**6)
            for character_id, n in duplicate_counts.items()
            for occurrence in range(1, n + 1)
        ],
    )


def test_report_scan_uses_predicate_pushdown_and_column_pruning(spark, archive):
    with setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        plan = final_plan(activity.timeline(archive, BOT))
    assert f"EqualTo(character_id,{BOT})" in plan
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    read_cols = re.findall(r"(\w+):", read_schema)
    assert read_cols == [
        "amount",
        "character_id",
        "event_name",
        "timestamp",
        "_repeated",
    ]
