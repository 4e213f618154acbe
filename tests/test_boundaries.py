"""Boundary tests for report logic, using synthetic rows and hand-computed expected results."""

from feedlake.audits.outages import find_missing_worlds
from feedlake.operators.health import compute_run_health
from feedlake.reports.combat import best_streaks, leaderboard, revenges
from feedlake.reports.territory import contest_results
from tests.building import (
    MIDNIGHT,
    make_archive_row,
    make_event_json,
    make_dataframe,
    make_kill_row,
    utc_datetime,
)
from tests.comparing import assert_same_rows

NAN = float("nan")


def test_revenge_window_is_1_to_300_seconds_after_latest_provoking_kill(spark):
    start = MIDNIGHT - 100
    rows = [make_kill_row(start, 1, avenger) for avenger in (10, 11, 12, 13)] + [
        make_kill_row(start - 5, 1, 11)
    ]
    rows += [
        make_kill_row(start + delay, 10 + n, 1)
        for n, delay in enumerate((0, 1, 300, 301))
    ]
    result_df = revenges(make_dataframe(spark, "event_archive", rows))
    assert_same_rows(
        result_df, [(11, 1, start + 1, start), (12, 1, start + 300, start)]
    )


def test_kill_in_same_second_as_death_counts_toward_ending_streak(spark):
    rows = [make_kill_row(MIDNIGHT + second, 1, 9) for second in (0, 10, 11, 12)]
    rows += [make_kill_row(MIDNIGHT + second, 2, 9) for second in (0, 11, 12)]
    rows += [make_kill_row(MIDNIGHT + 10, 0, 1), make_kill_row(MIDNIGHT + 10, 2, 2)]
    expected = [
        (1, 4, 2, MIDNIGHT, MIDNIGHT + 10),
        (2, 3, 2, MIDNIGHT + 11, MIDNIGHT + 12),
    ]
    assert_same_rows(
        best_streaks(make_dataframe(spark, "event_archive", rows)), expected
    )


def test_leaderboard_breaks_ties_by_fewest_deaths_then_lowest_id(spark):
    rows = [make_kill_row(MIDNIGHT, killer, 9, repeated=2) for killer in (1, 2, 3)]
    rows += [make_kill_row(MIDNIGHT, 8, 1, repeated=3)]
    result_df = leaderboard(make_dataframe(spark, "event_archive", rows), places=3)
    ranks = result_df.select("place", "character_id", "n_kills", "n_deaths")
    assert_same_rows(ranks, [(1, 8, 3, 0), (2, 2, 2, 0), (3, 3, 2, 0)])


def test_nan_faction_share_is_treated_as_missing(spark):
    def make_end_event(instance_id, vs, nc, tr):
        shares = {"faction_vs": vs, "faction_nc": nc, "faction_tr": tr}
        state = {"event_name": "Metagame", "metagame_event_state_name": "ended"}
        return make_archive_row(
            MIDNIGHT, world_id=1, instance_id=instance_id, **state, **shares
        )

    rows = [
        make_end_event(1, NAN, 40, 30),
        make_end_event(2, NAN, 40, 30),
        make_end_event(2, 30, NAN, 30),
    ]
    rows.append(make_end_event(3, 40, 40, 20))
    result_df = contest_results(make_dataframe(spark, "event_archive", rows))
    assert_same_rows(
        result_df.select("instance_id", "winner"), [(1, None), (2, "nc"), (3, "draw")]
    )


def test_seen_elsewhere_requires_overlapping_batch(spark):
    """The run with no messages has one batch, from second 0 to 60; other batches last one second."""
    observations = {
        "just before": (-1, 1),
        "first": (0, 10),
        "last": (59, 13),
        "just after": (60, 17),
    }
    runs = [
        {
            "log_source": "deaf",
            "started_at": utc_datetime(MIDNIGHT),
            "ended_at": utc_datetime(MIDNIGHT),
        }
    ]
    messages = []
    for source, (second, world_id) in observations.items():
        ts = utc_datetime(MIDNIGHT + second)
        runs.append(
            {
                "log_source": source,
                "started_at": ts,
                "ended_at": ts,
                "interval_seconds": 1,
            }
        )
        payload = make_event_json(world_id=world_id)
        messages.append({"log_source": source, "received_at": ts, "value": payload})
    health_df = compute_run_health(
        make_dataframe(spark, "feed_messages", messages),
        make_dataframe(spark, "logger_runs", runs),
    )
    result_df = (
        find_missing_worlds(health_df)
        .filter("log_source = 'deaf'")
        .select("world_id", "seen_elsewhere")
    )
    assert_same_rows(result_df, [(1, False), (10, True), (13, True), (17, False)])
