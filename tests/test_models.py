"""The models outperform simple baselines on holdout data and detect injected anomalies."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlake.functions.events import EXPECTED_WORLDS
from feedlake.models.anomalies import score_log_hours
from feedlake.models.cheating import rank_suspects
from feedlake.models.churn import predict_churn
from feedlake.models.play_styles import cluster_play_styles
from feedlake.models.volume import forecast_volume
from feedlake.models.weapons import recommend_weapons
from feedlake.operators.ranges import date_span
from feedlake.plans import predictions
from feedlake.plans.inputs import read_archive
from feedlake.plans.sql_parts import KILLS_CTE
from tests.building import (
    MIDNIGHT,
    make_archive_row,
    make_dataframe,
    make_kill_row,
    logged,
    write_tables,
)
from tests.comparing import assert_same_rows, sql_rows

CUTOFF = "(SELECT max(date) - 7 FROM event_archive)"
QUERIES = [
    predictions.play_style_clusters,
    predictions.churn_prediction,
    predictions.volume_forecast,
    predictions.weapon_recommendations,
    predictions.feed_anomalies,
    predictions.cheat_suspects,
]


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def perturb_last_week(archive_df):
    """Return the archive with about half of the last week's rows dropped and the rest modified."""
    is_held_out = F.col("date") > date_span(archive_df)[1] - timedelta(days=7)
    perturbed_df = archive_df.filter(
        is_held_out & (F.col("timestamp") % 2 == 0)
    ).withColumns(
        {"attacker_weapon_id": F.lit(1), "_repeated": F.lit(9).cast("bigint")}
    )
    return archive_df.filter(~is_held_out).union(perturbed_df)


def within_cluster_sum_of_squares(points, labels):
    return sum(
        points[labels == k].var(axis=0).sum() * (labels == k).sum() for k in set(labels)
    )


def area_under_curve(scores, labels):
    margins = scores[labels][:, None] - scores[~labels][None, :]
    return (np.sign(margins).mean() + 1) / 2


def test_play_style_clusters_beat_argmax_baseline_and_are_deterministic(
    spark, large_dir
):
    archive_df = read_archive(spark, large_dir)
    rows = cluster_play_styles(archive_df).collect()
    shares = np.array([row[1:5] for row in rows])
    clusters = np.array([row.cluster for row in rows])
    assert set(clusters) == {0, 1, 2, 3}
    assert within_cluster_sum_of_squares(
        shares, clusters
    ) < within_cluster_sum_of_squares(shares, shares.argmax(axis=1))
    assert_same_rows(cluster_play_styles(archive_df.repartition(5)), rows)


def test_play_styles_count_only_valid_actions_and_separate_distinct_profiles(spark):
    vehicle_loss = {
        "event_name": "VehicleLoss",
        "attacker_character_id": 1,
        "character_id": 2,
    }
    rows = [
        *[
            make_kill_row(MIDNIGHT, 1, 2, repeated=3),
            make_archive_row(MIDNIGHT, **vehicle_loss),
            make_kill_row(MIDNIGHT, 2, 1),
        ],
        *[
            make_kill_row(MIDNIGHT, 3, 3),
            make_kill_row(MIDNIGHT, 3, None),
            make_kill_row(MIDNIGHT, 0, 3),
        ],
        make_archive_row(
            MIDNIGHT, event_name="Experience", experience_id=30, character_id=3
        ),
        make_archive_row(
            MIDNIGHT, event_name="Experience", experience_id=29, character_id=4
        ),
        make_archive_row(MIDNIGHT, event_name="ItemGrant", character_id=4),
    ]
    result = cluster_play_styles(make_dataframe(spark, "event_archive", rows))
    expected = [(1, 0.75, 0.25, 0, 0), (2, 1, 0, 0, 0), (4, 0, 0, 0.5, 0.5)]
    assert_same_rows(result.drop("cluster"), expected)
    assert result.select("cluster").distinct().count() == 3


def test_churn_scores_beat_idle_days_baseline_without_leakage(spark, large_dir):
    archive_df = read_archive(spark, large_dir)
    scored_df = predict_churn(archive_df)
    idle_days, churned, scores = map(
        np.array, list(zip(*scored_df.collect(), strict=True))[1:]
    )
    assert area_under_curve(scores, churned) > area_under_curve(idle_days, churned)
    assert scores.mean() == pytest.approx(churned.mean(), abs=0.1)
    perturbed_result = predict_churn(perturb_last_week(archive_df))
    assert_same_rows(perturbed_result.drop("churned"), scored_df.drop("churned"))


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_churn_scores_all_recently_active_characters(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected_sql = f"""
        SELECT character_id, {CUTOFF} - max(date) FILTER (date <= {CUTOFF}) AS idle,
               max(date) <= {CUTOFF}
        FROM event_archive WHERE character_id <> 0 GROUP BY 1 HAVING idle < 14
    """
    scored_df = predictions.churn_prediction(spark, data_dir).filter(
        "churn_score BETWEEN 0 AND 1"
    )
    assert_same_rows(scored_df.drop("churn_score"), sql_rows(expected_sql, data_dir))


def test_churn_score_increases_with_idle_days_without_training_history(spark):
    rows = [
        make_archive_row(MIDNIGHT + 86400 * d, character_id=c)
        for c, d in ((1, -3), (2, 0), (3, 7))
    ]
    inactive, active = sorted(
        predict_churn(make_dataframe(spark, "event_archive", rows)).collect()
    )
    assert inactive.churn_score > active.churn_score


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_forecast_beats_mean_baseline_without_leakage(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    hours_sql = f"24 * ({CUTOFF} - (SELECT min(date) FROM event_archive) + 1)"
    means_sql = f"SELECT world_id, sum(_repeated) / ({hours_sql}) FROM event_archive"
    mean_by_world = dict(
        sql_rows(f"{means_sql} WHERE date <= {CUTOFF} GROUP BY 1", data_dir)
    )
    actuals_sql = f"""
        SELECT world_id, timestamp // 3600 * 3600, sum(_repeated) FROM event_archive
        WHERE date > {CUTOFF} AND world_id IN {EXPECTED_WORLDS} GROUP BY ALL
    """
    archive_df = read_archive(spark, data_dir)
    forecast_df = forecast_volume(archive_df)
    rows = forecast_df.collect()
    assert len(rows) == 4 * 168
    assert_same_rows(
        [row[:3] for row in rows if row.n_actual], sql_rows(actuals_sql, data_dir)
    )
    error = sum(abs(row.n_actual - row.n_forecast) for row in rows)
    assert error < 0.9 * sum(
        abs(row.n_actual - mean_by_world[row.world_id]) for row in rows
    )
    perturbed_result = forecast_volume(perturb_last_week(archive_df))
    assert_same_rows(perturbed_result.drop("n_actual"), forecast_df.drop("n_actual"))


def test_forecast_is_robust_to_missing_and_duplicated_days(spark):
    hours = [hour for hour in range(28 * 24) if hour // 24 != 3] + list(
        range(5 * 24, 6 * 24)
    )
    rows = [make_archive_row(MIDNIGHT + 3600 * hour, 10, world_id=1) for hour in hours]
    forecast_df = forecast_volume(
        make_dataframe(spark, "event_archive", [*rows, make_archive_row(MIDNIGHT)])
    )
    levels_df = forecast_df.select("world_id", F.round("n_forecast", 6)).distinct()
    assert_same_rows(levels_df, [(1, 10), (10, 0), (13, 0), (17, 0)])


def check_and_count_weapon_hits(recommendations, data_dir):
    """Validate the recommendations and return hit counts for them and a popularity baseline."""
    train_weapons = defaultdict(set)
    holdout_weapons = defaultdict(set)
    usage_sql = (
        f"SELECT killer_id, attacker_weapon_id AS weapon, date > {CUTOFF} FROM kills"
    )
    for character, weapon, is_held_out in sql_rows(
        f"WITH {KILLS_CTE} {usage_sql} WHERE weapon <> 0", data_dir
    ):
        (holdout_weapons if is_held_out else train_weapons)[character].add(weapon)
    user_counts = Counter(
        weapon for weapons in train_weapons.values() for weapon in weapons
    )
    popular = sorted(user_counts, key=lambda weapon: (-user_counts[weapon], weapon))
    rankings = defaultdict(list)
    for row in sorted(recommendations):
        rankings[row.character_id].append(row.weapon_id)
        assert row.place == len(rankings[row.character_id])
        assert row.used_later == (row.weapon_id in holdout_weapons[row.character_id])
    assert set(rankings) <= set(train_weapons)
    baseline_hits = 0
    for character, used in train_weapons.items():
        unused = [weapon for weapon in popular if weapon not in used]
        assert (
            len(rankings[character])
            == len(set(rankings[character]) & set(unused))
            == len(unused[:5])
        )
        baseline_hits += len(holdout_weapons[character].intersection(unused[:5]))
    return sum(row.used_later for row in recommendations), baseline_hits


def test_weapon_recommendations_beat_popularity_baseline_without_leakage(
    spark, sample_dir
):
    archive_df = read_archive(spark, sample_dir)
    recommendations = recommend_weapons(archive_df).collect()
    hits, baseline_hits = check_and_count_weapon_hits(recommendations, sample_dir)
    assert hits > 1.5 * baseline_hits
    perturbed_result = recommend_weapons(perturb_last_week(archive_df)).drop(
        "used_later"
    )
    assert_same_rows(perturbed_result, [row[:3] for row in recommendations])


def test_weapon_recommendations_fill_top_k_unless_candidates_are_exhausted(
    spark, tmp_path
):
    weapons_by_killer = {1: range(1, 9), 2: range(1, 7), 3: [1, 1, 0, None], 4: [0]}
    rows = [
        make_kill_row(MIDNIGHT, killer, 9, attacker_weapon_id=weapon)
        for killer, weapons in weapons_by_killer.items()
        for weapon in weapons
    ]
    rows += [
        make_kill_row(MIDNIGHT + 7 * 86400, 2, 9, attacker_weapon_id=weapon)
        for weapon in (7, 99)
    ]
    data_dir = write_tables(tmp_path, event_archive=rows)
    recommendations = predictions.weapon_recommendations(spark, data_dir).collect()
    assert check_and_count_weapon_hits(recommendations, data_dir)[0] == 1


@pytest.mark.parametrize(("growth", "logins"), [(1, 3), (2.5, 1.4)])
def test_anomaly_detection_flags_degraded_hours_but_not_redundancy_or_drift(
    spark, growth, logins
):
    rng = random.Random(6)

    def make_hourly_events(world, hour):
        scale, login_weight = (1, 3) if hour < 0 else (growth, logins)
        n_events = round(scale * rng.gauss(120 if hour % 24 < 12 else 60, 6))
        weights = {"Experience": 10, "Death": 6, "Login": login_weight, None: 1}
        event_names = rng.choices(list(weights), weights.values(), k=n_events)
        start = MIDNIGHT + 3600 * hour
        return [
            {"world_id": world, "timestamp": start + n, "event_name": event_name}
            for n, event_name in enumerate(event_names)
        ]

    def drop_event_type(event_name):
        return lambda events: [
            event for event in events if event["event_name"] != event_name
        ]

    # Each fault lists the affected loggers. Faults affecting both also appear in the merged log.
    faults = {
        (1, 3, "silent", "ab"): lambda events: [],
        (10, 5, "thin", "ab"): lambda events: events[::3],
        (13, 7, "mix", "ab"): drop_event_type("Login"),
        (17, 15, "flood", "ab"): lambda events: events * 3,
        (1, 9, "mix", "b"): drop_event_type("Death"),
        (40, 4, "thin", "ab"): lambda events: events[::3],
        (None, 6, "silent", "a"): lambda events: [],
    }
    injectors = {
        (*fault[:2], source): inject
        for fault, inject in faults.items()
        for source in fault[3]
    }
    archive_rows, log_rows = [], []
    for world in (*EXPECTED_WORLDS, 40, None):
        archive_rows += [
            make_archive_row(**e)
            for hour in range(-72, 0)
            for e in make_hourly_events(world, hour)
        ]
        for hour in range(20):
            events = make_hourly_events(world, hour)[: 9 if hour in (0, 19) else None]
            for source in "ab":
                received = injectors.get((world, hour, source), list)(events)
                log_rows += [
                    logged(source, event["timestamp"], **event) for event in received
                ]

    scored_df = score_log_hours(
        make_dataframe(spark, "event_log", log_rows),
        make_dataframe(spark, "event_archive", archive_rows),
    )
    rows = scored_df.select(
        "log_source", "world_id", "hour_start", "anomaly", "is_partial"
    ).collect()
    assert len(rows) == 3 * 6 * 20
    assert {row.hour_start - MIDNIGHT for row in rows if row.is_partial} == {
        0,
        19 * 3600,
    }
    expected = [
        (source, world, MIDNIGHT + 3600 * hour, anomaly)
        for world, hour, anomaly, sources in faults
        for source in ([*sources, None] if sources == "ab" else sources)
    ]
    assert_same_rows([row[:4] for row in rows if row.anomaly], expected)


def test_suspect_ranking_includes_cheaters_but_not_legitimate_snipers(spark):
    rng = random.Random(8)

    def make_kills(character, weapon, headshot_rate, n_kills=80, interval_seconds=150):
        return [
            make_kill_row(
                MIDNIGHT + n * interval_seconds,
                character,
                rng.randrange(1000, 3000),
                attacker_weapon_id=weapon,
                is_headshot=rng.random() < headshot_rate,
            )
            for n in range(n_kills)
        ]

    rows = [
        row
        for player in range(10, 70)
        for row in make_kills(player, weapon=1, headshot_rate=0.2)
    ]
    rows += [
        row
        for sniper in range(70, 100)
        for row in make_kills(sniper, weapon=2, headshot_rate=0.85)
    ]
    rows += make_kills(1, weapon=1, headshot_rate=0.85)
    rows += make_kills(2, weapon=1, headshot_rate=0.2, n_kills=400, interval_seconds=5)
    rows += [
        make_archive_row(MIDNIGHT + 3600 * hour, character_id=3) for hour in range(72)
    ]
    rows += [
        make_archive_row(MIDNIGHT + 3600 * hour, character_id=7) for hour in range(11)
    ]
    rows += make_kills(4, weapon=1, headshot_rate=1, n_kills=3) + [
        make_kill_row(MIDNIGHT, 5, 6),
        make_kill_row(MIDNIGHT, 0, None),
    ]

    suspects = (
        rank_suspects(make_dataframe(spark, "event_archive", rows))
        .orderBy("place")
        .collect()
    )
    reasons = {row.character_id: row.reason for row in suspects}
    assert reasons == {1: "headshot", 2: "pace", 3: "activity"}
    assert [row.place for row in suspects] == [1, 2, 3]
    assert suspects[0].suspicion > suspects[1].suspicion > suspects[2].suspicion


@pytest.mark.parametrize("query", QUERIES)
def test_models_handle_edge_case_and_empty_tables(spark, awkward_dir, tmp_path, query):
    for row in query(spark, awkward_dir).collect():
        assert all(np.isfinite(value) for value in row if isinstance(value, float))
    assert query(spark, write_tables(tmp_path)).count() == 0
