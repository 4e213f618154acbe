import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise

import pytest

from feedlake.operators import graph
from feedlake.operators.ranges import date_span
from feedlake.plans import combat
from feedlake.plans.inputs import read_archive
from feedlake.plans.sql_parts import KILLS_CTE
from feedlake.reports.networks import squads
from feedlake.session import setting
from tests.building import MIDNIGHT, make_archive_row, make_dataframe, write_tables
from tests.comparing import assert_same_rows, sql_rows
from tests.crashing import losing_executors

LINK_SCHEMA = "src bigint, dst bigint, weight bigint"
SUPPORT_LINKS_SQL = """
    SELECT character_id, other_id FROM event_archive
    WHERE event_name = 'Experience' AND experience_id BETWEEN 20 AND 29
      AND character_id NOT IN (0, other_id) AND other_id <> 0
"""


def brute_force_page_rank(edges, iterations):
    nodes = {node for edge in edges for node in edge[:2]}
    out_weights = Counter()
    for src, _, weight in edges:
        out_weights[src] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes - set(out_weights))
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for src, dst, weight in edges:
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def brute_force_strengths(wins, iterations):
    strengths = {node: 1.0 for win in wins for node in win[:2]}
    for _ in range(iterations):
        win_counts = dict.fromkeys(strengths, 1)
        denominators = {
            node: 2 / (strength + 1) for node, strength in strengths.items()
        }
        for winner, loser, n in wins:
            win_counts[winner] += n
            for node in (winner, loser):
                denominators[node] += n / (strengths[winner] + strengths[loser])
        strengths = {node: win_counts[node] / denominators[node] for node in strengths}
    return strengths


def brute_force_components(edges):
    components = {node: {node} for edge in edges for node in edge[:2]}
    for src, dst, *_ in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


@pytest.fixture(scope="module")
def kills(awkward_dir):
    return sql_rows(
        f"WITH {KILLS_CTE} SELECT killer_id, victim_id, _repeated FROM kills",
        awkward_dir,
    )


@pytest.fixture(scope="module")
def links_with_a_hub():
    rng = random.Random(5)
    pairs = {tuple(rng.sample(range(1, 60), 2)) for _ in range(60)}
    pairs |= {(0, node) for node in range(1, 40)} | {
        (node, 0) for node in range(30, 50)
    }
    return [(*pair, rng.randint(1, 4)) for pair in sorted(pairs)]


def test_kill_graph_rank(spark, awkward_dir, kills):
    scores = dict(combat.kill_graph_rank(spark, awkward_dir).collect())
    edges = [(victim, killer, n) for killer, victim, n in kills]
    assert scores == pytest.approx(brute_force_page_rank(edges, 20), rel=1e-11)


def test_skill_ratings(spark, awkward_dir, kills):
    ratings = combat.skill_ratings(spark, awkward_dir).collect()
    strengths = {row.character_id: row.strength for row in ratings}
    assert strengths == pytest.approx(brute_force_strengths(kills, 20), rel=1e-11)
    for row in ratings:
        assert row.n_wins == sum(
            n for killer, _, n in kills if killer == row.character_id
        )
        assert row.n_losses == sum(
            n for _, victim, n in kills if victim == row.character_id
        )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_splitting_high_degree_node_preserves_scores(
    spark, links_with_a_hub, broadcast_limit
):
    edges_df = spark.createDataFrame(links_with_a_hub, LINK_SCHEMA)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_limit):
        scores = dict(graph.page_rank(edges_df, 7, links_per_share=4).collect())
        strengths_df = graph.bradley_terry(edges_df, 3, links_per_share=4).select(
            "node", "strength"
        )
    assert scores == pytest.approx(
        brute_force_page_rank(links_with_a_hub, 7), rel=1e-11
    )
    expected = brute_force_strengths(links_with_a_hub, 3)
    assert dict(strengths_df.collect()) == pytest.approx(expected, rel=1e-11)


def test_iterative_algorithms_survive_executor_loss(spark, links_with_a_hub):
    edges_df = spark.createDataFrame(links_with_a_hub, LINK_SCHEMA)
    with losing_executors(spark):
        scores_df = graph.page_rank(edges_df, 3)
        components_df = graph.connected_components(edges_df)
    assert dict(scores_df.collect()) == pytest.approx(
        brute_force_page_rank(links_with_a_hub, 3), rel=1e-11
    )
    assert_same_rows(components_df, brute_force_components(links_with_a_hub))


def test_connected_components_on_long_chain_star_and_pair(spark, links_with_a_hub):
    chain = [(*pair, 1) for pair in pairwise(range(1000, 1400))]
    edges = [*chain, *links_with_a_hub, (2**62, -5, 1), (2**62, -5, 1)]
    components_df = graph.connected_components(
        spark.createDataFrame(edges, LINK_SCHEMA)
    )
    assert_same_rows(components_df, brute_force_components(edges))


def test_support_groups(spark, sample_dir):
    edges = sql_rows(SUPPORT_LINKS_SQL, sample_dir)
    assert_same_rows(
        combat.support_groups(spark, sample_dir), brute_force_components(edges)
    )


def test_squad_detection_tolerates_noisy_edges_high_degree_players_and_bots(spark):
    def make_support_row(supporter, recipient, day):
        event = {"event_name": "Experience", "experience_id": 21, "other_id": recipient}
        return make_archive_row(MIDNIGHT + day * 86400, character_id=supporter, **event)

    rng = random.Random(2)
    teams = [
        list(range(first_id, first_id + rng.randint(4, 7)))
        for first_id in range(10, 210, 10)
    ]
    bot, solo_player = 999, 500
    rows = [
        make_support_row(*pair, day)
        for team in teams
        for pair in combinations(team, 2)
        for day in rng.sample(range(20), rng.randint(2, 6))
    ]
    rows += [
        make_support_row(left[0], right[-1], 1) for left, right in pairwise(teams)
    ] * 30
    rows += [
        make_support_row(bot, member, day)
        for member in [solo_player, *sum(teams, [])]
        for day in range(9)
    ]
    rows += [
        make_support_row(11, non_teammate, 2)
        for non_teammate in rng.sample(sum(teams[1:], []), 30)
    ]
    rows += [
        make_support_row(10, None, 1),
        make_support_row(0, 10, 1),
        make_support_row(10, 10, 1),
    ]

    assignments = squads(make_dataframe(spark, "event_archive", rows)).collect()
    members = defaultdict(list)
    for row in sorted(assignments):
        members[row.community_id].append(row.character_id)
    assert sorted(members.values()) == [*teams, [solo_player], [bot]]
    assert max(assignments, key=lambda row: row.n_partners).character_id == bot
    assert all(
        row.community_size == len(members[row.community_id]) for row in assignments
    )


def test_squads_are_small_and_cover_most_holdout_support_edges(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    archive_df = read_archive(spark, data_dir)
    cutoff = date_span(archive_df)[1] - timedelta(days=7)
    *players, _bot = (
        squads(archive_df.filter(archive_df.date <= cutoff))
        .sort("n_partners")
        .collect()
    )
    squad_ids = {row.character_id: row.community_id for row in players}
    holdout_edges = set(
        sql_rows(f"{SUPPORT_LINKS_SQL} AND date > '{cutoff}'", data_dir)
    )
    in_same_squad = [
        squad_ids[a] == squad_ids[b]
        for a, b in holdout_edges
        if a in squad_ids and b in squad_ids
    ]
    assert sum(in_same_squad) > 0.8 * len(in_same_squad)
    assert max(row.community_size for row in players) < 30


@pytest.mark.parametrize(
    "query",
    [
        combat.kill_graph_rank,
        combat.skill_ratings,
        combat.support_groups,
        combat.support_communities,
    ],
)
def test_graph_queries_return_no_rows_for_empty_archive(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).count() == 0
