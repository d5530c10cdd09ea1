"""Test approximate aggregates against exact values, and searches and optimizations against brute force."""

import itertools
import random

import pytest

from tests.comparison import assert_matches_sql, connect, rows
from tests.samples import battle_type_row, edge, entity, make_df, usage, write_tables
from tierlens import crosscheck
from tierlens.analytics import queries, rosters, summaries, team_search
from tierlens.analytics.coverage import type_coverage
from tierlens.analytics.type_chart import MAX_TYPES


def test_distinct_counts_are_exact_for_small_groups(spark, data_root):
    exact_counts = connect(data_root / "sf0.01").sql(
        "SELECT pokemon_name, count(*), count(DISTINCT teammate_name), count(DISTINCT (tier, month))"
        " FROM raw_teammates GROUP BY ALL ORDER BY ALL"
    )
    assert (
        rows(queries.approx_distinct_teammates(spark, str(data_root / "sf0.01")))
        == exact_counts.fetchall()
    )


def test_high_cardinality_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    edges_df = spark.range(90_000).selectExpr(
        "'Hub' AS pokemon_name",
        "string(id) AS teammate_name",
        "string(id % 6000) AS tier",
        "'' AS month",
    )
    baseline = summaries.distinct_teammates(edges_df.coalesce(1)).first()
    duplicated = summaries.distinct_teammates(
        edges_df.union(edges_df).repartition(5)
    ).first()
    assert (baseline.teammates, baseline.snapshots) == pytest.approx(
        (90_000, 6000), rel=0.05
    )
    assert (duplicated.edge_rows, duplicated.teammates, duplicated.snapshots) == (
        180_000,
        baseline.teammates,
        baseline.snapshots,
    )


def test_approx_quantiles_are_within_rank_error(spark, data_root):
    staging_sql = crosscheck.statement("stage_teammates")
    sorted_rates_sql = (
        f"SELECT tier, list_sort(list(usage_rate)) FROM ({staging_sql}) GROUP BY tier"
    )
    rates_by_tier = dict(connect(data_root / "sf0.1").sql(sorted_rates_sql).fetchall())
    estimates = queries.approx_rate_quantiles(spark, str(data_root / "sf0.1")).collect()
    assert len(estimates) == len(rates_by_tier)
    for row in estimates:
        rates = rates_by_tier[row.tier]
        assert (row.edges, row.min_rate, row.max_rate) == (
            len(rates),
            rates[0],
            rates[-1],
        )
        for name, quantile in summaries.QUANTILES.items():
            ranks = [
                rank for rank, rate in enumerate(rates, start=1) if rate == row[name]
            ]
            assert (
                min(abs(rank - quantile * len(rates)) for rank in ranks)
                <= 0.001 * len(rates) + 1
            )


def test_type_chart_accepts_max_types_and_rejects_more(spark):
    def make_type_chart(size):
        names = [f"type-{i:02}" for i in range(size)]
        cells = [(*pair, 2.0) for pair in itertools.product(names, repeat=2)]
        return make_df(
            spark,
            "attacking_type string, defending_type string, effectiveness double",
            cells,
        )

    entities_df = make_df(
        spark,
        "pokemon_name string, type_1 string, type_2 string",
        [("a", f"type-{MAX_TYPES - 1}", None)],
    )
    assert (
        rows(
            type_coverage(["A"], entities_df, make_type_chart(MAX_TYPES)),
            "best_effectiveness",
        )
        == [(2.0,)] * MAX_TYPES
    )
    with pytest.raises(ValueError, match="battle types"):
        type_coverage(["A"], entities_df, make_type_chart(MAX_TYPES + 1))


@pytest.mark.parametrize("leading_edges", [2, 8])
def test_roster_suggestions_are_exact_with_hubs_and_ties(
    spark, tmp_path, monkeypatch, leading_edges
):
    monkeypatch.setattr(rosters, "LEADING_EDGES", leading_edges)
    monkeypatch.setattr(rosters, "LINEUPS_PER_SLICE", 5)
    rng = random.Random(9)
    names = [*"ABCDEFGHIJKLMNOPQRST", *"abc"]
    rows_by_table = {
        "raw_teammates": [
            edge(source, target, rng.choice([-1, 1, 1 + 1e-8, 2, 3, 20]))
            for source in names
            for target in rng.sample(names, rng.randint(0, 20))
        ],
        "team_rosters": [
            (team_id, None, "gen9ou", rng.sample(names, team_id % 7))
            for team_id in range(400)
        ],
    }
    suggestions_df = queries.roster_suggestions(
        spark, write_tables(tmp_path, rows_by_table)
    )
    assert_matches_sql(
        suggestions_df, connect(tmp_path), crosscheck.statement("roster_suggestions")
    )


def test_archetypes_stay_separate_despite_shared_hub_and_track_membership_changes(
    spark, tmp_path
):
    archetypes_by_month = {
        "2026-01": ["ABCDE", "VWXYZ"],
        "2026-02": ["ABCDE", "VWXYZ"],
        "2026-04": ["ABCD", "EVWXYZ"],
    }
    shares = dict.fromkeys("BCDEWXYZ", 0.1) | {"A": 0.2, "V": 0.2, "Hub": 0.8}
    rows_by_table = {"raw_usage": [], "raw_teammates": []}
    for month, groups in archetypes_by_month.items():
        rows_by_table["raw_usage"] += [
            usage(name, month, share) for name, share in shares.items()
        ]
        for a, b in itertools.permutations(shares, 2):
            affinity = 5 if any(a in group and b in group for group in groups) else 1
            rows_by_table["raw_teammates"].append(
                edge(a, b, 1000 * affinity * shares[a] * shares[b], month)
            )

    timeline_df = queries.team_archetypes(spark, write_tables(tmp_path, rows_by_table))
    summary_df = timeline_df.selectExpr(
        "month",
        "archetype",
        "array_join(core, '')",
        "joined",
        "departed",
        "round(share_change, 6)",
    )
    assert rows(summary_df) == [
        ("2026-01", "A", "ABCDE", None, None, None),
        ("2026-01", "V", "VWXYZ", None, None, None),
        ("2026-02", "A", "ABCDE", 0, 0, 0),
        ("2026-02", "V", "VWXYZ", 0, 0, 0),
        ("2026-04", "A", "ABCD", 0, 1, -0.05),
        ("2026-04", "V", "VEWXYZ", 1, 0, 0.05),
    ]


def test_team_search_matches_brute_force(spark, tmp_path):
    rng = random.Random(7)
    names = "ABCDEFGHI"
    types = [f"type-{i}" for i in range(10)]
    shares = {name: rng.random() for name in names}
    rates = {
        pair: rng.uniform(-1, 9)
        for pair in itertools.product(names, repeat=2)
        if rng.random() < 0.6
    }
    effective_against = {name: rng.sample(types, 2) for name in types}
    types_by_entity = {name: rng.sample(types, 1) for name in names[:-1]}
    rows_by_table = {
        "raw_usage": [usage(name, "2026-03", share) for name, share in shares.items()]
        + [
            usage(name, "2026-01", share)
            for name, share in (("A", 0.5), ("B", 0.1), ("C", 0.0))
        ],
        "raw_teammates": [edge(*pair, rate) for pair, rate in rates.items()],
        "raw_types": [
            battle_type_row(i, name, double=effective_against[name])
            for i, name in enumerate(types)
        ],
        "raw_pokemon": [
            entity(i, name.lower(), entity_types)
            for i, (name, entity_types) in enumerate(types_by_entity.items())
        ],
    }

    def get_pair_weights(team):
        return [
            max(rates.get((a, b), 0), 0) + max(rates.get((b, a), 0), 0)
            for a, b in itertools.combinations(team, 2)
        ]

    def score_team(team):
        usage_score = sum(shares[name] for name in team) / sum(
            sorted(shares.values())[-6:]
        )
        covered = {
            target
            for name in team
            for type_name in types_by_entity.get(name, [])
            for target in effective_against[type_name]
        }
        return (
            usage_score
            + sum(get_pair_weights(team)) / 15 / max(get_pair_weights(names))
            + len(covered) / len(types)
        ) / 3

    best_team = max(itertools.combinations(names, 6), key=score_team)
    result_df = queries.balanced_team_search(
        spark, write_tables(tmp_path, rows_by_table)
    )
    partial_team, full_team = rows(result_df, "month", "members", "score")
    assert partial_team[:2] == ("2026-01", ["A", "B"])
    assert full_team == (
        "2026-03",
        list(best_team),
        pytest.approx(score_team(best_team)),
    )


def test_team_search_finds_optimum_missed_by_greedy_search(spark, tmp_path):
    """Each partial clique scores below hundreds of sets of high-usage entities, so greedy or beam search misses it."""
    clique = [f"rare-{i}" for i in range(6)]
    rows_by_table = {
        "raw_usage": [usage(name, "2026-03", 0.05) for name in clique]
        + [usage(f"favourite-{i}", "2026-03", 0.5) for i in range(300)],
        "raw_teammates": [edge(*pair, 1) for pair in itertools.combinations(clique, 2)],
    }
    result_df = queries.balanced_team_search(
        spark, write_tables(tmp_path, rows_by_table)
    )
    assert rows(result_df, "members", "score") == [(clique, pytest.approx(1.1 / 3))]


def test_prunes_dominated_candidates(spark):
    snapshot_exprs = ("'gen9ou' AS tier", "'2026-03' AS month")
    entity_exprs = ("string(id) AS node", "double(id) AS value", "id % 2 AS covers")
    candidates_df = spark.range(1000).selectExpr(*snapshot_exprs, *entity_exprs)
    edges_df = spark.range(1).selectExpr(
        *snapshot_exprs, "'500' AS node", "490D AS gain"
    )
    assert rows(
        team_search.prune_dominated_candidates(candidates_df, edges_df, 6), "value"
    ) == [(500,), *zip(range(988, 1000))]
