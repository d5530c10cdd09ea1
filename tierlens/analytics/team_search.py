"""Search each snapshot for the team with the best combined usage, synergy and type coverage score.

The score has three components, each ranging from 0 to 1:

- usage: the members' usage, relative to that of the snapshot's most used entities;
- synergy: the mean rate over all member pairs (summing both directions), relative to the snapshot's maximum pair rate;
- coverage: the share of battle types that the members' own types hit super-effectively.

The result is exact. Joins first prune entities dominated on usage alone by at least ``size`` others with the same
coverage, leaving a few per type combination. A branch-and-bound search then finds the optimum for each snapshot.
"""

import math
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.analytics.network import group_by_pair, filter_partner_edges
from tierlens.analytics.teams import TEAM_SIZE
from tierlens.analytics.type_chart import TypeChart
from tierlens.analytics.usage import filter_positive_usage
from tierlens.operators.gathering import UNPARTITIONED, ScopePartitioning
from tierlens.operators.graphs.grouping import symmetrize_links
from tierlens.operators.joins import lookup
from tierlens.operators.ranking import top_per_group
from tierlens.operators.subsets import find_best_subsets
from tierlens.plans.matching import join_pokemon
from tierlens.scratch import materialize
from tierlens.session import run_concurrently
from tierlens.sources.tables import ENTITY_KEY, SNAPSHOT_KEY

_SCORE_COMPONENTS = ("usage_score", "synergy_score", "coverage_score")
_NODE_KEYS = [*SNAPSHOT_KEY, "node"]


class ScoreWeights(NamedTuple):
    """Relative weights of the three team score components. All must be positive."""

    usage: float = 1.0
    synergy: float = 1.0
    coverage: float = 1.0


EQUAL_WEIGHTS = ScoreWeights()


def balanced_teams(
    usage: DataFrame,
    edges: DataFrame,
    dim_pokemon: DataFrame,
    matchups: DataFrame,
    balance: ScoreWeights = EQUAL_WEIGHTS,
    size: int = TEAM_SIZE,
    together: ScopePartitioning = UNPARTITIONED,
) -> DataFrame:
    """Return the best team per snapshot with its overall and component scores. Too few entities yield a smaller team.

    If ``edges`` is already partitioned by snapshot, pass that partitioning as ``together``.
    """
    chart = TypeChart(matchups)
    candidates, links = run_concurrently(
        usage.sparkSession,
        [
            partial(_score_candidates, usage, dim_pokemon, chart, balance, size),
            partial(_links, edges, balance, size, together),
        ],
    )
    weight_per_type = balance.coverage / max(len(chart), 1)
    teams = find_best_subsets(
        prune_dominated_candidates(candidates, links, size, together),
        links,
        SNAPSHOT_KEY,
        size,
        weight_per_type,
        together,
    )
    weighted_scores = [
        F.col(name) for name in ("node_value", "link_value", "cover_value")
    ]
    components = (
        (score / weight).alias(name)
        for score, weight, name in zip(
            weighted_scores, balance, _SCORE_COMPONENTS, strict=True
        )
    )
    return teams.select(
        *SNAPSHOT_KEY,
        "members",
        (sum(weighted_scores) / sum(balance)).alias("score"),
        *components,
    )


def prune_dominated_candidates(
    candidates: DataFrame,
    links: DataFrame,
    size: int,
    together: ScopePartitioning = UNPARTITIONED,
) -> DataFrame:
    """Drop dominated candidates, keeping those that an optimal team may need.

    A candidate is dominated if ``size`` entities with the same coverage each have a value above its own value plus its
    maximum synergy gain. At least one of them is always available to replace it.
    """
    candidates = together.gather(candidates)
    top_links = top_per_group(links, _NODE_KEYS, [F.desc("gain")], size - 1)
    with_gains = together.lookup(
        candidates,
        top_links.groupBy(_NODE_KEYS).agg(F.sum("gain").alias("gains")),
        _NODE_KEYS,
    )
    coverage_keys = [*SNAPSHOT_KEY, "covers"]
    cutoffs = top_per_group(
        candidates, coverage_keys, [F.desc("value"), "node"], size
    ).filter(F.col("position") == size)
    with_cutoffs = together.lookup(
        with_gains,
        cutoffs.selectExpr(*coverage_keys, "struct(-value, node) AS last_seat"),
        coverage_keys,
    )
    non_dominated = with_cutoffs.filter(
        "last_seat IS NULL OR struct(-value - coalesce(gains, 0), node) <= last_seat"
    )
    return materialize(non_dominated.select(candidates.columns))


def _score_candidates(
    usage: DataFrame,
    dim_pokemon: DataFrame,
    chart: TypeChart,
    balance: ScoreWeights,
    size: int,
) -> DataFrame:
    """Compute each used entity's usage score and coverage bitmask. Entities not in the catalog have no coverage."""
    entities = filter_positive_usage(usage).select(*ENTITY_KEY, "usage_pct")
    most_used = top_per_group(
        entities, SNAPSHOT_KEY, [F.desc("usage_pct"), "pokemon_name"], size
    )
    max_team_usage = most_used.groupBy(*SNAPSHOT_KEY).agg(
        F.sum("usage_pct").alias("attainable")
    )
    with_coverage = join_pokemon(entities, chart.with_reach(dim_pokemon), ["hits_hard"])
    return materialize(
        lookup(with_coverage, max_team_usage, SNAPSHOT_KEY, "inner").select(
            *SNAPSHOT_KEY,
            F.col("pokemon_name").alias("node"),
            (balance.usage * F.col("usage_pct") / F.col("attainable")).alias("value"),
            F.coalesce("hits_hard", F.lit(0)).alias("covers"),
        )
    )


def _links(
    edges: DataFrame, balance: ScoreWeights, size: int, together: ScopePartitioning
) -> DataFrame:
    """Compute the synergy gain of having each ``node`` and ``neighbour`` pair on the same team."""
    pair_rates = materialize(
        group_by_pair(filter_partner_edges(edges)).agg(
            F.sum("usage_rate").alias("rate")
        )
    )
    max_rates = pair_rates.groupBy(*SNAPSHOT_KEY).agg(F.max("rate").alias("heaviest"))
    gain = (
        balance.synergy * F.col("rate") / F.col("heaviest") / max(math.comb(size, 2), 1)
    )
    with_max_rate = together.lookup(
        together.gather(pair_rates), materialize(max_rates), SNAPSHOT_KEY, "inner"
    )
    return symmetrize_links(
        with_max_rate.select(*SNAPSHOT_KEY, "low", "high", gain.alias("gain"))
    )
