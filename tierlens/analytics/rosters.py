"""Teammate suggestions for incomplete saved teams.

A candidate's score is the sum of its rates with a team's members. Popular members are on many teams and have many
teammates, so joining every team to all its members' edges is a skewed many-to-many join. To limit the fan-out:

1. Generate candidates from each member's top edges only. A member whose edge count reaches that limit is a *hub*. Its
   rate with each candidate is looked up separately, so candidate scores are exact.
2. The sum of the hubs' cutoff rates is an upper bound on the score of any omitted candidate. A team is resolved if all
   its suggestions beat that bound.
3. Rescore the few unresolved teams using all their edges.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.analytics.teams import TEAM_SIZE
from tierlens.analytics.usage import filter_latest_month
from tierlens.functions.names import caseless
from tierlens.operators.columns import with_column_once
from tierlens.operators.joins import lookup, salted_join
from tierlens.operators.ranking import top_per_group
from tierlens.plans.staging import stage_teammates
from tierlens.scratch import materialize

LEADING_EDGES = 32
LINEUPS_PER_SLICE = 100
SCORE_DECIMALS = 6

_MEMBER_KEYS = ["tier", "member"]
_SUGGESTION_COLUMNS = ["position", "teammate_name", "score"]


def lineup(members: str = "members") -> Column:
    """Normalize a saved team's member names: drop nulls, lowercase, deduplicate and sort."""
    return F.sort_array(
        F.array_distinct(F.transform(F.array_compact(members), caseless))
    )


def roster_suggestions(
    rosters: DataFrame, edges: DataFrame, size: int = TEAM_SIZE
) -> DataFrame:
    """Suggest one teammate per free slot of each saved team, using positive-rate edges from its tier's latest month.

    Teams with the same tier and members are scored once. ``edges`` may be raw or staged.
    """
    teams = with_column_once(rosters, "lineup", lineup()).filter(
        F.size("lineup").between(1, size - 1)
    )
    lineups = materialize(
        teams.groupBy("tier", "lineup").agg(F.min("team_id").alias("lineup_id"))
    )
    members = lineups.withColumn("free_slots", size - F.size("lineup")).withColumn(
        "member", F.explode("lineup")
    )
    pair_rates = materialize(
        stage_teammates(filter_latest_month(edges))
        .filter("usage_rate > 0")
        .groupBy("tier", caseless("pokemon_name").alias("member"), "teammate_name")
        .agg(F.sum("usage_rate").alias("rate"))
    )
    sort_order = [F.round("rate", SCORE_DECIMALS).desc(), "teammate_name"]
    top_edges = materialize(
        top_per_group(pair_rates, _MEMBER_KEYS, sort_order, LEADING_EDGES)
    )
    hub_bounds = materialize(_compute_hub_bounds(members, top_edges))

    top_candidates = materialize(
        _best(_top_candidate_rates(members, top_edges, hub_bounds, pair_rates), size)
    )
    unresolved = _find_unresolved_lineups(hub_bounds, top_candidates)
    if not unresolved.isEmpty():
        rescored = _best(
            _all_candidate_rates(
                members.join(unresolved, "lineup_id", "left_semi"), pair_rates
            ),
            size,
        )
        top_candidates = top_candidates.join(
            unresolved, "lineup_id", "left_anti"
        ).unionByName(rescored)
    suggestions = top_candidates.join(lineups, "lineup_id")
    return lookup(teams, suggestions, ["tier", "lineup"], "inner").select(
        "team_id", *_SUGGESTION_COLUMNS
    )


def _compute_hub_bounds(members: DataFrame, top_edges: DataFrame) -> DataFrame:
    """For each lineup with hubs, return the hub names and the score and tie-break bounds for omitted candidates."""
    cutoff_edges = lookup(
        members,
        top_edges.filter(F.col("position") == LEADING_EDGES),
        _MEMBER_KEYS,
        "inner",
    )
    return cutoff_edges.groupBy("lineup_id").agg(
        F.collect_list("member").alias("hubs"),
        F.round(F.sum("rate"), SCORE_DECIMALS).alias("ceiling"),
        F.min("teammate_name").alias("last_name"),
    )


def _top_candidate_rates(
    members: DataFrame,
    top_edges: DataFrame,
    hub_bounds: DataFrame,
    pair_rates: DataFrame,
) -> DataFrame:
    """Return all member-candidate rates for the candidates generated from ``top_edges``."""
    members = members.join(hub_bounds.select("lineup_id", "hubs"), "lineup_id", "left")
    candidates = _exclude_lineup_members(
        lookup(members, top_edges, _MEMBER_KEYS, "inner")
    )
    columns = ["lineup_id", "free_slots", "teammate_name"]
    hub_candidate_pairs = candidates.select(
        *columns, "tier", F.explode("hubs").alias("member")
    ).distinct()
    hub_rates = lookup(
        hub_candidate_pairs, pair_rates, [*_MEMBER_KEYS, "teammate_name"], "inner"
    )
    non_hub_rates = candidates.filter(
        "hubs IS NULL OR NOT array_contains(hubs, member)"
    )
    return hub_rates.select(*columns, "rate").union(
        non_hub_rates.select(*columns, "rate")
    )


def _find_unresolved_lineups(
    hub_bounds: DataFrame, top_candidates: DataFrame
) -> DataFrame:
    """Find lineups where an omitted candidate could qualify for a slot. With a single hub, ties are broken by name."""
    cutoff_candidates = top_candidates.filter("position = free_slots")
    exceeds_bound = (
        F.col("score") > F.col("ceiling") + (F.size("hubs") + 1) * 10.0**-SCORE_DECIMALS
    )
    wins_tie = F.expr(
        "size(hubs) = 1 AND (score > ceiling OR score = ceiling AND teammate_name <= last_name)"
    )
    return (
        hub_bounds.join(cutoff_candidates, "lineup_id", "left")
        .filter(F.isnull("score") | ~(exceeds_bound | wins_tie))
        .select("lineup_id")
    )


def _all_candidate_rates(members: DataFrame, pair_rates: DataFrame) -> DataFrame:
    salt_counts = members.groupBy(_MEMBER_KEYS).agg(
        F.ceil(F.count("*") / LINEUPS_PER_SLICE).alias("slices")
    )
    members, pair_rates = (
        lookup(df, salt_counts, _MEMBER_KEYS, "inner") for df in (members, pair_rates)
    )
    return _exclude_lineup_members(
        salted_join(
            members, pair_rates, [*_MEMBER_KEYS, "slices"], F.col("slices"), "lineup_id"
        )
    )


def _exclude_lineup_members(rates: DataFrame) -> DataFrame:
    return rates.filter(~F.array_contains("lineup", caseless("teammate_name")))


def _best(rates: DataFrame, size: int) -> DataFrame:
    score = F.round(F.sum("rate"), SCORE_DECIMALS).alias("score")
    scores = rates.groupBy("lineup_id", "free_slots", "teammate_name").agg(score)
    top_candidates = top_per_group(
        scores, ["lineup_id"], [F.desc("score"), "teammate_name"], size - 1
    )
    return top_candidates.filter("position <= free_slots")
