"""Build teams from usage and teammate edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.operators.columns import with_column_once
from tierlens.operators.joins import lookup
from tierlens.operators.ranking import first_per_key, top_per_group
from tierlens.plans.staging import stage_teammates
from tierlens.scratch import materialize
from tierlens.sources.tables import ENTITY_KEY, SNAPSHOT_KEY

TEAM_SIZE = 6


def top_ranked_entities(usage: DataFrame) -> DataFrame:
    """Return the top-ranked entity (the lead) per snapshot."""
    return first_per_key(
        usage.select(*ENTITY_KEY, "rank", "usage_pct"),
        SNAPSHOT_KEY,
        ["rank", "pokemon_name"],
    )


def top_k_edges(edges: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` outgoing edges by usage rate per entity and snapshot, with their ``position``."""
    return top_per_group(edges, ENTITY_KEY, [F.desc("usage_rate"), "teammate_name"], k)


def top_teams(usage: DataFrame, edges: DataFrame, size: int = TEAM_SIZE) -> DataFrame:
    """Return each snapshot's lead and its top teammates by usage rate. All edges are eligible, including self-loops.

    ``edges`` may be raw or staged. Raw is cheaper, because then only the leads' edges are deduplicated.
    """
    leads = top_ranked_entities(usage)
    lead_edges = stage_teammates(lookup(edges, leads, ENTITY_KEY, "left_semi"))
    teammates = top_k_edges(lead_edges, size - 1).select(
        *SNAPSHOT_KEY,
        (F.col("position") + 1).alias("slot"),
        F.col("teammate_name").alias("pokemon_name"),
        F.col("usage_rate").alias("co_occurrence_with_lead"),
    )
    first_slot = leads.select(
        *SNAPSHOT_KEY, F.lit(1).cast("long").alias("slot"), "pokemon_name", "usage_pct"
    )
    return first_slot.unionByName(teammates, allowMissingColumns=True)


def top_team(
    usage: DataFrame, edges: DataFrame, tier: str, month: str, size: int = TEAM_SIZE
) -> DataFrame:
    """Return the top team for one snapshot, ordered by slot."""
    in_snapshot = (F.col("tier") == tier) & (F.col("month") == month)
    return (
        top_teams(usage.filter(in_snapshot), edges.filter(in_snapshot), size)
        .drop(*SNAPSHOT_KEY)
        .orderBy("slot")
        .limit(size)
    )


def greedy_teams(
    usage: DataFrame, edges: DataFrame, size: int = TEAM_SIZE
) -> DataFrame:
    """Build each snapshot's team from its lead by greedily taking the highest-rate edge from a member to a non-member.

    While a slot is free, at most ``size - 2`` of a member's edges point to other members, so only its top ``size - 1``
    edges can ever be selected. Each team therefore fits in one small row, extended by one join per slot.
    """
    adjacency_lists = materialize(
        top_k_edges(edges.filter("pokemon_name != teammate_name"), size - 1)
        .groupBy(*ENTITY_KEY)
        .agg(F.collect_list(F.struct("teammate_name", "usage_rate")).alias("offers"))
    )
    lead_sql = "struct(pokemon_name, string(NULL) AS linked_to, double(NULL) AS co_occurrence_rate)"
    teams = top_ranked_entities(usage).selectExpr(
        *ENTITY_KEY, f"array({lead_sql}) AS members", "array() AS open_edges"
    )
    for slot in range(1, size):
        teams = _add_best_candidate(
            teams.join(adjacency_lists, list(ENTITY_KEY), "left"), slot
        )
    members = teams.select(
        *SNAPSHOT_KEY, F.posexplode("members").alias("index", "member")
    )
    return members.filter("member.pokemon_name IS NOT NULL").selectExpr(
        *SNAPSHOT_KEY, "index + 1L AS slot", "member.*"
    )


def _add_best_candidate(teams: DataFrame, slot: int) -> DataFrame:
    """Add the latest member's edges (``offers``) to the frontier, then append the best edge's target to the team.

    The latest member is ``pokemon_name``, in ``slot``. Edge struct fields are ordered by sort priority. A team with an
    empty frontier (``open_edges``) gets a member with a null name in every remaining slot.
    """
    edge_sql = f"""struct(
        -offer.usage_rate AS lightness, offer.teammate_name AS target, {slot} AS source_slot,
        pokemon_name AS source, offer.usage_rate AS rate
    )"""
    candidate_edges_sql = (
        f"concat(open_edges, transform(coalesce(offers, array()), offer -> {edge_sql}))"
    )
    frontier = F.expr(
        f"filter({candidate_edges_sql}, edge -> NOT array_contains(members.pokemon_name, edge.target))"
    )
    new_member_sql = "struct(best.target AS pokemon_name, best.source AS linked_to, best.rate AS co_occurrence_rate)"
    return (
        with_column_once(teams, "open_edges", frontier)
        .withColumn("best", F.array_min("open_edges"))
        .selectExpr(
            *SNAPSHOT_KEY,
            "best.target AS pokemon_name",
            f"members || array({new_member_sql}) AS members",
            "open_edges",
        )
    )
