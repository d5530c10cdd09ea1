"""Report queries over the warehouse in ``data_dir``. Marts that have not been built are computed on demand."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.analytics import (
    archetypes,
    counters,
    coverage,
    evolution,
    moves,
    network,
    rosters,
    summaries,
    team_search,
    teams,
    usage,
)
from tierlens.analytics.type_chart import TypeChart
from tierlens.functions.tiers import MAIN_FORMAT
from tierlens.operators.gathering import copartitioned_session
from tierlens.plans.warehouse import Warehouse
from tierlens.sources.store import TableStore
from tierlens.sources.tables import RAW_TEAMMATES, SNAPSHOT_KEY, TEAM_ROSTERS

# Default filters for reports on a single tier, month, entity or team.
DEFAULT_TIER = "gen9ou"
DEFAULT_MONTH = "2026-03"
DEFAULT_ENTITY = "Zorvanth"
DEFAULT_TEAM = (
    "Zorvanth",
    "Mirelquo",
    "Brask Ollun",
    "Tavrenix",
    "Kelbrume",
    "Oshkarel",
)


def meta_shifts(
    spark: SparkSession, data_dir: str, tier: str = DEFAULT_TIER, k: int = 20
) -> DataFrame:
    """Return the largest month-over-month usage changes in one tier."""
    return usage.meta_shifts(Warehouse.at(spark, data_dir).usage_trends, tier, k)


def meta_shifts_all_tiers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the largest month-over-month usage changes per tier."""
    return usage.meta_shifts_by_tier(Warehouse.at(spark, data_dir).usage_trends, k)


def cross_generation(
    spark: SparkSession,
    data_dir: str,
    tier_name: str = MAIN_FORMAT,
    max_rank: int = 20,
    min_generations: int = 2,
    k: int = 20,
) -> DataFrame:
    """Return entities that reach the top ranks of a format in multiple generations."""
    return usage.cross_generation(
        Warehouse.at(spark, data_dir).usage, tier_name, max_rank, min_generations, k
    )


def snapshot_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month entity and usage turnover per tier."""
    return usage.snapshot_turnover(Warehouse.at(spark, data_dir).usage)


def type_usage_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each type's share of usage per tier and month."""
    warehouse = Warehouse.at(spark, data_dir)
    return usage.type_usage_share(warehouse.usage, warehouse.dim_pokemon)


def stat_profile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up usage-weighted mean base stat total and speed by generation, tier and month."""
    warehouse = Warehouse.at(spark, data_dir)
    return usage.stat_profile_rollup(warehouse.usage, warehouse.dim_pokemon)


def top_moves(
    spark: SparkSession,
    data_dir: str,
    name: str = DEFAULT_ENTITY,
    tier: str = DEFAULT_TIER,
    month: str = DEFAULT_MONTH,
    k: int = 10,
) -> DataFrame:
    """Return one entity's most used moves in a tier and month, with their catalog attributes."""
    warehouse = Warehouse.at(spark, data_dir)
    return moves.top_moves(
        warehouse.move_usage, warehouse.moves_named, name, tier, month, k
    )


def top_moves_all_entities(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the most used moves per entity, tier and month."""
    warehouse = Warehouse.at(spark, data_dir)
    return moves.top_moves_by_entity(warehouse.move_usage, warehouse.dim_moves, k)


def move_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of physical, special and status moves per tier and month."""
    warehouse = Warehouse.at(spark, data_dir)
    return moves.move_class_mix(
        warehouse.move_usage, warehouse.dim_pokemon, warehouse.dim_moves
    )


def ability_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ability usage per entity, tier and month."""
    warehouse = Warehouse.at(spark, data_dir)
    return moves.ability_usage(warehouse.all_movesets, warehouse.dim_abilities)


def recommended_set_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moves in the latest recommended sets with their observed usage."""
    warehouse = Warehouse.at(spark, data_dir)
    return moves.recommended_set_moves(warehouse.stage_sets, warehouse.stage_movesets)


def similar_movepools(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find pairs of entities with movepools similar enough to substitute for each other."""
    return moves.similar_movepools(
        Warehouse.at(spark, data_dir).current_pokemon, threshold
    )


def top_team(
    spark: SparkSession,
    data_dir: str,
    tier: str = DEFAULT_TIER,
    month: str = DEFAULT_MONTH,
) -> DataFrame:
    """Return the top-ranked entity in a tier and month and its top five teammates by usage rate."""
    warehouse = Warehouse.at(spark, data_dir)
    return teams.top_team(
        warehouse.usage, warehouse.raw.read(RAW_TEAMMATES), tier, month
    )


def top_team_all_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top team per tier and month."""
    warehouse = Warehouse.at(spark, data_dir)
    return teams.top_teams(warehouse.usage, warehouse.raw.read(RAW_TEAMMATES))


def greedy_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a team per tier and month by greedily adding the teammate with the highest rate with any member."""
    warehouse = Warehouse.at(spark, data_dir)
    return teams.greedy_teams(warehouse.usage, warehouse.stage_teammates)


def balanced_team_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the team with the best combined usage, synergy and type coverage score per tier and month."""
    warehouse = Warehouse.at(copartitioned_session(spark), data_dir)
    edges, partitioning = warehouse.gathered_teammates()
    return team_search.balanced_teams(
        warehouse.usage,
        edges,
        warehouse.dim_pokemon,
        warehouse.type_matchups,
        together=partitioning,
    )


def roster_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest members for the free slots of each saved team."""
    store = TableStore(spark, data_dir)
    return rosters.roster_suggestions(
        store.read(TEAM_ROSTERS), store.read(RAW_TEAMMATES)
    )


def type_coverage(
    spark: SparkSession, data_dir: str, team: Sequence[str] = DEFAULT_TEAM
) -> DataFrame:
    """Compute the effectiveness of one team's own types against each defending type."""
    warehouse = Warehouse.at(spark, data_dir)
    names = spark.range(1).select(F.explode(F.lit(list(team)).cast("array<string>")))
    return coverage.type_coverage(
        team, warehouse.entities_named(names), warehouse.type_matchups
    )


def top_team_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the type coverage of the top team per tier and month."""
    warehouse = Warehouse.at(spark, data_dir)
    members = teams.top_teams(warehouse.usage, warehouse.raw.read(RAW_TEAMMATES))
    return coverage.team_coverage(
        members, SNAPSHOT_KEY, warehouse.dim_pokemon, warehouse.type_matchups
    )


def roster_type_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the type coverage of each saved team."""
    warehouse = Warehouse.at(spark, data_dir)
    team_rosters = warehouse.raw.read(TEAM_ROSTERS)
    return coverage.roster_type_coverage(
        team_rosters, warehouse.dim_pokemon, warehouse.type_matchups
    )


def roster_threats(spark: SparkSession, data_dir: str, max_rank: int = 20) -> DataFrame:
    """For each saved team, find the top-ranked entities in its tier that it cannot hit super-effectively."""
    warehouse = Warehouse.at(spark, data_dir)
    team_rosters = warehouse.raw.read(TEAM_ROSTERS)
    return coverage.roster_threats(
        team_rosters,
        warehouse.usage,
        warehouse.dim_pokemon,
        warehouse.type_matchups,
        max_rank,
    )


def attack_type_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each attacking type's effectiveness against the entities used in each tier and month."""
    warehouse = Warehouse.at(spark, data_dir)
    return coverage.attack_type_pressure(
        warehouse.usage, warehouse.dim_pokemon, warehouse.type_matchups
    )


def entity_counters(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Find the opponents whose observed moves are strongest against each entity, per tier and month."""
    warehouse = Warehouse.at(spark, data_dir)
    catalog = (
        warehouse.dim_pokemon,
        warehouse.dim_moves,
        TypeChart(warehouse.type_matchups),
    )
    return counters.entity_counters(warehouse.usage, warehouse.move_usage, *catalog, k)


def teammate_synergy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each teammate pair's lift over the share expected from the teammate's usage."""
    warehouse = Warehouse.at(spark, data_dir)
    return network.teammate_synergy(warehouse.stage_teammates, warehouse.usage)


def teammate_cores(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the strongest three-member cores per tier and month."""
    return network.teammate_cores(Warehouse.at(spark, data_dir).stage_teammates, k)


def teammate_groups(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Find the connected components of mutual top-``k`` teammates per tier and month."""
    return network.teammate_groups(Warehouse.at(spark, data_dir).stage_teammates, k)


def teammate_centrality(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Compute each entity's PageRank in the teammate graph across all tiers and months."""
    return network.teammate_centrality(
        Warehouse.at(spark, data_dir).stage_teammates, damping
    )


def archetype_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each entity to an archetype (play style) per tier and month."""
    warehouse = Warehouse.at(copartitioned_session(spark), data_dir)
    edges, partitioning = warehouse.gathered_teammates()
    return archetypes.archetype_members(edges, warehouse.usage, partitioning)


def team_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tier's archetypes with their core members and month-over-month growth or decline."""
    return archetypes.archetype_timeline(archetype_members(spark, data_dir))


def approx_distinct_teammates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct teammates and snapshots per entity."""
    return summaries.distinct_teammates(TableStore(spark, data_dir).read(RAW_TEAMMATES))


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of teammate usage rates per tier."""
    return summaries.rate_quantiles(Warehouse.at(spark, data_dir).stage_teammates)


def approx_frequent_pairs(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Return teammate pairs that appear in at least ``min_share`` of all snapshots."""
    return summaries.frequent_pairs(
        TableStore(spark, data_dir).read(RAW_TEAMMATES), min_share
    )


def evolution_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every species in each evolution chain, with its parent and base species."""
    return evolution.evolution_tree(Warehouse.at(spark, data_dir).current_evolutions)


def family_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage by evolution family."""
    warehouse = Warehouse.at(spark, data_dir)
    tree = evolution.evolution_tree(warehouse.current_evolutions)
    return evolution.family_usage(warehouse.usage, warehouse.dim_pokemon, tree)
