"""Dependency graph of the models and raw tables."""

from collections.abc import Iterable, Sequence
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tierlens.functions.keys import surrogate_key
from tierlens.operators.gathering import ScopePartitioning
from tierlens.plans import intermediate, marts, staging
from tierlens.scratch import materialize
from tierlens.session import run_concurrently
from tierlens.sources import tables
from tierlens.sources.snapshots import shred_moves
from tierlens.sources.store import TableStore
from tierlens.sources.tables import ENTITY_KEY, SNAPSHOT_KEY, Table

STAGING_MODELS = (
    "stage_pokemon",
    "stage_moves",
    "stage_types",
    "stage_abilities",
    "stage_evolutions",
    "stage_usage",
    "stage_teammates",
    "stage_movesets",
    "stage_sets",
)
# Large deduplicated models shared by several downstream models.
SHARED_STAGING = ("stage_usage", "stage_teammates")
INTERMEDIATE_MODELS = ("movepool", "type_matchups", "usage_trends", "teammate_pairs")
MODELS = (*STAGING_MODELS, *INTERMEDIATE_MODELS, *(mart.name for mart in marts.MARTS))

# Below this total size in bytes, shuffling the snapshot documents is faster than scanning them a second time.
FETCH_LATE_ABOVE = 256 << 20

# These surrogate keys are never persisted, as they would take several times the space of their source rows.
_STAGING_SURROGATE_KEYS = {
    "usage_id": staging.USAGE_KEY,
    "teammate_id": staging.EDGE_KEY,
}


class Warehouse:
    """Exposes every model as a lazy DataFrame over the raw tables. Only a model's upstream tables need to exist.

    A mart is read from ``built`` if it is materialized there, and derived otherwise. The models are documented in
    ``staging``, ``intermediate`` and ``marts``.
    """

    def __init__(self, raw: TableStore, built: TableStore | None = None) -> None:
        self.raw = raw
        self.built = built

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> Self:
        """Open the warehouse in ``folder``, using the marts from its last build."""
        store = TableStore(spark, folder)
        return cls(store, built=store)

    def model(self, name: str) -> DataFrame:
        """Return a model by name."""
        if name not in MODELS:
            raise KeyError(f"There is no model named {name!r}.")
        return getattr(self, name)

    def whole_model(self, name: str) -> DataFrame:
        """Return a model by name, optimized for a full scan such as a quality check."""
        return self.all_movesets if name == "stage_movesets" else self.model(name)

    def create_views(self, names: Iterable[str] = MODELS) -> None:
        """Register models as temporary views for ``spark.sql``."""
        for name in names:
            self.model(name).createOrReplaceTempView(name)

    def store_staged(self, *names: str) -> Self:
        """Materialize the given staging models for reuse. Call this before accessing their downstream models."""
        materialized_dfs = run_concurrently(
            self.raw.spark, (partial(self._computed_once, name) for name in names)
        )
        vars(self).update(zip(names, materialized_dfs, strict=True))
        return self

    def gathered_teammates(
        self, scope: Sequence[str] = SNAPSHOT_KEY
    ) -> tuple[DataFrame, ScopePartitioning]:
        """Stage and partition teammates in one shuffle, for full scans. Return the DataFrame and its partitioning."""
        raw_df = self.raw.read(tables.RAW_TEAMMATES)
        partitioning = ScopePartitioning.fitted(raw_df, scope)
        return staging.stage_teammates(partitioning.gather(raw_df)), partitioning

    def entities_named(self, names_df: DataFrame) -> DataFrame:
        """Return a superset of the ``dim_pokemon`` rows with these names, without deriving the full dimension."""
        if self._is_stored(marts.DIM_POKEMON):
            return self.dim_pokemon
        return marts.dim_pokemon(
            staging.stage_pokemon(self._current(tables.RAW_POKEMON, names_df))
        )

    def moves_named(self, names_df: DataFrame) -> DataFrame:
        """Return a superset of the ``dim_moves`` rows with these names, without deriving the full dimension."""
        if self._is_stored(marts.DIM_MOVES):
            return self.dim_moves
        return marts.dim_moves(
            staging.stage_moves(self._current(tables.RAW_MOVES, names_df))
        )

    @cached_property
    def stage_pokemon(self) -> DataFrame:
        return staging.stage_pokemon(self.raw.read(tables.RAW_POKEMON))

    @cached_property
    def stage_moves(self) -> DataFrame:
        return staging.stage_moves(self.raw.read(tables.RAW_MOVES))

    @cached_property
    def stage_types(self) -> DataFrame:
        return staging.stage_types(self.raw.read(tables.RAW_TYPES))

    @cached_property
    def stage_abilities(self) -> DataFrame:
        return staging.stage_abilities(self.raw.read(tables.RAW_ABILITIES))

    @cached_property
    def stage_evolutions(self) -> DataFrame:
        return staging.stage_evolutions(self.raw.read(tables.RAW_EVOLUTIONS))

    @cached_property
    def stage_usage(self) -> DataFrame:
        return staging.stage_usage(self._raw_usage)

    @cached_property
    def stage_teammates(self) -> DataFrame:
        return staging.stage_teammates(self.raw.read(tables.RAW_TEAMMATES))

    @cached_property
    def stage_movesets(self) -> DataFrame:
        return staging.stage_movesets(self.raw.read(tables.RAW_MOVESETS))

    @cached_property
    def stage_sets(self) -> DataFrame:
        return staging.stage_sets(self.raw.read(tables.RAW_SETS))

    @cached_property
    def all_movesets(self) -> DataFrame:
        """``stage_movesets`` optimized for a full scan. Large tables use late materialization for payloads."""
        raw_df = self.raw.read(tables.RAW_MOVESETS)
        return staging.stage_movesets(
            raw_df, fetch_late=self.raw.size(tables.RAW_MOVESETS) > FETCH_LATE_ABOVE
        )

    @cached_property
    def current_pokemon(self) -> DataFrame:
        """The latest staged entity per id."""
        return staging.stage_pokemon(self._current(tables.RAW_POKEMON))

    @cached_property
    def current_abilities(self) -> DataFrame:
        """The latest staged ability per id."""
        return staging.stage_abilities(self._current(tables.RAW_ABILITIES))

    @cached_property
    def current_types(self) -> DataFrame:
        """The latest staged type per id."""
        return staging.stage_types(self._current(tables.RAW_TYPES))

    @cached_property
    def current_evolutions(self) -> DataFrame:
        """The latest staged evolution chain per id."""
        return staging.stage_evolutions(self._current(tables.RAW_EVOLUTIONS))

    @cached_property
    def usage(self) -> DataFrame:
        """``fct_usage`` without its surrogate keys, so deriving it does not require the catalog."""
        df = self.fct_usage if self._is_stored(marts.FCT_USAGE) else self.stage_usage
        return df.select(*ENTITY_KEY, "usage_pct", "rank", "raw_count")

    @cached_property
    def move_usage(self) -> DataFrame:
        """``fct_moveset`` without its surrogate keys, so deriving it does not require the catalog."""
        df = (
            self.fct_moveset
            if self._is_stored(marts.FCT_MOVESET)
            else shred_moves(self.stage_movesets)
        )
        return df.select(*ENTITY_KEY, "move_name", "move_usage_pct")

    @cached_property
    def dated_moves(self) -> DataFrame:
        """The rows of ``fct_moveset`` before they are joined to the catalog."""
        return marts.dated_moves(self.all_movesets, self.dim_tiers, self.dim_months)

    @cached_property
    def movepool(self) -> DataFrame:
        return intermediate.movepool(self.current_pokemon)

    @cached_property
    def type_matchups(self) -> DataFrame:
        return intermediate.type_matchups(self.current_types)

    @cached_property
    def usage_trends(self) -> DataFrame:
        return intermediate.usage_trends(self.stage_usage)

    @cached_property
    def teammate_pairs(self) -> DataFrame:
        # Deduplicating materialized usage again changes no rows, but tells the optimizer that its keys are unique.
        # Spark can then eliminate the joins when a query selects only edge columns.
        return intermediate.teammate_pairs(
            self.stage_teammates, staging.stage_usage(self.stage_usage)
        )

    @cached_property
    def all_teammate_pairs(self) -> DataFrame:
        """``teammate_pairs`` optimized for a full scan. The edges are counted first, then shuffled only once."""
        edges_df, partitioning = self.gathered_teammates()
        return intermediate.teammate_pairs(
            edges_df, self.stage_usage, join=partitioning.lookup
        )

    @cached_property
    def dim_pokemon(self) -> DataFrame:
        return self._mart(marts.DIM_POKEMON)

    @cached_property
    def dim_moves(self) -> DataFrame:
        return self._mart(marts.DIM_MOVES)

    @cached_property
    def dim_abilities(self) -> DataFrame:
        return self._mart(marts.DIM_ABILITIES)

    @cached_property
    def dim_tiers(self) -> DataFrame:
        return self._mart(marts.DIM_TIERS)

    @cached_property
    def dim_months(self) -> DataFrame:
        return self._mart(marts.DIM_MONTHS)

    @cached_property
    def fct_usage(self) -> DataFrame:
        return self._mart(marts.FCT_USAGE)

    @cached_property
    def fct_moveset(self) -> DataFrame:
        return self._mart(marts.FCT_MOVESET)

    def derive(self, mart: Table, arrange: marts.LayoutFn | None = None) -> DataFrame:
        """Compute a mart from its upstream models, even if it is materialized. ``arrange`` applies only to facts."""
        match mart:
            case marts.DIM_POKEMON:
                return marts.dim_pokemon(self.current_pokemon)
            case marts.DIM_MOVES:
                return marts.dim_moves(
                    staging.stage_moves(self._current(tables.RAW_MOVES))
                )
            case marts.DIM_ABILITIES:
                return marts.dim_abilities(self.current_abilities)
            case marts.DIM_TIERS:
                return marts.dim_tiers(self._raw_usage)
            case marts.DIM_MONTHS:
                return marts.dim_months(self._raw_usage)
            case marts.FCT_USAGE:
                return marts.fct_usage(
                    self.stage_usage, self.dim_pokemon, arrange=arrange
                )
            case marts.FCT_MOVESET:
                return marts.fct_moveset(
                    self.dated_moves, self.dim_pokemon, self.dim_moves, arrange=arrange
                )
        raise KeyError(f"{mart.name} is not a mart.")

    @cached_property
    def _raw_usage(self) -> DataFrame:
        """Raw usage, shared by three models so that its month partitions are listed only once."""
        return self.raw.read(tables.RAW_USAGE)

    def _computed_once(self, name: str) -> DataFrame:
        df = (
            self.gathered_teammates()[0]
            if name == "stage_teammates"
            else self.model(name)
        )
        ids = {
            column: surrogate_key(*key)
            for column, key in _STAGING_SURROGATE_KEYS.items()
            if column in df.columns
        }
        return materialize(df.drop(*ids)).withColumns(ids).select(df.columns)

    def _is_stored(self, mart: Table) -> bool:
        return self.built is not None and self.built.is_complete(mart)

    def _mart(self, mart: Table) -> DataFrame:
        return self.built.read(mart) if self._is_stored(mart) else self.derive(mart)

    def _current(self, table: Table, names_df: DataFrame | None = None) -> DataFrame:
        df = self.raw.read(table)
        return staging.get_latest_documents(
            df if names_df is None else staging.filter_by_historical_names(df, names_df)
        )
