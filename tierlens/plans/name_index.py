"""Index from entity and move names to the month partitions of a fact table that contain them.

The index is stored in the fact's directory, so a rebuild removes it with the old data and cannot leave it stale. It is
built on first use, from the name columns alone. It may have false positives (names since removed from a month), but
never false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.functions.names import caseless, slug
from tierlens.operators.joins import lookup
from tierlens.sources.deltas import DeltaLog
from tierlens.sources.store import TableStore
from tierlens.sources.tables import Table


def get_join_name_columns(fact: Table) -> dict[str, Column]:
    """Map each of a fact's catalog foreign keys to the normalized name expression used to look it up."""
    name_exprs = {
        "pokemon_key": caseless("pokemon_name"),
        "move_key": slug("move_name"),
    }
    return {
        key_col: name_expr
        for key_col, name_expr in name_exprs.items()
        if key_col in fact.columns
    }


def find_months_with_names(
    store: TableStore, fact: Table, names: DataFrame
) -> list[str]:
    """Return the fact's months that may contain any of ``names``, given as rows of ``link`` and ``name``."""
    index = _get_index_log(store, fact)
    if not index.live():
        index.add(_build_index_entries(fact, store.read_for_update(fact)))
    matches = lookup(index.read(index.live()), names, ["link", "name"], "left_semi")
    return [month for (month,) in matches.select("month").distinct().collect()]


def update_name_index(store: TableStore, fact: Table, df: DataFrame) -> None:
    """Add the names in ``df`` to the fact's index, if it exists. Call this before writing the rows."""
    index = _get_index_log(store, fact)
    if index.live():
        index.add(_build_index_entries(fact, df))


def _get_index_log(store: TableStore, fact: Table) -> DeltaLog:
    return DeltaLog(
        store.spark,
        f"{store.path(fact)}/_names",
        "month string, link string, name string",
    )


def _build_index_entries(fact: Table, df: DataFrame) -> DataFrame:
    entries = (
        F.struct(F.lit(key_col).alias("link"), name_expr.alias("name"))
        for key_col, name_expr in get_join_name_columns(fact).items()
    )
    return df.select("month", F.inline(F.array(*entries))).distinct()
