"""Type 2 slowly changing dimension (SCD) for entities, derived from repeated catalog loads."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tierlens.plans.marts import STAT_COLUMNS, TYPE_COLUMNS, with_types_and_stats
from tierlens.plans.staging import get_latest_documents, stage_pokemon

TRACKED_COLUMNS = ("pokemon_name", *TYPE_COLUMNS, *STAT_COLUMNS)


def catalog_history(raw_pokemon: DataFrame) -> DataFrame:
    """Return one row per entity version. A load starts a version if a tracked value differs from the previous load.

    Duplicates are removed first, then unchanged reloads within each day. However often an id is loaded, the window over
    its full history only processes its changes and one row per day.
    """
    loads = with_types_and_stats(
        stage_pokemon(get_latest_documents(raw_pokemon, per_load=True))
    ).select("pokemon_id", "ingested_at", F.struct(*TRACKED_COLUMNS).alias("tracked"))
    daily_window = Window.partitionBy("pokemon_id", F.to_date("ingested_at")).orderBy(
        "ingested_at"
    )
    history_window = Window.partitionBy("pokemon_id").orderBy("ingested_at")
    return _filter_changed_loads(
        _filter_changed_loads(loads, daily_window), history_window
    ).select(
        "pokemon_id",
        F.row_number().over(history_window).cast("long").alias("version"),
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(history_window).alias("valid_to"),
        "tracked.*",
    )


def _filter_changed_loads(loads: DataFrame, window: WindowSpec) -> DataFrame:
    is_change = ~F.col("tracked").eqNullSafe(F.lag("tracked").over(window))
    return (
        loads.withColumn("is_change", is_change).filter("is_change").drop("is_change")
    )
