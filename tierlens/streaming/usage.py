"""Models maintained incrementally from a stream of raw usage rows that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierlens.operators.joins import lookup
from tierlens.operators.ranking import latest_per_key, top_per_group
from tierlens.plans import marts
from tierlens.plans.staging import USAGE_PRECEDENCE, stage_usage
from tierlens.scratch import materialize
from tierlens.sources.store import TableStore
from tierlens.sources.tables import ENTITY_KEY, SERIES_KEY, Table
from tierlens.streaming.runner import MicroBatch, start

LIVE_USAGE_FACT = Table(
    "live_usage_fact",
    {**marts.FCT_USAGE.columns, "ingested_at": "timestamp"},
    by_month=True,
    by_tier=True,
    merge_key=ENTITY_KEY,
)

# A row is appended whenever the latest two months of a series change. "months" holds those two, newest first.
MOVER_REVISIONS = Table(
    "mover_revisions",
    {
        "pokemon_name": "string",
        "tier": "string",
        "month": "string",
        "usage_pct": "double",
        "rank": "bigint",
        "prev_month": "string",
        "usage_pct_delta": "double",
        "rank_change": "bigint",
        "months": "array<struct<month string, ingested_at timestamp, usage_pct double, rank bigint, raw_count bigint>>",
    },
)

# The latest revision of each series. A batch reads only its own tiers from here instead of scanning the growing log.
CURRENT_MOVERS = Table(
    "current_movers", MOVER_REVISIONS.columns, by_tier=True, merge_key=SERIES_KEY
)


def maintain_usage_fact(
    raw_usage: DataFrame,
    dim_pokemon: DataFrame,
    target: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each batch into ``live_usage_fact``, keeping the latest load per key to handle late and duplicate rows."""
    target.create(LIVE_USAGE_FACT)
    pokemon_df = materialize(
        dim_pokemon.select("pokemon_key", "pokemon_id", "pokemon_name")
    )

    def upsert(batch: MicroBatch) -> None:
        existing_df = target.read_for_update(LIVE_USAGE_FACT, touched_by=batch.rows)
        updates_df = marts.add_usage_keys(stage_usage(batch.rows), pokemon_df)
        matched_df = lookup(
            existing_df,
            batch.rows.select(*ENTITY_KEY).distinct(),
            ENTITY_KEY,
            "left_semi",
        )
        target.merge(
            LIVE_USAGE_FACT,
            latest_per_key(
                matched_df.unionByName(updates_df), ENTITY_KEY, USAGE_PRECEDENCE
            ),
        )

    return start("usage_fact", raw_usage, target, upsert, interval)


def track_usage_movers(
    raw_usage: DataFrame, target: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Append to ``mover_revisions`` for every series that a batch changes.

    State holds only the latest two months per series, since an older month can never re-enter the latest two.
    """
    target.create(MOVER_REVISIONS)
    target.create(CURRENT_MOVERS)
    return start("usage_movers", raw_usage, target, _upsert_movers, interval)


def usage_movers(store: TableStore) -> DataFrame:
    """Return each series' latest month and its change from the previous one, as of the latest batch."""
    return store.read(CURRENT_MOVERS).drop("months")


def _upsert_movers(batch: MicroBatch) -> None:
    series_df = batch.rows.select(*SERIES_KEY).distinct()
    existing_df = batch.target.read_for_update(CURRENT_MOVERS, series_df).join(
        series_df, list(SERIES_KEY), "left_semi"
    )
    observations_df = existing_df.select(*SERIES_KEY, F.inline("months")).unionByName(
        batch.rows
    )
    deduplicated_df = latest_per_key(observations_df, ENTITY_KEY, USAGE_PRECEDENCE)
    latest_months_df = (
        top_per_group(deduplicated_df, SERIES_KEY, [F.desc("month")], 2)
        .groupBy(*SERIES_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("month", *USAGE_PRECEDENCE)), asc=False
            ).alias("months")
        )
    )
    changed_df = latest_months_df.join(
        existing_df, [*SERIES_KEY, "months"], "left_anti"
    ).selectExpr("*", "months[0] AS latest", "get(months, 1) AS previous")
    movers_df = changed_df.selectExpr(
        *SERIES_KEY,
        "months",
        "latest.*",
        "previous.month AS prev_month",
        "latest.usage_pct - previous.usage_pct AS usage_pct_delta",
        "previous.rank - latest.rank AS rank_change",
    )
    movers_df = batch.keep("movers", movers_df)
    # Write the revision log first: a replay only detects the same changes until they are merged into the current state.
    batch.append(MOVER_REVISIONS, movers_df)
    batch.target.merge(CURRENT_MOVERS, movers_df)
