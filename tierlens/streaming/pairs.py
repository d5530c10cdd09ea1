"""Join each load's teammate edges to its usage rows, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierlens.operators.gathering import ScopePartitioning
from tierlens.operators.joins import lookup
from tierlens.sources.store import TableStore
from tierlens.sources.tables import LOAD_KEY, Table
from tierlens.streaming.runner import MicroBatch, start

_PAIR_KEY = {
    "tier": "string",
    "month": "string",
    "ingested_at": "timestamp",
    "pokemon_name": "string",
    "teammate_name": "string",
}
_PAIR_VALUES = ("co_occurrence_rate", "pokemon_usage_pct", "teammate_usage_pct")

# All rows received from either stream. Usage rows have a null teammate_name.
PAIR_INPUTS = Table(
    "pair_inputs", {**_PAIR_KEY, "value": "double"}, by_month=True, by_tier=True
)

# A row is appended when a pair is first matched and whenever one of its values increases.
PAIR_REVISIONS = Table(
    "pair_revisions",
    {**_PAIR_KEY, **dict.fromkeys(_PAIR_VALUES, "double")},
    by_month=True,
    by_tier=True,
)


def match_teammate_pairs(
    raw_edges: DataFrame,
    raw_usage: DataFrame,
    target: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Append to ``pair_revisions`` once an edge and the usage rows of both endpoints have arrived for the same load.

    Either side can be arbitrarily late, so a stream-stream join would have to hold both tables in state. Instead, the
    inputs are stored partitioned by month and tier, and each batch reads only the partitions of its own loads.
    """
    target.create(PAIR_REVISIONS)
    edges_df = raw_edges.select(*_PAIR_KEY, F.col("usage_rate").alias("value"))
    usage_df = raw_usage.select(
        *LOAD_KEY, "pokemon_name", F.col("usage_pct").alias("value")
    )
    return start(
        "teammate_pairs",
        edges_df.unionByName(usage_df, allowMissingColumns=True),
        target,
        _append_pair_revisions,
        interval,
    )


def read_matched_pairs(store: TableStore) -> DataFrame:
    """Return each matched edge with the maximum rate and usage values received so far for its load."""
    revisions_df = store.read(PAIR_REVISIONS)
    revisions_df = ScopePartitioning.fitted(revisions_df, LOAD_KEY).gather(revisions_df)
    return revisions_df.groupBy(*_PAIR_KEY).agg(
        *(F.max(column).alias(column) for column in _PAIR_VALUES)
    )


def _append_pair_revisions(batch: MicroBatch) -> None:
    batch.append(PAIR_INPUTS, batch.rows)
    loads_df = batch.keep("loads", batch.rows.select(*LOAD_KEY).distinct())
    inputs_df, existing_revisions_df = (
        lookup(
            batch.target.read_for_update(table, touched_by=loads_df),
            loads_df,
            LOAD_KEY,
            "left_semi",
        )
        for table in (PAIR_INPUTS, PAIR_REVISIONS)
    )
    partitioning = ScopePartitioning.fitted(inputs_df, LOAD_KEY)
    inputs_df = partitioning.gather(inputs_df)
    pairs_df = _greatest(
        inputs_df.filter(F.isnotnull("teammate_name"))
    ).withColumnRenamed("value", "co_occurrence_rate")
    usage_df = batch.keep(
        "usage",
        _greatest(inputs_df.filter(F.isnull("teammate_name"))).drop("teammate_name"),
    )
    for endpoint in ("pokemon", "teammate"):
        endpoint_usage_df = usage_df.toDF(
            *LOAD_KEY, f"{endpoint}_name", f"{endpoint}_usage_pct"
        )
        pairs_df = partitioning.lookup(
            pairs_df, endpoint_usage_df, [*LOAD_KEY, f"{endpoint}_name"], "inner"
        )
    batch.append(
        PAIR_REVISIONS,
        pairs_df.join(existing_revisions_df, list(PAIR_REVISIONS.columns), "left_anti"),
    )


def _greatest(inputs_df: DataFrame) -> DataFrame:
    return inputs_df.groupBy(*_PAIR_KEY).agg(F.max("value").alias("value"))
