"""Load responses and files from the landing zone into the append-only raw tables.

A run is identified by its ``ingested_at``. Rerunning with the same timestamp appends only the missing rows.
Invalid documents are quarantined and never block the rest of the load.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.functions.documents import is_json, deduplicate_json_keys
from tierlens.functions.tiers import format_of, generation_of, is_regular_tier
from tierlens.operators.joins import lookup
from tierlens.scratch import materialize, materialize_with_metrics
from tierlens.session import run_concurrently
from tierlens.sources import catalog, feeds, files
from tierlens.sources.responses import (
    FAILED,
    LOADED,
    SKIPPED,
    loaded,
    derive_load_outcome,
)
from tierlens.sources.snapshots import is_valid_snapshot, shred_teammates, shred_usage
from tierlens.sources.store import TableStore
from tierlens.sources.tables import (
    CATALOG_TABLES,
    RAW_MOVESETS,
    RAW_SETS,
    RAW_TEAMMATES,
    RAW_USAGE,
    SNAPSHOT_KEY,
    Table,
)

logger = logging.getLogger(__name__)

NO_MONTHS = "no months"

UNLOADED_RESPONSES = Table(
    "unloaded_responses",
    {
        "ingested_at": "timestamp",
        "source_url": "string",
        "outcome": "string",
        "http_status": "int",
        "payload": "string",
    },
)
REJECTED_TEAMMATES = Table("rejected_teammates", RAW_TEAMMATES.columns)
REJECTED_LINES = Table(
    "rejected_lines",
    {
        "raw_table": "string",
        "outcome": "string",
        "month": "string",
        "source_url": "string",
        "line": "string",
    },
)

# Maps each row count column of a snapshot report to the table it counts.
ROW_COUNT_TABLES = {
    "usage_rows": RAW_USAGE,
    "moveset_rows": RAW_MOVESETS,
    "teammate_rows": RAW_TEAMMATES,
    "rejected_rows": REJECTED_TEAMMATES,
}


@dataclass(frozen=True)
class LoadReport:
    """Results and metrics of a load.

    Attributes:
        details: One row per snapshot, endpoint or document.
        unloaded: The skipped or failed responses, as quarantined in ``unloaded_responses``.
        totals: Aggregate counts for the run.
        errors: Run-level errors.
    """

    details: DataFrame
    unloaded: DataFrame
    totals: Mapping[str, int]
    errors: Sequence[str] = ()


@dataclass(frozen=True)
class IngestRun:
    """A single load into a store. If ``months`` is set, reads of the run's rows are pruned to those partitions."""

    store: TableStore
    ingested_at: datetime
    months: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if self.ingested_at.tzinfo is None:
            raise ValueError(
                "A run's time needs a time zone; otherwise it would depend on the machine."
            )

    def append(self, *writes: tuple[Table, DataFrame]) -> None:
        """Add ``ingested_at`` to each DataFrame and append it to its table. The writes run concurrently."""
        run_concurrently(
            self.store.spark, (partial(self._append, table, df) for table, df in writes)
        )

    def stored(self, table: Table) -> DataFrame:
        """Return the rows of ``table`` with this run's ``ingested_at``."""
        return self.store.read(table).filter(self._is_own(table))

    def _is_own(self, table: Table) -> Column:
        matches_run = F.col("ingested_at") == self.ingested_at
        return (
            matches_run & F.col("month").isin(self.months)
            if table.by_month and self.months is not None
            else matches_run
        )

    def _append(self, table: Table, df: DataFrame) -> None:
        timestamped_df = df.withColumn("ingested_at", F.lit(self.ingested_at))
        self.store.append_once(table, timestamped_df, this_load=self._is_own(table))


def load_snapshots(
    responses: DataFrame,
    run: IngestRun,
    generation: int | None = None,
    suffix: str | None = None,
    months: int = feeds.MONTHS_PER_GENERATION,
) -> LoadReport:
    """Load each generation's latest published ``months`` of snapshots, optionally for one generation or tier suffix.

    If the directory listings contain no months, nothing is loaded and an error is reported. Edges with a null usage
    rate are rejected.
    """
    published_months = materialize(feeds.discover_months(responses))
    errors = [NO_MONTHS] if published_months.isEmpty() else []
    if errors:
        logger.error("The directory listings name no month, so no snapshot is loaded.")
    target_months = feeds.select_era_months(published_months, months, generation)
    snapshot_responses = feeds.filter_snapshot_responses(responses).filter(
        is_regular_tier("tier")
    )
    if suffix is not None:
        snapshot_responses = snapshot_responses.filter(format_of("tier") == suffix)
    snapshot_responses = snapshot_responses.withColumn(
        "generation", generation_of("tier")
    )
    selected_responses = lookup(
        snapshot_responses, target_months, ["generation", "month"], "left_semi"
    )
    return replace(
        _append_snapshots(feeds.classify_snapshots(selected_responses), run),
        errors=errors,
    )


def load_snapshot_files(source_dir: str, run: IngestRun) -> LoadReport:
    """Load every snapshot from a mirror of the statistics site, using its path within ``source_dir`` as its URL."""
    files_df = files.scan_snapshots(run.store.spark, source_dir, run.ingested_at)
    classified_df = _with_outcome(files_df, is_valid_snapshot("payload"))
    return _append_snapshots(
        classified_df.withColumnRenamed("source_path", "source_url"), run
    )


def load_document_files(
    source_dir: str, run: IngestRun, whole_files: bool = False
) -> LoadReport:
    """Append the JSON documents in ``source_dir/<raw table>/`` to the matching catalog and sets tables."""
    target_tables = {table.name: table for table in (*CATALOG_TABLES, RAW_SETS)}
    documents = files.scan_documents(
        run.store.spark, source_dir, run.ingested_at, whole_files
    )
    is_valid = F.col("raw_table").isin(*target_tables) & is_json("payload")
    classified_df, totals = materialize_with_metrics(
        _deduplicate_payload_keys(_with_outcome(documents, is_valid)),
        **_outcome_counts(),
    )
    run.append(
        *(
            (table, loaded(classified_df).filter(F.col("raw_table") == name))
            for name, table in target_tables.items()
        ),
        (UNLOADED_RESPONSES, unloaded(classified_df)),
    )
    logger.info("Loaded documents: %s", totals)
    return LoadReport(
        classified_df.select("raw_table", "source_url", "outcome"),
        unloaded(classified_df),
        totals,
    )


def load_sets(responses: DataFrame, run: IngestRun) -> LoadReport:
    """Append the latest response for each recommended-sets URL if it is valid JSON, removing only duplicate keys."""
    classified_df, totals = materialize_with_metrics(
        _deduplicate_payload_keys(feeds.classify_sets(responses)), **_outcome_counts()
    )
    run.append(
        (RAW_SETS, loaded(classified_df)), (UNLOADED_RESPONSES, unloaded(classified_df))
    )
    logger.info("Loaded recommended sets: %s", totals)
    return LoadReport(
        classified_df.select("source_url", "outcome"), unloaded(classified_df), totals
    )


def load_catalog(
    responses: DataFrame, run: IngestRun, endpoint: str | None = None
) -> LoadReport:
    """Follow pagination for one or all endpoints, and append each listed resource once per reference."""
    target_tables = (
        catalog.ENDPOINT_TABLES
        if endpoint is None
        else {endpoint: catalog.ENDPOINT_TABLES[endpoint]}
    )
    classified_df = materialize(
        catalog.classify_responses(catalog.prune_resource_bodies(responses))
    )
    pages = materialize(
        catalog.follow_pagination(classified_df).filter(
            F.col("endpoint").isin(*target_tables)
        )
    )
    stubs = (
        catalog.extract_resource_stubs(pages).select("endpoint", "source_url").dropna()
    )
    resources = materialize(
        _deduplicate_payload_keys(
            catalog.classify_resource_stubs(materialize(stubs), responses)
        )
    )

    quarantined_df = unloaded(resources).union(unloaded(pages, is_list_page=True))
    run.append(
        *(
            (table, loaded(resources).filter(F.col("endpoint") == name))
            for name, table in target_tables.items()
        ),
        (UNLOADED_RESPONSES, quarantined_df),
    )

    # Each row counts once toward its kind. The first DataFrame has a null kind, to keep empty endpoints in the report.
    event_dfs = [
        run.store.spark.range(1)
        .select(F.explode(F.lit(list(target_tables))), F.lit(None))
        .toDF("endpoint", "kind"),
        loaded(pages).selectExpr("endpoint", "'pages_read'"),
        *(
            run.stored(table).selectExpr(f"'{name}'", "'rows_loaded'")
            for name, table in target_tables.items()
        ),
        resources.filter(F.col("outcome") == FAILED).selectExpr(
            "endpoint", "'failures'"
        ),
    ]
    count_columns = ("pages_read", "rows_loaded", "failures")
    details = _count_by_kind(event_dfs, ["endpoint"], count_columns).withColumn(
        "raw_table", catalog.get_raw_table_name("endpoint")
    )
    details = details.select("endpoint", "raw_table", *count_columns)
    details, totals = materialize_with_metrics(
        details, **{column: F.sum(column) for column in count_columns}
    )
    logger.info("Loaded the catalog: %s", totals)
    return LoadReport(details, quarantined_df, totals)


def load_rows(source_dir: str, store: TableStore, table: Table) -> None:
    """Append the newline-delimited JSON rows in ``source_dir`` and quarantine invalid lines with a reason.

    Rows are not deduplicated and carry their own ``ingested_at``, so loading a directory twice appends its rows twice;
    staging removes the duplicates.
    """
    lines = materialize(files.scan_rows(store.spark, source_dir, table))
    month = F.col("row.month") if "month" in table.columns else F.lit(None)
    valid_df = lines.filter(F.col("outcome") == files.APPENDED).select("row.*")
    rejected_df = lines.filter(F.col("outcome") != files.APPENDED).withColumns(
        {"raw_table": F.lit(table.name), "month": month}
    )
    run_concurrently(
        store.spark,
        [
            partial(store.append, table, valid_df),
            partial(store.append, REJECTED_LINES, rejected_df),
        ],
    )


def count_line_outcomes(store: TableStore, table: Table) -> DataFrame:
    """Count a snapshot table's appended rows and rejected lines by outcome and month."""
    appended_df = store.read(table).select(
        F.lit(files.APPENDED).alias("outcome"), "month"
    )
    rejected_df = (
        store.read(REJECTED_LINES)
        .filter(F.col("raw_table") == table.name)
        .select("outcome", "month")
    )
    lines = appended_df.union(rejected_df).fillna({"month": "unknown"})
    return lines.groupBy("outcome", "month").agg(F.count("*").alias("row_count"))


def unloaded(classified_df: DataFrame, is_list_page: bool = False) -> DataFrame:
    """Return the skipped or failed responses to quarantine for inspection."""
    quarantined_df = classified_df.filter(F.col("outcome") != LOADED).select(
        "source_url", "outcome", "http_status", "payload"
    )
    return quarantined_df.withColumn("is_list_page", F.lit(is_list_page))


def _append_snapshots(classified_df: DataFrame, run: IngestRun) -> LoadReport:
    classified_df, metrics = materialize_with_metrics(
        classified_df, months=F.collect_set("month")
    )
    run = replace(run, months=metrics["months"])
    documents = feeds.filter_loadable_snapshots(classified_df)
    edges = shred_teammates(documents)
    run.append(
        (RAW_USAGE, shred_usage(documents)),
        (RAW_MOVESETS, documents),
        (RAW_TEAMMATES, edges.filter(F.isnotnull("usage_rate"))),
        (REJECTED_TEAMMATES, edges.filter(F.isnull("usage_rate"))),
        (UNLOADED_RESPONSES, unloaded(classified_df)),
    )

    stored_dfs = (
        run.stored(table).selectExpr(*SNAPSHOT_KEY, f"'{column}' AS kind")
        for column, table in ROW_COUNT_TABLES.items()
    )
    row_counts = _count_by_kind(stored_dfs, SNAPSHOT_KEY, ROW_COUNT_TABLES)
    details = (
        classified_df.select(*SNAPSHOT_KEY, "outcome")
        .join(row_counts, list(SNAPSHOT_KEY), "left")
        .fillna(0)
    )
    sum_exprs = {
        column: F.expr(f"coalesce(sum({column}), 0)") for column in ROW_COUNT_TABLES
    }
    details, totals = materialize_with_metrics(
        details, **_outcome_counts(), **sum_exprs
    )
    logger.info("Loaded snapshots: %s", totals)
    return LoadReport(details, unloaded(classified_df), totals)


def _deduplicate_payload_keys(classified_df: DataFrame) -> DataFrame:
    """Remove duplicate JSON keys from loadable payloads. Quarantined payloads are left unchanged."""
    deduplicated_payload = F.when(
        F.col("outcome") == LOADED, deduplicate_json_keys("payload")
    )
    return classified_df.withColumn(
        "payload", deduplicated_payload.otherwise(F.col("payload"))
    )


def _count_by_kind(
    event_dfs: Iterable[DataFrame], group_keys: Sequence[str], kinds: Iterable[str]
) -> DataFrame:
    count_exprs = (F.expr(f"count_if(kind = '{kind}') AS {kind}") for kind in kinds)
    return reduce(DataFrame.union, event_dfs).groupBy(*group_keys).agg(*count_exprs)


def _with_outcome(files_df: DataFrame, is_valid: Column) -> DataFrame:
    return files_df.withColumns(
        {
            "outcome": derive_load_outcome(is_valid),
            "http_status": F.lit(None).cast("int"),
        }
    )


def _outcome_counts() -> dict[str, Column]:
    return {
        outcome: F.count_if(F.col("outcome") == outcome)
        for outcome in (LOADED, SKIPPED, FAILED)
    }
