"""Bootstrap a new warehouse: load all three sources, build the marts, run the checks and summarize the run."""

from collections import Counter
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.jobs.build import build_marts
from tierlens.jobs.ingest import IngestRun, load_catalog, load_sets, load_snapshots
from tierlens.jobs.refresh import check_models
from tierlens.operators.columns import constant
from tierlens.plans.marts import MARTS
from tierlens.plans.warehouse import MODELS, SHARED_STAGING
from tierlens.session import run_concurrently
from tierlens.sources import tables
from tierlens.sources.responses import FAILED, SKIPPED
from tierlens.sources.store import TableStore

# The raw tables written by each load stage.
TABLES_BY_STAGE = {
    "catalog": tables.CATALOG_TABLES,
    "snapshots": tables.SNAPSHOT_TABLES,
    "sets": (tables.RAW_SETS,),
}


@dataclass(frozen=True)
class RunSummary:
    """Metrics and overall status of a run.

    Attributes:
        totals: One ``total`` per ``stage``, ``kind`` and ``subject``. The kinds are ``rows`` (per table), ``failed``
            (references per failed URL), ``skipped`` (snapshots), ``error`` and ``failed_checks`` (per model).
        passed: False if there was an error or a check failed. Failed documents alone do not fail a run.
    """

    totals: DataFrame
    passed: bool


def load_all_sources(
    landing: TableStore, store: TableStore, run_time: datetime
) -> RunSummary:
    """Load the catalog, every generation's snapshots and the recommended sets concurrently."""
    run = IngestRun(store, run_time)
    feed_responses = landing.read(tables.FEED_RESPONSES)
    loads = (
        (load_catalog, landing.read(tables.CATALOG_RESPONSES)),
        (load_snapshots, feed_responses),
        (load_sets, feed_responses),
    )
    results = run_concurrently(
        store.spark, (partial(loader, responses, run) for loader, responses in loads)
    )
    reports = dict(zip(TABLES_BY_STAGE, results, strict=True))

    summary_dfs = [
        _totals_to_df(
            store,
            "snapshots",
            "skipped",
            {"not found": reports["snapshots"].totals[SKIPPED]},
        )
    ]
    for stage, report in reports.items():
        failed_df = report.unloaded.filter(
            (F.col("outcome") == FAILED) & ~F.col("is_list_page")
        )
        summary_dfs += [
            *(
                _row_count(stage, table.name, run.stored(table))
                for table in TABLES_BY_STAGE[stage]
            ),
            failed_df.groupBy("source_url")
            .count()
            .select(*_label_columns(stage, "failed"), "*"),
            _totals_to_df(store, stage, "error", dict.fromkeys(report.errors, 1)),
        ]
    return RunSummary(
        reduce(DataFrame.union, summary_dfs),
        not any(report.errors for report in results),
    )


def bootstrap(landing: TableStore, store: TableStore, run_time: datetime) -> RunSummary:
    """Load all sources, build the marts and run all data quality checks.

    Reported load errors, failed documents and failed checks do not abort the run.
    """
    load_summary = load_all_sources(landing, store, run_time)
    quality_report = check_models(
        build_marts(store, store, SHARED_STAGING), store, run_time
    )
    failed_checks = Counter(result.model for result in quality_report.failed)
    summary_dfs = [
        load_summary.totals,
        *(_row_count("marts", mart.name, store.read(mart)) for mart in MARTS),
        _totals_to_df(
            store,
            "checks",
            "failed_checks",
            {model: failed_checks[model] for model in MODELS},
        ),
    ]
    return RunSummary(
        reduce(DataFrame.union, summary_dfs),
        load_summary.passed and quality_report.passed,
    )


def _label_columns(stage: str, kind: str) -> list[Column]:
    return [F.lit(stage).alias("stage"), F.lit(kind).alias("kind")]


def _row_count(stage: str, table_name: str, df: DataFrame) -> DataFrame:
    return df.select(*_label_columns(stage, "rows"), F.lit(table_name), F.count("*"))


def _totals_to_df(
    store: TableStore, stage: str, kind: str, totals: dict[str, int]
) -> DataFrame:
    entries = F.explode(constant(totals, "map<string, bigint>")).alias(
        "subject", "total"
    )
    return store.spark.range(1, numPartitions=1).select(
        *_label_columns(stage, kind), entries
    )
