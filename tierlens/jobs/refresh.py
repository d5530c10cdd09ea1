"""Monthly refresh: ingest new data, rebuild the marts and run data quality checks on every model."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import functions as F

from tierlens.jobs.build import build_marts
from tierlens.jobs.ingest import LoadReport, IngestRun, load_sets, load_snapshots
from tierlens.plans.warehouse import SHARED_STAGING, Warehouse
from tierlens.quality import rules
from tierlens.quality.report import QualityReport, quality_report
from tierlens.session import run_concurrently
from tierlens.sources.store import TableStore
from tierlens.sources.tables import CATALOG_TABLES, FEED_RESPONSES, Table

QUALITY_RESULTS = Table(
    "quality_results",
    {
        "checked_at": "timestamp",
        "model": "string",
        "column_name": "string",
        "check_name": "string",
        "failures": "bigint",
        "model_rows": "bigint",
    },
)


@dataclass(frozen=True)
class RefreshReport:
    """Load reports and data quality results for a monthly refresh."""

    snapshots: LoadReport
    sets: LoadReport
    quality: QualityReport


def refresh(
    landing: TableStore, store: TableStore, run_time: datetime
) -> RefreshReport:
    """Load each generation's latest month and the recommended sets, then rebuild the marts and run quality checks.

    The catalog changes rarely and is loaded by its own job. Failed checks do not roll back the rebuild; the caller
    decides what to do when ``quality.passed`` is false. After a failure, retry with the same ``run_time``.
    """
    responses = landing.read(FEED_RESPONSES)
    run = IngestRun(store, run_time)
    loads = [
        partial(load_snapshots, responses, run, months=1),
        partial(load_sets, responses, run),
    ]
    snapshots, sets = run_concurrently(store.spark, loads)
    for table in CATALOG_TABLES:
        store.create(table)
    warehouse = build_marts(store, store, SHARED_STAGING)
    return RefreshReport(snapshots, sets, check_models(warehouse, store, run_time))


def check_models(
    warehouse: Warehouse, store: TableStore, checked_at: datetime
) -> QualityReport:
    """Run all declared data quality checks and append their results to ``quality_results``."""
    report = quality_report(store.spark, warehouse.whole_model, rules.ALL_EXPECTATIONS)
    results = report.as_dataframe(store.spark).withColumn(
        "checked_at", F.lit(checked_at)
    )
    store.append_once(
        QUALITY_RESULTS, results, this_load=F.col("checked_at") == checked_at
    )
    return report
