"""Load, build, check and query the warehouse from a shell or a scheduler.

The exit status is 1 if a quality check fails. Documents that cannot be loaded are reported but do not fail a run.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tierlens.jobs import incremental, ingest, publish
from tierlens.jobs.bootstrap import bootstrap
from tierlens.jobs.build import build_marts, mart_summary
from tierlens.jobs.colocated import EDGES_PER_SLICE, PairStore
from tierlens.jobs.maintenance import compact_snapshot_tables
from tierlens.jobs.refresh import check_models, refresh
from tierlens.jobs.relink import refresh_catalog
from tierlens.jobs.rollback import roll_back_loads
from tierlens.plans.warehouse import SHARED_STAGING, Warehouse
from tierlens.quality.report import QualityReport
from tierlens.registry import discover_queries
from tierlens.session import build_session
from tierlens.sources import catalog, feeds, tables
from tierlens.sources.responses import FAILED
from tierlens.sources.store import TableStore
from tierlens.sources.versions import VersionedStore
from tierlens.streaming import health, pairs, snapshots, usage

Command = Callable[[SparkSession, argparse.Namespace], int | None]

_RAW_TABLES = {table.name: table for table in tables.RAW_TABLES}
_MERGED_TABLES = (
    incremental.CURRENT_TEAMMATES,
    incremental.CURRENT_MOVES,
    incremental.CURRENT_TRENDS,
    usage.LIVE_USAGE_FACT,
    usage.CURRENT_MOVERS,
)
_STREAMS = ("snapshots", "usage-fact", "usage-movers", "teammate-pairs", "fetch-health")
_FOLDER_HELP = {
    "landing": "folder with the response logs",
    "files": "folder with the landed files",
    "warehouse": "folder of the raw tables and marts",
    "source": "folder of the tables to follow",
    "output": "folder to write to",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tierlens").setLevel(logging.INFO)
    return options.command(spark or build_session(), options) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tierlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *folders: str, with_run_time: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for folder in folders:
            subparser.add_argument(
                f"--{folder}", required=True, help=_FOLDER_HELP[folder]
            )
        if with_run_time:
            now = datetime.now(UTC).replace(microsecond=0)
            subparser.add_argument(
                "--run-time",
                type=_parse_timestamp,
                default=now,
                help="the run's stamp; repeat it to retry a run",
            )
        return subparser

    add_command("bootstrap", _bootstrap, "landing", "warehouse", with_run_time=True)
    backfill = add_command(
        "backfill", _backfill, "landing", "warehouse", with_run_time=True
    )
    backfill.add_argument("--generation", type=int, choices=feeds.ERA_ENDS)
    backfill.add_argument("--suffix", help="one tier suffix, such as ou")
    backfill.add_argument(
        "--months",
        type=int,
        default=feeds.MONTHS_PER_GENERATION,
        help="months per generation",
    )
    load_catalog = add_command(
        "load-catalog", _load_catalog, "landing", "warehouse", with_run_time=True
    )
    load_catalog.add_argument("--endpoint", choices=catalog.ENDPOINT_TABLES)
    add_command("load-sets", _load_sets, "landing", "warehouse", with_run_time=True)
    add_command(
        "load-snapshot-files",
        _load_snapshot_files,
        "files",
        "warehouse",
        with_run_time=True,
    )
    load_documents = add_command(
        "load-document-files",
        _load_document_files,
        "files",
        "warehouse",
        with_run_time=True,
    )
    load_documents.add_argument(
        "--whole-files",
        action="store_true",
        help="one document per file instead of per line",
    )
    add_command("load-rows", _load_rows, "files", "warehouse").add_argument(
        "--table", required=True, choices=_RAW_TABLES
    )
    add_command("build", _build, "warehouse").add_argument(
        "--output", help="folder for the marts, if not the warehouse"
    )
    add_command("check", _check, "warehouse", with_run_time=True)
    add_command("refresh", _refresh, "landing", "warehouse", with_run_time=True)
    add_command(
        "refresh-catalog", _refresh_catalog, "landing", "warehouse", with_run_time=True
    )
    add_command("compact", _compact, "warehouse", "output")
    compact_deltas = add_command("fold-deltas", _compact_deltas, "warehouse")
    compact_deltas.add_argument(
        "--tier-buckets",
        type=int,
        help="also rewrite the tables with this many folders per month",
    )
    store_pairs = add_command("store-pairs", _store_pairs, "warehouse", "output")
    store_pairs.add_argument(
        "--since", type=_parse_timestamp, help="take only the loads from this stamp on"
    )
    store_pairs.add_argument(
        "--buckets", type=int, default=8, help="how many buckets a new store gets"
    )
    compact_pairs = add_command("compact-pairs", _compact_pairs, "output")
    compact_pairs.add_argument("--buckets", type=int, help="a new number of buckets")
    for pair_parser in (store_pairs, compact_pairs):
        pair_parser.add_argument(
            "--edges-per-slice",
            type=int,
            default=EDGES_PER_SLICE,
            help="larger snapshots are cut",
        )
    add_command("rollback", _rollback, "warehouse").add_argument(
        "runs", nargs="+", type=_parse_timestamp, help="stamps of the loads"
    )
    publish_parsers = add_command("publish", _publish, "warehouse"), add_command(
        "publish-marts", _publish_marts, "warehouse", "output"
    )
    publish_parsers[0].add_argument(
        "--prefix", default="", help="what the names of the three schemas start with"
    )
    for publish_parser in publish_parsers:
        publish_parser.add_argument(
            "--keep", type=int, default=2, help="how many versions stay readable"
        )

    stream = add_command("stream", _stream, "source", "output")
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and stop"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--tier-buckets",
        type=int,
        default=TableStore.tier_buckets,
        help="folders per month of state",
    )

    queries = discover_queries()
    query = add_command("query", _query, "warehouse")
    query.add_argument("name", choices=queries, metavar="name")
    query.add_argument("parameters", nargs="*", metavar="parameter=value")
    query.epilog = "\n".join(
        f"{name:28}{function.__doc__}" for name, function in queries.items()
    )
    sql = add_command("sql", _sql, "warehouse")
    sql.add_argument("statement")
    sql.add_argument(
        "--published",
        action="store_true",
        help="query the published models, as <layer>.<model>",
    )
    sql.add_argument(
        "--version",
        type=int,
        help="query published version N instead, as vN_<layer>.<model>",
    )
    for query_parser in (query, sql):
        query_parser.add_argument(
            "--output",
            help="a new Parquet folder for the whole result; without it, show the start",
        )
    return parser


def _bootstrap(spark: SparkSession, options: argparse.Namespace) -> int:
    """Set up a new warehouse: load all sources, build the marts and run quality checks."""
    summary = bootstrap(
        TableStore(spark, options.landing),
        TableStore(spark, options.warehouse),
        options.run_time,
    )
    summary.totals.orderBy(
        summary.totals.kind == FAILED, "stage", "kind", "subject"
    ).show(100, truncate=False)
    return 0 if summary.passed else 1


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the most recent months of snapshots for each generation."""
    responses = TableStore(spark, options.landing).read(tables.FEED_RESPONSES)
    run = _run(spark, options)
    _show_failures(
        ingest.load_snapshots(
            responses, run, options.generation, options.suffix, options.months
        )
    )


def _load_catalog(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the full catalog or a single endpoint."""
    responses = TableStore(spark, options.landing).read(tables.CATALOG_RESPONSES)
    _show_failures(
        ingest.load_catalog(responses, _run(spark, options), options.endpoint)
    )


def _load_sets(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the recommended sets."""
    responses = TableStore(spark, options.landing).read(tables.FEED_RESPONSES)
    _show_failures(ingest.load_sets(responses, _run(spark, options)))


def _load_snapshot_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load snapshots from a mirror of the statistics site."""
    _show_failures(ingest.load_snapshot_files(options.files, _run(spark, options)))


def _load_document_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load catalog and sets documents from folders named after their raw tables."""
    _show_failures(
        ingest.load_document_files(
            options.files, _run(spark, options), options.whole_files
        )
    )


def _load_rows(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append newline-delimited JSON rows to a raw table."""
    ingest.load_rows(
        options.files, TableStore(spark, options.warehouse), _RAW_TABLES[options.table]
    )


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the seven marts."""
    raw_store = TableStore(spark, options.warehouse)
    output_store = TableStore(spark, options.output or options.warehouse)
    mart_summary(build_marts(raw_store, output_store)).show(truncate=False)


def _check(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run every quality check."""
    store = TableStore(spark, options.warehouse)
    return _exit_code(
        check_models(
            Warehouse(store, built=store).store_staged(*SHARED_STAGING),
            store,
            options.run_time,
        )
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the monthly refresh: load data, rebuild the marts and run quality checks."""
    report = refresh(
        TableStore(spark, options.landing),
        TableStore(spark, options.warehouse),
        options.run_time,
    )
    _show_failures(report.snapshots)
    _show_failures(report.sets)
    return _exit_code(report.quality)


def _refresh_catalog(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the catalog into a built warehouse and relink its fact tables."""
    landing = TableStore(spark, options.landing)
    store = TableStore(spark, options.warehouse)
    report = refresh_catalog(landing, store, options.run_time)
    _show_failures(report.load)
    report.changes.groupBy("mart", "action").count().show()


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write compacted copies of the snapshot tables containing only current rows."""
    compact_snapshot_tables(
        TableStore(spark, options.warehouse), TableStore(spark, options.output)
    ).show()


def _compact_deltas(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the tables updated by batch and streaming jobs. Stop their writers first."""
    store = TableStore(spark, options.warehouse)
    for table in filter(store.exists, _MERGED_TABLES):
        if options.tier_buckets:
            store.rebucket(table, options.tier_buckets)
        else:
            store.compact(table)


def _store_pairs(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append raw edges and usage to a bucketed store and compact it if needed. Appending a load twice is safe."""
    raw_store = TableStore(spark, options.warehouse)
    pair_store = PairStore(spark, options.output, options.buckets)
    batch = [
        raw_store.read(table) for table in (tables.RAW_TEAMMATES, tables.RAW_USAGE)
    ]
    if options.since:
        batch = [df.filter(df.ingested_at >= options.since) for df in batch]
    pair_store.append(*batch, options.edges_per_slice)
    if pair_store.is_worn(options.edges_per_slice):
        pair_store.compact(edges_per_slice=options.edges_per_slice)


def _compact_pairs(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact a bucketed store of edges and usage. Stop its writer first; concurrent reads are safe."""
    PairStore(spark, options.output).compact(options.buckets, options.edges_per_slice)


def _rollback(spark: SparkSession, options: argparse.Namespace) -> None:
    """Roll back snapshot loads, quarantine their rows and repair the marts."""
    roll_back_loads(TableStore(spark, options.warehouse), options.runs).groupBy(
        "model", "action"
    ).count().show()


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish all models under stable names, with a new version of the marts."""
    publish.publish_models(TableStore(spark, options.warehouse), options.keep)
    publish.register_published_models(spark, options.warehouse, options.prefix)
    _show_versions(publish.published(spark, options.warehouse))


def _publish_marts(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish a new version of only the marts to a separate folder."""
    output_store = VersionedStore(spark, options.output)
    publish.publish_marts(
        TableStore(spark, options.warehouse), output_store, options.keep
    )
    _show_versions(output_store)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start or resume a stream."""
    source = TableStore(spark, options.source)
    target = TableStore(spark, options.output, options.tier_buckets)

    def read_stream(table: tables.Table) -> DataFrame:
        return source.stream(table, options.files_per_batch)

    match options.name:
        case "snapshots":
            start_query = snapshots.ingest_snapshots
            inputs = [read_stream(tables.FEED_RESPONSES)]
        case "usage-fact":
            start_query = usage.maintain_usage_fact
            inputs = [read_stream(tables.RAW_USAGE), Warehouse(source).dim_pokemon]
        case "usage-movers":
            start_query = usage.track_usage_movers
            inputs = [read_stream(tables.RAW_USAGE)]
        case "teammate-pairs":
            start_query = pairs.match_teammate_pairs
            inputs = [read_stream(tables.RAW_TEAMMATES), read_stream(tables.RAW_USAGE)]
        case _:
            start_query = health.count_fetches
            inputs = [{log.name: read_stream(log) for log in tables.RESPONSE_LOGS}]
    start_query(*inputs, target, interval=options.interval).awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query."""
    query = discover_queries()[options.name]
    query_params = dict(list(inspect.signature(query).parameters.items())[2:])
    kwargs = {}
    for name, _, raw_value in (
        parameter.partition("=") for parameter in options.parameters
    ):
        if name not in query_params:
            raise SystemExit(
                f"{options.name} has no parameter {name!r}. It takes: {', '.join(query_params) or 'none'}."
            )
        kwargs[name] = _get_argument_converter(query_params[name].annotation)(raw_value)
    _write_or_show(query(spark, options.warehouse, **kwargs), options.output)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run Spark SQL over the twenty models."""
    if options.published or options.version:
        publish.register_published_models(
            spark,
            options.warehouse,
            f"v{options.version}_" if options.version else "",
            options.version,
        )
    else:
        Warehouse.at(spark, options.warehouse).create_views()
    _write_or_show(spark.sql(options.statement), options.output)


def _run(spark: SparkSession, options: argparse.Namespace) -> ingest.IngestRun:
    return ingest.IngestRun(TableStore(spark, options.warehouse), options.run_time)


def _show_failures(report: ingest.LoadReport) -> None:
    failed_df = report.unloaded.filter(report.unloaded.outcome == FAILED)
    if not failed_df.isEmpty():
        print(
            f"Some documents failed. All of them are kept in the table {ingest.UNLOADED_RESPONSES.name}."
        )
        failed_df.select("source_url", "http_status").show(truncate=False)


def _show_versions(store: VersionedStore) -> None:
    print(f"Readable versions: {', '.join(map(str, store.kept()))}")
    for folder in store.expired_folders():
        print(f"Expired, and safe to delete: {folder}")


def _exit_code(report: QualityReport) -> int:
    for result in report.failed:
        print(
            f"FAILED {result.check_name} on {result.model}.{result.column_name}: {result.failures}"
        )
    return 0 if report.passed else 1


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(50, truncate=60)


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _get_argument_converter(annotation: Any) -> Callable[[str], Any]:
    converters = {
        int: int,
        int | None: int,
        float: float,
        datetime: _parse_timestamp,
        Sequence[str]: lambda text: text.split(","),
    }
    converters[Sequence[datetime]] = lambda text: [
        _parse_timestamp(part) for part in text.split(",")
    ]
    return converters.get(annotation, str)
