import json

import pytest

from tests import awkward
from tests.comparison import rows
from tests.samples import (
    CATALOG_URL,
    load_timestamp,
    document_row,
    make_df,
    page_url,
    responses,
    snapshot_url,
    write_tables,
)
from tierlens.jobs import ingest
from tierlens.sources import files, tables
from tierlens.sources.queries import snapshot_manifest


@pytest.fixture
def run(store):
    return ingest.IngestRun(store, load_timestamp(130))


@pytest.fixture
def feed(spark):
    return make_df(spark, tables.FEED_RESPONSES, awkward.TABLES["feed_responses"])


def write_files(directory, contents_by_path):
    for path, text in contents_by_path.items():
        (directory / path).parent.mkdir(parents=True, exist_ok=True)
        (directory / path).write_bytes(text.encode())
    return str(directory)


def test_backfill_quarantines_failures_and_is_idempotent(feed, run):
    for _ in range(2):
        assert ingest.load_snapshots(feed, run).totals == {
            "loaded": 3,
            "skipped": 1,
            "failed": 6,
            "usage_rows": 8,
            "moveset_rows": 3,
            "teammate_rows": 4,
            "rejected_rows": 2,
        }
    quarantined = rows(
        run.stored(ingest.UNLOADED_RESPONSES), "source_url", "outcome", "payload"
    )
    assert len(quarantined) == 7
    assert (snapshot_url("gen9ru", "2026-04"), "failed", '{"data":') in quarantined
    assert (
        rows(run.stored(ingest.REJECTED_TEAMMATES), "teammate_name")
        == [("Nobody",)] * 2
    )


def test_ingest_run_rejects_naive_timestamp(store):
    with pytest.raises(ValueError, match="time zone"):
        ingest.IngestRun(store, load_timestamp(0).replace(tzinfo=None))


def test_manifest_applies_filters(spark, tmp_path):
    manifest = snapshot_manifest(
        spark,
        write_tables(tmp_path, awkward.TABLES),
        months=1,
        generation=8,
        suffix="rare",
    )
    assert rows(manifest, "source_url") == [(snapshot_url("gen8rare", "2022-10"),)]


def test_backfill_applies_filters(feed, run):
    report = ingest.load_snapshots(feed, run, generation=9, suffix="ubers", months=1)
    assert rows(report.details) == [("gen9ubers", "2026-04", "loaded", 0, 1, 0, 0)]


def test_backfill_without_listing_creates_empty_tables(feed, run):
    assert ingest.load_snapshots(
        feed.filter("url NOT LIKE '%/'"), run
    ).details.isEmpty()
    assert all(run.store.read(table).isEmpty() for table in tables.SNAPSHOT_TABLES)


def test_load_catalog_supports_single_endpoint(spark, run):
    responses_df = make_df(
        spark, tables.CATALOG_RESPONSES, awkward.TABLES["catalog_responses"]
    )
    assert rows(ingest.load_catalog(responses_df, run, "move").details) == [
        ("move", "raw_moves", 1, 1, 0)
    ]
    assert rows(run.stored(tables.RAW_MOVES), "payload") == [('\n{"id": 1}\n',)]
    assert not run.store.exists(tables.RAW_POKEMON)

    assert ingest.load_catalog(responses_df, run).totals == {
        "pages_read": 6,
        "rows_loaded": 3,
        "failures": 3,
    }
    failed_urls = [
        page_url("move", 1),
        *(f"{CATALOG_URL}/pokemon/{pokemon_id}/" for pokemon_id in (2, 3, 4)),
    ]
    assert rows(run.stored(ingest.UNLOADED_RESPONSES), "source_url") == [
        (url,) for url in failed_urls
    ]


def test_sets_are_appended_unchanged_after_earlier_loads(spark, feed, run):
    run.store.append(
        tables.RAW_SETS, make_df(spark, tables.RAW_SETS, [document_row({})] * 2)
    )
    assert ingest.load_sets(feed, run).totals == {
        "loaded": 2,
        "skipped": 0,
        "failed": 3,
    }
    assert rows(run.store.read(tables.RAW_SETS), "payload") == [
        (" [1,\n2] ",),
        ("null",),
        ("{}",),
        ("{}",),
    ]


def test_load_sets_deduplicates_json_keys(spark, run):
    feed_df = make_df(
        spark,
        tables.FEED_RESPONSES,
        responses(("https://sets.example/sets/a.json", 200, '{"a": 1, "a": 2}')),
    )
    ingest.load_sets(feed_df, run)
    assert rows(run.stored(tables.RAW_SETS), "payload") == [('{ "a": 2}',)]


def test_listing_without_months_reports_error(spark, run, caplog):
    assert ingest.load_snapshots(
        make_df(spark, tables.FEED_RESPONSES, []), run
    ).errors == [ingest.NO_MONTHS]
    assert [
        record.levelname for record in caplog.records if "no month" in record.message
    ] == ["ERROR"]


def test_snapshot_files_are_read_whole_and_filtered_by_tier_rating(
    spark, tmp_path, run
):
    # The truncated document is synthetic test data.
    valid_payload = '{"data":\r\n{"Épsilon": {"usage": 1}}}\n'
    contents_by_path = {
        "2026-04/chaos/gen9ou-1695.json": valid_payload,
        "2026-04/chaos/gen9ou-1630.json": "{}",
        "2026-04/chaos/gen9uu-1630.json": '{"data":',
        "2026-04/notes.txt": "{}",
    }
    input_dir = write_files(tmp_path / "a mirror", contents_by_path)
    assert rows(
        files.scan_snapshots(spark, input_dir, load_timestamp(0)),
        "tier",
        "source_path",
        "payload",
    ) == [
        ("gen9ou", "2026-04/chaos/gen9ou-1695.json", valid_payload),
        ("gen9uu", "2026-04/chaos/gen9uu-1630.json", '{"data":'),
    ]
    details = ingest.load_snapshot_files(input_dir, run).details
    assert rows(details, "tier", "outcome", "usage_rows") == [
        ("gen9ou", "loaded", 1),
        ("gen9uu", "failed", 0),
    ]


def test_document_files_are_routed_to_tables_by_directory_name(tmp_path, run):
    # The truncated line is synthetic test data.
    contents_by_path = {
        "raw_moves/a.ndjson": '{"id": 1}\n\n{"id": 1}\n{"id":',
        "raw_sets/b.json": "[]",
        "elsewhere/c.json": "{}",
    }
    assert (
        ingest.load_document_files(
            write_files(tmp_path / "landed", contents_by_path), run
        ).totals["failed"]
        == 2
    )
    assert rows(run.stored(tables.RAW_MOVES), "payload") == [('{"id": 1}',)] * 2
    assert rows(run.stored(tables.RAW_SETS), "payload") == [("[]",)]


def test_load_rows_appends_valid_lines_and_rejects_invalid_with_reason(tmp_path, store):
    valid_row = {
        "ingested_at": "2026-01-02T00:00:00Z",
        "tier": "gen9ou",
        "month": "2026-03",
        "pokemon_name": "A",
        "teammate_name": " é",
        "usage_rate": 0.1 + 0.2,
    }
    # The invalid lines are synthetic test data.
    invalid_lines = {
        json.dumps(valid_row)[:-1]: "malformed",
        json.dumps(valid_row) + "}": "malformed",
        json.dumps(valid_row | {"usage_rate": "1"}): "wrong_type",
        json.dumps(valid_row | {"tier": 9, "usage_rate": None}): "wrong_type",
        json.dumps(valid_row | {"ingested_at": "soon"}): "wrong_type",
        json.dumps(valid_row | {"usage_rate": None}): "missing_field",
        "[]": "missing_field",
    }
    input_dir = write_files(
        tmp_path / "lines",
        {"a.ndjson": "\n".join([json.dumps(valid_row)] * 2 + list(invalid_lines))},
    )
    ingest.load_rows(input_dir, store, tables.RAW_TEAMMATES)
    assert (
        store.read(tables.RAW_TEAMMATES).toArrow().to_pylist()
        == [valid_row | {"ingested_at": load_timestamp(1)}] * 2
    )
    assert (
        dict(rows(store.read(ingest.REJECTED_LINES), "line", "outcome"))
        == invalid_lines
    )
    assert ("malformed", "unknown", 2) in rows(
        ingest.count_line_outcomes(store, tables.RAW_TEAMMATES)
    )
