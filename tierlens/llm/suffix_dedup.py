"""Deduplicate long byte strings using suffix arrays and longest-previous-factor (LPF) arrays.

A single suffix array would require the whole corpus on one machine. Instead, suffixes are partitioned by the minimizer
of their first ``min_length`` bytes (their *anchor*), so suffixes that share that prefix go to the same task:

1. Split texts into *segments*, runs of suffixes with the same anchor. Only offsets and hashes are shuffled, and
   segments whose anchor is unique in the corpus are filtered out.
2. Deduplicate identical segments to their first occurrence, within each task and then across the corpus.
3. Fetch the bytes of the remaining segments and sort their suffixes in each task. The previous and next smaller
   positions in suffix order give each suffix its longest earlier match (Crochemore and Ilie, 2008).
4. Reprocess the segments of skewed anchors (too many suffixes for one task) with longer anchors. In the last pass an
   anchor is a whole window, so the loop always terminates with every segment processed.

A long repeat consists of shorter ones. When several lengths are requested, only the shortest scans the full texts. Each
longer length scans only the regions where the previous length found a repeat, including first occurrences.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    changes,
    expand_counts,
    flatten,
    minimizer_segments,
    window_hashes,
)
from tierlens.llm.corpus import (
    DOCUMENT_KEYS,
    to_keyed_texts,
    map_batches,
    map_texts,
    slices,
    store,
    unpack_row,
    encode_utf8,
    join_document_results,
    join_texts,
)
from tierlens.operators.joins import lookup
from tierlens.scratch import release, tracked_tables

PIECE_BYTES = 1 << 18
CACHE_SLICE_BYTES = 1 << 15
SUFFIXES_PER_BLOCK = 16_384
MAX_CACHED_SEGMENTS = 200_000
MAX_TEXT_BYTES = 1 << 32
SEGMENT_KEYS = ["anchor", "digest_high", "digest_low"]


class RemovalConfig(NamedTuple):
    """Settings for ``remove_repeated_bytes``. ``as_text`` also drops partial UTF-8 characters left by a removal."""

    min_length: int
    keep_first: bool
    suffixes_per_anchor: int = 100_000
    as_text: bool = False


def remove_repeated_bytes(
    documents: DataFrame,
    min_length: int = 400,
    keep_first: bool = True,
    suffixes_per_anchor: int = 100_000,
) -> DataFrame:
    """Add ``removed_spans`` (half-open UTF-8 byte ranges of the text) and ``kept_bytes`` (the remaining bytes).

    A byte is removed if it lies in a ``min_length``-byte substring that also occurs earlier (by id, then offset), or
    anywhere else when ``keep_first`` is False. Matches never cross document boundaries, and a span may split a
    character. Null texts are treated as empty and null ids sort last. Duplicate rows match each other, but none counts
    as earlier. ``suffixes_per_anchor`` limits task memory and does not affect the result. A task needs memory for a few
    times the size of a text. The two new columns overwrite any of the same names.
    """
    result = _apply_removals(
        documents, {"cut": RemovalConfig(min_length, keep_first, suffixes_per_anchor)}
    )
    return unpack_row(
        result, removed_spans=F.col("cut.spans"), kept_bytes=F.col("cut.kept")
    )


def compare_removals(documents: DataFrame, **configs: RemovalConfig) -> DataFrame:
    """Like ``remove_repeated_bytes``, but add a struct column of ``spans`` and ``kept`` bytes for each named config."""
    return unpack_row(
        _apply_removals(documents, configs), **{name: F.col(name) for name in configs}
    )


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes and return the sort order and LCP array."""
    prefixes = sliding_window_view(data, depth)[starts]
    order = np.argsort(prefixes.view(f"V{depth}").ravel(), kind="stable")
    lcp = np.zeros(len(order), np.int64)
    for offset in range(0, len(order), 1024):
        neighbours = prefixes[order[offset : offset + 1025]]
        mismatches = neighbours[1:] != neighbours[:-1]
        lengths = mismatches.argmax(axis=1)
        lcp[offset + 1 : offset + 1025] = np.where(
            mismatches[np.arange(len(lengths)), lengths], lengths, depth
        )
    return order, lcp


def longest_previous_factors(
    order: np.ndarray, lcp: np.ndarray, at_least: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and position of each suffix's longest earlier match, or 0 and -1 if shorter than ``at_least``.

    The match is the previous or next smaller position in suffix order. The search is vectorized over all suffixes with
    pointer jumping, tracking the minimum longest common prefix (LCP) along each path.
    """
    lengths = np.zeros(len(order), np.int64)
    sources = np.full(len(order), -1)
    for direction, min_lcp in ((-1, lcp.copy()), (1, np.append(lcp[1:], 0))):
        nearest = np.arange(len(order)) + direction
        active = np.flatnonzero(min_lcp >= at_least)
        while len(active := active[order[nearest[active]] > order[active]]):
            min_lcp[active] = np.minimum(min_lcp[active], min_lcp[nearest[active]])
            nearest[active] = nearest[nearest[active]]
            active = active[min_lcp[active] >= at_least]
        improved = np.flatnonzero((min_lcp >= at_least) & (min_lcp > lengths[order]))
        lengths[order[improved]], sources[order[improved]] = (
            min_lcp[improved],
            order[nearest[improved]],
        )
    return lengths, sources


def merge_spans_per_row(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each row's overlapping or adjacent half-open spans and return sorted row indices, starts and ends."""
    rows, _ = expand_counts(pc.list_value_length(spans).fill_null(0).to_numpy())
    starts, ends = (
        np.sort(rows * MAX_TEXT_BYTES + spans.flatten().field(name).to_numpy())
        for name in ("start", "end")
    )
    is_run_start = starts > np.append(-1, ends)[:-1]
    rows, starts = np.divmod(starts[is_run_start], MAX_TEXT_BYTES)
    return rows, starts, ends[np.roll(is_run_start, -1)] % MAX_TEXT_BYTES


def _apply_removals(
    documents: DataFrame, configs: dict[str, RemovalConfig]
) -> DataFrame:
    """Find and remove the spans for every config, joining them back to the documents in a single join."""
    texts = to_keyed_texts(documents)
    spans_by_length = {}
    for length in sorted({config.min_length for config in configs.values()}):
        max_suffixes = min(
            config.suffixes_per_anchor
            for config in configs.values()
            if config.min_length == length
        )
        with tracked_tables() as temp_tables:
            regions = (
                _find_candidate_regions(
                    texts, spans_by_length[max(spans_by_length)], length
                )
                if spans_by_length
                else texts.selectExpr("*", "0L AS piece")
            )
            spans = _repeated_spans(regions, length, max_suffixes)
        spans_by_length[length] = store(
            spans.groupBy(DOCUMENT_KEYS).agg(F.collect_set("span").alias("spans"))
        )
        release(*temp_tables)
    config_spans = (
        spans_by_length[length].selectExpr(
            *DOCUMENT_KEYS,
            f"filter(spans, span -> span.is_later OR {not keep_first}) AS `{name}`",
        )
        for name, (length, keep_first, *_) in configs.items()
    )
    document_spans = reduce(
        lambda left, right: left.join(right, DOCUMENT_KEYS, "full"), config_spans
    )
    removal_cols = {
        name: _span_removal_column(name, config.as_text)
        for name, config in configs.items()
    }
    return join_document_results(documents, document_spans).withColumns(removal_cols)


def _span_removal_column(spans: str, as_text: bool) -> Column:
    """Build a column that removes ``spans`` from the text. Texts with no spans are never serialized to Python."""
    text = encode_utf8("row.text")
    removal_udf = F.arrow_udf(
        _remove_spans,
        "struct<spans: array<struct<start: long, end: long>>, kept: binary>",
    )
    result = removal_udf(F.when(F.size(spans) > 0, text), spans, F.lit(as_text))
    return F.struct(
        result["spans"].alias("spans"), F.coalesce(result["kept"], text).alias("kept")
    )


def _find_candidate_regions(
    texts: DataFrame, shorter_spans: DataFrame, length: int
) -> DataFrame:
    """Return regions of at least ``length`` bytes covered by shorter repeats, with their offset in ``piece``."""
    schema = "doc long, key long, piece long, text binary"
    return store(
        map_texts(
            join_texts(shorter_spans, texts), partial(_extract_regions, length), schema
        )
    )


def _repeated_spans(
    regions: DataFrame, length: int, suffixes_per_anchor: int
) -> DataFrame:
    """Return overlapping spans that exactly cover the repeats. ``is_later`` marks those with an earlier occurrence."""
    starts_expr = f"sequence(0L, length(text), {PIECE_BYTES})"
    piece_expr = f"struct(piece + at AS piece, substring(text, at + 1, {PIECE_BYTES + length - 1}) AS text)"
    pieces = regions.selectExpr(
        *DOCUMENT_KEYS, f"inline(transform({starts_expr}, at -> {piece_expr}))"
    )
    span_dfs, candidate_dfs = [], []
    for reach in sorted(
        {max(1, length * 5 // 6), max(1, length // 25), 1}, reverse=True
    ):
        segments = _shared_segments(pieces, length, reach)
        distinct_segments = store(_deduplicate_segments(segments))
        candidate_dfs.append(
            store(_fetch_candidate_segments(distinct_segments, pieces, length))
        )
        is_skewed = (F.col("suffixes") > suffixes_per_anchor) & F.lit(reach > 1)
        matches = _match_suffixes(candidate_dfs[-1].filter(~is_skewed), length)
        span_dfs.append(
            store(
                matches.unionByName(
                    _duplicate_segment_spans(segments, distinct_segments)
                )
            )
        )
        release(segments, distinct_segments)
        pieces = (
            candidate_dfs[-1]
            .filter(is_skewed)
            .selectExpr(*DOCUMENT_KEYS, "start AS piece", "text")
        )
        if pieces.isEmpty():
            break
    release(*candidate_dfs)
    span_expr = (
        f"struct(start, start + windows + {length - 1} AS end, is_later) AS span"
    )
    return reduce(DataFrame.unionByName, span_dfs).selectExpr(*DOCUMENT_KEYS, span_expr)


def _shared_segments(pieces: DataFrame, length: int, reach: int) -> DataFrame:
    """Return segments whose anchor is repeated. ``is_settled`` marks later duplicates already detected map-side."""
    schema = ", ".join(
        f"{name} long"
        for name in (
            *DOCUMENT_KEYS,
            "piece",
            "start",
            "windows",
            "sightings",
            *SEGMENT_KEYS,
        )
    )
    segments = store(
        map_batches(
            pieces,
            partial(_extract_segments, length, reach),
            f"{schema}, is_settled boolean",
        )
    )
    unresolved = segments.filter("NOT is_settled")
    repeated_anchors = (
        unresolved.groupBy("anchor")
        .agg(F.sum("sightings").alias("seen"))
        .filter("seen > 1")
    )
    shared = store(
        lookup(unresolved, repeated_anchors, ["anchor"], "left_semi").unionByName(
            segments.filter("is_settled")
        )
    )
    release(segments)
    return shared


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    first_occurrence = F.expr(
        "min(struct(doc, key, start, piece, windows, sightings)) AS first"
    )
    return (
        segments.filter("NOT is_settled")
        .groupBy(SEGMENT_KEYS)
        .agg(first_occurrence, F.count("*").alias("copies"))
    )


def _duplicate_segment_spans(
    segments: DataFrame, distinct_segments: DataFrame
) -> DataFrame:
    duplicates = lookup(
        segments.filter("NOT is_settled"),
        distinct_segments.filter("copies > 1"),
        SEGMENT_KEYS,
        "inner",
    )
    is_later = "NOT (doc <=> first.doc AND key <=> first.key AND start <=> first.start) AS is_later"
    span_cols = [*DOCUMENT_KEYS, "start", "windows"]
    return duplicates.selectExpr(*span_cols, is_later).union(
        segments.filter("is_settled").selectExpr(*span_cols, "true")
    )


def _fetch_candidate_segments(
    distinct_segments: DataFrame, pieces: DataFrame, length: int
) -> DataFrame:
    """Fetch the bytes of segments whose anchor still repeats after deduplication, with its count of ``suffixes``."""
    first_occurrences = distinct_segments.select("anchor", "first.*")
    anchor_counts = first_occurrences.groupBy("anchor").agg(
        F.sum("sightings").alias("seen"), F.sum("windows").alias("suffixes")
    )
    candidates = lookup(
        first_occurrences, anchor_counts.filter("seen > 1"), ["anchor"], "inner"
    )
    segments_agg = F.collect_list(
        F.struct("anchor", "suffixes", "start", "windows")
    ).alias("wanted")
    join_keys = [*DOCUMENT_KEYS, "piece"]
    joined_df = join_texts(
        candidates.groupBy(join_keys).agg(segments_agg), pieces, join_keys
    ).dropDuplicates(join_keys)
    text = F.expr(f"substring(text, start - piece + 1, windows + {length - 1})")
    return (
        joined_df.select(*join_keys, "text", F.inline("wanted"))
        .withColumn("text", text)
        .drop("piece")
    )


def _match_suffixes(segments: DataFrame, length: int) -> DataFrame:
    match_block = partial(_repeated_windows, length)
    partitioned_df = (
        segments.drop("suffixes").repartition("anchor").sortWithinPartitions("anchor")
    )
    schema = "doc long, key long, start long, windows long, is_later boolean"
    return map_batches(
        partitioned_df, lambda batches: map(match_block, _blocks(batches)), schema
    )


def _extract_segments(
    length: int, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    seen: dict[bytes, tuple] = {}

    def is_local_duplicate(digest: bytes, *position: int) -> bool:
        """Flag duplicates that can skip the shuffle. Two occurrences are still shuffled to show that a segment repeats."""
        if (second_position := seen.get(digest)) and position > second_position:
            return True
        seen[digest] = () if second_position is None else position
        return False

    for batch in slices(batches, size=CACHE_SLICE_BYTES):
        if len(seen) > MAX_CACHED_SEGMENTS:
            seen.clear()
        texts = flatten(batch["text"])
        segments = minimizer_segments(
            RaggedArray(texts.values + GOLDEN_GAMMA, texts.offsets), length, reach
        )
        offsets, data = (
            texts.offsets[segments.rows] + segments.starts,
            texts.values.data,
        )
        ranges = zip(
            offsets.tolist(),
            (offsets + segments.windows + length - 1).tolist(),
            strict=True,
        )
        digests = [xxhash.xxh3_128_digest(data[offset:end]) for offset, end in ranges]
        doc, key, piece = (
            batch[name].to_numpy()[segments.rows] for name in (*DOCUMENT_KEYS, "piece")
        )
        start = piece + segments.starts
        digest_halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        duplicate_flags = list(
            map(is_local_duplicate, digests, doc.tolist(), key.tolist(), start.tolist())
        )
        yield [
            doc,
            key,
            piece,
            start,
            segments.windows,
            segments.sightings,
            segments.anchors,
            *digest_halves,
            duplicate_flags,
        ]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch anchor-sorted segments into blocks, never splitting an anchor across blocks."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        windows = batch["windows"].to_numpy()
        starts = np.flatnonzero(changes(batch["anchor"].to_numpy()))
        starts = starts[
            changes((np.cumsum(windows) - windows)[starts] // SUFFIXES_PER_BLOCK)
        ]
        yield from map(batch.slice, starts, np.diff(starts))
        pending = [batch.slice(starts[-1])]
    yield from pending


def _repeated_windows(length: int, block: pa.RecordBatch) -> list[np.ndarray]:
    """Return a block's runs of repeated suffixes, flagged by whether they have an earlier match or only later ones."""
    block = block.sort_by([(name, "ascending") for name in (*DOCUMENT_KEYS, "start")])
    texts = flatten(block["text"])
    segment_ids, offsets = expand_counts(block["windows"].to_numpy())
    starts = texts.offsets[segment_ids] + offsets
    # A suffix with a unique prefix hash cannot have a long enough match, so exclude it from the sort.
    candidates = _duplicate_indices(
        window_hashes(texts.values + GOLDEN_GAMMA, length)[starts]
    )
    lpf, sources = longest_previous_factors(
        *build_suffix_array(texts.values, starts[candidates], length), at_least=length
    )
    is_later, is_source = np.zeros((2, len(starts)), bool)
    is_later[candidates[lpf >= length]] = is_source[
        candidates[sources[lpf >= length]]
    ] = True
    is_repeated = is_later | is_source
    bounds = np.append(
        np.flatnonzero(changes(segment_ids, is_later, is_repeated)), len(segment_ids)
    )
    runs = np.flatnonzero(is_repeated[bounds[:-1]])
    run_starts = bounds[runs]
    doc, key, start = (
        block[name].to_numpy()[segment_ids[run_starts]]
        for name in (*DOCUMENT_KEYS, "start")
    )
    return [
        doc,
        key,
        start + offsets[run_starts],
        np.diff(bounds)[runs],
        is_later[run_starts],
    ]


def _duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the indices of values that occur more than once."""
    codes = pc.dictionary_encode(pa.array(values)).indices.to_numpy()
    return np.flatnonzero(np.bincount(codes)[codes] > 1)


def _extract_regions(length: int, batch: pa.RecordBatch) -> list:
    rows, starts, ends = merge_spans_per_row(batch["spans"])
    meets_min_length = ends - starts >= length
    rows, starts, ends = (
        rows[meets_min_length],
        starts[meets_min_length],
        ends[meets_min_length],
    )
    texts = flatten(batch["text"])
    regions = [
        texts.row(row)[start:end].tobytes()
        for row, start, end in zip(rows, starts, ends, strict=True)
    ]
    return [*(batch[name].take(rows) for name in DOCUMENT_KEYS), starts, regions]


def _remove_spans(texts: pa.Array, spans: pa.Array, as_text: pa.Array) -> pa.Array:
    """Return each text's merged spans and remaining bytes. The bytes are null if the text has no spans."""
    rows, starts, ends = merge_spans_per_row(spans)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    spans_by_row = RaggedArray(np.column_stack([starts, ends]), offsets)
    kept_bytes: list[bytes | None] = [None] * len(texts)
    for row in np.unique(rows).tolist():
        text, is_text = texts[row].as_py(), as_text[row].as_py()
        bounds = [0, *spans_by_row.row(row).ravel().tolist(), len(text)]
        pieces = [
            text[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        ]
        kept_bytes[row] = b"".join(
            piece.decode(errors="ignore").encode() if is_text else piece
            for piece in pieces
        )
    merged_spans = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    )
    return pa.StructArray.from_arrays(
        [merged_spans, pa.array(kept_bytes, pa.binary())], ["spans", "kept"]
    )
