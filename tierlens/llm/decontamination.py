"""Detect benchmark contamination with a prefix-filtered set similarity join (Xiao et al., "Efficient similarity joins
for near duplicate detection", 2008).

Each *window* of a benchmark item is a set of word shingles at known offsets. A document span of the same length matches
the window if enough of those shingles occur at the same offsets.

1. Rank the shingles by corpus frequency. If a matching span may be missing ``m`` of a window's shingles, it must
   contain at least one of the ``m + 1`` rarest, the window's *prefix*.
2. Join documents against the prefixes only, so common phrases and boilerplate produce no candidates.
3. Drop candidates whose document is too short or whose position puts the window out of bounds.
4. Verify the remaining candidates against the actual words.

Both corpus scans prefilter shingles with a fixed-size Bloom filter, so full texts are never shuffled and the benchmark
can be arbitrarily large.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlens.llm.arrays import (
    TokenizedTexts,
    flatten,
    make_translation_table,
    window_hashes,
)
from tierlens.llm.corpus import (
    DOCUMENT_KEYS,
    doc_id,
    to_keyed_texts,
    map_texts,
    store,
    encode_utf8,
    join_document_results,
)
from tierlens.operators.joins import lookup
from tierlens.scratch import release

ALPHANUMERIC_TABLE = make_translation_table(
    rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", lower_case=True
)
BLOOM_INDEX_BITS = 20


@dataclass(frozen=True)
class OverlapConfig:
    """Match criteria: at least a ``containment`` fraction of the shingles in any ``window`` consecutive item words.

    Shorter items form a single window. A containment of 1 requires an exact word match, while lower values allow some
    word substitutions.
    """

    window: int = 10
    containment: float = 1.0
    shingle_words: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.containment <= 1:
            raise ValueError("The containment must be above 0 and at most 1.")


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` (matched positions), ``item_ids`` and ``contaminated`` per row.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of letters, digits and non-ASCII characters, with
    A-Z lowercased. Null text has no words. Items with a null id contribute to ``hit_words`` but not ``item_ids``.
    Duplicate items count once, and duplicate documents get the same result. Task memory must be roughly 20 times the
    size of a text.
    """
    lengths, hits = _find_benchmark_matches(documents, benchmark, overlap)
    arrays = (
        F.coalesce(name, F.array()).alias(name) for name in ("hit_words", "item_ids")
    )
    contaminated = hits["hit_words"].isNotNull().alias("contaminated")
    return lengths.join(hits, DOCUMENT_KEYS, "left").select(
        doc_id().alias("doc_id"), "n_words", *arrays, contaminated
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop documents that match any benchmark window, preserving all input columns."""
    _, hits = _find_benchmark_matches(documents, benchmark, overlap)
    return join_document_results(
        documents, hits.select(DOCUMENT_KEYS), "left_anti"
    ).select("row.*")


def _find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the word count of every row and the matches for each contaminated document."""
    texts = to_keyed_texts(documents)
    windows = store(_build_benchmark_windows(benchmark, overlap))
    widths = [row.width for row in windows.select("width").distinct().collect()]
    prefixes = store(_select_prefix_shingles(windows, texts, widths))
    release(windows)

    probe_batch = partial(
        _probe_bloom_filter, _build_bloom_filter(prefixes), widths, overlap.window
    )
    schema = "doc long, key long, n_words long, shingle long, position int, lead int, context array<binary>"
    probes = store(map_texts(texts, probe_batch, schema))
    candidates = (
        lookup(probes.filter("shingle IS NOT NULL"), prefixes, ["shingle"], "inner")
        .filter("n_words >= size(words)")
        .withColumn("start", F.expr("position - offset"))
        .filter("start BETWEEN 0 AND n_words - size(words)")
    )
    is_match = "at -> forall(sequence(at, at + width - 1), word -> get(context, lead - offset + word) <=> words[word])"
    matches = candidates.filter(
        f"size(filter(sequence(0, size(words) - width), {is_match})) >= needed"
    )
    hits = matches.groupBy(DOCUMENT_KEYS).agg(
        *(
            F.sort_array(
                F.array_distinct(F.flatten(F.collect_set(F.expr(expr))))
            ).alias(name)
            for name, expr in (
                ("hit_words", "sequence(start, start + size(words) - 1)"),
                ("item_ids", "item_ids"),
            )
        )
    )
    return probes.filter("shingle IS NULL").select(*DOCUMENT_KEYS, "n_words"), hits


def _build_benchmark_windows(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return each distinct window's ``words``, ``shingles``, item ids, shingle ``width`` and required match count."""
    items = benchmark.select("item_id", encode_utf8("text").alias("text"))
    schema = f"item_id {dict(items.dtypes)['item_id']}, words array<binary>, shingles array<long>"
    windows = map_texts(items, partial(_extract_windows, overlap), schema)
    return (
        windows.groupBy("words", "shingles")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("width", F.expr("size(words) - size(shingles) + 1"))
        .withColumn(
            "needed",
            F.ceil(
                F.size("shingles") * F.lit(overlap.containment).cast("decimal(7, 6)")
            ),
        )
    )


def _select_prefix_shingles(
    windows: DataFrame, texts: DataFrame, widths: list[int]
) -> DataFrame:
    """Select each window's rarest shingles by corpus frequency, with their ``offset`` in the window."""
    shingles = windows.select(
        "*", F.posexplode("shingles").alias("offset", "shingle")
    ).drop("shingles")
    counts = map_texts(
        texts.select("text"),
        partial(_count_shingles, _build_bloom_filter(shingles), widths),
        "shingle long, seen long",
    )
    counted = lookup(
        shingles,
        counts.groupBy("shingle").agg(F.sum("seen").alias("seen")),
        ["shingle"],
    )
    rank = F.row_number().over(
        Window.partitionBy("words").orderBy(F.asc_nulls_first("seen"), "offset")
    )
    prefix_size = "size(words) - width + 1 - needed + 1"
    return (
        counted.withColumn("rarity", rank)
        .filter(f"rarity <= {prefix_size} AND seen > 0")
        .drop("seen", "rarity")
    )


def _build_bloom_filter(shingles: DataFrame) -> Broadcast:
    """Build and broadcast an 8 MiB blocked Bloom filter. Each ``shingle`` sets two bits in one 64-bit block."""
    block_index = F.shiftrightunsigned("shingle", 64 - BLOOM_INDEX_BITS).alias("word")
    bits = F.expr(
        "bit_or(shiftleft(1L, int(shingle & 63)) | shiftleft(1L, int(shiftright(shingle, 6) & 63))) AS bits"
    )
    nonzero_blocks = shingles.groupBy(block_index).agg(bits).toArrow()
    blocks = np.zeros(1 << BLOOM_INDEX_BITS, np.int64)
    blocks[nonzero_blocks["word"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return shingles.sparkSession.sparkContext.broadcast(blocks.view(np.uint64))


def _extract_windows(overlap: OverlapConfig, batch: pa.RecordBatch) -> list:
    words = TokenizedTexts(flatten(batch["text"]), ALPHANUMERIC_TABLE)
    rows, windows, shingles = [], [], []
    for row in np.flatnonzero(np.diff(words.hashes.offsets)).tolist():
        row_offset = words.hashes.offsets[row]
        hashes = words.hashes.row(row)
        window_size = min(overlap.window, len(hashes))
        width = min(overlap.shingle_words, window_size)
        shingle_hashes = window_hashes(hashes, width).view(np.int64)
        for start in range(len(hashes) - window_size + 1):
            rows.append(row)
            windows.append(
                words.between(row_offset + start, row_offset + start + window_size)
            )
            shingles.append(shingle_hashes[start : start + window_size - width + 1])
    return [batch["item_id"].take(pa.array(rows, pa.int64())), windows, shingles]


def _filter_shingles(
    bloom: np.ndarray, widths: list[int], words: TokenizedTexts
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each width, yield the positions and hashes of the shingles that pass the Bloom filter."""
    for width in widths:
        hashes = window_hashes(words.hashes.values, width)
        bits = bloom[(hashes >> 64 - BLOOM_INDEX_BITS).view(np.int64)]
        positions = np.flatnonzero(
            (bits >> (hashes & 63)) & (bits >> (hashes >> 6 & 63)) & 1
        )
        positions = positions[
            positions + width
            <= words.hashes.offsets[words.hashes.rows_at(positions) + 1]
        ]
        yield positions, hashes[positions].view(np.int64)


def _count_shingles(
    bloom: Broadcast, widths: list[int], batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    candidates = _filter_shingles(
        bloom.value, widths, TokenizedTexts(flatten(batch["text"]), ALPHANUMERIC_TABLE)
    )
    return np.unique(
        np.concatenate([np.zeros(0, np.int64), *(hashes for _, hashes in candidates)]),
        return_counts=True,
    )


def _probe_bloom_filter(
    bloom: Broadcast, widths: list[int], window: int, batch: pa.RecordBatch
) -> list:
    """Return one row per document with a null shingle, plus one row per Bloom filter hit with its context words."""
    words = TokenizedTexts(flatten(batch["text"]), ALPHANUMERIC_TABLE)
    offsets = words.hashes.offsets.tolist()
    probes: list[tuple] = [
        (row, None, None, None, None) for row in range(batch.num_rows)
    ]
    for positions, hashes in _filter_shingles(bloom.value, widths, words):
        row_indices = words.hashes.rows_at(positions)
        for row, position, shingle in zip(
            row_indices.tolist(), positions.tolist(), hashes.tolist(), strict=True
        ):
            start = max(offsets[row], position - window + 1)
            stop = min(offsets[row + 1], position + window)
            probes.append(
                (
                    row,
                    shingle,
                    position - offsets[row],
                    position - start,
                    words.between(start, stop),
                )
            )
    rows, *columns = map(list, zip(*probes, strict=True))
    return [
        *(batch[name].take(rows) for name in DOCUMENT_KEYS),
        np.diff(offsets)[rows],
        *columns,
    ]
