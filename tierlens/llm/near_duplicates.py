"""Near-duplicate detection using LSH banding of SetSketch registers, verified against the full shingle sets.

1. Documents with identical shingle sets collapse into one *node*, so exact duplicates cost as much as one document.
2. Nodes whose registers all match within a band share a *bucket*.
3. Each node is compared with the *pivot* (the smallest set) of each of its buckets. This connects large groups in
   linear time.
4. Skewed buckets that still have many unlinked members, such as pages from one template, are split using exact prefix
   and positional filtering. Members that cannot have a match are pruned.
5. If a bucket still spans several components, its remaining members are compared across those components.

Comparisons run in *tiles* of bounded size: first a likelihood test on the registers, then an exact check on the sets.
A tile emits only edges that merge two components, so the full pair list is never materialized and no bucket is capped.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.llm.arrays import (
    RaggedArray,
    TokenizedTexts,
    changes,
    flatten,
    make_translation_table,
    window_hashes,
)
from tierlens.llm.corpus import (
    DOCUMENT_KEYS,
    doc_id,
    to_keyed_texts,
    map_batches,
    map_texts,
    slices,
    store,
    join_document_results,
    join_texts,
)
from tierlens.llm.prefix_bounds import find_candidate_families
from tierlens.llm.setsketch import JointEstimate, compute_sketches
from tierlens.operators.graphs.grouping import connected_components, symmetrize_links
from tierlens.operators.joins import explode_salts, lookup, hash_salt
from tierlens.scratch import release

LOWERCASE_TABLE = make_translation_table(lower_case=True)
REGISTERS_PER_BAND = 8
BUCKET_KEYS = ["band", "value"]
ANY_BAND = -1

# Approximate number of shingles on each side of a tile, including a fixed overhead per member.
BLOCK_WEIGHT = 1_000_000
MEMBER_WEIGHT = 2_000
PAIR_BATCH_SIZE = 4_096

# A bucket is skewed if it has more than this many members outside its heaviest component.
CROWD = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Match settings. Two documents match if the Jaccard similarity of their word shingles is at least ``threshold``.

    ``risk`` bounds the probability that banding, or the likelihood test, misses a pair exactly at the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    risk: float = 1e-6

    def __post_init__(self) -> None:
        if not 0.6 <= self.threshold < 1:
            raise ValueError("The threshold must be at least 0.6 and below 1.")

    @property
    def bands(self) -> int:
        """Number of LSH bands needed to keep the false negative probability within ``risk``."""
        return math.ceil(
            math.log(self.risk) / math.log1p(-(self.threshold**REGISTERS_PER_BAND))
        )


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the group) and ``kept`` for each row.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one shingle, and a
    null or blank text matches nothing. Duplicate rows get the same result, and null ids sort last. Each text is loaded
    in full and needs roughly 20 times its size in task memory.
    """
    groups = _find_duplicate_groups(documents, similarity)
    return groups.select(
        doc_id().alias("doc_id"),
        "n_shingles",
        doc_id("first").alias("component_id"),
        "kept",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first document of each group, with all its columns. Rows with the same id and text are deduplicated."""
    kept_keys = (
        _find_duplicate_groups(documents, similarity)
        .filter("kept")
        .select(DOCUMENT_KEYS)
    )
    return (
        join_document_results(documents, kept_keys, "left_semi")
        .dropDuplicates(DOCUMENT_KEYS)
        .select("row.*")
    )


def _find_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    texts = to_keyed_texts(documents)
    schema = "doc long, key long, digest binary, n_shingles long, bands array<long>"
    sketches = store(map_texts(texts, partial(_sketch_texts, similarity), schema))
    by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
    representatives = by_digest.agg(
        F.expr("min(struct(doc, key, n_shingles, bands)) AS row")
    )
    nodes = store(
        representatives.select(
            "digest", "row.*", F.monotonically_increasing_id().alias("node")
        )
    )
    labelled = store(
        _with_component(
            nodes.select("node", "digest", "doc"),
            _find_components(nodes, texts, similarity),
        )
    )
    release(nodes)
    first_docs = lookup(
        labelled,
        labelled.groupBy("component").agg(F.min("doc").alias("first")),
        ["component"],
    )
    groups = lookup(sketches, first_docs.select("digest", "first"), ["digest"])
    return groups.withColumn("first", F.coalesce("first", "doc")).withColumn(
        "kept", F.expr("doc = first")
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of every node that shares a bucket with another node."""
    members = store(_bucket_members(nodes))
    candidates = nodes.join(
        members.select("node").distinct(), "node", "left_semi"
    ).drop("digest")
    schema = "node long, n_shingles long, registers binary, shingles binary"
    sets = map_texts(
        join_texts(candidates, texts), partial(_build_shingle_batch, similarity), schema
    )
    sets = store(sets.dropDuplicates(["node"]))

    pivot_labels = store(
        connected_components(_links(_pivot_tiles(members), sets, similarity), [])
    )
    non_pivots = store(
        _with_component(members.filter("members > 2 AND node != pivot"), pivot_labels)
    )
    tiles = _cross_component_tiles(_split_skewed_buckets(non_pivots, sets, similarity))
    merged_labels = connected_components(_links(tiles, sets, similarity), [])
    labels = _with_component(sets.select("node"), pivot_labels).selectExpr(
        "node AS member", "component AS node"
    )
    labels = store(
        _with_component(labels, merged_labels).selectExpr("member AS node", "component")
    )
    release(members, sets, pivot_labels, non_pivots)
    return labels


def _with_component(df: DataFrame, labels: DataFrame) -> DataFrame:
    return lookup(df, labels, ["node"]).withColumn(
        "component", F.coalesce("component", "node")
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    weight = (F.col("n_shingles") + MEMBER_WEIGHT).alias("weight")
    banded = nodes.select("node", weight, F.posexplode("bands").alias(*BUCKET_KEYS))
    buckets = banded.groupBy(BUCKET_KEYS).agg(
        F.expr("min(struct(weight, node)).node AS pivot"),
        F.count("*").alias("members"),
        F.ceil(F.sum("weight") / BLOCK_WEIGHT).alias("blocks"),
    )
    return lookup(banded, buckets.filter("members > 1"), BUCKET_KEYS, "inner")


def _pivot_tiles(members: DataFrame) -> DataFrame:
    """Build tiles with one pivot on the left and a block of the nodes that share a bucket with it on the right."""
    pairs = (
        members.filter("node != pivot")
        .groupBy("pivot", "node")
        .agg(F.max("blocks").alias("blocks"))
    )
    tile = F.xxhash64("pivot", hash_salt("node", F.col("blocks"))).alias("tile")
    endpoints = pairs.select(
        tile, F.posexplode(F.array("pivot", "node")).alias("side", "node")
    ).distinct()
    side_exprs = ("side = 0 AS on_left", "side = 1 AS on_right")
    return endpoints.selectExpr(
        "tile", f"{ANY_BAND} AS band", "node", "node AS component", *side_exprs
    )


def _bucket_sizes(members: DataFrame) -> DataFrame:
    sizes = members.groupBy(*BUCKET_KEYS, "component").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("size")
    )
    return sizes.groupBy(BUCKET_KEYS).agg(
        F.expr("max(struct(weight, component)).component AS heaviest"),
        F.expr(
            "sum(size) - max(struct(weight, component, size)).size AS light_members"
        ),
        F.ceil(F.max("weight") / BLOCK_WEIGHT).alias("heavy_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / BLOCK_WEIGHT).alias(
            "light_blocks"
        ),
    )


def _split_skewed_buckets(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Group members of skewed buckets into candidate families, and split buckets with only such members by family.

    Pairs that meet the threshold are never separated.
    """
    skewed = store(
        _bucket_sizes(members)
        .filter(F.col("light_members") > CROWD)
        .select(BUCKET_KEYS)
    )
    if skewed.isEmpty():
        return members
    skewed_nodes = store(
        lookup(members, skewed, BUCKET_KEYS, "left_semi")
        .select("node", "component")
        .distinct()
    )
    families = find_candidate_families(
        sets.join(skewed_nodes, "node"), Fraction(str(similarity.threshold))
    )
    mixed_buckets = store(
        lookup(members, skewed_nodes, ["node", "component"], "left_anti")
        .select(BUCKET_KEYS)
        .distinct()
    )
    unchanged, splittable = (
        lookup(members, mixed_buckets, BUCKET_KEYS, how)
        for how in ("left_semi", "left_anti")
    )
    rebucketed = lookup(splittable, families, ["node"], "inner").withColumn(
        "value", F.xxhash64("value", "family")
    )
    return store(unchanged.unionByName(rebucketed.drop("family")))


def _cross_component_tiles(members: DataFrame) -> DataFrame:
    """Build a tile for each pair of blocks in a bucket, skipping pairs within its heaviest component."""
    members = members.select(*BUCKET_KEYS, "node", "component", "weight")
    buckets = _bucket_sizes(members)
    n_heavy = F.col("heavy_blocks")
    n_light = F.col("light_blocks")
    is_heavy = F.expr("component = heaviest")
    salted = lookup(
        members, buckets.filter("light_blocks > 0"), BUCKET_KEYS, "inner"
    ).select(
        "*",
        F.when(is_heavy, n_light + hash_salt("node", n_heavy))
        .otherwise(hash_salt("node", n_light))
        .alias("block"),
        explode_salts(F.when(is_heavy, n_light).otherwise(n_light + n_heavy)).alias(
            "other"
        ),
    )
    tile = "xxhash64(band, value, least(block, other), greatest(block, other)) AS tile"
    side_exprs = ("block <= other AS on_left", "block >= other AS on_right")
    return salted.selectExpr(tile, "band", "node", "component", *side_exprs)


def _links(
    tiles: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges between components. Full sets are shuffled to a tile only for candidate members."""
    schema = "tile long, band int, node long, component long, on_left boolean, on_right boolean"
    candidates = _map_tiles(
        lookup(tiles, sets.drop("shingles"), ["node"]),
        partial(_candidate_members, similarity),
        schema,
    )
    edges = _map_tiles(
        lookup(candidates, sets, ["node"]),
        partial(_spanning_links, similarity),
        "low long, high long",
    )
    return symmetrize_links(edges)


def _map_tiles(
    members: DataFrame, func: Callable[[list[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        rows = (
            row for batch in slices(batches, "registers") for row in batch.to_pylist()
        )
        results = (
            result
            for _, tile in groupby(rows, itemgetter("tile"))
            for result in func(list(tile))
        )
        while chunk := list(islice(results, 10_000)):
            yield list(zip(*chunk, strict=True))

    return map_batches(
        members.repartition("tile").sortWithinPartitions("tile", "node", "on_left"),
        process_partition,
        schema,
    )


def _candidate_members(similarity: SimilarityConfig, tile: list[dict]) -> list[tuple]:
    is_candidate = np.zeros(len(tile), bool)
    for left, right in _candidate_pairs(similarity, tile):
        is_candidate[left] = is_candidate[right] = True
    get_fields = itemgetter("tile", "band", "node", "component", "on_left", "on_right")
    return [get_fields(tile[index]) for index in np.flatnonzero(is_candidate)]


def _spanning_links(
    similarity: SimilarityConfig, tile: list[dict]
) -> Iterator[tuple[int, int]]:
    """Verify candidate pairs by exact Jaccard similarity, skipping pairs already connected within this tile."""
    threshold = Fraction(str(similarity.threshold))
    sets = [np.frombuffer(member["shingles"], np.uint64) for member in tile]
    components = np.array([member["component"] for member in tile])
    for pairs in _candidate_pairs(similarity, tile):
        for left, right in zip(*pairs, strict=True):
            if components[left] == components[right]:
                continue
            overlap = len(np.intersect1d(sets[left], sets[right], assume_unique=True))
            if (
                overlap * threshold.denominator
                >= (len(sets[left]) + len(sets[right]) - overlap) * threshold.numerator
            ):
                components[components == components[right]] = components[left]
                yield tile[left]["component"], tile[right]["component"]


def _candidate_pairs(
    similarity: SimilarityConfig, tile: list[dict]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield cross-component pairs that pass the likelihood test. Each pair is assigned to its first matching band."""
    columns = ("on_left", "on_right", "component", "n_shingles", "band")
    on_left, on_right, components, sizes, band = (
        np.array([member[name] for member in tile]) for name in columns
    )
    registers = np.frombuffer(
        b"".join(member["registers"] for member in tile), np.uint8
    ).reshape(len(tile), -1)
    bands = registers.view(np.int64)
    left_idx = np.flatnonzero(on_left)[:, None]
    rows, right_idx = np.nonzero(
        on_right
        & (components[left_idx] != components)
        & ((left_idx < np.arange(len(tile))) | ~(on_right[left_idx] & on_left))
        & (
            np.minimum(sizes[left_idx], sizes) + 1
            > similarity.threshold * np.maximum(sizes[left_idx], sizes)
        )
    )
    for start in range(0, len(rows), PAIR_BATCH_SIZE):
        left = left_idx[rows[start : start + PAIR_BATCH_SIZE], 0]
        right = right_idx[start : start + PAIR_BATCH_SIZE]
        is_assigned = (band[left] == ANY_BAND) | (
            band[left] == (bands[left] == bands[right]).argmax(axis=1)
        )
        if is_assigned.any():
            left = left[is_assigned]
            right = right[is_assigned]
            estimate = JointEstimate(
                registers[left], registers[right], sizes[left], sizes[right]
            )
            is_candidate = estimate.may_reach(similarity.threshold, similarity.risk)
            yield left[is_candidate], right[is_candidate]


def _sketch_texts(similarity: SimilarityConfig, batch: pa.RecordBatch) -> list:
    sets = _shingle_sets(batch["text"], similarity.shingle_words)
    sizes = [len(shingles) for shingles in sets]
    registers = compute_sketches(
        RaggedArray(np.concatenate(sets), np.cumsum([0, *sizes])),
        similarity.bands * REGISTERS_PER_BAND,
    )
    digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
    return [batch["doc"], batch["key"], digests, sizes, list(registers.view(np.int64))]


def _build_shingle_batch(similarity: SimilarityConfig, batch: pa.RecordBatch) -> list:
    registers = [
        bands.tobytes() for bands in batch["bands"].to_numpy(zero_copy_only=False)
    ]
    sets = [
        shingles.tobytes()
        for shingles in _shingle_sets(batch["text"], similarity.shingle_words)
    ]
    return [batch["node"], batch["n_shingles"], registers, sets]


def _shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    word_hashes = TokenizedTexts(flatten(texts), LOWERCASE_TABLE).hashes
    shingle_hashes = window_hashes(word_hashes.values, shingle_words)
    sets = []
    for start, n_words in zip(
        word_hashes.offsets.tolist(),
        np.diff(word_hashes.offsets).tolist(),
        strict=False,
    ):
        if n_words >= shingle_words:
            shingles = np.sort(
                shingle_hashes[start : start + n_words - shingle_words + 1]
            )
            sets.append(shingles[changes(shingles)])
        else:
            sets.append(
                window_hashes(
                    word_hashes.values[start : start + n_words], max(n_words, 1)
                )
            )
    return sets
