"""Build a trie of shared conversation prefixes and compute the savings from caching each prefix.

1. Each turn is reduced to a 128-bit digest and its size, so no text is shuffled.
2. The digest paths are sorted and split into *shards* of bounded size, regardless of subtree boundaries. This avoids
   skew: a first turn or a whole conversation shared by a third of the corpus is spread over many tasks.
3. Each shard's trie is encoded as balanced parentheses. Matching parentheses delimit a subtree, rank queries count its
   leaves, and prefix sums give its conversation count and savings.
4. Only nodes on a shard's first and last paths, its *spines*, can span shards. These are merged across shards.

Long conversations are split into *bands* of turns, each under a root that represents all preceding turns. Deeper bands
are aggregated first, and each root's totals propagate to the bands above through its minimum ``conv_id``.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlens.llm.arrays import expand_counts, flatten
from tierlens.llm.corpus import map_batches, slices, store
from tierlens.llm.parentheses import BalancedParentheses
from tierlens.operators.joins import lookup
from tierlens.operators.ranking import number_rows
from tierlens.scratch import release

DIGEST_BYTES = 16
NODE_KEYS = ["conv_id", "depth"]
SEGMENT_KEYS = ["conv_id", "band"]
TOTAL_COLUMNS = ("n_children", "n_leaves", "saved_tokens")

# For a spine node, ``lineage`` lists the node ids from the root to itself. Its children store its id in ``parent``.
_SHARD_NODES_SCHEMA = (
    "conv_id long, band long, level long, parent_conv_id long, n_convs long, n_children long, n_leaves long,"
    " saved_tokens long, size long, is_leaf boolean, ended array<long>, parent binary, lineage array<binary>"
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie in which each node is a distinct prefix of turns, keyed by its ``depth`` and its minimum ``conv_id``.

    Attributes:
        nodes: One row per node, with ``parent_conv_id`` (null for the root), ``n_convs`` (conversations sharing the
            prefix), ``n_children``, ``n_leaves`` (leaves in its subtree) and ``saved_tokens`` (UTF-8 bytes of text
            saved in its subtree by processing each node once instead of once per conversation).
        endings: The ids of the conversations that end at each node, in ``ended``, as one or more ascending runs.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_ends_digest(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the hash of the sorted, comma-separated ids that end at each node.

        Runs of ids are streamed into the hash.
        """
        runs = self.endings.repartition(*NODE_KEYS).sortWithinPartitions(
            *NODE_KEYS, F.col("ended")[0]
        )
        runs = runs.selectExpr(*NODE_KEYS, "binary(array_join(ended, ',')) AS ids")
        digests = map_batches(
            runs, _digest_runs, "conv_id long, depth long, ends_sha256 string"
        )
        return self.nodes.join(digests, NODE_KEYS, "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    band_turns: int = 256,
    shard_bytes: int = 8 << 20,
) -> PrefixTrie:
    """Build a prefix trie from rows with an integer ``conv_id``, a ``turn``, a ``role`` and a ``text``.

    ``conversations`` may supply additional ids in ``conv_id``; those without turns end at the root. A null role or text
    is treated as empty, null turns sort first, and rows with a null id are dropped. Every row counts as a turn,
    including duplicates, and ties on ``turn`` are broken by digest. With no conversations, the trie is empty. Other
    columns are never read, and text length is limited only by the maximum row size. ``band_turns`` and ``shard_bytes``
    do not affect the result.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    digest = _digest(F.length(role), role, text)
    size = F.octet_length(text).cast("long")
    hashed_turns = store(
        turns.select(
            conv_id, "turn", digest.alias("digest"), size.alias("size")
        ).dropna(subset="conv_id")
    )
    extra_ids = (
        (hashed_turns.limit(0) if conversations is None else conversations)
        .select(conv_id)
        .dropna()
    )
    segments = store(_build_segments(hashed_turns, extra_ids, band_turns))
    release(hashed_turns)

    is_long = F.expr(f"band > 0 OR size(sizes) = {band_turns}")
    paths = segments.filter(~is_long).withColumns(
        {"root": _digest(F.lit(0)), "ends": F.lit(True)}
    )
    if not segments.filter(is_long).isEmpty():
        paths = paths.unionByName(
            _with_descendant_totals(segments.filter(is_long), shard_bytes),
            allowMissingColumns=True,
        )
    nodes, endings = _compute_node_stats(paths, shard_bytes)
    release(segments)

    def with_depth(df: DataFrame) -> DataFrame:
        other_columns = (
            name for name in df.columns if name not in (*SEGMENT_KEYS, "level")
        )
        depth_expr = f"band * {band_turns} + level AS depth"
        return df.filter("band = 0 OR level > 0").selectExpr(
            "conv_id", depth_expr, *other_columns
        )

    return PrefixTrie(with_depth(nodes), with_depth(endings))


def _digest(*columns: Column) -> Column:
    return F.unhex(
        F.left(F.sha2(F.concat_ws(":", *columns), 256), F.lit(2 * DIGEST_BYTES))
    )


def _build_segments(
    hashed_turns: DataFrame, extra_ids: DataFrame, band_turns: int
) -> DataFrame:
    """Build the ``path`` and ``sizes`` of each band.

    A full band is always followed by another, possibly empty, so each root includes all of its conversations.
    """
    current_band = f"struct((position - 1) div {band_turns} AS band, struct(position, digest, size) AS step)"
    next_band = f"struct(position div {band_turns} AS band, NULL AS step)"
    banded = number_rows(hashed_turns, ["conv_id"], ["turn", "digest"]).selectExpr(
        "conv_id",
        f"inline(slice(array({current_band}, {next_band}), 1, if(position % {band_turns} = 0, 2, 1)))",
    )
    banded = banded.unionByName(
        extra_ids.withColumn("band", F.lit(0)), allowMissingColumns=True
    )
    segments = banded.groupBy(SEGMENT_KEYS).agg(
        F.sort_array(F.collect_list("step")).alias("steps")
    )
    path_expr = "unhex(array_join(transform(steps, step -> hex(step.digest)), ''))"
    return segments.selectExpr(
        *SEGMENT_KEYS, f"{path_expr} AS path", "steps.size AS sizes"
    )


def _with_descendant_totals(segments: DataFrame, shard_bytes: int) -> DataFrame:
    """Add to each band of a long conversation its ``root`` and the totals of the subtree below its last turn.

    The windows process only one narrow row per band. A deeper root's leaves replace its placeholder leaf in the band
    above.
    """
    asc_window, desc_window = (
        Window.partitionBy("conv_id").orderBy(order("band"))
        for order in (F.asc, F.desc)
    )
    earlier_bands, later_bands = (
        window.rowsBetween(Window.unboundedPreceding, -1)
        for window in (asc_window, desc_window)
    )
    hash_exprs = {"high": "xxhash64(band, path)", "low": "xxhash64(path, band)"}
    roots = segments.selectExpr(
        *SEGMENT_KEYS,
        "size(sizes) AS turns",
        *(f"{sql} AS {name}" for name, sql in hash_exprs.items()),
    )
    roots = store(
        roots.select(
            *SEGMENT_KEYS,
            _digest(
                F.col("band"),
                *(F.bit_xor(name).over(earlier_bands) for name in hash_exprs),
            ).alias("root"),
            (F.lead("turns", default=0).over(asc_window) == 0).alias("ends"),
        )
    )
    descendants, _ = _compute_node_stats(
        segments.filter("band > 0").join(roots, SEGMENT_KEYS), shard_bytes
    )
    totals = roots.join(descendants.filter("level = 0"), SEGMENT_KEYS, "left").select(
        *roots.columns,
        F.lag("n_children").over(desc_window).alias("n_children"),
        F.sum(F.col("n_leaves") - 1).over(later_bands).alias("n_leaves"),
        F.sum("saved_tokens").over(later_bands).alias("saved_tokens"),
    )
    return segments.join(totals, SEGMENT_KEYS)


def _compute_node_stats(
    segments: DataFrame, shard_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Compute the nodes and endings for the forest of all bands, by ``band`` and ``level`` below the band's root."""
    total_exprs = (
        f"coalesce({name if name in segments.columns else 'NULL'}, 0L) AS {name}"
        for name in TOTAL_COLUMNS
    )
    paths = segments.selectExpr(
        *SEGMENT_KEYS,
        "concat(root, path) AS path",
        "array(0L) || sizes AS sizes",
        "ends",
        *total_exprs,
    )
    paths = paths.repartitionByRange("path", "conv_id").sortWithinPartitions(
        "path", "conv_id"
    )
    shard_nodes = map_batches(
        paths,
        lambda batches: map(_build_shard_nodes, slices(batches, "path", shard_bytes)),
        _SHARD_NODES_SCHEMA,
    )
    shard_nodes = store(shard_nodes).withColumn(
        "node", F.try_element_at("lineage", F.lit(-1))
    )

    local_nodes = shard_nodes.filter("lineage IS NULL")
    partial_spines = shard_nodes.filter("lineage IS NOT NULL")
    spines = store(_merge_spines(partial_spines))
    columns = ["conv_id", "band", "level", "parent_conv_id", "n_convs", *TOTAL_COLUMNS]
    boundary_nodes = (
        local_nodes.filter("parent IS NOT NULL").select(spines.columns).union(spines)
    )
    boundary_nodes = lookup(
        boundary_nodes,
        spines.selectExpr("node AS parent", "conv_id AS parent_conv_id"),
        ["parent"],
    )
    nodes = (
        local_nodes.filter("parent IS NULL")
        .select(columns)
        .union(boundary_nodes.select(columns))
    )
    runs = lookup(
        partial_spines.drop("conv_id"), spines.select("node", "conv_id"), ["node"]
    ).unionByName(local_nodes)
    return nodes, runs.filter("size(ended) > 0").select(
        "conv_id", "band", "level", "ended"
    )


def _merge_spines(partial_spines: DataFrame) -> DataFrame:
    """Merge spine nodes across shards, then roll each one up its lineage, since shard totals exclude spine nodes."""
    merged = partial_spines.groupBy(
        "node", "parent", "lineage", "band", "level", "size"
    ).agg(
        F.min("conv_id").alias("conv_id"),
        F.bool_and("is_leaf").alias("is_leaf"),
        *(F.sum(name).alias(name) for name in ("n_convs", *TOTAL_COLUMNS)),
    )
    increments = merged.withColumn("ancestor", F.explode("lineage")).groupBy(
        F.col("ancestor").alias("node")
    )
    increments = increments.agg(
        F.expr("count_if(ancestor = parent) AS more_n_children"),
        F.expr("count_if(is_leaf) AS more_n_leaves"),
        F.expr("sum((n_convs - 1) * size) AS more_saved_tokens"),
    )
    total_exprs = (f"{name} + more_{name} AS {name}" for name in TOTAL_COLUMNS)
    return merged.join(increments, "node").selectExpr(
        "node", "parent", "conv_id", "band", "level", "n_convs", *total_exprs
    )


def _build_shard_nodes(shard: pa.RecordBatch) -> list:
    """Build the trie nodes for a shard of sorted paths, in depth-first order."""
    paths = flatten(shard["path"])
    conv_ids = shard["conv_id"].to_numpy()
    lengths = np.diff(paths.offsets) // DIGEST_BYTES
    prefix_lengths = _common_prefix_lengths(
        paths.values.view(f"V{DIGEST_BYTES}"), lengths
    )
    rows, levels = expand_counts(lengths)
    is_new = levels >= prefix_lengths[rows]
    first_rows = rows[is_new]
    levels = levels[is_new]
    sizes = shard["sizes"].flatten().to_numpy()[is_new]
    last_nodes = np.cumsum(lengths - prefix_lengths) - 1

    run_lengths = np.column_stack(
        [lengths - prefix_lengths, lengths - np.append(prefix_lengths[1:], 0)]
    ).ravel()
    is_opening = np.repeat(np.tile([True, False], len(lengths)), run_lengths)
    tree = BalancedParentheses(is_opening)
    openings = np.flatnonzero(is_opening)
    closings = tree.find_close(openings)
    subtree_ends = tree.opens.rank(closings)
    node_closing_at = np.zeros(len(is_opening), np.int64)
    parents = np.full(len(openings), -1)
    node_closing_at[closings] = np.arange(len(openings))
    parents[levels > 0] = node_closing_at[
        tree.find_close(openings[levels > 0], levels_up=1)
    ]

    def sum_by_last_node(values: np.ndarray | int) -> np.ndarray:
        totals = np.zeros(len(openings), np.int64)
        np.add.at(totals, last_nodes, values)
        return totals

    def sum_subtrees(values: np.ndarray) -> np.ndarray:
        cumulative = np.append(0, np.cumsum(values))
        return cumulative[subtree_ends] - cumulative[:-1]

    n_convs = sum_subtrees(sum_by_last_node(1))
    row_ranges = np.column_stack([first_rows, first_rows + n_convs])
    min_conv_ids = np.minimum.reduceat(np.append(conv_ids, 0), row_ranges.ravel())[::2]
    on_spine = (first_rows == 0) | (first_rows + n_convs == len(lengths))
    is_leaf = closings == openings + 1
    n_children, n_leaves, saved_tokens = (
        sum_by_last_node(shard[name].to_numpy()) for name in TOTAL_COLUMNS
    )
    n_children += np.bincount(
        parents[(levels > 0) & ~on_spine], minlength=len(openings)
    )
    n_leaves = (
        tree.leaves.rank(closings)
        - tree.leaves.rank(openings)
        + sum_subtrees(n_leaves - (on_spine & is_leaf))
    )
    saved_tokens = sum_subtrees(saved_tokens + (n_convs - 1) * sizes * ~on_spine)

    is_final = shard["ends"].to_numpy(zero_copy_only=False)
    ended_ids = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sum_by_last_node(is_final))).astype(np.int32),
        conv_ids[is_final],
    )
    lineages: dict[int, list[bytes]] = {}
    for node in np.flatnonzero(on_spine).tolist():
        prefix = paths.row(first_rows[node])[: (levels[node] + 1) * DIGEST_BYTES]
        lineages[node] = [
            *lineages.get(parents[node], ()),
            hashlib.sha256(prefix).digest()[:DIGEST_BYTES],
        ]
    spine_idx = np.cumsum(on_spine) - 1
    spine_node_ids = pa.array([lineage[-1] for lineage in lineages.values()])
    return [
        *(
            min_conv_ids,
            shard["band"].take(first_rows),
            levels,
            pa.array(min_conv_ids[parents], mask=levels == 0),
        ),
        *(n_convs, n_children, n_leaves, saved_tokens, sizes, is_leaf, ended_ids),
        spine_node_ids.take(
            pa.array(spine_idx[parents], mask=(levels == 0) | ~on_spine[parents])
        ),
        pa.array(list(lineages.values())).take(pa.array(spine_idx, mask=~on_spine)),
    ]


def _common_prefix_lengths(digests: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the length, in digests, of the longest common prefix of each path and the previous path."""
    rows, levels = expand_counts(lengths)
    prev_lengths = np.append(0, lengths[:-1])[rows]
    is_match = (levels < prev_lengths) & (
        digests == digests[np.arange(len(rows)) - prev_lengths]
    )
    return np.minimum.reduceat(
        np.where(is_match, lengths[rows], levels), np.cumsum(lengths) - lengths
    )


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    def iter_digests() -> Iterator[tuple]:
        runs = (
            run
            for batch in batches
            for run in zip(*batch.to_pydict().values(), strict=True)
        )
        for node_key, node_runs in groupby(runs, lambda run: run[:2]):
            digest = hashlib.sha256(next(node_runs)[2])
            for *_, ids in node_runs:
                digest.update(b"," + ids)
            yield *node_key, digest.hexdigest()

    results = iter_digests()
    while chunk := list(islice(results, 10_000)):
        yield list(zip(*chunk, strict=True))
