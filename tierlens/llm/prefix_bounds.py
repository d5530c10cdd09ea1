"""Exact prefix and positional filtering for set similarity (Xiao et al., "Efficient similarity joins for near duplicate
detection", 2008).

Shingles are ordered by ascending frequency. The overlap of two sets is bounded by the number of shingles each has from
their first shared shingle onward. Pages generated from one template share only the template's shingles, which sort
last, so they are pruned without any pairwise comparison.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlens.llm.arrays import flatten
from tierlens.llm.corpus import map_batches, slices, store
from tierlens.operators.graphs.grouping import connected_components, symmetrize_links
from tierlens.operators.joins import lookup
from tierlens.scratch import release, tracked_tables

_SPANS_COMPONENTS_SQL = "min(component) != max(component) AS is_contested"


def find_candidate_families(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign a ``family`` to each ``node`` that may meet the Jaccard threshold with a node in another ``component``.

    Both nodes of any such pair get the same family. ``sets`` also needs ``n_shingles`` and ``shingles`` (packed 64-bit
    hashes).
    """
    schema = "node long, component long, size long, shingle long"
    sets = sets.select("node", "component", "n_shingles", "shingles")
    with tracked_tables() as temp_tables:
        postings = store(
            map_batches(
                sets,
                lambda batches: map(_build_postings, slices(batches, "shingles")),
                schema,
            )
        )
        frequencies = postings.groupBy("shingle").agg(
            F.count("*").alias("holders"), F.expr(_SPANS_COMPONENTS_SQL)
        )
        # Shingles found in only one component add no edges. Treating them as the rarest avoids having to sort them.
        frequency_window = Window.partitionBy("node").orderBy(
            F.desc("holders"), F.desc("shingle")
        )
        numerator, denominator = threshold.as_integer_ratio()
        max_match_size_expr = (
            f"remaining * {numerator + denominator} div {numerator} - size AS reach"
        )
        prefixes = store(
            lookup(postings, frequencies.filter("is_contested"), ["shingle"], "inner")
            .withColumn(
                "remaining", F.row_number().over(frequency_window).cast("decimal(19)")
            )
            .filter(f"remaining * {denominator} div {numerator} >= size")
            .selectExpr(*postings.columns, max_match_size_expr)
        )
        bounds = prefixes.groupBy("shingle").agg(
            F.min("size").alias("smallest"), F.max("reach").alias("farthest")
        )
        candidates = store(
            lookup(prefixes, bounds, ["shingle"]).filter(
                "smallest <= reach AND size <= farthest"
            )
        )
        pivots = candidates.groupBy("shingle").agg(
            F.min("node").alias("low"), F.expr(_SPANS_COMPONENTS_SQL)
        )
        edges = lookup(
            candidates, pivots.filter("is_contested"), ["shingle"], "inner"
        ).selectExpr("low", "node AS high")
        families = connected_components(symmetrize_links(edges.distinct()), [])
    families = store(families.selectExpr("node", "component AS family"))
    release(*temp_tables)
    return families


def _build_postings(sets: pa.RecordBatch) -> list[np.ndarray]:
    node_columns = (
        np.repeat(sets[name].to_numpy(), sets["n_shingles"])
        for name in ("node", "component", "n_shingles")
    )
    return [*node_columns, flatten(sets["shingles"]).values.view(np.int64)]
