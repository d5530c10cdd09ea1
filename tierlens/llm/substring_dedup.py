"""Deduplicate passages across documents by compacting the corpus's De Bruijn graph.

Each sequence of ``window`` consecutive words is an *edge*, and a document is a walk along its edges.

1. Use minimizers to find segments that may contain duplicate edges, so most edges are never materialized as rows.
2. Count the candidate edges and keep those that occur in multiple documents.
3. Self-join to link each edge to its predecessor where the graph does not branch between them, i.e. where the two
   always occur together. An edge with no incoming link is the *head* of a path, and an edge with no outgoing link is
   a *tail*.
4. Pair up head and tail positions to locate each path's occurrences without iterating. This works because a path is
   always traversed in full, so heads and tails alternate within a document.
5. Read back and hash the words at those positions. An occurrence is a duplicate only if its digest matches one from
   an earlier document, so an edge hash collision cannot cause a false removal.
"""

import hashlib
import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.llm.arrays import (
    MinimizerSegments,
    TokenizedTexts,
    expand_counts,
    flatten,
    minimizer_segments,
    make_translation_table,
    window_hashes,
)
from tierlens.llm.corpus import (
    DOCUMENT_KEYS,
    doc_id,
    to_keyed_texts,
    map_texts,
    merge_spans,
    store,
    unpack_row,
    join_document_results,
    join_texts,
)
from tierlens.operators.columns import with_column_once
from tierlens.operators.joins import lookup
from tierlens.scratch import release

CASE_PRESERVING_TABLE = make_translation_table()
WORD_WITH_SPACE = re.compile(rb"\S+\s*")
REMOVAL_RESULT_TYPE = pa.struct(
    {"text": pa.binary(), "n_words": pa.int64(), "n_removed": pa.int64()}
)


def find_repeated_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """Return each duplicate passage's ``doc_id``, word range [``start``, ``end``) and first occurrence."""
    source_cols = (
        doc_id("source.doc").alias("source_id"),
        F.col("source.start").alias("source_start"),
    )
    return _find_repeats(to_keyed_texts(documents), window).select(
        doc_id().alias("doc_id"), "start", "end", *source_cols
    )


def remove_repeated_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """Remove from ``text`` every word in a window that also occurs in a document with a smaller id.

    Adds ``n_words`` (the count before removal) and ``n_removed``, overwriting any columns of the same names. Words are
    split on ASCII whitespace and removed along with their trailing whitespace. Null texts stay null and null ids sort
    last. Repeats within a document, or between rows with the same id, are not removed. A task needs memory for about
    20 times the size of a text.
    """
    count_cols = {name: F.col("cut")[name] for name in ("n_words", "n_removed")}
    return unpack_row(
        _apply_passage_removal(documents, window),
        text=F.expr("string(cut.text)"),
        **count_cols,
    )


def drop_repeated_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """Remove duplicate passages without adding columns, and drop documents whose words are all removed."""
    retained_df = _apply_passage_removal(documents, window).filter(
        "cut.n_removed = 0 OR cut.n_removed < cut.n_words"
    )
    return unpack_row(retained_df, text=F.expr("string(cut.text)"))


def _apply_passage_removal(documents: DataFrame, window: int) -> DataFrame:
    repeats = _find_repeats(to_keyed_texts(documents), window)
    document_spans = repeats.groupBy(DOCUMENT_KEYS).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    removal_udf = F.arrow_udf(
        _remove_word_spans, "struct<text: binary, n_words: long, n_removed: long>"
    )
    return with_column_once(
        join_document_results(documents, document_spans),
        "cut",
        removal_udf(F.expr("binary(row.text)"), "spans"),
    )


def _find_repeats(texts: DataFrame, window: int) -> DataFrame:
    occurrences = _candidate_edge_occurrences(texts, window)
    edges = store(_repeated_edges(occurrences))
    endpoints = store(_path_endpoints(edges))
    path_bounds = lookup(occurrences, endpoints, ["edge"], "inner").groupBy(
        DOCUMENT_KEYS
    )
    position_aggs = (
        F.expr(f"sort_array(collect_set(if(is_{end}, position, NULL))) AS {end}s")
        for end in ("head", "tail")
    )
    path_bounds = store(path_bounds.agg(*position_aggs))
    release(occurrences, edges, endpoints)

    schema = "doc long, key long, start int, end int, digest binary"
    passages = store(
        map_texts(
            join_texts(path_bounds, texts), partial(_hash_passages, window), schema
        )
    )
    release(path_bounds)
    first_occurrences = passages.groupBy("digest").agg(
        F.min(F.struct("doc", "start")).alias("source")
    )
    return lookup(passages, first_occurrences, ["digest"]).filter(
        "NOT doc <=> source.doc"
    )


def _candidate_edge_occurrences(texts: DataFrame, window: int) -> DataFrame:
    """Return each occurrence of an ``edge`` whose minimizer is repeated, with its predecessor in ``before``."""
    anchors = store(
        map_texts(texts, partial(_extract_anchors, window), "key long, anchor long")
    )
    repeated_anchors = store(
        anchors.groupBy("anchor").count().filter("count > 1").drop("count")
    )
    candidates = lookup(anchors, repeated_anchors, ["anchor"], "left_semi")
    candidates = store(
        candidates.groupBy("key").agg(F.collect_set("anchor").alias("anchors"))
    )
    release(anchors, repeated_anchors)
    schema = "doc long, key long, position int, edge long, before long"
    occurrences = store(
        map_texts(
            join_texts(candidates, texts, ["key"]),
            partial(_extract_edge_occurrences, window),
            schema,
        )
    )
    release(candidates)
    return occurrences


def _repeated_edges(occurrences: DataFrame) -> DataFrame:
    """Return edges found in multiple documents, with their occurrence count (``walks``) and predecessor, if unique."""
    edges = occurrences.groupBy("edge").agg(
        F.count("*").alias("walks"),
        F.expr("min(doc) < max(doc) AS is_shared"),
        F.expr("if(min(before) = max(before), min(before), NULL) AS before"),
    )
    return edges.filter("is_shared").drop("is_shared")


def _path_endpoints(edges: DataFrame) -> DataFrame:
    """Return the edges that start or end a non-branching path."""
    predecessors = edges.selectExpr("edge AS before", "walks", "edge AS tail")
    successors = edges.filter("before IS NOT NULL").selectExpr(
        "before", "walks", "edge AS head"
    )
    unmatched = predecessors.join(successors, ["before", "walks"], "full").filter(
        "head IS NULL OR tail IS NULL"
    )
    unmatched = unmatched.selectExpr(
        "coalesce(head, tail) AS edge", "tail IS NULL AS is_head"
    )
    endpoints = unmatched.unionByName(
        edges.filter("before IS NULL").selectExpr("edge", "true AS is_head")
    )
    return endpoints.groupBy("edge").agg(
        F.expr("any(is_head) AS is_head"), F.expr("NOT every(is_head) AS is_tail")
    )


def _segment_words(words: TokenizedTexts, window: int) -> MinimizerSegments:
    return minimizer_segments(words.hashes, window, reach=min(window, window // 2 + 2))


def _extract_anchors(window: int, batch: pa.RecordBatch) -> list[np.ndarray]:
    segments = _segment_words(
        TokenizedTexts(flatten(batch["text"]), CASE_PRESERVING_TABLE), window
    )
    return [batch["key"].to_numpy()[segments.rows], segments.anchors]


def _extract_edge_occurrences(window: int, batch: pa.RecordBatch) -> list[np.ndarray]:
    words = TokenizedTexts(flatten(batch["text"]), CASE_PRESERVING_TABLE)
    segments = _segment_words(words, window)
    candidates = np.flatnonzero(
        np.isin(segments.anchors, batch["anchors"].flatten().to_numpy())
    )
    segment_ids, offsets = expand_counts(segments.windows[candidates])
    rows = segments.rows[candidates][segment_ids]
    positions = segments.starts[candidates][segment_ids] + offsets
    edges = window_hashes(words.hashes.values, window).view(np.int64)
    indices = words.hashes.offsets[rows] + positions
    doc, key = (batch[name].to_numpy()[rows] for name in DOCUMENT_KEYS)
    # Use the document key as a sentinel predecessor for the first edge, since no other document shares it.
    return [
        doc,
        key,
        positions,
        edges[indices],
        np.where(positions > 0, edges[indices - 1], key),
    ]


def _hash_passages(window: int, batch: pa.RecordBatch) -> list:
    rows = np.repeat(np.arange(batch.num_rows), batch["heads"].value_lengths())
    starts = batch["heads"].flatten().to_numpy()
    ends = batch["tails"].flatten().to_numpy() + window
    words = [text.split() for text in batch["text"].to_pylist()]
    spans = zip(rows.tolist(), starts.tolist(), ends.tolist(), strict=True)
    digests = [
        hashlib.blake2b(b" ".join(words[row][start:end]), digest_size=16).digest()
        for row, start, end in spans
    ]
    return [
        *(batch[name].to_numpy()[rows] for name in DOCUMENT_KEYS),
        starts,
        ends,
        digests,
    ]


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_ranges(
        text: bytes | None, ranges: list[tuple[int, int]]
    ) -> tuple[bytes | None, int, int]:
        if not ranges:
            return text, len((text or b"").split()), 0
        words = WORD_WITH_SPACE.findall(text)
        for start, end in ranges:
            words[start:end] = [b""] * (end - start)
        leading_whitespace = text[: len(text) - len(text.lstrip())]
        return (
            leading_whitespace + b"".join(words),
            len(words),
            sum(end - start for start, end in ranges),
        )

    return pa.array(
        [
            remove_ranges(text.as_py(), merge_spans(row_spans.as_py()))
            for text, row_spans in zip(texts, spans, strict=True)
        ],
        REMOVAL_RESULT_TYPE,
    )
