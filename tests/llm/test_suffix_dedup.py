import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generated,
    make_overlapping_documents,
    place,
    random_text,
    assert_same_rows,
)
from tierlens.llm import queries
from tierlens.llm.corpus import merge_spans
from tierlens.llm.suffix_dedup import (
    RemovalConfig,
    compare_removals,
    merge_spans_per_row,
    longest_previous_factors,
    remove_repeated_bytes,
    build_suffix_array,
)


def brute_force(documents, min_length, keep_first):
    """Yield (doc_id, removed spans, remaining bytes) for each document."""
    texts = sorted(
        ((doc_id, (text or "").encode()) for doc_id, text in documents),
        key=lambda row: place(row[0]),
    )
    counts, first_occurrences = Counter(), {}
    for doc_id, text in texts:
        for pos in range(len(text) - min_length + 1):
            counts[window := text[pos : pos + min_length]] += 1
            first_occurrences.setdefault(window, (doc_id, pos))
    for doc_id, text in texts:
        removed_mask = bytearray(len(text))
        for pos in range(len(text) - min_length + 1):
            window = text[pos : pos + min_length]
            if (
                first_occurrences[window] != (doc_id, pos)
                if keep_first
                else counts[window] > 1
            ):
                removed_mask[pos : pos + min_length] = b"\1" * min_length
        spans = [list(run.span()) for run in re.finditer(b"\1+", removed_mask)]
        yield doc_id, spans, bytes(
            byte
            for byte, is_removed in zip(text, removed_mask, strict=True)
            if not is_removed
        )


def outcome(result_df):
    return result_df.selectExpr(
        "doc_id",
        "transform(removed_spans, span -> array(span.start, span.end))",
        "kept_bytes",
    )


@pytest.mark.parametrize("seed", range(5))
def test_longest_previous_factors_match_brute_force(seed):
    text = bytes(random.Random(seed).choices(b"\0\1\xff", k=150))
    suffix_array, lcp = build_suffix_array(
        np.frombuffer(text, np.uint8), np.arange(143), 8
    )
    lengths, sources = longest_previous_factors(suffix_array, lcp, at_least=1)
    for pos, (length, source) in enumerate(zip(lengths, sources, strict=True)):
        match_lengths = [
            len(os.path.commonprefix([text[pos : pos + 8], text[prev_pos:]]))
            for prev_pos in range(pos)
        ]
        assert length == max(match_lengths, default=0)
        assert match_lengths[source] == length if length else source == -1


@pytest.mark.parametrize("keep_first", [True, False])
def test_edge_cases_and_overlapping_repeats(spark, keep_first):
    passage = random_text(1, 200).encode()[:400].decode(errors="ignore").ljust(400)
    long_text = random_text(2, 45_000)
    documents = [
        *make_overlapping_documents(25),
        *enumerate(EDGE_CASE_TEXTS, 100),
        (200, f"<{'x' * 399}>"),
        (201, f"[{'x' * 399}]"),
        (202, f"({'y' * 401})"),
        (203, passage[:200]),
        (204, passage[200:]),
        (205, f"{passage} and again {passage}"),
        (206, long_text),
        (207, long_text.encode()[261_900:262_500].decode(errors="ignore")),
        *[(208, random_text(3, 100))] * 2,
        (208, random_text(4, 100)),
        (None, random_text(4, 90)),
    ]
    result_df = remove_repeated_bytes(
        make_documents_df(spark, documents), keep_first=keep_first
    )
    assert_same_rows(outcome(result_df), list(brute_force(documents, 400, keep_first)))


@pytest.mark.parametrize("keep_first", [True, False])
def test_splitting_skewed_anchors_preserves_result(spark, keep_first):
    documents = [
        (
            doc_id,
            f"{random_text(doc_id, 20)} {random_text(0, 15)} {random_text(-doc_id - 999, 20)}",
        )
        for doc_id in range(1, 200)
    ]
    result_df = remove_repeated_bytes(
        make_documents_df(spark, documents), 100, keep_first, suffixes_per_anchor=20
    )
    assert_same_rows(outcome(result_df), list(brute_force(documents, 100, keep_first)))


def test_compare_removals_matches_brute_force_for_each_config(spark):
    left = random_text(5, 12)
    right = random_text(6, 12)
    long_text = random_text(2, 45_000)
    documents = [
        *make_overlapping_documents(25),
        *enumerate(EDGE_CASE_TEXTS, 100),
        # Two adjacent short repeats must not count as one long repeat.
        *((200, left), (201, right), (202, left + right)),
        *((203, f"<{'x' * 120}>"), (204, f"({'y' * 121})")),
        *((205, f"one {long_text}"), (206, f"and two {long_text}!")),
        *[(207, random_text(3, 100))] * 2,
        (None, random_text(3, 90)),
    ]
    configs = {
        "long": RemovalConfig(120, False),
        "short": RemovalConfig(40, True),
        "long_later": RemovalConfig(120, True),
    }
    result_df = compare_removals(make_documents_df(spark, documents), **configs)
    for name, config in configs.items():
        removal_df = result_df.selectExpr(
            "doc_id", f"{name}.spans AS removed_spans", f"{name}.kept AS kept_bytes"
        )
        assert_same_rows(
            outcome(removal_df),
            list(brute_force(documents, config.min_length, config.keep_first)),
        )


def test_merges_overlapping_and_adjacent_spans_per_row():
    rng = random.Random(0)
    starts = [rng.choices(range(30), k=count) for count in range(9)]
    span_lists = [
        [{"start": start, "end": start + rng.randint(1, 6)} for start in row_starts]
        for row_starts in starts
    ]
    span_lists = [*span_lists, None, *span_lists]
    expected = [
        (row, *span)
        for row, spans in enumerate(span_lists[3:])
        for span in merge_spans(spans)
    ]
    assert (
        list(zip(*merge_spans_per_row(pa.array(span_lists)[3:]), strict=True))
        == expected
    )
    assert list(zip(*merge_spans_per_row(pa.array(span_lists)[:1]), strict=True)) == []


def test_empty_table(spark):
    assert remove_repeated_bytes(make_documents_df(spark, [])).collect() == []


def test_generated_documents(spark, data_root):
    data_dir = data_root / "sf0.001"
    expected = {}
    for doc_id, spans, kept_bytes in brute_force(
        generated(data_dir), 400, keep_first=False
    ):
        n_removed = sum(end - start for start, end in spans)
        expected[doc_id] = (
            doc_id,
            n_removed + len(kept_bytes),
            n_removed,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
    for doc_id, spans, kept_bytes in brute_force(
        generated(data_dir), 200, keep_first=True
    ):
        expected[doc_id] += (
            sum(end - start for start, end in spans),
            kept_bytes.decode(errors="ignore"),
        )
    assert_same_rows(
        queries.repeated_byte_removal(spark, str(data_dir)), list(expected.values())
    )


def test_removes_51_word_passage_from_later_document_at_character_boundaries(
    spark, tmp_path
):
    passage = " ".join(f"w{i:03}" for i in range(51))
    documents = [
        (1, f"first é{passage}é"),
        (2, f"second ɩ{passage}è!"),
        (3, random_text(3, 100)),
    ]
    make_documents_df(spark, documents).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.repeated_byte_removal(spark, str(tmp_path))
    expected = [
        (0, 0, documents[0][1]),
        (0, len(passage) + 2, "second !"),
        (0, 0, documents[2][1]),
    ]
    assert_same_rows(
        result_df.select("n_removed", "n_removed_later", "deduplicated_text"), expected
    )


def test_overwrites_conflicting_columns_and_preserves_others(spark):
    documents_df = make_documents_df(spark, [(1, "short")]).selectExpr(
        "*", "'mine' AS kept_bytes"
    )
    (row,) = remove_repeated_bytes(documents_df).collect()
    assert row.asDict() == documents_df.first().asDict() | {
        "kept_bytes": b"short",
        "removed_spans": [],
    }
