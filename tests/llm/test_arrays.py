"""Property-based tests for the invariants that the deduplication operators need to produce exact results."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tierlens.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    TokenizedTexts,
    flatten,
    minimizer_segments,
    make_translation_table,
    window_hashes,
)
from tierlens.llm.corpus import slices

TEXT_FRAGMENTS = [b"a", b"b", b"a" * 7, b" ", b"\n", b"\0", "é".encode()]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map(b"".join),
    max_size=5,
)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def is_one_to_one(pairs):
    pairs = set(pairs)
    return len(pairs) == len(dict(pairs)) == len({right for _, right in pairs})


@deterministic_settings
@given(TEXTS)
def test_tokenization_respects_text_boundaries_and_hashes_by_content(texts):
    tokenized = TokenizedTexts(
        flatten(pa.array([b"cut off", *texts], pa.binary())[1:]),
        make_translation_table(),
    )
    expected = [(text or b"").split() for text in texts]
    assert np.diff(tokenized.hashes.offsets).tolist() == list(map(len, expected))
    assert is_one_to_one(
        zip(
            (word for words in expected for word in words),
            tokenized.hashes.values.tolist(),
            strict=True,
        )
    )


@deterministic_settings
@given(st.lists(st.integers(0, 1), max_size=200).map(bytes), st.integers(1, 14))
def test_windows_hash_by_content(text, width):
    hashes = window_hashes(np.frombuffer(text, np.uint8) + GOLDEN_GAMMA, width).tolist()
    assert is_one_to_one(
        zip(
            (text[i : i + width] for i in range(len(text) - width + 1)),
            hashes,
            strict=True,
        )
    )


@deterministic_settings
@given(TEXTS, st.integers(1, 6))
def test_minimizer_segments_cover_each_window_once_and_detect_all_duplicates(
    texts, minimizer_span
):
    data, offsets = flatten(pa.array(texts, pa.binary()))
    segments = minimizer_segments(
        RaggedArray(data + GOLDEN_GAMMA, offsets), 6, minimizer_span
    )
    positions, anchors_by_window = [], {}
    for row, start, num_windows, anchor, _ in zip(*segments, strict=True):
        for i in range(start, start + num_windows):
            positions.append((row, i))
            anchors_by_window.setdefault(texts[row][i : i + 6], []).append(anchor)
    assert positions == [
        (row, i) for row, text in enumerate(texts) for i in range(len(text or b"") - 5)
    ]
    for anchors in anchors_by_window.values():
        assert len(set(anchors)) == 1
        assert segments.sightings[segments.anchors == anchors[0]].sum() >= len(anchors)


@deterministic_settings
@given(TEXTS)
def test_slices_preserve_all_rows_in_order(texts):
    batches = slices(
        [pa.record_batch({"text": pa.array(texts, pa.binary())})], size=1100
    )
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
