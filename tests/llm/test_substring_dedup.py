import hashlib
import random

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    perturb_text,
    make_documents_df,
    generated,
    make_overlapping_documents,
    place,
    random_text,
    assert_same_rows,
)
from tierlens.llm import queries
from tierlens.llm.substring_dedup import (
    drop_repeated_passages,
    remove_repeated_passages,
    find_repeated_passages,
)


def brute_force(documents, window):
    """Yield (doc_id, word count, removed word count, remaining words) for each document."""
    first_doc_ids = {}
    for doc_id, text in sorted(documents, key=lambda row: place(row[0])):
        words, removed_positions = (text or "").encode().split(), set()
        for pos in range(len(words) - window + 1):
            if (
                first_doc_ids.setdefault(b" ".join(words[pos : pos + window]), doc_id)
                != doc_id
            ):
                removed_positions.update(range(pos, pos + window))
        yield doc_id, len(words), len(removed_positions), [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]


def assert_matches_brute_force(spark, documents, window):
    rows = remove_repeated_passages(
        make_documents_df(spark, documents), window
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, (row.text or "").encode().split())
        for row in rows
    ]
    assert sorted(actual, key=repr) == sorted(brute_force(documents, window), key=repr)


def test_edge_cases_and_overlapping_repeats(spark):
    documents = [
        *make_overlapping_documents(40),
        *enumerate(EDGE_CASE_TEXTS + EDGE_CASE_TEXTS, 100),
        *((200 + size, random_text(1, size)) for size in (12, 13, 14)),
        (300, f"{random_text(2, 30)} {random_text(2, 30)}"),
        (301, random_text(3, 60_000)),
        (-302, perturb_text(random_text(3, 60_000), 30)),
        *[(303, random_text(4, 50))] * 2,
        (303, random_text(4, 40)),
        (304, random_text(4, 45)),
        (None, random_text(4, 60)),
    ]
    assert_matches_brute_force(spark, documents, 13)


@pytest.mark.parametrize("window", [1, 9])
def test_graph_with_many_branches_and_cycles(spark, window):
    rng = random.Random(0)
    documents = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(60))))
        for doc_id in range(30)
    ]
    assert_matches_brute_force(spark, documents, window)


def test_paths_are_compacted_and_split_at_branches(spark):
    documents = [(1, "x a b c d e f g"), (2, "y z a b c d e f g"), (3, "c d e f g w")]
    passages_df = find_repeated_passages(make_documents_df(spark, documents), window=3)
    assert_same_rows(passages_df, [(2, 2, 6, 1, 1), (2, 4, 9, 1, 3), (3, 0, 5, 1, 3)])


def test_drop_repeated_passages_preserves_whitespace_and_columns(spark):
    documents_df = make_documents_df(
        spark,
        [
            (1, "a b c d"),
            (2, " one\ttwo\na b  c\nthree\n"),
            (3, "b c d"),
            (4, None),
            (5, " "),
        ],
    )
    deduplicated_df = drop_repeated_passages(documents_df, window=3)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, "a b c d"), (2, " one\ttwo\nthree\n"), (4, None), (5, " ")],
    )


def test_empty_table(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_generated_documents(spark, data_root):
    data_dir = data_root / "sf0.01"
    rows = brute_force(generated(data_dir), 13)
    expected = [
        (*fields, hashlib.sha256(b" ".join(kept_words)).hexdigest())
        for *fields, kept_words in rows
    ]
    assert_same_rows(queries.repeated_passage_removal(spark, str(data_dir)), expected)


def test_overwrites_conflicting_columns_and_preserves_others(spark):
    documents_df = make_documents_df(spark, [(1, "two words")])
    (row,) = remove_repeated_passages(documents_df).collect()
    assert row.asDict() == documents_df.first().asDict() | {
        "n_words": 2,
        "n_removed": 0,
    }
