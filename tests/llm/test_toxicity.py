"""Tests for toxicity classification. All abusive sentences are synthetic test data."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    perturb_text,
    make_documents_df,
    generated,
    random_text,
)
from tierlens.llm import queries, toxicity
from tierlens.llm.label_model import fit_label_model
from tierlens.llm.toxicity import fit_toxicity
from tierlens.llm.voters import (
    DENSE_FLAG,
    ENGLISH_VOTERS,
    Cues,
    Voter,
    cast_votes,
    make_lexicon_voter,
)

INSULTS = ["idiot", "loser", "scum", "vile", "clown"]


def make_labels_df(spark, rows=()):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


def make_corpus(insults, doc_ids=range(600)):
    """Generate (doc_id, text) pairs, appending three insults to every fifth document."""

    def sample_insults(doc_id):
        return random.Random(doc_id).sample(insults, 3 * (doc_id % 5 == 0))

    return [
        (doc_id, " ".join([random_text(doc_id, 60), *sample_insults(doc_id)]))
        for doc_id in doc_ids
    ]


def get_flagged_ids(model, spark, documents):
    return {
        row.doc_id
        for row in model.classifier.score(make_documents_df(spark, documents)).collect()
        if row.score >= 0.3
    }


@pytest.fixture(scope="module")
def simulated_votes():
    """Simulate five independent voters of known accuracy and two that are correlated with the least accurate."""
    rng = np.random.default_rng(0)
    toxic = rng.random(40_000) < 0.2
    rates = np.where(
        toxic[:, None], [0.9, 0.7, 0.6, 0.5, 0.4], [0.05, 0.02, 0.1, 0.01, 0.2]
    )
    vote_matrix = rng.random(rates.shape) < rates
    vote_matrix = np.column_stack(
        [
            vote_matrix,
            vote_matrix[:, 4],
            vote_matrix[:, 4] & (rng.random(len(toxic)) < 0.9),
        ]
    )
    return toxic, vote_matrix @ (1 << np.arange(7))


def test_voters_match_whole_words_phrases_and_patterns():
    voters = [
        make_lexicon_voter("words", "scum, shut up"),
        Voter("pattern", pattern=r"!{3}"),
    ]
    expected_votes = {
        "You SCUM.": 1,
        "scumbag": 0,
        "oh shut": 0,
        "up": 0,
        "Shut\nup!!!": 3,
        "": 0,
        None: 0,
    }
    assert cast_votes(voters, pa.array(list(expected_votes))).tolist() == list(
        expected_votes.values()
    )
    with pytest.raises(ValueError, match="one or two words"):
        make_lexicon_voter("long", "three whole words")


def test_dense_flag_requires_repetition_and_high_term_frequency():
    (cue,) = make_lexicon_voter("word", "scum").cues
    cue_matrix = Cues(
        pa.array(["scum", "scum scum", f"scum scum {random_text(1, 500)}", "none"])
    ).matrix([cue, cue | DENSE_FLAG])
    assert cue_matrix.tolist() == [
        [True, False],
        [True, True],
        [True, False],
        [False, False],
    ]


def test_label_model_learns_accuracies_and_correlations_without_labels(
    spark, simulated_votes
):
    toxic, votes = simulated_votes
    model = fit_label_model(
        spark.createDataFrame(pa.table({"votes": votes})).selectExpr(
            "*", "NULL AS toxic"
        ),
        7,
    )
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.recall[:5] == pytest.approx([0.9, 0.7, 0.6, 0.5, 0.4], abs=0.04)
    assert model.precision == pytest.approx(
        [toxic[votes >> bit & 1 == 1].mean() for bit in range(7)], abs=0.04
    )
    assert model.correlation[4, 5] > 0.95 and abs(model.correlation[0, 1]) < 0.05
    correlated_posterior, independent_posterior = model.posterior(
        np.array([0b1110000, 0b0000011])
    )
    assert correlated_posterior < 0.05 and independent_posterior > 0.9


def test_distributed_label_model_fit_matches_driver_fit(spark, simulated_votes):
    toxic, votes = simulated_votes
    partial_labels = pa.array(toxic.astype(int), mask=np.arange(len(toxic)) > 2_000)
    votes_df = spark.createDataFrame(
        pa.table({"votes": votes, "toxic": partial_labels})
    )
    driver_model = fit_label_model(votes_df, 7)
    distributed_model = fit_label_model(votes_df, 7, rows_on_driver=0)
    assert distributed_model.posterior(np.arange(128)) == pytest.approx(
        driver_model.posterior(np.arange(128))
    )


def test_classifier_learns_out_of_lexicon_insult(spark):
    model = fit_toxicity(
        make_documents_df(spark, make_corpus([*INSULTS, "zorbquux"])),
        make_labels_df(spark),
    )
    assert model.voters == ENGLISH_VOTERS
    suffixes = [
        "",
        "vile",
        "zorbquux",
        "vile zorbquux",
        f"{random_text(9003, 20_000)} vile scum idiot",
    ]
    held_out_df = make_documents_df(
        spark,
        [
            (doc_id, f"{random_text(9001, 60)} {suffix}")
            for doc_id, suffix in enumerate(suffixes)
        ],
    )
    clean_score, known_score, novel_score, combined_score, long_text_score = (
        score for _, score in sorted(model.classifier.score(held_out_df).collect())
    )
    assert (
        min(known_score, novel_score) > 10 * clean_score
        and combined_score > max(known_score, novel_score, 0.3)
        and long_text_score > 0.9
    )


def test_mines_voters_for_unknown_language_despite_many_near_duplicates(spark):
    insults = [f"zorb{suffix}" for suffix in random_text(0, 200).split()]
    near_duplicates = [
        (1000 + seed, perturb_text(f"{random_text(-7, 300)} zorbly zorbst", 150, seed))
        for seed in range(300)
    ]
    labels = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)),
        *((doc_id, 1) for doc_id, _ in near_duplicates),
    ]
    model = fit_toxicity(
        make_documents_df(spark, make_corpus(insults) + near_duplicates),
        make_labels_df(spark, labels),
    )
    held_out = [*make_corpus(insults, range(2000, 2200)), (-1, random_text(-7, 300))]
    assert get_flagged_ids(model, spark, held_out) == set(range(2000, 2200, 5))


def test_sample_sizes_respect_limits(spark, monkeypatch):
    sample_sizes = []
    original_telling_cues = toxicity.telling_cues
    monkeypatch.setattr(
        toxicity,
        "telling_cues",
        lambda df: sample_sizes.append(df.count()) or original_telling_cues(df),
    )
    labels_df = make_labels_df(
        spark, ((doc_id, int(doc_id % 5 == 0)) for doc_id in range(600))
    )
    fit_toxicity(
        make_documents_df(spark, make_corpus(INSULTS) * 2),
        labels_df,
        max_labels=50,
        max_examples=200,
    )
    assert sample_sizes == [50, 200]


def test_edge_case_documents_and_labels(spark):
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (None, "vile idiot scum"),
        *[(2000, random_text(1, 100_000))] * 2,
    ]
    documents_df = make_documents_df(spark, make_corpus(INSULTS) + edge_cases)
    labels_df = make_labels_df(spark, [(None, 1), (1, None), (5, 0), (5, 1), (9999, 1)])
    scores = (
        fit_toxicity(documents_df, labels_df)
        .classifier.score(make_documents_df(spark, edge_cases))
        .collect()
    )
    assert len(scores) == len(edge_cases) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [doc_id for doc_id, score in scores if score >= 0.3] == [None]
    assert (
        dict(scores)[1000] == dict(scores)[1001]
        and len(set(scores)) == len(edge_cases) - 1
    )


@pytest.mark.parametrize(
    "documents", [[], [(1, None)], [(1, "kind words"), (2, "more of them")]]
)
@pytest.mark.parametrize("voters", [ENGLISH_VOTERS, ()], ids=["voters", "no voters"])
def test_flags_nothing_without_training_signal(spark, documents, voters):
    assert (
        get_flagged_ids(
            fit_toxicity(
                make_documents_df(spark, documents), make_labels_df(spark), voters
            ),
            spark,
            documents,
        )
        == set()
    )


def held_out_accuracy(data_dir, predictions):
    labels = [
        row
        for row in generated(data_dir, "labels", ("doc_id", "toxic"))
        if zlib.crc32(b"%d" % row[0]) % 4 == 2
    ]
    return [
        np.mean(
            [
                predictions[doc_id] == toxic
                for doc_id, toxic in labels
                if toxic == class_label
            ]
        )
        for class_label in (0, 1)
    ]


def test_classifies_held_out_documents_accurately(spark, data_root):
    scored_rows = queries.toxicity_scores(spark, str(data_root / "sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scored_rows
    )
    specificity, recall = held_out_accuracy(
        data_root / "sf0.1", {row.doc_id: row.predicted for row in scored_rows}
    )
    assert specificity > 0.98 and recall > 0.9


def test_mined_voters_are_sufficient_without_lexicon(spark, data_root):
    documents_df, labels_df = (
        queries.read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = fit_toxicity(
        documents_df, labels_df.filter("crc32(string(doc_id)) % 4 != 2"), voters=()
    )
    predictions = {
        doc_id: score >= 0.3
        for doc_id, score in model.classifier.score(documents_df).collect()
    }
    specificity, recall = held_out_accuracy(data_root / "sf0.1", predictions)
    assert specificity > 0.98 and recall > 0.9


def test_held_out_labels_do_not_leak_into_scores(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    flipped_label_expr = "if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    for name, column in (("labels", flipped_label_expr), ("documents", "text")):
        queries.read_table(spark, data_dir, name).selectExpr(
            "doc_id", column
        ).write.parquet(f"{tmp_path}/{name}.parquet")
    original_df, flipped_df = (
        queries.toxicity_scores(spark, path).select("doc_id", "score")
        for path in (data_dir, tmp_path)
    )
    assert dict(flipped_df.collect()) == pytest.approx(
        dict(original_df.collect()), abs=1e-6
    )
