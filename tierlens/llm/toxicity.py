"""Score toxicity using weak supervision.

1. Extend the given voters (labelling functions) with ones mined from a labelled sample, for languages with no lexicon.
2. Apply every voter to every document.
3. Fit a generative model of voter accuracies and correlations, which converts each document's votes into a posterior.
4. Fit a logistic regression on cue features to those posteriors. Scoring uses only this classifier and the text.

Only votes and hashes are shuffled. Duplicates would be mistaken for independent evidence, so each *family* (a cluster
of texts with the same minimum word 4-gram hash) counts once in every training step.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.llm.arrays import TokenizedTexts, flatten, window_hashes
from tierlens.llm.corpus import (
    doc_id,
    to_keyed_texts,
    map_batches,
    map_texts,
    slices,
    store,
)
from tierlens.llm.label_model import LabelModel, fit_label_model, sigmoid
from tierlens.llm.voters import (
    ENGLISH_VOTERS,
    ALPHANUMERIC_TABLE,
    MAX_VOTERS,
    Cues,
    Voter,
    cast_votes,
)
from tierlens.scratch import release, tracked_tables

FAMILY_WORDS = 4
MAX_CANDIDATES = 100_000
MAX_CUES = 1_024

# Minimum log-likelihood ratio for selecting a cue. Gives about one false positive per 10,000 cues.
MIN_EVIDENCE = 8.0

# A mined voter must reach this precision and cover this many new toxic examples. An example's weight is multiplied by
# REPEAT_COVERAGE_WEIGHT for each previously mined voter that covers it.
MIN_PRECISION = 0.75
MIN_COVERAGE_GAIN = 2.0
REPEAT_COVERAGE_WEIGHT = 0.25

_VOTES_SCHEMA = "key long, family long, toxic double, votes long"


@dataclass(frozen=True)
class CueClassifier:
    """A linear model: the log odds of toxicity are the ``intercept`` plus the ``weights`` of the text's ``cues``."""

    cues: Sequence[int]
    weights: np.ndarray
    intercept: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, in a single pass without a shuffle.

        Identical texts get the same score. Null and empty texts score the same as any text with no cues.
        """

        def score_texts(batch: pa.RecordBatch) -> list:
            rows, cue_indices = Cues(batch["text"]).find(self.cues)
            return [
                batch["doc"],
                sigmoid(
                    self.intercept
                    + np.bincount(rows, self.weights[cue_indices], batch.num_rows)
                ),
            ]

        scores = map_texts(
            to_keyed_texts(documents).drop("key"), score_texts, "doc long, score double"
        )
        return scores.select(doc_id().alias("doc_id"), "score")


@dataclass(frozen=True)
class ToxicityModel:
    """The given and mined voters, the label model, and the classifier trained on the label model's posteriors."""

    voters: Sequence[Voter]
    label_model: LabelModel
    classifier: CueClassifier


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    voters: Sequence[Voter] = ENGLISH_VOTERS,
    max_labels: int = 20_000,
    max_examples: int = 40_000,
) -> ToxicityModel:
    """Fit a toxicity model on documents and ``labels``, a possibly empty table of ``doc_id`` and ``toxic`` (1 or 0).

    At most ``max_labels`` labels are used, and the classifier is fitted on the posteriors of at most ``max_examples``
    documents, both sampled by hash. The label model uses the votes on all documents. Labels containing nulls are
    ignored, and conflicting labels resolve to the maximum. Null texts are treated as empty, and duplicate rows count
    once. Other columns are never read. Each text is loaded in full, and a task needs memory for about 50 times its size.
    """
    if len(voters) > MAX_VOTERS:
        raise ValueError(f"At most {MAX_VOTERS} voters can take part.")
    texts = to_keyed_texts(documents)
    gold_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy(
        F.col("doc_id").cast("long").alias("doc")
    )
    gold_labels = gold_labels.agg((F.max("toxic") > 0).cast("double").alias("toxic"))
    with tracked_tables() as temp_tables:
        gold_labels = F.broadcast(
            store(gold_labels.orderBy(F.xxhash64("doc"), "doc").limit(max_labels))
        )
        labelled_df = store(texts.join(gold_labels, "doc"))
        families = map_texts(labelled_df, partial(_apply_voters, ()), _VOTES_SCHEMA)
        voters = (
            *voters,
            *_mine_voters(
                _sample_training_examples(labelled_df, families, max_labels),
                MAX_VOTERS - len(voters),
            ),
        )

        votes_df = store(
            map_texts(
                texts.join(gold_labels, "doc", "left"),
                partial(_apply_voters, voters),
                _VOTES_SCHEMA,
            )
        )
        label_model = fit_label_model(
            votes_df.select("family", "votes", "toxic").distinct(), len(voters)
        )
        posteriors = map_batches(
            votes_df,
            partial(_with_posterior, label_model),
            "key long, family long, toxic double",
        )
        classifier = _fit_classifier(
            _sample_training_examples(texts, posteriors, max_examples), voters
        )
    release(*temp_tables)
    return ToxicityModel(voters, label_model, classifier)


def telling_cues(examples: DataFrame) -> list[int]:
    """Select the cues in ``text`` most associated with the ``toxic`` probability, by Dunning's log-likelihood ratio.

    Candidates come from the toxic examples, which are the minority. Tasks then count only those candidates, in arrays.
    """
    num_examples, toxic_total = examples.agg(F.count("*"), F.sum("toxic")).first()
    if not num_examples or not 0 < toxic_total < num_examples:
        return []
    frequent_cues = map_texts(
        examples.filter("toxic > 0.5"), _count_distinct_cues, "cue long, texts long"
    )
    frequent_cues = (
        frequent_cues.groupBy("cue")
        .agg(F.sum("texts").alias("texts"))
        .filter("texts > 2")
    )
    candidates = np.sort(
        np.array(
            frequent_cues.orderBy(F.desc("texts"), "cue")
            .limit(MAX_CANDIDATES)
            .toArrow()["cue"]
        )
    )
    counts = map_batches(
        examples,
        partial(_count_cues, candidates),
        "cue long, texts double, toxic double",
    )
    counts = counts.groupBy("cue").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    doc_freq = F.col("texts")
    toxic_freq = F.col("toxic")
    log_ratio = F.lit(0.0)
    for num_texts, num_toxic in (
        (doc_freq, toxic_freq),
        (num_examples - doc_freq, toxic_total - toxic_freq),
    ):
        for count, prior in (
            (num_toxic, toxic_total / num_examples),
            (num_texts - num_toxic, 1 - toxic_total / num_examples),
        ):
            log_ratio += F.coalesce(
                count * F.log(F.try_divide(count, num_texts * prior)), F.lit(0.0)
            )
    significant_cues = counts.filter(
        (toxic_freq > doc_freq * toxic_total / num_examples)
        & (log_ratio >= MIN_EVIDENCE)
    )
    return [
        row.cue
        for row in significant_cues.orderBy(F.round(log_ratio, 6).desc(), "cue")
        .limit(MAX_CUES)
        .collect()
    ]


def _apply_voters(voters: Sequence[Voter], batch: pa.RecordBatch) -> list:
    word_hashes = TokenizedTexts(flatten(batch["text"]), ALPHANUMERIC_TABLE).hashes
    rows = (word_hashes.row(index) for index in range(batch.num_rows))
    families = [
        window_hashes(row, min(len(row), FAMILY_WORDS)).min() if len(row) else 0
        for row in rows
    ]
    votes = (
        cast_votes(voters, batch["text"])
        if voters
        else np.zeros(batch.num_rows, np.int64)
    )
    return [
        batch["key"],
        np.array(families, np.uint64).view(np.int64),
        batch["toxic"],
        votes,
    ]


def _with_posterior(
    model: LabelModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for batch in batches:
        yield [
            batch["key"],
            batch["family"],
            model.posterior(batch["votes"].to_numpy()),
        ]


def _sample_training_examples(
    texts: DataFrame, labels_df: DataFrame, limit: int
) -> DataFrame:
    """Return ``text`` and ``toxic`` for one document per family, sampling at most ``limit`` families."""
    deduplicated_df = labels_df.groupBy("family").agg(
        F.expr("min(struct(key, toxic)) AS chosen")
    )
    sampled_df = store(
        deduplicated_df.orderBy(F.xxhash64("family"), "family")
        .limit(limit)
        .select("chosen.*")
    )
    examples = (
        texts.select("key", "text")
        .join(F.broadcast(sampled_df), "key")
        .distinct()
        .drop("key")
    )
    return store(
        examples.repartition(texts.sparkSession.sparkContext.defaultParallelism, "text")
    )


def _count_distinct_cues(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(Cues(batch["text"]).ids, return_counts=True)


def _count_cues(
    candidates: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[np.ndarray]]:
    doc_freq, toxic_freq = np.zeros((2, len(candidates)))
    for batch in slices(batches):
        rows, cue_indices = Cues(batch["text"]).find(candidates)
        doc_freq += np.bincount(cue_indices, minlength=len(candidates))
        toxic_freq += np.bincount(
            cue_indices, batch["toxic"].to_numpy()[rows], len(candidates)
        )
    yield [column[doc_freq > 0] for column in (candidates, doc_freq, toxic_freq)]


def _with_cues(examples: DataFrame, cues: Sequence[int]) -> DataFrame:
    """Return ``toxic`` and ``found``, the indices of the ``cues`` that occur in each text."""

    def find_cue_indices(batch: pa.RecordBatch) -> list:
        return [
            batch["toxic"],
            [
                np.flatnonzero(row).astype(np.int16)
                for row in Cues(batch["text"]).matrix(cues)
            ],
        ]

    return map_texts(examples, find_cue_indices, "toxic double, found array<short>")


def _mine_voters(examples: DataFrame, limit: int) -> Iterator[Voter]:
    """Select high-precision cues by greedy set cover of the toxic examples, so rare types of abuse also get a voter."""
    cues = telling_cues(examples)
    if not cues:
        return
    rows = _with_cues(examples, cues).filter("size(found) > 0").toArrow()
    cue_matrix = np.zeros((rows.num_rows, len(cues)), bool)
    for row_index, cue_indices in enumerate(rows["found"]):
        cue_matrix[row_index, cue_indices.values.to_numpy()] = True
    toxic_matrix = cue_matrix[np.asarray(rows["toxic"]) == 1]
    is_eligible = toxic_matrix.sum(axis=0) >= MIN_PRECISION * cue_matrix.sum(axis=0)
    weights = np.ones(len(toxic_matrix))
    for _ in range(limit):
        gains = np.einsum("e,ec->c", weights, toxic_matrix) * is_eligible
        best = gains.round(6).argmax()
        if gains[best] < MIN_COVERAGE_GAIN:
            return
        yield Voter(f"mined {cues[best]:x}", (cues[best],))
        is_eligible[best] = False
        weights[toxic_matrix[:, best]] *= REPEAT_COVERAGE_WEIGHT


def _fit_classifier(examples: DataFrame, voters: Sequence[Voter]) -> CueClassifier:
    """Fit a logistic regression on soft labels, with one posterior-weighted row per class and distinct set of cues."""
    cues = sorted(
        {*telling_cues(examples), *(cue for voter in voters for cue in voter.cues)}
    )
    label_weights = F.array(F.sum(1 - F.col("toxic")), F.sum("toxic"))
    aggregated_df = store(
        _with_cues(examples, cues).groupBy("found").agg(label_weights.alias("shares"))
    )
    total_exprs = (
        "coalesce(sum(shares[0]), 0)",
        "coalesce(sum(shares[1]), 0)",
        "count(*)",
    )
    clean_weight, toxic_weight, num_cue_sets = aggregated_df.selectExpr(
        *total_exprs
    ).first()
    if num_cue_sets < 2 or not clean_weight or not toxic_weight:
        return CueClassifier(
            (), np.zeros(0), np.log((toxic_weight + 0.1) / (clean_weight + 1))
        )
    train_df = aggregated_df.coalesce(1).sortWithinPartitions("found")
    train_df = train_df.selectExpr(
        "CAST(found AS array<string>)", "posexplode(shares) AS (label, weight)"
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        [str(index) for index in range(len(cues))], "found", "features"
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=0.1 / (clean_weight + toxic_weight),
        standardization=False,
        tol=1e-4,
    )
    model = regression.fit(vectorizer.transform(train_df))
    return CueClassifier(cues, model.coefficients.toArray(), model.intercept)
