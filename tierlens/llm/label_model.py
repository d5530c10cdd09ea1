"""A generative label model for weak supervision (Ratner et al., "Data programming", 2016).

Each voter is a noisy labelling function. Votes are generated by a latent class: a text is either clean or belongs to
one of a few toxic *subclasses*, such as languages. With a single toxic class, the English voters abstaining would count
as evidence that a German insult is clean. Given the class, each voter may also depend on one other voter, following the
forest that best explains their correlation (Chow and Liu, 1968), so correlated voters are not double-counted. The model
is fitted with expectation maximization (EM) on the counts of each vote combination.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.llm.corpus import map_batches
from tierlens.scratch import materialize_with_metrics, release

SMOOTHING = 0.1
TOLERANCE = 1e-4
MAX_DRIVER_ROWS = 50_000

# Prior probability that a text is toxic, assumed in the absence of data.
DEFAULT_PRIOR = 0.01

# Weaker correlations are not modelled because they could absorb the agreement used to estimate voter accuracies.
MIN_CORRELATION = 0.3

# Voters indicate different subclasses if they co-occur on toxic texts at less than this fraction of the chance rate.
EXCLUSIVITY_THRESHOLD = 0.25
MAX_SUBCLASSES = 12

# This many labelled rows carry as much weight as all unlabelled rows, which anchors the latent class to toxicity.
TRUSTED_LABELS = 1_000

# Maps rows of unpacked votes to the unnormalized log posterior of each class, with the clean class first.
PosteriorFn = Callable[[np.ndarray], np.ndarray]


class LabelModel:
    """Label model estimated from ``moments``, the per-class co-occurrence counts of each pair of voters.

    The last voter is a constant that always fires.

    Attributes:
        prior: The estimated fraction of toxic texts.
        precision, recall: Each voter's estimated precision and recall for toxic texts.
        correlation: Pairwise voter correlation after conditioning on the class.
        parents: Each voter's parent in the dependency forest. Roots have the constant voter as their parent.
    """

    def __init__(self, moments: np.ndarray) -> None:
        total = moments[:, -1:, -1:]
        fired = moments[:, :, -1:]
        parent_fired = fired.transpose(0, 2, 1)
        # Axes: voter's vote, candidate parent's vote, class, voter, candidate parent.
        joint = np.array(
            [
                [total - fired - parent_fired + moments, parent_fired - moments],
                [fired - moments, moments],
            ]
        ).clip(0)
        overall_rates = (fired.sum(axis=0) + SMOOTHING) / (total.sum() + 2 * SMOOTHING)
        rates = (fired + SMOOTHING * overall_rates) / (total + SMOOTHING)
        marginals = np.array([1 - rates, rates])[:, None]
        log_probs = np.log((joint + marginals) / (joint.sum(axis=0) + 1))

        covariance = (
            moments - fired * parent_fired / np.maximum(total, SMOOTHING)
        ).sum(axis=0)[:-1, :-1]
        stddev = np.sqrt(covariance.diagonal().clip(SMOOTHING))
        self.correlation = covariance / np.outer(stddev, stddev)
        gains = (joint * (log_probs - np.log(marginals))).sum(axis=(0, 1, 2))[:-1, :-1]
        self.parents = _maximum_spanning_forest(
            gains * (np.abs(self.correlation) >= MIN_CORRELATION)
        )
        self._log_chance = log_probs[
            ..., np.arange(len(self.parents)), self.parents
        ].transpose(0, 1, 3, 2)

        num_subclasses = len(moments) - 1
        self._shares = (
            total.ravel()
            + [1 - DEFAULT_PRIOR, *[DEFAULT_PRIOR / num_subclasses] * num_subclasses]
        ) / (total.sum() + 1)
        fire_probs = self._shares[:, None] * rates[:, :-1, 0]
        self.prior = self._shares[1:].sum()
        self.precision, self.recall = (
            fire_probs[1:].sum(axis=0) / fire_probs.sum(axis=0),
            fire_probs[1:].sum(axis=0) / self.prior,
        )

    def log_weights(self, fired: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each row of unpacked votes and each class."""
        log_probs = self._log_chance[
            fired[:, :-1], fired[:, self.parents], np.arange(len(self.parents))
        ]
        return log_probs.sum(axis=1) + np.log(self._shares)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a text is toxic for each vote bitmask."""
        unique_votes, inverse = np.unique(votes, return_inverse=True)
        log_weights = self.log_weights(_unpack_votes(unique_votes, len(self.parents)))
        return sigmoid(
            np.logaddexp.reduce(log_weights[:, 1:], axis=1) - log_weights[:, 0]
        )[inverse]


def fit_label_model(
    votes: DataFrame, voters: int, rows_on_driver: int = MAX_DRIVER_ROWS
) -> LabelModel:
    """Fit the model on the columns ``votes`` (a bitmask with one bit per voter) and ``toxic`` (null if unlabelled).

    Identical rows are first aggregated into counts. If at most ``rows_on_driver`` combinations remain, they are
    collected to the driver; otherwise each EM iteration runs as a Spark job. Both paths produce the same model.
    """
    vote_counts, metrics = materialize_with_metrics(
        votes.groupBy("votes", F.col("toxic").cast("double").alias("toxic")).count(),
        combinations=F.count("*"),
        known=F.expr("coalesce(sum(count) FILTER (WHERE toxic IS NOT NULL), 0)"),
        unknown=F.expr("coalesce(sum(count) FILTER (WHERE toxic IS NULL), 0)"),
    )
    label_weight = max(1.0, metrics["unknown"] / max(metrics["known"], TRUSTED_LABELS))
    weighted = vote_counts.selectExpr(
        "votes", "toxic", f"count * nvl2(toxic, {label_weight}D, 1D) AS weight"
    )
    if metrics["combinations"] <= rows_on_driver:
        model = _run_em(
            partial(_expected_moments, weighted.toArrow().sort_by("votes"), voters)
        )
    else:
        model = _run_em(partial(_expected_moments_distributed, weighted, voters))
    release(vote_counts)
    return model


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _run_em(e_step: Callable[[PosteriorFn], np.ndarray]) -> LabelModel:
    """Run EM with a decaying step size, so that it converges even if two forests fit the votes equally well."""
    subclasses = _find_subclasses(e_step(_initial_posteriors)[1])
    moments = e_step(partial(_initial_posteriors, kinds=subclasses))
    iteration = 0
    while True:
        iteration += 1
        delta = (e_step(LabelModel(moments).log_weights) - moments) * min(
            1, 30 / iteration
        ) ** 2
        moments = moments + delta
        if np.abs(delta).max() <= TOLERANCE * max(moments[1:, -1, -1].sum(), 1):
            return LabelModel(moments)


def _initial_posteriors(
    fired: np.ndarray, kinds: np.ndarray | None = None
) -> np.ndarray:
    """Return heuristic log posteriors to initialize EM.

    Each vote cuts the clean probability by 75%. The remainder is split by the firing voters' subclass weights, ``kinds``.
    """
    clean_prob = 0.25 ** (fired.sum(axis=1, keepdims=True) - 1)
    affinity = (
        np.ones_like(clean_prob) if kinds is None else fired[:, :-1] @ kinds + 1e-3
    )
    return np.log(
        np.column_stack(
            [
                clean_prob,
                (1 - clean_prob) * affinity / affinity.sum(axis=1, keepdims=True),
            ]
        )
        + 1e-9
    )


def _find_subclasses(toxic_moments: np.ndarray) -> np.ndarray | None:
    """Return each voter's co-occurrence rate with each subclass's anchor voter, or None if there are no anchors.

    Anchors are chosen greedily: a voter starts a new subclass if it rarely co-occurs with any earlier anchor.
    """
    fire_counts, anchors = toxic_moments[:-1, -1], []
    for voter in np.argsort(-fire_counts.round(6), kind="stable"):
        expected_counts = (
            fire_counts[voter] * fire_counts[anchors] / max(toxic_moments[-1, -1], 1)
        )
        if (
            fire_counts[voter] > 1
            and (
                toxic_moments[voter, anchors] < EXCLUSIVITY_THRESHOLD * expected_counts
            ).all()
        ):
            anchors.append(voter)
    return (
        toxic_moments[:-1, anchors[:MAX_SUBCLASSES]] / (fire_counts[:, None] + 1)
        if anchors
        else None
    )


def _expected_moments(
    rows: pa.Table | pa.RecordBatch, voters: int, weighing: PosteriorFn
) -> np.ndarray:
    """Compute the expected moments (E-step). Classes that contradict a known label get zero probability."""
    votes, labels, row_weights = (
        np.asarray(rows[name]) for name in ("votes", "toxic", "weight")
    )
    fired = _unpack_votes(votes, voters)
    log_weights = weighing(fired)
    log_weights[labels == 1, :1] = log_weights[labels == 0, 1:] = -np.inf
    posteriors, fired = np.exp(
        log_weights - np.logaddexp.reduce(log_weights, axis=1, keepdims=True)
    ), fired.astype(float)
    return np.array(
        [(fired.T * row_weights * posterior) @ fired for posterior in posteriors.T]
    )


def _expected_moments_distributed(
    rows: DataFrame, voters: int, weighing: PosteriorFn
) -> np.ndarray:
    def sum_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[np.ndarray]]:
        total = np.ravel(
            sum((_expected_moments(batch, voters, weighing) for batch in batches), 0.0)
        )
        yield [np.arange(len(total)), total]

    moments_df = (
        map_batches(rows, sum_partition_moments, "cell long, moment double")
        .groupBy("cell")
        .agg(F.sum("moment").alias("moment"))
    )
    return np.array(moments_df.toArrow().sort_by("cell")["moment"]).reshape(
        -1, voters + 1, voters + 1
    )


def _unpack_votes(votes: np.ndarray, voters: int) -> np.ndarray:
    return np.column_stack(
        [votes[:, None] >> np.arange(voters) & 1, np.ones(len(votes), np.int64)]
    )


def _maximum_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Find each voter's parent with Prim's algorithm. ``gains[child, parent]`` is the edge's log-likelihood gain."""
    num_voters = len(gains)
    parents = np.full(num_voters, num_voters)
    best_gains = np.zeros(num_voters)
    is_unvisited = np.ones(num_voters, bool)
    for _ in range(num_voters):
        node = np.where(is_unvisited, best_gains, -1).argmax()
        is_unvisited[node] = False
        is_better = is_unvisited & (gains[:, node] > best_gains)
        parents[is_better], best_gains[is_better] = node, gains[is_better, node]
    return parents
