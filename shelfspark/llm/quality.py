"""Train a text quality classifier from trusted documents using positive-unlabelled learning.

The corpus is a mixture of positive (good) and negative (bad) text, and the class *prior* is the
positive fraction. The negative-class risk is therefore the risk on the corpus minus the prior times
the risk on the trusted documents. This estimator is unbiased, but overfitting can drive it below
zero, so training only minimises it while it is non-negative (Kiryo et al., 2017). The prior is
estimated first, using a positive-versus-unlabelled classifier (Garg et al., 2021).
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, struct

from shelfspark.llm.arrays import Ragged, runs
from shelfspark.llm.corpus import sample_per_label
from shelfspark.llm.fitting import fit_and_average, minimise_adam, sigmoid
from shelfspark.llm.texts import (
    to_code_points,
    code_point_mask,
    shingles,
    make_text_udf,
    word_hashes,
)
from shelfspark.sources.workspace import materialize

NUM_FEATURES = 12
PUNCTUATION_MARKS = list(".,;:'\"()-")
ROWS_PER_FIT = 20_000
L2_PENALTY = 2e-4
SCORE_BINS = 1_000


@dataclass(frozen=True)
class QualityModel:
    """A linear model over the deviations of a text's quality signals from those of trusted text."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, text: Column | str) -> Column:
        """Return a quality score from 0 to 1, where higher is better. Null or blank text scores 0.

        Texts are never truncated, and identical texts get identical scores.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            signals = _extract_features(texts)
            return pa.array(np.where(signals[:, 0] > 0, self._scores(signals), 0.0))

        return make_text_udf(score_batch, "double")(text)

    def _features(self, signals: np.ndarray) -> np.ndarray:
        deviation = (signals - self.centre) / self.spread
        tail_features = [
            np.log1p(np.maximum(sign * deviation - 1, 0)) for sign in (1, -1)
        ]
        return np.column_stack([np.ones(len(signals)), *tail_features])

    def _scores(self, signals: np.ndarray) -> np.ndarray:
        return sigmoid((self._features(signals) * self.weights).sum(axis=1))


def train_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    max_trusted: int = 20_000,
    prior: float | None = None,
) -> QualityModel:
    """Train with all of ``docs`` as unlabelled examples and the ids in ``trusted`` as positives.

    At most ``max_trusted`` distinct trusted ids are sampled. The prior is estimated unless given.
    Every row is an unlabelled example, regardless of id. Null and blank texts and all other columns
    are ignored. If there are no positive examples, every non-blank text scores 0.5.
    """

    def extract_signals(texts: pa.Array) -> pa.Array:
        signals = pa.FixedSizeListArray.from_arrays(
            _extract_features(texts).ravel(), NUM_FEATURES
        )
        return signals.cast(pa.list_(pa.float64()))

    signals_udf = make_text_udf(extract_signals, "array<double>")
    corpus = materialize(docs.select("doc_id", signals_udf("text").alias("signals")))
    corpus = corpus.where("signals[0] > 0")
    sampled_ids = sample_per_label(
        trusted.selectExpr("doc_id", "1 AS good"), "good", max_trusted
    )
    deduped = (
        corpus.join(sampled_ids, "doc_id")
        .groupBy("doc_id")
        .agg(F.max("signals").alias("row"))
    )
    positives = _to_sorted_matrix(deduped.toArrow()["row"])
    weights = np.zeros(2 * NUM_FEATURES + 1)
    if not len(positives):
        return QualityModel(
            np.zeros(NUM_FEATURES), np.ones(NUM_FEATURES), weights, prior or 0.5
        )

    p05, median, p95 = np.quantile(positives, [0.05, 0.5, 0.95], axis=0)
    model = QualityModel(median, (p95 - p05) / 3 + 0.01, weights, 0.5)
    positive_features = model._features(positives)
    n_groups = corpus.count() // ROWS_PER_FIT + 1

    def fit_model(
        gradient: Callable[..., np.ndarray], initial_model: QualityModel
    ) -> QualityModel:
        def fit_group(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            unlabelled = initial_model._features(_to_sorted_matrix(group["signals"]))
            group_weights = minimise_adam(
                partial(gradient, positive_features, unlabelled),
                initial_model.weights,
                300,
                0.1,
            )
            return group_weights, np.full(len(group_weights), len(group))

        avg_weights = fit_and_average(
            corpus, struct("doc_id", "signals"), n_groups, fit_group, len(weights)
        )
        return replace(initial_model, weights=avg_weights)

    model = fit_model(_logistic_gradient, model)
    model = replace(model, prior=prior or _estimate_prior(model, positives, corpus))
    return fit_model(partial(non_negative_risk_gradient, prior=model.prior), model)


def non_negative_risk_gradient(
    positives: np.ndarray, unlabelled: np.ndarray, weights: np.ndarray, prior: float
) -> np.ndarray:
    """Compute the gradient of the unbiased risk estimator under the sigmoid loss.

    If the estimated negative-class risk is below zero, return that term's negated gradient instead,
    so that the update pushes it back towards zero.
    """

    def mean_score_and_grad(features: np.ndarray) -> tuple[float, np.ndarray]:
        scores = sigmoid(features @ weights)
        return scores.mean(), (scores * (1 - scores)) @ features / len(features)

    positive_mean, positive_grad = mean_score_and_grad(positives)
    unlabelled_mean, unlabelled_grad = mean_score_and_grad(unlabelled)
    negative_risk_grad = unlabelled_grad - prior * positive_grad
    if unlabelled_mean - prior * positive_mean < 0:
        return -negative_risk_grad
    return negative_risk_grad - prior * positive_grad + L2_PENALTY * weights


def _logistic_gradient(
    positives: np.ndarray, unlabelled: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the logistic loss gradient for the positive-versus-unlabelled classifier."""
    positive_term = sigmoid(-positives @ weights) @ positives / len(positives)
    unlabelled_term = sigmoid(unlabelled @ weights) @ unlabelled / len(unlabelled)
    return unlabelled_term - positive_term + 50 * L2_PENALTY * weights


def _estimate_prior(
    model: QualityModel, positives: np.ndarray, corpus: DataFrame
) -> float:
    """Estimate the class prior using best bin estimation.

    The estimate is the fraction of the corpus above a score threshold that only positives should
    reach, divided by the fraction of positives above it. The threshold is chosen to minimise an
    upper confidence bound on this ratio.
    """

    def assign_bins(signals: np.ndarray) -> np.ndarray:
        return ((1 - model._scores(signals)) * SCORE_BINS).astype(np.int64)

    @arrow_udf("long")
    def bin_udf(signals: pa.Array) -> pa.Array:
        return pa.array(
            assign_bins(signals.flatten().to_numpy().reshape(-1, NUM_FEATURES))
        )

    histogram = corpus.groupBy(bin_udf("signals").alias("bin")).count().toArrow()
    counts = histogram["count"].to_numpy()
    corpus_cdf = (
        np.bincount(histogram["bin"], counts, SCORE_BINS + 1).cumsum() / counts.sum()
    )
    positive_cdf = np.bincount(
        assign_bins(positives), minlength=SCORE_BINS + 1
    ).cumsum() / len(positives)
    corpus_cdf = corpus_cdf[positive_cdf > 0]
    positive_cdf = positive_cdf[positive_cdf > 0]
    error_margin = np.sqrt(np.log(40) / 2) * (
        len(positives) ** -0.5 + counts.sum() ** -0.5
    )
    best_bin = ((corpus_cdf + error_margin) / positive_cdf).argmin()
    return float(corpus_cdf[best_bin] / positive_cdf[best_bin])


def _to_sorted_matrix(signals: pa.ChunkedArray) -> np.ndarray:
    """Convert signals to a matrix, sorting the rows so floating-point sums are deterministic."""
    rows = pc.list_flatten(signals).to_numpy().reshape(-1, NUM_FEATURES)
    return rows[np.lexsort(rows.T)]


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Compute length, character class, word and repetition statistics for each text."""
    words = word_hashes(texts)
    chars = to_code_points(texts)
    n_words = np.maximum(words.lengths, 1)
    is_letter = code_point_mask(np.strings.isalpha, chars.values)
    predicates = np.strings.isupper, np.strings.isdigit, np.strings.isspace
    n_upper, n_digits, n_spaces, n_punctuation = (
        chars.sums(code_point_mask(predicate, chars.values))
        for predicate in (
            *predicates,
            lambda alphabet: np.isin(alphabet, PUNCTUATION_MARKS),
        )
    )
    n_letters = chars.sums(is_letter)
    starts, ends = runs(is_letter)
    letter_runs = Ragged(ends - starts, np.searchsorted(starts, chars.offsets))
    n_letter_runs = np.maximum(letter_runs.lengths, 1)

    def duplicate_ratio(ngrams: Ragged) -> np.ndarray:
        return (ngrams.lengths - ngrams.as_sets().lengths) / n_words

    return np.column_stack(
        [
            np.log1p(words.lengths),
            n_upper / np.maximum(n_letters, 1),
            n_digits / chars.lengths,
            n_punctuation / n_words,
            (chars.lengths - n_letters - n_digits - n_spaces - n_punctuation)
            / chars.lengths,
            chars.sums(chars.values == ord("\n")) / n_words,
            letter_runs.lengths / n_words,
            np.log1p(n_letters / n_letter_runs),
            letter_runs.sums(letter_runs.values <= 3) / n_letter_runs,
            np.log1p(words.as_sets().lengths) / np.log1p(n_words),
            duplicate_ratio(shingles(words, 2)),
            duplicate_ratio(shingles(words, 5)),
        ]
    )
