"""Tests for positive-unlabelled learning on a corpus with a known class prior and on held-out labels."""

from statistics import fmean

import numpy as np
import pytest

from shelfspark.llm import queries
from shelfspark.llm.fitting import sigmoid
from shelfspark.llm.quality import (
    L2_PENALTY,
    non_negative_risk_gradient,
    train_quality_model,
)
from tests.comparing import collect_records, collect_tuples
from tests.llm.building import BLANK_TEXTS, make_documents_df, generate_text, stored


def good(seed: int) -> str:
    return generate_text(seed, 40 + seed % 150)


def junk(seed: int) -> str:
    """Generate low-quality text using one of four corruptions, selected by the seed."""
    text = good(seed)
    corrupted_texts = [
        text.upper(),
        text.replace(" ", "$$ "),
        "buy now " * 50,
        text.replace("a", "4"),
    ]
    return corrupted_texts[seed % 4]


def score_texts(spark, model, texts) -> list[float]:
    scored_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", model.score("text")
    )
    return [score for _, score in sorted(collect_tuples(scored_df))]


@pytest.mark.parametrize("prior", [0.5, 0.85])
def test_estimates_prior_and_detects_low_quality_without_negative_labels(spark, prior):
    rows = [(n, good(n) if n < 1_000 * prior else junk(n)) for n in range(1_000)]
    rows += [(None, good(7)), rows[0], *((2_000, text) for text in BLANK_TEXTS)]
    trusted_df = make_documents_df(
        spark, [*zip(range(300)), (0,), (None,), (2_000,), (9_999,)]
    )
    model = train_quality_model(
        make_documents_df(spark, rows), trusted_df, max_trusted=250
    )
    assert model.prior == pytest.approx(prior, abs=0.04)
    unseen_seeds = range(5_000, 5_100)
    assert (
        fmean(
            score > 0.5 for score in score_texts(spark, model, map(good, unseen_seeds))
        )
        >= 0.97
    )
    assert max(score_texts(spark, model, map(junk, unseen_seeds))) < 0.3

    trailing_spam_text = f"{good(1)} {'BUY!!! ' * 200_000}"
    *blank_scores, spam_score, first, second = score_texts(
        spark, model, [*BLANK_TEXTS, trailing_spam_text, *[good(3)] * 2]
    )
    assert blank_scores == [0, 0, 0] and spam_score < 0.3 and first == second


@pytest.mark.parametrize("prior, is_negative", [(0.2, False), (0.99, True)])
def test_non_negative_risk_gradient_matches_finite_differences(prior, is_negative):
    rng = np.random.default_rng(1)
    positives = rng.normal(1, 1, (50, 3))
    unlabelled = rng.normal(0, 1, (80, 3))
    weights = np.array([0.5, 1.0, 0.2])

    def objective(w: np.ndarray) -> float:
        negative_class_risk = (
            sigmoid(unlabelled @ w).mean() - prior * sigmoid(positives @ w).mean()
        )
        assert (negative_class_risk < 0) == is_negative
        risk = (
            prior * sigmoid(-positives @ w).mean()
            + negative_class_risk
            + L2_PENALTY * w @ w / 2
        )
        return -negative_class_risk if is_negative else risk

    numerical_gradient = [
        (objective(weights + h) - objective(weights - h)) / 2e-6
        for h in np.eye(3) * 1e-6
    ]
    gradient = non_negative_risk_gradient(positives, unlabelled, weights, prior)
    assert gradient == pytest.approx(numerical_gradient, abs=1e-7)


@pytest.mark.parametrize("size", [0, 3])
def test_scores_are_neutral_without_trusted_docs(spark, size):
    docs = make_documents_df(spark, [(n, good(n)) for n in range(size)])
    model = train_quality_model(docs, make_documents_df(spark, [(99,)]))
    assert score_texts(spark, model, [good(1), junk(1), None]) == [0.5, 0.5, 0]
    assert score_texts(spark, model, []) == []


def test_held_out_accuracy(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in stored(medium_dir, "labels").to_pylist()
    }
    predictions = collect_records(queries.quality_scores(spark, medium_dir))
    assert len(predictions) == len(stored(medium_dir, "documents"))
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in predictions)
    for label in (0, 1):
        held_out_rows = [
            row
            for row in predictions
            if row["held_out"] and true_labels.get(row["doc_id"]) == label
        ]
        assert fmean(row["predicted"] == label for row in held_out_rows) >= 0.9
