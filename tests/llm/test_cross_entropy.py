"""Test cross-entropy differences against leave-one-out n-gram models rebuilt for each document."""

import math
from collections import Counter
from statistics import fmean, median

import pytest

from shelfspark.llm import queries
from shelfspark.llm.cross_entropy import cross_entropy_difference
from tests.comparing import assert_rows_equal, collect_records, collect_tuples
from tests.llm.building import (
    BLANK_TEXTS,
    make_documents_df,
    generate_text,
    stored,
    split_words,
)


def brute_force_cross_entropy(
    texts: dict, target_ids: set, order: int, smoothing: float = 200.0
) -> list[dict]:
    def extract_ngrams(text: str | None) -> list[tuple]:
        tokens = ["start"] * (order - 1) + split_words(text) + ["end"]
        return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]

    def compute_loss(
        text: str | None, training_ngrams: list[tuple], weight: float
    ) -> float:
        ngram_counts = Counter(
            ngram[-n:] for ngram in training_ngrams for n in range(1, order + 1)
        )
        context_counts = Counter(
            ngram[-n:-1] for ngram in training_ngrams for n in range(1, order + 1)
        )
        token_losses = []
        for ngram in extract_ngrams(text):
            prob = (weight * ngram_counts[ngram[-1:]] + 1) / (
                weight * context_counts[()] + vocab_size
            )
            for n in range(2, order + 1):
                ngram_count = weight * ngram_counts[ngram[-n:]]
                context_count = weight * context_counts[ngram[-n:-1]]
                prob = (ngram_count + smoothing * prob) / (context_count + smoothing)
            token_losses.append(-math.log2(prob))
        return fmean(token_losses)

    vocab_size = len(
        {ngram[-1] for text in texts.values() for ngram in extract_ngrams(text)}
    )
    rows = []
    for doc_id, text in texts.items():
        background_ngrams = [
            ngram
            for other in texts.keys() - {doc_id}
            for ngram in extract_ngrams(texts[other])
        ]
        target_ngrams = [
            ngram
            for other in target_ids - {doc_id}
            for ngram in extract_ngrams(texts[other])
        ]
        background_weight = len(target_ngrams) / max(len(background_ngrams), 1)
        losses = compute_loss(text, target_ngrams, 1), compute_loss(
            text, background_ngrams, background_weight
        )
        rows.append(
            {
                "doc_id": doc_id,
                "in_target": doc_id in target_ids,
                "n_tokens": len(extract_ngrams(text)),
            }
            | dict(
                zip(("target_loss", "background_loss"), losses),
                score=losses[0] - losses[1],
            )
        )
    return rows


@pytest.mark.parametrize("order, block_bytes", [(1, 10**6), (2, 700), (3, 700)])
def test_losses_match_brute_force(spark, as_on_a_cluster, order, block_bytes):
    texts = {
        n: generate_text(n, n % 30, "ba ko ri" if n % 3 else "Ba mu") for n in range(60)
    }
    texts |= {100 + n: texts[7] for n in range(20)}
    target_ids = set(range(0, 45, 3))
    result_df = cross_entropy_difference(
        make_documents_df(spark, texts.items()),
        make_documents_df(spark, zip(target_ids)),
        order,
        5.0,
        block_bytes,
    )
    assert_rows_equal(
        result_df, brute_force_cross_entropy(texts, target_ids, order, 5.0)
    )


def test_handles_edge_case_rows(spark):
    texts = dict(
        enumerate([*BLANK_TEXTS, generate_text(1, 60_000), "ba ko", "x" * 10**6])
    )
    rows = [*texts.items(), (None, "ba"), (4, "ba ko"), (4, "a")]
    target_df = make_documents_df(
        spark, [(0,), (4,), (4,), (None,), *zip(range(50, 90))]
    )
    result_df = cross_entropy_difference(
        make_documents_df(spark, rows), target_df, block_bytes=100_000
    )
    assert_rows_equal(result_df, brute_force_cross_entropy(texts, {0, 4}, order=2))


def test_handles_empty_target_or_corpus(spark):
    empty_df = make_documents_df(spark, [])
    docs_df = make_documents_df(spark, [(1, "a b"), (2, "a c")])
    assert (
        collect_tuples(
            cross_entropy_difference(docs_df, empty_df), "target_loss", "score"
        )
        == [(2, 0)] * 2
    )
    assert collect_records(cross_entropy_difference(empty_df, docs_df)) == []


def test_low_quality_documents_have_higher_cross_entropy_difference(spark, medium_dir):
    scored_df = queries.cross_entropy_scores(spark, medium_dir)
    scores = dict(collect_tuples(scored_df.where("NOT in_target"), "doc_id", "score"))
    labels = [
        row
        for row in stored(medium_dir, "labels").to_pylist()
        if row["doc_id"] in scores
    ]
    low_quality, high_quality = (
        [scores[r["doc_id"]] for r in labels if r["quality"] == q] for q in (0, 1)
    )
    assert median(low_quality) > median(high_quality) + 1
