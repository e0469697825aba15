"""Tests for the toxicity conditional random field against brute force and on synthetic toxic text."""

import random
from itertools import pairwise, product
from statistics import fmean

import numpy as np
import pytest

from shelfspark.llm import queries
from shelfspark.llm.chain import Posterior
from shelfspark.llm.toxicity import (
    SPANS_TYPE,
    mark_spans,
    train_on_spans,
    train_toxicity_model,
)
from tests.comparing import collect_records
from tests.llm.building import BLANK_TEXTS, make_documents_df, generate_text, stored

INSULTS = ["grotwit", "Snörkle", "blargh"]


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 60).split()
    for insult in rng.sample(INSULTS, 2):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def tag_texts(spark, model, texts) -> list[dict]:
    docs = make_documents_df(spark, enumerate(texts)).withColumn(
        "tagged", model.tag("text")
    )
    rows = collect_records(docs.orderBy("doc_id").select("text", "tagged.*"))
    return [
        r | {"words": [r["text"][s["start"] : s["end"]] for s in r["spans"]]}
        for r in rows
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_toxic_text(n) if n % 4 == 0 else generate_text(n, 62))
        for n in range(300)
    ]
    rows += [rows[0], (None, "blargh"), *zip((300, 301, 302), BLANK_TEXTS)]
    labels = [(n, int(n % 4 == 0)) for n in range(310)] + [
        (None, 1),
        (1, None),
        (2, 1),
        (4, 1),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    return train_toxicity_model(
        make_documents_df(spark, rows), labels, max_docs_per_class=200
    )


@pytest.mark.parametrize("length", [1, 3, 4, 11])
def test_forward_backward_matches_brute_force(length):
    rng = np.random.default_rng(length)
    odds = np.exp(rng.normal(0, 2, length))
    transitions = rng.normal(0, 2, (2, 2))
    odds[5::6] = 0
    total_weight = 0
    marginals = np.zeros(length)
    transition_counts = np.zeros((2, 2))
    for tags in product((0, 1), repeat=length):
        tag_pairs = list(pairwise((0, *tags)))
        weight = np.prod(odds**tags) * np.exp(
            sum(transitions[pair] for pair in tag_pairs)
        )
        total_weight += weight
        marginals += weight * np.array(tags)
        np.add.at(transition_counts, tuple(zip(*tag_pairs)), weight)
    posterior = Posterior(odds, transitions)
    assert posterior.marginals() == pytest.approx(marginals / total_weight)
    assert posterior.expected_transitions() == pytest.approx(
        transition_counts / total_weight
    )


def test_span_offsets_match_toxic_words(spark, model):
    text = f"İ😀 {generate_text(1, 20)} SNÖRKLE! {generate_text(2, 20)}\n(grotwit)"
    toxic, clean, duplicate = tag_texts(
        spark, model, [text, generate_text(1_000, 62), text]
    )
    assert toxic["words"] == ["SNÖRKLE", "grotwit"] and toxic["score"] > 0.9
    assert toxic["toxic_tokens"] == pytest.approx(2, abs=0.1) and toxic == duplicate
    assert clean["words"] == [] and clean["score"] < 0.1


def test_handles_edge_case_texts(spark, model):
    trailing_toxic_text = f"{generate_text(1, 200_000)} {generate_toxic_text(4)}"
    *empty_rows, single_token_row, long_row = tag_texts(
        spark, model, [*BLANK_TEXTS, "?!", "x" * 10**6, trailing_toxic_text]
    )
    assert [(row["score"], row["n_tokens"], row["spans"]) for row in empty_rows] == [
        (0, 0, [])
    ] * 4
    assert single_token_row["n_tokens"] == 1 and single_token_row["score"] < 0.5
    assert long_row["n_tokens"] == 200_062 and len(long_row["words"]) == 2
    assert tag_texts(spark, model, []) == []


def test_benign_words_shared_by_toxic_near_duplicates_are_not_marked(spark):
    shared_text = f"{generate_text(1, 20)} harmless {generate_text(2, 20)}"
    rows = [(n, f"{generate_toxic_text(n)} {shared_text}", True) for n in range(40)]
    rows += [(n, generate_text(n, 100), False) for n in range(40, 160)]
    marked_df = mark_spans(
        spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")
    )
    span_texts = [
        row["text"][s["start"] : s["end"]]
        for row in collect_records(marked_df)
        for s in row["spans"]
    ]
    assert set(" ".join(span_texts).split()) == set(INSULTS)


def test_learns_context_dependent_toxicity_from_labelled_spans(spark):
    rows = []
    for n in range(100):
        prefix = f"{generate_text(n, 9)} face {generate_text(-n, 9)} "
        spans = [(len(prefix), len(prefix) + len("grotwit face"))]
        rows.append((n, f"{prefix}grotwit face {generate_text(n, 3)}", spans, True))
        rows.append((-n - 1, prefix, [], False))
    schema = f"doc_id long, text string, spans {SPANS_TYPE}, toxic boolean"
    model = train_on_spans(spark.createDataFrame(rows, schema))
    [prediction] = tag_texts(spark, model, ["ba face ko ri grotwit face mu"])
    assert prediction["words"] == ["grotwit face"]


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_tags_no_spans_with_insufficient_labels(spark, labels):
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = train_toxicity_model(make_documents_df(spark, [(1, "ba ko")]), labels)
    [prediction] = tag_texts(spark, model, [generate_toxic_text(1)])
    assert prediction["score"] < 0.01 and prediction["spans"] == []


def test_held_out_accuracy(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in stored(medium_dir, "labels").to_pylist()
    }
    predictions = collect_records(queries.toxicity_scores(spark, medium_dir))
    assert len(predictions) == len(stored(medium_dir, "documents"))
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in predictions)
    for label, min_recall in ((0, 0.98), (1, 0.6)):
        held_out_rows = [
            row
            for row in predictions
            if row["held_out"] and true_labels.get(row["doc_id"]) == label
        ]
        assert fmean(row["predicted"] == label for row in held_out_rows) >= min_recall
