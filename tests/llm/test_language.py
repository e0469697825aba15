"""Tests for language identification on held-out documents and synthetic languages."""

from dataclasses import replace
from statistics import fmean
from zlib import crc32

import numpy as np
import pytest

from shelfspark.llm import queries
from shelfspark.llm.language import PROBES, keep_known_languages, train_language_filters
from tests.comparing import assert_rows_equal, collect_records, collect_tuples
from tests.llm.building import BLANK_TEXTS, make_documents_df, generate_text, stored

# Use more than eight languages so that the language bitmask spans multiple bytes.
SYLLABLES = {
    "aa": "ba ko ri mu",
    "bb": "ste ung ach ei",
    "cc": "que oi eau ré",
    "dd": "ción ña ll os",
    "ee": "th ing ed ly",
    "ff": "yy kk ää ss",
    "gg": "sz cz rz ów",
    "hh": "ни ко ст ра",
    "ii": "το κα ης ου",
    "jj": "日 本 語 文",
}


@pytest.fixture(scope="module")
def filters(spark):
    languages = list(SYLLABLES) * 12
    rows = [
        (n, generate_text(n, 80, SYLLABLES[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    rows += [
        (None, "xxxx", "no id"),
        (500, "xxxx", None),
        (501, None, "no text"),
        rows[0],
    ]
    rows += [(502, "xxxx", "aa"), (502, "xxxx", "disputed")]
    return train_language_filters(
        make_documents_df(spark, rows), max_docs_per_language=10
    )


def detect_languages(spark, filters, texts) -> list[tuple]:
    predictions_df = make_documents_df(spark, enumerate(texts)).withColumn(
        "found", filters.identify("text")
    )
    return collect_tuples(predictions_df.orderBy("doc_id").select("found.*"))


def test_identifies_each_language(spark, filters):
    assert filters.languages == tuple(SYLLABLES)
    texts = [
        generate_text("new", 12, syllables).upper() for syllables in SYLLABLES.values()
    ]
    predictions = detect_languages(spark, filters, texts)
    assert [lang for lang, _ in predictions] == list(SYLLABLES)
    assert min(score for _, score in predictions) > 0.8


def test_handles_edge_case_texts(spark, filters):
    mixed_text = f"{generate_text(1, 50_000, SYLLABLES['aa'])} {generate_text(2, 150_000, SYLLABLES['bb'])}"
    *non_alphabetic, unknown, mixed = detect_languages(
        spark, filters, [*BLANK_TEXTS, "12 + 3² = 😀", "שלום", mixed_text]
    )
    assert non_alphabetic == [("und", 0)] * 4
    assert unknown == ("aa", 0)
    assert mixed[0] == "bb" and 0.7 < mixed[1] < 0.85


def test_scores_correct_for_false_positives_in_saturated_filter(spark, filters):
    masks = filters.masks.copy()
    rates = filters.false_positive_rates.copy()
    masks[0] |= np.random.default_rng(1).random(masks.shape[1]) < 0.85
    rates[0] = 0.85**PROBES
    text = f"{generate_text(1, 200, SYLLABLES['bb'])} {generate_text(2, 700, ' '.join('אבגדהוזחטיכלמנסעפצקרשת'))}"
    saturated_filters = replace(filters, masks=masks)
    assert detect_languages(spark, saturated_filters, [text])[0][0] == "aa"
    assert (
        detect_languages(
            spark, replace(saturated_filters, false_positive_rates=rates), [text]
        )[0][0]
        == "bb"
    )


def test_filter_keeps_known_and_mixed_languages(spark, filters):
    aa_text, hh_text = (
        generate_text(lang, 30, SYLLABLES[lang]) for lang in ("aa", "hh")
    )
    expected = [(1, aa_text), (1, aa_text), (None, f"{aa_text} {hh_text}")]
    docs = make_documents_df(
        spark, [*expected, *enumerate([*BLANK_TEXTS, "שלום עולם", "xqj vvf"])]
    )
    assert_rows_equal(
        keep_known_languages(docs, filters),
        collect_records(make_documents_df(spark, expected)),
    )


def test_returns_undetermined_without_training_data(spark):
    untrained_filters = train_language_filters(make_documents_df(spark, []))
    assert (
        detect_languages(spark, untrained_filters, ["some words", None])
        == [("und", 0)] * 2
    )
    assert detect_languages(spark, untrained_filters, []) == []


def test_held_out_accuracy(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in stored(medium_dir, "documents").to_pylist()
    }
    predictions = collect_records(queries.language_labels(spark, medium_dir))
    assert sorted(row["doc_id"] for row in predictions) == sorted(true_labels)
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in predictions
    )
    assert (
        fmean(
            r["lang_pred"] == true_labels[r["doc_id"]]
            for r in predictions
            if r["held_out"]
        )
        >= 0.99
    )
