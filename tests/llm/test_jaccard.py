"""Tests for the shingle-based Jaccard join against a brute-force all-pairs reference."""

import random
from fractions import Fraction
from unittest.mock import patch

import numpy as np
import pytest

from shelfspark.llm import queries
from shelfspark.llm.count_tree import CountTree
from shelfspark.llm.jaccard import jaccard_join
from shelfspark.llm.linking import Tiling
from shelfspark.llm.queries_sql import JACCARD_GROUPS
from tests.comparing import assert_rows_equal, collect_tuples
from tests.llm.building import (
    BLANK_TEXTS,
    assert_matches_statement,
    make_documents_df,
    replace_words,
    brute_force_components,
    generate_text,
    split_words,
)


def brute_force_jaccard_groups(
    texts: dict[int, str | None], threshold_pct: int = 75, width: int = 5
) -> list[dict]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text)
        starts = range(max(len(words) - width + 1, 1)) if words else ()
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    components = brute_force_components(
        shingles, lambda a, b: a and 100 * len(a & b) >= threshold_pct * len(a | b)
    )
    return [
        {"doc_id": doc_id, "n_shingles": len(shingles[doc_id])} | components[doc_id]
        for doc_id in shingles
    ]


def make_near_duplicate_corpus() -> dict[int, str]:
    """Build a corpus with duplicates, a large near-duplicate cluster, an overlap chain and shared boilerplate."""
    rng = random.Random(1)
    base = generate_text("base", 120)
    passage = generate_text("passage", 60)
    chain_words = generate_text("chain", 400).split()
    texts = [generate_text(seed, rng.randrange(1, 90)) for seed in range(60)]
    texts += [texts[3]] * 40 + [texts[4].upper(), texts[5].replace(" ", "\n\t")]
    texts += [
        replace_words(base, rng.sample(range(120), n % 4), f"e{n % 90}")
        for n in range(150)
    ]
    texts += [f"{generate_text(-seed, seed % 25)} {passage}" for seed in range(1, 60)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), len(texts) - 2)]
    rng.shuffle(ids)
    return dict(zip(ids, texts))


@pytest.mark.parametrize(
    "percent, width, sizes",
    [
        (75, 5, {}),
        (75, 5, {"block_bytes": 20_000, "shingles_per_tree": 6_000}),
        (40, 2, {}),
    ],
    ids=["one block", "many blocks and tiles", "loose"],
)
def test_finds_each_similar_pair_exactly_once(
    spark, as_on_a_cluster, percent, width, sizes
):
    texts = make_near_duplicate_corpus()
    result_df = jaccard_join(
        make_documents_df(spark, texts.items()), percent / 100, width, **sizes
    )
    assert_rows_equal(result_df, brute_force_jaccard_groups(texts, percent, width))


def test_components_match_brute_force_without_link_counts(spark, as_on_a_cluster):
    texts = make_near_duplicate_corpus()
    docs = make_documents_df(spark, texts.items())
    result_df = jaccard_join(docs, count_links=False, shingles_per_tree=1_000)
    assert_rows_equal(result_df, brute_force_jaccard_groups(texts))


@pytest.mark.parametrize("crowd", [500, 5_000])
def test_cost_is_linear_in_near_duplicate_cluster_size(spark, crowd):
    base = generate_text("base", 100)
    docs = make_documents_df(
        spark, [(n, replace_words(base, [n % 100], f"e{n}x")) for n in range(crowd)]
    )
    with patch.object(
        Tiling, "_compare", autospec=True, side_effect=Tiling._compare
    ) as compare_spy:
        result_df = jaccard_join(docs, count_links=False, shingles_per_tree=10_000)
    assert collect_tuples(result_df.groupBy("component_id").count()) == [(0, crowd)]
    assert sum(call.args[1].count() for call in compare_spy.call_args_list) <= 6 * crowd


@pytest.mark.parametrize(
    "bare", [False, True], ids=["unlinked", "linked by the bare passage"]
)
def test_cost_is_linear_for_docs_with_shared_boilerplate(spark, bare):
    passage = generate_text("passage", 84)
    num_docs = 2_000
    texts = [
        replace_words(f"{passage} {generate_text(n, 20)}", range(84, 104), f"own{n}x")
        for n in range(num_docs)
    ]
    docs = make_documents_df(spark, enumerate(texts + [passage] * bare), clashing=False)
    with patch.object(
        Tiling, "_compare", autospec=True, side_effect=Tiling._compare
    ) as compare_spy:
        result_df = jaccard_join(docs, count_links=False, shingles_per_tree=10_000)
    assert result_df.select("component_id").distinct().count() == (
        1 if bare else num_docs
    )
    assert (
        sum(call.args[1].count() for call in compare_spy.call_args_list)
        <= 4 * num_docs * bare
    )


def test_threshold_is_inclusive_and_normalization_is_ascii_only(spark):
    texts = [
        "a b c d e f g h",
        "A B c d e f g",
        "a b c d e f",
        "É x",
        "é x",
        "é\xa0x",
        "é\vX",
    ]
    result_df = jaccard_join(make_documents_df(spark, enumerate(texts)))
    assert sorted(collect_tuples(result_df)) == [
        *((0, 4, 0, 1), (1, 3, 0, 1), (2, 2, 2, 0)),
        *((3, 1, 3, 0), (4, 1, 4, 1), (5, 1, 5, 0), (6, 1, 4, 1)),
    ]


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 150_000)
    texts = dict(
        enumerate(
            [
                *BLANK_TEXTS * 2,
                long_text,
                replace_words(long_text, [7, -1]),
                "x" * 10**6,
                "a " * 99,
            ]
        )
    )
    rows = [
        *texts.items(),
        (None, long_text),
        (20, "z"),
        (20, "z"),
        (21, None),
        (21, "a"),
        (21, "z"),
    ]
    assert_rows_equal(
        jaccard_join(make_documents_df(spark, rows)),
        brute_force_jaccard_groups(texts | {20: "z", 21: "z"}),
    )


@pytest.mark.parametrize("texts", [[], BLANK_TEXTS])
def test_handles_corpus_without_shingles(spark, texts):
    result_df = jaccard_join(make_documents_df(spark, enumerate(texts)))
    assert sorted(collect_tuples(result_df)) == [
        (doc_id, 0, doc_id, 0) for doc_id in range(len(texts))
    ]


def test_count_tree_search_matches_brute_force():
    rng = np.random.default_rng(2)
    centres = rng.poisson(rng.uniform(1, 6, (40, 1)), (40, 30))
    points = (np.repeat(centres, 15, axis=0) + rng.poisson(0.3, (600, 30))).astype(
        np.uint8
    )
    batches = CountTree(points).search(points[:200], Fraction(3, 4))
    pairs = sorted(pair for batch in batches for pair in zip(*batch))
    intersection = np.minimum(points[:200, None], points).sum(axis=2)
    union = np.maximum(points[:200, None], points).sum(axis=2)
    assert pairs == list(zip(*np.nonzero(4 * intersection >= 3 * union)))
    assert len(pairs) < intersection.size / 10


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_statement(
        queries.jaccard_groups(spark, medium_dir), JACCARD_GROUPS, medium_dir
    )
