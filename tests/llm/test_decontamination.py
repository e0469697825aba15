"""Test spaced-seed overlap detection against a brute-force sliding-window search."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from shelfspark.llm import queries
from shelfspark.llm.decontamination import (
    FILTER_WORDS,
    OverlapRule,
    find_benchmark_overlaps,
    summarise_contamination,
    decontaminate,
)
from shelfspark.llm.queries_sql import BENCHMARK_CONTAMINATION
from tests.comparing import assert_rows_equal, collect_records, collect_tuples
from tests.llm.building import (
    BLANK_TEXTS,
    assert_matches_statement,
    make_documents_df,
    replace_words,
    get_physical_plan,
    generate_text,
)


def make_benchmark_df(spark, texts):
    return make_documents_df(spark, enumerate(texts)).withColumnRenamed(
        "doc_id", "item_id"
    )


def brute_force_contamination(texts: list[str], items: list[str]):
    for doc_id, doc in enumerate(map(str.split, texts)):
        for item_id, item in enumerate(map(str.split, items)):
            window_size = min(len(item), 13)
            for offset in range(-len(item), len(doc)) if window_size >= 8 else ():
                mismatch_counts = {
                    start: sum(
                        item[pos] != doc[pos + offset]
                        for pos in range(start, start + window_size)
                    )
                    for start in range(len(item) - window_size + 1)
                    if 0 <= start + offset <= len(doc) - window_size
                }
                if matches := {
                    pos: n
                    for pos, n in mismatch_counts.items()
                    if n <= window_size * 2 // 13
                }:
                    yield {
                        "doc_id": doc_id,
                        "item_id": item_id,
                        "doc_start": min(matches) + offset,
                        "item_start": min(matches),
                        "words": max(matches) + window_size - min(matches),
                        "substitutions": min(matches.values()),
                    }


@pytest.mark.parametrize(
    "filter_words", [FILTER_WORDS, 16, 1], ids=["roomy", "tight", "full"]
)
def test_overlaps_match_brute_force(spark, as_on_a_cluster, filter_words):
    rng = random.Random(4)
    items = [
        generate_text(length, length) for length in (5, 7, 8, 10, 12, 13, 14, 40)
    ] + ["la " * 15]
    texts = []
    for doc_id in range(300):
        words = rng.choice(items).split()[rng.choice([0, 0, 1, 9]) :]
        substituted_positions = [
            pos for pos in range(len(words)) if rng.random() < 0.12
        ]
        prefix, suffix = (
            generate_text((doc_id, side), rng.choice([0, 3, 20])) for side in "ab"
        )
        texts.append(
            f"{prefix} {replace_words(' '.join(words), substituted_positions)} {suffix}"
        )
    docs_df = make_documents_df(spark, enumerate(texts))
    result_df = find_benchmark_overlaps(
        docs_df, make_benchmark_df(spark, items), filter_words=filter_words
    )
    assert_rows_equal(result_df, brute_force_contamination(texts, items))


def test_detects_overlaps_with_any_two_substitutions_but_not_three(spark):
    item = generate_text("item", 13)
    substitutions = [
        positions for count in (2, 3) for positions in combinations(range(13), count)
    ]
    docs_df = make_documents_df(
        spark, enumerate(replace_words(item, positions) for positions in substitutions)
    )
    actual = dict(
        collect_tuples(
            summarise_contamination(docs_df, make_benchmark_df(spark, [item])),
            "doc_id",
            "contaminated",
        )
    )
    assert actual == {
        doc_id: len(positions) == 2 for doc_id, positions in enumerate(substitutions)
    }


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=("11111",))
    assert (
        OverlapRule(window=20, substitutions=3, min_words=20, masks=("11111",)).reach
        == 15
    )


def test_handles_edge_case_rows(spark):
    item = generate_text("item", 20)
    reformatted = item.upper().replace(" ", ",\n")
    clean = [*enumerate(BLANK_TEXTS), (None, "clean"), (5, "clean")]
    contaminated = [
        (4, f"{generate_text(1, 200_000)} {item}"),
        (5, reformatted),
        (5, reformatted),
        (None, item),
    ]
    docs_df = make_documents_df(spark, clean + contaminated)
    benchmark_df = make_benchmark_df(spark, [item, item, *BLANK_TEXTS])
    benchmark_df = benchmark_df.union(benchmark_df.withColumn("item_id", lit(None)))
    assert sorted(collect_tuples(summarise_contamination(docs_df, benchmark_df))) == [
        *((doc_id, False, 0, 0) for doc_id in range(3)),
        *((doc_id, True, 3, 20) for doc_id in (4, 5)),
    ]
    assert_rows_equal(
        decontaminate(docs_df, benchmark_df),
        collect_records(make_documents_df(spark, clean)),
    )
    assert decontaminate(docs_df, make_benchmark_df(spark, [])).count() == len(
        clean + contaminated
    )
    assert (
        collect_records(
            summarise_contamination(make_documents_df(spark, []), benchmark_df)
        )
        == []
    )


def test_query_matches_reference_sql_without_python_udfs(spark, small_dir):
    result_df = queries.benchmark_contamination(spark, small_dir)
    assert not re.search("Python|Arrow", get_physical_plan(result_df))
    assert not result_df.where("contaminated").isEmpty()
    assert_matches_statement(result_df, BENCHMARK_CONTAMINATION, small_dir)
