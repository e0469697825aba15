"""Tests for the five corpus pipeline stages, individually and end to end."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfspark.llm.corpus import stage_to_disk
from shelfspark.sources.tables import table_path
from tests.comparing import assert_rows_equal, collect_records, collect_tuples
from tests.llm.building import (
    BLANK_TEXTS,
    make_documents_df,
    replace_words,
    generate_text,
)

BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_DOCS = [
    (n, generate_text(n, 100), "aa", "hot" if n % 5 else None) for n in range(100)
]
REJECTED_DOCS = [
    (200 + n, text, None, "hot") for n, text in enumerate([*BLANK_TEXTS, "42", "שלום"])
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[1],
    (300, CLEAN_DOCS[2][1]),
    (301, replace_words(CLEAN_DOCS[3][1], [50])),
    (None, generate_text("x", 50)),
]
CONTAMINATED_DOCS = [
    (
        400,
        f"{generate_text('long', 100_000)} {replace_words(BENCHMARK_ITEM, [4, 11, 20])}",
        "aa",
        "hot",
    )
]


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    base_dir = str(tmp_path)
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        table_path(base_dir, "benchmark"),
    )
    docs = make_documents_df(
        spark, CLEAN_DOCS + REJECTED_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    )
    docs.write.parquet(table_path(base_dir, "documents"))
    return base_dir


def test_each_stage_removes_only_expected_rows(spark, data_dir):
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    input_dtypes, id_counts = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage_to_disk(stage(spark, docs, data_dir), name)
        id_counts.append(
            Counter(doc_id for (doc_id,) in collect_tuples(docs, "doc_id"))
        )
    expected_by_stage = [
        CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
        CLEAN_DOCS + CONTAMINATED_DOCS,
        CLEAN_DOCS,
    ]
    assert id_counts[:3] == [
        Counter(row[0] for row in rows) for rows in expected_by_stage
    ]
    # The "hot" source (weight 3) and the null source (weight 1) split a word budget equal to 150 documents.
    assert sum(copies for doc_id, copies in id_counts[3].items() if doc_id % 5) == 113
    assert id_counts[3].total() == 113 + 38 and set(id_counts[3].values()) == {1, 2}
    assert id_counts[4] == id_counts[3] and docs.columns[-2:] == ["slot", "shard"]
    assert_rows_equal(corpus_pipeline.run(spark, data_dir), collect_records(docs))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input_and_edge_case_rows(
    spark, data_dir, name, stage
):
    assert collect_records(stage(spark, make_documents_df(spark, []), data_dir)) == []
    edge_case_df = make_documents_df(
        spark, [(None, None), (None, None), (1, ""), (1, ""), (2, "ba ko")]
    )
    expected_counts = {
        "language_id": 1,
        "near_duplicates": 2,
        "decontamination": 5,
        "sharding": 5,
    }
    result_df = stage(spark, edge_case_df, data_dir)
    if name == "mixing":
        assert result_df.where("doc_id = 2").count() == 2
    else:
        assert result_df.count() == expected_counts[name]
