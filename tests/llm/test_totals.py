"""Tests for corpus totals against pure-Python counts, with varying numbers of shuffle hops."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfspark.llm.texts import word_hashes
from shelfspark.llm.totals import (
    BLOCK_BYTES,
    FAN_OUT,
    Block,
    plan_route,
    with_corpus_totals,
)
from tests.comparing import collect_tuples
from tests.llm.building import (
    BLANK_TEXTS,
    make_documents_df,
    generate_text,
    split_words,
)


@pytest.mark.parametrize("fan_out, hops", [(FAN_OUT, 1), (5, 2), (3, 3)])
def test_totals_are_independent_of_hop_count(spark, as_on_a_cluster, fan_out, hops):
    class WordStatsBlock(Block):
        combiners, key_bytes = (np.add, np.minimum), 5

        def __init__(self, docs):
            self.ids = docs["doc_id"].to_numpy()
            self.words = word_hashes(docs["text"])
            self.keys = self.words.values

        def amounts(self):
            word_doc_ids = self.ids[self.words.owners]
            return [np.ones_like(word_doc_ids), word_doc_ids]

        def finish(self, totals):
            return pa.table(
                [self.ids, *map(self.words.sums, totals)], ["doc_id", "uses", "firsts"]
            )

    texts = {n: f"everywhere {generate_text(n, abs(n))}" for n in range(-20, 20)}
    texts |= dict(enumerate(BLANK_TEXTS * 10, 100))
    word_counts = Counter(word for text in texts.values() for word in split_words(text))
    min_doc_ids = {
        word: doc_id
        for doc_id in sorted(texts, reverse=True)
        for word in split_words(texts[doc_id])
    }
    docs = make_documents_df(spark, texts.items()).select("doc_id", "text")
    result_df = with_corpus_totals(
        docs, 23, WordStatsBlock, "doc_id long, uses long, firsts long", fan_out
    )
    assert len(plan_route(23, fan_out)) == hops
    assert sorted(collect_tuples(result_df)) == [
        (
            doc_id,
            sum(map(word_counts.get, split_words(text))),
            sum(map(min_doc_ids.get, split_words(text))),
        )
        for doc_id, text in texts.items()
    ]


def test_routing_at_100_tb_bounds_fan_out_and_colocates_equal_keys():
    num_blocks = 100 * 10**12 // BLOCK_BYTES
    first_hop, second_hop = plan_route(num_blocks)
    keys = np.random.default_rng(1).integers(1 << 64, size=200_000, dtype=np.uint64)

    def get_final_partitions(sender: int) -> list[int]:
        relays = first_hop.receivers(sender, keys).tolist()
        assert len(set(relays)) < 5_000
        return [second_hop.receivers(relays[i], keys[i : i + 1])[0] for i in range(100)]

    assert (
        get_final_partitions(0)
        == get_final_partitions(1_234_567)
        == get_final_partitions(num_blocks - 1)
    )
    assert len(set(get_final_partitions(0))) == 100
