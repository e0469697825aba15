"""Tests for array representations of text against pure-Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfspark.llm.arrays import Ragged, lengths_to_offsets
from shelfspark.llm.texts import to_code_points, chunk_slices, word_hashes
from shelfspark.llm.totals import _from_varints, _to_varints
from tests.llm.building import split_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbÉé\0 \n\x1c\xa0İ😀", max_size=40), max_size=8
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_word_hashes_match_iff_words_are_equal(texts):
    texts = [*texts, "aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa aaaaaaaa aaaaaaaa\0"]
    hashes = word_hashes(pa.array(texts, pa.string()))
    assert hashes.lengths.tolist() == [len(split_words(text)) for text in texts]
    words = [word for text in texts for word in split_words(text)]
    assert (
        len(set(words))
        == len(set(hashes.values))
        == len(set(zip(words, hashes.values)))
    )


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_lowercasing_preserves_character_offsets(texts):
    lowercased = to_code_points(pa.array(texts, pa.string()), lower=True)
    assert lowercased.lengths.tolist() == [len(text or "") + 1 for text in texts]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1), max_size=6), max_size=6))
def test_varint_encoding_round_trips(rows):
    values = np.array([value for row in rows for value in row], np.int64)
    encoded = _to_varints(Ragged(values, lengths_to_offsets(list(map(len, rows)))))
    decoded = _from_varints(pa.chunked_array([encoded[:1], encoded[1:]]))
    assert [decoded[i].tolist() for i in range(len(rows))] == rows


def test_chunks_cover_all_rows_without_splitting_any():
    sizes = np.array([4, 4, 4, 100, 0, 1])
    assert [sizes[chunk].tolist() for chunk in chunk_slices(sizes, 10)] == [
        [4, 4, 4],
        [100],
        [0, 1],
    ]
    assert not list(chunk_slices(sizes[:0], 10))
