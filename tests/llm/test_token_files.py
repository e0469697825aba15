"""Tests for Huffman coding against a brute-force reference and for lossless token file round trips."""

import os
import struct
import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from shelfspark.llm import queries, tokenizing
from shelfspark.llm.huffman import BLOCK_IDS, HuffmanCode, code_lengths
from shelfspark.llm.token_files import read_token_files, write_token_files
from shelfspark.llm.tokenizing import Encoding
from tests.comparing import collect_records, collect_tuples
from tests.llm.building import BLANK_TEXTS, make_documents_df, generate_text, stored

EDGE_CASE_TEXT = "It's  ΟΔΟΣ İ é ́x\xa0y\x1cz 12<|endoftext|>3 😀\r\n'll don 't\0"


def make_encoding(
    filename: str = "word_bpe_49k.json", end_id: int = 2, by_word: bool = True
) -> Encoding:
    return Encoding(
        os.path.join(os.environ["TOKENIZER_DIR"], filename), end_id, by_word
    )


def expected_rows(texts: dict[int, str | None], encoding: Encoding) -> list[tuple]:
    tokenizer = encoding.load()
    doc_ids = sorted(texts)
    encoded = (
        tokenizer.encode(texts[doc_id] or "", add_special_tokens=False)
        for doc_id in doc_ids
    )
    token_ids = [tokens.ids + [encoding.end_id] for tokens in encoded]
    return list(
        zip(
            doc_ids,
            accumulate(map(len, token_ids), initial=0),
            map(len, token_ids),
            token_ids,
        )
    )


@settings(deadline=None, max_examples=50)
@given(st.lists(st.integers(1, 500), min_size=1, max_size=6), st.integers(3, 4))
def test_length_limited_code_is_optimal(counts, max_bits):
    lengths = code_lengths(np.array([0, *counts]), max_bits).tolist()
    valid_lengths = [
        candidate
        for candidate in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(2.0**-bits for bits in candidate) <= 1
    ]
    assert lengths[0] == 0 and tuple(lengths[1:]) in valid_lengths
    assert np.dot(lengths[1:], counts) == min(
        np.dot(candidate, counts) for candidate in valid_lengths
    )


def test_codes_are_canonical():
    payload, checkpoints = HuffmanCode(np.array([3, 0, 1, 3, 2])).encode(
        np.array([2, 4, 0, 3])
    )
    assert payload == bytes([0b0_10_110_11, 0b1_0000000]) and checkpoints.tolist() == [
        0
    ]


@pytest.mark.parametrize("max_bits", [6, 11, 24])
def test_blocks_decode_independently(max_bits):
    lengths = code_lengths(2 ** np.arange(40), max_bits)
    assert lengths.max() == max_bits
    code = HuffmanCode(lengths)
    token_ids = np.random.default_rng(1).integers(0, 40, 5 * BLOCK_IDS + 3)
    payload, checkpoints = code.encode(token_ids)
    assert (
        code.decode(payload, checkpoints, len(token_ids)).tolist() == token_ids.tolist()
    )
    # Corrupt the preceding bytes to verify that decoding the block does not depend on them.
    corrupted = b"\xff" * (checkpoints[3] // 8) + payload[checkpoints[3] // 8 :]
    block = code.decode(corrupted, checkpoints[3:4], BLOCK_IDS)
    assert block.tolist() == token_ids[3 * BLOCK_IDS : 4 * BLOCK_IDS].tolist()


def test_rejects_oversized_vocabulary_and_ids_without_codes():
    with pytest.raises(ValueError, match="9 ids"):
        code_lengths(np.ones(9, int), 3)
    with pytest.raises(ValueError, match="no code"):
        HuffmanCode(np.array([1, 0, 1])).encode(np.array([1]))


def test_word_cache_resets_when_full(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 3_000)
    tokenizer = make_encoding().load()
    cache = tokenizing._WordCache(tokenizer, "<u2")
    for text in [
        EDGE_CASE_TEXT,
        *(generate_text(seed, 60) for seed in range(20)),
        EDGE_CASE_TEXT,
    ]:
        token_ids = cache.encode(pa.array([text]))[0]
        assert (
            token_ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        )
    assert len(cache.words) < 250


@pytest.mark.parametrize(
    "options",
    [(), ("byte_bpe_50k.json", 70_000, False)],
    ids=["by word", "whole texts"],
)
def test_edge_case_rows_round_trip_in_order(spark, tmp_path, options):
    encoding = make_encoding(*options)
    path = str(tmp_path / "tokens")
    edge_cases = [
        *BLANK_TEXTS,
        EDGE_CASE_TEXT,
        generate_text("long", 200_000),
        "ab" * 5_000,
    ]
    texts = {
        7 * n % 61 - 30: text
        for n, text in enumerate(edge_cases + [generate_text(n, n) for n in range(50)])
    }
    rows = [*texts.items(), (None, "no id"), (99, "b"), (99, "b"), (99, "a")]
    write_token_files(
        make_documents_df(spark, rows),
        path,
        encoding,
        max_code_bits=11,
        ids_per_file=100_000,
    )
    assert sorted(collect_tuples(read_token_files(spark, path))) == expected_rows(
        texts | {99: "b"}, encoding
    )

    files = sorted(Path(path, "segments").glob("*.parquet"))
    written_doc_ids = [
        ids for file in files for ids in pq.read_table(file)["doc_ids"].to_pylist()
    ]
    assert len(files) > 2 and sum(written_doc_ids, []) == sorted([*texts, 99])
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(make_documents_df(spark, []), path, encoding)


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_input_and_null_text(spark, tmp_path, texts):
    write_token_files(
        make_documents_df(spark, enumerate(texts)), str(tmp_path), make_encoding()
    )
    expected = [{"doc_id": 0, "start": 0, "n_tokens": 1, "ids": [2]}][: len(texts)]
    assert collect_records(read_token_files(spark, str(tmp_path))) == expected


def test_query_checksums_match_tokenizer_output(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"] for row in stored(small_dir, "documents").to_pylist()
    }
    assert sorted(collect_tuples(queries.token_files(spark, small_dir))) == [
        (*metadata, zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)))
        for *metadata, token_ids in expected_rows(texts, make_encoding())
    ]
