"""Vectorised helpers that split batches of text into words, shingles and code points."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from shelfspark.llm.arrays import (
    ODD_MULTIPLIER,
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    runs,
    mix64,
)

CHUNK_BYTES = 1 << 19


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return slices of consecutive whole rows, each totalling at most ``limit`` plus one row."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def text_chunk_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of whole texts, about ``limit`` bytes per slice, to bound task memory usage."""
    return chunk_slices(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to a text column in chunks."""

    @arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in text_chunk_slices(texts)]
        )

    return apply_in_chunks


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def as_strings(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    """Convert texts to strings, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def word_hashes(texts: pa.Array | pa.ChunkedArray) -> Ragged:
    """Return 64-bit word hashes for each text, lowercasing A-Z and splitting on ASCII whitespace."""
    encoded = as_bytes(texts)
    data = b" ".join([*encoded, b" " * 8]).lower()
    octets = np.frombuffer(data, np.uint8)
    starts, ends = runs((octets != 0x20) & ((octets < 0x09) | (octets > 0x0D)))
    lengths = ends - starts
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_block(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
        return mix64(
            (uint64_view[positions] << excess_bits)
            + remaining.astype(np.uint64) * ODD_MULTIPLIER
        )

    hashes = hash_block(starts, lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, n_extra_blocks)
    offsets = 8 * concat_ranges(1, n_extra_blocks)
    np.add.at(
        hashes,
        word_idx,
        hash_block(starts[word_idx] + offsets, lengths[word_idx] - offsets),
    )
    text_starts = lengths_to_offsets([len(text) + 1 for text in encoded])
    return Ragged(mix64(hashes), np.searchsorted(starts, text_starts))


def shingles(words: Ragged, width: int) -> Ragged:
    """Hash each text's ``width``-word shingles. A shorter, non-empty text yields one shingle."""
    padded = words.padded(width - 1)
    counts = np.where(words.lengths > 0, np.maximum(words.lengths - width + 1, 1), 0)
    starts = concat_ranges(padded.offsets[:-1], counts)
    hashes = padded.values[starts]
    for offset in range(1, width):
        hashes *= ODD_MULTIPLIER
        hashes += padded.values[offset:][starts]
    return Ragged(mix64(hashes), lengths_to_offsets(counts))


def to_code_points(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Ragged:
    """Return each text's code points plus a trailing space. Lowercasing preserves offsets."""
    strings = as_strings(texts)
    if lower:
        # The dotted capital I is the only letter that lowercases to two characters.
        strings = [text.replace("İ", "i").lower() for text in strings]
    codes = np.frombuffer(" ".join([*strings, ""]).encode("utf-32-le"), "<u4")
    return Ragged(codes, lengths_to_offsets([len(text) + 1 for text in strings]))


def code_point_mask(
    predicate: Callable[[np.ndarray], np.ndarray], codes: np.ndarray
) -> np.ndarray:
    """Return a mask of the code points matching a predicate such as ``numpy.strings.isalpha``."""
    alphabet = np.arange(codes.max(initial=0) + 1, dtype="<u4").view("<U1")
    return predicate(alphabet).take(codes)
