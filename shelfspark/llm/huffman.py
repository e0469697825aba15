"""Canonical length-limited Huffman codes for token ids.

The code lengths alone define the code: codes are assigned in order of length, then id. Bits are
written most significant first. A *checkpoint* is the bit offset of every `BLOCK_IDS`-th id, so
blocks can be decoded independently, and decoding is vectorised across all blocks of a payload.
"""

import numpy as np

from shelfspark.llm.arrays import lengths_to_offsets

BLOCK_IDS = 256
# A code must fit in a 32-bit read when starting at any bit offset in the first byte.
MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits``. Unused ids get length 0.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). Ties are broken by id.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"cannot give {len(used_ids)} ids codes of at most {max_bits} bits"
        )
    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[ids_by_count]
    levels, items = [], leaves[:0]
    for _ in range(max_bits):
        items = np.concatenate([leaves, items[:-1:2] + items[1::2]])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(leaves))
        items = items[order]
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(levels):
        n_selected_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[ids_by_count[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from the code length of each id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.uint8)
        self.bits = int(lengths.max(initial=1))
        sorted_ids = np.argsort(self.lengths, kind="stable")[
            np.count_nonzero(lengths == 0) :
        ]
        padding_bits = self.bits - self.lengths[sorted_ids].astype(np.int64)
        # Every window of `bits` bits starts with exactly one code, so decoding is a table lookup.
        self.id_at = np.repeat(sorted_ids.astype("<u4"), 1 << padding_bits)
        self.length_at = self.lengths[self.id_at]
        self.left_aligned = np.zeros(len(lengths), np.uint64)
        table_offsets = lengths_to_offsets(1 << padding_bits)[:-1].astype(np.uint64)
        self.left_aligned[sorted_ids] = table_offsets << np.uint64(64 - self.bits)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode ``ids`` and return the payload and checkpoints. Every id must have a code."""
        lengths = self.lengths.take(ids)
        if not lengths.all():
            raise ValueError("an id has no code")
        offsets = lengths_to_offsets(lengths)
        starts = offsets[:-1]
        total_bits = int(offsets[-1])
        # A code spans at most two consecutive 32-bit words.
        pairs = np.zeros(total_bits // 32 + 2, np.uint64)
        np.add.at(
            pairs,
            starts >> 5,
            self.left_aligned.take(ids) >> (starts & 31).view(np.uint64),
        )
        words = (pairs >> 32 | np.roll(pairs, 1)).astype(">u4")
        return words.tobytes()[: (total_bits + 7) // 8], starts[::BLOCK_IDS].copy()

    def decode(self, payload: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """Decode the first ``count`` ids from the blocks starting at ``checkpoints``."""
        padded = payload + bytes(BLOCK_IDS * self.bits // 8 + 4)
        words = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.int64
        )
        bit_pos = np.array(checkpoints, np.int64)
        ids = np.empty((min(BLOCK_IDS, count), len(bit_pos)), "<u4")
        for row in ids:
            window = (
                words.take(bit_pos >> 3) >> (32 - self.bits - (bit_pos & 7))
                & (1 << self.bits) - 1
            )
            row[:] = self.id_at.take(window)
            bit_pos += self.length_at.take(window)
        return ids.T.ravel()[:count]
