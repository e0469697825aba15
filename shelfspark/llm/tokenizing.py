"""Convert text to token ids with a pretrained tokenizer from the ``tokenizers`` library."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shelfspark.llm.arrays import Ragged, lengths_to_offsets
from shelfspark.llm.texts import as_strings, text_chunk_slices

PIECE_BYTES = 3 << 20
CACHE_BYTES = 48 << 20
WORDS_PER_CALL = 200
SPLITS_PER_TASK = 8


@dataclass(frozen=True)
class Encoding:
    """Tokenizer settings: its JSON file (only needed on the driver) and the end-of-text id.

    Enable ``by_word`` only for tokenizers that discard whitespace and never use context across it.
    Each task then caches token ids per word, which gives the same output several times faster.
    """

    tokenizer_file: str
    end_id: int
    by_word: bool = False

    def load(self) -> Tokenizer:
        """Load the tokenizer with truncation and padding disabled."""
        tokenizer = Tokenizer.from_file(self.tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def id_count(self) -> int:
        """Return the largest token id, including ``end_id``, plus one."""
        return max(self.end_id, *self.load().get_vocab().values()) + 1


def token_ids(docs: DataFrame, encoding: Encoding, dtype: str) -> DataFrame:
    """Tokenize documents into ``doc_id``, ``n_tokens`` and ``ids`` packed as ``dtype``.

    Null text is encoded as just the end-of-text id.
    """
    tokenizer = encoding.load()

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode_uncached = partial(_encode_whole, tokenizer, dtype)
        encode = (
            _WordCache(tokenizer, dtype).encode if encoding.by_word else encode_uncached
        )
        for batch in batches:
            for chunk in text_chunk_slices(batch["text"], PIECE_BYTES):
                ids = encode(batch["text"][chunk])
                terminated_ids = np.insert(ids.values, ids.offsets[1:], encoding.end_id)
                ids = Ragged(terminated_ids, lengths_to_offsets(ids.lengths + 1))
                columns = [batch["doc_id"][chunk], ids.lengths, ids.to_binary()]
                yield pa.record_batch(columns, names=["doc_id", "n_tokens", "ids"])
                # Arrow's memory pool would otherwise retain the buffers freed as the cache grows.
                pa.default_memory_pool().release_unused()

    docs = docs.select("doc_id", "text")
    if encoding.by_word:
        # Each task starts with a cold cache, so fewer, larger partitions improve the hit rate.
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        docs = docs.coalesce(
            max(parallelism, docs.rdd.getNumPartitions() // SPLITS_PER_TASK)
        )
    return docs.mapInArrow(tokenize_partition, "doc_id long, n_tokens long, ids binary")


def _encode_whole(tokenizer: Tokenizer, dtype: str, texts: pa.Array) -> Ragged:
    encoded = (
        tokenizer.encode(text, add_special_tokens=False) for text in as_strings(texts)
    )
    ids = [np.array(tokens.ids, dtype) for tokens in encoded]
    return Ragged(np.concatenate(ids), lengths_to_offsets(list(map(len, ids))))


class _WordCache:
    """Per-task cache of token ids by word, cleared when it exceeds `CACHE_BYTES`."""

    def __init__(self, tokenizer: Tokenizer, dtype: str):
        self.tokenizer, self.dtype = tokenizer, dtype
        self._clear()

    def _clear(self) -> None:
        self.words = pa.array([], pa.string())
        self.ids = Ragged(np.empty(0, self.dtype), lengths_to_offsets([]))

    def encode(self, texts: pa.Array) -> Ragged:
        if (
            self.words.nbytes + self.ids.values.nbytes + self.ids.offsets.nbytes
            > CACHE_BYTES
        ):
            self._clear()
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        words = word_lists.flatten().dictionary_encode()
        dict_idx = pc.index_in(self.words, words.dictionary).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words.dictionary), -1)
        cache_idx[dict_idx[dict_idx >= 0]] = np.flatnonzero(dict_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self.words) + np.arange(len(misses))
        self._add(words.dictionary.take(misses))
        ids_by_word = self.ids.take(cache_idx).take(words.indices.to_numpy())
        return Ragged(
            ids_by_word.values, ids_by_word.offsets[word_lists.offsets.to_numpy()]
        )

    def _add(self, words: pa.Array) -> None:
        strings = as_strings(words)
        ids = [self.ids.values]
        lengths = [self.ids.lengths]
        for start in range(0, len(strings), WORDS_PER_CALL):
            batch = strings[start : start + WORDS_PER_CALL]
            tokens = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(tokens.ids, self.dtype))
            lengths.append(
                np.bincount(np.array(tokens.word_ids, int), minlength=len(batch))
            )
        self.words = pa.concat_arrays([self.words, words])
        self.ids = Ragged(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))
        )
