"""Identify languages with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and store one bit per language in each slot, so a single lookup returns a bitmask of all
languages that contain an n-gram. A language's score is the fraction of a text's n-grams that match
its filter, corrected for the filter's false positive rate.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list

from shelfspark.llm.arrays import ODD_MULTIPLIER, Ragged, mix64
from shelfspark.llm.corpus import deduplicate_by_id, sample_per_label
from shelfspark.llm.texts import (
    to_code_points,
    code_point_mask,
    make_text_udf,
    text_chunk_slices,
)
from shelfspark.sources.workspace import materialize

UNDETERMINED = "und"
GRAM_LENGTHS = (2, 4)
# Each 64-bit hash is split into PROBES slot indices of SLOT_BITS bits each.
PROBES, SLOT_BITS = 3, 19
# An n-gram is characteristic of a language if its frequency there is at least MIN_SHARE, which
# bounds the filter's load, and at least MIN_RELATIVE_SHARE of its top frequency in any language.
MIN_SHARE, MIN_RELATIVE_SHARE = 1e-5, 0.2


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    Language ``i`` is bit ``i % 8`` in row ``i // 8`` of ``masks``, which has one column per slot.
    """

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the predicted language ``lang_pred`` and its coverage ``score``.

        The result is ``und`` with score 0 if the text is null or has no letters, or if no
        languages were trained. Texts are never truncated. Ties are broken by language name in
        ascending order.
        """
        return make_text_udf(
            self._identify, "struct<lang_pred: string, score: double>"
        )(text)

    def _identify(self, texts: pa.Array) -> pa.Array:
        letters = _extract_letters(texts)
        hits = np.zeros((len(self.languages), len(texts)))
        for ngrams in _hash_ngrams(letters):
            slots = _bloom_slots(ngrams)
            for row, masks in enumerate(self.masks):
                match_masks = np.bitwise_and.reduce(
                    [masks.take(probe) for probe in slots]
                )
                for bit, language_hits in enumerate(hits[8 * row : 8 * row + 8]):
                    language_hits += letters.sums(match_masks >> bit & 1)
        fp_rates = self.false_positive_rates[:, None]
        coverage = hits / np.maximum(letters.lengths * len(GRAM_LENGTHS), 1)
        coverage = np.clip((coverage - fp_rates) / (1 - fp_rates), 0, 1)
        coverage = np.vstack([coverage, np.zeros(len(texts))])
        best_idx = np.where(
            letters.lengths > 0, coverage.argmax(axis=0), len(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays(
            [labels, coverage.max(axis=0)], ["lang_pred", "score"]
        )


def train_language_filters(
    docs: DataFrame, max_docs_per_language: int = 2_000
) -> LanguageFilters:
    """Train the filters on the ``text`` and ``lang`` columns of a capped per-language sample.

    Rows with a null id or language are skipped, as are ids with conflicting language labels. Rows
    are deduplicated by id and other columns are ignored. Empty input yields no languages.
    """
    sampled_ids = sample_per_label(
        docs.select("doc_id", "lang"), "lang", max_docs_per_language
    )
    sample = deduplicate_by_id(
        materialize(docs.select("doc_id", "text").join(sampled_ids, "doc_id"))
    )
    counts = materialize(
        sample.mapInArrow(_count_ngrams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    profiles = (
        counts.join(counts.groupBy("lang").agg(F.sum("n").alias("total")), "lang")
        .withColumn("share", col("n") / col("total"))
        .where(col("share") >= MIN_SHARE)
        .withColumn("top_share", F.max("share").over(Window.partitionBy("gram")))
        .where(col("share") >= MIN_RELATIVE_SHARE * col("top_share"))
        .groupBy("lang")
        .agg(collect_list("gram").alias("grams"))
        .toArrow()
        .sort_by("lang")
    )
    bits = np.zeros((len(profiles), 1 << SLOT_BITS), bool)
    for filter_bits, ngrams in zip(bits, profiles["grams"]):
        filter_bits[
            np.concatenate(_bloom_slots(ngrams.values.to_numpy().view(np.uint64)))
        ] = True
    masks = np.packbits(bits, axis=0, bitorder="little")
    return LanguageFilters(
        tuple(profiles["lang"].to_pylist()), masks, bits.mean(axis=1) ** PROBES
    )


def keep_known_languages(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.3
) -> DataFrame:
    """Filter to rows whose language score is at least ``min_score``, preserving all columns.

    The default keeps texts that mix two or three known languages. Rows are scored independently,
    regardless of id, and texts that are null or have no letters are dropped. If no languages were
    trained, the score threshold is skipped and all other texts are kept.
    """
    if not filters.languages:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    pred = filters.identify(docs["text"])
    return docs.where(
        (pred["lang_pred"] != UNDETERMINED) & (pred["score"] >= min_score)
    )


def _extract_letters(texts: pa.Array) -> Ragged:
    """Return the lowercased code points of each text's words, with a zero after each word."""
    chars = to_code_points(texts, lower=True)
    is_letter = code_point_mask(np.strings.isalpha, chars.values)
    return Ragged(chars.values * is_letter, chars.offsets).where(
        is_letter | np.roll(is_letter, 1)
    )


def _hash_ngrams(letters: Ragged) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the hashes of the n-grams ending at each character."""
    codes = letters.values.astype(np.uint64)
    text_starts = letters.offsets[:-1][letters.lengths > 0]
    ngrams = codes
    for length in range(2, max(GRAM_LENGTHS) + 1):
        prefix_hashes = np.roll(ngrams, 1)
        prefix_hashes[text_starts] = 0
        ngrams = prefix_hashes * ODD_MULTIPLIER + codes
        if length in GRAM_LENGTHS:
            yield mix64(ngrams + np.uint64(length << 32))


def _bloom_slots(ngrams: np.ndarray) -> list[np.ndarray]:
    signed = ngrams.view(np.int64)
    return [
        signed >> probe * SLOT_BITS & (1 << SLOT_BITS) - 1 for probe in range(PROBES)
    ]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        for language_idx, language in enumerate(languages.dictionary):
            texts = batch["text"].filter(languages.indices.to_numpy() == language_idx)
            for chunk in text_chunk_slices(texts):
                for ngrams in _hash_ngrams(_extract_letters(texts[chunk])):
                    ngrams, counts = np.unique(
                        ngrams.view(np.int64), return_counts=True
                    )
                    columns = [pa.repeat(language, len(ngrams)), ngrams, counts]
                    yield pa.record_batch(columns, names=["lang", "gram", "n"])
