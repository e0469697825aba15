"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

A target word n-gram model is trained on the target documents and a background model on all
documents. Both use the same order, smoothing and corpus-wide vocabulary, and the background counts
are scaled down to the size of the target. No n-gram is pruned, and the counts stay on the
executors.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfspark.llm.arrays import ODD_MULTIPLIER, factorise, mix64
from shelfspark.llm.corpus import deduplicate_by_id
from shelfspark.llm.texts import text_chunk_slices, word_hashes
from shelfspark.llm.totals import BLOCK_BYTES, Block, block_count, with_corpus_totals

SCORES_SCHEMA = (
    "doc_id long, in_target boolean, n_tokens long,"
    " target_loss double, background_loss double, score double"
)


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    order: int = 2,
    smoothing: float = 200.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each document's losses in bits per token and their difference as ``score``.

    ``target`` lists the ``doc_id`` of each in-domain document. The score is
    ``target_loss - background_loss``, so lower means closer to the target. Texts are split on ASCII
    whitespace, with A-Z lower-cased and an end token appended. Unigrams use add-one smoothing, and
    each higher order is interpolated with the one below using ``smoothing`` pseudo-counts. Both
    models exclude a document's own n-grams (leave-one-out), so target documents have no advantage.

    A null or blank text has only the end token. Texts are never truncated. With an empty target,
    both models are uniform and all scores are 0. Rows are deduplicated by id, keeping the text that
    sorts last. Rows with a null id and all other columns are ignored. Empty input returns no
    rows.
    """
    if order < 1 or smoothing <= 0:
        raise ValueError("the order must be at least 1 and the smoothing positive")
    docs = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))
    # Marker rows are co-partitioned with their documents, which avoids joining the texts.
    target_ids = target.select(col("doc_id").cast("long")).dropna().distinct()
    combined = docs.withColumn("mark", lit(False)).unionByName(
        target_ids.withColumn("mark", lit(True)), allowMissingColumns=True
    )
    model_params = {
        "order": order,
        "smoothing": smoothing,
        "vocabulary": vocabulary_size(docs) + 1,
    }
    return with_corpus_totals(
        combined,
        block_count(docs, block_bytes),
        _NGramCountBlock,
        SCORES_SCHEMA,
        **model_params
    )


def vocabulary_size(docs: DataFrame) -> int:
    """Count the distinct words in the corpus."""

    def extract_distinct_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunk_slices(batch["text"], BLOCK_BYTES):
                words, _ = factorise(word_hashes(batch["text"][chunk]).values)
                yield pa.record_batch({"word": words.view(np.int64)})

    return (
        docs.select("text")
        .mapInArrow(extract_distinct_words, "word long")
        .distinct()
        .count()
    )


class _NGramCountBlock(Block):
    """Counts the n-grams of each order ending at each token, in the target and the whole corpus.

    The last key is the empty n-gram, which holds the total token count.
    """

    combiners = (np.add, np.add)
    # A slice has about a million keys, so about one n-gram in a million has a hash collision.
    key_bytes = 5

    def __init__(self, table: pa.Table, order: int, smoothing: float, vocabulary: int):
        self.order = order
        self.smoothing = smoothing
        self.vocabulary = vocabulary
        ids = table["doc_id"].to_numpy()
        is_marker = table["mark"].to_numpy()
        self.ids = ids[~is_marker]
        self.in_target = np.isin(self.ids, ids[is_marker])
        self.tokens = word_hashes(table["text"].filter(~is_marker)).padded(1)
        self.firsts = self.tokens.offsets[:-1]
        self.of_target = np.repeat(self.in_target, self.tokens.lengths)
        ngrams = []
        context = np.ones_like(self.tokens.values)
        for length in range(1, order + 1):
            ngrams.append(mix64(context * ODD_MULTIPLIER + self.tokens.values))
            context = np.roll(ngrams[-1], 1)
            context[self.firsts] = length + 1
        self.keys = np.concatenate([*ngrams, np.zeros(1, np.uint64)])

    def amounts(self) -> list[np.ndarray]:
        increments = self.of_target.astype(np.int64), np.ones(
            len(self.of_target), np.int64
        )
        return [
            np.append(np.tile(counts, self.order), counts.sum())
            for counts in increments
        ]

    def finish(self, totals: list[np.ndarray]) -> pa.Table:
        lengths = self.tokens.lengths
        doc_indices = self.tokens.owners
        target, background = (column[:-1].reshape(self.order, -1) for column in totals)
        for context_length, ngrams in enumerate(self.keys[:-1].reshape(self.order, -1)):
            _, codes = factorise(ngrams + doc_indices.astype(np.uint64))
            in_doc_counts = np.bincount(codes)[codes]
            target[context_length] -= in_doc_counts * self.of_target
            background[context_length] -= in_doc_counts
        target_size = totals[0][-1] - lengths * self.in_target
        scale = target_size / np.maximum(totals[1][-1] - lengths, 1)
        target_loss = self._loss(target, target_size[doc_indices])
        background_loss = self._loss(
            background * scale[doc_indices], target_size[doc_indices]
        )
        return pa.table(
            {
                "doc_id": self.ids,
                "in_target": self.in_target,
                "n_tokens": lengths,
                "target_loss": target_loss,
                "background_loss": background_loss,
                "score": target_loss - background_loss,
            }
        )

    def _loss(self, counts: np.ndarray, total_tokens: np.ndarray) -> np.ndarray:
        probability = (counts[0] + 1) / (total_tokens + self.vocabulary)
        for context_length in range(1, self.order):
            # The context count is the count of the n-gram ending one token earlier. At the start
            # of a text, it equals the count of the end token.
            context_counts = np.roll(counts[context_length - 1], 1)
            context_counts[self.firsts] = counts[0][self.tokens.offsets[1:] - 1]
            smoothed_counts = counts[context_length] + self.smoothing * probability
            probability = smoothed_counts / (context_counts + self.smoothing)
        return -self.tokens.sums(np.log2(probability)) / self.tokens.lengths
