"""Tag toxic spans with a linear-chain conditional random field (CRF) and score documents.

The CRF is trained on span-labelled tokens. When only document-level labels are available,
`mark_spans` derives spans in toxic documents from cue words, which occur in toxic documents far
more often than expected by chance. A document's score is a logistic function of its length and its
expected counts of toxic tokens and words, which are sums of the forward-backward marginals.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, lit, octet_length, when

from shelfspark.llm.arrays import (
    Ragged,
    factorise,
    lengths_to_offsets,
    concat_ranges,
    runs,
    mix64,
)
from shelfspark.llm.chain import Posterior
from shelfspark.llm.corpus import deduplicate_by_id, sample_per_label
from shelfspark.llm.fitting import fit_and_average, minimise_adam, sigmoid
from shelfspark.llm.texts import (
    to_code_points,
    code_point_mask,
    make_text_udf,
    text_chunk_slices,
)
from shelfspark.operators.relational import repartition_across_cores
from shelfspark.sources.workspace import materialize

# A token's features are hashes of the whole word and of its prefixes of these lengths.
STEM_LENGTHS = (5, 7)
NUM_FEATURES = 1 << 21
# The feature weights are followed by one bias term and four transition weights.
NUM_PARAMETERS = NUM_FEATURES + 5
BYTES_PER_FIT = 3 << 20
L2_PENALTY = 0.02
# Minimum toxic-to-clean frequency ratio and log-likelihood ratio for a cue feature.
MIN_CUE_RATIO, MIN_CUE_EVIDENCE = 8, 8

SPANS_TYPE = "array<struct<start: long, end: long>>"
TOTAL_COLUMNS = ["n_tokens", "toxic_tokens", "toxic_words"]
TAGGED_SCHEMA = f"score double, n_tokens long, toxic_tokens double, toxic_words double, spans {SPANS_TYPE}"


@dataclass(frozen=True)
class ToxicityModel:
    """The `NUM_PARAMETERS` CRF weights and four calibration weights for the document score."""

    weights: np.ndarray
    calibration: np.ndarray

    def tag(self, text: Column | str) -> Column:
        """Return a struct: ``score``, ``n_tokens``, ``toxic_tokens``, ``toxic_words``, ``spans``.

        Both toxic counts are expected values, and ``toxic_words`` counts each distinct word once.
        A span is a run of tokens that each have a toxic probability of at least 0.5. Its ``start``
        (inclusive) and ``end`` (exclusive) are zero-based character offsets. Tokens are runs of
        letters and digits. Null text or text with no tokens scores 0. Text is never truncated.
        """
        return make_text_udf(self._tag, TAGGED_SCHEMA)(text)

    def _tag(self, texts: pa.Array) -> pa.Array:
        tokens = _Tokens(texts)
        marginals = tokens.posterior(tokens.features, self.weights).marginals()[
            tokens.links
        ]
        _, word_ids = factorise(
            tokens.starts.owners * NUM_FEATURES + tokens.features[0]
        )
        word_marginals = marginals / np.bincount(word_ids)[word_ids]
        # Round away floating-point noise, which depends on a text's position in the batch.
        expected = [
            tokens.starts.sums(probs).round(9) for probs in (marginals, word_marginals)
        ]
        totals = [tokens.starts.lengths, *expected]
        logits = (_build_score_features(*totals) * self.calibration).sum(axis=1)
        scores = np.where(totals[0] > 0, sigmoid(logits), 0.0)
        return pa.StructArray.from_arrays(
            [scores, *totals, tokens.spans(marginals >= 0.5)],
            ["score", *TOTAL_COLUMNS, "spans"],
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_docs_per_class: int = 4_000
) -> ToxicityModel:
    """Train on a capped sample of documents from each class of ``labels.toxic`` (0 or 1).

    Null ids, null labels and ids with conflicting labels are excluded. Documents are deduplicated
    by id, and other columns are ignored. With no toxic examples, the model tags nothing.
    """
    labels = labels.select("doc_id", col("toxic").cast("boolean"))
    sampled_labels = sample_per_label(labels, "toxic", max_docs_per_class)
    sample = deduplicate_by_id(
        docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    )
    return train_on_spans(
        mark_spans(materialize(repartition_across_cores(sample, "doc_id")))
    )


def mark_spans(examples: DataFrame) -> DataFrame:
    """Add ``spans`` marking cue words in toxic texts. Needs ``doc_id``, ``text`` and ``toxic``."""
    is_cue = np.zeros(NUM_FEATURES, bool)
    is_cue[_select_cue_features(examples)] = True

    def find_cue_spans(texts: pa.Array) -> pa.Array:
        tokens = _Tokens(texts)
        return tokens.spans(is_cue[tokens.features].any(axis=0))

    return examples.withColumn(
        "spans",
        make_text_udf(find_cue_spans, SPANS_TYPE)(when(col("toxic"), col("text"))),
    )


def train_on_spans(examples: DataFrame) -> ToxicityModel:
    """Train on rows with a ``doc_id``, a ``text``, its toxic ``spans`` and a ``toxic`` flag."""
    examples = materialize(examples.select("doc_id", "text", "spans", "toxic"))
    total_bytes = examples.agg(F.sum(octet_length("text"))).first()[0] or 0
    id_col = col("doc_id")
    num_groups = total_bytes // BYTES_PER_FIT + 1
    if examples.where("size(spans) > 0").isEmpty():
        weights = np.zeros(NUM_PARAMETERS, np.float32)
        weights[NUM_FEATURES] = -30
        return ToxicityModel(weights, np.array([-30.0, 0, 0, 0]))
    weights = fit_and_average(examples, id_col, num_groups, _fit_crf, NUM_PARAMETERS)
    model = ToxicityModel(weights.astype(np.float32), np.zeros(4))
    tagged = examples.select("doc_id", "toxic", model.tag("text").alias("tagged"))
    summaries = tagged.select(
        "doc_id", "toxic", *(f"tagged.{name}" for name in TOTAL_COLUMNS)
    )
    num_groups = examples.count() // 100_000 + 1
    return replace(
        model,
        calibration=fit_and_average(
            summaries, id_col, num_groups, _fit_score_weights, 4
        ),
    )


class _Tokens:
    """A batch's tokens and their positions (`links`) in one chain, padded after each text."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.text = to_code_points(texts, lower=True)
        is_alnum = code_point_mask(np.strings.isalnum, self.text.values)
        starts, self.ends = runs(is_alnum)
        self.starts = Ragged(starts, np.searchsorted(starts, self.text.offsets))
        self.links = np.arange(len(starts)) + self.starts.owners

        # Each character is multiplied by a pseudorandom coefficient for its position in the word,
        # so the difference of two cumulative sums is a hash of a word or of its prefix.
        lengths = self.ends - starts
        coeffs = mix64(np.arange(1, lengths.max(initial=0) + 1, dtype=np.uint64))
        cumsum = lengths_to_offsets(
            coeffs.view(np.int64)[concat_ranges(0, lengths)]
            * self.text.values[is_alnum]
        )
        offsets = lengths_to_offsets(lengths)[:-1]
        prefix_lengths = [
            lengths,
            *(np.minimum(lengths, stem_len) for stem_len in STEM_LENGTHS),
        ]
        hashes = [
            cumsum[offsets + n] - cumsum[offsets] + i
            for i, n in enumerate(prefix_lengths)
        ]
        self.features = (
            mix64(np.array(hashes).view(np.uint64)).view(np.int64) & NUM_FEATURES - 1
        )

    def chained(self, values: np.ndarray) -> np.ndarray:
        chain = np.zeros(len(self.links) + len(self.text), values.dtype)
        chain[self.links] = values
        return chain

    def posterior(self, features: np.ndarray, weights: np.ndarray) -> Posterior:
        scores = weights[features].sum(axis=0, dtype=float) + weights[-5]
        return Posterior(
            self.chained(np.exp(scores)), weights[-4:].astype(float).reshape(2, 2)
        )

    def spans(self, is_toxic: np.ndarray) -> pa.Array:
        """Return the character offsets of each text's runs of toxic tokens."""
        start_idx, end_idx = (
            np.searchsorted(self.links, edge) for edge in runs(self.chained(is_toxic))
        )
        text_start = self.text.offsets[self.links[start_idx] - start_idx]
        bounds = [
            self.starts.values[start_idx] - text_start,
            self.ends[end_idx - 1] - text_start,
        ]
        offsets = np.searchsorted(start_idx, self.starts.offsets).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(bounds, ["start", "end"])
        )

    def inside(self, spans: pa.Array) -> np.ndarray:
        """Return a mask of the tokens that overlap any of their text's spans."""
        text_idx = pc.list_parent_indices(spans).to_numpy()
        start, end = (
            self.text.offsets[text_idx]
            + np.clip(bound.to_numpy(), 0, self.text.lengths[text_idx])
            for bound in spans.flatten().flatten()
        )
        coverage_deltas = np.zeros(len(self.links) + 1, int)
        np.add.at(coverage_deltas, np.searchsorted(self.ends, start, side="right"), 1)
        np.add.at(coverage_deltas, np.searchsorted(self.starts.values, end), -1)
        return coverage_deltas.cumsum()[:-1] > 0


def _select_cue_features(examples: DataFrame) -> np.ndarray:
    """Select the features that are strongly and significantly overrepresented in toxic texts.

    A likelihood-ratio test compares each feature's class distribution with one proportional to the
    amount of text per class. To keep duplicated text from inflating the evidence, occurrences are
    deduplicated by trigram context, and term frequency within a text is scaled sublinearly.
    """

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunk_slices(batch["text"]):
                tokens = _Tokens(batch["text"][chunk])
                words = tokens.chained(tokens.features[0])
                context = (
                    np.roll(words, 1) * NUM_FEATURES + words
                ) * NUM_FEATURES + np.roll(words, -1)
                doc_labels = (
                    batch[chunk].select(["doc_id", "toxic"]).take(tokens.starts.owners)
                )
                columns = [*doc_labels.columns, context[tokens.links], *tokens.features]
                yield pa.record_batch(
                    columns, names=["doc_id", "toxic", "context", *feature_cols]
                )

    feature_cols = [f"kind_{i}" for i in range(1 + len(STEM_LENGTHS))]
    schema = ", ".join(
        [
            "doc_id long, toxic boolean, context long",
            *(f"{c} long" for c in feature_cols),
        ]
    )
    weight = (100 * (1 + F.log("count"))).cast("long")
    counts = materialize(
        examples.select("doc_id", "toxic", "text")
        .mapInArrow(extract_occurrences, schema)
        .groupBy("toxic", "context", *feature_cols)
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", "toxic", explode(array(*feature_cols)).alias("feature"))
        .groupBy("feature", "toxic", "doc_id")
        .count()
        .groupBy("feature")
        .agg(
            (F.sum(when(col("toxic"), 0).otherwise(weight)) / 100).alias("clean"),
            (F.sum(when(col("toxic"), weight).otherwise(0)) / 100).alias("toxic"),
        )
    )
    clean_total, toxic_total = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not clean_total or not toxic_total:
        return np.empty(0, int)
    support = col("clean") + col("toxic")
    log_likelihood_ratio = sum(
        col(name)
        * (
            F.log(greatest(name, lit(1)) / support)
            - log(total / (clean_total + toxic_total))
        )
        for name, total in (("clean", clean_total), ("toxic", toxic_total))
    )
    meets_min_ratio = (
        col("toxic") / toxic_total >= MIN_CUE_RATIO * col("clean") / clean_total
    )
    cues = counts.where(meets_min_ratio & (log_likelihood_ratio >= MIN_CUE_EVIDENCE))
    return cues.toArrow()["feature"].to_numpy()


def _fit_crf(examples: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the L2-regularised conditional log-likelihood of the tags."""
    examples = examples.sort_by("doc_id")
    tokens = _Tokens(examples["text"])
    tags = tokens.inside(examples["spans"].combine_chunks())
    active_ids, features, support = np.unique(
        tokens.features, return_inverse=True, return_counts=True
    )
    chain = tokens.chained(tags.astype(int))
    transitions = np.bincount(2 * np.roll(chain, 1) + chain, minlength=4)

    def gradient(weights: np.ndarray) -> np.ndarray:
        posterior = tokens.posterior(features, weights)
        residuals = posterior.marginals()[tokens.links] - tags
        feature_grad = sum(
            np.bincount(indices, residuals, len(active_ids)) for indices in features
        )
        transition_grad = posterior.expected_transitions().ravel() - transitions
        return (
            np.concatenate([feature_grad, [residuals.sum()], transition_grad])
            + L2_PENALTY * weights
        )

    initial_weights = np.zeros(len(active_ids) + 5)
    initial_weights[-5] = log((tags.sum() + 1) / (len(tags) + 2))
    param_idx = np.append(active_ids, np.arange(NUM_FEATURES, NUM_PARAMETERS))
    weights = np.zeros(NUM_PARAMETERS)
    param_support = np.zeros(NUM_PARAMETERS, np.int64)
    weights[param_idx] = minimise_adam(gradient, initial_weights, steps=50, rate=0.4)
    param_support[param_idx] = np.append(support, [len(chain)] * 5)
    return weights, param_support


def _build_score_features(n_tokens: np.ndarray, *expected: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(n_tokens)), *np.log1p([n_tokens / 100, *expected])]
    )


def _fit_score_weights(summaries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    summaries = summaries.drop_null().sort_by("doc_id")
    features = _build_score_features(
        *(summaries[name].to_numpy() for name in TOTAL_COLUMNS)
    )
    labels = summaries["toxic"].to_numpy()

    def gradient(weights: np.ndarray) -> np.ndarray:
        return (sigmoid(features @ weights) - labels) @ features + L2_PENALTY * weights

    return minimise_adam(gradient, np.zeros(4), steps=400, rate=0.2), np.full(
        4, len(labels)
    )
