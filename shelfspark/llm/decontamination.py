"""Detect benchmark passages in training text using spaced seeds, allowing word substitutions.

A mask such as ``110111`` hashes the words at its ones and skips the word at its zero. Hashes from
every document position are joined with the benchmark's hashes, and the words around each hit are
compared. The masks are validated to be lossless: wherever the allowed substitutions occur in a
window, at least one mask placement avoids them all.

A Bloom filter of the benchmark's hashes is applied before the join, so few non-matching rows are
shuffled. Its size is bounded regardless of the size of the benchmark.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    shiftright,
    xxhash64,
)

from shelfspark.llm.corpus import broadcast_if_small
from shelfspark.sources.workspace import materialize

WORD = r"[\p{L}\p{M}\p{N}]+"
# Maximum number of 64-bit words in the Bloom filter, and bits set per seed within its word. With
# ten million words of benchmark text, the false positive rate is below 1%.
FILTER_WORDS, FILTER_BITS = 1 << 22, 5


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap: ``window`` consecutive words with at most ``substitutions`` mismatches.

    A benchmark item shorter than the window must match in full, with proportionally fewer
    substitutions. Items shorter than ``min_words`` are ignored because they could match by chance.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("111101", "110111")

    def __post_init__(self):
        if not 1 <= self.min_words <= self.window:
            raise ValueError("min_words must be between 1 and the window")
        for length in range(self.min_words, self.window + 1):
            placements = [
                {start + offset for offset, bit in enumerate(mask) if bit == "1"}
                for mask in self.masks
                for start in range(length - len(mask) + 1)
            ]
            for mismatches in combinations(
                range(length), length * self.substitutions // self.window
            ):
                if not any(
                    placement.isdisjoint(mismatches) for placement in placements
                ):
                    raise ValueError(
                        f"the masks miss {length} words with {mismatches} substituted"
                    )

    @property
    def reach(self) -> int:
        """The maximum offset of a seed from the start of a window containing it, in words."""
        return self.window - min(map(len, self.masks))


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    filter_words: int = FILTER_WORDS,
) -> DataFrame:
    """Return one row per alignment at which a document overlaps a benchmark item.

    The columns are ``doc_id``, ``item_id``, ``doc_start`` and ``item_start`` (zero-based word
    offsets of the first matching window), ``words`` (the span to the end of the last window) and
    ``substitutions`` (the minimum over those windows). Words are case-insensitive runs of letters
    and digits. ``filter_words`` caps the broadcast row count and does not affect the result.

    Null and blank texts never match, texts are never truncated, and duplicate rows have no effect.
    Null ids are reported as null. Other columns are ignored. The result is empty if either input
    is empty.
    """
    item_seeds = materialize(_build_seeds(benchmark, "item_id", rule))
    doc_seeds = _build_seeds(docs, "doc_id", rule).selectExpr(
        "doc_id", "seed", "position AS doc_position", "context AS doc_context"
    )
    length = f"least(n_words, {rule.window})"
    match_count = " + ".join(
        f"if(doc_context[skip + {offset}] = context[skip + {offset}], 1, 0)"
        for offset in range(rule.window)
    )
    matching_windows = (
        _apply_bloom_filter(doc_seeds, item_seeds, filter_words)
        .join(item_seeds, "seed")
        .withColumn("skip", explode(lit(list(range(rule.reach + 1)))))
        .withColumn("start", expr(f"position - {rule.reach} + skip"))
        .where(f"start >= 0 AND start + {length} <= n_words")
        .where(
            f"doc_context[skip] IS NOT NULL AND doc_context[skip + {length} - 1] IS NOT NULL"
        )
        .withColumn("substitutions", expr(f"{length} - ({match_count})"))
        .where(f"substitutions * {rule.window} <= {length} * {rule.substitutions}")
    )
    return (
        matching_windows.groupBy(
            "doc_id", "item_id", expr("doc_position - position AS shift")
        )
        .agg(
            F.min("start").alias("item_start"),
            expr(f"max(start + {length}) - min(start) AS words"),
            F.min("substitutions").alias("substitutions"),
        )
        .withColumn("doc_start", expr("item_start + shift"))
        .select(
            "doc_id", "item_id", "doc_start", "item_start", "words", "substitutions"
        )
    )


def summarise_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``contaminated``, ``n_items`` matched and ``longest_overlap`` for each ``doc_id``.

    Overlaps are aggregated across rows that share an id. Rows with a null id are dropped. See
    `find_benchmark_overlaps` for other edge cases.
    """
    overlap_stats = (
        find_benchmark_overlaps(docs, benchmark, rule)
        .groupBy("doc_id", "item_id")
        .agg(F.max("words").alias("words"))
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_items"), F.max("words").alias("longest_overlap"))
    )
    return (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(overlap_stats, "doc_id", "left")
        .fillna(0, ["n_items", "longest_overlap"])
        .selectExpr(
            "doc_id", "n_items > 0 AS contaminated", "n_items", "longest_overlap"
        )
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop rows whose text overlaps a benchmark item, preserving all columns.

    Each row is checked independently, even if its id is null or duplicated.
    """
    row_hash = xxhash64(docs["doc_id"], docs["text"])
    overlaps = find_benchmark_overlaps(
        docs.select(row_hash.alias("doc_id"), "text"), benchmark, rule
    )
    contaminated = broadcast_if_small(
        overlaps.selectExpr("doc_id AS identity").distinct()
    )
    return docs.join(contaminated, row_hash == contaminated["identity"], "anti")


def _apply_bloom_filter(
    doc_seeds: DataFrame, item_seeds: DataFrame, filter_words: int
) -> DataFrame:
    """Prefilter seeds with a blocked Bloom filter, keeping all matches and a few false positives."""
    word_index = pmod(shiftright("seed", 6 * FILTER_BITS), lit(filter_words))
    bit_positions = (f"int(shiftright(seed, {6 * i}) & 63)" for i in range(FILTER_BITS))
    bitmask = expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = item_seeds.groupBy(word_index.alias("word")).agg(
        bit_or(bitmask).alias("bits")
    )
    might_contain = (word_index == col("word")) & (
        bitmask.bitwiseAND(col("bits")) == bitmask
    )
    return doc_seeds.join(broadcast(bloom_filter), might_contain, "semi")


def _build_seeds(texts: DataFrame, id_col: str, rule: OverlapRule) -> DataFrame:
    """Build a ``seed`` per position and mask, with the ``context`` words its windows can cover.

    Texts are null-padded at both ends so that every context has the same length and alignment.
    """

    def null_pad(count: int):
        return array_repeat(lit(None).cast("string"), count)

    def build_seed_sql(mask_index: int, mask: str) -> str:
        offsets = (rule.reach + offset for offset, bit in enumerate(mask) if bit == "1")
        return f"xxhash64({mask_index}, {', '.join(f'words[position + {i}]' for i in offsets)})"

    words = regexp_extract_all(lower(coalesce("text", lit(""))), lit(WORD), 0)
    n_trailing = rule.window + max(map(len, rule.masks))
    n_words = f"size(words) - {rule.reach + n_trailing}"
    positions = f"sequence(0, {n_words} - {min(map(len, rule.masks))})"
    seeds = ", ".join(
        build_seed_sql(*indexed_mask) for indexed_mask in enumerate(rule.masks)
    )
    return (
        texts.select(
            id_col,
            concat(null_pad(rule.reach), words, null_pad(n_trailing)).alias("words"),
        )
        .selectExpr(
            "*",
            f"explode(if({n_words} < {rule.min_words}, NULL, {positions})) position",
        )
        .selectExpr("*", f"explode(array({seeds})) AS seed")
        .selectExpr(
            id_col,
            "seed",
            "position",
            f"{n_words} AS n_words",
            f"slice(words, position + 1, {rule.reach + rule.window}) AS context",
        )
    )
