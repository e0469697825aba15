"""Mix sources to target weights by sampling on hash thresholds computed from histograms.

Each document gets a deterministic sampling hash, ``draw``. A source is repeated in full as many
times as its target allows, and the remainder is filled with documents whose hash is below a
threshold. A histogram of word counts by source and hash bucket locates the threshold's bucket, and
only that bucket is refined further. Documents are never sorted, and samples are nested: a smaller
target selects a subset of what a larger one selects.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfspark.llm.corpus import broadcast_if_small
from shelfspark.operators.relational import null_safe_join, with_row_number
from shelfspark.sources.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"
DRAW_BITS = 60
BUCKET_BITS = 12


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``.

    Sources are ordered by code point, with nulls last.
    """
    order = [col("source").asc_nulls_last()]
    ranked = with_row_number(docs.select("source").distinct(), [], order)
    weight_idx = ((col("position") - 1) % len(pattern)).cast("int")
    return ranked.select(
        "source", lit([float(w) for w in pattern])[weight_idx].alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, budget: float, max_repeats: int, seed: int = 0
) -> DataFrame:
    """Compute how many words each row contributes to the mix.

    The output columns are doc_id, size, source_size, target (per source), taken, source and copies.
    Sizes count words delimited by ASCII whitespace. A total of ``budget`` times the corpus size is
    allocated to sources by ``weight``. Each target is capped at ``max_repeats`` times the source
    size, and the excess is redistributed. Documents are never split, so a source's word count is
    within half a document of its target. ``taken`` is ``copies`` times ``size``.

    Null is treated as a separate source, and sources without a positive weight contribute nothing.
    Null or blank texts have size 0. All rows count, even those with a null id; rows with the same
    id and text are sampled together. Other columns are ignored. Empty input yields empty output.
    """
    doc_sizes = _compute_sizes_and_draws(docs, seed)
    thresholds = _compute_thresholds(
        doc_sizes, source_targets(doc_sizes, weights, budget, max_repeats)
    )
    plan = null_safe_join(doc_sizes, thresholds, ["source"]).withColumn(
        "copies", _copy_count()
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, budget: float, max_repeats: int, seed: int = 0
) -> DataFrame:
    """Repeat each row by its ``copies`` count from `plan_mix`, preserving all columns."""
    doc_sizes = _compute_sizes_and_draws(docs, seed)
    thresholds = _compute_thresholds(
        doc_sizes, source_targets(doc_sizes, weights, budget, max_repeats)
    )
    wrapped = docs.select(
        "source", _sampling_hash(seed).alias("draw"), struct("*").alias("row")
    )
    repeats = explode(array_repeat(lit(0), _copy_count().cast("int")))
    return (
        null_safe_join(wrapped, thresholds, ["source"])
        .select("row", repeats)
        .select("row.*")
    )


def source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Compute ``source_size`` and ``target`` per ``source`` from each row's source and size.

    Uses water-filling: all sources below their cap get the same number of words per unit of weight.
    That level is raised iteratively until no more sources reach their cap.
    """
    if budget < 0 or max_repeats < 1:
        raise ValueError(
            "the budget must not be negative, and max_repeats must be at least 1"
        )
    weights = (
        weights.where("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").alias("weight"))
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(null_safe_join(source_sizes, weights, ["source"], "left"))
    weight = coalesce(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * max_repeats
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * level >= cap)
        remaining_budget = budget * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        words_per_weight = try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        n_capped, next_level = sources.agg(
            count_if(is_capped), words_per_weight
        ).first()
        if n_capped == prev_n_capped or next_level is None:
            break
        level = max(level, next_level)
        prev_n_capped = n_capped
    return sources.select(
        "source", "source_size", least(weight * level, cap).alias("target")
    )


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 64 - DRAW_BITS)


def _copy_count() -> Column:
    return col("passes") + (col("draw") < col("threshold")).cast("long")


def _compute_sizes_and_draws(docs: DataFrame, seed: int) -> DataFrame:
    size = coalesce(regexp_count("text", lit(WORD)), lit(0)).cast("long")
    return materialize(
        docs.select(
            "doc_id", "source", size.alias("size"), _sampling_hash(seed).alias("draw")
        )
    )


def _compute_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's number of full ``passes`` and the hash ``threshold`` of its partial pass.

    While the remaining word count ``wanted`` is positive, the threshold is the lower bound of the
    source's boundary bucket.
    """
    passes = coalesce(floor(try_divide("target", "source_size")), lit(0))
    thresholds = targets.withColumns(
        {
            "passes": passes,
            "wanted": col("target") - passes * col("source_size"),
            "threshold": lit(0).cast("long"),
        }
    )
    thresholds = broadcast_if_small(thresholds)
    for bits in range(DRAW_BITS, 0, -BUCKET_BITS):
        pending = thresholds.where("wanted > 0")
        if pending.isEmpty():
            break
        thresholds = broadcast_if_small(
            thresholds.where("wanted <= 0").unionByName(
                _refine_thresholds(doc_sizes, pending, bits)
            )
        )
    return thresholds


def _refine_thresholds(
    doc_sizes: DataFrame, thresholds: DataFrame, bits: int
) -> DataFrame:
    """Narrow each threshold from a boundary bucket of ``2 ** bits`` hash values to a sub-bucket.

    The threshold is final once its sub-bucket has a single distinct hash. That sub-bucket is
    included if doing so brings the word count at least as close to the target.
    """
    sub_bits = bits - BUCKET_BITS
    in_boundary_bucket = f"shiftright(draw, {bits}) = shiftright(threshold, {bits})"
    histogram = (
        null_safe_join(doc_sizes, thresholds, ["source"], also=in_boundary_bucket)
        .groupBy(
            *thresholds.columns,
            shiftleft(shiftright("draw", sub_bits), sub_bits).alias("bucket"),
        )
        .agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("bucket")
    ) - col("words")
    return (
        histogram.withColumn("wanted", col("wanted") - preceding_words)
        .where("wanted > 0 AND wanted <= words")
        .withColumns(
            {
                "threshold": expr(
                    "if(low = high, low + int(2 * wanted >= words), bucket)"
                ),
                "wanted": expr("if(low = high, 0, wanted)"),
            }
        )
        .select(*thresholds.columns)
    )
