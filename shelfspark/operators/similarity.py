"""Find the most similar other title within each brand, by trigram Jaccard similarity.

To avoid an all-pairs comparison, titles are sorted several times by their smallest trigram hashes
and compared only with their neighbours. The more similar two titles are, the more likely they are
to be adjacent (Bawa, Condie and Ganesan, 2005). The number of comparisons per title is constant,
regardless of how many titles a brand has.

For an accuracy guarantee, a prefix-filter join (Xiao, Wang, Lin and Yu, 2008) can then search for
better matches: with trigrams ordered by ascending frequency, sufficiently similar titles must share
a trigram in their prefixes. Its candidate pairs grow superlinearly with a brand's title count.

The joins use sort-merge hints because Spark's size estimates ignore the trigram row explosion.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    count,
    desc,
    explode,
    expr,
    lag,
    lead,
    lit,
    lower,
    spark_partition_id,
    struct,
)

from shelfspark.functions.text import title_key
from shelfspark.operators.relational import (
    repartition_across_cores,
    first_per_group,
    null_safe_join,
    filter_without_pushdown,
    with_id,
)
from shelfspark.operators.snapshot import ok_rows
from shelfspark.sources.workspace import materialize

TITLE_KEY = ["brand", "title_key"]
SORT_ORDERS = 24
_TRIGRAMS = "array_distinct(regexp_extract_all(title_key, '(?=(...)).', 1))"
# Number of 64-bit words in a title's trigram fingerprint. The Hamming distance between fingerprints
# is a lower bound on the number of differing trigrams, which prunes most candidates in the join.
FINGERPRINT_WORDS = 4
_FINGERPRINT = [f"bits_{word}" for word in range(FINGERPRINT_WORDS)]
# Keeps floating-point error from excluding a pair that is exactly at the similarity cutoff.
_EPSILON = 1e-9


def similar_titles(
    history: DataFrame, threshold: float = 0.7, slack: float | None = None
) -> DataFrame:
    """Return each title key's best same-brand match found with similarity >= ``threshold``.

    Similarities are exact, but a few keys may miss their best match. If ``slack`` is set, every key
    that has a match gets one whose similarity is within ``slack`` of its best.
    """
    branded_rows = ok_rows(history).where("brand != 'Unknown' AND title IS NOT NULL")
    keys = materialize(branded_rows.select("brand", "title").distinct()).select(
        lower("brand").alias("brand"), title_key("title").alias("title_key")
    )
    keys = with_id(
        repartition_across_cores(keys, *TITLE_KEY)
        .distinct()
        .where("length(title_key) >= 3")
    )
    nearest = _with_nearest_neighbour(keys)
    if slack is None:
        return nearest.where(f"similarity >= {threshold}").drop("id")
    cutoff = expr(
        f"if(similarity >= {threshold}, similarity + {slack}, {threshold}) - {_EPSILON}"
    )
    titles = materialize(
        nearest.join(_extract_trigrams(keys), "id").withColumn("bar", cutoff)
    )
    other_titles = titles.selectExpr(
        "id AS other_id", "title_key AS match_key", "grams AS other_grams"
    )
    candidates = (
        _find_candidate_pairs(titles, threshold)
        .join(other_titles.hint("merge"), "other_id")
        .join(titles.select("id", *TITLE_KEY, "grams").hint("merge"), "id")
        .selectExpr(
            *TITLE_KEY, "match_key", f"{_jaccard('grams', 'other_grams')} AS similarity"
        )
    )
    matches = candidates.unionByName(titles.select(*candidates.columns))
    matches = filter_without_pushdown(matches, f"similarity >= {threshold}")
    return first_per_group(matches, TITLE_KEY, [desc("similarity"), "match_key"])


def _jaccard(left: str, right: str) -> str:
    overlap = f"array_size(array_intersect({left}, {right}))"
    return f"{overlap} / (array_size({left}) + array_size({right}) - {overlap})"


def _extract_trigrams(keys: DataFrame) -> DataFrame:
    """Return each key's distinct trigrams, rarest in the brand first, and their fingerprint.

    Trigrams are hashed together with the brand, so titles of different brands never join.
    """
    explode_expr = f"explode({_TRIGRAMS}) AS gram"
    grams = keys.selectExpr("*", explode_expr).selectExpr(
        "id", "xxhash64(brand, gram) AS gram"
    )
    gram_counts = grams.groupBy("gram").agg(count("*").alias("uses"))
    bit = f"pmod(gram, {64 * FINGERPRINT_WORDS})"
    fingerprint_aggs = [
        expr(
            f"bit_or(if({bit} div 64 = {word}, shiftleft(1L, int({bit} % 64)), 0)) AS {name}"
        )
        for word, name in enumerate(_FINGERPRINT)
    ]
    return (
        null_safe_join(grams, gram_counts.hint("merge"), ["gram"])
        .groupBy("id")
        .agg(
            expr("sort_array(collect_list(struct(uses, gram))).gram AS grams"),
            expr("int(count(*)) AS size"),
            *fingerprint_aggs,
        )
    )


def _with_nearest_neighbour(keys: DataFrame) -> DataFrame:
    """Add the ``match_key`` and ``similarity`` of each key's best neighbour in any sort order.

    The sorts are range-partitioned, so large clusters of near-duplicates are split across tasks.
    """
    hashes = expr("sort_array(transform(trigrams, gram -> xxhash64(turn, gram)))")
    partitioned = materialize(
        keys.withColumn("trigrams", expr(_TRIGRAMS))
        .withColumn("turn", explode(lit(list(range(SORT_ORDERS)))))
        .select(*keys.columns, "turn", hashes.alias("grams"))
        .orderBy("turn", "brand", "grams", "title_key")
        .withColumn("slice", spark_partition_id())
    )
    neighbour_window = Window.partitionBy("slice", "turn", "brand").orderBy(
        "grams", "title_key"
    )
    title_struct = struct("title_key", "grams")
    score_exprs = ", ".join(
        f"struct({_jaccard('grams', f'{side}.grams')} AS similarity, {side}.title_key AS match_key)"
        for side in ("before", "after")
    )
    return (
        partitioned.withColumn("before", lag(title_struct).over(neighbour_window))
        .withColumn("after", lead(title_struct).over(neighbour_window))
        .groupBy(*keys.columns)
        .agg(expr(f"max(greatest({score_exprs})) AS nearest"))
        .select(*keys.columns, "nearest.match_key", "nearest.similarity")
    )


def _find_candidate_pairs(titles: DataFrame, threshold: float) -> DataFrame:
    """Return the ``id``, ``other_id`` pairs that may meet the first title's cutoff (``bar``)."""

    def explode_prefixes(cutoff: str) -> DataFrame:
        prefix_length = f"greatest(int(size - ceil(({cutoff}) * size)) + 1, 0)"
        prefix = f"posexplode(slice(grams, 1, {prefix_length})) AS (place, gram)"
        return titles.selectExpr("id", "size", "bar", *_FINGERPRINT, prefix)

    renames = {
        name: f"other_{name}" for name in ["id", "size", "bar", "place", *_FINGERPRINT]
    }
    prefix_index = explode_prefixes(f"{threshold} - {_EPSILON}").withColumnsRenamed(
        renames
    )
    min_overlap = "bar / (1 + bar) * (size + other_size)"
    hamming_distance = " + ".join(
        f"bit_count({name} ^ other_{name})" for name in _FINGERPRINT
    )
    return (
        explode_prefixes("bar")
        .join(prefix_index.hint("merge"), "gram")
        .where(f"least(size - place, other_size - other_place) >= {min_overlap}")
        .where(
            f"{hamming_distance} <= size + other_size - 2 * {min_overlap} AND id != other_id"
        )
        .select("id", "other_id")
        .distinct()
    )
