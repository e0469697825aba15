"""Resolve all retailers' products into one master catalog of articles.

Each title is normalised to a canonical form, and products that share a form are one article, which
avoids pairwise comparisons. Normalisation has four steps:

1. Correct misspellings to a much more frequent word one edit away, unless a brand name or the
   labelled pairs show that the word is valid.
2. Parse sizes and unit counts, regardless of unit or wording.
3. Remove stopwords: words that do not affect whether labelled pairs match.
4. Replace synonyms learned from the labelled pairs with one canonical phrase.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    get,
    isnull,
    length,
    lit,
    md5,
    regexp_extract_all,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from shelfspark.functions.text import normalise
from shelfspark.functions.wording import (
    size_ml,
    deletion_hashes,
    parse_unit_count,
    words,
)
from shelfspark.models.title_match import with_word_differences
from shelfspark.operators.components import connected_components
from shelfspark.operators.relational import (
    repartition_across_cores,
    first_per_group,
    null_safe_join,
    with_id,
)
from shelfspark.operators.snapshot import ok_rows
from shelfspark.sources.schemas import PRODUCT_KEY
from shelfspark.sources.workspace import materialize

# A word is a misspelling if a similar word is this many times more frequent. Substitutions often
# give another valid word, so they need a higher ratio than deletions, insertions or transpositions.
MIN_TYPO_RATIO = 5
MIN_REPLACEMENT_RATIO = 10
# Minimum number of labelled pairs, and match rate among them, to ignore a word difference.
MIN_PAIRS = 2
MIN_SAME_SHARE = 0.8
SAME_PACK = "a.size_ml <=> b.size_ml AND a.units = b.units"


def build_master_catalog(history: DataFrame, match_labels: DataFrame) -> DataFrame:
    """Return one row per product, with its article id, canonical title, unit size and unit count.

    Products are matched on their latest non-null title, and one that never had a title becomes its
    own article. The canonical title is the most frequent title among the article's products.
    """
    last_seen = (
        ok_rows(history)
        .groupBy(*PRODUCT_KEY, "title")
        .agg(F.max("scraped_at").alias("at"))
    )
    latest = first_per_group(
        last_seen, PRODUCT_KEY, [isnull("title"), desc("at"), "title"]
    )
    products = materialize(latest.drop("at"))
    titles = products.select("title").dropna().distinct()
    article_ids = assign_article_ids(
        titles, match_labels, ok_rows(history).select("brand").distinct()
    )
    fallback_id = md5(to_json(array(*PRODUCT_KEY)))
    resolved_products = materialize(
        null_safe_join(products, article_ids, ["title"], "left").withColumn(
            "article_id", coalesce("article_id", fallback_id)
        )
    )
    title_counts = resolved_products.groupBy("article_id", "title").count()
    title_order = [
        desc("count"),
        expr("title = upper(title)"),
        length("title"),
        "title",
    ]
    canonical_titles = first_per_group(title_counts, ["article_id"], title_order)
    articles = (
        resolved_products.groupBy("article_id")
        .agg(
            count("*").alias("article_products"),
            count_distinct("retailer").alias("article_retailers"),
        )
        .join(
            canonical_titles.selectExpr("article_id", "title AS canonical_title"),
            "article_id",
        )
    )
    return null_safe_join(resolved_products, articles, ["article_id"]).select(
        *PRODUCT_KEY,
        "title",
        "article_id",
        "canonical_title",
        "size_ml",
        "unit_count",
        "article_products",
        "article_retailers",
    )


def assign_article_ids(
    titles: DataFrame, match_labels: DataFrame, brands: DataFrame | None = None
) -> DataFrame:
    """Add ``size_ml``, ``unit_count`` and ``article_id`` (canonical form hash) to unique titles."""
    labelled_pairs = materialize(
        with_word_differences(match_labels.where("same_item IS NOT NULL"))
    )
    valid_words = _find_valid_words(labelled_pairs)
    if brands is not None:
        valid_words = valid_words.union(
            brands.select(explode(words(normalise("brand"))))
        )
    differences = _labelled_word_differences(labelled_pairs)
    stopword_rules = materialize(_learn_stopword_rules(differences))
    parsed = materialize(
        _correct_spelling(titles, valid_words).select(
            "id",
            "title",
            array_distinct(words("text")).alias("words"),
            size_ml("text").alias("size_ml"),
            parse_unit_count("text").alias("unit_count"),
        )
    )
    cleaned = _apply_rewrite_rules(parsed, stopword_rules)
    canonical = _apply_rewrite_rules(
        materialize(cleaned), _learn_synonym_rules(differences, stopword_rules)
    )
    article_id = when(
        size("words") > 0, md5(to_json(struct("words", "size_ml", "unit_count")))
    )
    return canonical.select(
        "title", "size_ml", "unit_count", article_id.alias("article_id")
    )


def _find_valid_words(labelled_pairs: DataFrame) -> DataFrame:
    """Return the words that labelled pairs show to be valid more often than misspelt.

    A word counts as valid when both titles contain it, or when it and a similar spelling are all
    that distinguishes two different items. It counts as misspelt when a similar spelling replaces
    it in a matching pair.
    """
    only_spelling_differs = f"{SAME_PACK} AND size(only_a) + size(only_b) = 0"
    shared_votes = labelled_pairs.selectExpr(
        "explode(array_intersect(a.words, b.words)) AS word", "1 AS vote"
    )
    variant_votes = labelled_pairs.selectExpr(
        "explode(array_distinct(slips))",
        f"if(same_item, -1, int({only_spelling_differs}))",
    )
    votes = (
        shared_votes.union(variant_votes)
        .groupBy("word")
        .agg(F.sum("vote").alias("votes"))
    )
    return votes.where("votes > 0").select("word")


def _correct_spelling(titles: DataFrame, valid_words: DataFrame) -> DataFrame:
    """Add an ``id`` and ``text``: the normalised title with its misspellings corrected.

    Only the most frequent word per deletion hash is kept, so a rare word joins to just one
    candidate per hash.
    """
    tokens = regexp_extract_all(normalise("title"), lit(r"\p{L}+|\P{L}+"), 0)
    titles = with_id(
        repartition_across_cores(titles, "title").withColumn("pieces", tokens)
    )
    title_words = titles.selectExpr("id", "explode(array_distinct(pieces)) AS word")
    word_counts = (
        title_words.where("length(word) > 2")
        .groupBy("word")
        .agg(count("*").alias("titles"))
    )
    # Deletion rows reference their word by hash, to avoid copying a long word once per letter.
    word_counts = materialize(word_counts.withColumn("key", xxhash64("word")))
    spelling_fields = (
        "length(word) AS length, xxhash64(sort_array(split(word, ''))) AS letters"
    )

    def explode_deletions(df: DataFrame) -> DataFrame:
        word_stats = df.selectExpr(
            "word", f"struct(titles, key, {spelling_fields}) AS own"
        )
        return word_stats.select(
            "own", explode(deletion_hashes(col("word"))).alias("stem")
        )

    most_frequent = (
        explode_deletions(word_counts).groupBy("stem").agg(F.max("own").alias("common"))
    )
    is_substitution = "own.length = common.length AND own.letters != common.letters"
    min_ratio = f"if({is_substitution}, {MIN_REPLACEMENT_RATIO}, {MIN_TYPO_RATIO})"
    corrections = (
        explode_deletions(word_counts.join(valid_words, "word", "anti"))
        .join(most_frequent, "stem")
        .where(f"common.titles >= {min_ratio} * own.titles")
        .groupBy("own.key")
        .agg(expr("max(common).key AS correct_key"))
        .join(word_counts, "key")
        .join(
            word_counts.selectExpr("key AS correct_key", "word AS correct"),
            "correct_key",
        )
        .select("word", "correct")
    )
    fixes = null_safe_join(title_words, corrections, ["word"]).groupBy("id")
    fixes = fixes.agg(
        expr("map_from_entries(collect_list(struct(word, correct))) AS fixes")
    )
    text_expr = "array_join(transform(pieces, p -> coalesce(try_element_at(fixes, p), p)), '') AS text"
    return titles.join(fixes, "id", "left").selectExpr("id", "title", text_expr)


def _labelled_word_differences(labelled_pairs: DataFrame) -> DataFrame:
    """Count pairs and matches per word difference, among pairs of equal size and unit count."""
    return materialize(
        labelled_pairs.where(SAME_PACK)
        .groupBy(expr("sort_array(array(only_a, only_b)) AS sides"))
        .agg(count("*").alias("pairs"), count_if("same_item").alias("same"))
    )


def _filter_ignorable_differences(differences: DataFrame, key: str) -> DataFrame:
    match_counts = differences.groupBy(key).agg(
        F.sum("pairs").alias("pairs"), F.sum("same").alias("same")
    )
    return match_counts.where(
        f"pairs >= {MIN_PAIRS} AND same >= {MIN_SAME_SHARE} * pairs"
    )


def _learn_stopword_rules(differences: DataFrame) -> DataFrame:
    """Learn rules that remove words whose presence in only one title does not prevent a match."""
    additions = differences.where("size(sides[0]) = 0").selectExpr(
        "*", "explode(sides[1]) AS word"
    )
    return _filter_ignorable_differences(additions, "word").selectExpr(
        "array(word) AS old", "CAST(array() AS array<string>) AS new"
    )


def _learn_synonym_rules(
    differences: DataFrame, stopword_rules: DataFrame
) -> DataFrame:
    """Learn rules that replace each phrase with its lexicographically smallest synonym."""
    sides = differences.selectExpr("*", "explode(sides) AS words")
    phrase_pairs = (
        _apply_rewrite_rules(with_id(sides), stopword_rules)
        .groupBy("sides", "pairs", "same")
        .agg(expr("sort_array(collect_list(array_join(words, ' '))) AS swap"))
        .where("swap[0] != ''")
    )
    edges = _filter_ignorable_differences(phrase_pairs, "swap").selectExpr(
        "swap[0] AS node", "swap[1] AS other"
    )
    synonym_groups = materialize(connected_components(edges))
    canonical_phrases = synonym_groups.groupBy("component").agg(
        F.min("node").alias("least")
    )
    return synonym_groups.join(canonical_phrases, "component").selectExpr(
        "split(node, ' ') AS old", "split(least, ' ') AS new"
    )


def _apply_rewrite_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Replace a rule's ``old`` words with its ``new`` words where ``words`` contains all of them.

    A rule that matches a strict superset of another's words takes precedence, e.g. "caffeine free"
    over "free".
    """
    is_superset = "size(other.old) > size(rule.old) AND size(array_except(rule.old, other.old)) = 0"
    candidates = (
        df.select("id", explode("words").alias("word"))
        .join(rules.withColumn("word", get("old", 0)), "word")
        .groupBy("id")
        .agg(expr("collect_list(struct(old, new)) AS hits"))
    )
    rewritten_words = (
        "array_union(array_except(words, flatten(hits.old)), flatten(hits.new))"
    )
    return (
        df.join(candidates, "id", "left")
        .withColumn(
            "hits",
            expr("filter(hits, rule -> size(array_except(rule.old, words)) = 0)"),
        )
        .withColumn(
            "hits",
            expr(f"filter(hits, rule -> NOT exists(hits, other -> {is_superset}))"),
        )
        .withColumn("words", expr(f"sort_array(coalesce({rewritten_words}, words))"))
        .drop("hits")
    )
