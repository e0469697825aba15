"""Propose keywords missing from the title rules, for an analyst to review.

Each kind of keyword has its own heuristic, and none relies on a dictionary:

* A sugar keyword occurs in titles that are consistently labelled with one class that differs from
  the rule-based class. It is reported as a misspelling if it fuzzy-matches a better-supported word,
  and as an exception if it only contains a keyword as a substring, as "delight" does.
* A size keyword follows a number that the rules parse as neither a size nor a count.
* A flavour name appears in the same context as known flavours or at either end of a title, rarely
  co-occurs with a known flavour, and is preserved when a product's title is reworded.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    when,
    xxhash64,
)

from shelfspark.functions.text import contains_any, normalise
from shelfspark.functions.titles import (
    DEFAULT_RULES,
    PACK_NOTE_PATTERN,
    UNIT_COUNT_PATTERN,
    UNIT_SIZE_PATTERN,
    TitleRules,
)
from shelfspark.functions.wording import unigrams_and_bigrams, deletion_hashes, words
from shelfspark.models.sugar_class import SUGAR_CLASSES
from shelfspark.operators.relational import (
    repartition_across_cores,
    first_per_group,
    null_safe_join,
    scalar_aggregate,
    union_all,
)
from shelfspark.operators.snapshot import ok_rows
from shelfspark.sources.schemas import PRODUCT_KEY
from shelfspark.sources.workspace import materialize

MIN_TITLES = 3
MIN_SUGAR_CONFIDENCE = 0.8
MIN_FLAVOUR_CONFIDENCE = 0.5
# A word is not a flavour if it co-occurs with known flavours above this fraction of the base rate.
MIN_COOCCURRENCE_RATE = 0.25
# A word is a rewording term if at least this share of the retitled products that use it also have
# a title without it.
MIN_WORDING_SHARE = 0.2
PROPOSAL = ["kind", "keyword", "suggestion", "titles", "confidence"]
# Exploded word rows reference their title by hash to avoid copying a long title for every word.
_EXAMPLE = "min(title_hash) AS example"


def discover_title_keywords(
    history: DataFrame, title_labels: DataFrame, rules: TitleRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per proposed keyword with its kind, suggested meaning and title support."""
    observations = ok_rows(history).where("title IS NOT NULL")
    product_titles = materialize(observations.select(*PRODUCT_KEY, "title").distinct())
    titles = materialize(
        repartition_across_cores(
            product_titles.select("title").distinct(), "title"
        ).withColumns({"text": normalise("title"), "title_hash": xxhash64("title")})
    )
    sugar_proposals = materialize(_propose_sugar_keywords(title_labels, rules))
    known_terms = (
        sugar_proposals.where("kind = 'sugar'")
        .select("keyword")
        .union(observations.select("brand"))
        .distinct()
    )
    known_words = known_terms.select(explode(words(normalise("keyword"))))
    stop_words = _find_rewording_terms(product_titles).union(known_words)
    proposal_dfs = [
        sugar_proposals,
        _propose_size_keywords(titles),
        _find_flavour_candidates(titles, stop_words, rules),
    ]
    proposals = union_all([df.select(*PROPOSAL, "example") for df in proposal_dfs])
    examples = titles.select("title").union(title_labels.select("title")).distinct()
    return proposals.join(examples, expr("example = xxhash64(title)")).selectExpr(
        *PROPOSAL, "title AS example_title"
    )


def _drop_overlapping_proposals(
    proposals: DataFrame, occurrences: DataFrame, score_expr: str
) -> DataFrame:
    """Keep the proposals that score highest in at least ``MIN_TITLES`` titles containing them."""
    scored = null_safe_join(occurrences.select("id", "keyword"), proposals, ["keyword"])
    top_per_title = first_per_group(
        scored, ["id"], [expr(score_expr).desc(), "keyword"]
    )
    top_keywords = (
        top_per_title.groupBy("keyword").count().where(f"count >= {MIN_TITLES}")
    )
    return proposals.join(top_keywords, "keyword", "semi")


def _aggregate_title_labels(labels: DataFrame, rules: TitleRules) -> DataFrame:
    """Deduplicate labelled titles, suggesting the majority label where the rule disagrees."""
    votes = (
        labels.where(col("checked_class").isin(SUGAR_CLASSES))
        .groupBy(normalise("title").alias("text"), "checked_class")
        .agg(count("*").alias("votes"), F.min(xxhash64("title")).alias("title_hash"))
        .withColumn("is_ruled", col("checked_class") == rules.sugar_class.label("text"))
    )
    order = [desc("votes"), desc("is_ruled"), "checked_class"]
    return first_per_group(votes, ["text"], order).select(
        "title_hash",
        words("text").alias("words"),
        expr("if(is_ruled, NULL, checked_class) AS suggestion"),
    )


def _propose_sugar_keywords(labels: DataFrame, rules: TitleRules) -> DataFrame:
    """Find n-grams whose titles are corrected to one class too consistently to be label noise.

    To account for multiple testing, the likelihood ratio must be at least the number of titles.
    """
    titles = materialize(_aggregate_title_labels(labels, rules))
    num_titles = titles.count()
    occurrences = titles.withColumns(
        {"id": col("title_hash"), "keyword": explode(unigrams_and_bigrams("words"))}
    )
    corrected = occurrences.where("suggestion IS NOT NULL")
    background_rate = f"((count - titles + 1) / ({num_titles} - labelled + 2))"
    log_likelihood_ratio = f"""titles * ln(confidence / {background_rate})
        + coalesce((labelled - titles) * ln((1 - confidence) / (1 - {background_rate})), 0)"""
    proposals = materialize(
        corrected.groupBy("keyword", "suggestion")
        .agg(count("*").alias("titles"), expr(_EXAMPLE))
        .join(
            occurrences.groupBy("keyword").agg(count("*").alias("labelled")), "keyword"
        )
        .join(titles.groupBy("suggestion").count(), "suggestion")
        .withColumn("confidence", expr("titles / labelled"))
        .where(f"titles >= {MIN_TITLES} AND confidence >= {MIN_SUGAR_CONFIDENCE}")
        .where(
            f"confidence > {background_rate} AND {log_likelihood_ratio} >= ln({num_titles})"
        )
    )
    # The rule can only misclassify a default-class title by matching a keyword inside another word.
    is_default = col("suggestion") == rules.sugar_class.default
    contains_keyword = contains_any("keyword", rules.sugar_class.keywords)
    proposals = proposals.where(~is_default | contains_keyword)
    # Boost bigrams: they make safer rules than a constituent word that is barely more frequent.
    score_expr = "titles * if(contains(keyword, ' '), 1.1, 1)"
    proposals = materialize(
        _drop_overlapping_proposals(proposals, corrected, score_expr)
    )
    kind = when(is_default, "exception").when(col("is_misspelt"), "misspelling")
    return proposals.join(
        _find_misspelt_proposals(proposals, rules), "keyword", "left"
    ).withColumn("kind", kind.otherwise("sugar"))


def _find_misspelt_proposals(proposals: DataFrame, rules: TitleRules) -> DataFrame:
    """Find proposals with a likely typo of a word in the rules or a far more frequent proposal."""
    rule_words = explode(lit(" ".join(rules.sugar_class.keywords).split())).alias(
        "word"
    )
    rule_words = proposals.sparkSession.range(1).select(
        rule_words, lit(float("inf")).alias("titles")
    )
    word_hashes = (
        proposals.select(
            "keyword", "titles", explode(split("keyword", " ")).alias("word")
        )
        .unionByName(rule_words, allowMissingColumns=True)
        .withColumn("stem", explode(deletion_hashes(col("word"))))
    )
    canonical_words = word_hashes.groupBy("stem").agg(
        expr("max(struct(titles, word)) AS best")
    )
    typos = word_hashes.join(canonical_words, "stem").where(
        "word != best.word AND best.titles >= 5 * titles"
    )
    return typos.selectExpr("keyword", "true AS is_misspelt").distinct()


def _propose_size_keywords(titles: DataFrame) -> DataFrame:
    """Propose words that follow an unparsed number as unit count or unit size keywords.

    A word that rarely follows a title's only number is classified as a count, any other as a size.
    The confidence is the share of its titles in which the rules parse no count or no size,
    respectively.
    """
    unparsed_text = regexp_replace(
        "text", f"{UNIT_COUNT_PATTERN}|{UNIT_SIZE_PATTERN}", "#"
    )
    number_suffixes = regexp_extract_all("unread", lit(r"[0-9] ?(-?[\p{L}×]+)"), 1)
    flags = {
        "alone": regexp_count("unread", lit("#|[0-9][0-9.,]*")) == 1,
        "uncounted": ~col("text").rlike(UNIT_COUNT_PATTERN),
        "unsized": ~col("text").rlike(UNIT_SIZE_PATTERN),
    }
    return (
        titles.withColumn("unread", unparsed_text)
        .withColumns({name: condition.cast("int") for name, condition in flags.items()})
        .withColumn("keyword", explode(array_distinct(number_suffixes)))
        .groupBy("keyword")
        .agg(
            count("*").alias("titles"),
            expr(_EXAMPLE),
            *(avg(n).alias(n) for n in flags),
        )
        .where(f"titles >= {MIN_TITLES}")
        .selectExpr(
            "'size' AS kind",
            "*",
            "if(alone < 0.1, 'unit count', 'unit size') AS suggestion",
            "if(alone < 0.1, uncounted, unsized) AS confidence",
        )
    )


def _find_rewording_terms(product_titles: DataFrame) -> DataFrame:
    """Find words that vary between titles of the same product and so cannot be flavour names."""
    title_counts = product_titles.groupBy(*PRODUCT_KEY).agg(
        count("*").alias("all_titles")
    )
    return (
        null_safe_join(
            product_titles, title_counts.where("all_titles > 1"), PRODUCT_KEY
        )
        .withColumn("word", explode(array_distinct(words(normalise("title")))))
        .groupBy(*PRODUCT_KEY, "all_titles", "word")
        .count()
        .groupBy("word")
        .agg(expr("avg(int(count < all_titles)) AS passing"))
        .where(f"passing >= {MIN_WORDING_SHARE}")
        .select("word")
    )


def _classify_word_roles(
    occurrences: DataFrame, stop_words: DataFrame, rules: TitleRules
) -> DataFrame:
    """Return each word's ``role`` relative to known flavours, with two flags.

    ``ruled`` marks words covered by the title rules. ``known`` marks those, plus stop words and
    words that often co-occur with a known flavour.
    """
    base_rate = scalar_aggregate(occurrences.where("place = 0"), avg("has_flavour"))
    keywords = [
        *rules.sugar_class.keywords,
        *rules.variant.keywords,
        *rules.caffeine_free,
    ]
    is_rule_word = col("word").isin(
        *" ".join(keywords).split(), rules.variant.default.lower()
    )
    is_rule_word |= contains_any("word", rules.flavours + rules.container.keywords)
    return (
        occurrences.groupBy("word")
        .agg(
            avg("has_flavour").alias("rate"),
            bool_or(col("next").isin(*rules.flavours)).alias("leads"),
            bool_or(col("previous").isin(*rules.flavours)).alias("follows"),
        )
        .withColumn("companion", col("rate") > MIN_COOCCURRENCE_RATE * base_rate)
        .join(
            stop_words.selectExpr("word", "true AS explained").distinct(),
            "word",
            "left",
        )
        .withColumn("ruled", is_rule_word)
        .withColumn("known", expr("companion OR explained IS NOT NULL OR ruled"))
        .select(
            "word",
            "known",
            "ruled",
            struct("companion", "leads", "follows").alias("role"),
        )
    )


def _find_flavour_candidates(
    titles: DataFrame, stop_words: DataFrame, rules: TitleRules
) -> DataFrame:
    """Propose flavour names from maximal spans of unknown words, of any length and position."""
    has_flavour = arrays_overlap("words", lit(list(rules.flavours)))
    occurrences = materialize(
        titles.withColumn(
            "words", words(regexp_replace("text", PACK_NOTE_PATTERN, " "))
        )
        .withColumn("has_flavour", has_flavour.cast("int"))
        .selectExpr(
            "title_hash", "has_flavour", "words", "posexplode(words) AS (place, word)"
        )
        .selectExpr(
            "*", "get(words, place - 1) AS previous", "get(words, place + 1) AS next"
        )
        .drop("words")
    )
    title_window = Window.partitionBy("title_hash").orderBy("place")
    in_flavour_position = """CASE WHEN before IS NULL THEN after.companion WHEN after IS NULL
        THEN before.companion ELSE before.leads AND after.follows END"""
    # A rule keyword between two unknown words is part of the same name, as in "Sub-Zero Mint".
    between_unknowns = ~lag("known", 1, True).over(title_window) & ~lead(
        "known", 1, True
    ).over(title_window)
    spans = materialize(
        null_safe_join(
            occurrences, _classify_word_roles(occurrences, stop_words, rules), ["word"]
        )
        .withColumn("known", col("known") & ~(col("ruled") & between_unknowns))
        .withColumns(
            {
                "run": count_if("known").over(title_window),
                "before": lag("role").over(title_window),
                "after": lead("role").over(title_window),
            }
        )
        .where("NOT known")
        .groupBy("title_hash", "run")
        .agg(
            expr("listagg(word, ' ') WITHIN GROUP (ORDER BY place) AS keyword"),
            min_by("before", "place").alias("before"),
            max_by("after", "place").alias("after"),
        )
        .selectExpr("title_hash", "keyword", f"{in_flavour_position} AS is_placed")
    )
    return (
        spans.groupBy("keyword")
        .agg(
            expr("count_if(is_placed) AS titles"),
            expr("count_if(is_placed) / count(*) AS confidence"),
            expr(_EXAMPLE),
        )
        .where(f"titles >= {MIN_TITLES} AND confidence >= {MIN_FLAVOUR_CONFIDENCE}")
        .selectExpr("'flavour' AS kind", "'flavoured' AS suggestion", "*")
    )
