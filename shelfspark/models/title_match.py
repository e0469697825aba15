"""Learn from manually labelled pairs whether two titles refer to the same drink and pack.

Features encode only the differences between the titles, so they are symmetric and case-insensitive.
The model learns which differences are irrelevant, such as an added or missing "classic".
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    concat,
    expr,
    flatten,
    get,
    lit,
    sort_array,
    struct,
    transform,
    upper,
)

from shelfspark.functions.text import normalise
from shelfspark.functions.wording import (
    size_ml,
    deletion_hashes,
    parse_unit_count,
    words,
)
from shelfspark.models.token_classifier import TokenClassifier


def _extract_title_features(title: str) -> Column:
    return struct(
        array_distinct(words(title)).alias("words"),
        size_ml(title).alias("size_ml"),
        parse_unit_count(title).alias("units"),
    )


def _extract_stems(side: str) -> Column:
    def build_hash_entries(word: Column) -> Column:
        source_fields = word.alias("word"), lit(side).alias("side")
        return transform(
            deletion_hashes(word), lambda h: struct(h.alias("stem"), *source_fields)
        )

    return flatten(transform(f"only_{side}", build_hash_entries))


def with_word_differences(pairs: DataFrame) -> DataFrame:
    """Add title features ``a`` and ``b``, and the words unique to each, ``only_a`` and ``only_b``.

    Words that look like misspellings of each other are moved from those arrays to ``slips``.
    """
    # Sorting by deletion hash (stem) makes a word adjacent to its misspelling in the other title.
    typos = """flatten(zip_with(stems, slice(stems, 2, size(stems)), (x, y) ->
        if(x.stem = y.stem AND x.side != y.side, array(x.word, y.word), array())))"""
    # Uppercase first so that "ß" and "SS" normalise to the same text.
    return (
        pairs.withColumns({side: normalise(upper(f"title_{side}")) for side in "ab"})
        .withColumns(
            {"a": _extract_title_features("a"), "b": _extract_title_features("b")}
        )
        .withColumn("only_a", expr("sort_array(array_except(a.words, b.words))"))
        .withColumn("only_b", expr("sort_array(array_except(b.words, a.words))"))
        .withColumn(
            "stems", sort_array(concat(_extract_stems("a"), _extract_stems("b")))
        )
        .withColumn("slips", expr(typos))
        .withColumns(
            {name: array_except(name, "slips") for name in ("only_a", "only_b")}
        )
        .drop("stems")
    )


def _with_tokens(pairs: DataFrame) -> DataFrame:
    """Add feature ``tokens``. Words only matter, and are only included, when the packs match."""
    pack_token = "'same size and count:' || to_json(array(a.size_ml = b.size_ml, a.units = b.units))"
    min_diff_token = (
        "'fewer own words:' || string(least(size(only_a), size(only_b), 2))"
    )
    max_diff_token = (
        "'more own words:' || string(least(greatest(size(only_a), size(only_b)), 2))"
    )
    substitution_token = "array_join(sort_array(array(array_join(only_a, ' '), array_join(only_b, ' '))), ' / ')"
    tokens = f"""CASE WHEN a.size_ml <=> b.size_ml AND a.units = b.units
        THEN concat(array('same pack', {min_diff_token}, {max_diff_token}, {substitution_token}), only_a, only_b)
        ELSE array('other pack', {pack_token}) END"""
    return with_word_differences(pairs).select(
        *pairs.columns, expr(tokens).alias("tokens")
    )


def train_title_match(labels: DataFrame) -> TokenClassifier | None:
    """Fit a model predicting ``same_item`` from two titles. Return None if no pair is labelled."""
    labelled = _with_tokens(labels.where("same_item IS NOT NULL"))
    return TokenClassifier.fit(labelled.withColumn("label", expr("int(same_item)")))


def predict_title_match(model: TokenClassifier | None, pairs: DataFrame) -> DataFrame:
    """Add ``match_score`` and ``predicted_same``. The score is 0 if there is no model."""
    df, score = pairs, lit(0.0)
    if model:
        df = model.with_probabilities(_with_tokens(pairs))
        score = get("probabilities", 1)
    scored = df.select(*pairs.columns, score.alias("match_score"))
    return scored.withColumn("predicted_same", expr("match_score >= 0.5"))
