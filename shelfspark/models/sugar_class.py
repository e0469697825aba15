"""Predict a title's sugar class with a classifier trained on manually reviewed labels.

The keyword rule's output is an input feature, so the model only has to learn where it is wrong.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_repeat,
    col,
    concat,
    element_at,
    expr,
    flatten,
    lit,
    lower,
)

from shelfspark.functions.text import normalise
from shelfspark.functions.titles import DEFAULT_RULES
from shelfspark.functions.wording import unigrams_and_bigrams, words
from shelfspark.models.token_classifier import TokenClassifier

SUGAR_CLASSES = ["full", "zero", "diet"]
# Weight of a unigram relative to a bigram, so that words are learnt independently of their context.
WORD_WEIGHT = 3


def _with_tokens(titles: DataFrame) -> DataFrame:
    repeated_unigrams = flatten(array_repeat(array_distinct("tokens"), WORD_WEIGHT - 1))
    rule_tokens = array_repeat(expr("'rule:' || rule_class"), WORD_WEIGHT)
    return (
        titles.withColumn("rule_class", DEFAULT_RULES.sugar_class.label(lower("title")))
        .withColumn("tokens", words(normalise("title")))
        .withColumn(
            "tokens",
            concat(unigrams_and_bigrams("tokens"), repeated_unigrams, rule_tokens),
        )
    )


def train_sugar_class(labels: DataFrame) -> TokenClassifier | None:
    """Fit a model predicting ``checked_class`` from ``title``. Return None if no label is valid."""
    labelled = _with_tokens(labels.where(col("checked_class").isin(SUGAR_CLASSES)))
    label = array_position(lit(SUGAR_CLASSES), col("checked_class")) - 1
    return TokenClassifier.fit(labelled.withColumn("label", label))


def predict_sugar_class(model: TokenClassifier | None, titles: DataFrame) -> DataFrame:
    """Add ``rule_class`` and ``predicted_class``, falling back to the rule if there is no model."""
    df = _with_tokens(titles)
    prediction = col("rule_class")
    if model:
        df = model.with_probabilities(df)
        argmax = expr("int(array_position(probabilities, array_max(probabilities)))")
        prediction = element_at(lit(SUGAR_CLASSES), argmax)
    return df.select(*titles.columns, "rule_class", prediction.alias("predicted_class"))
