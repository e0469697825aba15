"""Queries for product matching, model training and forecasting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_timestamp

from shelfspark.models import articles, distributions, forecasts, keywords, regression
from shelfspark.models.sugar_class import predict_sugar_class, train_sugar_class
from shelfspark.models.title_match import predict_title_match, train_title_match
from shelfspark.operators import competition, identity, similarity
from shelfspark.sources.tables import read_for_parsing, read_history
from shelfspark.sources.workspace import new_workspace_path

# Labels at or after this timestamp are held out to evaluate models on unseen titles.
HOLDOUT_FROM = "2026-05-18T00:00:00Z"


def _read_labels(
    spark: SparkSession, data_dir: str, table: str, holdout_from: str
) -> DataFrame:
    is_holdout = col("labelled_at") >= to_timestamp(lit(holdout_from))
    return read_for_parsing(spark, data_dir, table).withColumn("is_holdout", is_holdout)


def learn_sugar_class(
    spark: SparkSession,
    data_dir: str,
    model_path: str = "",
    holdout_from: str = HOLDOUT_FROM,
) -> DataFrame:
    """Train and save a sugar classifier, and return the predicted and rule-based classes."""
    labels = _read_labels(spark, data_dir, "title_labels", holdout_from)
    model = train_sugar_class(labels.where("NOT is_holdout"))
    if model:
        model.save(model_path or new_workspace_path(spark, "sugar-class-model"))
    predictions = predict_sugar_class(model, labels)
    return predictions.select("label_id", "is_holdout", "rule_class", "predicted_class")


def learn_title_match(
    spark: SparkSession,
    data_dir: str,
    model_path: str = "",
    holdout_from: str = HOLDOUT_FROM,
) -> DataFrame:
    """Train and save a title-matching model, and score every labelled pair."""
    labels = _read_labels(spark, data_dir, "match_labels", holdout_from)
    model = train_title_match(labels.where("NOT is_holdout"))
    if model:
        model.save(model_path or new_workspace_path(spark, "title-match-model"))
    predictions = predict_title_match(model, labels)
    return predictions.select("pair_id", "is_holdout", "match_score", "predicted_same")


def master_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each product to a cross-retailer article with a canonical title, size and unit count."""
    match_labels = read_for_parsing(spark, data_dir, "match_labels")
    return articles.build_master_catalog(read_history(spark, data_dir), match_labels)


def discover_title_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sugar, size and flavour terms in titles that the keyword rules do not cover."""
    title_labels = read_for_parsing(spark, data_dir, "title_labels")
    return keywords.discover_title_keywords(read_history(spark, data_dir), title_labels)


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components by shared titles and product URLs."""
    return identity.product_identity_groups(read_history(spark, data_dir))


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each title's nearest neighbour within its brand, subject to a similarity threshold."""
    return similarity.similar_titles(read_history(spark, data_dir))


def retailer_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each retailer's price level (base 100), controlling for assortment differences."""
    offers = competition.cross_retailer_comparison(read_history(spark, data_dir))
    return regression.retailer_price_levels(offers)


def hedonic_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sugar, size, container, multipack and flavour effects on unit price per market."""
    return regression.hedonic_prices(read_history(spark, data_dir))


def price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product to a value, mainstream or premium tier within its format."""
    return distributions.price_tiers(read_history(spark, data_dir))


def spread_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each format's sugar spread."""
    return distributions.spread_intervals(read_history(spark, data_dir))


def forecast_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast shelf prices for the last week of the history from the preceding days."""
    return forecasts.forecast_prices(read_history(spark, data_dir))


def forecast_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's promotion probability for the history's last week from prior weeks."""
    return forecasts.forecast_promotions(read_history(spark, data_dir))
