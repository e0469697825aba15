"""Predefined queries that run each corpus operator over a directory of tables.

They read ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding, label). Queries that train on
labels hold out 20% of the ids, flagged as ``held_out``, so that accuracy can be measured.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfspark.llm.corpus import held_out
from shelfspark.llm.cross_entropy import cross_entropy_difference
from shelfspark.llm.decontamination import summarise_contamination
from shelfspark.llm.embeddings import embedding_near_duplicates
from shelfspark.llm.jaccard import jaccard_join
from shelfspark.llm.language import train_language_filters
from shelfspark.llm.mixing import plan_mix, assign_cyclic_weights
from shelfspark.llm.quality import train_quality_model
from shelfspark.llm.sharding import assign_shards
from shelfspark.llm.token_files import token_checksums, write_token_files
from shelfspark.llm.tokenizing import Encoding
from shelfspark.llm.toxicity import train_toxicity_model
from shelfspark.sources.tables import table_path
from shelfspark.sources.workspace import new_workspace_path

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5
TOKENIZER, END_ID = "word_bpe_49k.json", 2
SHARDS = 64
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_REPEATS = 2


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained using only the positive labels."""
    docs = read(spark, data_dir, "documents")
    model = train_quality_model(docs, _read_trusted_labels(spark, data_dir))
    scored = _select_document_result(docs, model.score("text").alias("score"))
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group."""
    return jaccard_join(read(spark, data_dir, "documents"), count_links=False)


def token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, and read back each document's location and checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    path = new_workspace_path(spark, "tokens")
    encoding = Encoding(tokenizer_file, END_ID, by_word=True)
    write_token_files(read(spark, data_dir, "documents"), path, encoding)
    return token_checksums(spark, path)


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with their slot and shard assignments."""
    return assign_shards(read(spark, data_dir, "documents"), SHARDS)


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by the cross-entropy difference between trusted and corpus models."""
    return cross_entropy_difference(
        read(spark, data_dir, "documents"), _read_trusted_labels(spark, data_dir)
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label and flag the one kept from each group."""
    return embedding_near_duplicates(read(spark, data_dir, "embeddings"))


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and n-gram coverage score."""
    docs = read(spark, data_dir, "documents")
    filters = train_language_filters(docs.where(~held_out()))
    predictions = _select_document_result(docs, filters.identify("text").alias("found"))
    return predictions.select("doc_id", "held_out", "found.*")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and the character offsets of its toxic spans."""
    docs = read(spark, data_dir, "documents")
    model = train_toxicity_model(
        docs, read(spark, data_dir, "labels").where(~held_out())
    )
    predicted = (col("tagged.score") >= MIN_TOXICITY).cast("int").alias("predicted")
    return _select_document_result(docs, model.tag("text").alias("tagged")).select(
        "doc_id",
        "held_out",
        "tagged.score",
        predicted,
        "tagged.toxic_tokens",
        "tagged.spans",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched item count and longest overlap."""
    return summarise_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the corpus size."""
    docs = read(spark, data_dir, "documents")
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_REPEATS
    )


def _read_trusted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "labels").where(~held_out() & (col("quality") == 1))


def _select_document_result(docs: DataFrame, result: Column) -> DataFrame:
    return docs.select("doc_id", held_out().alias("held_out"), result)
