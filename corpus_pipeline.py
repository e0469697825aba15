"""Five-stage pipeline that turns raw documents into a sharded training corpus.

Each stage consumes the previous stage's output. All but the last preserve the input schema,
including any extra columns, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.llm.corpus import stage_to_disk
from shelfspark.llm.decontamination import decontaminate
from shelfspark.llm.jaccard import drop_near_duplicates
from shelfspark.llm.language import keep_known_languages, train_language_filters
from shelfspark.llm.mixing import mix_documents, assign_cyclic_weights
from shelfspark.llm.queries import MAX_REPEATS, MIX_BUDGET, SHARDS, SOURCE_WEIGHTS, read
from shelfspark.llm.sharding import assign_shards


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text is null, contains no letters, or matches no corpus language.

    Language filters are trained on the labelled rows and applied to all rows, labelled or not.
    If no row has a language label, every text containing a letter is kept.
    """
    return keep_known_languages(docs, train_language_filters(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by id and keep the smallest id in each near-duplicate cluster.

    Rows with a null id are dropped. Null and blank texts never count as near-duplicates.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop only the rows whose text contains a passage from the ``benchmark`` table."""
    return decontaminate(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole rows so that each source, including null, gets its target share of words."""
    return mix_documents(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_REPEATS
    )


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``slot`` and ``shard`` columns. All copies of a document go to the same shard."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result to shared Parquet."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_to_disk(stage(spark, docs, sf_dir), name)
    return docs
