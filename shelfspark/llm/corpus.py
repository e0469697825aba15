"""DataFrame transformations shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from shelfspark.operators.relational import (
    first_per_group,
    find_skewed_keys,
    with_row_number,
)
from shelfspark.sources.workspace import materialize, new_workspace_path

MAX_BROADCAST_ROWS = 2_000_000


def held_out() -> Column:
    """Return whether ``doc_id`` falls in the 20% test split. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per non-null id, keeping the row whose content sorts last.

    Duplicate detection shuffles only the ids. Full rows are shuffled only for duplicated ids.
    """
    df = df.where(col(id_col).isNotNull())
    duplicate_ids = find_skewed_keys(df, [id_col], limit=1)
    if duplicate_ids is None:
        return df
    wrapped = df.select(id_col, struct("*").alias("row"))
    order_by = [col("row")[content_col].desc_nulls_last(), to_json("row")]
    deduplicated = first_per_group(
        wrapped.join(duplicate_ids, id_col, "semi"), [id_col], order_by
    )
    return (
        wrapped.join(duplicate_ids, id_col, "anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def broadcast_if_small(df: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it has at most ``limit`` rows."""
    df = materialize(df)
    return broadcast(df) if df.count() <= limit else df


def stage_to_disk(df: DataFrame, purpose: str) -> DataFrame:
    """Stage wide rows as Parquet in the shared workspace so that later reads can prune columns."""
    spark = df.sparkSession
    path = new_workspace_path(spark, purpose)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def sample_per_label(labels: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` ids per label by lowest hash, returning ``doc_id`` and the label.

    Null ids, null labels and ids with conflicting labels are skipped.
    """
    valid_labels = materialize(
        labels.where(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(
            when(F.min(label_col) == F.max(label_col), F.min(label_col)).alias(
                label_col
            )
        )
        .dropna()
    )
    ranked = with_row_number(
        valid_labels, [label_col], [xxhash64(lit("sample"), "doc_id")]
    )
    return broadcast_if_small(
        ranked.where(col("position") <= limit).select("doc_id", label_col)
    )
