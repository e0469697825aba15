"""Read the input tables, each ``<base_dir>/<name>.parquet``, with their declared schemas."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from shelfspark.operators.placement import estimate_num_partitions
from shelfspark.sources.schemas import INPUT_SCHEMAS, validate_schema
from shelfspark.sources.versions import VersionLog


class Catalog(NamedTuple):
    """Manually maintained reference tables that determine which product cards become records."""

    retailers: DataFrame
    allowed_brands: DataFrame


def table_path(base_dir: str, name: str) -> str:
    """Return an input table's path: a Parquet file, a Parquet directory or a versioned table."""
    return f"{base_dir}/{name}.parquet"


def _resolve_data_paths(spark: SparkSession, base_dir: str, name: str) -> list[str]:
    path = table_path(base_dir, name)
    log = VersionLog(spark, path)
    return (
        [f"{path}/{folder}" for folder in log.latest().folders]
        if log.numbers()
        else [path]
    )


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read zero or more Parquet paths. The schema is not inferred, so no file is opened yet."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_dataframe(spark, schema)
    )


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read an input table, using the latest version if it is versioned."""
    return read_parquet(
        spark, _resolve_data_paths(spark, base_dir, name), INPUT_SCHEMAS[name]
    )


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, base_dir, name) for name in names]


def read_validated_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read an input table after validating its stored column names and types."""
    paths = _resolve_data_paths(spark, base_dir, name)
    if paths:
        validate_schema(spark.read.parquet(paths[0]).schema, INPUT_SCHEMAS[name])
    return read_parquet(spark, paths, INPUT_SCHEMAS[name])


def read_for_parsing(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read an input table for expensive per-row work, repartitioning if needed to use all cores."""
    return repartition_small_scan(read_table(spark, base_dir, name))


def read_with_small_splits(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read an input table with splits sized by row count, as far as its row groups allow.

    Split sizing is a session-level setting, so the table is read in a copy of the caller's session.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    num_partitions = estimate_num_partitions(
        spark, read_table(spark, base_dir, name).count()
    )
    session.conf.set("spark.sql.files.minPartitionNum", num_partitions)
    return read_table(session, base_dir, name)


def read_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the ``price_history`` input table."""
    return read_table(spark, base_dir, "price_history")


def read_catalog(spark: SparkSession, base_dir: str) -> Catalog:
    """Read the retailers and their brand allowlists."""
    return Catalog(*read_tables(spark, base_dir, *Catalog._fields))


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan by its first column if it would leave at least half of the cores idle.

    A large input has enough splits and is not shuffled. In a smaller input with large row groups,
    most splits are empty, which can only be detected by counting the splits that contain rows.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    num_splits = scan_df.rdd.getNumPartitions()
    if num_cores / 2 < num_splits <= num_cores * 2:
        num_splits = scan_df.select(spark_partition_id()).distinct().count()
    return (
        scan_df.repartition(num_cores, scan_df.columns[0])
        if num_splits <= num_cores / 2
        else scan_df
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to a schema by name, filling missing ones with null and dropping extra ones."""
    input_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f'`{field.name}`' if field.name in input_cols else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return conform_to_schema(spark.range(0).select(), schema).limit(0)
