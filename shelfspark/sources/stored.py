"""Partitioned Parquet tables with atomic, versioned writes.

Overwriting Parquet in place loses data if the job fails midway, and a job cannot read the data it
is overwriting. Instead, every write goes to a new folder and is then committed to a ``VersionLog``.
Files are never modified or deleted, so earlier versions stay readable. A table supports only one
writer at a time.
"""

from collections import Counter
from collections.abc import Callable, Collection
from itertools import groupby
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    expr,
    input_file_name,
    lit,
    pmod,
    regexp_extract,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfspark.functions.times import utc_day
from shelfspark.operators.placement import ROWS_PER_TASK, split_scan_by_hash
from shelfspark.sources.schemas import HISTORY_SCHEMA
from shelfspark.sources.tables import conform_to_schema, read_parquet
from shelfspark.sources.versions import Version, VersionLog

RETAILER_BUCKETS = 16
MIN_MEAN_ROWS_PER_FILE = 5_000
MAX_SCAN_SPLITS = 8


class WriteTransaction(NamedTuple):
    """An idempotency key for a write: a writer ID and a sequence number, such as a batch ID."""

    writer: str
    number: int


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


class VersionedTable:
    """A table at ``path``, partitioned by the non-null date or numeric ``partition_expr``.

    By default, rows are rebalanced before a write, which coalesces small partitions and splits
    skewed ones. Set ``tiny_partitions`` for aggregate tables, where opening files dominates the
    cost, to distribute the partitions across all cores instead. Set ``clustered`` to skip the
    rebalance when an upstream shuffle has already sized the tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_expr: Column | None = None,
        tiny_partitions: bool = False,
        clustered: bool = False,
    ):
        self.spark = spark
        self.schema = schema
        self.log = VersionLog(spark, path)
        self.path = self.log.folder.path
        self._partition = (lit(0) if partition_expr is None else partition_expr).cast(
            "string"
        )
        self._tiny_partitions = tiny_partitions
        self._clustered = clustered
        if set(self.log.folder.names_in()) - {"_log", "data"} and not self.exists():
            raise FileExistsError(
                f"{path} holds other files; import them into a new stored table"
            )

    def exists(self) -> bool:
        """Return whether any version has been committed, even an empty one."""
        return bool(self.log.numbers())

    def read(
        self, partitions: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read some or all partitions, optionally as of a version. A missing table is empty."""
        return self.read_folders(self._folders(partitions, version))

    def read_located(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read some or all current partitions, adding each row's source ``folder``."""
        return with_folder(self.read(partitions))

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read the given data folders, named as in the version log."""
        paths = [f"{self.path}/{folder}" for folder in sorted(folders)]
        return read_parquet(self.spark, paths, self.schema)

    def writes(self) -> list[list[str]]:
        """Return the current folders, grouped by the write that created them, oldest first."""
        by_write = groupby(
            self.log.latest().folders, lambda folder: folder.split("/")[1]
        )
        return [list(folders) for _, folders in by_write]

    def rows_added(self, from_version: int, to_version: int) -> DataFrame | None:
        """Return the rows appended between two versions, or None if any rows were replaced."""
        old, new = (
            set(self.log.version(number).folders)
            for number in (from_version, to_version)
        )
        return self.read_folders(new - old) if old <= new else None

    def partitions(self) -> set[str]:
        """Return the values of the non-empty partitions."""
        return set(self.folder_counts())

    def folder_counts(self) -> Counter[str]:
        """Return the number of folders in each partition."""
        return Counter(map(_parse_partition_value, self.log.latest().folders))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values in ``df``: at most one per day or bucket."""
        return {value for (value,) in df.select(self._partition).distinct().collect()}

    def last_step(self, writer: str) -> int | None:
        """Return the writer's last committed transaction number, if any."""
        return self.log.latest().progress.get(writer)

    def has_taken(self, step: WriteTransaction | None) -> bool:
        """Return whether this transaction, or a later one from its writer, is already committed."""
        last_committed = self.last_step(step.writer) if step else None
        return last_committed is not None and last_committed >= step.number

    def append(
        self,
        df: DataFrame,
        step: WriteTransaction | None = None,
        note: str | None = None,
    ) -> None:
        """Append rows, matching columns by name. Creates the table even if ``df`` is empty."""
        self.replace(df, partitions=(), step=step, note=note)

    def load(self, scan_df: DataFrame, note: str | None = None) -> None:
        """Append a file scan, avoiding a shuffle if it is already clustered by partition.

        Files accumulated over time usually are. A row group whose sort would spill is split across
        tasks. Falls back to a rebalance if that would take too many scans or produce many small
        files.
        """
        counts = scan_df.groupBy(
            spark_partition_id().alias("task"), self._partition
        ).count()
        task_stats = counts.groupBy("task").agg(
            expr("count(*) AS files"), expr("sum(count) AS n")
        )
        num_files, num_rows, max_task_rows = task_stats.selectExpr(
            "sum(files)", "sum(n)", "max(n)"
        ).first()
        num_splits = -(-(max_task_rows or 0) // (3 * ROWS_PER_TASK))
        if (
            0 < num_splits <= MAX_SCAN_SPLITS
            and num_rows >= num_files * num_splits * MIN_MEAN_ROWS_PER_FILE
        ):
            split_df = split_scan_by_hash(
                conform_to_schema(scan_df, self.schema), num_splits
            )
            self.replace(split_df, (), note=note, clustered=True)
        else:
            self.replace(scan_df, (), note=note)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        step: WriteTransaction | None = None,
        note: str | None = None,
        clustered: bool = False,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``df``.

        Set ``clustered`` to skip the rebalance if the rows are already clustered by partition in
        evenly sized tasks.
        """
        self.swap(self._folders(partitions), df, step, note, clustered=clustered)

    def swap(
        self,
        folders: Collection[str],
        df: DataFrame,
        step: WriteTransaction | None = None,
        note: str | None = None,
        group_expr: Column | None = None,
        clustered: bool = False,
    ) -> None:
        """Replace the given folders with ``df``, using separate folders per ``group_expr`` value."""
        if self.has_taken(step):
            return
        previous = self.log.latest()
        removed = set(folders)
        retained = [folder for folder in previous.folders if folder not in removed]
        progress = previous.progress | ({step.writer: step.number} if step else {})
        added = self._write(df, group_expr, clustered)
        self.log.publish(Version(previous.number + 1, retained + added, note, progress))

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        step: WriteTransaction | None = None,
    ) -> None:
        """Overwrite only the affected partitions with ``merge_fn(existing_df, changes_df)``.

        ``changes_df`` is evaluated twice, so materialize it first if it is expensive to compute.
        """
        if not self.has_taken(step):
            affected = self.partitions_of(changes_df)
            self.replace(merge_fn(self.read(affected), changes_df), affected, step)

    def superseded_folders(self, keep_versions: int = 1) -> list[str]:
        """List the data folders referenced only by older versions, for retention cleanup."""
        if keep_versions < 1:
            raise ValueError("at least the current version must be kept")
        versions = [self.log.version(number) for number in self.log.numbers()]
        retained = {
            folder
            for version in versions[-keep_versions:]
            for folder in version.folders
        }
        referenced = {folder for version in versions for folder in version.folders}
        return [f"{self.path}/{folder}" for folder in sorted(referenced - retained)]

    def _folders(
        self, partitions: Collection[str] | None, version: int | None = None
    ) -> list[str]:
        folders = (
            self.log.latest() if version is None else self.log.version(version)
        ).folders
        return [
            name
            for name in folders
            if partitions is None or _parse_partition_value(name) in partitions
        ]

    def _write(
        self, df: DataFrame, group_expr: Column | None, clustered: bool
    ) -> list[str]:
        partition_cols = ({} if group_expr is None else {"group": group_expr}) | {
            "part": self._partition
        }
        output_df = conform_to_schema(df, self.schema).withColumns(partition_cols)
        if self._tiny_partitions:
            output_df = output_df.repartition(
                self.spark.sparkContext.defaultParallelism, *partition_cols
            )
        elif not (clustered or self._clustered):
            output_df = output_df.hint("rebalance", *partition_cols)
        folders = [f"data/{uuid4().hex}"]
        output_df.write.partitionBy(*partition_cols).parquet(
            f"{self.path}/{folders[0]}"
        )
        for _ in partition_cols:
            list_dir = self.log.folder.names_in
            folders = [
                f"{parent}/{name}"
                for parent in folders
                for name in list_dir(parent)
                if "=" in name
            ]
        return folders


def with_folder(scan_df: DataFrame) -> DataFrame:
    """Add each row's source ``folder``, as named in the log, to a scan of a versioned table."""
    pattern = r"/(data/[0-9a-f]{32}(?:/[^/]+=[^/]*)+)/[^/]+\z"
    return scan_df.withColumn("folder", regexp_extract(input_file_name(), pattern, 1))


def retailer_bucket() -> Column:
    """Return the partition key for per-product tables. A load touches only its retailers' buckets."""
    return pmod(xxhash64("retailer"), lit(RETAILER_BUCKETS))


def history_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the price history table, partitioned by the UTC day of each observation."""
    return VersionedTable(spark, path, HISTORY_SCHEMA, utc_day())
