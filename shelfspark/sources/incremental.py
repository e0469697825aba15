"""Merge-on-read tables whose update cost scales with the change size, not the table size.

Updates append deltas, which are merged with earlier rows at read time. Recent writes are
periodically compacted on disk. A write is compacted only once later writes total at least its size,
so each row is rewritten a logarithmic number of times and the directory count stays low.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, lit
from pyspark.sql.types import StructType

from shelfspark.operators.relational import first_per_group, null_safe_join
from shelfspark.sources.schemas import BOOLEAN, LONG, extend_schema
from shelfspark.sources.stored import WriteTransaction, VersionedTable
from shelfspark.sources.tables import conform_to_schema

MIN_WRITES_TO_FOLD = 8


def append_and_fold(
    table: VersionedTable,
    rows: DataFrame,
    step: WriteTransaction | None = None,
    fold: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Append rows, then compact recent writes using ``fold`` if enough have accumulated."""
    table.append(rows, step)
    writes = table.writes()
    if len(writes) < MIN_WRITES_TO_FOLD:
        return
    write_sizes = [sum(map(table.log.folder.bytes_in, folders)) for folders in writes]
    for start in range(len(writes) - MIN_WRITES_TO_FOLD + 1):
        if write_sizes[start] <= sum(write_sizes[start + 1 :]):
            folders = {folder for write in writes[start:] for folder in write}
            return table.swap(folders, fold(table.read_folders(folders)))


class RunningTotals:
    """Incrementally maintained totals per key. All non-key columns are summed."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        self.table = VersionedTable(spark, path, schema)
        self.keys = keys

    def read(self) -> DataFrame:
        """Return the current totals, one row per key."""
        return self._summed(self.table.read())

    def add(self, amounts: DataFrame, step: WriteTransaction | None = None) -> None:
        """Add amounts to the totals. Amounts may be negative."""
        append_and_fold(self.table, amounts, step, self._summed)

    def _summed(self, rows: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name) for name in rows.columns if name not in self.keys
        ]
        return rows.groupBy(*self.keys).agg(*sum_exprs)


class KeyedTable:
    """A table with upserts and deletes, resolved to the latest ``revision`` per key.

    The partition value must be determined by the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        partition: Column | None = None,
    ):
        storage_schema = extend_schema(schema, revision=LONG, removed=BOOLEAN)
        self.table = VersionedTable(spark, path, storage_schema, partition)
        self.schema, self.keys = schema, keys

    def read(
        self,
        partitions: Collection[str] | None = None,
        key_filter: DataFrame | None = None,
    ) -> DataFrame:
        """Return the current rows. ``key_filter`` filters them on a subset of the key columns."""
        rows = self.table.read(partitions)
        if key_filter is not None:
            rows = rows.join(key_filter, key_filter.columns, "semi")
        return self._newest(rows).where("removed IS NULL").select(*self.schema.names)

    def rebuild(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self.table.replace(rows)

    def update(
        self, old: DataFrame, new: DataFrame, step: WriteTransaction | None = None
    ) -> None:
        """Replace the current rows ``old`` with ``new``, writing only changes and tombstones."""
        old, new = (conform_to_schema(rows, self.schema) for rows in (old, new))
        upserts = null_safe_join(new, old, self.schema.names, "anti")
        deletes = null_safe_join(
            old.select(*self.keys), new.select(*self.keys), self.keys, "anti"
        )
        self.put(
            upserts.unionByName(deletes.withColumn("removed", lit(True)), True), step
        )

    def put(self, changes: DataFrame, step: WriteTransaction | None = None) -> None:
        """Upsert rows known to be new or changed, without comparing them to stored rows."""
        revision = lit(self.table.log.latest().number + 1)
        append_and_fold(
            self.table, changes.withColumn("revision", revision), step, self._newest
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        return first_per_group(rows, self.keys, [desc_nulls_last("revision")])
