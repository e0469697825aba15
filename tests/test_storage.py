"""Tests for stored tables, input tables and the workspace directory."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from shelfspark.sources.schemas import HISTORY_SCHEMA, SchemaMismatchError
from shelfspark.sources.stored import WriteTransaction, history_table
from shelfspark.sources.tables import read_validated_table, read_history, table_path
from shelfspark.sources.versions import ConcurrentWriteError, Version
from shelfspark.sources.workspace import new_workspace_path
from tests.building import make_arrow_table, day, make_input_df, make_observation
from tests.comparing import assert_rows_equal, collect_records


@pytest.fixture
def table(spark, tmp_path):
    return history_table(spark, table_path(str(tmp_path), "price_history"))


def make_history_df(spark, *rows):
    return make_input_df(spark, "price_history", rows)


def test_empty_append_creates_table_with_schema(spark, table):
    table.append(make_history_df(spark))
    assert table.log.numbers() == range(1)
    assert (
        table.read().dtypes == make_history_df(spark).dtypes
        and collect_records(table.read()) == []
    )


def test_values_round_trip_and_columns_resolve_by_name(spark, table, tmp_path):
    row = make_observation("007", run_id="", brand="", title="€\n", pack=None)
    reordered_df = make_history_df(spark, row).select(
        *reversed(HISTORY_SCHEMA.names), lit(1).alias("part")
    )
    table.append(reordered_df.drop("deposit"))
    assert collect_records(table.read()) == [row]
    assert collect_records(read_history(spark, str(tmp_path))) == [row]


def test_partition_overwrite_preserves_other_partitions_and_versions(spark, table):
    old_row = make_observation("1", 1)
    unaffected_row = make_observation("2", 2)
    new_row = make_observation("3", 1)
    table.append(make_history_df(spark, old_row, unaffected_row))
    table.replace(make_history_df(spark, new_row), {str(day(1))})
    assert_rows_equal(table.read(), [unaffected_row, new_row])
    assert_rows_equal(table.read({str(day(2))}), [unaffected_row])
    assert_rows_equal(table.read(version=0), [old_row, unaffected_row])
    assert_rows_equal(spark.read.parquet(*table.superseded_folders()), [old_row])
    assert table.superseded_folders(keep_versions=2) == []
    with pytest.raises(LookupError):
        table.read(version=2)


def test_append_is_idempotent_per_transaction(spark, table):
    for txn in (
        WriteTransaction("x", 0),
        WriteTransaction("x", 1),
        WriteTransaction("y", 0),
        WriteTransaction("x", 1),
        WriteTransaction("x", 0),
    ):
        table.append(make_history_df(spark, make_observation()), txn)
    assert table.read().count() == 3


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(make_history_df(spark, make_observation()))
    with pytest.raises(PySparkException):
        table.replace(table.read().withColumn("brand", raise_error("lost")))
    assert collect_records(table.read()) == [make_observation()]


def test_log_finds_latest_version(table):
    for version in range(20):
        assert table.log.numbers() == range(version)
        table.log.publish(Version(version))


def test_concurrent_write_is_rejected(table):
    table.log.publish(Version(0))
    with pytest.raises(ConcurrentWriteError):
        table.log.publish(Version(0, note="late"))
    assert table.log.latest() == Version(0)


def test_plain_parquet_directory_is_not_treated_as_empty_table(spark, tmp_path):
    pq.write_table(
        make_arrow_table("price_history", [make_observation()]),
        tmp_path / "rows.parquet",
    )
    with pytest.raises(FileExistsError):
        history_table(spark, str(tmp_path))


def test_schema_mismatch_reports_missing_and_mistyped_columns(spark, tmp_path):
    invalid_df = make_history_df(spark).drop("brand").withColumn("pack_count", lit("6"))
    invalid_df.write.parquet(table_path(str(tmp_path), "price_history"))
    with pytest.raises(
        SchemaMismatchError, match="brand .* missing; pack_count should be int"
    ):
        read_validated_table(spark, str(tmp_path), "price_history")


def _make_fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    checkpoint_dirs = []
    sc = SimpleNamespace(
        master="yarn",
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
    )
    return SimpleNamespace(sparkContext=sc, conf=conf)


def test_cluster_workspace_requires_shared_checkpoint_dir():
    session = _make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert new_workspace_path(session, "history").startswith("hdfs:///shared/history-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_workspace_path(_make_fake_cluster_session({}), "history")
