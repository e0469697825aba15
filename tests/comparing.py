"""Compare results as bags of rows, with a tolerance for floating-point noise only."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfspark.sources.schemas import INPUT_SCHEMAS
from shelfspark.sources.tables import table_path


def arrow_to_records(table: pa.Table) -> list[dict]:
    """A table's rows as dictionaries. Arrow itself is very slow to attach time zones."""
    names = table.column_names
    columns = [
        (
            [
                moment and moment.replace(tzinfo=UTC)
                for moment in column.to_numpy().tolist()
            ]
            if pa.types.is_timestamp(column.type)
            else column.to_pylist()
        )
        for column in table.columns
    ]
    return [dict(zip(names, row)) for row in zip(*columns)]


def collect_records(rows: DataFrame) -> list[dict]:
    """A DataFrame's rows as dictionaries, with timestamps in UTC."""
    return arrow_to_records(rows.toArrow())


def collect_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Some or all columns of a DataFrame's rows, in the rows' order."""
    return [
        tuple(row[name] for name in columns or rows.columns)
        for row in collect_records(rows)
    ]


def run_sql(statement: str, data_dir: str, **replaced: pa.Table) -> pa.Table:
    """Run a statement in DuckDB over a folder's input tables, some of which may be replaced."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS.keys() - replaced.keys():
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        for name, table in replaced.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def fetch_sql_records(statement: str, data_dir: str) -> list[dict]:
    """A statement's rows as dictionaries."""
    return arrow_to_records(run_sql(statement, data_dir))


def _sorted_rows(rows: Iterable[dict], columns: Sequence[str]) -> list[tuple]:
    def key(row: tuple) -> tuple:
        exact = [
            (v is None, 0 if v is None or isinstance(v, float) else v) for v in row
        ]
        return exact, [round(v + 1e-9, 6) for v in row if isinstance(v, float)]

    return sorted((tuple(row[name] for name in columns) for row in rows), key=key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_rows_equal(actual: DataFrame, expected: Iterable[dict]) -> None:
    """The DataFrame holds exactly the expected rows, which must have all its columns."""
    columns = actual.columns
    found = _sorted_rows(collect_records(actual), columns)
    wanted = _sorted_rows(expected, columns)
    for left, right in zip(found, wanted):
        assert left == right or all(
            map(_values_equal, left, right)
        ), f"{columns}\n{left}\n{right}"
    assert len(found) == len(wanted)


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str) -> None:
    """The DataFrame has the statement's columns, types and rows."""
    expected = run_sql(statement, data_dir)
    types = {"int32": "int", "int64": "bigint", "bool": "boolean", "date32": "date"}
    kinds = [str(kind).partition("[")[0] for kind in expected.schema.types]
    assert actual.dtypes == [
        (n, types.get(k, k)) for n, k in zip(expected.column_names, kinds)
    ]
    assert_rows_equal(actual, arrow_to_records(expected))
