"""Builders for small test corpora. All texts, insults and benchmark items are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfspark.sources.tables import table_path
from tests.comparing import arrow_to_records, assert_rows_equal, run_sql

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that collide with the operators' internal columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "block cell component_id copies copy_id count draw group identity mark node position row score"
    " seed shard size slot spans target threshold toxic words _rank a.b odd`name"
).split()
BLANK_TEXTS = [None, "", " \t\r\n"]


def generate_text(
    seed: object, num_words: int, syllables: str = "ba ko ri mu te sa ne lo pi du"
) -> str:
    """Generate ``num_words`` random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str = "changed") -> str:
    """Replace the words at the given positions with placeholder tokens."""
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def split_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], clashing: bool = True
) -> DataFrame:
    """Build a DataFrame of (doc_id, text[, lang, source]) rows, plus dummy columns if ``clashing``."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    for name in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def brute_force_components(items: dict, is_linked) -> dict[int, dict]:
    """Compute ``n_links`` and ``component_id`` for each ID by comparing all pairs."""
    components = {key: {key} for key in items}
    degrees = dict.fromkeys(items, 0)
    for a, b in combinations(items, 2):
        if is_linked(items[a], items[b]):
            degrees[a] += 1
            degrees[b] += 1
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                components |= dict.fromkeys(merged, merged)
    return {
        key: {"n_links": degrees[key], "component_id": min(components[key])}
        for key in items
    }


def stored(data_dir: str, name: str) -> pa.Table:
    """Read the named Parquet table from ``data_dir``."""
    return pq.read_table(table_path(data_dir, name))


def assert_matches_statement(
    actual: DataFrame, statement: str, data_dir: str, **table_overrides
) -> None:
    """Assert types and rows match a DuckDB query over ``data_dir``, with optional table overrides."""
    names = ("documents", "embeddings", "benchmark")
    expected = run_sql(
        statement, data_dir, **{n: stored(data_dir, n) for n in names} | table_overrides
    )
    assert actual.toArrow().schema.types == expected.schema.types
    assert_rows_equal(actual, arrow_to_records(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
