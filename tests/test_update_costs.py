"""Write amplification tests: rows written depend on the size of the update, not of the table."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfspark.jobs.derived import StoredSpells
from shelfspark.sources import incremental
from shelfspark.sources.incremental import KeyedTable, RunningTotals
from shelfspark.sources.schemas import LONG, build_schema
from shelfspark.sources.stored import WriteTransaction
from shelfspark.streaming.alerts import PriceAlerts
from shelfspark.streaming.ingest import PageIngest
from shelfspark.streaming.views import LatestPrices, SugarSpread
from tests.building import make_input_df, make_observation, page
from tests.comparing import collect_tuples

AMOUNTS_SCHEMA = build_schema(key=LONG, amount=LONG)
# One newer price and one that arrives nine days late.
SMALL_BATCH = [make_observation("0", 12, 9.0), make_observation("1", 2, 9.0)]


def count_rows_written(output_dir: Path, run_update) -> int:
    existing_files = set(output_dir.rglob("part-*.parquet"))
    run_update()
    new_files = set(output_dir.rglob("part-*.parquet")) - existing_files
    return sum(pq.read_metadata(file).num_rows for file in new_files)


def make_history_df(spark, num_products: int):
    rows = [
        make_observation(
            str(sku), day_num, day_num, sugar_class=["full", "zero"][sku % 2]
        )
        for sku in range(num_products)
        for day_num in (1, 3, 11)
    ]
    return make_input_df(spark, "price_history", rows)


@pytest.mark.parametrize(
    "view, rows", [(LatestPrices, 1), (SugarSpread, 4), (PriceAlerts, 7)]
)
@pytest.mark.parametrize("products", [50, 500])
def test_streaming_view_writes_only_changed_rows(spark, tmp_path, view, rows, products):
    job = view(spark, str(tmp_path))
    batch_df = make_input_df(spark, "price_history", SMALL_BATCH)
    job.store(make_history_df(spark, products), WriteTransaction("job", 0))
    assert (
        count_rows_written(
            tmp_path, lambda: job.store(batch_df, WriteTransaction("job", 1))
        )
        == rows
    )


@pytest.mark.parametrize("products", [50, 500])
def test_only_changed_spells_are_written(spark, tmp_path, products):
    spells = StoredSpells(spark, str(tmp_path))
    batch_df = make_input_df(spark, "price_history", SMALL_BATCH)
    spells.rebuild(make_history_df(spark, products))
    assert count_rows_written(tmp_path, lambda: spells.update(batch_df)) == 6


@pytest.mark.parametrize("shops", [30, 300])
def test_late_page_rewrites_bounded_number_of_runs(spark, tmp_path, empty_dir, shops):
    job = PageIngest(
        spark, empty_dir, str(tmp_path / "history"), str(tmp_path / "state")
    )

    def ingest_and_count_rows_written(batch_id: int, *pages: dict) -> int:
        batch_df = make_input_df(spark, "listing_pages", pages)
        return count_rows_written(
            tmp_path / "history",
            lambda: job.store(batch_df, WriteTransaction("job", batch_id)),
        )

    ingest_and_count_rows_written(
        0, *(page("AB", 5, retailer=str(retailer_id)) for retailer_id in range(shops))
    )
    assert ingest_and_count_rows_written(1, page("BC", 6, retailer="0")) == 1
    assert (
        ingest_and_count_rows_written(2, page("A", 4, retailer="0", page_url="earlier"))
        <= 50
    )
    assert job.read().count() == 2 * shops + 1
    assert collect_tuples(job.read().where("source_url = 'earlier'"), "product_id") == [
        ("A",)
    ]


def test_compaction_preserves_rows_and_skips_large_initial_write(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "MIN_WRITES_TO_FOLD", 3)
    keyed_table = KeyedTable(spark, str(tmp_path / "keyed"), AMOUNTS_SCHEMA, ["key"])
    totals = RunningTotals(spark, str(tmp_path / "totals"), AMOUNTS_SCHEMA, ["key"])
    initial_df = spark.range(50_000).selectExpr("id AS key", "id AS amount")
    keyed_table.rebuild(initial_df)
    totals.add(initial_df)
    first_writes = [store.table.writes()[0] for store in (keyed_table, totals)]
    for i in range(1, 7):
        update_df = spark.createDataFrame([(0, i)], AMOUNTS_SCHEMA)
        keyed_table.update(keyed_table.read().where(f"key IN (0, {i})"), update_df)
        totals.add(update_df)
    assert sorted(collect_tuples(keyed_table.read().where("key < 8"))) == [
        (0, 6),
        (7, 7),
    ]
    assert sorted(collect_tuples(totals.read().where("key < 2"))) == [(0, 21), (1, 1)]
    for store, first_write in zip((keyed_table, totals), first_writes):
        assert store.table.writes()[0] == first_write and len(store.table.writes()) <= 3
