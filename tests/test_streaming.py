"""Check that each stream matches its batch result despite out-of-order rows and a mid-batch crash."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfspark.plans import history_sql, reports_sql
from shelfspark.sources.stored import WriteTransaction, history_table
from shelfspark.sources.tables import table_path
from shelfspark.streaming import outcomes_sql
from shelfspark.streaming.alerts import DetailPriceCheck, PriceAlerts
from shelfspark.streaming.feeds import StreamConfig
from shelfspark.streaming.ingest import PageIngest, RecordIngest
from shelfspark.streaming.views import (
    DailyTrend,
    FetchHealth,
    LatestPrices,
    SugarSpread,
)
from tests import brute_force
from tests.building import (
    make_arrow_table,
    at,
    detail_page,
    make_input_df,
    make_observation,
    page,
    read_rows,
)
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    fetch_sql_records,
    collect_tuples,
)
from tests.expected import run_records
from tests.faults import stop_at_write


@pytest.fixture
def feed(spark, tmp_path) -> StreamConfig:
    return StreamConfig(
        spark, str(tmp_path / "landed"), str(tmp_path / "checkpoint"), files_per_batch=1
    )


def write_input_file(feed: StreamConfig, table: str, rows: list[dict]) -> None:
    table_dir = Path(table_path(feed.input_dir, table))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def run_stream_with_crash(job, feed: StreamConfig, crash_at: int, **tables: list[dict]):
    """Stream the rows in three random micro-batches. The second fails on a write and is replayed."""
    shuffled = {
        name: random.Random(1).sample(rows, len(rows)) for name, rows in tables.items()
    }
    for batch_id in range(3):
        for name, rows in shuffled.items():
            write_input_file(feed, name, rows[batch_id::3])
        if batch_id == 1:
            with stop_at_write(crash_at), pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                job.start(feed).awaitTermination()
        else:
            job.start(feed).awaitTermination()
    return job.read()


@pytest.mark.parametrize(
    "view, table, crash_at, statement",
    [
        (LatestPrices, "price_history", 1, reports_sql.LATEST_PRICES),
        (DailyTrend, "price_history", 1, reports_sql.DAILY_TREND),
        (SugarSpread, "price_history", 2, reports_sql.SUGAR_TAX_SPREAD),
        (PriceAlerts, "price_history", 2, outcomes_sql.PRICE_ALERTS),
        (FetchHealth, "listing_pages", 1, outcomes_sql.FETCH_HEALTH),
    ],
    ids=["shelf", "trend", "spread", "alerts", "fetch health"],
)
def test_streaming_view_matches_reference_sql(
    spark, rough_dir, tmp_path, feed, view, table, crash_at, statement
):
    job = view(spark, str(tmp_path / "view"))
    result_df = run_stream_with_crash(
        job, feed, crash_at, **{table: read_rows(rough_dir, table)}
    )
    assert_matches_sql(result_df, statement, rough_dir)


def test_page_ingest_matches_daily_batch_job(spark, rough_dir, tmp_path, feed):
    job = PageIngest(
        spark, rough_dir, str(tmp_path / "history"), str(tmp_path / "state")
    )
    result_df = run_stream_with_crash(
        job, feed, 2, listing_pages=read_rows(rough_dir, "listing_pages")
    )
    assert_rows_equal(
        result_df, brute_force.filter_observations(run_records(rough_dir))
    )


def test_record_ingest_stores_each_record_exactly_once(
    spark, rough_dir, tmp_path, feed
):
    job = RecordIngest(spark, str(tmp_path / "history"), str(tmp_path / "state"))
    result_df = run_stream_with_crash(
        job, feed, 3, incoming_records=read_rows(rough_dir, "incoming_records") * 2
    )
    conformed_rows = fetch_sql_records(
        f"SELECT DISTINCT * FROM ({history_sql.CONFORM_RECORDS})", rough_dir
    )
    null_fields = dict.fromkeys(result_df.columns[3:])
    assert_rows_equal(
        result_df,
        [
            row if row["verdict"] == "accepted" else row | null_fields
            for row in conformed_rows
        ],
    )
    assert_rows_equal(
        job.history.read(),
        [row for row in conformed_rows if row["verdict"] == "accepted"],
    )


def test_detail_pages_join_listings_regardless_of_arrival_order(spark, tmp_path, feed):
    rng = random.Random(2)

    def sample_join_fields() -> dict:
        hours = rng.choice([21.999, 22, 23, 24, 25, 26])
        return {
            "product_id": rng.choice("123"),
            "scraped_at": at(rng.randrange(4), hours),
        }

    history = [
        make_observation(price=rng.choice([None, 0.0, 2.0]), **sample_join_fields())
        for _ in range(150)
    ]
    pages = [
        detail_page(rng.choice(["<p>€2.00</p>", ""]), **sample_join_fields())
        for _ in range(60)
    ]
    job = DetailPriceCheck(spark, str(tmp_path / "view"))
    result_df = run_stream_with_crash(
        job, feed, 2, price_history=history, detail_pages=pages
    )
    assert_rows_equal(result_df, brute_force.match_prices(history, pages))


def test_daily_trend_ignores_replayed_batch(spark, tmp_path):
    job = DailyTrend(spark, str(tmp_path))
    for batch_id, price in ((0, 1.0), (1, 2.0), (1, 2.0)):
        job.store(
            make_input_df(spark, "price_history", [make_observation(price=price)]),
            WriteTransaction("job", batch_id),
        )
    assert collect_tuples(job.read(), "base_price") == [(1.5,)]


def test_spread_drops_format_when_last_zero_sugar_product_is_reclassified(
    spark, tmp_path
):
    job = SugarSpread(spark, str(tmp_path))
    batches = [
        [make_observation("1"), make_observation("2", sugar_class="zero")],
        [make_observation("2", 2)],
    ]
    for batch_id, rows in enumerate(batches):
        job.store(
            make_input_df(spark, "price_history", rows),
            WriteTransaction("job", batch_id),
        )
        assert job.read().count() == 1 - batch_id


def test_late_prices_retract_and_raise_alerts_without_rewriting_older_days(
    spark, tmp_path
):
    job = PriceAlerts(spark, str(tmp_path))

    def store_and_get_alerts(
        batch_id: int, prices_by_day: dict[int, float]
    ) -> list[tuple]:
        rows = [
            make_observation("1", day_num, price)
            for day_num, price in prices_by_day.items()
        ]
        job.store(
            make_input_df(spark, "price_history", rows),
            WriteTransaction("job", batch_id),
        )
        return sorted(collect_tuples(job.read(), "old_price", "new_price"))

    assert store_and_get_alerts(0, {1: 0.5, 2: 1.1, 9: 1.21}) == [
        (0.5, 1.1),
        (1.1, 1.21),
    ]
    oldest_folder = job.moves.table.log.latest().folders[0]
    assert store_and_get_alerts(1, {5: 1.15}) == [(0.5, 1.1)]
    assert store_and_get_alerts(2, {20: 5.0}) == [(0.5, 1.1), (1.21, 5.0)]
    assert store_and_get_alerts(3, {9: 4.9}) == [(0.5, 1.1), (1.15, 4.9)]
    assert oldest_folder in job.moves.table.log.latest().folders


def test_watermark_preserves_closed_windows_and_drops_late_pages(spark, tmp_path, feed):
    job = FetchHealth(spark, str(tmp_path / "view"), watermark="2 days")
    for days in ([1, 9], [1, 9]):
        write_input_file(
            feed, "listing_pages", [page(number=day_num) for day_num in days]
        )
        job.start(feed).awaitTermination()
    assert sorted(collect_tuples(job.read(), "hour_start", "pages")) == [
        (at(1), 1),
        (at(9), 2),
    ]


def test_stored_table_is_rejected_as_streaming_source(spark, feed):
    history = history_table(spark, table_path(feed.input_dir, "price_history"))
    history.append(make_input_df(spark, "price_history"))
    with pytest.raises(ValueError, match="stored table"):
        feed.read("price_history")
