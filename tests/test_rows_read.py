"""Row read counts for the report refresh and export, and correctness on edge-case rows."""

from collections import Counter
from uuid import uuid4

import pytest

from shelfspark.jobs.publishing import ReportState, export_report
from shelfspark.operators.dashboard import build_report, compute_report_metrics
from shelfspark.sources.report import SLICES, read_report
from shelfspark.sources.stored import history_table
from tests.building import make_input_df, make_observation
from tests.comparing import collect_tuples
from tests.faults import Stopped, stop_at_write

NUM_PRODUCTS = 50
# Synthetic rows covering duplicates, ties, failed fetches, and null keys, timestamps and flags.
EDGE_CASE_ROWS = [
    *[make_observation("repeated", 2)] * 2,
    make_observation("zero", 1, 1.0, sugar_class="zero"),
    make_observation("stands in", 1, 3.0),
    make_observation("stands in", 2, None),
    make_observation("mended", 1, None),
    make_observation("mended", 2, 4.0),
    make_observation("tied", 2, 5.0),
    make_observation("tied", 2, 6.0, is_flavoured=None),
    make_observation("tied", 2, 7.0, market=None),
    make_observation("failed last", 1),
    make_observation("failed last", 3, 9.0, status="HTTP_403"),
    make_observation("only failed", retailer="b", status="HTTP_403"),
    make_observation("no status", status=None),
    make_observation("no time", price=8.0, scraped_at=None),
    make_observation("no time", 2, is_flavoured=True),
    make_observation(None, 1, 1.5),
    make_observation(None, 2, 2.5),
    make_observation("a", 1, 3.5, retailer=None),
]


@pytest.fixture
def rows_read(spark):
    """Return a function that counts the rows an action reads from files and checkpoints."""
    sc = spark.sparkContext
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()

    def count_input_records(action) -> int:
        job_group = uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        jvm_sc.listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        return sum(
            jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
            for stage_id in stage_ids
        )

    return count_input_records


@pytest.fixture
def state(spark, tmp_path) -> ReportState:
    return ReportState(
        history_table(spark, str(tmp_path / "history")), str(tmp_path / "state")
    )


def load(state: ReportState, rows: list[dict]) -> None:
    state.history.append(make_input_df(state.history.spark, "price_history", rows))


def make_daily_observations(*days: int) -> list[dict]:
    return [
        make_observation(
            str(sku), day_num, day_num, sugar_class=["full", "zero"][sku % 2]
        )
        for day_num in days
        for sku in range(NUM_PRODUCTS)
    ]


def assert_state_matches_rows(state: ReportState, rows: list[dict]) -> None:
    expected_report = build_report(
        make_input_df(state.history.spark, "price_history", rows)
    )
    for actual_df, expected_df, schema in zip(
        state.report(), expected_report, SLICES.values()
    ):
        assert collect_tuples(actual_df, *schema.names) == collect_tuples(
            expected_df, *schema.names
        )
    assert dict(collect_tuples(state.sizes.read())) == Counter(
        row["retailer"] for row in rows
    )


def test_initial_state_build_scans_history_at_most_three_times(state, rows_read):
    rows = make_daily_observations(*range(1, 11))
    load(state, rows)
    assert len(rows) <= rows_read(state.catch_up) <= 3 * len(rows) + 2 * NUM_PRODUCTS
    assert rows_read(state.catch_up) == 0


def test_state_built_from_edge_cases_handles_late_rows(state):
    load(state, EDGE_CASE_ROWS)
    state.catch_up()
    assert_state_matches_rows(state, EDGE_CASE_ROWS)

    late_rows = [
        make_observation("mended", 0, None),
        make_observation("stands in", 0, 9.0),
    ]
    load(state, late_rows)
    state.catch_up()
    assert_state_matches_rows(state, EDGE_CASE_ROWS + late_rows)


@pytest.mark.parametrize("later", [[], make_daily_observations(3)])
def test_interrupted_state_build_does_not_double_count_rows(state, later):
    load(state, EDGE_CASE_ROWS)
    with stop_at_write(2), pytest.raises(Stopped):
        state.catch_up()
    if later:
        load(state, later)
    state.catch_up()
    assert_state_matches_rows(state, EDGE_CASE_ROWS + later)


@pytest.mark.parametrize("name", ["latest", "sugar_tax_spread"])
def test_report_slice_scans_new_state_once(state, rows_read, name):
    load(state, make_daily_observations(1, 2, 3))
    state.catch_up()
    assert (
        rows_read(lambda: collect_tuples(getattr(state.report(), name))) == NUM_PRODUCTS
    )


def test_export_does_not_reread_superseded_rows(state, tmp_path, rows_read):
    paths = str(tmp_path / "report"), str(tmp_path / "state")
    for day_num in (1, 2, 3):
        load(state, make_daily_observations(day_num))
        export_report(state.history, *paths)
    trend_row_count = state.trend.table.read().count()
    assert (
        rows_read(lambda: export_report(state.history, *paths))
        == 2 * NUM_PRODUCTS + trend_row_count
    )
    latest_df = read_report(state.history.spark, paths[0]).latest
    assert collect_tuples(latest_df, "base_price") == [(3.0,)] * NUM_PRODUCTS


def test_interrupted_compaction_preserves_report_for_edge_cases(state):
    for rows in (EDGE_CASE_ROWS[::2], EDGE_CASE_ROWS[1::2], EDGE_CASE_ROWS):
        load(state, rows)
        state.catch_up()
    with stop_at_write(1), pytest.raises(Stopped):
        state.fold()
    assert_state_matches_rows(state, EDGE_CASE_ROWS * 2)

    state.fold()
    compacted_writes = state.newest.writes()
    state.catch_up()
    assert len(compacted_writes) == 1 and state.newest.writes() == compacted_writes
    assert_state_matches_rows(state, EDGE_CASE_ROWS * 2)


def test_empty_or_small_load_does_not_rewrite_state(state):
    for rows in (
        [],
        [make_observation(str(sku)) for sku in range(30_000)],
        [make_observation("1", 2, 9.0)],
    ):
        load(state, rows)
        state.catch_up()
        state.fold()
    assert len(state.newest.writes()) == 2
    assert collect_tuples(
        state.report().latest.where("product_id = '1'"), "base_price"
    ) == [(9.0,)]


def test_report_metrics_read_each_record_once(spark, state, tmp_path, rows_read):
    load(state, EDGE_CASE_ROWS)
    export_report(state.history, str(tmp_path / "report"))
    report = read_report(spark, str(tmp_path / "report"))
    metrics_df = compute_report_metrics(report)
    assert rows_read(lambda: collect_tuples(metrics_df)) == sum(
        df.count() for df in report
    )
    assert metrics_df.columns[-3:] == [
        "latest_price_sum",
        "trend_rows",
        "trend_price_sum",
    ]
    prices = [price or 0 for (price,) in collect_tuples(report.latest, "base_price")]
    assert collect_tuples(metrics_df, "skus_tracked", "latest_price_sum") == [
        (len(prices), sum(prices))
    ]
