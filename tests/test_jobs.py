"""Tests for batch job outputs, preservation of unaffected data, and failure recovery."""

import json
import random
from collections import Counter
from itertools import count
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfspark.functions.markup import parse_cards
from shelfspark.jobs import audit_trail, loads, maintenance
from shelfspark.jobs.derived import StoredShelf, StoredSpells, StoredTrend
from shelfspark.jobs.publishing import export_report
from shelfspark.jobs.recovery import PageRecovery
from shelfspark.jobs.refresh import BacklogLoader, daily_refresh
from shelfspark.operators.payloads import get_accepted_records
from shelfspark.operators.price_moves import build_price_spells
from shelfspark.operators.snapshot import get_current_snapshot, get_daily_prices
from shelfspark.plans import history as plans
from shelfspark.plans.reports_sql import DAILY_TREND, LATEST_PRICES, SUGAR_TAX_SPREAD
from shelfspark.sources.report import read_report
from shelfspark.sources.stored import history_table
from shelfspark.sources.tables import read_catalog, read_history
from tests import brute_force
from tests.building import (
    make_arrow_table,
    at,
    day,
    delivery,
    make_input_df,
    make_observation,
    page,
    read_rows,
    write_tables,
)
from tests.comparing import assert_rows_equal, collect_records, run_sql, collect_tuples
from tests.expected import run_records
from tests.faults import Stopped, stop_at_write


def stored(spark, tmp_path, *rows):
    history = history_table(spark, str(tmp_path / "history"))
    history.append(make_input_df(spark, "price_history", rows))
    return history


def make_incoming_records_df(spark, *rows):
    return make_input_df(spark, "incoming_records", map(delivery, rows))


def test_daily_refresh_reports_counts_for_every_run(spark, rough_dir):
    records_by_run = brute_force.group_by(run_records(rough_dir), "retailer", "run_id")
    updated_history = read_rows(
        rough_dir, "price_history"
    ) + brute_force.filter_observations(run_records(rough_dir))
    table = make_arrow_table("price_history", updated_history)
    history_counts = Counter(row["retailer"] for row in updated_history)
    report_queries = {
        "latest": LATEST_PRICES,
        "spread": SUGAR_TAX_SPREAD,
        "trend": DAILY_TREND,
    }
    report_counts = {
        f"{name}_rows": len(run_sql(query, rough_dir, price_history=table))
        for name, query in report_queries.items()
    }
    pages = read_rows(rough_dir, "listing_pages")
    expected = []
    for retailer, run_id in brute_force.group_by(pages, "retailer", "run_id"):
        ok_count = len(
            brute_force.filter_observations(records_by_run[retailer, run_id])
        )
        counts = {
            "ok_rows": ok_count,
            "total_rows": len(records_by_run[retailer, run_id]),
            "history_rows": history_counts[retailer],
        }
        expected.append(
            {"retailer": retailer, "run_id": run_id, "published": ok_count > 0}
            | counts
            | report_counts
        )
    assert_rows_equal(plans.daily_refresh(spark, rough_dir), expected)


def test_daily_refresh_writes_nothing_without_ok_records(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", listing_pages=[page("A", http_status=403), page()]
    )
    result = daily_refresh(
        spark, data_dir, str(tmp_path / "history"), str(tmp_path / "report")
    )
    assert not result.succeeded
    assert collect_tuples(result.runs) == [
        ("a", str(day(1)), 0, 1, False, 0, None, None, None)
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["data"]


def test_backlog_loads_each_run_exactly_once_when_interrupted_after_every_write(
    spark, tmp_path
):
    pages = [page("AB", number=n) for n in (1, 2)] + [page(number=3, http_status=403)]
    data_dir = write_tables(tmp_path / "data", listing_pages=pages)
    history = stored(
        spark, tmp_path, make_observation("A", 1), make_observation("A", 1)
    )
    paths = (data_dir, history.path, str(tmp_path / "report"), str(tmp_path / "ledger"))
    for attempt in count(1):
        try:
            with stop_at_write(2):
                BacklogLoader(spark, *paths).run(instalments=2)
            break
        except Stopped:
            assert attempt < 10
    assert attempt > 4
    expected = [(at(1), "A")] * 3 + [(at(1), "B"), (at(2), "A"), (at(2), "B")]
    assert (
        sorted(collect_tuples(history.read(), "scraped_at", "product_id")) == expected
    )
    assert read_report(spark, paths[2]).latest.count() == 2

    files_before = sorted(tmp_path.rglob("*"))
    BacklogLoader(spark, *paths).run()
    assert sorted(tmp_path.rglob("*")) == files_before

    late_data_dir = write_tables(
        tmp_path / "later", listing_pages=[*pages, page("C", number=0)]
    )
    BacklogLoader(spark, late_data_dir, *paths[1:]).run()
    assert sorted(collect_tuples(history.read(), "scraped_at", "product_id")) == [
        (at(0), "C"),
        *expected,
    ]
    assert read_report(spark, paths[2]).latest.count() == 3


def test_incremental_export_skips_processed_loads_and_detects_rewrites(spark, tmp_path):
    history = stored(spark, tmp_path, make_observation("1", 1, 3.0))
    report_dir = str(tmp_path / "report")
    state_dir = str(tmp_path / "state")
    export_report(history, report_dir, state_dir)

    history.append(
        make_input_df(
            spark, "price_history", [make_observation("2", 1, sugar_class="zero")]
        )
    )
    with patch.object(
        history, "read", side_effect=AssertionError("read the whole history")
    ):
        with stop_at_write(4), pytest.raises(Stopped):
            export_report(history, report_dir, state_dir)
        export_report(history, report_dir, state_dir)
    assert collect_tuples(
        read_report(spark, report_dir).sugar_tax_spread, "spread_pct"
    ) == [(50.0,)]
    assert collect_tuples(read_report(spark, report_dir).trend, "base_price") == [
        (2.5,)
    ]

    history.replace(
        make_input_df(spark, "price_history", [make_observation("3", 1, 9.0)])
    )
    export_report(history, report_dir, state_dir)
    assert [df.count() for df in read_report(spark, report_dir)] == [1, 0, 1]


def test_incremental_loads_skip_old_history_files_and_update_manifest(spark, tmp_path):
    history = stored(spark, tmp_path, make_observation("old"))
    report_dir = tmp_path / "report"

    def stage_daily_load(day_number: int) -> tuple[str, str, str]:
        pages = [page([f"new{day_number}"], number=day_number)]
        return (
            write_tables(tmp_path / str(day_number), listing_pages=pages),
            history.path,
            str(report_dir),
        )

    def read_published_dates() -> list[int]:
        files = json.loads((report_dir / "current.json").read_text())["slices"]["trend"]
        lines = [
            line
            for file in files
            for line in (report_dir / file).read_text().splitlines()
        ]
        return [json.loads(line)["date"] for line in lines]

    daily_refresh(spark, *stage_daily_load(2))
    for file in (tmp_path / "history" / "data").rglob("*.parquet"):
        file.write_text("made unreadable for the test")
    runs_df = daily_refresh(spark, *stage_daily_load(3)).runs
    assert collect_tuples(runs_df, "history_rows", "latest_rows") == [(3, 3)]
    BacklogLoader(spark, *stage_daily_load(4), str(tmp_path / "ledger")).run()
    assert read_published_dates() == [
        at(day_number, 0).timestamp() for day_number in (1, 2, 3, 4)
    ]


def test_failed_page_is_quarantined_and_recovered(spark, tmp_path, empty_dir):
    def failing_parser(html: str) -> list[tuple]:
        return {}["made up"] if "Wrapper-X" in html else parse_cards(html)

    rows = [
        page("AX", 0),
        page("AB", 1),
        page("X", 2, http_status=403),
        page("C", number=2),
    ]
    pages_df = make_input_df(spark, "listing_pages", rows)
    history = stored(spark, tmp_path)
    job = PageRecovery(
        read_catalog(spark, empty_dir), history, str(tmp_path / "quarantine")
    )

    def run_step(step, parser=None) -> list[tuple]:
        return collect_tuples(
            step(pages_df, parser).orderBy("page_id"), "status", "stored_rows"
        )

    failed_run_results = [("PARSE_ERROR:KeyError", 0), ("OK", 2), ("HTTP_403", 0)]
    assert run_step(job.load, failing_parser) == [*failed_run_results, ("OK", 1)]
    unaffected_folder = history.log.latest().folders[-1]
    assert run_step(job.recover, failing_parser) == failed_run_results
    assert collect_records(job.quarantine.read()) == [
        rows[0] | {"error_class": "KeyError"}
    ]
    assert run_step(job.recover) == [("OK", 2), ("OK", 1), ("HTTP_403", 0)]
    assert run_step(job.recover) == collect_records(job.quarantine.read()) == []
    assert sorted(collect_tuples(history.read(), "product_id")) == [*zip("ABCX")]
    assert unaffected_folder in history.log.latest().folders


def test_ingest_keeps_duplicates_and_quarantines_rejected_payloads(spark, tmp_path):
    valid = delivery(make_observation())
    failed = delivery(make_observation(status="HTTP_403"))
    malformed = delivery(make_observation(), payload="{")
    history = history_table(spark, str(tmp_path / "history"))
    quarantine = loads.quarantine_table(spark, str(tmp_path / "quarantine"))
    incoming_df = make_input_df(
        spark, "incoming_records", [valid, valid, failed, malformed]
    )
    loads.ingest_records(incoming_df, history, quarantine)
    assert collect_records(history.read()) == [make_observation()] * 2
    rejected = [failed | {"verdict": "not_ok"}, malformed | {"verdict": "bad_json"}]
    assert_rows_equal(quarantine.read(), rejected)


def test_replay_replaces_only_matching_run_across_date_partitions(spark, tmp_path):
    run_fields = {"run_id": "night"}
    replaced_rows = [
        make_observation("1", 1, **run_fields),
        make_observation("2", 2, status="HTTP_403", **run_fields),
    ]
    unaffected_rows = [
        make_observation("1", 1, retailer="b", **run_fields),
        make_observation("1", 2),
        make_observation("1", 5),
    ]
    history = stored(spark, tmp_path, *replaced_rows, *unaffected_rows)
    unaffected_folder = history.log.latest().folders[-1]
    replayed_row = make_observation("3", 3, 9.0, **run_fields)
    incoming_df = make_input_df(spark, "incoming_records", [delivery(replayed_row)] * 2)
    for _ in range(2):
        loads.replace_runs(loads.deduplicate_accepted_records(incoming_df), history)
        assert_rows_equal(history.read(), [*unaffected_rows, replayed_row])
    assert unaffected_folder in history.log.latest().folders


def test_legacy_import_parses_timestamps_and_assigns_daily_run_ids(spark, tmp_path):
    timestamps = pa.array(["2026-06-01T23:00:00+00:00", "2026-06-02T00:00:00+00:00"])
    legacy_table = make_arrow_table(
        "price_history", [make_observation()] * 2
    ).drop_columns("run_id")
    pq.write_table(
        legacy_table.set_column(0, "scraped_at", timestamps),
        tmp_path / "legacy.parquet",
    )
    history = history_table(spark, str(tmp_path / "history"))
    loads.import_legacy_history(str(tmp_path / "legacy.parquet"), history)
    expected = [
        make_observation(scraped_at=at(1, 23)),
        make_observation(number=2, scraped_at=at(2, 0)),
    ]
    assert_rows_equal(history.read(), expected)


def test_audit_trail_tracks_appends_and_rewrites(spark, tmp_path):
    history = stored(
        spark, tmp_path, make_observation("1", 5), make_observation("2", 5, None)
    )
    rows_by_arrival_day = {
        21: make_observation("1", 6, None),
        22: make_observation("2", 1),
        23: make_observation("3", 1),
    }
    incoming = [
        delivery(row, received_at=at(n)) for n, row in rows_by_arrival_day.items()
    ]
    audit_trail.load_by_day(
        make_input_df(spark, "incoming_records", incoming[::-1]), history
    )
    history.replace(make_input_df(spark, "price_history"), {str(day(6))})
    assert sorted(collect_tuples(audit_trail.audit_versions(history))) == [
        (0, None, 2, 2, 0),
        (1, day(21), 3, 2, 1),
        (2, day(22), 4, 2, 0),
        (3, day(23), 5, 3, 0),
        (4, None, 4, 3, 1),
    ]


def test_audit_spark_job_count_does_not_scale_with_versions(spark, tmp_path):
    history = stored(spark, tmp_path)
    sc = spark.sparkContext
    job_counts = []
    for version in range(1, 51):
        history.append(
            make_input_df(
                spark, "price_history", [make_observation("1", version, version // 2)]
            )
        )
        if version in (5, 50):
            sc.setLocalProperty("spark.jobGroup.id", f"audit-{version}")
            audit_rows = sorted(collect_tuples(audit_trail.audit_versions(history)))
            sc.setLocalProperty("spark.jobGroup.id", None)
            job_counts.append(
                len(sc.statusTracker().getJobIdsForGroup(f"audit-{version}"))
            )
    assert 0 < job_counts[1] <= job_counts[0] + 1
    assert audit_rows[1:] == [(n, None, n, 1, int(n % 2 == 0)) for n in range(1, 51)]


def test_merge_folders_preserves_rows(spark, tmp_path):
    history = stored(
        spark, tmp_path, make_observation("1", 1), make_observation("1", 2)
    )
    history.append(make_input_df(spark, "price_history", [make_observation("1", 2)]))
    rows = collect_records(history.read())
    unaffected_folder = history.log.latest().folders[0]
    maintenance.merge_folders(history)
    assert_rows_equal(history.read(), rows)
    assert (
        history.folder_counts().total() == 2
        and unaffected_folder in history.log.latest().folders
    )


def test_compaction_and_reclassification_in_place_are_idempotent(
    spark, rough_dir, tmp_path
):
    history_df = read_history(spark, rough_dir)
    target = history_table(spark, str(tmp_path))
    maintenance.compact_history(history_df, target)
    assert_rows_equal(
        get_current_snapshot(target.read()),
        collect_records(get_current_snapshot(history_df)),
    )
    rerun_summary_df = maintenance.compact_history(target.read(), target)
    assert rerun_summary_df.where("rows_before != rows_after").isEmpty()

    row_count = target.read().count()
    assert not maintenance.reclassify_history(target.read(), target).isEmpty()
    assert maintenance.reclassify_history(target.read(), target).isEmpty()
    assert target.read().count() == row_count


def test_shelf_upsert_prefers_correction_on_timestamp_tie(spark, tmp_path):
    shelf = StoredShelf(spark, str(tmp_path))
    shelf.rebuild(
        make_input_df(
            spark, "price_history", [make_observation(sku, 2) for sku in "123"]
        )
    )
    changes = [
        make_observation("1", 2, 9.0),
        make_observation("1", 2, None),
        make_observation("2", 1, 9.0),
    ]
    actions_df = shelf.update(
        get_accepted_records(
            make_incoming_records_df(spark, *changes, make_observation("4", 1, 9.0))
        )
    )
    expected = {"1": "updated", "2": "ignored", "4": "inserted"}
    assert dict(collect_tuples(actions_df, "product_id", "action")) == expected
    prices = dict(collect_tuples(shelf.read(), "product_id", "base_price"))
    assert prices == {"1": None, "2": 2.0, "3": 2.0, "4": 9.0}


def test_trend_update_rewrites_only_affected_partitions(spark, tmp_path):
    trend = StoredTrend(spark, str(tmp_path))
    trend.rebuild(
        make_input_df(
            spark, "price_history", [make_observation(number=n) for n in (1, 1, 1, 2)]
        )
    )
    folders_before = trend.table.log.latest().folders
    late_rows = [
        make_observation(price=6.004),
        make_observation(number=2, is_flavoured=True),
    ]
    assert collect_tuples(
        trend.update(make_input_df(spark, "price_history", late_rows))
    ) == [(day(1),)]
    assert set(folders_before) & set(trend.table.log.latest().folders) == {
        folders_before[1]
    }
    actual = sorted(collect_tuples(trend.read(), "date", "base_price", "observations"))
    assert actual == [(day(1), pytest.approx(3.001), 4), (day(2), 2.0, 1)]


def test_late_records_split_merge_and_reprice_spells(spark, tmp_path):
    rng = random.Random(3)
    rows = [
        make_observation(str(rng.randrange(12)), price=rng.choice([0.0, 1.0, 1.0, 2.0]))
        | {"scraped_at": at(rng.randrange(12), rng.randrange(2))}
        for _ in range(200)
    ]
    spells = StoredSpells(spark, str(tmp_path))
    spells.rebuild(make_input_df(spark, "price_history", rows[:150]))
    for late_rows in (rows[150:195], rows[190:]):
        spells.update(make_input_df(spark, "price_history", late_rows))
    expected_df = build_price_spells(
        get_daily_prices(make_input_df(spark, "price_history", rows))
    )
    assert_rows_equal(spells.read(), collect_records(expected_df))
