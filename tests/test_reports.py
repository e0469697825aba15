"""Test the snapshot, spread, trend and report outputs against hand-calculated results."""

import json
from pathlib import Path

import pytest

from shelfspark.operators import dashboard, levies, snapshot, spread, trend
from shelfspark.sources.report import (
    MANIFEST,
    SLICES,
    ReportTooLargeError,
    read_report,
    export_json_document,
    write_report,
)
from shelfspark.sources.versions import VersionLog
from tests.building import at, day, make_input_df, make_observation
from tests.comparing import collect_tuples

LARGE_PACK = {"pack": "2 L", "total_litres": 2.0}
SMALL_PACK = {"pack": "500 ml", "total_litres": 0.5}
ZERO_SUGAR = {"sugar_class": "zero", "variant": "Zero Sugar"}
DIET = {"sugar_class": "diet", "variant": "Diet", "clubcard_price_text": ""}
SAMPLE_HISTORY = [
    make_observation("1", 1, 3.0, unit_price=1.5, **LARGE_PACK),
    make_observation("1", 2, 3.4, unit_price=1.7, **LARGE_PACK),
    make_observation("2", 2, 3.4, unit_price=1.7, **LARGE_PACK, **ZERO_SUGAR),
    make_observation("3", 1, 2.3, unit_price=4.6, **SMALL_PACK),
    make_observation("3", 2, 0.0, unit_price=None, **SMALL_PACK),
    make_observation("4", 1, 1.9, unit_price=3.8, **SMALL_PACK, **ZERO_SUGAR),
    make_observation("4", 2, 2.1, unit_price=4.2, **SMALL_PACK, **ZERO_SUGAR)
    | {"retailer": "b", "clubcard_price_text": "2 for €4"},
    make_observation(
        "5", 2, 3.0, unit_price=6.0, **SMALL_PACK, variant="Cherry", is_flavoured=True
    ),
    make_observation("6", 1, 3.2, unit_price=1.6, **LARGE_PACK, **DIET),
    make_observation("7", 2, 2.0, unit_price=4.0, **SMALL_PACK, container="Can"),
]


@pytest.fixture
def history(spark):
    return make_input_df(spark, "price_history", SAMPLE_HISTORY)


def test_latest_prices_are_sorted_with_nulls_last(history):
    product_keys = collect_tuples(
        snapshot.latest_prices(history), "retailer", "product_id"
    )
    assert [
        retailer + sku for retailer, sku in product_keys
    ] == "a6 a1 a7 a5 a3 a2 a4 b4".split()


def test_snapshot_breaks_ties_by_greatest_row_in_column_order(spark):
    rows = [
        make_observation(brand=None, price=9.0),
        make_observation(brand="Z", price=8.0),
        make_observation(brand="a", price=1.0, is_flavoured=True),
        make_observation(brand="a", price=1.0),
        make_observation(number=2, status="ok"),
    ]
    for input_rows in (rows, rows[::-1]):
        snapshot_df = snapshot.get_current_snapshot(
            make_input_df(spark, "price_history", input_rows)
        )
        assert collect_tuples(snapshot_df, "brand", "base_price", "is_flavoured") == [
            ("a", 1.0, True)
        ]


def test_spread_falls_back_to_latest_comparable_observation(history):
    assert collect_tuples(spread.sugar_tax_spread(history)) == [
        ("2 L", "PET", 1, 1.7, 1.7, 0.0, 0.0),
        ("500 ml", "PET", 1, 4.6, 4.0, 0.6, 15.0),
    ]


def test_spread_supports_extra_group_keys_and_diet_as_untaxed(history):
    spread_df = spread.sugar_tax_spread(
        history, by=["retailer"], untaxed=["zero", "diet"]
    )
    actual = collect_tuples(spread_df, "retailer", "pack", "zero_per_litre")
    assert actual == [("a", "2 L", 1.65), ("a", "500 ml", 3.8)]


def test_spread_by_size_normalizes_size_formats(spark):
    rows = [make_observation("1", price=6.6, title="Fizzo (4 x 33 cl)")]
    rows += [
        make_observation("2", price=5.28, title="Fizzo Zero 4-Pack 0,33L", **ZERO_SUGAR)
    ]
    actual = collect_tuples(
        spread.spread_by_size(make_input_df(spark, "price_history", rows))
    )
    assert actual == [("EUR", 330, "PET", 4, 5.0, 4.0, 1.0, 25.0)]


def test_spread_is_computed_from_unrounded_means(spark):
    rows = [make_observation("1", price=1.0), make_observation("2", price=1.01)]
    rows += [make_observation("3", price=1.01, **ZERO_SUGAR)]
    rows += [
        make_observation("4", pack=None),
        make_observation("5", price=0.0, pack=None, **ZERO_SUGAR),
    ]
    assert collect_tuples(
        spread.sugar_tax_spread(make_input_df(spark, "price_history", rows))
    ) == [
        ("1 L", "PET", 1, 1.01, 1.01, -0.01, -0.5),
        (None, "PET", 1, 2.0, 0.0, 2.0, None),
    ]


def test_daily_spread_forward_fills_until_product_format_changes(spark):
    rows = [make_observation("1", 1, 3.0), make_observation("2", 2, 2.0, **ZERO_SUGAR)]
    rows += [make_observation("1", 4, pack="2 L"), make_observation("1", 5, 4.0)]
    rows += [
        make_observation("9", 6, None),
        make_observation("9", 8, status="HTTP_403"),
    ]
    daily_df = spread.spread_by_day(make_input_df(spark, "price_history", rows))
    expected = [(day(2), 50.0), (day(3), 50.0), (day(5), 100.0), (day(6), 100.0)]
    assert sorted(collect_tuples(daily_df, "date", "spread_pct")) == expected


def test_levy_change_effect_uses_zero_sugar_as_control_group(spark):
    prices_by_day = {0: 9.0, 1: 2.0, 14: 2.1, 28: 2.4, 29: 9.0}
    rows = [
        make_observation("1", day_number, price)
        for day_number, price in prices_by_day.items()
    ]
    rows += [
        make_observation("2", 14, 2.0, **ZERO_SUGAR),
        make_observation("2", 15, 2.05, **ZERO_SUGAR),
    ]
    rates = [
        {"market": "IE", "valid_from": day(n), "rate_per_litre": 0.2} for n in (15, 16)
    ]
    effect_df = levies.levy_change_effect(
        make_input_df(spark, "price_history", rows),
        make_input_df(spark, "levy_rates", rates),
    )
    assert collect_tuples(effect_df) == [
        ("IE", day(15), 0.2, 1, 1, 0.35, 0.05, 0.3, pytest.approx(1.5))
    ]


def test_trend_aggregates_across_containers_and_ignores_nulls_per_column(history):
    trend_rows = collect_tuples(trend.daily_trend(history))
    assert len(trend_rows) == 8 and trend_rows == sorted(trend_rows)
    assert (day(2), "Original", "500 ml", 1, 1.0, 4.0) in trend_rows


def test_dashboard_chart_data(history):
    snapshot_df = snapshot.get_current_snapshot(history)
    trend_df = trend.daily_trend(history)
    ladder_rows = sorted(
        collect_tuples(
            dashboard.price_ladder(snapshot_df), "position", "retailer", "product_id"
        )
    )
    assert [
        "".join(map(str, row)) for row in ladder_rows
    ] == "1a1 2a2 3a7 4a4 5b4".split()
    assert len(set(collect_tuples(dashboard.trend_series(trend_df), "label"))) == 5
    assert collect_tuples(dashboard.chart_ranges(trend_df, snapshot_df)) == [
        (2, True, day(1), day(2), 1, 3.4, 4.2)
    ]


def _read_published_reports(spark, path: Path) -> dict[str, list[dict]]:
    return {
        Path(folder).name: [
            json.loads(line)
            for part_file in sorted((path / folder).glob("part-*"))
            for line in part_file.read_text(encoding="utf-8").splitlines()
        ]
        for folder in VersionLog(spark, str(path)).latest().folders
    }


def test_report_preserves_order_nulls_and_text(
    spark, as_on_a_cluster, history, tmp_path
):
    write_report(dashboard.build_report(history), str(tmp_path / "new" / "report"))
    slices = _read_published_reports(spark, tmp_path / "new" / "report")
    for name, schema in SLICES.items():
        assert all(list(record) == schema.names for record in slices[name])
    latest = slices["latest"]
    assert [record["unit_price"] for record in latest] == [
        1.6,
        1.7,
        4,
        6,
        None,
        1.7,
        3.8,
        4.2,
    ]
    assert latest[0]["scraped_at"] == "2026-06-01T08:00:00+00:00"
    assert (latest[0]["clubcard_price_text"], latest[-1]["clubcard_price_text"]) == (
        "",
        "2 for €4",
    )
    assert slices["trend"][0]["date"] == at(1, 0).timestamp()


def test_write_report_replaces_previous_version(spark, history, tmp_path):
    path = str(tmp_path)
    with pytest.raises(FileNotFoundError, match="no report"):
        read_report(spark, path)

    write_report(dashboard.build_report(history), path)
    assert collect_tuples(dashboard.dashboard_kpis(read_report(spark, path))) == [
        (8, at(2), 1, 2, 15, 15)
    ]

    manifest = json.loads((tmp_path / MANIFEST).read_text())
    manifest["slices"] = {
        "latest": manifest["slices"]["latest"],
        "sugar_tax_spread": ["gone/part"],
    }
    (tmp_path / MANIFEST).write_text(json.dumps(manifest))
    assert collect_tuples(dashboard.dashboard_kpis(read_report(spark, path))) == [
        (8, at(2), 1, 0, None, 0)
    ]

    write_report(dashboard.build_report(history.limit(0)), path)
    assert _read_published_reports(spark, tmp_path) == dict.fromkeys(SLICES, [])
    assert collect_tuples(dashboard.dashboard_kpis(read_report(spark, path))) == [
        (0, None, 0, 0, None, 0)
    ]


def test_small_report_exports_to_single_json_file_without_overwriting(
    spark, history, tmp_path
):
    report_dir = tmp_path / "report"
    output_file = tmp_path / "site" / "report.json"
    write_report(dashboard.build_report(history), str(report_dir))
    with pytest.raises(ReportTooLargeError):
        export_json_document(spark, str(report_dir), str(output_file), max_bytes=100)
    export_json_document(spark, str(report_dir), str(output_file))
    assert json.loads(
        output_file.read_text(encoding="utf-8")
    ) == _read_published_reports(spark, report_dir)
    with pytest.raises(FileExistsError):
        export_json_document(spark, str(report_dir), str(output_file))
