"""End-to-end CLI tests, from the initial load through history table maintenance."""

import json

import pytest

from shelfspark.cli import main
from shelfspark.sources.stored import history_table
from tests.building import (
    make_card,
    delivery,
    detail_page,
    make_observation,
    page,
    write_tables,
)
from tests.comparing import collect_tuples


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that points each `--name` option at `tmp_path/name` and returns the output."""

    def run_command(command: str, status: int = 0) -> str:
        arguments = []
        for token in command.split():
            arguments += (
                [token, str(tmp_path / token[2:])]
                if token.startswith("--")
                else [token]
            )
        assert main(arguments, spark) == status
        return "".join(capsys.readouterr())

    return run_command


def test_loads_maintains_and_publishes_history(spark, tmp_path, run):
    write_tables(
        tmp_path / "data",
        price_history=[make_observation("old", variant="stale")] * 2,
        product_cards=[make_card("archived")],
        listing_pages=[page("A", number=2), page(number=2, http_status=403)],
        incoming_records=[delivery(make_observation("sent", 3))],
        detail_pages=[detail_page("<p>+ 15c deposit</p>", "A")],
    )
    assert "1 of 2 records are OK" in run("trial-run --data")
    assert "holds 2 rows" in run("import --data --history")
    assert "holds 3 rows" in run("backfill --data --history")
    run("refresh --data --history --report")
    assert "holds 5 rows" in run("ingest --data --history --quarantine")
    assert "holds 6 rows" in run("load-by-day --data --history")
    assert "holds 5 rows" in run("replay --data --history")
    run("compact --history")
    assert "variant" in run("reclassify --history")
    run("fill-details --data --history")
    history_df = history_table(spark, str(tmp_path / "history")).read()
    assert sorted(collect_tuples(history_df, "product_id", "variant", "deposit")) == [
        ("A", "Original", 0.15),
        *((sku, "Original", None) for sku in ("archived", "old", "sent")),
    ]
    assert "|3 " in run("kpis --report")
    run("export --history --report")
    assert "|4 " in run("kpis --report")
    run("derive shelf --history --output")
    run("update shelf --data --output")


def test_failures_set_the_exit_status(tmp_path, run):
    write_tables(tmp_path / "data", listing_pages=[page(http_status=403)])
    assert "0 of 1 records are OK" in run("trial-run --data", status=1)
    assert "nothing was written" in run("refresh --data --history --report", status=1)
    assert "no stored history" in run("export --history --report", status=1)
    assert "no report" in run("kpis --report", status=1)


@pytest.mark.parametrize(
    "command, rows",
    [
        ("trial-run --data", 150),
        ("refresh --data --history --report", 150),
        ("compact --history", 150),
        ("versions --history", 1),
    ],
)
def test_command_writes_all_summary_rows(spark, tmp_path, run, command, rows):
    retailers = [str(i) for i in range(150)]
    history = [make_observation(retailer=retailer) for retailer in retailers] * 2
    pages = [page("A", retailer=retailer) for retailer in retailers]
    write_tables(tmp_path / "data", price_history=history, listing_pages=pages)
    run("import --data --history")
    assert f"All {rows} rows" in run(f"{command} --output")
    assert spark.read.parquet(str(tmp_path / "output")).count() == rows


@pytest.mark.parametrize(
    "commands",
    [
        ["refresh --data --history --report --rules"],
        ["catch-up --data --history --report --ledger --rules"],
        ["pages load --data --history --quarantine --rules"],
        ["backfill --data --history --rules"],
        ["backfill --data --history", "reclassify --history --rules"],
    ],
    ids=lambda commands: commands[-1].split()[0],
)
def test_custom_title_rules_apply_to_stored_records(spark, tmp_path, run, commands):
    write_tables(
        tmp_path / "data", listing_pages=[page("A")], product_cards=[make_card()]
    )
    rules = {
        "sugar_class": {"cases": {"diet": ["Fizzo"]}, "default": "full"},
        "flavours": ["bott"],
    }
    (tmp_path / "rules").write_text(json.dumps(rules))
    for command in commands:
        run(command)
    history_df = history_table(spark, str(tmp_path / "history")).read()
    assert collect_tuples(history_df, "sugar_class", "is_flavoured", "container") == [
        ("diet", True, "PET")
    ]


def test_query_prints_or_writes_results(spark, tmp_path, run):
    write_tables(tmp_path / "data", price_history=[make_observation()])
    assert "Fizzo" in run("query latest_prices --data")
    run("query history_size --data --output")
    assert collect_tuples(spark.read.parquet(str(tmp_path / "output"))) == [(1,)]


def test_trains_model_and_loads_it_for_prediction(spark, tmp_path, run):
    class_by_title = {"Fizzo Lite": "diet", "Fizzo": "full", "Fizzo Zero": "zero"}
    labels = [
        {"title": title, "checked_class": label}
        for title, label in class_by_title.items()
    ]
    write_tables(tmp_path / "data", title_labels=labels * 5)
    assert "no checked rows" in run("train title-match --data --model", status=1)
    run("train sugar-class --data --model")
    spark.createDataFrame([("Pop Lite",)], ["title"]).write.parquet(
        str(tmp_path / "titles")
    )
    run("predict sugar-class --model --titles --output")
    predictions_df = spark.read.parquet(str(tmp_path / "output"))
    assert collect_tuples(predictions_df) == [("Pop Lite", "full", "diet")]
