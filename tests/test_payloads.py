"""Test validation of incoming JSON payloads. The corrupted payloads are synthetic."""

from datetime import UTC, datetime

import pytest

from shelfspark.operators.payloads import conform_records
from shelfspark.sources.schemas import RECORD_SCHEMA
from tests.building import make_input_df
from tests.comparing import collect_records

REQUIRED_FIELDS_JSON = '"scraped_at": "2026-06-01T08:00:00Z", "retailer": "a", "product_id": "1", "status": "OK"'
INVALID_VALUE = object()
SCRAPED_AT = datetime(2026, 6, 1, 8, tzinfo=UTC)

MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "7",
    '"text"',
    "{" + REQUIRED_FIELDS_JSON,
    "[{" + REQUIRED_FIELDS_JSON + "}]",
    "{" + REQUIRED_FIELDS_JSON + "} junk",
    "{" + REQUIRED_FIELDS_JSON + "}]",
    "{" + REQUIRED_FIELDS_JSON + "}, {}",
    "{" + REQUIRED_FIELDS_JSON + "}{}",
    "{" + REQUIRED_FIELDS_JSON + ",}",
    "{" + REQUIRED_FIELDS_JSON + ', "base_price": NaN}',
    "{" + REQUIRED_FIELDS_JSON.replace('"', "'") + "}",
]
# Each case is (column name, raw JSON value, expected parsed value).
FIELD_CASES = [
    ("brand", '" Fizzo \\u20ac"', " Fizzo €"),
    ("brand", '""', ""),
    ("brand", '"null"', "null"),
    ("brand", "null", None),
    ("brand", "-17", "-17"),
    ("brand", "123456789012345678901234", "123456789012345678901234"),
    *(("brand", text, INVALID_VALUE) for text in ("1.5", "2.0", "1e3", "true", "[]")),
    ("brand", '{"a": 1, "a": 2}', INVALID_VALUE),
    ("brand", r'"s\"a\": \\"', 's"a": \\'),
    ("brand", '"' + r"\"x" * 50_000 + '"', '"x' * 50_000),
    ("base_price", "1e999", INVALID_VALUE),
    ("base_price", "3", 3.0),
    ("base_price", "-3.459", -3.459),
    ("base_price", "1e-7", 1e-7),
    ("base_price", '"3.35"', 3.35),
    *(
        ("base_price", t, INVALID_VALUE)
        for t in ('"1,75"', '""', '"NaN"', '"1e3"', '"3d"', "true")
    ),
    ("pack_count", "2147483647", 2147483647),
    ("pack_count", '"-6"', -6),
    *(
        ("pack_count", t, INVALID_VALUE)
        for t in ("2147483648", "2.5", '"2.0"', '" 2"', "false")
    ),
    ("is_flavoured", "false", False),
    ("is_flavoured", "true", True),
    *(("is_flavoured", text, INVALID_VALUE) for text in ('"true"', "1")),
    ("scraped_at", '"2026-05-31T22:00:00-10:00"', SCRAPED_AT),
    ("scraped_at", '"2026-06-01T13:30+0530"', SCRAPED_AT),
    ("scraped_at", '"20260601T080000Z"', SCRAPED_AT),
    (
        "scraped_at",
        '"2026-06-01T08:00:00.25Z"',
        SCRAPED_AT.replace(microsecond=250_000),
    ),
    ("scraped_at", '"2026-06-01T08:00:00"', INVALID_VALUE),
    ("scraped_at", '"2026-02-30T08:00:00Z"', INVALID_VALUE),
    ("scraped_at", '"2026-06-01"', INVALID_VALUE),
    ("scraped_at", "1780300800", INVALID_VALUE),
]


def conform_payloads(spark, payloads) -> list[dict]:
    incoming_df = make_input_df(
        spark, "incoming_records", [{"payload": payload} for payload in payloads]
    )
    return collect_records(conform_records(incoming_df))


def test_payload_must_be_single_json_object(spark):
    for row in conform_payloads(spark, MALFORMED_PAYLOADS):
        assert row["verdict"] == "bad_json", row["payload"]
        assert all(row[name] is None for name in RECORD_SCHEMA.names)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_field_values_are_coerced_or_rejected(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    rows = conform_payloads(
        spark,
        [
            f'{{{REQUIRED_FIELDS_JSON}, "{name}": {text}}}'
            for name, text, _ in FIELD_CASES
        ],
    )
    for row, (name, text, expected) in zip(rows, FIELD_CASES, strict=True):
        if expected is INVALID_VALUE:
            assert row["verdict"] == "bad_value", (name, text)
            assert all(row[column] is None for column in RECORD_SCHEMA.names)
        else:
            assert (row["verdict"], row[name]) == ("accepted", expected), (name, text)


def test_validation_rules_apply_in_priority_order(spark):
    cases = {
        '{"status": "HTTP_403", "pack_count": "twin"}': "bad_value",
        "{}": "not_ok",
        '{"status": "ok", "retailer": "a"}': "not_ok",
        '{"Status": "OK"}': "not_ok",
        '{"status": "OK", "retailer": "a", "product_id": "1"}': "no_key",
        f' {{{REQUIRED_FIELDS_JSON}, "extra": {{"brand": [1], "brand": 2}}}}\n': "accepted",
    }
    rows = conform_payloads(spark, cases)
    assert {row["payload"]: row["verdict"] for row in rows} == cases
    assert rows[2]["retailer"] == "a"
