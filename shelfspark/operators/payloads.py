"""Validate incoming JSON records and cast them to the record schema, entirely in the JVM.

Parsing with the typed schema cannot distinguish an invalid field from a missing one, and parsing
all fields as strings cannot distinguish the number 7 from the string "7". Every JSON string is
therefore prefixed with ``s`` before fields are read as text: ``s7`` was a string, ``7`` a number.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, from_json, lit, regexp_replace

from shelfspark.operators.relational import filter_without_pushdown
from shelfspark.sources.schemas import (
    DOUBLE,
    BOOLEAN,
    TIMESTAMP,
    INT,
    RECORD_SCHEMA,
    STRING,
)

IS_ACCEPTED = "verdict = 'accepted'"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
_ISO_INSTANT = (
    r"s([0-9]{4})-?([0-9]{2})-?([0-9]{2})T([0-9]{2}):?([0-9]{2})"
    r"(?::?([0-9]{2})(?:[.,]([0-9]+))?)?(Z|[+-][0-9]{2}(?::?[0-9]{2})?)"
)
# Regex that a valid value must match for each column type, anchored at the start when used.
_VALID_VALUE_PATTERNS = {
    STRING: r"s|-?[0-9]+\z",
    DOUBLE: r"-?[0-9]|s[+-]?[0-9]+(\.[0-9]+)?\z",
    INT: r"s?[+-]?[0-9]+\z",
    BOOLEAN: "true|false",
    TIMESTAMP: rf"{_ISO_INSTANT}\z",
}


def _with_json_fields(payloads: DataFrame) -> DataFrame:
    """Add ``_members``, a struct of raw field values, null unless the payload is one JSON object.

    Spark stops parsing after the first JSON value. To detect trailing content, the payload is
    wrapped in an array that must end with a sentinel element containing the payload's hash.
    """
    fields_ddl = ", ".join(f"s{name}: string" for name in RECORD_SCHEMA.names)
    prefixed = regexp_replace("payload", _JSON_STRING, '"s$1')
    wrapped = concat(
        lit("["), prefixed, expr("""',{"hash":' || xxhash64(payload) || '}]'""")
    )
    items = from_json(
        wrapped, f"array<struct<{fields_ddl}, hash: bigint>>", STRICT_JSON
    )
    is_well_formed = "size(_items) = 2 AND get(_items, 1).hash = xxhash64(payload)"
    return payloads.withColumn("_items", items).selectExpr(
        *payloads.columns,
        f"CASE WHEN {is_well_formed} THEN get(_items, 0) END AS _members",
    )


def _cast_field_sql(name: str) -> str:
    """Build SQL that casts a JSON field to its column type, yielding null for invalid values."""
    field = f"_members.s{name}"
    data_type = RECORD_SCHEMA[name].dataType
    if data_type == TIMESTAMP:
        # Spark only parses the ISO 8601 extended format, and requires seconds.
        extended = (
            f"regexp_replace({field}, r'{_ISO_INSTANT}', '$1-$2-$3T$4:$5:$6.$70$8')"
        )
        text = f"replace({extended}, ':.', ':00.')"
    else:
        text = f"if(startswith({field}, 's'), substr({field}, 2), {field})"
    is_valid = f"{field} RLIKE r'^(?:{_VALID_VALUE_PATTERNS[data_type]})'"
    return f"CASE WHEN {is_valid} THEN try_cast({text} AS {data_type.simpleString()}) END AS {name}"


def conform_records(payloads: DataFrame) -> DataFrame:
    """Parse the JSON ``payload`` into the record columns and add a validation ``verdict``.

    The verdict is the first of these that applies: ``bad_json``, ``bad_value`` (a field is invalid
    for its column type), ``not_ok``, ``no_key`` (missing timestamp, retailer or product ID) or
    ``accepted``. For the first two, all record columns are null.
    """
    names = RECORD_SCHEMA.names
    all_valid = " AND ".join(
        f"({name} IS NOT NULL OR _members.s{name} IS NULL)" for name in names
    )
    verdict = """CASE
        WHEN _members IS NULL THEN 'bad_json'
        WHEN NOT _suitable THEN 'bad_value'
        WHEN NOT status <=> 'OK' THEN 'not_ok'
        WHEN scraped_at IS NULL OR retailer IS NULL OR product_id IS NULL THEN 'no_key'
        ELSE 'accepted' END AS verdict"""
    value_exprs = [f"if(_suitable, {name}, NULL) AS {name}" for name in names]
    return (
        _with_json_fields(payloads)
        .selectExpr("*", *map(_cast_field_sql, names))
        .withColumn("_suitable", expr(all_valid))
        .selectExpr(*payloads.columns, verdict, *value_exprs)
    )


def get_accepted_records(payloads: DataFrame) -> DataFrame:
    """Return the conformed records that are valid to load into the history, without payloads."""
    return filter_without_pushdown(conform_records(payloads), IS_ACCEPTED).drop(
        "payload", "verdict"
    )
