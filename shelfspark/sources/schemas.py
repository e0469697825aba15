"""Schema definitions and key columns shared across the library."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()

RUN_KEY = ["retailer", "run_id"]
PRODUCT_KEY = ["retailer", "product_id"]
OBSERVATION_KEY = ["retailer", "product_id", "scraped_at"]
FORMAT_KEY = ["pack", "container", "pack_count"]
TREND_KEY = ["date", "variant", "pack", "pack_count"]


class SchemaMismatchError(ValueError):
    """Raised when stored columns do not match the expected schema."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a new schema with the given columns appended."""
    return StructType(schema.fields + build_schema(**columns).fields)


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


def validate_schema(actual: StructType, expected: StructType) -> None:
    """Raise ``SchemaMismatchError`` if an expected column is missing or has the wrong type."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} should be {expected_type} but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name)
        != (expected_type := field.dataType.simpleString())
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))


# One record per SKU observed in a run. Column order matches the history tables.
RECORD_SCHEMA = build_schema(
    scraped_at=TIMESTAMP,
    retailer=STRING,
    market=STRING,
    currency=STRING,
    product_id=STRING,
    brand=STRING,
    variant=STRING,
    sugar_class=STRING,
    pack=STRING,
    container=STRING,
    title=STRING,
    base_price=DOUBLE,
    unit_price=DOUBLE,
    unit_price_basis=STRING,
    clubcard_price_text=STRING,
    deposit=DOUBLE,
    sugar_g_per_serving=DOUBLE,
    source_url=STRING,
    status=STRING,
    pack_count=INT,
    total_litres=DOUBLE,
    is_flavoured=BOOLEAN,
)
HISTORY_SCHEMA = extend_schema(RECORD_SCHEMA, run_id=STRING)
LEGACY_HISTORY_SCHEMA = StructType(
    [StructField("scraped_at", STRING), *RECORD_SCHEMA.fields[1:]]
)

INPUT_SCHEMAS = {
    "retailers": build_schema(
        retailer=STRING,
        name=STRING,
        rsid=STRING,
        search_url=STRING,
        currency=STRING,
        market=STRING,
        max_skus_per_run=INT,
        delay_min_seconds=INT,
        delay_max_seconds=INT,
    ),
    "levy_rates": build_schema(market=STRING, valid_from=DATE, rate_per_litre=DOUBLE),
    "search_terms": build_schema(retailer=STRING, query_idx=LONG, query=STRING),
    "allowed_brands": build_schema(retailer=STRING, brand=STRING),
    "listing_pages": build_schema(
        page_id=LONG,
        retailer=STRING,
        run_id=STRING,
        query_idx=LONG,
        query=STRING,
        page_url=STRING,
        scraped_at=TIMESTAMP,
        landed_at=TIMESTAMP,
        http_status=INT,
        fetch_error=STRING,
        html=STRING,
    ),
    "product_cards": build_schema(
        card_id=LONG,
        retailer=STRING,
        run_id=STRING,
        query_idx=LONG,
        card_pos=INT,
        page_url=STRING,
        scraped_at=TIMESTAMP,
        sku=STRING,
        raw_text=STRING,
        brand=STRING,
        promo=STRING,
        url=STRING,
    ),
    "incoming_records": build_schema(
        record_id=LONG, run_id=STRING, received_at=TIMESTAMP, payload=STRING
    ),
    "price_history": HISTORY_SCHEMA,
    "detail_pages": build_schema(
        detail_id=LONG,
        retailer=STRING,
        product_id=STRING,
        scraped_at=TIMESTAMP,
        http_status=INT,
        html=STRING,
    ),
    "title_labels": build_schema(
        label_id=LONG, title=STRING, checked_class=STRING, labelled_at=TIMESTAMP
    ),
    "match_labels": build_schema(
        pair_id=LONG,
        title_a=STRING,
        title_b=STRING,
        same_item=BOOLEAN,
        labelled_at=TIMESTAMP,
    ),
}
