"""Display labels for pack formats and chart series."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, when


def _name_or_null_text(col_name: str) -> Column:
    return coalesce(col_name, lit("null"))


def _pack_count_prefix(separator: str) -> Column:
    count = col("pack_count")
    return when(count > 1, concat(count.cast("string"), lit(separator))).otherwise("")


def format_label() -> Column:
    """Format pack_count, pack and container, e.g. ``12× 330 ml Can`` or ``2 L PET``."""
    return concat(
        _pack_count_prefix("× "),
        _name_or_null_text("pack"),
        lit(" "),
        _name_or_null_text("container"),
    )


def series_label() -> Column:
    """Format variant, pack_count and pack, e.g. ``Original 12×330 ml`` or ``Zero Sugar 2 L``."""
    return concat(
        _name_or_null_text("variant"),
        lit(" "),
        _pack_count_prefix("×"),
        _name_or_null_text("pack"),
    )
