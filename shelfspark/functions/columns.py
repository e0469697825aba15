"""Column-or-name argument handling shared by all column functions."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Accept a column or its name, as the functions in ``pyspark.sql.functions`` do."""
    return col(value) if isinstance(value, str) else value
