"""Exact arithmetic on prices stored as doubles.

A double represents 110 exactly but 1.10 only approximately. Sums and comparisons therefore use
cents, which also makes them deterministic regardless of partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, signum, try_divide, try_mod, when

from shelfspark.functions.columns import ColumnOrName, as_column

# For products of group totals, which exceed the exact integer range of a double.
WIDE_DECIMAL = "decimal(38,6)"


def to_cents(price: ColumnOrName) -> Column:
    """Convert a price to cents: a whole number for up to two decimals, otherwise unrounded."""
    price = as_column(price)
    scaled = price * 100
    rounded = rint(scaled)
    return when(rounded / 100 == price, rounded).otherwise(scaled)


def price_sum(price: ColumnOrName) -> Column:
    """Aggregate prices into an exact sum, returning 0 if all are null."""
    return coalesce(F.sum(to_cents(price)) / 100, lit(0.0))


def mean_price_from_cents(total_cents: ColumnOrName, count: ColumnOrName) -> Column:
    """Compute the mean price from a total in cents and a count, or null if the count is 0."""
    return try_divide(total_cents, as_column(count) * 100)


def percent_change(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Compute the percentage change from the old price to the new price."""
    old_cents = to_cents(old)
    return try_divide((to_cents(new) - old_cents) * 100, old_cents)


def round_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, digits: int
) -> Column:
    """Divide two exact numbers, rounding half away from zero.

    Dividing first would cause double rounding, which can give the wrong result near a tie. The
    denominator must not be negative, and the result is null where it is 0.
    """
    scale = 10**digits
    denominator = as_column(denominator)
    divisor = denominator * 2
    dividend = F.abs(numerator) * (2 * scale) + denominator
    quotient = try_divide(dividend - try_mod(dividend, divisor), divisor).cast("double")
    # Adding zero turns -0.0 into 0.0.
    return signum(numerator) * quotient / scale + 0.0


def round_binary(value: ColumnOrName, digits: int) -> Column:
    """Round a double's exact binary value with ties to even, matching Python's ``round``.

    Spark's ``round`` and ``bround`` use the shortest decimal representation instead, and each
    gives a different result for a few percent of typical prices per litre.
    """
    value = as_column(value)
    scale = 10.0**digits
    scaled = value * scale
    # Scaling can itself round to a false tie. Splitting the value into high and low parts (Dekker,
    # 1971) recovers the rounding error, whose sign determines the correct rounding direction.
    split_product = value * (2.0**27 + 1)
    high = split_product - (split_product - value)
    error = (high * scale - scaled) + (value - high) * scale
    correction = when(F.abs(scaled - rint(scaled)) == 0.5, signum(error) / 4).otherwise(
        0.0
    )
    return when(F.abs(scaled) < 2.0**51, rint(scaled + correction) / scale).otherwise(
        value
    )
