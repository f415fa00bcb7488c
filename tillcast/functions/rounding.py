"""Half-even (banker's) rounding for monetary amounts and reported metrics.

The exact aggregates use Spark's maximum decimal precision. A group falls back to floating point
only if its sum overflows 38 digits, instead of failing the job.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, greatest, lit, rint, try_sum, when


def to_cents(value: Column) -> Column:
    """Convert to the nearest whole number of cents, as a double."""
    return rint(value * 100)


def round2(value: Column) -> Column:
    return to_cents(value) / 100


def exact_sum2(value: Column) -> Column:
    """Aggregate function: sum values with two decimal places, independent of row order."""
    return coalesce(_decimal_sum(value, scale=2).cast("double"), F.sum(value))


def exact_mean2(value: Column) -> Column:
    """Aggregate function: return the decimal mean rounded to two places, or null for no rows.

    A floating-point mean can fall on either side of a rounding tie depending on row order,
    so this uses exact division with a remainder. ``value`` must be non-negative.
    """
    total = _decimal_sum(value, scale=10)
    count = greatest(F.count(value), lit(1))
    divisor = count * lit(Decimal("0.01"))
    remainder = total % divisor
    is_odd = total % (2 * divisor) >= divisor
    round_up = (2 * remainder > divisor) | ((2 * remainder == divisor) & is_odd)
    rounded_mean = (total - remainder + round_up.cast("int") * divisor) / count
    return coalesce(rounded_mean.cast("double"), round2(avg(value)))


def _decimal_sum(value: Column, scale: int) -> Column:
    """Sum as decimals, returning null if any value or the sum overflows."""
    decimal_value = value.try_cast(f"decimal(38, {scale})")
    return when(F.count(decimal_value) == F.count(value), try_sum(decimal_value))
