"""Statistics over short array columns, such as forecast steps, errors and series tails."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit, size, sqrt, try_divide, zip_with


def total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def mean(values: Column) -> Column:
    return try_divide(total(values), size(values))


def mean_absolute(values: Column) -> Column:
    abs_sum = aggregate(values, lit(0.0), lambda acc, x: acc + F.abs(x))
    return try_divide(abs_sum, size(values))


def root_mean_square(values: Column) -> Column:
    sum_of_squares = aggregate(values, lit(0.0), lambda acc, x: acc + x * x)
    return sqrt(try_divide(sum_of_squares, size(values)))


def difference(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a - b)


def take_last(values: Column, count: int, skipping: int = 0) -> Column:
    """Return the ``count`` elements before the last ``skipping``. The array must be long enough."""
    return F.slice(values, -(count + skipping), count)
