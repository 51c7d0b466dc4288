"""Array column expressions that run in near-linear time in the array length."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Without this, an expression inside a lambda is re-evaluated for every element.
    """
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)


def with_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a costly column that Catalyst can't inline into later filters, projections or lambdas."""
    return df.withColumn(name, F.explode(F.array(value)))


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def total(values: Column, func: Callable[[Column], Column]) -> Column:
    """Sum an integer-valued function over the elements of an array."""
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + func(x))


def running_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an int array, doubling the stride on each pass."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(sums, lambda x, i: x + F.zeroifnull(F.get(sums, i - stride)))

    def compute_prefix_sums(terms: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(terms) + 1).cast("int"))
        return F.aggregate(exponents, terms.cast("array<int>"), add_shifted)

    return bind(values, compute_prefix_sums)


def adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that have the same key as an adjacent element."""

    def find_duplicates(items: Column) -> Column:
        return F.filter(
            items,
            lambda item, i: (key(item) == key(F.get(items, i - 1)))
            | (key(item) == key(F.get(items, i + 1))),
        )

    return bind(sorted_array, find_duplicates)
