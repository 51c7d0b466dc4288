"""Deterministic sums and exact rounding using fixed-point arithmetic.

``round(avg(x), 2)`` over doubles rounds ties unpredictably: the sum depends on row order, and
1.005 has no exact binary representation. Published figures must not depend on partitioning, so
they are computed from integers here. Decimal arithmetic is slow, so it is only used once per
group.

Operands of type ``str`` are Spark SQL expressions, such as a column name. A SQL string takes one
JVM call, whereas building these long formulas from ``Column`` operations would take hundreds.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIXED_POINT_SCALE = 10_000
_INFINITY = "double('infinity')"

# Larger values could overflow the sum of integer parts, so they go entirely into the residual.
_MAX_FIXED_POINT_VALUE = "1e9"


def rounded_quotient(numerator: str, denominator: str, places: int) -> Column:
    """Divide exactly and round half away from zero. Return null if the denominator is 0."""
    scale = 10 ** (places + 1)
    scaled_quotient = (
        f"CAST({numerator} AS DECIMAL(31, 12)) * {scale} DIV nullif({denominator}, 0)"
    )
    return F.expr(f"round({scaled_quotient}, -1) / {scale}")


def double_to_decimal(value: Column) -> Column:
    """Cast a double to its printed decimal value; null if non-finite or over 10 integer digits."""
    return value.try_cast("decimal(26,16)")


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part * 100.0, total)


class ExactSum(NamedTuple):
    """A sum of doubles, split into components that can be added and subtracted in any order.

    Attributes:
        values: Count of non-null values.
        wholes: Sum of the integer parts, as a long.
        units: Sum of the fractional parts in ten-thousandths, as a long. Fits 9e14 values.
        rest: Floating-point residual; exactly 0 for values with up to four decimal places.
        above: Count of values that are NaN or positive infinity.
        below: Count of values that are NaN or negative infinity.
    """

    values: str
    wholes: str
    units: str
    rest: str
    above: str
    below: str

    @classmethod
    def of(cls, column: str) -> "ExactSum":
        """Split a single value into components. All components are 0 for null."""
        scaled = f"bigint(rint({column} * {_FIXED_POINT_SCALE}))"
        units = f"if(abs({column}) < {_MAX_FIXED_POINT_VALUE}, {scaled}, 0)"
        return cls(
            values=f"int({column} IS NOT NULL)",
            wholes=f"({units} DIV {_FIXED_POINT_SCALE})",
            units=f"({units} % {_FIXED_POINT_SCALE})",
            rest=f"if(abs({column}) < {_INFINITY}, {column} - {units} / {_FIXED_POINT_SCALE}, 0)",
            above=f"if({column} >= {_INFINITY}, 1, 0)",
            below=f"if(-{column} >= {_INFINITY}, 1, 0)",
        )

    @classmethod
    def over(cls, column: str) -> "ExactSum":
        """Build the aggregate expressions that sum a column."""
        return cls.of(column).map("sum({})")

    @classmethod
    def stored(cls, prefix: str) -> "ExactSum":
        """Reference a sum stored in the columns produced by :meth:`named`."""
        return cls(*(f"{prefix}_{field}" for field in cls._fields))

    def named(self, prefix: str) -> list[Column]:
        """Return the components as columns aliased with a common prefix."""
        return [
            F.expr(f"{expr} AS {name}") for expr, name in zip(self, self.stored(prefix))
        ]

    def map(self, template: str) -> "ExactSum":
        """Apply a linear operation, such as ``sum({})`` or ``{} * weight``, to each component."""
        return ExactSum(*(f"({template.format(expr)})" for expr in self))

    def plus(self, other: "ExactSum") -> "ExactSum":
        """Add two sums component-wise."""
        return ExactSum(*(f"({left} + {right})" for left, right in zip(self, other)))

    def mean(self) -> Column:
        """Return the unrounded mean, or null if there are no values."""
        total_units = f"{self.wholes} * {_FIXED_POINT_SCALE}D + {self.units}"
        fixed_point_mean = (
            f"try_divide({total_units}, {self.values} * {_FIXED_POINT_SCALE}D)"
        )
        return F.expr(
            f"{fixed_point_mean} + try_divide({self._beyond_units()}, {self.values})"
        )

    def rounded_mean(self, places: int) -> Column:
        """Round the mean half away from zero. Only huge or infinite values fall back to doubles."""
        fixed_point_sum = (
            f"{self.wholes} + {self.units} * {1 / _FIXED_POINT_SCALE:.4f}BD"
        )
        total = (
            f"{fixed_point_sum} + try_cast({self._beyond_units()} AS DECIMAL(25, 12))"
        )
        exact_mean = rounded_quotient(total, self.values, places)
        return F.coalesce(exact_mean, F.round(self.mean(), places))

    def _beyond_units(self) -> str:
        pos_inf_term = f"if({self.above} > 0, {_INFINITY}, 0)"
        neg_inf_term = f"if({self.below} > 0, {_INFINITY}, 0)"
        return f"{self.rest} + {pos_inf_term} - {neg_inf_term}"
