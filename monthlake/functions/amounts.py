"""Exact decimal arithmetic for costs and quantities."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import DecimalType

from monthlake.schemas import COST, QUANTITY_TOTAL

_COST_WITH_HEADROOM = DecimalType(COST.precision - 1, COST.scale)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def total_cost(cost: Column | str = "cost") -> Column:
    """Return the exact sum of costs, ignoring unpriced records."""
    return sum_or_zero(cost).cast(COST)


def total_quantity(quantity: Column | str = "usage_quantity") -> Column:
    """Return the exact sum of signed quantities."""
    return sum_or_zero(quantity).cast(QUANTITY_TOTAL)


def cost_difference(left: Column, right: Column) -> Column:
    """Subtract cost totals without rounding.

    At maximum precision Spark reduces the result's scale by one to allow for a carry, so the
    operands are first cast to a type with one fewer integer digit.
    """
    return left.cast(_COST_WITH_HEADROOM) - right.cast(_COST_WITH_HEADROOM)
