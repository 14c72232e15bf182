"""Deterministic price means that do not depend on summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlake.functions.cells import DECIMAL_TYPE

DECIMAL_SUM_TYPE = "decimal(38,14)"


def exact_mean(text: Column) -> Column:
    """Average plain decimal strings, returning the double nearest to their exact mean.

    Floating-point error can shift a mean such as 1.8495 either way and change how it rounds.
    A group falls back to doubles only if one of its values overflows the decimal type.
    """
    decimal_value = text.try_cast(DECIMAL_TYPE)
    return F.when(
        F.count(decimal_value) == F.count(text), F.avg(decimal_value).cast("double")
    ).otherwise(F.avg(text.try_cast("double")))


def exact_total(text: Column) -> Column:
    """Cast a plain decimal string to the type used for running totals; null on overflow."""
    return text.try_cast(DECIMAL_TYPE).cast(DECIMAL_SUM_TYPE)


def mean_from_total(total: Column, count: Column) -> Column:
    """Compute the same result as ``exact_mean`` from a sum of ``exact_total`` values and a count.

    Plain division keeps 14 decimal places while Spark's ``avg`` keeps 18, so the remainder is
    divided separately.
    """
    count = count.cast("decimal(13,0)")
    quotient = (total / count).cast("decimal(20,6)")
    remainder = total.cast("decimal(37,14)") - (quotient * count).cast("decimal(37,14)")
    correction = (remainder.cast("decimal(22,14)") / count).cast("decimal(24,23)")
    return (quotient + correction).cast("decimal(32,18)").cast("double")


def round_price(mean: Column) -> Column:
    """Round a mean price half up to the three decimal places used in published outputs."""
    return F.round(mean, 3)
