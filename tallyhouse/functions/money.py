"""Exact decimal arithmetic for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def cast_to_total(amount: Column | str) -> Column:
    """Cast an amount to the decimal type used in reports, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Return the exact sum of a group, or 0 if it has no non-null values."""
    return cast_to_total(F.sum(amount))


def sum_if(condition: Column, amount: Column | str) -> Column:
    """Return the exact sum over the rows in a group that match the condition."""
    return total(when(condition, col(amount) if isinstance(amount, str) else amount))


def cast_or_fail(amount: Column, decimal_type: str, label: str) -> Column:
    """Cast an amount to a narrower decimal type, raising on overflow even when ANSI mode is disabled."""
    cast_amount = amount.try_cast(decimal_type)
    message = concat(
        lit(f"{label} does not fit {decimal_type}: "), amount.cast("string")
    )
    return when(
        cast_amount.isNull() & amount.isNotNull(), raise_error(message)
    ).otherwise(cast_amount)
