"""Parse raw strings into amounts and dates. Malformed input returns null and never fails a job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from tallyhouse.functions.money import AMOUNT_TYPE

# The amount format agreed with senders: unsigned, unpadded, at most two decimal places.
PLAIN_AMOUNT_PATTERN = r"[0-9]+(\.[0-9]{1,2})?"

_NUMBER_PATTERN = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
_DATE_PATTERN = r"\s*(?!0000)[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T](?s:.*))?)?)?\s*"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_amount(text: Column) -> Column:
    """Parse a number with optional sign, decimal point and exponent, rounding to cents (half away from zero).

    The magnitude is range-checked as a double first, because casting '1e-999999999' to decimal would try to
    expand every digit.
    """
    amount = text.try_cast(AMOUNT_TYPE)
    magnitude = F.abs(text.try_cast("double"))
    bounded_amount = when(magnitude < 0.001, lit(0).cast(AMOUNT_TYPE)).when(
        magnitude < 1e17, amount
    )
    return when(is_full_match(text, PLAIN_AMOUNT_PATTERN), amount).when(
        is_full_match(text, _NUMBER_PATTERN), bounded_amount
    )


def parse_date(text: Column) -> Column:
    """Parse yyyy, yyyy-m or yyyy-m-d for years 1 to 9999. Missing parts default to 1 and any time part is ignored."""
    return when(is_full_match(text, _DATE_PATTERN), text.try_cast("date"))
