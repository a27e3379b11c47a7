"""Batch-level completeness and drift checks for problems that row-level validation cannot detect."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    datediff,
    floor,
    inline,
    left,
    length,
    lit,
    ltrim,
    regexp_extract,
    right,
    struct,
    upper,
    when,
)

from tallyhouse.functions.parsing import is_full_match
from tallyhouse.lakehouse.postings import normalize_currency
from tallyhouse.lakehouse.validation import (
    TRANSACTION_TYPES,
    drop_missing_ids,
    parse_values,
)
from tallyhouse.operators.intervals import find_missing_ranges
from tallyhouse.sources.tables import local_table

# A serial id is an optional alphabetic series prefix followed by a number.
SERIAL_ID_PATTERN = "([A-Za-z]*)([0-9]+)"

# Trailing digits parsed as the serial number. Any earlier digits, minus leading zeros, become part of the series.
MAX_SERIAL_DIGITS = 36
_SERIAL_NUMBER_TYPE = "decimal(38,0)"


def find_id_gaps(bronze_df: DataFrame) -> DataFrame:
    """Find serial number ranges missing from all Bronze rows, valid or not. A large gap suggests a lost file."""
    prefix, digits = (
        regexp_extract("transaction_id", SERIAL_ID_PATTERN, group) for group in (1, 2)
    )
    leading_digits = ltrim(left(digits, length(digits) - MAX_SERIAL_DIGITS), lit("0"))
    serials_df = (
        drop_missing_ids(bronze_df)
        .where(is_full_match(col("transaction_id"), SERIAL_ID_PATTERN))
        .select(
            concat(upper(prefix), leading_digits).alias("series"),
            right(digits, lit(MAX_SERIAL_DIGITS))
            .try_cast(_SERIAL_NUMBER_TYPE)
            .alias("number"),
        )
    )
    gaps_df = find_missing_ranges(serials_df, "series", "number")
    return gaps_df.withColumn(
        "missing_ids", col("last_missing") - col("first_missing") + 1
    )


def measure_drift(bronze_df: DataFrame) -> DataFrame:
    """Measure drift in the currency, type, amount and age distributions between consecutive batches.

    ``distance`` is the total variation distance: the fraction of rows that must change bucket for the distributions
    to match. It catches problems that row-level rules miss, such as amounts sent in cents or a missing region.
    Amounts are bucketed by digit count and ages in days are rounded down to a power of two, with no upper limit.
    """
    transaction_type = col("transaction_type")
    age_days = datediff("batch_date", "created_date")
    features = {
        "currency": col("currency"),
        "transaction_type": when(
            transaction_type.isin(*TRANSACTION_TYPES), transaction_type
        ),
        "amount_digits": length(floor(F.abs("amount")).cast("string")),
        "age_in_days": when(age_days == 0, 0).when(
            age_days > 0, F.pow(2, length(F.bin(age_days)) - 1).cast("int")
        ),
    }
    feature_buckets = [
        struct(
            lit(name).alias("feature"),
            coalesce(value.cast("string"), lit("invalid")).alias("class"),
        )
        for name, value in features.items()
    ]
    parsed_df = normalize_currency(parse_values(bronze_df))
    features_df = parsed_df.select(
        col("batch_date").alias("side"), inline(array(*feature_buckets))
    )

    # Weight each batch by the other's row count so that proportions are compared with exact integer arithmetic.
    batch_sizes = sorted(bronze_df.groupBy("batch_date").count().collect())
    weights = [
        (side, batch_date, previous_date, weight, 2.0 * size * previous_size)
        for (previous_date, previous_size), (batch_date, size) in pairwise(batch_sizes)
        for side, weight in ((batch_date, previous_size), (previous_date, -size))
    ]
    schema = "side date, batch_date date, previous_batch_date date, weight bigint, scale double"
    group_columns = ["batch_date", "previous_batch_date", "feature", "scale"]
    return (
        features_df.groupBy("side", "feature", "class")
        .agg(count("*").cast("decimal(18,0)").alias("size"))
        .join(local_table(bronze_df.sparkSession, weights, schema), "side")
        .groupBy(*group_columns, "class")
        .agg(F.sum(col("size") * col("weight")).alias("gain"))
        .groupBy(*group_columns)
        .agg(
            (F.sum(F.abs("gain")) / col("scale")).alias("distance"),
            F.max(struct("gain", "class"))["class"].alias("most_grown_class"),
        )
        .drop("scale")
    )
