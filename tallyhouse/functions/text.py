"""String normalization, code mapping and comparison helpers."""

from collections.abc import Mapping
from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    concat_ws,
    lit,
    lower,
    map_from_arrays,
    nullif,
    trim,
    try_element_at,
    when,
)


class TextComparison(Enum):
    """String comparison modes for change detection, as SQL expression templates. Null always equals ''."""

    # Sensitive to case and whitespace.
    EXACT = "coalesce({}, '')"
    # Like a case-insensitive collation: ignores case and trailing spaces, but is accent-sensitive.
    LOOSE = "lower(rtrim(coalesce({}, '')))"


def fold(text: Column | str) -> Column:
    """Lowercase the string and trim surrounding spaces. Tabs and non-breaking spaces are preserved as data."""
    return lower(trim(text))


def trim_to_null(text: Column | str) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def standardize_code(text: Column | str, code_mapping: Mapping[str, str]) -> Column:
    """Map a code to its standard name, ignoring case and padding. Unmapped codes return null."""
    lookup = map_from_arrays(lit(list(code_mapping)), lit(list(code_mapping.values())))
    return try_element_at(lookup, fold(text))


def get_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the order given."""
    # Avoid array_compact: it is interpreted and would disable codegen for the whole projection.
    return array_remove(
        array(*(when(cond, label).otherwise("") for label, cond in conditions.items())),
        "",
    )


def concat_matching_labels(separator: str, conditions: Mapping[str, Column]) -> Column:
    """Concatenate the labels whose condition is true, returning '' if none match."""
    return concat_ws(
        separator, *(when(cond, label) for label, cond in conditions.items())
    )


def get_first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the first label whose condition is true, or null if none match."""
    return coalesce(*(when(cond, label) for label, cond in conditions.items()))
