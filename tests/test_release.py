"""Test which rows are joined when a batch is validated and released."""

from unittest.mock import patch
from tallyhouse.lakehouse.validation import validate
from tallyhouse.operators import screening
from tallyhouse.operators.joins import lookup_join
from tests.rows import create_bronze_df, record, collect_sorted_values


def test_only_rows_with_duplicate_ids_are_joined_to_id_counts(spark):
    ids = [None, None, "T7", *(f"T{number}" for number in range(100))]
    with patch.object(screening, "lookup_join", wraps=lookup_join) as join_spy:
        validated_df = validate(create_bronze_df(spark, *map(record, ids)))

    assert collect_sorted_values(join_spy.call_args.args[0], "transaction_id") == [
        None,
        None,
        "T7",
        "T7",
    ]
    assert (
        collect_sorted_values(validated_df, "transaction_id_count")
        == [1] * 99 + [2] * 4
    )
