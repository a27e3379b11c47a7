"""Test shuffle size and row filtering when building account balances from Bronze."""

import re
from datetime import date

from pyspark.sql.functions import expr

from tallyhouse.lakehouse.gold import build_account_balances
from tallyhouse.lakehouse.validation import filter_accepted
from tests.costs import measured
from tests.rows import TUESDAY, create_bronze_df, record, collect_sorted_rows


def test_invalid_rows_are_shuffled_without_their_payload(spark):
    invalid_df = create_bronze_df(
        spark, *(record(f"T{i}", amount="0") for i in range(1000))
    )

    def measure_shuffle_bytes(account_id_expr: str) -> int:
        with measured(spark) as metrics:
            assert (
                build_account_balances(
                    filter_accepted(
                        invalid_df.withColumn("account_id", expr(account_id_expr))
                    )
                ).collect()
                == []
            )
        return metrics.bytes_shuffled

    assert (
        measure_shuffle_bytes("sha2(transaction_id, 512)")
        == measure_shuffle_bytes("substr(transaction_id, 1, 1)")
        > 0
    )


def test_balances_exclude_missing_and_duplicate_ids_even_if_one_duplicate_is_valid(
    spark,
):
    bronze_df = create_bronze_df(
        spark,
        record("T1", " AC1", currency=None),
        record(
            "T1",
            amount="25",
            currency=" ",
            kind=" Withdrawal ",
            created="2026-05-21",
            batch=TUESDAY,
        ),
        record("spoilt"),
        record(" spoilt", None, None, None, None, None),
        record("untyped", kind="deposit"),
        record("ownerless", None),
        record(None),
    )
    assert collect_sorted_rows(build_account_balances(filter_accepted(bronze_df))) == [
        ("AC1", "", date(2026, 5, 20), 1, 10, 10),
        ("AC1", "", date(2026, 5, 21), 1, -25, -15),
    ]
    assert (
        collect_sorted_rows(
            build_account_balances(filter_accepted(create_bronze_df(spark)))
        )
        == []
    )
