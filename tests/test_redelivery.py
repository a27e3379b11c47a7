"""Test the cost and results of applying a redelivered batch to the current transactions table."""

from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from tallyhouse.lakehouse import current
from tallyhouse.operators.screening import screen, bloom_filter_join
from tallyhouse.plans.lakehouse import Lakehouse, compare_gold_to_current
from tests.rows import MONDAY, create_bronze_df, record, collect_sorted_rows

HISTORY = {f"T{number}": 1 for number in range(1000)}


def test_redelivery_handles_nulls_duplicate_ids_and_empty_batches(spark, root):
    lakehouse = Lakehouse(spark, root)
    business_date = date(2026, 5, 20)

    def load_and_reconcile(*records: tuple) -> list[tuple]:
        lakehouse.run_batch(create_bronze_df(spark, *records), MONDAY, refresh=True)
        return collect_sorted_rows(compare_gold_to_current(lakehouse.store.snapshot()))

    deposit_with_nulls = record("A", None, currency=None)
    withdrawal = record("B", amount="4", currency=" ", kind="Withdrawal")
    assert load_and_reconcile(
        deposit_with_nulls, withdrawal, record(None), record("C"), record("C")
    ) == [(business_date, "", 2, 6, 2, 6)]
    assert load_and_reconcile(
        deposit_with_nulls, withdrawal, withdrawal, record("C", amount=None)
    ) == [(business_date, "", 1, 10, 1, 10)]
    assert load_and_reconcile() == []


def test_screening_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(10_000).selectExpr("id", "string(nullif(id % 5000, 0)) AS key")
    lookup_df = df.where("id < 50").selectExpr("key", "id AS found")
    assert 100 <= screen(df, lookup_df, ["key"])[0].count() < 105
    expected = [
        (number, number % 5000 if number % 5000 < 50 else None)
        for number in range(10_000)
    ]
    assert (
        collect_sorted_rows(bloom_filter_join(df, lookup_df, ["key"]), "id", "found")
        == expected
    )
