"""Test the approximate queries against exact results computed in plain Python."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tallyhouse.lakehouse.inputs import read_accepted_transactions, raw_transactions
from tallyhouse.quality import queries


@pytest.fixture(scope="module", params=["larger_sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def delivered(spark, data_dir) -> list[tuple]:
    """Return (batch_date, account_id, transaction_id) for each raw row, with IDs trimmed and null IDs as ''."""
    rows = (
        raw_transactions(spark, data_dir)
        .select("batch_date", "account_id", "transaction_id")
        .collect()
    )
    return [
        (batch_date, *((raw_id or "").strip(" ") for raw_id in ids))
        for batch_date, *ids in rows
    ]


def test_distinct_counts_are_within_five_percent(spark, data_dir, delivered):
    ids_by_period = defaultdict(list)
    for batch_date, *ids in delivered:
        for label in (str(batch_date), f"{batch_date:%Y-%m}", "ALL"):
            ids_by_period[label].append(ids)

    estimates = queries.approx_active_accounts(spark, data_dir).collect()

    assert sorted(row.period_label for row in estimates) == sorted(ids_by_period)
    for label, row_count, *approx_counts in estimates:
        exact_counts = [
            len(set(values) - {""}) for values in zip(*ids_by_period[label])
        ]
        assert row_count == len(ids_by_period[label])
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    amounts_by_group = defaultdict(list)
    for row in read_accepted_transactions(spark, data_dir).orderBy("amount").collect():
        amounts_by_group[
            (row.currency or "").strip(" ").upper(), row.transaction_type
        ].append(row.amount)

    estimates = queries.approx_amount_quantiles(spark, data_dir).collect()

    assert len(estimates) == 3 * len(amounts_by_group)
    for currency, transaction_type, percentile, row_count, amount in estimates:
        amounts = amounts_by_group[currency, transaction_type]
        min_rank = bisect_left(amounts, amount) + 1
        max_rank = bisect_right(amounts, amount)
        tolerance = 0.002 * len(amounts) + 1
        assert row_count == len(amounts) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(amounts) * percentile / 100
            <= max_rank + tolerance
        )


def test_heavy_hitters_include_all_frequent_accounts_and_no_infrequent_ones(
    spark, data_dir, delivered
):
    exact_counts = Counter(account for _, account, _ in delivered if account)
    total = exact_counts.total()

    heavy_hitters = queries.approx_heavy_accounts(spark, data_dir).collect()

    assert {row.account_id for row in heavy_hitters} >= {
        account for account, count in exact_counts.items() if count >= 0.005 * total
    }
    for account, estimate, total_rows in heavy_hitters:
        assert exact_counts[account] >= 0.0025 * total and total_rows == total
        assert abs(estimate - exact_counts[account]) <= 0.001 * total + 1


def test_seen_id_check_has_no_false_negatives(spark, data_dir, delivered):
    latest_batch_date = max(batch_date for batch_date, _, _ in delivered)
    seen_ids = {
        id_ for batch_date, _, id_ in delivered if batch_date < latest_batch_date
    }
    latest_id_counts = Counter(
        id_
        for batch_date, _, id_ in delivered
        if batch_date == latest_batch_date and id_
    )

    result_rows = queries.approx_seen_id_screen(spark, data_dir).collect()

    flagged_ids = {row.transaction_id for row in result_rows if row.maybe_seen}
    assert sorted(row[:2] for row in result_rows) == sorted(latest_id_counts.items())
    assert flagged_ids >= seen_ids & set(latest_id_counts)
    assert (
        len(flagged_ids - seen_ids) <= 0.01 * len(set(latest_id_counts) - seen_ids) + 5
    )
