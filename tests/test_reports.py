"""Test gold, delivery, constraint and sales reports on small synthetic datasets with hand-computed results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.functions.text import fold
from tallyhouse.lakehouse import gold
from tallyhouse.lakehouse.validation import filter_accepted, validate
from tallyhouse.quality import completeness, deliveries, exceptions, integrity
from tallyhouse.sources.tables import SCHEMAS, local_table
from tallyhouse.warehouse import changes, facts, reports, staging
from tallyhouse.warehouse.backfill import replay_extracts
from tallyhouse.warehouse.dimensions import DIM_CUSTOMER
from tallyhouse.warehouse.model import Extracts, WarehouseTables
from tests.rows import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    create_bronze_df,
    record,
    collect_sorted_rows,
)
from tests.shop import FEBRUARY, JANUARY, MARCH, DEFAULT_CREATED_AT, Shop

ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture(scope="module")
def accepted(spark) -> DataFrame:
    """Accepted transactions, none in March. The second batch has a late-arriving row and one with a null account."""
    records = [
        record("T1", created="2026-02-28", amount="100"),
        record("T2", created="2026-04-01", amount="30", kind="Withdrawal"),
        record("T3", " AC1", "2026-04-01", "40", " usd", batch=TUESDAY),
        record("T4", "AC2", "2026-05-31", "45"),
        record("T5", None, "2026-05-31", "5", batch=TUESDAY),
    ]
    return filter_accepted(create_bronze_df(spark, *records))


def test_daily_summary_and_balances_assign_late_rows_to_business_date(accepted):
    assert collect_sorted_rows(gold.build_daily_summary(accepted)) == [
        (date(2026, 2, 28), "USD", 1, 0, 100, 0, 100, 100, 1),
        (date(2026, 4, 1), "USD", 1, 1, 40, 30, 10, 40, 1),
        (date(2026, 5, 31), "USD", 2, 0, 50, 0, 50, 45, 1),
    ]
    balances = collect_sorted_rows(
        gold.build_account_balances(accepted), "account_id", "closing_balance"
    )
    assert balances == [("AC1", 100), ("AC1", 110), ("AC2", 45)]


def test_month_over_month_compares_only_consecutive_months(accepted):
    deposits_df = gold.build_month_over_month(accepted).where(
        "transaction_type = 'Deposit'"
    )
    assert collect_sorted_rows(
        deposits_df, "month_start", "total_amount", "change_amount", "change_ratio"
    ) == [
        (date(2026, 2, 1), 100, None, None),
        (date(2026, 4, 1), 40, None, None),
        (date(2026, 5, 1), 50, 10, 0.25),
    ]


def test_statements_carry_balances_forward_through_inactive_months(accepted):
    assert collect_sorted_rows(
        gold.build_monthly_statements(accepted, date(2026, 3, 1), date(2026, 4, 1))
    ) == [
        ("AC1", "USD", date(2026, 3, 1), 100, 0, 0, 0, 100),
        ("AC1", "USD", date(2026, 4, 1), 100, 2, 40, 30, 110),
    ]


def test_joint_account_counts_for_each_holder_and_dormancy_starts_after_90_days(
    spark, accepted
):
    holders = [("AC1", 1), ("AC1", 2), ("AC2", 2), ("AC2", 2), ("AC3", 3)]
    accounts_df = local_table(spark, holders, SCHEMAS["accounts"])
    assert collect_sorted_rows(
        gold.build_customer_positions(accepted, accounts_df)
    ) == [(1, "USD", 1, 110, 110), (2, "USD", 2, 155, 110)]
    for days, expected in (90, [("AC3", None)]), (91, [("AC1", 91), ("AC3", None)]):
        as_of = lit(date(2026, 4, 1) + timedelta(days))
        assert (
            collect_sorted_rows(
                exceptions.find_dormant_accounts(accepted, accounts_df, as_of),
                "account_id",
                "quiet_days",
            )
            == expected
        )


def test_exception_report_distinguishes_single_and_multiple_reason_rejections(spark):
    records = (
        record("T1"),
        record("T2"),
        record("T3", amount="0"),
        record("T4", amount="0", kind="Fee"),
    )
    report_df = gold.build_exception_report(
        validate(create_bronze_df(spark, *records))
    ).drop("batch_date", "source_file")
    assert collect_sorted_rows(report_df) == [
        ("INVALID_AMOUNT", 2, 1, 4, 0.5),
        ("INVALID_TRANSACTION_TYPE", 1, 0, 4, 0.25),
    ]


def test_distinguishes_duplicates_amendments_and_corrections(spark):
    monday_records = [
        record("same"),
        record("amended"),
        record("broken", amount="x"),
        record("broken", amount="y"),
    ]
    tuesday_records = [
        record("same", batch=TUESDAY),
        record("amended", amount="7", batch=TUESDAY),
    ]
    bronze_df = create_bronze_df(
        spark,
        *monday_records,
        *tuesday_records,
        record("broken", amount="1", batch=WEDNESDAY),
    )

    assert collect_sorted_rows(deliveries.duplicates_within_batches(bronze_df)) == [
        (MONDAY, "broken", False, 2, 2, 1)
    ]
    resent_rows = collect_sorted_rows(
        deliveries.duplicates_across_batches(bronze_df),
        "transaction_id",
        "is_exact_resend",
    )
    assert resent_rows == [("amended", False), ("broken", False), ("same", True)]
    assert collect_sorted_rows(deliveries.find_corrections(bronze_df)) == [
        ("broken", 2, MONDAY, WEDNESDAY, 2)
    ]
    assert collect_sorted_rows(
        deliveries.find_amendments(filter_accepted(bronze_df))
    ) == [
        ("amended", TUESDAY, MONDAY, "amount", "USD", 10),
        ("same", TUESDAY, MONDAY, "", "USD", 10),
    ]
    assert collect_sorted_rows(
        exceptions.find_double_postings(filter_accepted(bronze_df)),
        "transaction_ids",
        "excess_amount",
    ) == [(2, 10)]


def test_row_is_late_if_created_on_or_before_previous_batch_date(spark):
    days = ["2026-05-31", "2026-06-01", "2026-06-02"]
    bronze_df = create_bronze_df(
        spark, record("T1"), *(record(day, created=day, batch=TUESDAY) for day in days)
    )
    assert collect_sorted_rows(deliveries.profile_late_arrivals(bronze_df)) == [
        (MONDAY, 1, 0, 0, 12, 12, 12),
        (TUESDAY, 3, 2, 2, 1, 2, 2),
    ]


@pytest.mark.parametrize(
    "width, base, series, offset",
    [
        (19, 0, "TX", 0),
        (60, 0, "TX", 0),
        (25, 10**24, "TX", 10**24),
        (40, 7 * 10**38, "TX700", 0),
    ],
)
def test_finds_gaps_in_ids_of_any_length(spark, width, base, series, offset):
    bronze_df = create_bronze_df(
        spark, *(record(f"tx{base + number:0{width}}") for number in (1, 2, 9, 63, 64))
    )
    expected = [
        (series, offset + 3, offset + 8, 6),
        (series, offset + 10, offset + 62, 53),
    ]
    assert collect_sorted_rows(completeness.find_id_gaps(bronze_df)) == expected


def test_detects_drift_when_record_age_shifts_from_weeks_to_years(spark):
    bronze_df = create_bronze_df(
        spark,
        record("T1", created="2026-02-23"),
        record("T2", created="2016-06-02", batch=TUESDAY),
    )
    drift_df = completeness.measure_drift(bronze_df).where("distance > 0")
    assert collect_sorted_rows(drift_df) == [
        (TUESDAY, MONDAY, "age_in_days", 1.0, "2048")
    ]


def test_constraint_reports_handle_nulls_blanks_and_max_length_values(spark):
    df = local_table(
        spark,
        zip(["ab", "ab", " AB", None, None, " ", "\N{GRINNING FACE}" * 2]),
        "code string",
    )
    parent_df = local_table(spark, [("ab",), ("ab",), (None,)], "code string")
    assert collect_sorted_rows(integrity.key_report(df, ["code"])) == [
        (7, 5, 2, 4, False)
    ]
    assert collect_sorted_rows(integrity.foreign_key_report(df, parent_df, "code")) == [
        (5, 3, 3, False)
    ]
    assert collect_sorted_rows(integrity.null_report(df)) == [
        ("code", True, 7, 2, 1, False)
    ]
    assert collect_sorted_rows(integrity.length_report(df, {"code": 2})) == [
        ("code", 2, 3, 1, False)
    ]
    violations_df = integrity.domain_report(df, "code", fold("code"), ["ab"])
    assert collect_sorted_rows(violations_df, "bad_value", "row_count") == [
        (" ", 1),
        ("\N{GRINNING FACE}" * 2, 1),
    ]


def test_version_intervals_must_be_contiguous_to_the_microsecond(spark):
    end_times = {
        1: MARCH,
        2: MARCH - ONE_MICROSECOND,
        3: MARCH + ONE_MICROSECOND,
        4: None,
    }
    rows = [
        (customer_id, customer_id, JANUARY, end, end is None)
        for customer_id, end in end_times.items()
    ]
    rows += [
        (10 + customer_id, customer_id, MARCH, None, True) for customer_id in end_times
    ] + [(5, 5, MARCH, JANUARY, False)]
    schema = "customer_key int, customer_id int, effective_from timestamp_ntz, effective_to timestamp_ntz"
    versions_df = local_table(spark, rows, f"{schema}, is_current boolean")
    interval_violations = collect_sorted_rows(
        integrity.interval_report(versions_df, DIM_CUSTOMER), "customer_key", "problem"
    )
    assert interval_violations == [
        (2, "GAP"),
        (3, "OVERLAP"),
        (4, "OVERLAP"),
        (5, "INVERTED"),
    ]
    current_flag_violations = collect_sorted_rows(
        integrity.current_version_report(versions_df, DIM_CUSTOMER)
    )
    assert current_flag_violations == [
        (4, 2, 2, "MULTIPLE_CURRENT"),
        (5, 1, 0, "NO_CURRENT"),
    ]


def test_order_is_valid_at_customer_creation_time_but_not_before(spark):
    shop = Shop(spark)
    shop.orders = {
        100: (1, DEFAULT_CREATED_AT, "done"),
        101: (2, DEFAULT_CREATED_AT - ONE_MICROSECOND, "done"),
    }
    extract = shop.extract(JANUARY)
    assert collect_sorted_rows(
        staging.STG_ORDERS.validate(extract), "order_id", "validation_message"
    ) == [
        (100, None),
        (101, "Order date occurs before customer creation date"),
    ]
    assert collect_sorted_rows(
        staging.STG_CUSTOMERS.validate(extract), "customer_id", "validation_message"
    )[:2] == [
        (1, None),
        (2, "Customer creation date occurs after first order date"),
    ]


def test_days_pending_is_set_only_for_active_pending_orders(spark):
    orders = [
        (1, 1, JANUARY, "pend", JANUARY),
        (1, 1, JANUARY, "pend", FEBRUARY),
        (2, 1, JANUARY, "pend", JANUARY),
        (3, 1, MARCH, "pend", FEBRUARY),
        (4, 1, JANUARY, "done", JANUARY),
        (4, 1, JANUARY, "cancel", FEBRUARY),
    ]
    lifecycles_df = changes.order_lifecycles(
        local_table(spark, orders, SCHEMAS["src_orders"])
    )
    assert collect_sorted_rows(
        lifecycles_df,
        "order_id",
        "is_returned",
        "is_gone",
        "is_future_dated",
        "days_pending",
    ) == [
        (1, False, False, False, 28),
        (2, False, True, False, None),
        (3, False, False, True, None),
        (4, True, False, False, None),
    ]


@pytest.fixture(scope="module")
def sales(spark) -> WarehouseTables:
    """Warehouse where, in February, product 10 changes name, category and price and a renamed customer reorders it."""
    shop = Shop(spark)
    january_extract = shop.extract(JANUARY)
    shop.customers[1] = ("Ines", "Berg", "ines@example.org", DEFAULT_CREATED_AT)
    shop.products[10] = ("Smart kettle", "tech", Decimal(40), DEFAULT_CREATED_AT)
    shop.orders[104] = (1, FEBRUARY, "done")
    shop.order_items[1006] = (104, 10, 1, Decimal(40))
    return replay_extracts(
        Extracts(*map(DataFrame.union, january_extract, shop.extract(FEBRUARY)))
    )


def test_sales_use_historical_category_and_current_product_name(sales):
    assert collect_sorted_rows(reports.sales_restated(sales)) == [
        (2025, "Appliance", "Technology", 1, 1, 59),
        (2025, "Clothing", "Clothing", 1, 1, 12),
        (2025, "Technology", "Technology", 1, 1, 40),
    ]
    assert collect_sorted_rows(reports.top_products(sales))[0] == (
        2025,
        1,
        "Appliance",
        1,
        10,
        "Smart kettle",
        2,
        59,
    )
    assert ("ALL", "ALL", 3, 3, 4, 111) in collect_sorted_rows(
        reports.sales_by_period(sales)
    )


def test_sale_at_list_price_is_not_counted_as_discounted(sales):
    assert collect_sorted_rows(reports.price_variance(sales)) == [
        (10, 40, 3, 99, 120, -21, 1),
        (11, 12, 1, 12, 12, 0, 0),
    ]


def test_lifetime_value_spans_versions_and_excludes_cancelled_orders(sales):
    assert collect_sorted_rows(reports.lifetime_value(sales)) == [
        (1, "Berg", "ines@example.org", 2, 2, 99, date(2025, 1, 5), FEBRUARY.date()),
        (2, "Tanaka", "tanaka@example.org", 0, 0, 0, None, None),
    ]


def test_control_totals_account_for_every_staged_line(sales):
    assert collect_sorted_rows(facts.control_totals(sales)) == [
        ("INVALID_ITEM", 1, 0, 0, 0),
        ("INVALID_ORDER", 1, 30, 0, 0),
        ("NO_CUSTOMER_VERSION", 1, 30, 0, 0),
        ("NO_PRODUCT_VERSION", 1, 8, 0, 0),
        ("QUALIFIES", 3, 111, 3, 111),
    ]
