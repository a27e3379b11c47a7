from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.lakehouse.inputs import raw_transactions
from tallyhouse.lakehouse.repairs import repair_rejected
from tallyhouse.lakehouse.validation import (
    RULES,
    filter_accepted,
    parse_fields,
    split_datasets,
    validate,
)
from tallyhouse.sources.tables import local_table
from tests.rows import (
    MONDAY,
    TUESDAY,
    create_bronze_df,
    record,
    collect_sorted_rows,
    collect_sorted_values,
)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_amounts_parse_to_two_decimal_places_or_null(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    parseable = {
        " 12.5\t": "12.50",
        "+5": "5",
        ".5": "0.5",
        "5.": "5",
        "1e2": "100",
        "1e-999999999": "0",
    }
    rounded = {
        "2.675": "2.68",
        "-2.675": "-2.68",
        "0.004": "0",
        "9999999999999999.994": "9999999999999999.99",
    }
    unparseable = [
        None,
        "",
        "1,5",
        "NaN",
        "1d",
        "1e999999999",
        "9999999999999999.995",
        "٣",
    ]
    expected = {
        text: Decimal(value) for text, value in (parseable | rounded).items()
    } | dict.fromkeys(unparseable)

    parsed_df = parse_fields(
        create_bronze_df(session, *(record("T1", amount=text) for text in expected))
    )

    assert dict(collect_sorted_rows(parsed_df, "raw_amount", "amount")) == expected


def test_date_parsing_accepts_partial_dates_and_timestamps(spark):
    expected = {
        "2026": date(2026, 1, 1),
        "2026-5": date(2026, 5, 1),
        " 2026-5-7 ": date(2026, 5, 7),
        "2026-05-07T23:59:59+09:00": date(2026, 5, 7),
        **dict.fromkeys(
            [
                "2026-02-29",
                "20260507",
                "07.05.2026",
                "2026-05-07x",
                "0000-01-01",
                "12026-01-01",
                "",
            ]
        ),
    }
    parsed_df = parse_fields(
        create_bronze_df(
            spark, *(record("T1", account=text, created=text) for text in expected)
        )
    )
    assert (
        dict(collect_sorted_rows(parsed_df, "account_id", "created_date")) == expected
    )


def test_raw_amount_must_be_positive_plain_decimal(spark):
    valid = ["25", "25.0", "25.00", "0.01", "25\n", "25\r", "25\r\n"]
    invalid = [
        "25.000",
        "25.005",
        "0.00",
        "-25.00",
        "+25",
        " 25.00",
        "25\n\n",
        "25\n\r",
        "2.5e1",
        None,
    ]
    validated_df = validate(
        create_bronze_df(
            spark, *(record("T1", amount=text) for text in valid + invalid)
        )
    )
    assert dict(collect_sorted_rows(validated_df, "raw_amount", "is_valid_amount")) == {
        text: text in valid for text in valid + invalid
    }


def test_rejection_reasons_list_all_failed_rules_in_order(spark):
    bronze_df = create_bronze_df(
        spark,
        record("on the batch date", created="2026-06-01", kind=" Withdrawal "),
        record("unchecked fields", account=None, currency="?"),
        record("tomorrow", created="2026-06-02"),
        record("no batch date", batch=None),
        record("signed", amount="-5.00", kind="Withdrawal"),
        record("lower case", kind="deposit"),
        record("  "),
        *[record(None, created=None, amount=None, kind=None)] * 2,
    )
    validated_df = validate(bronze_df)

    assert dict(
        collect_sorted_rows(validated_df, "transaction_id", "rejection_reasons")
    ) == {
        "on the batch date": [],
        "unchecked fields": [],
        "tomorrow": ["INVALID_DATE"],
        "no batch date": ["INVALID_DATE"],
        "signed": ["INVALID_AMOUNT"],
        "lower case": ["INVALID_TRANSACTION_TYPE"],
        "": ["INVALID_TRANSACTION_ID"],
        None: [
            "INVALID_DATE",
            "INVALID_AMOUNT",
            "INVALID_TRANSACTION_TYPE",
            "DUPLICATE_TRANSACTION_ID",
            "INVALID_TRANSACTION_ID",
        ],
    }
    assert all(
        None not in flags
        for flags in collect_sorted_rows(
            validated_df, *RULES.values(), "is_valid_record"
        )
    )


def test_rejects_all_duplicate_ids_within_but_not_across_batches(spark):
    bronze_df = create_bronze_df(
        spark,
        record("T1"),
        record(" T1 ", amount="junk"),
        record("t1"),
        record("T1", batch=TUESDAY),
    )
    assert collect_sorted_rows(
        validate(bronze_df),
        "transaction_id",
        "batch_date",
        "transaction_id_count",
        "is_valid_record",
    ) == [
        ("T1", MONDAY, 2, False),
        ("T1", MONDAY, 2, False),
        ("T1", TUESDAY, 1, True),
        ("t1", MONDAY, 1, True),
    ]


def test_rejects_row_with_null_validity_flag(spark):
    validated_df = local_table(
        spark, [(1, True), (2, False), (3, None)], "id int, is_valid_record boolean"
    )
    accepted_df, rejected_df = split_datasets(validated_df)
    assert (
        collect_sorted_values(accepted_df, "id"),
        collect_sorted_values(rejected_df, "id"),
    ) == ([1], [2, 3])


def test_repairs_only_unambiguous_rejections(spark):
    bronze_df = create_bronze_df(
        spark,
        record("sound"),
        record("padded", amount=" +10.00 "),
        record("signed", amount="-10", kind="WITHDRAWAL\t"),
        *(record("twice", amount=amount) for amount in ("10.00", "10")),
        *(record("conflicting", amount=amount) for amount in ("10.00", "11.00")),
        record("negative deposit", amount="-10"),
        record("one or a thousand", amount="1.000"),
    )
    _, rejected_df = split_datasets(validate(bronze_df))
    assert collect_sorted_rows(
        repair_rejected(rejected_df),
        "transaction_id",
        "transaction_type",
        "amount",
        "repairs",
    ) == [
        ("padded", "Deposit", 10, "AMOUNT_FORMAT"),
        ("signed", "Withdrawal", 10, "WITHDRAWAL_SIGN|TYPE_SPELLING"),
        ("twice", "Deposit", 10, "COPIES_DROPPED"),
    ]


def test_filter_accepted_matches_full_validation(spark, awkward_dir):
    bronze_df = raw_transactions(spark, awkward_dir).repartition(5)
    expected = collect_sorted_rows(
        validate(bronze_df).where("is_valid_record"), *bronze_df.columns
    )
    assert (
        expected
        and collect_sorted_rows(filter_accepted(bronze_df), *bronze_df.columns)
        == expected
    )
