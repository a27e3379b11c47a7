"""Tests for warehouse loads, failure handling and migrations. All customer data is synthetic."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tallyhouse.errors import ConstraintError, ParameterError
from tallyhouse.functions.text import TextComparison
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality.integrity import interval_report
from tallyhouse.sources.tables import local_table
from tallyhouse.warehouse import facts
from tallyhouse.warehouse.calendar import calendar_days
from tallyhouse.warehouse.model import SCHEMAS, Extracts
from tallyhouse.warehouse.reports import sales_lines
from tests.rows import collect_sorted_rows, collect_sorted_values
from tests.shop import FEBRUARY, JANUARY, MARCH, DEFAULT_CREATED_AT, Shop

CUSTOMER_TABLES = ["stg_customers", "dim_customer"]
SCD2_COLUMNS = ["effective_from", "effective_to", "is_current"]


@pytest.fixture
def shop(spark) -> Shop:
    return Shop(spark)


def load(warehouse: Warehouse, shop: Shop, extract_ts: datetime, **calendar_kwargs):
    return warehouse.run(shop.extract(extract_ts), extract_ts, **calendar_kwargs)


def collect_warehouse_rows(warehouse: Warehouse) -> list[list[tuple]]:
    return [collect_sorted_rows(df) for df in warehouse.tables()]


def test_initial_load_stages_all_rows_and_builds_facts_from_valid_rows(
    spark, root, shop
):
    warehouse = Warehouse(spark, root)
    load(warehouse, shop, JANUARY)
    tables = warehouse.tables()

    assert collect_sorted_rows(
        tables.stg_customers, "customer_id", "email", "validation_message"
    ) == [
        (1, "ines@example.org", None),
        (2, "tanaka@example.org", None),
        (3, None, "Email is missing"),
    ]
    assert collect_sorted_values(
        tables.stg_order_items.where("NOT is_valid"), "validation_message"
    ) == ["Quantity must be greater than 0; UnitPrice must be greater than 0"]
    assert collect_sorted_rows(
        tables.dim_product, "product_key", "category", *SCD2_COLUMNS
    ) == [
        (1, "Appliance", DEFAULT_CREATED_AT, None, True),
        (2, "Clothing", DEFAULT_CREATED_AT, None, True),
    ]
    assert tables.dim_date.count() == 1096
    assert collect_sorted_rows(
        tables.fact_sales, "sales_key", "order_item_id", "date_key", "sales_amount"
    ) == [
        (1, 1000, 20250105, 59),
        (2, 1001, 20250106, 12),
    ]
    assert dict(
        collect_sorted_rows(facts.unmatched_items(tables), "order_item_id", "reason")
    ) == {
        1002: "NO_PRODUCT_VERSION",
        1003: "NO_CUSTOMER_VERSION",
        1004: "INVALID_ORDER",
        1005: "INVALID_ITEM",
    }
    for name, df in tables._asdict().items():
        assert df.dtypes == local_table(spark, [], SCHEMAS[name]).dtypes


def test_fact_upsert_preserves_surrogate_keys_and_references_point_in_time_versions(
    spark, root, shop
):
    warehouse = Warehouse(spark, root)
    load(warehouse, shop, JANUARY)
    shop.customers[1] = ("Ines", "Berg", "ines@example.org", DEFAULT_CREATED_AT)
    shop.products[10] = ("Kettle", "appliance", Decimal(35), DEFAULT_CREATED_AT)
    shop.orders[104] = (1, FEBRUARY, "done")
    shop.order_items[999] = (104, 10, 1, Decimal(35))
    shop.order_items[1000] = (100, 10, 3, Decimal("29.50"))
    del shop.order_items[1001]

    result = load(warehouse, shop, FEBRUARY)

    assert result.counts["fact_sales"] == {"inserted": 1, "updated": 1, "unchanged": 1}
    assert collect_sorted_rows(
        warehouse.read("fact_sales"), "sales_key", "order_item_id"
    ) == [(1, 1000), (2, 1001), (3, 999)]
    assert collect_sorted_rows(
        sales_lines(warehouse.tables()),
        "order_item_id",
        "last_name",
        "price",
        "sales_amount",
    ) == [
        (999, "Berg", 35, 35),
        (1000, "Okafor", 35, Decimal("88.50")),
        (1001, "Tanaka", 12, 12),
    ]

    rows_before_rerun = collect_warehouse_rows(warehouse)
    rerun_result = load(warehouse, shop, FEBRUARY)
    assert collect_warehouse_rows(warehouse) == rows_before_rerun
    assert all(
        counts["inserted"] == counts["updated"] == 0
        for counts in rerun_result.counts.values()
    )


def test_name_change_creates_scd2_version_and_date_correction_overwrites_all_versions(
    spark, root, shop
):
    warehouse = Warehouse(spark, root, CUSTOMER_TABLES)
    corrected_date = datetime(2019, 1, 1)
    load(warehouse, shop, JANUARY)
    shop.customers[1] = ("Ines", "Berg", "ines@example.org", DEFAULT_CREATED_AT)
    shop.customers[2] = ("", "Tanaka", "TANAKA@example.org", DEFAULT_CREATED_AT)
    load(warehouse, shop, FEBRUARY)
    assert collect_sorted_rows(
        warehouse.read("stg_customers"), "customer_id", "staged_date"
    )[:2] == [(1, FEBRUARY), (2, JANUARY)]

    shop.customers[1] = ("Ines", "Okafor", "ines@example.org", corrected_date)
    shop.customers[2] = ("Invalid", "Tanaka", None, DEFAULT_CREATED_AT)
    load(warehouse, shop, MARCH)

    assert collect_sorted_rows(
        warehouse.read("dim_customer"),
        "customer_key",
        "last_name",
        "created_date",
        *SCD2_COLUMNS,
    ) == [
        (1, "Okafor", corrected_date, DEFAULT_CREATED_AT, FEBRUARY, False),
        (2, "Tanaka", DEFAULT_CREATED_AT, DEFAULT_CREATED_AT, None, True),
        (3, "Berg", corrected_date, FEBRUARY, MARCH, False),
        (4, "Okafor", corrected_date, MARCH, None, True),
    ]


@pytest.mark.parametrize(
    "text, new_versions", [(TextComparison.EXACT, 1), (TextComparison.LOOSE, 0)]
)
def test_only_exact_comparison_detects_case_and_trailing_space_changes(
    spark, root, shop, text, new_versions
):
    warehouse = Warehouse(spark, root, CUSTOMER_TABLES, text)
    load(warehouse, shop, JANUARY)
    shop.customers[1] = ("INES", "Okafor ", "ines@example.org", DEFAULT_CREATED_AT)
    assert (
        load(warehouse, shop, FEBRUARY).counts["dim_customer"]["inserted"]
        == new_versions
    )


def test_failed_run_publishes_nothing_and_is_logged(spark, root, shop, tmp_path):
    warehouse = Warehouse(spark, root)
    with pytest.raises(ParameterError):
        load(
            warehouse,
            shop,
            JANUARY,
            start_date=date(2025, 1, 2),
            end_date=date(2025, 1, 1),
        )

    assert warehouse.store.snapshot().tables() == []
    assert list(tmp_path.rglob("*.parquet")) == []
    assert collect_sorted_rows(warehouse.log.read(), "run_status", "error_message") == [
        ("Failed", "StartDate cannot be after EndDate.")
    ]


def test_duplicate_business_key_fails_run(spark, root, shop):
    extract = shop.extract(JANUARY)
    extract_with_duplicate = extract._replace(
        products=extract.products.union(extract.products.where("product_id = 11"))
    )
    with pytest.raises(
        ConstraintError, match="stg_products: more than one row has product_id 11"
    ):
        Warehouse(spark, root, ["stg_products"]).run(extract_with_duplicate, JANUARY)


def test_null_in_required_column_fails_run(spark, root, shop):
    shop.products[13] = (None, "tech", Decimal(1), DEFAULT_CREATED_AT)
    with pytest.raises(ConstraintError, match="lacks product_name"):
        load(Warehouse(spark, root, ["stg_products"]), shop, JANUARY)


def test_out_of_order_extract_is_rejected(spark, root, shop):
    warehouse = Warehouse(spark, root, ["stg_products"])
    load(warehouse, shop, FEBRUARY)
    assert warehouse.catch_up(shop.extract(JANUARY)) == []
    with pytest.raises(ParameterError, match="older"):
        load(warehouse, shop, JANUARY)


def test_string_over_max_length_fails_run_only_when_lengths_are_enforced(
    spark, root, shop
):
    shop.customers[1] = (
        "\N{GRINNING FACE}" * 100,
        "x" * 100,
        f" {'x' * 255} ",
        DEFAULT_CREATED_AT,
    )
    load(Warehouse(spark, root, ["stg_customers"], enforce_lengths=True), shop, JANUARY)
    shop.customers[2] = ("x" * 101, "Tanaka", None, DEFAULT_CREATED_AT)
    with pytest.raises(
        ConstraintError,
        match="stg_customers.first_name is longer than 100 for customer_id 2",
    ):
        load(
            Warehouse(spark, root, ["stg_customers"], enforce_lengths=True),
            shop,
            FEBRUARY,
        )
    assert (
        load(Warehouse(spark, root, ["stg_customers"]), shop, FEBRUARY).counts[
            "stg_customers"
        ]["updated"]
        == 1
    )


def test_backfill_fails_on_overflow_even_if_later_extract_corrects_it(
    spark, root, shop
):
    corrected_extract = shop.extract(FEBRUARY)
    shop.order_items[1000] = (100, 10, 1000, Decimal("99999999.99"))
    extracts = Extracts(*map(DataFrame.union, shop.extract(JANUARY), corrected_extract))
    with pytest.raises(PySparkException, match="sales_amount does not fit"):
        Warehouse(spark, root).backfill(extracts)


def test_run_writes_only_changed_rows_and_compaction_preserves_data_and_history(
    spark, root, shop
):
    warehouse = Warehouse(spark, root, ["stg_products"])
    load(warehouse, shop, JANUARY)
    for price, extract_ts in (31, FEBRUARY), (32, MARCH), (32, MARCH):
        shop.products[10] = ("Kettle", " APPLIANCE", Decimal(price), DEFAULT_CREATED_AT)
        load(warehouse, shop, extract_ts)
    assert (
        sum(pq.read_metadata(path).num_rows for path in Path(root).rglob("*.parquet"))
        == 3 + 1 + 1
    )

    warehouse.compact()

    assert collect_sorted_rows(
        warehouse.read("stg_products"), "product_id", "price"
    ) == [(10, 32), (11, 12), (12, 8)]
    assert collect_sorted_rows(
        warehouse.changes("stg_products", 1),
        "extract_ts",
        "price",
        "change_type",
        "changed_columns",
    ) == [
        (FEBRUARY, 31, "UPDATE", "price|staged_date"),
        (MARCH, 32, "UPDATE", "price|staged_date"),
    ]


def test_journal_records_reversals_and_late_arriving_dimensions_rekey_facts(
    spark, root, shop
):
    warehouse = Warehouse(spark, root, list(SCHEMAS))
    load(warehouse, shop, JANUARY)
    shop.order_items[1000] = (100, 10, 3, Decimal(30))
    del shop.order_items[1001]
    shop.products[12] = ("Kite", "tech", Decimal(8), DEFAULT_CREATED_AT)
    for _ in ("run", "repeat"):
        load(warehouse, shop, FEBRUARY)

    journal_df = warehouse.read("sales_journal")
    assert collect_sorted_rows(
        journal_df, "order_item_id", "entry_no", "extract_ts", "reason", "sales_amount"
    ) == [
        (1000, 1, JANUARY, None, 59),
        (1000, 2, FEBRUARY, "CHANGED", -59),
        (1000, 3, FEBRUARY, None, 90),
        (1001, 1, JANUARY, None, 12),
        (1001, 2, FEBRUARY, "GONE_FROM_SOURCE", -12),
        (1002, 1, FEBRUARY, None, 8),
    ]
    complete_sales_df = warehouse.read("fact_sales_complete")
    assert collect_sorted_rows(
        complete_sales_df,
        "sales_key",
        "order_item_id",
        "customer_key",
        "product_key",
        "rekeyed_extract_ts",
    ) == [
        (1, 1000, 1, 1, None),
        (2, 1001, 2, 2, None),
        (3, 1002, 1, 3, FEBRUARY),
        (4, 1003, -1, 1, None),
    ]
    assert collect_sorted_values(warehouse.read("dim_customer"), "customer_key") == [
        -1,
        1,
        2,
    ]


def test_sales_amount_overflow_fails_with_ansi_mode_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", "false")
    rows = [(None, 1, 1, 1, 1, 20250105, 1000, Decimal("99999999.99"), None)]
    with pytest.raises(PySparkException, match="sales_amount does not fit"):
        facts.select_fact_columns(
            local_table(session, rows, SCHEMAS["fact_sales"])
        ).collect()


def test_backfill_then_catch_up_matches_incremental_loads(spark, tmp_path, awkward_dir):
    extracts = Extracts.read(spark, awkward_dir)
    incremental = Warehouse(spark, str(tmp_path / "a"))
    backfilled = Warehouse(spark, str(tmp_path / "b"))
    incremental.catch_up(extracts)

    backfilled.backfill(
        Extracts(*(df.where("extract_ts < '2026-06-01'") for df in extracts))
    )
    assert len(backfilled.catch_up(extracts)) == 1

    for expected_df, actual_df in zip(incremental.tables(), backfilled.tables()):
        assert collect_sorted_rows(actual_df.drop("sales_key")) == collect_sorted_rows(
            expected_df.drop("sales_key")
        )
    sales_keys = collect_sorted_values(backfilled.read("fact_sales"), "sales_key")
    assert sales_keys and sales_keys == list(range(1, len(sales_keys) + 1))
    with pytest.raises(ParameterError, match="empty"):
        backfilled.backfill(extracts)


def test_calendar_covers_every_day_in_long_date_range(spark):
    calendar_df = calendar_days(spark, date(1, 1, 1), date(2400, 12, 31))
    assert calendar_df.select("date_key").distinct().count() == 6 * (400 * 365 + 97)
    assert collect_sorted_rows(calendar_df.where("date_key = 20240229")) == [
        (20240229, date(2024, 2, 29), 2024, 2, "February", 1, 1)
    ]
