"""Jobs that train and apply each model on the input tables in a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.lakehouse.inputs import read_accepted_transactions
from tallyhouse.learning.cancellation import predict_cancellation_risk
from tallyhouse.learning.categories import suggest_categories
from tallyhouse.learning.forecast import aggregate_daily_units, fit_trend_and_weekdays
from tallyhouse.learning.segments import segment_accounts
from tallyhouse.operators.snapshots import latest_snapshot
from tallyhouse.sources.tables import read_table
from tallyhouse.warehouse.model import read_latest_extract


def _read_at_latest_orders_extract(
    spark: SparkSession, data_dir: str, *tables: str
) -> list[DataFrame]:
    orders = read_table(spark, data_dir, "src_orders")
    return [
        latest_snapshot(read_table(spark, data_dir, table), "extract_ts", of=orders)
        for table in tables
    ]


def learn_product_category(
    spark: SparkSession, data_dir: str, test_from: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Predict a category for every current product, including those rejected in staging."""
    return suggest_categories(
        read_latest_extract(spark, data_dir, "src_products"), test_from
    )


def learn_order_cancellation(
    spark: SparkSession, data_dir: str, test_from: datetime = datetime(2026, 3, 1)
) -> DataFrame:
    """Predict the cancellation probability of each current order. Pending orders already count as sales."""
    return predict_cancellation_risk(
        *_read_at_latest_orders_extract(
            spark, data_dir, "src_orders", "src_order_items"
        ),
        test_from
    )


def learn_account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into four segments by transaction behavior."""
    return segment_accounts(read_accepted_transactions(spark, data_dir))


def learn_daily_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 1, 1),
    train_through: date = date(2026, 6, 30),
    end_date: date = date(2026, 8, 31),
) -> DataFrame:
    """Return daily units per category, with fitted values for the training period and forecasts after it."""
    tables = _read_at_latest_orders_extract(
        spark, data_dir, "src_orders", "src_order_items", "src_products"
    )
    return fit_trend_and_weekdays(
        aggregate_daily_units(*tables, start_date, end_date), train_through
    )
