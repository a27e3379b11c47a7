"""Forecast daily units per category using a least-squares linear trend with one intercept per weekday."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    explode,
    lit,
    regr_slope,
    to_date,
    weekday,
    when,
    zeroifnull,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.warehouse.calendar import calendar_days
from tallyhouse.warehouse.staging import (
    CATEGORIES,
    COMPLETED,
    valid_lines,
    with_std_category,
    with_std_status,
)


def aggregate_daily_units(
    orders: DataFrame,
    order_items: DataFrame,
    products: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Sum the units of completed orders in a single extract by category and day, filling days without sales with 0."""
    completed = with_std_status(orders).where(col("std_order_status") == COMPLETED)
    order_dates = completed.select(
        "order_id", to_date("order_date").alias("sales_date")
    )
    product_categories = (
        with_std_category(products)
        .selectExpr("product_id", "std_category AS category")
        .dropna()
    )
    lines = lookup_join(
        lookup_join(valid_lines(order_items), order_dates, ["order_id"]),
        product_categories,
        ["product_id"],
    )
    daily_units = lines.groupBy("category", "sales_date").agg(
        F.sum("quantity").alias("units")
    )
    date_spine = calendar_days(orders.sparkSession, start_date, end_date).select(
        explode(lit(list(CATEGORIES.values()))).alias("category"),
        col("full_date").alias("sales_date"),
    )
    return date_spine.join(daily_units, ["category", "sales_date"], "left").fillna(
        0, ["units"]
    )


def fit_trend_and_weekdays(daily_units: DataFrame, train_through: date) -> DataFrame:
    """Add ``predicted_units`` for every day, training only on days up to and including ``train_through``.

    With one intercept per weekday, the least-squares slope equals the slope of the data centered on its weekday means
    (Frisch-Waugh-Lovell), so two windows over the daily rows give the exact solution.
    """

    def if_training(value: Column) -> Column:
        return when(col("is_training"), value)

    weekday_window = Window.partitionBy("category", weekday("sales_date"))
    category_window = Window.partitionBy("category")
    day_offset = datediff("sales_date", lit(train_through))
    centered = daily_units.withColumn("is_training", day_offset <= 0).withColumns(
        {
            "day": day_offset - avg(if_training(day_offset)).over(weekday_window),
            "level": avg(if_training(col("units"))).over(weekday_window),
        }
    )
    slope = regr_slope(if_training(col("units") - col("level")), col("day")).over(
        category_window
    )
    predicted = col("level") + zeroifnull(slope) * col("day")
    return centered.select(
        *daily_units.columns, "is_training", predicted.alias("predicted_units")
    )
