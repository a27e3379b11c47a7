"""Reports on the star schema. Facts are included regardless of order status unless a report states otherwise."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_format,
    desc,
    explode,
    expr,
    format_string,
    lit,
    row_number,
    size,
)

from tallyhouse.functions.moments import date_key, timestamp_ntz_literal, month_start
from tallyhouse.functions.money import TOTAL_TYPE, total, sum_if
from tallyhouse.operators.joins import lookup_join
from tallyhouse.warehouse.model import WarehouseTables
from tallyhouse.warehouse.staging import COMPLETED

ALL = "ALL"


def _facts_with_dates(tables: WarehouseTables) -> DataFrame:
    """Join the facts to the date dimension, which is broadcast because it has only one row per day."""
    return tables.fact_sales.join(broadcast(tables.dim_date), "date_key")


def _with_product(
    facts: DataFrame, tables: WarehouseTables, *columns: str
) -> DataFrame:
    """Add columns from the product version that each fact references."""
    return lookup_join(
        facts,
        tables.dim_product.select("product_key", "product_id", *columns),
        ["product_key"],
    )


def _with_customer(
    facts: DataFrame, tables: WarehouseTables, *columns: str
) -> DataFrame:
    """Add columns from the customer version that each fact references."""
    return lookup_join(
        facts,
        tables.dim_customer.select("customer_key", "customer_id", *columns),
        ["customer_key"],
    )


def sales_lines(tables: WarehouseTables) -> DataFrame:
    """Return each fact with its date and its customer and product attributes as of the sale."""
    customer_cols = ["first_name", "last_name", "email"]
    product_cols = ["product_name", "category", "price"]
    lines = _with_product(
        _with_customer(_facts_with_dates(tables), tables, *customer_cols),
        tables,
        *product_cols
    )
    measures = ["quantity", "unit_price", "sales_amount"]
    return lines.select(
        "order_item_id",
        "order_id",
        "full_date",
        "customer_id",
        *customer_cols,
        "product_id",
        *product_cols,
        *measures
    )


def sales_by_period(tables: WarehouseTables) -> DataFrame:
    """Roll up sales by month, quarter, year and overall, both per category and across all categories."""
    period_labels = array(
        date_format("full_date", "yyyy-MM"),
        format_string("%04d-Q%d", "calendar_year", "calendar_quarter"),
        date_format("full_date", "yyyy"),
        lit(ALL),
    )
    date_periods = broadcast(
        tables.dim_date.select("date_key", period_labels.alias("periods"))
    )
    order_totals = (
        _with_product(tables.fact_sales, tables, "category")
        .groupBy("order_id", "date_key", "category")
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum("sales_amount").alias("amount"),
        )
    )
    # Each order now has only a few rows. Repartition by order first to avoid shuffling the 8x exploded rows.
    exploded_df = (
        order_totals.repartition("order_id")
        .join(date_periods, "date_key")
        .withColumn("period_label", explode("periods"))
        .withColumn("category", explode(array("category", lit(ALL))))
    )
    return exploded_df.groupBy("period_label", "category").agg(
        F.sum("lines").alias("line_count"),
        count_distinct("order_id").alias("order_count"),
        F.sum("units").alias("units"),
        total("amount").alias("sales_amount"),
    )


def sales_restated(tables: WarehouseTables) -> DataFrame:
    """Aggregate yearly sales by the product's category at the time of sale and its current category."""
    product_sales = (
        _with_product(_facts_with_dates(tables), tables, "category")
        .groupBy("product_id", "calendar_year", col("category").alias("category_then"))
        .agg(
            count("*").alias("line_count"), F.sum("sales_amount").alias("sales_amount")
        )
    )
    current_categories = tables.dim_product.where("is_current").selectExpr(
        "product_id", "category AS category_now"
    )
    return (
        product_sales.join(current_categories, "product_id")
        .groupBy("calendar_year", "category_then", "category_now")
        .agg(
            count("*").alias("product_count"),
            F.sum("line_count").alias("line_count"),
            total("sales_amount").alias("sales_amount"),
        )
    )


def restated_months(
    reported_facts: DataFrame, current_facts: DataFrame, reported_at: datetime
) -> DataFrame:
    """Return the months that had ended when ``reported_facts`` was published and whose sales have since changed."""
    combined_facts = reported_facts.withColumn("is_new", lit(False)).unionByName(
        current_facts.withColumn("is_new", lit(True))
    )
    is_new = col("is_new")
    return (
        combined_facts.where(
            col("date_key") < date_key(month_start(timestamp_ntz_literal(reported_at)))
        )
        .groupBy(
            expr(
                "make_date(int(date_key DIV 10000), int(date_key DIV 100 % 100), 1) AS month_start"
            )
        )
        .agg(
            count_if(~is_new).alias("reported_lines"),
            count_if(is_new).alias("restated_lines"),
            sum_if(~is_new, "sales_amount").alias("reported_amount"),
            sum_if(is_new, "sales_amount").alias("restated_amount"),
        )
        .withColumn(
            "change_amount",
            (col("restated_amount") - col("reported_amount")).cast(TOTAL_TYPE),
        )
        .where("change_amount <> 0 OR restated_lines <> reported_lines")
    )


def top_products(tables: WarehouseTables, places: int = 10) -> DataFrame:
    """Return the top ``places`` products by sales amount per quarter and category, with their current names.

    Spark also applies the rank filter before the shuffle, so no single task ranks an entire category.
    """
    partition_cols = ["calendar_year", "calendar_quarter", "category"]
    product_sales = (
        _with_product(_facts_with_dates(tables), tables, "category")
        .groupBy(*partition_cols, "product_id")
        .agg(
            F.sum("quantity").alias("units"),
            total("sales_amount").alias("sales_amount"),
        )
    )
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        desc("sales_amount"), "product_id"
    )
    top_ranked = product_sales.withColumn(
        "sales_rank", row_number().over(rank_window)
    ).where(col("sales_rank") <= places)
    current_names = tables.dim_product.where("is_current").select(
        "product_id", "product_name"
    )
    return top_ranked.join(current_names, "product_id").select(
        *partition_cols,
        "sales_rank",
        "product_id",
        "product_name",
        "units",
        "sales_amount"
    )


def lifetime_value(tables: WarehouseTables) -> DataFrame:
    """Aggregate each customer's completed sales across all dimension versions, with their current name and email."""
    completed_orders = tables.stg_orders.where(
        col("std_order_status") == COMPLETED
    ).select("order_id")
    customer_sales = (
        _with_customer(
            lookup_join(
                _facts_with_dates(tables), completed_orders, ["order_id"], "left_semi"
            ),
            tables,
        )
        .groupBy("customer_id")
        .agg(
            count_distinct("order_id").alias("order_count"),
            size(collect_set("customer_key")).cast("bigint").alias("versions_used"),
            total("sales_amount").alias("sales_amount"),
            F.min("full_date").alias("first_sale_date"),
            F.max("full_date").alias("last_sale_date"),
        )
    )
    customers = tables.dim_customer.where("is_current").select(
        "customer_id", "last_name", "email"
    )
    return customers.join(customer_sales, "customer_id", "left").fillna(
        0, ["order_count", "versions_used", "sales_amount"]
    )


def price_variance(tables: WarehouseTables) -> DataFrame:
    """Compare each product's actual sales with the amount at list price. Every version holds the latest price."""
    product_sales = (
        _with_product(tables.fact_sales, tables, "price")
        .groupBy("product_id", col("price").alias("list_price"))
        .agg(
            F.sum("quantity").alias("units"),
            total("sales_amount").alias("sales_amount"),
            count_if(col("unit_price") < col("price")).alias("lines_below_list"),
        )
    )
    return product_sales.withColumn(
        "amount_at_list", (col("units") * col("list_price")).cast(TOTAL_TYPE)
    ).select(
        "product_id",
        "list_price",
        "units",
        "sales_amount",
        "amount_at_list",
        (col("sales_amount") - col("amount_at_list"))
        .cast(TOTAL_TYPE)
        .alias("variance_amount"),
        "lines_below_list",
    )
