"""Customer identity resolution and purchase behaviour, computed directly from the order system's extracts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    months_between,
)

from tallyhouse.functions.moments import month_start
from tallyhouse.functions.text import fold
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.cooccurrence import frequent_pairs
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize
from tallyhouse.warehouse.staging import COMPLETED, valid_lines, with_std_status

# The order system's default for customers with no email address.
PLACEHOLDER_EMAIL = "nobody@unknown.invalid"


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention from one extract, grouping customers by the month of their first completed order."""
    completed = with_std_status(orders).where(col("std_order_status") == COMPLETED)
    active_months = (
        completed.where("order_date <= extract_ts")
        .groupBy("customer_id")
        .agg(collect_set(month_start("order_date")).alias("months"))
        .selectExpr("array_min(months) AS cohort_month", "explode(months) AS month")
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    active_counts = active_months.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_customers")
    )
    # Everyone in a cohort is active in its first month, so the maximum count is the cohort size.
    cohorts = active_counts.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return cohorts.withColumn("retention", col("active_customers") / col("cohort_size"))


def product_pair_lift(order_items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Compute the lift of product pairs frequently ordered together in one extract."""
    basket_items = (
        valid_lines(order_items)
        .selectExpr("order_id AS basket", "product_id AS item")
        .distinct()
    )
    basket_items = materialize(basket_items, "baskets")
    pairs = frequent_pairs(basket_items, min_orders).toDF(
        "product_a", "product_b", "pair_orders"
    )
    item_counts = basket_items.groupBy("item").count()
    pairs = lookup_join(pairs, item_counts.toDF("product_a", "orders_a"), ["product_a"])
    pairs = lookup_join(pairs, item_counts.toDF("product_b", "orders_b"), ["product_b"])
    total_orders = basket_items.select(count_distinct("basket").cast("double")).scalar()
    lift_denominator = col("orders_a").cast("double") * col("orders_b")
    return pairs.withColumn(
        "lift", col("pair_orders") * total_orders / lift_denominator
    )


def identity_groups(customers: DataFrame) -> DataFrame:
    """Group customers who have ever shared an email address, directly or transitively.

    Each customer is linked only to the lowest customer id with the same address, so the number of edges per
    address is linear in the number of customers who share it.
    """
    emails = customers.select("customer_id", fold("email").alias("email")).distinct()
    emails = emails.where(
        col("email").contains("@") & (col("email") != PLACEHOLDER_EMAIL)
    )
    email_stats = emails.groupBy("email").agg(
        F.min("customer_id").alias("first"), count("*").alias("holders")
    )
    edges = lookup_join(emails, email_stats.where("holders > 1"), ["email"]).select(
        "customer_id", "first"
    )

    non_root_members = connected_components(edges).toDF("customer_id", "group_id")
    group_sizes = non_root_members.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    customer_groups = (
        customers.select("customer_id")
        .distinct()
        .join(non_root_members, "customer_id", "left")
        .withColumn("group_id", coalesce("group_id", "customer_id"))
    )
    return lookup_join(customer_groups, group_sizes, ["group_id"], "left").fillna(
        1, ["group_size"]
    )
