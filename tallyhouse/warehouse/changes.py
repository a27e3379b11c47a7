"""Change data capture between consecutive full extracts of the order system."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from tallyhouse.functions.text import (
    TextComparison,
    get_first_matching_label,
    fold,
    concat_matching_labels,
)
from tallyhouse.operators.snapshots import compare_snapshots
from tallyhouse.operators.upsert import columns_differ_sql
from tallyhouse.warehouse.dimensions import DIM_CUSTOMER
from tallyhouse.warehouse.staging import CANCELLED, COMPLETED, PENDING, with_std_status


def change_feed(extracts: DataFrame, key: str) -> DataFrame:
    """Return the INSERT, UPDATE and DELETE rows between consecutive extracts of a table.

    Inserts and updates contain the new values; deletes contain the last known values.
    """
    value_columns = extracts.drop(key, "extract_ts").columns
    exists_before = col("before").isNotNull()
    exists_after = col("after").isNotNull()
    changed_columns = concat_matching_labels(
        "|",
        {name: expr(f"NOT before.{name} <=> after.{name}") for name in value_columns},
    )
    change_type = get_first_matching_label(
        {"INSERT": ~exists_before, "DELETE": ~exists_after, "UPDATE": lit(True)}
    )
    return (
        compare_snapshots(extracts, key, "extract_ts", value_columns)
        .where("NOT before <=> after")
        .withColumn("row", coalesce("after", "before"))
        .select(
            key,
            "extract_ts",
            change_type.alias("change_type"),
            when(exists_before & exists_after, changed_columns)
            .otherwise("")
            .alias("changed_columns"),
            "row.*",
        )
    )


def status_transitions(orders: DataFrame) -> DataFrame:
    """Count orders per extract by previous and current standardized status, including 'Unknown' and 'Absent'."""
    states = with_std_status(orders).withColumn(
        "state", coalesce("std_order_status", lit("Unknown"))
    )
    return (
        compare_snapshots(states, "order_id", "extract_ts", ["state"])
        .where(~col("is_first"))
        .groupBy(
            "extract_ts",
            coalesce("before.state", lit("Absent")).alias("from_status"),
            coalesce("after.state", lit("Absent")).alias("to_status"),
        )
        .agg(count("*").alias("order_count"))
    )


def order_lifecycles(orders: DataFrame) -> DataFrame:
    """Return the latest state of each order, with the timestamp of the first extract showing each status.

    Sales facts ignore order status, so use this to find orders returned after completion and the number of days
    that open orders have been pending. An order deleted from the source, or dated after the last extract that
    contained it, is flagged accordingly and has a null ``days_pending``.
    """
    status = col("std_order_status")
    milestones = {
        "pending_ts": PENDING,
        "completed_ts": COMPLETED,
        "cancelled_ts": CANCELLED,
    }
    lifecycles = (
        with_std_status(orders)
        .groupBy("order_id")
        .agg(
            *(
                max_by(column, "extract_ts").alias(column)
                for column in ("customer_id", "order_date", "std_order_status")
            ),
            F.min("extract_ts").alias("first_seen_ts"),
            F.max("extract_ts").alias("last_seen_ts"),
            *(
                F.min(when(status == name, col("extract_ts"))).alias(column)
                for column, name in milestones.items()
            ),
        )
    )
    is_deleted = col("last_seen_ts") < orders.select(F.max("extract_ts")).scalar()
    is_future_dated = col("order_date") > col("last_seen_ts")
    is_pending = (status == PENDING) & ~is_deleted & ~is_future_dated
    return lifecycles.withColumns(
        {
            "is_returned": status.eqNullSafe(CANCELLED)
            & col("completed_ts").isNotNull(),
            "is_gone": is_deleted,
            "is_future_dated": is_future_dated,
            "days_pending": when(is_pending, datediff("last_seen_ts", "order_date")),
        }
    )


def cosmetic_changes(customers: DataFrame) -> DataFrame:
    """Return the changes that create a customer version, flagging those a case-insensitive database would ignore.

    This shows how ``TextComparison.LOOSE`` would affect a warehouse's dimension history.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("extract_ts")
    with_previous = customers.withColumn("email", fold("email")).withColumn(
        "before",
        lag(struct("extract_ts", *DIM_CUSTOMER.versioned)).over(customer_window),
    )

    def concat_changed_columns(comparison: TextComparison) -> Column:
        conditions = {
            name: columns_differ_sql(
                customers.schema, [name], "before.", "", comparison
            )
            for name in DIM_CUSTOMER.versioned
        }
        return concat_matching_labels(
            "|", {name: expr(condition) for name, condition in conditions.items()}
        )

    return (
        with_previous.where(col("before").isNotNull())
        .select(
            "customer_id",
            "extract_ts",
            col("before.extract_ts").alias("previous_extract_ts"),
            concat_changed_columns(TextComparison.EXACT).alias("exact_columns"),
            concat_changed_columns(TextComparison.LOOSE).alias("loose_columns"),
        )
        .where("exact_columns <> ''")
        .withColumn("is_cosmetic", col("loose_columns") == "")
    )
