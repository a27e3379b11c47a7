"""Streaming jobs for order system extracts. Records are ordered by ``extract_ts``, not by arrival time."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.functions.money import total
from tallyhouse.operators.history import build_history
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.upsert import keep_latest
from tallyhouse.sources.merged import MergeOnReadTable
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore, Transaction
from tallyhouse.streaming.sinks import LiveTable, StreamJob
from tallyhouse.warehouse.dimensions import DIM_PRODUCT
from tallyhouse.warehouse.facts import line_amount
from tallyhouse.warehouse.staging import valid_lines, with_std_category, with_std_status

CURRENT_ORDERS = MergeOnReadTable(
    "current_orders",
    ["order_id"],
    partial(keep_latest, order_by="extract_ts", earliest=["first_extract_ts"]),
)
PRODUCT_OBSERVATIONS = "product_observations"
PRODUCT_HISTORY = LiveTable(
    "product_history",
    ["product_id", "version_no"],
    internal=["opened_at", "observed_until"],
)
ORDER_TOTALS = LiveTable("order_totals", ["order_id", "extract_ts"])


def keep_current_orders(orders: DataFrame, store: TableStore) -> StreamJob:
    """Build a job that upserts each order's latest row. Late-arriving older rows only affect ``first_extract_ts``."""
    orders_df = with_std_status(orders).selectExpr(
        "order_id",
        "customer_id",
        "order_date",
        "order_status",
        "std_order_status",
        "extract_ts",
        "extract_ts AS first_extract_ts",
    )

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        CURRENT_ORDERS.upsert(transaction, CURRENT_ORDERS.merge(batch_df))

    return StreamJob(orders_df, store, CURRENT_ORDERS.name, write_batch)


def keep_product_history(products: DataFrame, store: TableStore) -> StreamJob:
    """Build a job that maintains the SCD Type 2 product history.

    A row newer than all previous rows for its product extends the stored history. A late row can fall between two
    existing ones, so valid observations are also stored, and are re-read only for products with late rows.
    Adding a row never shortens a history, so upserting by version number leaves no stale versions.
    """
    valid_df = with_std_category(products).where(col("std_category").isNotNull())
    observations_df = valid_df.withColumn("category", col("std_category")).drop(
        "std_category"
    )

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        batch_df = transaction.append_merging(PRODUCT_OBSERVATIONS, batch_df)
        df = (
            _with_prior_observations(transaction, batch_df)
            if transaction.has(PRODUCT_HISTORY.name)
            else batch_df
        )
        versions_df = build_history(
            df, DIM_PRODUCT, "extract_ts", last_time_as="observed_until"
        )
        PRODUCT_HISTORY.upsert(transaction, versions_df)

    return StreamJob(observations_df, store, PRODUCT_HISTORY.name, write_batch)


def _with_prior_observations(
    transaction: Transaction, batch_df: DataFrame
) -> DataFrame:
    """Union the micro-batch with the prior observations needed to rebuild the full history of its products."""
    versions_df = PRODUCT_HISTORY.read_with_internals(transaction)
    earliest_df = batch_df.groupBy("product_id").agg(
        F.min("extract_ts").alias("earliest")
    )
    versions_df = materialize(versions_df.join(earliest_df, "product_id"), "versions")
    late_ids_df = versions_df.where("earliest <= observed_until").select("product_id")

    # Reconstruct each stored version's initial observation. The first version retains that row's creation date.
    prior_df = versions_df.withColumns(
        {"extract_ts": col("opened_at"), DIM_PRODUCT.born: col("effective_from")}
    )
    incremental_df = batch_df.unionByName(prior_df.select(*batch_df.columns))
    if late_ids_df.isEmpty():
        return incremental_df
    replay_df = transaction.read(PRODUCT_OBSERVATIONS).join(
        late_ids_df, "product_id", "left_semi"
    )
    return incremental_df.join(late_ids_df, "product_id", "left_anti").unionByName(
        replay_df.distinct()
    )


def keep_order_totals(
    orders: DataFrame, order_items: DataFrame, store: TableStore
) -> StreamJob:
    """Build a job that maintains totals per order and extract, whether the order or its lines arrive first.

    Both streams are unioned into one aggregation with one state row per order, whereas a stream-stream join would
    retain every line. The lines of very large orders are also partially aggregated before the shuffle.
    """
    order_keys = ["order_id", "extract_ts"]
    headers_df = orders.select(*order_keys, "customer_id", "order_date")
    lines_df = valid_lines(order_items).select(*order_keys, "quantity", "unit_price")
    totals_df = (
        union_all([headers_df, lines_df])
        .groupBy(*order_keys)
        .agg(
            F.max("customer_id").alias("customer_id"),
            F.max("order_date").alias("order_date"),
            count("quantity").alias("line_count"),
            F.sum("quantity").alias("units"),
            total(line_amount()).alias("order_amount"),
        )
    )
    return ORDER_TOTALS.kept_by(
        totals_df.where("order_date IS NOT NULL AND line_count > 0"), store
    )
