"""Clean, validate and upsert source rows into staging. Invalid rows are kept with a validation message.

Lookups are scoped to each extract, so the same rules work on a single extract or on many at once.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, zeroifnull

from tallyhouse.functions.text import fold, concat_matching_labels, standardize_code
from tallyhouse.operators.constraints import enforce_constraints, length_violations
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.operators.upsert import upsert
from tallyhouse.warehouse.loading import LoadContext
from tallyhouse.warehouse.model import MAX_LENGTHS, Extracts

COMPLETED = "Completed"
PENDING = "Pending"
CANCELLED = "Cancelled"

# Mappings from lowercase source system codes to standardized warehouse values.
CATEGORIES = {"tech": "Technology", "clothing": "Clothing", "appliance": "Appliance"}
ORDER_STATUSES = {
    "done": COMPLETED,
    "pend": PENDING,
    "pending": PENDING,
    "cancel": CANCELLED,
}


class ValidationRule(NamedTuple):
    """A prepared row fails if SQL predicate ``broken_when`` holds. Reports use ``code``; staged rows get ``message``."""

    code: str
    message: str
    broken_when: str


@dataclass(frozen=True)
class StagingTable:
    """Staging table definition for one ``source`` table in ``Extracts``.

    ``prepare`` returns the key, ``columns``, ``extract_ts`` and any other columns the rules need. It may also
    read the source tables listed in ``looks_up``.
    """

    source: str
    key: str
    columns: tuple[str, ...]
    prepare: Callable[[Extracts], DataFrame]
    rules: tuple[ValidationRule, ...]
    looks_up: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return f"stg_{self.source}"

    def validate(self, extracts: Extracts) -> DataFrame:
        """Apply the validation rules and return the rows to stage, using ``extract_ts`` as ``staged_date``."""
        messages = concat_matching_labels(
            "; ", {rule.message: expr(rule.broken_when) for rule in self.rules}
        )
        return (
            self.prepare(extracts)
            .withColumn("messages", messages)
            .selectExpr(
                self.key,
                *self.columns,
                "extract_ts AS staged_date",
                "messages = '' AS is_valid",
                "nullif(messages, '') AS validation_message",
            )
        )

    def load(self, run: LoadContext) -> None:
        """Upsert the run's extract. Unchanged rows keep their ``staged_date``; duplicate keys fail the load."""
        merged = upsert(
            run.read(self.name),
            self.validate(run.extract),
            self.key,
            ["staged_date"],
            run.text,
        )
        run.write(self.name, merged, self.key)


def with_first_order(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Add each customer's ``earliest_order_date`` and ``order_count``, regardless of order status."""
    join_keys = ["customer_id", "extract_ts"]
    order_stats = orders.groupBy(*join_keys).agg(
        F.min("order_date").alias("earliest_order_date"),
        count("*").alias("order_count"),
    )
    return customers.join(order_stats, join_keys, "left").withColumns(
        {
            "order_count": zeroifnull("order_count"),
            "created_after_first_order": expr(
                "(created_date > earliest_order_date) IS TRUE"
            ),
        }
    )


def with_std_category(products: DataFrame) -> DataFrame:
    return products.withColumn("std_category", standardize_code("category", CATEGORIES))


def with_std_status(orders: DataFrame) -> DataFrame:
    return orders.withColumn(
        "std_order_status", standardize_code("order_status", ORDER_STATUSES)
    )


def valid_lines(order_items: DataFrame) -> DataFrame:
    """Return the source order lines that pass all staging validation rules."""
    return order_items.where(
        " AND ".join(f"NOT ({rule.broken_when})" for rule in STG_ORDER_ITEMS.rules)
    )


def _prepare_customers(extracts: Extracts) -> DataFrame:
    return with_first_order(extracts.customers, extracts.orders).withColumn(
        "email", fold("email")
    )


def _prepare_orders(extracts: Extracts) -> DataFrame:
    """Add the customer's creation date and standardized status. Drop orders whose customer is not in the extract."""
    registrations = extracts.customers.select(
        "customer_id", "extract_ts", "created_date"
    )
    return with_std_status(
        lookup_join(extracts.orders, registrations, ["customer_id", "extract_ts"])
    )


STG_CUSTOMERS = StagingTable(
    source="customers",
    key="customer_id",
    columns=("first_name", "last_name", "email", "created_date"),
    prepare=_prepare_customers,
    looks_up=("orders",),
    rules=(
        ValidationRule("EMAIL_MISSING", "Email is missing", "email IS NULL"),
        ValidationRule(
            "CREATED_AFTER_FIRST_ORDER",
            "Customer creation date occurs after first order date",
            "created_after_first_order",
        ),
    ),
)

STG_PRODUCTS = StagingTable(
    source="products",
    key="product_id",
    columns=("product_name", "category", "price", "creation_date", "std_category"),
    prepare=lambda extracts: with_std_category(extracts.products),
    rules=(
        ValidationRule(
            "UNKNOWN_CATEGORY", "Unknown Product Category", "std_category IS NULL"
        ),
    ),
)

STG_ORDERS = StagingTable(
    source="orders",
    key="order_id",
    columns=("customer_id", "order_date", "order_status", "std_order_status"),
    prepare=_prepare_orders,
    looks_up=("customers",),
    rules=(
        ValidationRule(
            "UNKNOWN_STATUS", "Unknown Order Status", "std_order_status IS NULL"
        ),
        ValidationRule(
            "ORDER_BEFORE_CUSTOMER",
            "Order date occurs before customer creation date",
            "order_date < created_date",
        ),
    ),
)

STG_ORDER_ITEMS = StagingTable(
    source="order_items",
    key="order_item_id",
    columns=("order_id", "product_id", "quantity", "unit_price"),
    prepare=lambda extracts: extracts.order_items,
    rules=(
        ValidationRule(
            "BAD_QUANTITY", "Quantity must be greater than 0", "quantity <= 0"
        ),
        ValidationRule(
            "BAD_UNIT_PRICE", "UnitPrice must be greater than 0", "unit_price <= 0"
        ),
    ),
)

STAGING_TABLES = (STG_CUSTOMERS, STG_PRODUCTS, STG_ORDERS, STG_ORDER_ITEMS)


def validate_string_lengths(extracts: Extracts, tables: Iterable[StagingTable]) -> None:
    """Raise if any string to be staged exceeds its declared maximum length. Values are never truncated."""
    tables_with_limits = [table for table in tables if table.source in MAX_LENGTHS]
    if checks := [
        length_violations(t.validate(extracts), t.name, t.key, MAX_LENGTHS[t.source])
        for t in tables_with_limits
    ]:
        enforce_constraints("staging", *checks)


def build_validation_summary(extracts: Extracts) -> DataFrame:
    """Count the rows that fail each validation rule, per extract. Each table is aggregated in a single pass."""

    def summarize(table: StagingTable) -> DataFrame:
        failure_counts_sql = ", ".join(
            f"'{rule.code}', count_if({rule.broken_when})" for rule in table.rules
        )
        counts_df = (
            table.prepare(extracts)
            .groupBy("extract_ts")
            .agg(
                count("*").alias("checked_rows"),
                expr(f"map({failure_counts_sql})").alias("failures"),
            )
        )
        return counts_df.selectExpr(
            "extract_ts",
            "checked_rows",
            "explode(failures) AS (rule_code, failed_rows)",
        )

    return (
        union_all(map(summarize, STAGING_TABLES))
        .where("failed_rows > 0")
        .select("extract_ts", "rule_code", "checked_rows", "failed_rows")
        .withColumn("failed_share", col("failed_rows") / col("checked_rows"))
    )
