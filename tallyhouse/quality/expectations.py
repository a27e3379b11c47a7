"""Unique key, foreign key, not-null, domain and length constraints on the input tables, and their audits."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, trim

from tallyhouse.functions.text import fold
from tallyhouse.lakehouse.validation import TRANSACTION_TYPES
from tallyhouse.operators.joins import union_all
from tallyhouse.quality import integrity
from tallyhouse.warehouse import model
from tallyhouse.warehouse.staging import CATEGORIES, ORDER_STATUSES

TableReader = Callable[[str], DataFrame]


class ForeignKey(NamedTuple):
    child: str
    parent: str
    column: str
    within: tuple[str, ...] = ()


UNIQUE_KEYS = {
    "src_customers": ("customer_id", "extract_ts"),
    "src_products": ("product_id", "extract_ts"),
    "src_orders": ("order_id", "extract_ts"),
    "src_order_items": ("order_item_id", "extract_ts"),
    "legacy_dim_customer": ("customer_key",),
    "accounts": ("account_id",),
    "ledger_transactions": ("transaction_id",),
    "raw_transactions": ("transaction_id", "batch_date"),
}

FOREIGN_KEYS = {
    "order_customer": ForeignKey(
        "src_orders", "src_customers", "customer_id", ("extract_ts",)
    ),
    "item_order": ForeignKey(
        "src_order_items", "src_orders", "order_id", ("extract_ts",)
    ),
    "item_product": ForeignKey(
        "src_order_items", "src_products", "product_id", ("extract_ts",)
    ),
    "account_customer": ForeignKey("accounts", "src_customers", "customer_id"),
    "ledger_account": ForeignKey("ledger_transactions", "accounts", "account_id"),
    "raw_account": ForeignKey("raw_transactions", "accounts", "account_id"),
}

# All other columns of these tables are required.
OPTIONAL_COLUMNS = {
    "src_customers": ("first_name", "email"),
    "src_products": (),
    "src_orders": (),
    "src_order_items": (),
    "raw_transactions": ("created_date", "amount", "currency", "transaction_type"),
}

# Table name -> (categorical column, normalization applied before comparing, allowed values).
DOMAINS = {
    "src_products": ("category", fold, tuple(CATEGORIES)),
    "src_orders": ("order_status", fold, tuple(ORDER_STATUSES)),
    "raw_transactions": ("transaction_type", trim, TRANSACTION_TYPES),
    "accounts": ("account_type", col, ("Checking", "Savings")),
}

# Input tables whose string columns must fit the lengths declared in the warehouse schema.
MAX_LENGTHS = {
    "src_customers": model.MAX_LENGTHS["customers"],
    "legacy_dim_customer": model.MAX_LENGTHS["customers"],
    "src_products": model.MAX_LENGTHS["products"],
    "legacy_dim_product": model.MAX_LENGTHS["products"],
    "src_orders": model.MAX_LENGTHS["orders"],
}


def _union_reports(label_column: str, reports: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        report_df.select(lit(name).alias(label_column), "*")
        for name, report_df in reports.items()
    )


def audit_keys(read_table: TableReader) -> DataFrame:
    reports = {
        table: integrity.key_report(read_table(table), keys)
        for table, keys in UNIQUE_KEYS.items()
    }
    return _union_reports("table_name", reports)


def audit_foreign_keys(read_table: TableReader) -> DataFrame:
    reports = {
        name: integrity.foreign_key_report(
            read_table(fk.child), read_table(fk.parent), fk.column, fk.within
        )
        for name, fk in FOREIGN_KEYS.items()
    }
    return _union_reports("check_name", reports)


def audit_nulls(read_table: TableReader) -> DataFrame:
    reports = {
        table: integrity.null_report(read_table(table), optional)
        for table, optional in OPTIONAL_COLUMNS.items()
    }
    return _union_reports("table_name", reports)


def audit_domains(read_table: TableReader) -> DataFrame:
    reports = {
        table: integrity.domain_report(
            read_table(table), column, normalize(column), allowed_values
        )
        for table, (column, normalize, allowed_values) in DOMAINS.items()
    }
    return _union_reports("table_name", reports)


def audit_lengths(read_table: TableReader) -> DataFrame:
    reports = {
        table: integrity.length_report(read_table(table), max_lengths)
        for table, max_lengths in MAX_LENGTHS.items()
    }
    return _union_reports("table_name", reports)
