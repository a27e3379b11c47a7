"""An append-only sales journal whose totals stay correct when the source retracts a sale.

Facts are never deleted, so their totals include lines that have since been removed or become invalid. The journal
records every non-stale fact as a ``SALE``, and offsets it with a ``REVERSAL`` with negated measures in the run in
which the fact becomes stale or changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from tallyhouse.functions.moments import timestamp_ntz_literal
from tallyhouse.operators.upsert import keep_latest
from tallyhouse.sources.store import Snapshot
from tallyhouse.warehouse.facts import (
    FACT_COLUMNS,
    enforce_dimension_keys,
    find_stale_facts,
)
from tallyhouse.warehouse.loading import LoadContext
from tallyhouse.warehouse.model import WarehouseTables

SALES_JOURNAL = "sales_journal"
# Table of order line ids from the latest extract that contained any.
_SOURCE_LINES = "source_order_items"

_JOURNAL_COLUMNS = [*FACT_COLUMNS, "sales_amount"]


def load_journal(run: LoadContext) -> None:
    """Append the entries needed to reconcile unreversed sales with non-stale facts. The load is idempotent."""
    tables = WarehouseTables.read(run.transaction)
    stale = find_stale_facts(tables, _refresh_source_lines(run)).select(
        "order_item_id", "reason"
    )
    facts = tables.fact_sales.select(
        "order_item_id", struct(*_JOURNAL_COLUMNS).alias("fact")
    )

    journal = run.read(SALES_JOURNAL).withColumn("sale", struct(*_JOURNAL_COLUMNS))
    latest_entries = keep_latest(journal, ["order_item_id"], "entry_no")
    latest_entries = latest_entries.selectExpr(
        "order_item_id", "entry_no", "if(entry_type = 'SALE', sale, NULL) AS sale"
    )

    lines = facts.join(stale, "order_item_id", "left").join(
        latest_entries, "order_item_id", "left"
    )
    lines = lines.withColumn("fact", expr("if(reason IS NULL, fact, NULL)")).where(
        "NOT fact <=> sale"
    )
    sale = col("sale")
    negated = sale.withField("quantity", -sale.quantity).withField(
        "sales_amount", -sale.sales_amount
    )
    stack_expr = """stack(2, 'REVERSAL', coalesce(reason, 'CHANGED'), negated, entry_no + 1,
        'SALE', string(NULL), fact, zeroifnull(entry_no) + nvl2(sale, 2, 1)) AS (entry_type, reason, entry, entry_no)"""
    entries = (
        lines.withColumn("negated", negated)
        .selectExpr(stack_expr)
        .where("entry IS NOT NULL")
    )
    journal_rows = entries.select(
        "entry.*",
        "entry_no",
        timestamp_ntz_literal(run.now).alias("extract_ts"),
        "entry_type",
        "reason",
    )
    run.transaction.append(SALES_JOURNAL, journal_rows)


def check_journal(tables: Snapshot) -> None:
    enforce_dimension_keys(tables, SALES_JOURNAL)


def _refresh_source_lines(run: LoadContext) -> DataFrame:
    ids = run.extract.order_items.select("order_item_id")
    if ids.isEmpty():
        return run.transaction.read_or_empty(_SOURCE_LINES, ids.schema)
    return run.transaction.replace(_SOURCE_LINES, ids)
