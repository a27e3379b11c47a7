"""Sales facts that handle late-arriving dimensions by keeping valid lines with no customer or product version yet.

These lines reference the dimension's placeholder (unknown member) so their amounts are still counted. Once the version
arrives, the fact is updated with the real surrogate key and keeps its ``sales_key``.
"""

from pyspark.sql.functions import coalesce, col, expr, struct, when

from tallyhouse.functions.moments import timestamp_ntz_literal
from tallyhouse.operators.upsert import upsert
from tallyhouse.warehouse.dimensions import DIM_CUSTOMER, DIM_PRODUCT, PLACEHOLDER_KEY
from tallyhouse.warehouse.facts import select_fact_columns, valid_lines_with_keys
from tallyhouse.warehouse.loading import LoadContext

FACT_SALES_COMPLETE = "fact_sales_complete"

_SURROGATE_KEYS = [DIM_CUSTOMER.surrogate_key, DIM_PRODUCT.surrogate_key]


def load_complete_facts(run: LoadContext) -> None:
    """Upsert a fact for each valid line of a valid order whose date is in the date dimension."""
    for dimension in DIM_CUSTOMER, DIM_PRODUCT:
        dimension.ensure_placeholder(run.transaction)

    lines = (
        valid_lines_with_keys(run, "left")
        .where("date_key IS NOT NULL")
        .fillna(PLACEHOLDER_KEY, _SURROGATE_KEYS)
    )
    existing_facts = run.read(FACT_SALES_COMPLETE).withColumn(
        "before", struct(*_SURROGATE_KEYS)
    )
    merged = upsert(
        existing_facts,
        select_fact_columns(lines, "customer_id", "product_id"),
        "order_item_id",
    )
    is_rekeyed = expr(
        " OR ".join(
            f"before.{key} = {PLACEHOLDER_KEY} AND {key} <> before.{key}"
            for key in _SURROGATE_KEYS
        )
    )
    audit_cols = {
        "first_extract_ts": coalesce(
            "first_extract_ts", timestamp_ntz_literal(run.now)
        ),
        "rekeyed_extract_ts": when(
            is_rekeyed, timestamp_ntz_literal(run.now)
        ).otherwise(col("rekeyed_extract_ts")),
    }
    run.write(
        FACT_SALES_COMPLETE,
        merged.withColumns(audit_cols).drop("before"),
        "order_item_id",
        "sales_key",
    )
