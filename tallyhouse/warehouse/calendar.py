"""The date dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, date_add

from tallyhouse.errors import ParameterError
from tallyhouse.functions.moments import date_key, day_literal
from tallyhouse.operators.constraints import enforce_constraints, unique
from tallyhouse.operators.upsert import INSERTED, UNCHANGED, UPDATED
from tallyhouse.sources.store import Snapshot, Transaction
from tallyhouse.warehouse.loading import LoadContext
from tallyhouse.warehouse.model import read_warehouse_table

DIM_DATE = "dim_date"

# Default date range for sales reporting; a run can override it.
DEFAULT_START = date(2024, 1, 1)
DEFAULT_END = date(2026, 12, 31)


def calendar_days(
    spark: SparkSession, start_date: date, end_date: date, load_no: int = 1
) -> DataFrame:
    """Return one row per day in the inclusive range. Month names are English regardless of locale."""
    if start_date > end_date:
        raise ParameterError("StartDate cannot be after EndDate.")
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    days = offsets.select(
        date_add(day_literal(start_date), col("id").cast("int")).alias("full_date")
    )
    return days.withColumn("date_key", date_key("full_date")).selectExpr(
        "date_key",
        "full_date",
        "year(full_date) AS calendar_year",
        "month(full_date) AS calendar_month",
        "date_format(full_date, 'MMMM') AS month_name",
        "quarter(full_date) AS calendar_quarter",
        f"{load_no} AS load_no",
    )


def extend_dim_date(
    transaction: Transaction, start_date: date, end_date: date
) -> dict[str, int]:
    """Append any missing dates in the range and return the change counts. ``load_no`` identifies each load."""
    load_no = (transaction.mark("calendar_loads") or 0) + 1
    requested = calendar_days(transaction.spark, start_date, end_date, load_no)
    existing = read_warehouse_table(transaction, DIM_DATE)
    in_range = col("full_date").between(day_literal(start_date), day_literal(end_date))
    existing_count, in_range_count = existing.agg(
        count("*"), count_if(in_range)
    ).first()
    missing_count = (end_date - start_date).days + 1 - in_range_count
    if missing_count:
        transaction.append(DIM_DATE, requested.join(existing, "date_key", "left_anti"))
    transaction.set_mark("calendar_loads", load_no)
    return {INSERTED: missing_count, UPDATED: 0, UNCHANGED: existing_count}


def load_calendar(run: LoadContext) -> None:
    run.counts[DIM_DATE] = extend_dim_date(
        run.transaction, run.start_date, run.end_date
    )


def check_calendar(tables: Snapshot) -> None:
    """Fail on duplicate dates, which would duplicate facts. The table is always small enough for one partition."""
    days = tables.read(DIM_DATE).coalesce(1)
    enforce_constraints(DIM_DATE, unique(days, "date_key"), unique(days, "full_date"))
