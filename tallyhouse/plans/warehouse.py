"""Warehouse pipeline: load eight tables from one extract, validate them, publish atomically and log the run."""

from collections.abc import Callable, Collection, Iterable
from datetime import date, datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.errors import ParameterError
from tallyhouse.functions.moments import timestamp_ntz_literal
from tallyhouse.functions.text import TextComparison
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.upsert import CHANGES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.run_log import Run, RunLog, RunStatus
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.store import Snapshot, TableStore
from tallyhouse.warehouse.backfill import backfill_warehouse
from tallyhouse.warehouse.calendar import (
    DEFAULT_END,
    DEFAULT_START,
    DIM_DATE,
    check_calendar,
    load_calendar,
)
from tallyhouse.warehouse.change_log import read_changed_rows, normalize_changes
from tallyhouse.warehouse.dimensions import DIM_CUSTOMER, DIM_PRODUCT
from tallyhouse.warehouse.facts import (
    FACT_SALES,
    check_fact_keys,
    check_facts,
    load_facts,
)
from tallyhouse.warehouse.journal import SALES_JOURNAL, check_journal, load_journal
from tallyhouse.warehouse.loading import LoadContext, rewrite
from tallyhouse.warehouse.model import (
    Extracts,
    WarehouseTables,
    read_warehouse_table,
    updates_table_name,
)
from tallyhouse.warehouse.reports import restated_months
from tallyhouse.warehouse.staging import (
    STAGING_TABLES,
    STG_CUSTOMERS,
    STG_ORDER_ITEMS,
    STG_ORDERS,
    STG_PRODUCTS,
    validate_string_lengths,
)
from tallyhouse.warehouse.unknown_members import (
    FACT_SALES_COMPLETE,
    load_complete_facts,
)

TABLE_LOADERS = {
    **{
        table.name: table.load for table in (*STAGING_TABLES, DIM_CUSTOMER, DIM_PRODUCT)
    },
    DIM_DATE: load_calendar,
    FACT_SALES: load_facts,
    FACT_SALES_COMPLETE: load_complete_facts,
    SALES_JOURNAL: load_journal,
}
# Upstream tables of the facts, in dependency order. The chains are independent, so they run concurrently.
LOAD_CHAINS = (
    (STG_CUSTOMERS.name, DIM_CUSTOMER.name),
    (STG_PRODUCTS.name, DIM_PRODUCT.name),
    (STG_ORDERS.name,),
    (STG_ORDER_ITEMS.name,),
    (DIM_DATE,),
)
DIMENSIONS = (DIM_CUSTOMER.name, DIM_PRODUCT.name, DIM_DATE)
FACTS = (FACT_SALES, FACT_SALES_COMPLETE, SALES_JOURNAL)
# Post-write checks for each table. Source ID uniqueness and required values are validated during the write.
CHECKS = {
    DIM_CUSTOMER.name: DIM_CUSTOMER.check,
    DIM_PRODUCT.name: DIM_PRODUCT.check,
    DIM_DATE: check_calendar,
    FACT_SALES: check_facts,
    FACT_SALES_COMPLETE: partial(check_facts, name=FACT_SALES_COMPLETE),
    SALES_JOURNAL: check_journal,
}
# Loads cannot repair duplicate keys in a stored table, so each run checks for them before loading anything.
STORED_KEY_CHECKS = {
    DIM_DATE: check_calendar,
    FACT_SALES: check_fact_keys,
    FACT_SALES_COMPLETE: partial(check_fact_keys, name=FACT_SALES_COMPLETE),
}

# Maximum number of runs whose updates are merged on read before being compacted into the base table.
MAX_PENDING_RUNS = 20

_LOADED_EXTRACT_KEY = "extract_ts"


def get_loaded_extract_ts(snapshot: Snapshot) -> datetime | None:
    """Return the timestamp of the latest extract loaded into the snapshot, or None if there is none."""
    watermark = snapshot.mark(_LOADED_EXTRACT_KEY)
    return datetime.fromisoformat(watermark) if watermark else None


class Warehouse:
    """Manages the warehouse tables and their run log under one root path.

    ``table_names`` lists the tables to load and must include their upstream tables. ``fact_sales_complete`` and
    ``sales_journal`` are available in addition to the default eight. ``text`` controls how strings are compared for
    change detection. With ``enforce_lengths``, a string that exceeds its declared length fails the run.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        table_names: Collection[str] = WarehouseTables._fields,
        text: TextComparison = TextComparison.EXACT,
        enforce_lengths: bool = False,
    ):
        if unknown_tables := set(table_names) - set(TABLE_LOADERS):
            raise ParameterError(
                f"The warehouse has no table named {', '.join(sorted(unknown_tables))}"
            )
        self.spark = spark
        self.store = TableStore(spark, root)
        self.log = RunLog(self.store.root)
        self._maintained = table_names
        self._staged = [table for table in STAGING_TABLES if table.name in table_names]
        self._text = text
        self._limited = self._staged if enforce_lengths else []

    @classmethod
    def loaded_from(
        cls, spark: SparkSession, data_dir: str, *tables: str
    ) -> "Warehouse":
        """Create a scratch warehouse and load each extract into the given tables, or the default eight if omitted."""
        warehouse = cls(
            spark,
            create_scratch_folder(spark, "warehouse"),
            tables or WarehouseTables._fields,
        )
        warehouse.catch_up(Extracts.read(spark, data_dir))
        return warehouse

    def run(
        self,
        extracts: Extracts,
        extract_ts: datetime,
        start_date: date = DEFAULT_START,
        end_date: date = DEFAULT_END,
    ) -> Run:
        """Incrementally load one extract, with the calendar covering ``start_date`` to ``end_date``.

        If a load or check fails, nothing is published, the run is logged as failed and the error is re-raised.
        Rerunning the latest extract is idempotent: only the log changes.
        """
        with self.log.run(
            extract_ts.isoformat()
        ) as run, self.store.transaction() as transaction:
            loaded_ts = get_loaded_extract_ts(transaction)
            if loaded_ts and extract_ts < loaded_ts:
                raise ParameterError(
                    f"The extract of {extract_ts} is older than the one loaded, {loaded_ts}."
                )
            extract = extracts.at(extract_ts)
            validate_string_lengths(extract, self._limited)
            self._check_stored_keys(transaction)
            context = LoadContext(
                transaction,
                extract,
                extract_ts,
                start_date,
                end_date,
                self._text,
                run.counts,
            )
            run_concurrently(
                self.spark,
                [partial(self._load, context, *chain) for chain in LOAD_CHAINS],
            )
            self._check(
                transaction,
                DIMENSIONS,
                meanwhile=[partial(self._load, context, *FACTS)],
            )
            self._check(transaction, FACTS)
            transaction.set_mark(_LOADED_EXTRACT_KEY, extract_ts.isoformat())
        self.compact(MAX_PENDING_RUNS)
        return run

    def catch_up(
        self,
        extracts: Extracts,
        start_date: date = DEFAULT_START,
        end_date: date = DEFAULT_END,
    ) -> list[Run]:
        """Load each extract newer than the published watermark, oldest first. Also used to resume after a failure."""
        required_sources = {
            source
            for table in self._staged
            for source in (table.source, *table.looks_up)
        }
        pending_extracts = extracts.split(
            *required_sources, after=get_loaded_extract_ts(self.store.snapshot())
        )
        extract_times = pending_extracts.times(
            *(table.source for table in self._staged)
        )
        return [
            self.run(pending_extracts, extract_ts, start_date, end_date)
            for extract_ts in extract_times
        ]

    def backfill(
        self,
        extracts: Extracts,
        start_date: date = DEFAULT_START,
        end_date: date = DEFAULT_END,
    ) -> Run:
        """Backfill an empty warehouse from all extracts in a single run. Use ``run`` for subsequent extracts."""
        max_ts = max(extracts.times(), default=datetime.min)
        with self.log.run(
            max_ts.isoformat()
        ) as run, self.store.transaction() as transaction:
            if transaction.version:
                raise ParameterError("Only an empty warehouse can be backfilled.")
            if unsupported_tables := sorted(
                set(self._maintained) - set(WarehouseTables._fields)
            ):
                raise ParameterError(
                    f"{' and '.join(unsupported_tables)} can only be loaded run by run."
                )
            validate_string_lengths(extracts, self._limited)
            backfill_warehouse(
                LoadContext(
                    transaction,
                    extracts,
                    max_ts,
                    start_date,
                    end_date,
                    self._text,
                    run.counts,
                )
            )
            self._check(transaction, CHECKS)
            transaction.set_mark(_LOADED_EXTRACT_KEY, max_ts.isoformat())
        return run

    def compact(self, min_runs: int = 1) -> None:
        """Compact tables with pending updates from at least ``min_runs`` runs to avoid merge-on-read overhead."""
        snapshot = self.store.snapshot()
        if tables := [
            table
            for table in self._maintained
            if len(snapshot.folders(updates_table_name(table))) >= min_runs
        ]:
            with self.store.transaction() as transaction:
                for table in tables:
                    rewrite(
                        transaction, table, read_warehouse_table(transaction, table)
                    )

    def read(self, table: str) -> DataFrame:
        return read_warehouse_table(self.store.snapshot(), table)

    def tables(self) -> WarehouseTables:
        """Return all eight tables from the same published snapshot."""
        return WarehouseTables.read(self.store.snapshot())

    def audit(self) -> DataFrame:
        """Return the inserted, updated and unchanged row counts per table for each successful run."""
        runs_df = self.log.read().where(col("run_status") == RunStatus.SUCCESS.value)
        counts_df = runs_df.selectExpr(
            "subject", "explode(counts) AS (table_name, changes)"
        )
        return counts_df.selectExpr(
            "CAST(subject AS timestamp_ntz) AS extract_ts",
            "table_name",
            *(
                f"changes['{change_type}'] AS {change_type}_rows"
                for change_type in CHANGES
            ),
            " + ".join(f"changes['{change_type}']" for change_type in CHANGES)
            + " AS total_rows",
        )

    def restatements(self, since_version: int = 0) -> DataFrame:
        """Return sales restatements per run after ``since_version``, for months closed as of the previous run."""

        def compute_restatements(before: Snapshot, after: Snapshot) -> DataFrame:
            before_df = read_warehouse_table(before, FACT_SALES)
            after_df = read_warehouse_table(after, FACT_SALES)
            restated_df = restated_months(
                before_df, after_df, get_loaded_extract_ts(before) or datetime.min
            )
            return restated_df.select(
                timestamp_ntz_literal(get_loaded_extract_ts(after)).alias("extract_ts"),
                "*",
            )

        return union_all(
            compute_restatements(*snapshot_pair)
            for snapshot_pair in self._steps(since_version)
        )

    def changes(self, table: str, since_version: int = 0) -> DataFrame:
        """Return the rows inserted or updated by each run after ``since_version``, with the run's ``extract_ts``."""
        return union_all(
            read_changed_rows(before, after, table).withColumn(
                "extract_ts", timestamp_ntz_literal(get_loaded_extract_ts(after))
            )
            for before, after in self._steps(since_version)
        )

    def change_log(self, since_version: int = 0) -> DataFrame:
        """Return the inserts and updates to all eight tables per run after ``since_version``, with changed columns."""
        snapshot = self.store.snapshot()
        tables = WarehouseTables._fields
        return union_all(
            normalize_changes(self.changes(table, since_version), table, snapshot)
            for table in tables
        )

    def _steps(self, since_version: int) -> list[tuple[Snapshot, Snapshot]]:
        """Return consecutive snapshot pairs from ``since_version`` onward, or one no-op pair if there are none."""
        latest = self.store.snapshot()
        return list(
            pairwise(map(self.store.snapshot, range(since_version, latest.version + 1)))
        ) or [(latest, latest)]

    def _load(self, context: LoadContext, *tables: str) -> None:
        for table in tables:
            if table in self._maintained:
                TABLE_LOADERS[table](context)

    def _check_stored_keys(self, snapshot: Snapshot) -> None:
        existing_tables = [
            name
            for name in STORED_KEY_CHECKS
            if name in self._maintained and snapshot.has(name)
        ]
        run_concurrently(
            self.spark,
            [partial(STORED_KEY_CHECKS[name], snapshot) for name in existing_tables],
        )

    def _check(
        self,
        snapshot: Snapshot,
        table_names: Iterable[str],
        meanwhile: Iterable[Callable] = (),
    ) -> None:
        """Run checks concurrently with ``meanwhile`` tasks. Check errors take precedence as the likely root cause."""
        checks = [
            partial(CHECKS[name], snapshot)
            for name in table_names
            if name in self._maintained
        ]
        run_concurrently(self.spark, [*checks, *meanwhile])
