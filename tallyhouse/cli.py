"""Load transaction batches and order extracts, and report on them.

Commands exit with status 0 on success, 1 on a failure caused by the data or stored state, and 2 on
invalid arguments.
"""

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import QUERIES, create_temp_views, read_published
from tallyhouse.errors import TallyhouseError
from tallyhouse.functions.moments import strict_date, utc_now
from tallyhouse.functions.text import TextComparison
from tallyhouse.lakehouse import audit, bronze, gold, silver
from tallyhouse.plans.lakehouse import Lakehouse, refresh_incremental_tables
from tallyhouse.plans.warehouse import TABLE_LOADERS, Warehouse
from tallyhouse.session import build_session
from tallyhouse.sources.filesystem import escape_glob
from tallyhouse.sources.landing import Landing
from tallyhouse.sources.run_log import RunLog
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import stream_table
from tallyhouse.streaming import files, orders, transactions
from tallyhouse.warehouse import facts, reports
from tallyhouse.warehouse.calendar import DEFAULT_END, DEFAULT_START
from tallyhouse.warehouse.dimensions import DIM_CUSTOMER, DIM_PRODUCT
from tallyhouse.warehouse.journal import SALES_JOURNAL
from tallyhouse.warehouse.model import Extracts, WarehouseTables
from tallyhouse.warehouse.unknown_members import FACT_SALES_COMPLETE

log = logging.getLogger(__name__)

DIMENSIONS = {dimension.name: dimension for dimension in (DIM_CUSTOMER, DIM_PRODUCT)}

SALES_REPORTS = {
    "lines": reports.sales_lines,
    "by-period": reports.sales_by_period,
    "restated": reports.sales_restated,
    "top-products": reports.top_products,
    "lifetime-value": reports.lifetime_value,
    "price-variance": reports.price_variance,
    "unmatched": facts.unmatched_items,
    "control-totals": facts.control_totals,
}

# Maps each stream name to its job factory, followed by its source tables.
TABLE_STREAMS = {
    "verdicts": (transactions.count_verdicts, "raw_transactions"),
    "first-sends": (transactions.drop_resends, "raw_transactions"),
    "weekly-totals": (transactions.keep_weekly_totals, "raw_transactions"),
    "balances": (transactions.keep_balances, "ledger_transactions"),
    "orders": (orders.keep_current_orders, "src_orders"),
    "products": (orders.keep_product_history, "src_products"),
    "order-totals": (orders.keep_order_totals, "src_orders", "src_order_items"),
}


def _run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest a CSV file or directory as one Bronze batch."""
    print(
        json.dumps(
            bronze.ingest_batch(spark, args.input, args.root, args.batch_date)._asdict()
        )
    )


def _run_silver(spark: SparkSession, args: Namespace) -> None:
    """Validate new or changed Bronze batches, or reprocess a single batch."""
    store = TableStore(spark, args.root)
    if args.batch_date:
        with store.transaction() as transaction:
            silver.write_from_stored_bronze(transaction, [args.batch_date])
    loaded_dates = [args.batch_date] if args.batch_date else silver.catch_up(store)
    print(json.dumps({"loaded": loaded_dates}, default=str))


def _run_gold(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the Gold report tables from Silver."""
    with TableStore(spark, args.root).transaction() as transaction:
        gold.write_reports(transaction)


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Apply one Silver batch to the running daily totals and the current transactions table."""
    with TableStore(spark, args.root).transaction() as transaction:
        refresh_incremental_tables(transaction, args.batch_date)


def _run_repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile Silver with Bronze row by row, and rebuild the batches that differ."""
    return audit.repair_silver(TableStore(spark, args.root)).orderBy(
        "batch_date", "dataset"
    )


def _run_batch(spark: SparkSession, args: Namespace) -> None:
    """Atomically load one batch into Bronze, Silver and the Gold batch summary."""
    print(
        json.dumps(
            asdict(
                Lakehouse(spark, args.root).run_batch(
                    args.input, args.batch_date, args.refresh
                )
            )
        )
    )


def _run_inspect(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the validation results for one Bronze batch, ordered by ID."""
    batch_df = bronze.read_batches(
        TableStore(spark, args.root).snapshot(), [args.batch_date]
    )
    return silver.inspect_batch(batch_df).orderBy("row_no")


def _run_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Load new extracts into the warehouse, from files or directly from the order system."""
    text_comparison = TextComparison.LOOSE if args.ignore_case else TextComparison.EXACT
    warehouse = Warehouse(
        spark,
        args.root,
        [*WarehouseTables._fields, *args.also],
        text_comparison,
        args.enforce_lengths,
    )
    extracts = (
        Extracts.read(spark, args.input)
        if args.input
        else Extracts.take(spark, args.source_schema, utc_now())
    )
    load_args = (extracts, args.start_date, args.end_date)
    for run in (
        [warehouse.backfill(*load_args)]
        if args.backfill
        else warehouse.catch_up(*load_args)
    ):
        print(json.dumps(asdict(run)))


def _read_changes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the inserted and updated rows of a warehouse table."""
    return Warehouse(spark, args.root).changes(args.name, args.since_version)


def _run_migrate(spark: SparkSession, args: Namespace) -> None:
    """Migrate a legacy dimension: convert a flat table to SCD Type 2, or repair its existing history."""
    dimension = DIMENSIONS[args.name]
    legacy_df = spark.read.parquet(escape_glob(args.input))
    migrate_fn = (
        dimension.adopt if "effective_from" in legacy_df.columns else dimension.migrate
    )
    migrate_fn(TableStore(spark, args.root), legacy_df)


def _run_sales_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a sales report on the published warehouse tables."""
    return SALES_REPORTS[args.name](Warehouse(spark, args.root).tables())


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over a landing or data directory, once or continuously."""
    store = TableStore(spark, args.root)
    if args.name in TABLE_STREAMS:
        job_factory, *source_tables = TABLE_STREAMS[args.name]
        job = job_factory(
            *(stream_table(spark, args.input, table) for table in source_tables), store
        )
    else:
        job = files.ingest_continuously(Landing(spark, args.input), store)
    if args.every:
        with job.running(processingTime=args.every) as query:
            query.awaitTermination()
    else:
        job.drain()


def _table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a published table at the latest or an earlier version."""
    return read_published(
        TableStore(spark, args.root).snapshot(args.version), args.name
    )


def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a Spark SQL query over the published tables."""
    create_temp_views(TableStore(spark, args.root).snapshot(args.version))
    return spark.sql(args.statement)


def _run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files appended to a table by streaming or batch jobs."""
    if args.name in TABLE_LOADERS:
        Warehouse(spark, args.root, [args.name]).compact()
    TableStore(spark, args.root).compact(args.name)


def _list_runs(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the run log, newest run first."""
    return (
        RunLog(TableStore(spark, args.root).root)
        .read()
        .orderBy("run_id", ascending=False)
    )


def _list_superseded(spark: SparkSession, args: Namespace) -> None:
    """List directories no longer referenced by recent versions. Nothing is deleted."""
    for directory in TableStore(spark, args.root).superseded_folders(
        args.keep_versions
    ):
        print(directory)


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query from scratch over a directory of input tables."""
    return QUERIES[args.name](spark, args.input)


def build_parser() -> argparse.ArgumentParser:
    def make_parent(name: str, **kwargs) -> argparse.ArgumentParser:
        parent_parser = argparse.ArgumentParser(add_help=False)
        parent_parser.add_argument(name, **kwargs)
        return parent_parser

    source = make_parent("--input", required=True, help="file or folder to read")
    root = make_parent("--root", required=True, help="folder of the published tables")
    batch_date = make_parent(
        "--batch-date", required=True, type=strict_date, metavar="YYYY-MM-DD"
    )
    version = make_parent(
        "--version",
        type=int,
        help="an earlier version of the tables; the first one published is 1",
    )
    output = make_parent(
        "--output",
        help="new folder for the whole result as Parquet; otherwise its start is shown",
    )

    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser, **kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=parents,
            help=handler.__doc__,
            description=handler.__doc__,
            **kwargs,
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("ingest", _run_ingest, source, root, batch_date)
    add_command("silver", _run_silver, root).add_argument(
        "--batch-date", type=strict_date, metavar="YYYY-MM-DD"
    )
    add_command("gold", _run_gold, root)
    add_command("refresh", _run_refresh, root, batch_date)
    batch_parser = add_command("batch", _run_batch, source, root, batch_date)
    batch_parser.add_argument(
        "--refresh", action="store_true", help="include what the command refresh does"
    )
    add_command("repair", _run_repair, root, output)
    add_command("inspect", _run_inspect, root, batch_date, output)

    warehouse = add_command("warehouse", _run_warehouse, root)
    source_group = warehouse.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--input", help="folder of stacked extracts")
    source_group.add_argument(
        "--source-schema",
        help="catalog schema with Customers, Products, Orders and OrderItems",
    )
    warehouse.add_argument(
        "--start-date",
        type=strict_date,
        default=DEFAULT_START,
        help="first day of the calendar",
    )
    warehouse.add_argument(
        "--end-date",
        type=strict_date,
        default=DEFAULT_END,
        help="last day of the calendar",
    )
    warehouse.add_argument(
        "--backfill",
        action="store_true",
        help="fill an empty warehouse in a single run",
    )
    warehouse.add_argument(
        "--ignore-case",
        action="store_true",
        help="case and trailing spaces are no change",
    )
    warehouse.add_argument(
        "--enforce-lengths",
        action="store_true",
        help="text beyond its declared length fails a run",
    )
    extra_tables = [FACT_SALES_COMPLETE, SALES_JOURNAL]
    warehouse.add_argument(
        "--also",
        nargs="*",
        default=[],
        choices=extra_tables,
        help="further tables for runs to load",
    )
    changes = add_command("changes", _read_changes, root, output)
    changes.add_argument("name", choices=WarehouseTables._fields)
    changes.add_argument(
        "--since-version",
        type=int,
        default=0,
        help="the version that the reader has already",
    )
    add_command("migrate", _run_migrate, source, root).add_argument(
        "name", choices=DIMENSIONS
    )
    add_command("sales", _run_sales_report, root, output).add_argument(
        "name", choices=SALES_REPORTS
    )

    stream = add_command("stream", _run_stream, source, root)
    stream.add_argument("name", choices=["files", *TABLE_STREAMS])
    stream.add_argument(
        "--every", help="keep running, with a trigger interval such as '30 seconds'"
    )

    add_command("table", _table, root, version, output).add_argument("name")
    add_command("sql", _run_sql, root, version, output).add_argument("statement")
    add_command("compact", _run_compact, root).add_argument("name")
    add_command("runs", _list_runs, root, output)
    add_command("superseded", _list_superseded, root).add_argument(
        "--keep-versions", type=int, default=10
    )

    query_help = "\n".join(
        f"  {name}: {query_fn.__doc__}" for name, query_fn in QUERIES.items()
    )
    query = add_command(
        "query",
        _run_query,
        source,
        output,
        epilog=query_help,
        formatter_class=argparse.RawTextHelpFormatter,
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    spark = SparkSession.getActiveSession() or build_session(
        f"tallyhouse {args.command}"
    )
    try:
        result_df = args.run(spark, args)
        if result_df is not None and args.output:
            result_df.write.parquet(args.output)
        elif result_df is not None:
            result_df.show(truncate=60)
    except TallyhouseError as error:
        log.error("%s: %s", error.code, error)
        return 1
    except AnalysisException as error:
        log.error("%s", error)
        return 1
    return 0
