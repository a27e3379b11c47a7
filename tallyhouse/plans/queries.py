"""End-to-end runs and recovery drills. Each starts from an empty root and reads its input from one data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import drills
from tallyhouse.plans.lakehouse import Lakehouse
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.archive import restore_deliveries
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.tables import read_table
from tallyhouse.warehouse.model import Extracts
from tallyhouse.warehouse.reports import sales_lines


def lakehouse_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every delivered batch from CSV files to Gold, and return the status of each batch."""
    landing = restore_deliveries(read_table(spark, data_dir, "transaction_files"))
    lakehouse = Lakehouse(spark, create_scratch_folder(spark, "lakehouse"))
    lakehouse.run_unfinished(landing.deliveries())
    return lakehouse.status()


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the warehouse load once per extract, and return the published facts with their dimensions."""
    return sales_lines(Warehouse.loaded_from(spark, data_dir).tables())


def warehouse_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all extracts in a single run, producing the same result as ``warehouse_load``."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    warehouse.backfill(Extracts.read(spark, data_dir))
    return sales_lines(warehouse.tables())


def warehouse_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserted, updated and unchanged row counts for each warehouse run."""
    return Warehouse.loaded_from(spark, data_dir).audit()


def warehouse_write_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows written by each warehouse run (inserts and updates only), with their changed columns."""
    return Warehouse.loaded_from(spark, data_dir).change_log()


def sales_restatement_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount by which each warehouse run restated sales for closed months."""
    return Warehouse.loaded_from(spark, data_dir).restatements()


def warehouse_failed_run_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show that a run that fails midway publishes nothing and can be restarted and rerun."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    return drills.simulate_warehouse_failure(warehouse, Extracts.read(spark, data_dir))
