"""Application-scoped temporary data, kept in shared storage that survives executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import ParameterError
from tallyhouse.sources.filesystem import Location, escape_glob
from tallyhouse.sources.writing import parquet_writer


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without the setting."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ParameterError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    scratch_dir = Location(spark, shared_folder(spark)).new_folder(
        f"tallyhouse-{label}-"
    )
    scratch_dir.create_until_exit()
    return scratch_dir.location.path


def materialize(rows: DataFrame, label: str, *folders_by: str) -> DataFrame:
    """Write the DataFrame to temporary Parquet, partitioned by any ``folders_by`` columns, and read it back.

    This truncates the lineage like a checkpoint. Downstream steps also benefit from column pruning, and Spark
    plans their joins using the actual data size.
    """
    scratch_dir = create_scratch_folder(rows.sparkSession, label)
    parquet_writer(rows, folders_by).mode("append").parquet(scratch_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(scratch_dir))
