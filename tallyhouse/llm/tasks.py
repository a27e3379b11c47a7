"""Helpers for running vectorized code over a DataFrame's Arrow batches and materializing intermediate results."""

import ctypes
import io
import platform
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tallyhouse
from tallyhouse.llm.ragged import Ragged, slice_by_size
from tallyhouse.llm.text import Texts
from tallyhouse.session import default_settings
from tallyhouse.sources.filesystem import Location, escape_glob
from tallyhouse.sources.scratch import create_scratch_folder, shared_folder

Columns = Sequence[pa.Array | np.ndarray | list]

# Texts are processed in sub-batches of this size so that their arrays fit in the CPU cache.
SUB_BATCH_BYTES = 2**20

# Arrays are summed in fixed-size blocks and pre-aggregated per group of tasks, which caps each group at 32 MB.
_SUM_BLOCK_SIZE = 4096
_TASKS_PER_SUM = 1024

# Once a result is materialized, its shuffle files are never read again.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_SHIP_PACKAGE_LOCK = Lock()
_HAS_GLIBC = platform.libc_ver()[0] == "glibc"


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It yields the columns of any number of output batches."""
    prepare_session(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            arrays = [
                _as_arrow(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        _release_free_memory()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[Texts], Columns], schema: StructType | str
) -> DataFrame:
    """Replace the ``text`` column with the columns that ``func`` derives from it, each with one value per row."""
    passthrough_fields = [field for field in df.schema if field.name != "text"]
    derived_fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, texts in split_text_batches(batches):
            yield [*(batch[field.name] for field in passthrough_fields), *func(texts)]

    return map_partitions(
        df, process_partition, StructType([*passthrough_fields, *derived_fields])
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Split batches at row boundaries and yield each sub-batch with its ``text`` column wrapped in ``Texts``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in slice_by_size(sizes, SUB_BATCH_BYTES):
            yield batch[row_slice], Texts(batch["text"][row_slice])


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``min_bytes``, for work that benefits from larger batches."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= min_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def sum_arrays(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the same-shaped arrays that ``func`` yields across all partitions. Only the total reaches the driver."""
    size = int(np.prod(shape))
    bounds = np.append(np.arange(0, size, _SUM_BLOCK_SIZE), size)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = sum(func(batches), np.zeros(shape))
        if total.any():
            yield np.arange(len(bounds) - 1), Ragged(total.ravel(), bounds).to_binary()

    def merge_sums(blocks: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(block_bytes.as_buffer()) for block_bytes in blocks["numbers"]
        )
        return pa.table({"block": blocks["block"][:1], "numbers": [total.tobytes()]})

    schema = "block int, numbers binary"
    sums_df = map_partitions(df, sum_partition, schema)
    sums_df = sums_df.withColumn("team", floor(spark_partition_id() / _TASKS_PER_SUM))
    sums_df = (
        sums_df.groupBy("block", "team")
        .applyInArrow(merge_sums, schema)
        .groupBy("block")
        .applyInArrow(merge_sums, schema)
    )
    result = np.zeros(size)
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        for block, block_bytes in sums_df.collect():
            result[bounds[block] : bounds[block + 1]] = np.frombuffer(block_bytes)
    return result.reshape(shape)


class Workspace:
    """Materializes intermediate results in shared storage, so losing an executor only reruns its active tasks.

    Files are deleted when the ``with`` block exits, or at application exit if not used as a context manager.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = Location(spark, shared_folder(spark)).new_folder(
            "tallyhouse-corpus-"
        )
        self._folder.create_until_exit()

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def store(self, df: DataFrame) -> DataFrame:
        path = self._folder.location.new_folder("step-").location.path
        with default_settings(self._spark, _SHUFFLE_CLEANUP_SETTINGS):
            df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(escape_glob(path))


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` once and retain it for the lifetime of the application."""
    return Workspace(df.sparkSession).store(df)


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors, where it may not be installed, and limit the Arrow batch size.

    Each batch is copied several times off-heap during transfer to Python. DataFrames are evaluated lazily, so the
    limit must stay set on the session. An explicitly configured limit is not overridden.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(2 * SUB_BATCH_BYTES))
    with _SHIP_PACKAGE_LOCK:
        _ship_package_once(spark.sparkContext)


@cache
def _ship_package_once(context: SparkContext) -> None:
    package_dir = Path(tallyhouse.__file__).parent
    if not package_dir.is_dir():
        return  # The package was submitted as an archive, which Spark already distributes.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    target = (
        Location(spark, create_scratch_folder(spark, "code")) / "tallyhouse-modules.zip"
    )
    target.create_file(buffer.getvalue())
    context.addPyFile(target.path)


def _release_free_memory() -> None:
    """Return freed memory to the OS. Spark reuses Python workers, so it would add to the footprint of later tasks."""
    pa.default_memory_pool().release_unused()
    if _HAS_GLIBC:
        ctypes.CDLL(None).malloc_trim(0)


def _as_arrow(column: pa.Array | np.ndarray | list, data_type: pa.DataType) -> pa.Array:
    return (
        column.cast(data_type)
        if isinstance(column, pa.Array)
        else pa.array(column, data_type)
    )
