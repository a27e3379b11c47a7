"""File listing, header validation and record reading for delivered transaction CSV files.

Spark's file listing skips empty files and its readers cannot stop after one line, so files are listed
and opened through Arrow's file systems (local, HDFS, S3, GCS, Azure). Records go through Spark's CSV reader.
"""

import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    regexp_replace,
    replace,
    substr,
    url_decode,
    when,
)

from tallyhouse.errors import HeaderError, HiddenFileError, NoCsvFilesError
from tallyhouse.functions.parsing import is_full_match
from tallyhouse.session import OPEN_COST_BYTES
from tallyhouse.sources.filesystem import Location, escape_glob
from tallyhouse.sources.tables import MICRO_BATCH_BYTES

# Required CSV header fields, in order, mapped to their target column names.
HEADER_FIELDS = {
    "TransactionId": "transaction_id",
    "AccountId": "account_id",
    "CreatedDate": "created_date",
    "Amount": "amount",
    "Currency": "currency",
    "TransactionType": "transaction_type",
}
EXPECTED_HEADER = ",".join(HEADER_FIELDS)
RECORD_COLUMNS = list(HEADER_FIELDS.values())
CSV_SCHEMA = ", ".join(f"{name} string" for name in HEADER_FIELDS)

CSV_SUFFIX = ".csv"

_BYTES_PER_TASK = 64 * 2**20
# Up to this many directories, listing in a single task is faster than distributing the work.
_FOLDERS_IN_FIRST_TASK = 50

# Files and directories that Spark's readers silently skip.
_HIDDEN_PATH_PATTERN = r"/(\.[^/]*|_[^/=]*)(/|\z)"


def open_file_system(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and the path within it."""
    scheme, authority, uri_path = re.fullmatch(
        r"([\w+.-]+):(//[^/]*)?(.*)", path, re.DOTALL
    ).groups()
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), uri_path
    fs, root = arrow_fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{authority or '//'}/"
    )
    return fs, root.rstrip("/") + uri_path


class Landing:
    """A landing location: a single file, or a directory searched recursively for '.csv' files."""

    def __init__(self, spark: SparkSession, path: str):
        location = Location(spark, path)
        if not location.exists():
            raise NoCsvFilesError(f"Nothing was delivered at {location.path}")
        self.spark = spark
        self.path = location.path
        self._is_folder = location.is_folder()

    def files(self) -> DataFrame:
        """List the fully qualified ``source_file`` and ``size`` of each current file, including empty files.

        The listing runs on executors each time the DataFrame is evaluated. A single task lists the top directory
        levels, which covers a small delivery. Any remaining directories are distributed and listed in parallel.
        """
        fs, root = open_file_system(self.path)
        root_uri = self.path
        num_tasks = self.spark.sparkContext.defaultParallelism

        def to_batch(entries: list[arrow_fs.FileInfo]) -> pa.RecordBatch:
            """Convert listing entries to a record batch, with a null size for directories."""
            paths = pa.array(
                [root_uri + entry.path.removeprefix(root) for entry in entries],
                pa.string(),
            )
            sizes = pa.array(
                [entry.size if entry.is_file else None for entry in entries], pa.int64()
            )
            return pa.record_batch({"source_file": paths, "size": sizes})

        def list_top_levels(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            level, dir_budget = [fs.get_file_info(root)], _FOLDERS_IN_FIRST_TASK
            while (
                0
                < len(
                    dirs := [
                        info
                        for info in level
                        if info.type == arrow_fs.FileType.Directory
                    ]
                )
                <= dir_budget
            ):
                dir_budget -= len(dirs)
                yield to_batch([entry for entry in level if entry.is_file])
                level = [
                    entry
                    for info in dirs
                    for entry in fs.get_file_info(arrow_fs.FileSelector(info.path))
                ]
            yield to_batch([entry for entry in level if entry.is_file] + dirs)

        def walk_dirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.drop_null()
                for dir_uri in (
                    batch["source_file"].filter(batch["size"].is_null()).to_pylist()
                ):
                    selector = arrow_fs.FileSelector(
                        root + dir_uri.removeprefix(root_uri), recursive=True
                    )
                    yield to_batch(fs.get_file_info(selector)).drop_null()

        schema = "source_file string, size bigint"
        top_df = self.spark.range(1, numPartitions=1).mapInArrow(
            list_top_levels, schema
        )
        df = top_df.repartition(
            num_tasks, expr("if(size IS NULL, source_file, NULL)")
        ).mapInArrow(walk_dirs, schema)
        return (
            df.where(col("source_file").endswith(CSV_SUFFIX)) if self._is_folder else df
        )

    def with_headers(self, files_df: DataFrame) -> DataFrame:
        """Add ``received_header``, ``is_valid`` and ``is_hidden``. Executors read only the first line of each file."""
        fs, root = open_file_system(self.path)
        root_uri = self.path

        def read_header(source_file: str) -> str:
            stream = fs.open_input_stream(
                root + source_file.removeprefix(root_uri), compression=None
            )
            with io.TextIOWrapper(
                stream, encoding="utf-8-sig", errors="replace"
            ) as reader:
                return reader.readline().removesuffix("\n")

        def read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lines = [
                    read_header(source_file)
                    for source_file in batch["source_file"].to_pylist()
                ]
                yield batch.append_column("line", pa.array(lines, pa.string()))

        header_pattern = ",".join(f'({name}|"{name}")' for name in HEADER_FIELDS)
        prefix_length = len(self.path) if self._is_folder else self.path.rindex("/")
        rebalanced_df = files_df.hint("rebalance")
        return rebalanced_df.mapInArrow(
            read_headers, "source_file string, size bigint, line string"
        ).select(
            "source_file",
            "size",
            regexp_replace("line", r'(\A|,)"([^"]*)"(?=,|\z)', "$1$2").alias(
                "received_header"
            ),
            is_full_match(col("line"), header_pattern).alias("is_valid"),
            substr("source_file", lit(prefix_length + 1))
            .rlike(_HIDDEN_PATH_PATTERN)
            .alias("is_hidden"),
        )

    def records(self) -> DataFrame:
        """Read each non-blank line after the header as six raw string columns, plus ``source_file``."""
        return self._read(self.spark.read)

    def stream_records(self, max_bytes: int = MICRO_BATCH_BYTES) -> DataFrame:
        """Stream existing and newly arriving files in the directory, parsed as in ``records``."""
        return self._read(self.spark.readStream.option("maxBytesPerTrigger", max_bytes))

    def _read(self, reader) -> DataFrame:
        reader = reader.schema(CSV_SCHEMA).options(
            header=True, escape='"', mode="PERMISSIVE"
        )
        if self._is_folder:
            reader = reader.options(
                recursiveFileLookup=True, pathGlobFilter=f"*{CSV_SUFFIX}"
            )
        records_df = reader.csv(escape_glob(self.path)).select(
            "*", _decode_uri(col("_metadata.file_path"))
        )
        return records_df.toDF(*RECORD_COLUMNS, "source_file")


class Delivery:
    """The input files for one batch, listed and checked eagerly on construction."""

    def __init__(self, spark: SparkSession, path: str):
        landing = Landing(spark, path)
        self.path = landing.path
        # Let Spark build its file index first, so a file that arrives in between is not loaded without validation.
        self._records = landing.records()
        self._findings = (
            landing.with_headers(landing.files())
            .selectExpr(
                "count(*) AS files",
                f"sum(size + {OPEN_COST_BYTES}) DIV {_BYTES_PER_TASK} AS tasks",
                "count_if(NOT is_valid) AS faulty_files",
                "min(struct(source_file, received_header)) FILTER (WHERE NOT is_valid) AS first_faulty",
                "min(source_file) FILTER (WHERE is_hidden) AS first_hidden",
            )
            .first()
        )
        self.file_count = self._findings.files

    def checked_records(self) -> DataFrame:
        """Return the records, or raise if there are no files, a header is invalid or a file is hidden.

        Fields are mapped by position, so a file with reordered fields would otherwise load into the wrong columns.
        """
        if not self.file_count:
            raise NoCsvFilesError(
                f"No file ending in {CSV_SUFFIX} was delivered in {self.path}"
            )
        if invalid_file := self._findings.first_faulty:
            raise HeaderError(
                f"{invalid_file.source_file} has the wrong header: expected '{EXPECTED_HEADER}', received "
                f"'{invalid_file.received_header}' ({self._findings.faulty_files} of {self.file_count} files)"
            )
        if hidden_file := self._findings.first_hidden:
            raise HiddenFileError(
                f"{hidden_file} would be skipped: a name in its path starts with '.' or '_'"
            )
        parallelism = self._records.sparkSession.sparkContext.defaultParallelism
        return self._records.coalesce(max(self._findings.tasks, parallelism))


def _decode_uri(uri: Column) -> Column:
    return when(
        uri.contains("%"), url_decode(replace(uri, lit("+"), lit("%2B")))
    ).otherwise(uri)
