"""Restore delivered files from an archive table (one row per file) to a landing folder."""

import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, expr, left, lit, sha2, when

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.landing import CSV_SUFFIX, open_file_system
from tallyhouse.sources.scratch import create_scratch_folder


@dataclass(frozen=True)
class RestoredLanding:
    """A landing folder with one subfolder per batch date."""

    path: str
    batch_dates: list[date]
    archive: DataFrame

    def deliveries(self) -> dict[date, str]:
        return {
            batch_date: f"{self.path}/{batch_date.isoformat()}"
            for batch_date in self.batch_dates
        }

    def with_file_path(self, df: DataFrame) -> DataFrame:
        """Add the original ``file_path`` from the archive for each row's restored ``source_file``."""
        path_lookup_df = self.archive.select(
            concat(lit(f"{self.path}/"), _hashed_file_name()).alias("source_file"),
            "file_path",
        )
        return lookup_join(df, path_lookup_df, ["source_file"])


def _hashed_file_name() -> Column:
    """Hash ``file_path`` to avoid overlong names, hidden files and path traversal. The CSV suffix is preserved."""
    digest = sha2("file_path", 224)
    suffix = when(col("file_path").endswith(CSV_SUFFIX), CSV_SUFFIX).otherwise("")
    return concat_ws(
        "/",
        col("batch_date").cast("string"),
        left(digest, lit(1)),
        concat(digest, suffix),
    )


def restore_deliveries(archive_df: DataFrame) -> RestoredLanding:
    """Restore each (``file_path``, ``batch_date``, ``file_text``) row as a file in shared scratch space.

    Executors write the files byte for byte. Each is written to a temporary path and then renamed, so task
    retries are idempotent.
    """
    landing_path = create_scratch_folder(archive_df.sparkSession, "landing")
    fs, base_path = open_file_system(landing_path)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"]):
                target_path = f"{base_path}/{name}"
                temp_path = f"{base_path}/.{uuid.uuid4().hex}.draft"
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_py())
                fs.create_dir(posixpath.dirname(target_path))
                fs.move(temp_path, target_path)
            yield batch.select(["batch_date"])

    files_df = archive_df.select(
        "batch_date",
        _hashed_file_name().alias("name"),
        expr("binary(file_text) AS content"),
    )
    written_dates_df = files_df.mapInArrow(write_files, "batch_date date").distinct()
    return RestoredLanding(
        landing_path,
        sorted(row.batch_date for row in written_dates_df.collect()),
        archive_df,
    )
