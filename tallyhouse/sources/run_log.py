"""Audit log of job runs, written outside the table transaction so that entries survive a failure."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from enum import Enum

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc_nulls_last, row_number

from tallyhouse.errors import TallyhouseError
from tallyhouse.functions.moments import utc_now
from tallyhouse.sources.filesystem import Location, escape_glob
from tallyhouse.sources.tables import local_table

MAX_ERROR_LENGTH = 4000

SCHEMA = """
    run_id bigint, subject string, start_time timestamp_ntz, end_time timestamp_ntz, run_status string,
    error_code string, error_message string, counts map<string, map<string, bigint>>"""


class RunStatus(str, Enum):
    RUNNING = "Running"
    FAILED = "Failed"
    SUCCESS = "Success"


@dataclass
class Run:
    """A run log entry. ``subject`` is the batch or extract; the job populates ``counts`` by table and metric."""

    run_id: int
    subject: str
    start_time: str
    end_time: str | None = None
    run_status: RunStatus = RunStatus.RUNNING
    error_code: str | None = None
    error_message: str | None = None
    counts: dict[str, dict[str, int]] = field(default_factory=dict)


class RunLog:
    """Writes one small JSON file when a run starts and another when it ends. A killed run stays 'Running'."""

    def __init__(self, root: Location):
        self._folder = root / "run_log"

    @contextmanager
    def run(self, subject: str) -> Iterator[Run]:
        """Log the enclosed block as Running, then as Success or Failed. Exceptions are re-raised."""
        run = self._start(subject)
        try:
            yield run
        except BaseException as error:
            run.error_code = (
                error.code
                if isinstance(error, TallyhouseError)
                else TallyhouseError.code
            )
            run.error_message = (str(error) or type(error).__name__)[:MAX_ERROR_LENGTH]
            self._end(run, RunStatus.FAILED)
            raise
        self._end(run, RunStatus.SUCCESS)

    def read(self) -> DataFrame:
        """Return the latest entry for each run."""
        if not self._folder.exists():
            return local_table(self._folder.spark, [], SCHEMA)
        entries_df = self._folder.spark.read.schema(SCHEMA).json(
            escape_glob(self._folder.path)
        )
        run_window = Window.partitionBy("run_id").orderBy(desc_nulls_last("end_time"))
        return (
            entries_df.withColumn("age", row_number().over(run_window))
            .where("age = 1")
            .drop("age")
        )

    def _start(self, subject: str) -> Run:
        existing_ids = [
            int(name.partition("-")[0])
            for name in self._folder.names()
            if name.endswith("-start.json")
        ]
        run = Run(max(existing_ids, default=0) + 1, subject, utc_now().isoformat())
        while not self._store(run, "start"):
            run.run_id += 1
        return run

    def _end(self, run: Run, status: RunStatus) -> None:
        run.run_status, run.end_time = status, utc_now().isoformat()
        self._store(run, "end")

    def _store(self, run: Run, event: str) -> bool:
        return (self._folder / f"{run.run_id:010d}-{event}.json").create_json(
            asdict(run)
        )
