"""Exactly-once streaming sinks for published tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.errors import ReconciliationError
from tallyhouse.operators.upsert import keep_latest
from tallyhouse.session import OPEN_COST_BYTES, default_settings
from tallyhouse.sources.merged import MergeOnReadTable
from tallyhouse.sources.store import Snapshot, TableStore, Transaction
from tallyhouse.sources.tables import local_table


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    return {
        # State is retained for every key seen, so it would outgrow the executor heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Tracking the row count metric would double the number of state store lookups.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        # A file source re-lists the files of each micro-batch, by default with one task per file.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": str(OPEN_COST_BYTES),
    }


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that applies ``write`` to each micro-batch in a single transaction.

    The micro-batch ID is committed with the tables. If the job stops before Spark checkpoints the micro-batch
    as complete, Spark replays it, and the committed ID prevents it from being applied twice.
    """

    rows: DataFrame
    store: TableStore
    name: str
    write: Callable[[Transaction, DataFrame], object]
    output_mode: str = "append"

    @contextmanager
    def running(self, **trigger: str | bool) -> Iterator[StreamingQuery]:
        """Run the query from its last checkpoint until the block exits. Arguments are passed to Spark's ``trigger``."""
        spark = self.rows.sparkSession
        checkpoint = self.store.root / f"_checkpoints/{self.name}"
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
            .trigger(**trigger)
        )
        # A file source keeps reading configuration from the session it was defined in.
        with default_settings(spark, _stream_settings(spark)):
            query = writer.start(checkpointLocation=checkpoint.path)
            try:
                yield query
            finally:
                query.stop()

    def drain(self) -> Snapshot:
        """Process all new data since the last run, then stop and return a snapshot of the published tables."""
        with self.running(availableNow=True) as query:
            query.awaitTermination()
        if self.store.snapshot().mark(self._progress) is None:
            # No input files have arrived yet. Create empty tables so readers can still query them.
            with self.store.transaction() as transaction:
                self.write(
                    transaction, local_table(self.store.spark, [], self.rows.schema)
                )
        return self.store.snapshot()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = self.store.snapshot().mark(self._progress)
        if last_batch_id is None or last_batch_id < batch_id:
            with self.store.transaction() as transaction:
                self.write(transaction, batch_df)
                transaction.set_mark(self._progress, batch_id)
        elif last_batch_id == batch_id:
            # Stateful operators commit their state only if their output is consumed.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            raise ReconciliationError(
                f"{self.name} holds micro-batch {last_batch_id}, but its checkpoint is at {batch_id}: was that removed?"
            )

    @property
    def _progress(self) -> str:
        return f"stream {self.name}"


class LiveTable:
    """A stored table maintained by a stream, with last-write-wins semantics per key."""

    def __init__(self, name: str, keys: Sequence[str], internal: Sequence[str] = ()):
        self.name = name
        deduplicate = partial(keep_latest, order_by="store_version")
        self._table = MergeOnReadTable(
            name, keys, deduplicate, internal=[*internal, "store_version"]
        )

    def upsert(self, transaction: Transaction, df: DataFrame) -> None:
        self._table.upsert(
            transaction,
            df.withColumn("store_version", lit(transaction.version).cast("bigint")),
        )

    def kept_by(self, aggregated_df: DataFrame, store: TableStore) -> StreamJob:
        """Build a job that upserts the updated groups of a streaming aggregation into this table."""
        return StreamJob(aggregated_df, store, self.name, self.upsert, "update")

    def read(self, snapshot: Snapshot) -> DataFrame:
        return self._table.read(snapshot)

    def read_with_internals(self, snapshot: Snapshot) -> DataFrame:
        return self._table.read_with_internals(snapshot)
