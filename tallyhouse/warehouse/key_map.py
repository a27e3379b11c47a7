"""A persisted mapping from source ids to dense surrogate keys, replacing a database identity column."""

from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.functions.moments import timestamp_ntz_literal
from tallyhouse.operators.numbering import number_rows
from tallyhouse.sources.store import TableStore


class SurrogateKeyMap:
    """Assigns consecutive surrogate keys starting at 1. The mapping is append-only, so keys never change."""

    def __init__(self, store: TableStore, id_column: str):
        self._store = store
        self._id = id_column
        self._table = f"keys_of_{id_column}"
        self._schema = (
            f"{id_column} bigint, surrogate_key bigint, first_extract_ts timestamp_ntz"
        )

    def extend(self, df: DataFrame, extract_ts: datetime) -> None:
        """Assign the next available keys, in id order, to the unmapped ids in ``df``."""
        with self._store.transaction() as transaction:
            existing = transaction.read_or_empty(self._table, self._schema)
            new_ids = (
                df.select(self._id).distinct().join(existing, self._id, "left_anti")
            )
            new_keys = number_rows(
                new_ids, [self._id], "surrogate_key", start=existing.count() + 1
            )
            transaction.append(
                self._table,
                new_keys.withColumn(
                    "first_extract_ts", timestamp_ntz_literal(extract_ts)
                ),
            )

    def read(self) -> DataFrame:
        return self._store.snapshot().read_or_empty(self._table, self._schema)
