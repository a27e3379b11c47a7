"""Merge-on-read tables that support frequent small upserts without a full rewrite each time."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from tallyhouse.operators.groups import find_duplicate_keys
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.screening import screen
from tallyhouse.sources.store import Snapshot, Transaction


@dataclass(frozen=True)
class MergeOnReadTable:
    """A stored table with one row per key. ``fold(df, keys)`` merges each key's rows and must be order-independent.

    Upserts are appended to a pending table, so their cost depends only on the size of the change. Reads merge only
    duplicate keys; as long as a Bloom filter can isolate them, no other rows are shuffled. Pending changes are
    compacted into the base table every ``max_pending`` upserts. ``internal`` columns are hidden from readers.
    """

    name: str
    keys: Sequence[str]
    fold: Callable[[DataFrame, Sequence[str]], DataFrame]
    max_pending: int = 10
    internal: Sequence[str] = ()

    @property
    def pending_name(self) -> str:
        return f"{self.name}_pending"

    def merge(self, df: DataFrame) -> DataFrame:
        return self.fold(df, self.keys)

    def upsert(self, transaction: Transaction, changes_df: DataFrame) -> None:
        """Insert new keys and update existing ones. On the initial load, ``changes_df`` must have one row per key."""
        transaction.append(
            self.pending_name if transaction.has(self.name) else self.name, changes_df
        )
        if len(transaction.folders(self.pending_name)) >= self.max_pending:
            self.rewrite(transaction, self.read_with_internals(transaction))

    def rewrite(self, transaction: Transaction, df: DataFrame) -> None:
        transaction.replace(self.name, df)
        if transaction.has(self.pending_name):
            transaction.clear(self.pending_name)

    def may_have(self, snapshot: Snapshot, condition: Column) -> bool:
        """Return whether any stored row, including superseded ones, matches the condition. Requires no merge."""
        return (
            snapshot.has(self.name)
            and self._stored(snapshot).where(condition).limit(1).count() > 0
        )

    def read(self, snapshot: Snapshot) -> DataFrame:
        return self.read_with_internals(snapshot).drop(*self.internal)

    def read_with_internals(self, snapshot: Snapshot) -> DataFrame:
        base_df = snapshot.read(self.name)
        if not snapshot.folders(self.pending_name):
            return base_df
        pending_df = snapshot.read(self.pending_name)
        affected_df, _ = screen(base_df, pending_df, self.keys)
        return self._merge_repeated(
            base_df.unionByName(pending_df), among=affected_df.unionByName(pending_df)
        )

    def read_where(
        self, snapshot: Snapshot, condition: Column, unread: Sequence[str] = ()
    ) -> DataFrame:
        """Merge only the keys with a stored row matching the condition, and return the merged rows that match it.

        The rest of the table is scanned once for other rows with those keys. That scan prunes the ``unread``
        columns, which are merged as null. A downstream join on the keys can reuse the merge's shuffle.
        """
        stored_df = self._stored(snapshot)
        matching_df = stored_df.where(condition)
        remaining_df = stored_df.where(~condition.eqNullSafe(True))
        related_df, _ = screen(remaining_df.drop(*unread), matching_df, self.keys)
        return (
            self.merge(union_all([matching_df, related_df]))
            .where(condition)
            .drop(*self.internal)
        )

    def _stored(self, snapshot: Snapshot) -> DataFrame:
        return union_all(
            snapshot.read(name)
            for name in (self.name, self.pending_name)
            if snapshot.has(name)
        )

    def _merge_repeated(self, df: DataFrame, among: DataFrame) -> DataFrame:
        """Merge rows with duplicate keys. ``among`` is the subset of ``df`` that may contain duplicates."""
        duplicates_df, unique_df = screen(
            df, find_duplicate_keys(among, self.keys), self.keys
        )
        return unique_df.unionByName(self.merge(duplicates_df))
