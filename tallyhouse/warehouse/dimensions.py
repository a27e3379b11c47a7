"""Customer and product dimensions, with SCD Type 2 history for names, emails and categories."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.errors import ParameterError
from tallyhouse.operators.constraints import (
    enforce_constraints,
    current_version_violations,
    unique,
)
from tallyhouse.operators.groups import MAX_GROUP_ROWS
from tallyhouse.operators.history import (
    Dimension,
    merge_history,
    repair_history,
    init_history,
)
from tallyhouse.sources.store import Snapshot, TableStore, Transaction
from tallyhouse.sources.tables import local_table
from tallyhouse.warehouse.loading import LoadContext, rewrite, write_changes
from tallyhouse.warehouse.model import read_warehouse_table
from tallyhouse.warehouse.staging import STG_CUSTOMERS, STG_PRODUCTS, StagingTable

PLACEHOLDER_KEY = -1


@dataclass(frozen=True)
class DimensionTable(Dimension):
    """A persisted dimension. ``staged_as`` maps attributes to staging columns where their names differ."""

    name: str
    staging: StagingTable
    staged_as: tuple[tuple[str, str], ...] = ()

    def attributes_of(self, staged: DataFrame) -> DataFrame:
        """Select the attributes and ``staged_date`` of valid staged rows, using the dimension's column names."""
        source_columns = dict(self.staged_as)
        columns = [
            f"{source_columns.get(column, column)} AS {column}"
            for column in self.attributes
        ]
        return staged.where("is_valid").selectExpr(*columns, "staged_date")

    def load(self, run: LoadContext) -> None:
        """Merge valid staged rows into the dimension. Invalid and missing entities are left unchanged."""
        incoming = self.attributes_of(run.read(self.staging.name))
        max_rows = MAX_GROUP_ROWS if run.transaction.mark(self._inherited) else None
        versions = run.read(self.name).where(f"{self.business_key} IS NOT NULL")
        merged = merge_history(versions, incoming, self, run.now, run.text, max_rows)
        run.write(self.name, merged, self.business_key, self.surrogate_key)

    def check(self, tables: Snapshot) -> None:
        """Fail unless surrogate keys are unique and every entity has exactly one current version."""
        base_rows = tables.read(self.name)
        versions = read_warehouse_table(tables, self.name)
        enforce_constraints(
            self.name,
            unique(base_rows, self.surrogate_key),
            current_version_violations(versions, self.business_key),
        )

    def ensure_placeholder(self, transaction: Transaction) -> None:
        """Add the unknown member row for unmatched facts if missing. Its business key is null, so no load matches it."""
        versions = transaction.read(self.name)
        if versions.where(f"{self.surrogate_key} = {PLACEHOLDER_KEY}").isEmpty():
            values = dict.fromkeys(self.versioned, "Unknown")
            values |= {self.surrogate_key: PLACEHOLDER_KEY, "is_current": True}
            row = [values.get(column) for column in versions.columns]
            transaction.append(
                self.name, local_table(transaction.spark, [row], versions.schema)
            )

    def migrate(self, store: TableStore, unversioned: DataFrame) -> DataFrame:
        """Publish an unversioned dimension as SCD Type 2. Keys are preserved, so existing facts remain valid."""
        if "effective_from" in unversioned.columns:
            raise ParameterError(
                f"{self.name} has history already; migrating it again would erase that."
            )
        return self._take_over(store, init_history(unversioned, self))

    def adopt(self, store: TableStore, imported: DataFrame) -> DataFrame:
        """Repair the intervals of another system's history and publish it as the base for later runs."""
        return self._take_over(
            store, repair_history(imported, self).drop("is_repaired")
        )

    def merge_inherited(
        self, store: TableStore, imported: DataFrame, staged: DataFrame, now: datetime
    ) -> DataFrame:
        """Merge staged rows into a dimension from another system and publish it, continuing its key sequence.

        Errors in the imported history are preserved without raising; the interval audit reports them.
        """
        with store.transaction() as transaction:
            rewrite(transaction, self.name, imported)
            merged = merge_history(
                transaction.read(self.name), self.attributes_of(staged), self, now
            )
            write_changes(
                transaction, self.name, merged, self.business_key, self.surrogate_key
            )
            transaction.set_mark(self._inherited, True)
        return read_warehouse_table(transaction, self.name)

    @property
    def _inherited(self) -> str:
        """Metadata key flagging an imported dimension, which may have any number of versions per entity."""
        return f"inherited {self.name}"

    def _take_over(self, store: TableStore, versions: DataFrame) -> DataFrame:
        with store.transaction() as transaction:
            if (
                transaction.has(self.name)
                and "effective_from" in transaction.read(self.name).columns
            ):
                raise ParameterError(
                    f"{store.root.path} holds a history of {self.name} already."
                )
            stored = transaction.replace(self.name, versions)
            transaction.set_mark(self._inherited, True)
            self.check(transaction)
        return stored


DIM_CUSTOMER = DimensionTable(
    name="dim_customer",
    staging=STG_CUSTOMERS,
    surrogate_key="customer_key",
    business_key="customer_id",
    versioned=("first_name", "last_name", "email"),
    overwritten=("created_date",),
    born="created_date",
)

DIM_PRODUCT = DimensionTable(
    name="dim_product",
    staging=STG_PRODUCTS,
    staged_as=(("category", "std_category"),),
    surrogate_key="product_key",
    business_key="product_id",
    versioned=("product_name", "category"),
    overwritten=("price", "creation_date"),
    born="creation_date",
)
