"""Helpers for converting between small tables and Python rows. All transactions are synthetic."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.filesystem import escape_glob
from tallyhouse.sources.landing import EXPECTED_HEADER
from tallyhouse.sources.tables import SCHEMAS, local_table

MONDAY = date(2026, 6, 1)
TUESDAY = date(2026, 6, 2)
WEDNESDAY = date(2026, 6, 3)


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def collect_sorted_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_rows(df, column)]


def read_folder_directly(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Read a folder as plain Parquet, as an external reader with only the path would."""
    return spark.read.parquet(escape_glob(f"{root}/{folder}"))


def record(
    transaction_id: str | None,
    account: str | None = "AC1",
    created: str | None = "2026-05-20",
    amount: str | None = "10.00",
    currency: str | None = "USD",
    kind: str | None = "Deposit",
    batch: date | None = MONDAY,
) -> tuple:
    """Build a Bronze row with valid defaults for any unspecified fields."""
    return (
        transaction_id,
        account,
        created,
        amount,
        currency,
        kind,
        "a.csv",
        datetime(2026, 6, 5),
        batch,
    )


def create_bronze_df(spark: SparkSession, *records: tuple) -> DataFrame:
    return local_table(spark, records, SCHEMAS["raw_transactions"])


def write_table(data_dir: Path, name: str, rows: Iterable[Sequence]) -> None:
    """Append the rows to an input table as one new Parquet file."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    pq.write_table(arrow_table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def write_file(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def write_transactions_csv(
    path: Path, *transaction_ids: str, header: str = EXPECTED_HEADER
) -> str:
    """Write a CSV file with a 10.00 deposit for each transaction ID and return its path."""
    lines = [
        header,
        *(
            f"{transaction_id},AC1,2026-05-20,10.00,USD,Deposit"
            for transaction_id in transaction_ids
        ),
    ]
    return write_file(path, "\n".join(lines) + "\n")
