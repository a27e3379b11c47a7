"""Helpers for comparing Spark results with their reference SQL in DuckDB."""

from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import QUERIES
from tallyhouse.definitions import load_sql_definition
from tallyhouse.sources.tables import SCHEMAS

RELATIVE_TOLERANCE = 1e-9


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB database with a view for each input table in ``data_dir``."""
    conn = duckdb.connect(config={"threads": 2})
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return conn


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns and rows, including duplicates, match the SQL result. Doubles use a relative tolerance."""
    with create_duckdb_connection(data_dir) as conn:
        conn.register("actual", actual_df.toArrow())
        conn.execute(f"CREATE TABLE expected AS {sql}")
        assert actual_df.columns == conn.table("expected").columns

        double_cols = [name for name, dtype in actual_df.dtypes if dtype == "double"]
        exact_cols = [name for name in actual_df.columns if name not in double_cols]
        order_by = ", ".join(exact_cols + double_cols)
        match_conditions = [
            f"a.{name} IS NOT DISTINCT FROM e.{name}" for name in exact_cols
        ]
        match_conditions += [
            f"(a.{name} IS NOT DISTINCT FROM e.{name} OR abs(a.{name} / e.{name} - 1) < {RELATIVE_TOLERANCE})"
            for name in double_cols
        ]
        mismatches = conn.sql(f"""SELECT a, e
            FROM (SELECT *, row_number() OVER (ORDER BY {order_by}) AS nth FROM actual) a
            FULL JOIN (SELECT *, row_number() OVER (ORDER BY {order_by}) AS nth FROM expected) e ON a.nth = e.nth
            WHERE (a.nth = e.nth AND {" AND ".join(match_conditions)}) IS NOT TRUE
            ORDER BY coalesce(a.nth, e.nth) LIMIT 3""").fetchall()
        assert not mismatches, "\n".join(
            f"got      {actual}\nexpected {expected}" for actual, expected in mismatches
        )


def assert_query_matches_its_sql(
    spark: SparkSession, name: str, data_dir: str, settings: dict[str, str]
) -> None:
    """Assert that a query matches its reference SQL, using a separate session so comparisons can run concurrently."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    assert_matches_sql(
        QUERIES[name](session, data_dir), load_sql_definition(name), data_dir
    )
