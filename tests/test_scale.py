"""Test how jobs scale on a cluster: query plans, data skew and task retries."""

import re
from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from tallyhouse.catalog import QUERIES
from tallyhouse.operators.groups import with_group_size
from tallyhouse.operators.history import merge_history
from tallyhouse.operators.intervals import join_as_of
from tallyhouse.operators.joins import semi_join
from tallyhouse.operators.upsert import upsert
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import RECOMMENDED_SETTINGS
from tallyhouse.sources.tables import read_table
from tallyhouse.streaming import orders
from tallyhouse.warehouse.dimensions import DIM_CUSTOMER
from tallyhouse.warehouse.model import Extracts
from tests.awkward import EXTRACT_TIMES
from tests.rows import collect_sorted_rows

NUM_ROWS = 90_000


@pytest.fixture
def cluster(spark):
    """A session that simulates cluster scale with kilobyte-sized AQE thresholds and auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k"
    )
    return session


@pytest.fixture
def skewed(cluster) -> DataFrame:
    """A skewed DataFrame in which a third of the rows have key 0."""
    return cluster.range(NUM_ROWS, numPartitions=12).selectExpr(
        "xxhash64(id) AS payload",
        "if(id % 3 = 0, 0, id) AS key",
        "TIMESTAMP_NTZ '2026-01-01 00:00:00' AS at",
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_operators(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_ids = df.withColumn("task", spark_partition_id()).toPandas()["task"]
    assert len(partition_ids) == NUM_ROWS
    return partition_ids.value_counts(normalize=True).max()


def test_with_group_size_splits_hot_key_across_partitions(skewed):
    assert get_max_partition_fraction(with_group_size(skewed, ["key"], "size")) < 0.1


def test_with_group_size_splits_hot_key_with_default_aqe_settings(cluster, skewed):
    for setting in RECOMMENDED_SETTINGS:
        if setting.startswith("spark.sql.adaptive."):
            cluster.conf.unset(setting)
    assert get_max_partition_fraction(with_group_size(skewed, ["key"], "size")) < 0.1


def test_semi_join_splits_hot_key_across_partitions(cluster, skewed):
    assert (
        get_max_partition_fraction(
            semi_join(skewed, cluster.range(NUM_ROWS).toDF("key"), ["key"])
        )
        < 0.1
    )


def test_as_of_join_splits_hot_key_across_partitions(skewed):
    versions_df = skewed.groupBy("key").agg(
        F.min("at").alias("effective_from"), lit(None).alias("effective_to")
    )
    assert (
        get_max_partition_fraction(join_as_of(skewed, versions_df, "key", "at")) < 0.1
    )


def test_ledger_append_uses_one_scan_and_one_shuffle_with_partial_window_limit(
    cluster, sample_dir, plan_of
):
    plan = plan_of(QUERIES["ledger_append"](cluster, sample_dir))
    assert (
        plan.count("raw_transactions.parquet")
        == count_plan_operators(plan, "Exchange")
        == 1
    )
    assert "row_number(), 2, Partial" in plan
    assert "source_file" not in plan


def test_upsert_shuffles_and_sorts_each_side_once(cluster, plan_of):
    stored_df, incoming_df = (
        cluster.range(size).selectExpr("id * 2 AS key", "id AS value")
        for size in (10, 20)
    )
    plan = plan_of(upsert(stored_df, incoming_df, "key"))
    assert (
        count_plan_operators(plan, "Exchange"),
        count_plan_operators(plan, "Sort"),
    ) == (2, 2)


def test_merge_history_uses_one_shuffle_and_matches_long_history_path(
    cluster, awkward_dir, plan_of
):
    stored_df = read_table(cluster, awkward_dir, "legacy_dim_customer")
    incoming_df = Extracts.read(cluster, awkward_dir).at(EXTRACT_TIMES[0]).customers
    merge = partial(
        merge_history, stored_df, incoming_df, DIM_CUSTOMER, EXTRACT_TIMES[0]
    )

    plan = plan_of(merge(max_rows=None))
    assert (
        count_plan_operators(plan, "Scan"),
        count_plan_operators(plan, "Exchange"),
        count_plan_operators(plan, "Sort"),
    ) == (2, 1, 1)
    assert collect_sorted_rows(merge(max_rows=3)) == collect_sorted_rows(
        merge(max_rows=None)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["account_positive_totals"](spark, sample_dir))
    assert "GreaterThan(amount,0.00)" in plan
    assert "ReadSchema: struct<account_id:string,amount:decimal(18,2)>" in plan


def test_each_run_reads_only_its_extract_partition(
    spark, sample_dir, root, monkeypatch, plan_of
):
    monkeypatch.setattr(
        Warehouse,
        "run",
        lambda _, extracts, extract_ts, *calendar: extracts.at(extract_ts),
    )
    unpartitioned = Extracts.read(spark, sample_dir)
    inputs = Warehouse(spark, root).catch_up(unpartitioned)
    for extract_ts, extract in zip(unpartitioned.times(), inputs, strict=True):
        assert all(
            re.search("PartitionFilters: .*extract_ts", plan_of(df)) for df in extract
        )
        assert collect_sorted_rows(extract.orders) == collect_sorted_rows(
            unpartitioned.at(extract_ts).orders
        )


@pytest.mark.parametrize(
    "name", ["fact_control_totals", "fact_unmatched_items", "customer_lifetime_value"]
)
def test_reports_do_not_recompute_staging(cluster, sample_dir, plan_of, name):
    plan = plan_of(QUERIES[name](cluster, sample_dir))
    assert "src_" not in plan and count_plan_operators(plan, "Window") == 0


@pytest.mark.parametrize(
    "name",
    [
        "silver_validate",
        "gold_customer_positions",
        "check_foreign_keys",
        "asof_customer_key",
    ],
)
def test_plan_has_no_broadcasts_cartesian_products_or_python_udfs(
    cluster, sample_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](cluster, sample_dir))
    assert not re.search("Broadcast|Cartesian|EvalPython|InPandas|InArrow", plan)
