"""Test the join, aggregation and sampling helpers shared by the operators."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
from pyspark import TaskContext
from pyspark.sql.functions import col, floor

from tallyhouse.llm.corpus import sample_by_hash, sample_labelled_texts
from tallyhouse.llm.link_groups import find_connected_components
from tallyhouse.llm.lookups import HotKeys, KeyFilter, sparse_join, split_by_presence
from tallyhouse.llm.tasks import Workspace, sum_arrays
from tallyhouse.sources.tables import local_table
from tests.llm.corpus import table
from tests.rows import collect_sorted_rows


def test_sum_arrays_does_not_double_count_retried_tasks(spark):
    def one_hot_and_fail_once(batches):
        for batch in batches:
            yield np.bincount(batch["id"].to_numpy() * 7, minlength=10_000).reshape(
                -1, 2
            )
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    total = sum_arrays(
        spark.range(1000, numPartitions=3), one_hot_and_fail_once, (5000, 2)
    )
    assert total.sum() == 1000 and np.flatnonzero(total).tolist() == list(
        range(0, 7000, 7)
    )


def test_sparse_join_matches_null_safe_left_join_and_shuffles_few_unmatched_rows(spark):
    df = spark.range(20_000).selectExpr("nullif(id, 5) AS id")
    lookup_df = local_table(
        spark, [(3, "a"), (None, "b"), (-1, "c")], "id long, finding string"
    )
    joined_df = sparse_join(df, lookup_df, ["id"])
    assert joined_df.count() == 20_000 and collect_sorted_rows(
        joined_df.dropna(subset="finding")
    ) == [(None, "b"), (3, "a")]
    assert split_by_presence(df, lookup_df, "id")[0].count() < 5


def test_hot_keys_are_capped_and_filter_contains_all_cold_keys(spark):
    weights_df = spark.range(1000).selectExpr(
        "xxhash64(id) AS key", "double(id) AS weight"
    )
    hot_keys, cold_df = HotKeys.split_off(
        weights_df, floor(col("weight") / 100), max_keys=250
    )
    cold_filter = KeyFilter.of(cold_df)
    assert hot_keys.weights.tolist() == [*range(999, 799, -1), 0]
    assert cold_filter.may_hold(cold_df.toArrow()["key"].to_numpy()).sum() == 800
    assert not cold_filter.may_hold(hot_keys.keys.to_numpy()).any()


def test_hash_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    samples = [
        collect_sorted_rows(
            sample_by_hash(spark.range(5000, numPartitions=num_partitions), 50)
        )
        for num_partitions in (1, 7)
    ]
    assert len(samples[0]) == 50 and samples[0] == samples[1]


def test_sample_labelled_texts_skips_invalid_rows_and_deduplicates(spark):
    documents_df = table(
        spark,
        [(1, "a"), (1, "a"), (2, "a"), (3, None), (4, "b"), (5, "c"), (None, "d")],
    )
    labels = [(1, 0), (2, 1), (3, 0), (4, None), (5, 7), (None, 1), (9, 1)]
    labelled_df = sample_labelled_texts(
        documents_df, local_table(spark, labels, "doc_id long, good int"), "good", 100
    )
    assert collect_sorted_rows(labelled_df) == [("", 0), ("a", 1)]


def test_connected_components_are_merged_across_partitions(spark, random):
    chain = random.sample(range(-50, 50), 60)
    edges = [*zip(chain, chain[1:]), (100, 101)]
    random.shuffle(edges)
    components_df = find_connected_components(
        local_table(spark, edges, "a long, b long"), links_at_once=25
    )
    assert dict(collect_sorted_rows(components_df)) == {
        node: min(chain) for node in chain if node != min(chain)
    } | {101: 100}


def test_workspace_deletes_its_directory_on_exit(spark):
    with Workspace(spark) as workspace:
        file_path = Path(urlparse(workspace.store(spark.range(1)).inputFiles()[0]).path)
        assert file_path.exists()
    assert (
        not file_path.parent.parent.exists() and file_path.parent.parent.parent.exists()
    )
