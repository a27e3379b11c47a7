"""Test the generic operators against brute-force results. Low size limits exercise the large-group code paths."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, pairwise
from random import Random
from statistics import median_low

import pytest

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.cooccurrence import frequent_pairs
from tallyhouse.operators.groups import (
    number_duplicates,
    filter_unique_keys,
    with_group_size,
)
from tallyhouse.operators.intervals import (
    match_versions,
    find_missing_ranges,
    with_next_value,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.medians import with_median_and_deviation
from tallyhouse.operators.numbering import number_rows, number_stored_rows
from tallyhouse.operators.sketches import BloomFilter
from tallyhouse.operators.upsert import keep_latest, upsert
from tallyhouse.sources.tables import local_table
from tests.rows import sort_rows, collect_sorted_rows


@pytest.fixture
def random() -> Random:
    return Random(5)


def test_lookup_join_matches_null_keys_and_mixed_integer_types(spark):
    df = local_table(spark, [(1,), (2,), (None,)], "key int")
    lookup_df = local_table(
        spark, [(1, "one"), (None, "none")], "key bigint, name string"
    )
    assert collect_sorted_rows(lookup_join(df, lookup_df, ["key"], "left")) == [
        (None, "none"),
        (1, "one"),
        (2, None),
    ]


def test_group_operators_treat_null_as_a_key(spark, random):
    keys = [random.choice([None, 0, random.randrange(200)]) for _ in range(300)]
    df = local_table(spark, zip(keys), "key int")
    sizes = Counter(keys)
    assert collect_sorted_rows(with_group_size(df, ["key"], "size")) == sort_rows(
        (key, sizes[key]) for key in keys
    )
    assert collect_sorted_rows(filter_unique_keys(df, ["key"])) == sort_rows(
        (key,) for key in keys if sizes[key] == 1
    )
    assert collect_sorted_rows(number_duplicates(df, "copy", max_rows=7)) == sort_rows(
        (key, index + 1) for key, size in sizes.items() for index in range(size)
    )


@pytest.mark.parametrize("size, row_count", [(0, None), (1000, None), (1000, 1000)])
def test_row_numbers_are_contiguous_across_range_partitions(
    spark, random, size, row_count
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ids = random.sample(range(-(10**12), 10**12), size)
    numbered_df = number_rows(
        local_table(session, zip(ids), "id bigint"), ["id"], "number", 50, row_count
    )
    assert collect_sorted_rows(numbered_df, "number", "id") == list(
        enumerate(sorted(ids), 50)
    )


def test_number_stored_rows_is_exact_for_keys_beyond_double_precision(
    spark, random, monkeypatch
):
    monkeypatch.setattr("tallyhouse.operators.numbering.MAX_GROUP_ROWS", 50)
    ids = random.sample(range(-1000, 1000), 300) + random.sample(
        range(2**62, 2**62 + 5000), 300
    )
    numbered_df = number_stored_rows(
        local_table(spark, zip(ids), "id bigint"), "id", "number", 50, len(ids)
    )
    assert collect_sorted_rows(numbered_df, "number", "id") == list(
        enumerate(sorted(ids), 50)
    )


def test_upsert_updates_only_changed_rows(spark):
    schema = "id int, name string, stamp int"
    stored_df = local_table(
        spark, [(1, "same", 1), (2, None, 1), (3, "old", 1), (4, "absent", 1)], schema
    )
    incoming_df = local_table(
        spark, [(1, "same", 2), (2, "", 2), (3, "Old", 2), (5, "new", 2)], schema
    )
    assert collect_sorted_rows(
        upsert(stored_df, incoming_df, "id", not_compared=["stamp"])
    ) == [
        (1, "same", 1, "unchanged", ""),
        (2, None, 1, "unchanged", ""),
        (3, "Old", 2, "updated", "name|stamp"),
        (4, "absent", 1, "unchanged", ""),
        (5, "new", 2, "inserted", ""),
    ]


def test_keep_latest_preserves_nulls_in_latest_row(spark):
    changes = [(1, 1, "old", 1), (1, 3, None, 3), (1, 2, "late", 2)]
    df = local_table(spark, changes, "id int, at int, v string, since int")
    assert collect_sorted_rows(keep_latest(df, ["id"], "at", earliest=["since"])) == [
        (1, 3, None, 1)
    ]


def test_events_match_all_effective_versions_in_short_and_long_histories(spark, random):
    def random_ts() -> datetime:
        return datetime(1969, 12, 1) + random.randrange(40) * random.choice(
            [timedelta(3), timedelta(microseconds=1)]
        )

    events = [(event, random.randrange(5), random_ts()) for event in range(120)]
    version_keys = [0] * 40 + [1] * 9 + [2] * 3 + [3]
    versions = [
        (key, number, random_ts(), None if number % 9 == 0 else random_ts())
        for number, key in enumerate(version_keys)
    ]
    expected = []
    for event, key, ts in events:
        matches = [
            number
            for version_key, number, start, end in versions
            if version_key == key and start <= ts < (end or ts.max)
        ]
        expected += [(event, number, len(matches)) for number in matches or [None]]

    matched_df = match_versions(
        local_table(spark, events, "event int, key int, at timestamp_ntz"),
        local_table(
            spark,
            versions,
            "key int, number int, effective_from timestamp_ntz, effective_to timestamp_ntz",
        ),
        *("event", "key", "at"),
        max_scanned=4,
    )
    assert collect_sorted_rows(
        matched_df, "event", "number", "match_count"
    ) == sort_rows(expected)


def test_next_value_is_computed_per_key(spark, random):
    rows = [
        (random.choice([0, 1, random.randrange(30)]), value) for value in range(120)
    ]
    result_df = with_next_value(
        local_table(spark, rows, "key int, v int"),
        "key",
        ["v"],
        "v",
        "next_v",
        max_rows=5,
    )
    assert collect_sorted_rows(result_df, "key", "v", "next_v") == sort_rows(
        (key, value, next((v for k, v in rows if k == key and v > value), None))
        for key, value in rows
    )


def test_finds_missing_ranges_within_and_across_bitmap_words(spark, random):
    series = {
        "complete": [*range(60, 200)] * 2,
        "at the seams": [-65, -64, -1, 0, 62, 63, 65, 127, 128, 191, 256, 10**17],
        "scattered": [random.randrange(700) for _ in range(400)],
        "single": [5],
    }
    df = local_table(
        spark,
        [(key, number) for key in series for number in series[key]],
        "key string, n bigint",
    )
    assert collect_sorted_rows(
        find_missing_ranges(df, "key", "n", max_rows=50)
    ) == sort_rows(
        (key, low + 1, high - 1)
        for key in series
        for low, high in pairwise(sorted(series[key]))
        if high > low + 1
    )


def test_medians_and_deviations_are_exact(spark, random):
    groups = {
        "single": [7],
        "even": [1, 2, 3, 10],
        "zeros": [0] * 30,
        "ties": [random.choice([5, 5, 6, 70_000]) for _ in range(51)],
        "wide": [random.randrange(10 ** random.randrange(1, 19)) for _ in range(80)],
    }
    df = local_table(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        "key string, v bigint",
    )
    stats_df = with_median_and_deviation(df, ["key"], "v", max_rows=10)
    assert collect_sorted_rows(
        stats_df, "key", "v", "row_count", "median", "deviation"
    ) == sort_rows(
        (
            key,
            value,
            len(values),
            median_low(values),
            median_low(abs(x - median_low(values)) for x in values),
        )
        for key, values in groups.items()
        for value in values
    )


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pair_counts_are_exact_with_large_baskets(spark, random, min_baskets):
    sizes = [40, 30, 30, 20, 12, 7, 6, *(random.randint(1, 5) for _ in range(60))]
    baskets = [sorted(random.sample(range(45), size)) for size in sizes]
    basket_items = [
        (basket, item) for basket, items in enumerate(baskets) for item in items
    ]
    counts = Counter(pair for items in baskets for pair in combinations(items, 2))

    pairs_df = frequent_pairs(
        local_table(spark, basket_items, "basket int, item int"),
        min_baskets,
        block_items=6,
    )

    assert collect_sorted_rows(pairs_df) == sort_rows(
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark, random):
    nodes = random.sample(range(10_000), 135)
    chain = nodes[:70]
    star = nodes[70:120]
    cycle = nodes[120:133]
    pair = nodes[133:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
        pair,
        pair,
    ]

    components_df = connected_components(local_table(spark, edges, "a int, b int"))

    groups = (chain, star, cycle, pair)
    assert collect_sorted_rows(components_df) == sort_rows(
        (node, min(group)) for group in groups for node in group if node != min(group)
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    values_df = spark.range(40_000).selectExpr(
        "id < 20000 AS is_member", "concat('TX', id) AS value"
    )
    screened_df = BloomFilter.of(values_df.where("is_member"), "value", 20_000).screen(
        values_df, "value", "maybe"
    )
    hits = dict(screened_df.where("maybe").groupBy("is_member").count().collect())
    assert hits[True] == 20_000
    assert hits.get(False, 0) < 0.005 * 20_000
