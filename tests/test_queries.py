"""Test that every query with a SQL definition matches it exactly on sample, edge-case and empty tables."""

import pytest

from tallyhouse.catalog import QUERIES
from tallyhouse.definitions import has_sql_definition

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_definition(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]

NON_UTC_NO_BROADCAST_CONF = {
    "spark.sql.session.timeZone": "Europe/Berlin",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize(
    "folder, settings",
    [("sample_dir", {}), ("awkward_dir", NON_UTC_NO_BROADCAST_CONF), ("empty_dir", {})],
    ids=["sample", "awkward", "empty"],
)
@pytest.mark.compared_in_background
def test_query_matches_its_sql(request, comparisons, name, folder, settings):
    comparisons[request.node].result()


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_handles_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    assert (
        result_df.where("units > 0") if "units" in result_df.columns else result_df
    ).count() == 0
