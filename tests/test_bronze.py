import pytest

from tallyhouse.errors import (
    ParameterError,
)
from tallyhouse.functions.moments import strict_date
from tallyhouse.sources.landing import EXPECTED_HEADER, Landing
from tests.rows import collect_sorted_rows, write_file

SWAPPED_HEADER = EXPECTED_HEADER.replace(
    "TransactionId,AccountId", "AccountId,TransactionId"
)


def test_recursive_listing_runs_on_executors_and_includes_empty_files(
    spark, tmp_path, capsys
):
    csv_paths = [
        "top.csv",
        *(f"a/{i}/b/c/{i}.csv" for i in range(70)),
        "a/0/folder.csv/inner.csv",
    ]
    for path in [*csv_paths, "a/1/notes.txt"]:
        write_file(tmp_path / path, "")
    files_df = Landing(spark, str(tmp_path)).files()
    files_df.explain()
    assert "LocalTableScan" not in capsys.readouterr().out
    assert collect_sorted_rows(files_df) == sorted(
        (f"file:{tmp_path}/{path}", 0) for path in csv_paths
    )


@pytest.mark.parametrize(
    "text",
    ["2026/06/01", "20260601", "2026-6-1", "2026-W23-1", "2026-02-29", "2026-06-01\n"],
)
def test_strict_date_rejects_malformed_or_invalid_dates(text):
    with pytest.raises(ParameterError):
        strict_date(text)


def test_strict_date_accepts_leap_day():
    assert strict_date("2028-02-29").day == 29
