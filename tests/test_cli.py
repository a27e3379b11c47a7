import json

import pytest

from tallyhouse.cli import build_parser, main
from tests.rows import write_transactions_csv, collect_sorted_rows
from tests.shop import JANUARY, Shop


@pytest.fixture
def result_of(spark, tmp_path_factory):
    """Return a function that runs a CLI command with ``--output`` and returns the sorted output rows."""

    def run_command(*args: str) -> list[tuple]:
        output_path = str(tmp_path_factory.mktemp("result") / "rows")
        assert main([*args, "--output", output_path]) == 0
        return collect_sorted_rows(spark.read.parquet(output_path))

    return run_command


def test_individual_commands_load_batch_through_bronze_silver_and_gold(
    tmp_path, root, result_of, capsys
):
    input_path = write_transactions_csv(tmp_path / "a.csv", "T1", "T2", "T2")
    assert (
        main(
            [
                "ingest",
                "--input",
                input_path,
                "--root",
                root,
                "--batch-date",
                "2026-06-01",
            ]
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out)["written_rows"] == 3
    assert main(["silver", "--root", root]) == 0
    assert json.loads(capsys.readouterr().out) == {"loaded": ["2026-06-01"]}
    assert main(["gold", "--root", root]) == 0
    assert main(["refresh", "--root", root, "--batch-date", "2026-06-01"]) == 0

    assert result_of(
        "sql", "--root", root, "SELECT transaction_id FROM silver_current"
    ) == [("T1",)]
    assert result_of(
        "sql",
        "--root",
        root,
        "SELECT deposit_count, net_amount FROM gold_daily_summary",
    ) == [(1, 10)]
    validation_results = result_of(
        "inspect", "--root", root, "--batch-date", "2026-06-01"
    )
    assert [row[-1] for row in validation_results] == [
        "",
        "DUPLICATE_TRANSACTION_ID",
        "DUPLICATE_TRANSACTION_ID",
    ]
    assert [row[-2] for row in result_of("repair", "--root", root)] == [False, False]


def test_rejected_batch_exits_with_status_one_and_is_logged(
    tmp_path, root, result_of, caplog
):
    input_path = write_transactions_csv(tmp_path / "a.csv", "T1", header="Id")
    assert (
        main(
            [
                "batch",
                "--input",
                input_path,
                "--root",
                root,
                "--batch-date",
                "2026-06-01",
            ]
        )
        == 1
    )
    assert "BAD_HEADER" in caplog.text
    assert [row[4:6] for row in result_of("runs", "--root", root)] == [
        ("Failed", "BAD_HEADER")
    ]


def test_malformed_batch_date_is_a_usage_error(root):
    with pytest.raises(SystemExit, match="2"):
        main(["ingest", "--input", "a.csv", "--root", root, "--batch-date", "20260601"])


def test_warehouse_loads_directly_from_source_tables(spark, root, result_of):
    def to_pascal_case(name: str) -> str:
        return name.title().replace("_", "")

    for table_name, extract_df in Shop(spark).extract(JANUARY)._asdict().items():
        source_df = extract_df.drop("extract_ts")
        source_df.toDF(
            *map(to_pascal_case, source_df.columns)
        ).createOrReplaceGlobalTempView(to_pascal_case(table_name))

    assert main(["warehouse", "--source-schema", "global_temp", "--root", root]) == 0
    assert ("ALL", "ALL", 2, 2, 3, 71) in result_of(
        "sales", "by-period", "--root", root
    )
    assert [row[-3] for row in result_of("changes", "fact_sales", "--root", root)] == [
        "INSERT",
        "INSERT",
    ]
    assert main(["compact", "fact_sales", "--root", root]) == 0


def test_help_describes_each_query(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["query", "--help"])
    help_text = capsys.readouterr().out
    assert "account_totals: Net amount" in help_text and ": None" not in help_text
