"""Test validation of the accounts referenced by transactions. All accounts are synthetic."""

from pyspark.sql.functions import spark_partition_id

from tallyhouse.lakehouse.postings import with_account_problem
from tests.rows import collect_sorted_rows


def test_hot_account_key_does_not_cause_partition_skew(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    transactions_df = session.range(10_000, numPartitions=10).selectExpr(
        "if(id % 2 = 0, ' AC0', 'AC' || id) AS account_id"
    )
    accounts_df = session.range(9_990).selectExpr(
        "'AC' || id AS account_id", "id AS customer_id"
    )

    validated_df = with_account_problem(
        transactions_df, accounts_df, session.range(9_970).toDF("customer_id")
    )

    problem_counts = collect_sorted_rows(
        validated_df.groupBy("account_problem").count()
    )
    assert problem_counts == [
        (None, 9985),
        ("UNKNOWN_ACCOUNT", 5),
        ("UNKNOWN_CUSTOMER", 10),
    ]
    assert (
        validated_df.withColumn("task", spark_partition_id())
        .toPandas()["task"]
        .value_counts()
        .max()
        <= 1000
    )
