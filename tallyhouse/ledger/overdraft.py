"""Replay account transactions, declining any withdrawal that exceeds the balance.

Each decline affects the balance available to later withdrawals, so a running sum does not work: transactions must be
folded sequentially. An account too large for one task is split into chunks. Each day of each chunk is summarized in
parallel as a deposit total plus withdrawals bucketed by power of two (the ``classes`` column), and the summaries are
folded instead.

Deposits are applied first each day, after which the balance only decreases. A bucket whose minimum exceeds the balance
is therefore declined in full. So is the highest remaining bucket, if the smaller withdrawals preceding each of its
withdrawals leave insufficient funds. If the balance covers all remaining buckets, they are posted in full. Only
otherwise is the chunk replayed row by row, which costs one pass and is guaranteed to take the balance below the next
power of two. The number of passes thus scales with the number of days the account runs out of funds and the logarithm
of its balance, not with its row count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    least,
    lit,
    log2,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.functions.money import TOTAL_TYPE, total, sum_if
from tallyhouse.lakehouse.postings import get_account_postings, is_deposit
from tallyhouse.operators.groups import MAX_GROUP_ROWS, apply_by_group_size
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.numbering import number_rows
from tallyhouse.sources.scratch import materialize

# Maximum number of chunks per account whose summaries are folded in one pass. Bounds task memory.
CHUNKS_PER_PASS = 10_000

_ACCOUNT_KEYS = ["account_id", "currency"]
_REPLAY_ORDER = ["created_date", "is_withdrawal", "transaction_id", "batch_date"]

_INITIAL_STATE = f"""named_struct(
    'balance', CAST(0 AS {TOTAL_TYPE}), 'declined_count', 0L, 'declined_amount', CAST(0 AS {TOTAL_TYPE}),
    'first_declined_date', CAST(NULL AS DATE), 'stuck_at', CAST(NULL AS BIGINT))"""


def replay_without_overdraft(
    accepted: DataFrame, max_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Summarize posted and declined transactions per account and currency, starting from a zero balance.

    Transactions are ordered by business day, deposits first, then by ID and batch.
    """
    postings = get_account_postings(accepted).withColumn("is_withdrawal", ~is_deposit())
    postings = materialize(
        postings.select(*_ACCOUNT_KEYS, *_REPLAY_ORDER, "amount"), "postings"
    )
    replayed = apply_by_group_size(
        postings,
        _ACCOUNT_KEYS,
        max_rows,
        _replay_unchunked,
        lambda large_groups: _replay_in_chunks(large_groups, max_rows),
    )
    return replayed.selectExpr(
        *_ACCOUNT_KEYS,
        "row_count - state.declined_count AS posted_count",
        "state.declined_count",
        "state.declined_amount",
        "state.first_declined_date",
        "state.balance AS closing_balance",
    )


def _with_balance(state: Column, balance: Column) -> Column:
    return state.withField("balance", balance.cast(TOTAL_TYPE))


def _with_declined(
    state: Column, balance: Column, count: Column | int, amount: Column, day: Column
) -> Column:
    return struct(
        balance.cast(TOTAL_TYPE).alias("balance"),
        (state["declined_count"] + count).alias("declined_count"),
        (state["declined_amount"] + amount).cast(TOTAL_TYPE).alias("declined_amount"),
        coalesce(state["first_declined_date"], when(amount > 0, day)).alias(
            "first_declined_date"
        ),
        state["stuck_at"].alias("stuck_at"),
    )


def _apply_transaction(state: Column, row: Column) -> Column:
    balance, amount = state["balance"], row["amount"]
    return (
        when(~row["is_withdrawal"], _with_balance(state, balance + amount))
        .when(amount <= balance, _with_balance(state, balance - amount))
        .otherwise(_with_declined(state, balance, 1, amount, row["created_date"]))
    )


def _apply_daily_summary(state: Column, day: Column) -> Column:
    """Apply one day of a chunk to the state. If withdrawal order matters, set ``stuck_at`` to pause the fold."""

    def sum_field(buckets: Column, field: str, data_type: str) -> Column:
        return aggregate(
            buckets,
            lit(0).cast(data_type),
            lambda acc, bucket: (acc + bucket[field]).cast(data_type),
        )

    available = state["balance"] + day["deposited"]
    top_bucket_min = array_max(
        F.filter(day["classes"]["smallest"], lambda bucket_min: bucket_min <= available)
    )

    def is_declined(bucket: Column) -> Column:
        return (bucket["smallest"] > available) | (
            bucket["smallest"] == top_bucket_min
        ) & (bucket["needed"] > available)

    declined_buckets = F.filter(day["classes"], is_declined)
    posted_amount = sum_field(
        F.filter(day["classes"], lambda bucket: ~is_declined(bucket)),
        "amount",
        TOTAL_TYPE,
    )
    declined_totals = sum_field(declined_buckets, "row_count", "bigint"), sum_field(
        declined_buckets, "amount", TOTAL_TYPE
    )
    return (
        when(state["stuck_at"].isNotNull(), state)
        .when(
            posted_amount <= available,
            _with_declined(
                state, available - posted_amount, *declined_totals, day["created_date"]
            ),
        )
        .otherwise(state.withField("stuck_at", day["position"]))
    )


def _collect_sorted(*columns: str) -> Column:
    return sort_array(collect_list(struct(*columns)))


def _replay_unchunked(postings: DataFrame) -> DataFrame:
    state = aggregate(
        _collect_sorted(*_REPLAY_ORDER, "amount"),
        expr(_INITIAL_STATE),
        _apply_transaction,
    )
    return postings.groupBy(*_ACCOUNT_KEYS).agg(
        F.count("*").alias("row_count"), state.alias("state")
    )


def _replay_in_chunks(postings: DataFrame, chunk_rows: int) -> DataFrame:
    numbered = number_rows(postings, [*_ACCOUNT_KEYS, *_REPLAY_ORDER], "position")
    rows = materialize(
        numbered.withColumn("chunk", expr(f"position DIV {chunk_rows}")), "chunked"
    )
    summaries = materialize(_summarize_days(rows), "summaries")
    accounts = summaries.groupBy(*_ACCOUNT_KEYS).agg(
        F.sum("row_count").alias("row_count"),
        F.max("chunk").alias("last_chunk"),
        expr(_INITIAL_STATE).withField("stuck_at", F.min("position")).alias("state"),
    )
    accounts = materialize(accounts, "replay")
    while not accounts.where("state.stuck_at IS NOT NULL").isEmpty():
        accounts = materialize(_resume(accounts, rows, summaries, chunk_rows), "replay")
    return accounts.drop("last_chunk")


def _summarize_days(rows: DataFrame) -> DataFrame:
    day_keys = [*_ACCOUNT_KEYS, "chunk", "created_date"]
    is_withdrawal = col("is_withdrawal")
    buckets = rows.groupBy(
        *day_keys, is_withdrawal, when(is_withdrawal, floor(log2("amount")))
    ).agg(
        F.count("*").alias("row_count"),
        F.min("position").alias("position"),
        total("amount").alias("amount"),
        F.min("amount").alias("smallest"),
    )
    summaries = buckets.groupBy(*day_keys).agg(
        collect_list(
            when(is_withdrawal, struct("smallest", "row_count", "amount"))
        ).alias("classes"),
        F.sum("row_count").alias("row_count"),
        F.min("position").alias("position"),
        sum_if(~is_withdrawal, "amount").alias("deposited"),
    )
    withdrawals = (
        rows.where(is_withdrawal)
        .groupBy(*day_keys)
        .agg(_collect_sorted("position", "amount").amount.alias("amounts"))
    )
    enriched_buckets = transform(
        "classes",
        lambda bucket: bucket.withField(
            "needed", _min_required_balance(bucket["smallest"])
        ),
    )
    return (
        summaries.join(withdrawals, day_keys, "left")
        .withColumn("classes", enriched_buckets)
        .drop("amounts")
    )


def _min_required_balance(bucket_min: Column) -> Column:
    """Return the minimum balance to post one of the ``amounts`` >= ``bucket_min``, assuming all smaller ones post."""

    def accumulate(acc: Column, amount: Column) -> Column:
        spent = (acc["spent"] + amount).cast(TOTAL_TYPE)
        with_min_balance = acc.withField("needed", least(acc["needed"], spent))
        return when(amount < bucket_min, acc.withField("spent", spent)).otherwise(
            with_min_balance
        )

    initial = expr(
        f"named_struct('spent', CAST(0 AS {TOTAL_TYPE}), 'needed', CAST(NULL AS {TOTAL_TYPE}))"
    )
    return aggregate("amounts", initial, accumulate)["needed"]


def _resume(
    accounts: DataFrame, rows: DataFrame, summaries: DataFrame, chunk_rows: int
) -> DataFrame:
    """Run one pass: replay the remaining rows of each paused account's current chunk, then fold the later summaries."""
    current_chunk = expr(f"state.stuck_at DIV {chunk_rows}")
    paused = accounts.select(
        *_ACCOUNT_KEYS, "state.stuck_at", current_chunk.alias("stuck_in")
    ).dropna()
    # Rows are stored sorted, so this range predicate lets the scan skip row groups outside the range.
    in_chunk_range = col("chunk").between(
        *paused.agg(F.min("stuck_in"), F.max("stuck_in")).first()
    )
    remaining_rows = rows.where(in_chunk_range).join(
        paused.withColumnRenamed("stuck_in", "chunk"), [*_ACCOUNT_KEYS, "chunk"]
    )
    remaining_rows = remaining_rows.where("position >= stuck_at").groupBy(
        *_ACCOUNT_KEYS
    )
    remaining_rows = remaining_rows.agg(
        _collect_sorted("position", "created_date", "is_withdrawal", "amount").alias(
            "opened"
        )
    )
    in_lookahead = (col("chunk") - col("stuck_in")).between(1, CHUNKS_PER_PASS)
    next_summaries = lookup_join(
        summaries, paused, _ACCOUNT_KEYS, where=in_lookahead
    ).groupBy(*_ACCOUNT_KEYS)
    next_summaries = next_summaries.agg(
        _collect_sorted("position", "created_date", "deposited", "classes").alias(
            "ahead"
        )
    )

    resumed_state = col("state").withField("stuck_at", lit(None).cast("bigint"))
    next_pass_chunk = current_chunk + CHUNKS_PER_PASS + 1
    resume_position = coalesce(
        "folded.stuck_at",
        when(next_pass_chunk <= col("last_chunk"), next_pass_chunk * chunk_rows),
    )
    return (
        accounts.join(remaining_rows, _ACCOUNT_KEYS, "left")
        .join(next_summaries, _ACCOUNT_KEYS, "left")
        .withColumn(
            "folded",
            coalesce(aggregate("opened", resumed_state, _apply_transaction), "state"),
        )
        .withColumn(
            "folded",
            coalesce(aggregate("ahead", col("folded"), _apply_daily_summary), "folded"),
        )
        .withColumn("state", col("folded").withField("stuck_at", resume_position))
        .drop("opened", "ahead", "folded")
    )
