"""Slowly changing dimensions (SCD) with overwritten (type 1) and versioned (type 2) columns.

A version is effective from ``effective_from`` (inclusive) to ``effective_to`` (exclusive), which is null while
the version is open.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, last, lit, row_number, struct, when

from tallyhouse.functions.moments import timestamp_ntz_literal
from tallyhouse.functions.text import TextComparison, concat_matching_labels
from tallyhouse.operators.groups import MAX_GROUP_ROWS, apply_by_group_size
from tallyhouse.operators.intervals import with_next_value
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.operators.upsert import (
    CHANGE,
    CHANGED_COLUMNS,
    INSERTED,
    UNCHANGED,
    UPDATED,
    columns_differ_sql,
    compute_revisions,
)


@dataclass(frozen=True)
class Dimension:
    """Column roles in a dimension. ``born`` is the creation timestamp column, which starts the first version."""

    surrogate_key: str
    business_key: str
    versioned: tuple[str, ...]
    overwritten: tuple[str, ...]
    born: str

    @property
    def attributes(self) -> list[str]:
        return [self.business_key, *self.versioned, *self.overwritten]


def init_history(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Convert each row of an unversioned dimension to its entity's first version, effective from its creation."""
    return df.withColumns(
        {
            "effective_from": col(dimension.born),
            "effective_to": timestamp_ntz_literal(None),
            "is_current": lit(True),
        }
    )


def merge_history(
    stored: DataFrame,
    incoming: DataFrame,
    dimension: Dimension,
    now: datetime,
    text: TextComparison = TextComparison.EXACT,
    max_rows: int | None = MAX_GROUP_ROWS,
) -> DataFrame:
    """Merge one incoming row per entity into the dimension, adding ``change`` and ``changed_columns`` to each version.

    Type 1 columns are updated on every version. A current version is closed if its type 2 columns differ.
    An incoming entity left without a current version gets a new one with a null surrogate key, effective from
    ``now`` for existing entities or from creation for new ones. Entities absent from ``incoming`` are unchanged.

    Incoming rows are unioned with the stored rows as candidate versions and merged in one shuffle. Entities with
    more than ``max_rows`` versions use an aggregate and join instead of a window. Pass None to skip this skew
    check if histories only grow by one version per load.
    """
    business_key = dimension.business_key

    def aggregate_with_window(
        df: DataFrame, output_col: str, aggregate: Column
    ) -> DataFrame:
        return df.withColumn(
            output_col, aggregate.over(Window.partitionBy(business_key))
        )

    def aggregate_with_join(
        df: DataFrame, output_col: str, aggregate: Column
    ) -> DataFrame:
        return lookup_join(
            df,
            df.groupBy(business_key).agg(aggregate.alias(output_col)),
            [business_key],
        )

    def merge(
        add_aggregate: Callable[[DataFrame, str, Column], DataFrame], df: DataFrame
    ) -> DataFrame:
        new_values = when(
            col("_is_candidate"), struct(*dimension.versioned, *dimension.overwritten)
        )
        updated = _update_versions(
            add_aggregate(df, "_new", F.max(new_values)), dimension, now, text
        )
        has_current = expr("bool_or(if(_is_candidate, NULL, is_current))")
        return _filter_new_versions(
            add_aggregate(updated, "_has_current", has_current), now
        )

    candidates = init_history(incoming.select(*dimension.attributes), dimension)
    combined = union_all(
        [
            stored.withColumn("_is_candidate", lit(False)),
            candidates.withColumn("_is_candidate", lit(True)),
        ]
    )
    if max_rows is None:
        return merge(aggregate_with_window, combined)
    return apply_by_group_size(
        combined,
        [business_key],
        max_rows,
        partial(merge, aggregate_with_window),
        partial(merge, aggregate_with_join),
    )


def _update_versions(
    versions: DataFrame, dimension: Dimension, now: datetime, text: TextComparison
) -> DataFrame:
    """Apply type 1 updates and close superseded versions using the incoming values in ``_new``, if any."""

    def has_changes_sql(columns: Sequence[str]) -> str:
        return f"(_new IS NOT NULL AND {columns_differ_sql(versions.schema, columns, '', '_new.', text)})"

    should_overwrite = has_changes_sql(dimension.overwritten)
    should_close = f"(is_current AND {has_changes_sql(dimension.versioned)})"
    updates = {
        **{
            column: expr(f"if({should_overwrite}, _new.{column}, {column})")
            for column in dimension.overwritten
        },
        "effective_to": when(expr(should_close), timestamp_ntz_literal(now)).otherwise(
            col("effective_to")
        ),
        "is_current": expr(f"is_current AND NOT {should_close}"),
    }
    changed_columns = concat_matching_labels(
        "|",
        {column: ~value.eqNullSafe(col(column)) for column, value in updates.items()},
    )
    change_type = expr(
        f"if({should_overwrite} OR {should_close}, '{UPDATED}', '{UNCHANGED}')"
    )
    return versions.withColumns(
        {**updates, CHANGE: change_type, CHANGED_COLUMNS: changed_columns}
    ).drop("_new")


def _filter_new_versions(versions: DataFrame, now: datetime) -> DataFrame:
    """Keep stored rows, and candidates for entities with no current version. ``_has_current`` is null for new ones."""
    is_successor = expr("_is_candidate AND _has_current IS NOT NULL")
    updates = {
        "effective_from": when(is_successor, timestamp_ntz_literal(now)).otherwise(
            col("effective_from")
        ),
        CHANGE: expr(f"if(_is_candidate, '{INSERTED}', {CHANGE})"),
    }
    filtered = versions.where("NOT _is_candidate OR _has_current IS NOT TRUE")
    return filtered.withColumns(updates).drop("_is_candidate", "_has_current")


def build_history(
    observations: DataFrame,
    dimension: Dimension,
    time_col: str,
    text: TextComparison = TextComparison.EXACT,
    last_time_as: str | None = None,
) -> DataFrame:
    """Build the version history in one shuffle, equivalent to merging the observations in time order.

    Each version has ``version_no`` and ``opened_at`` (the time of the observation that opened it), but no surrogate
    key. If set, ``last_time_as`` names an extra column holding the time of the entity's latest observation.
    """
    business_key = dimension.business_key
    time_window = Window.partitionBy(business_key).orderBy(time_col)
    unbounded_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    observed = observations.select(
        *dimension.attributes, time_col, col(dimension.born).alias("_born_as_observed")
    )
    latest_cols = {column: column for column in dimension.overwritten} | (
        {last_time_as: time_col} if last_time_as else {}
    )
    overwritten = observed.withColumns(
        {
            name: last(column).over(unbounded_window)
            for name, column in latest_cols.items()
        }
    )
    versions = compute_revisions(
        overwritten, business_key, time_col, dimension.versioned, text
    )
    return versions.withColumn("version_no", row_number().over(time_window)).selectExpr(
        business_key,
        "version_no",
        *dimension.versioned,
        *latest_cols,
        f"if(version_no = 1, _born_as_observed, {time_col}) AS effective_from",
        "replaced_at AS effective_to",
        "replaced_at IS NULL AS is_current",
        f"{time_col} AS opened_at",
    )


def repair_history(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Make each version end where the next one starts, and leave only the last one open and current.

    Start times and keys are assumed correct and preserved, so existing facts remain valid. The resulting history
    has no gaps or overlaps from an entity's first version onwards. ``is_repaired`` marks the versions that changed.
    """
    order_by = ["effective_from", dimension.surrogate_key]
    with_next = with_next_value(
        versions, dimension.business_key, order_by, "effective_from", "_next_from"
    )
    repairs = {
        "effective_to": col("_next_from"),
        "is_current": col("_next_from").isNull(),
        "is_repaired": expr(
            "NOT (effective_to <=> _next_from AND is_current = (_next_from IS NULL))"
        ),
    }
    return with_next.withColumns(repairs).drop("_next_from")


def with_version_no(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Number each entity's versions from 1 in creation order. A load adds at most one version per entity."""
    surrogate_key = dimension.surrogate_key
    business_key = dimension.business_key
    version_no = (
        row_number()
        .over(Window.partitionBy(business_key).orderBy(surrogate_key))
        .alias("version_no")
    )
    return versions.select(
        surrogate_key,
        business_key,
        version_no,
        *versions.drop(surrogate_key, business_key).columns,
    )
