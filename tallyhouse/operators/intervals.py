"""Point-in-time joins, next-row lookups and gap detection in sequences."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import bit_or, bit_xor, count, explode, expr, lead, lit

from tallyhouse.operators.groups import (
    MAX_GROUP_ROWS,
    apply_by_group_size,
    split_by_group_size,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.numbering import number_rows
from tallyhouse.sources.scratch import materialize

# Up to this many versions per entity, it is cheapest to compare an event with every version.
MAX_SCANNED_VERSIONS = 64

_END_OF_TIME = "TIMESTAMP_NTZ '9999-12-31 23:59:59.999999'"


def is_effective_at(time_col: str) -> Column:
    return expr(
        f"effective_from <= {time_col} AND (effective_to IS NULL OR {time_col} < effective_to)"
    )


def join_as_of(
    events: DataFrame, versions: DataFrame, key: str, time_col: str, how: str = "inner"
) -> DataFrame:
    """Join each event to the versions of its entity that are effective at the event time.

    An event is compared with every version of its entity, which suits dimensions that gain at most one
    version per load. Events with a hot key are split across tasks.
    """
    return lookup_join(events, versions, [key], how, is_effective_at(time_col)).drop(
        "effective_from", "effective_to"
    )


def match_versions(
    events: DataFrame,
    versions: DataFrame,
    event_id_col: str,
    key: str,
    time_col: str,
    max_scanned: int = MAX_SCANNED_VERSIONS,
) -> DataFrame:
    """Run a left ``join_as_of`` and add each event's ``match_count``. Suits histories of unknown length and quality."""
    short_histories, long_histories = split_by_group_size(
        versions.withColumn("_found", lit(True)), [key], max_scanned
    )
    matches = join_as_of(events, short_histories, key, time_col, "left")
    if long_histories is not None:
        matches = matches.unionByName(
            _join_in_time_bins(events, long_histories, key, time_col)
        )
    counted = matches.withColumn(
        "match_count", count("_found").over(Window.partitionBy(event_id_col))
    )
    return counted.where("_found OR match_count = 0").drop("_found")


def _join_in_time_bins(
    events: DataFrame, versions: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Run an inner as-of join as a binned range join, comparing each event only with versions close to it in time.

    Each version is assigned to the one or two bins it overlaps, using the next power of two above its duration as
    the bin size. Each event probes one bin for every bin size its entity uses, of which there are at most 64.
    """

    def epoch_micros_sql(timestamp: str) -> str:
        return f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {timestamp})"

    start = epoch_micros_sql("effective_from")
    end = epoch_micros_sql(f"coalesce(effective_to, {_END_OF_TIME})")
    with_grid = versions.where(f"{start} <= {end}").withColumn(
        "_grid", expr(f"length(bin({end} - {start}))")
    )
    overlapping_bins = expr(
        f"sequence(shiftright({start}, _grid), shiftright({end}, _grid))"
    )
    binned_versions = with_grid.withColumn("_bin", explode(overlapping_bins))
    probes = lookup_join(events, with_grid.select(key, "_grid").distinct(), [key])
    probes = probes.withColumn(
        "_bin", expr(f"shiftright({epoch_micros_sql(time_col)}, _grid)")
    )
    matches = lookup_join(
        probes, binned_versions, [key, "_grid", "_bin"], where=is_effective_at(time_col)
    )
    return matches.drop("_grid", "_bin", "effective_from", "effective_to")


def with_next_value(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_col: str,
    name: str,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add ``value_col`` from the next row with the same key as column ``name``, or null for the key's last row.

    Equivalent to ``lead`` over a window. For keys with too many rows for one task, rows are numbered across the
    cluster and self-joined on the next row number instead.
    """

    def lead_with_window(small_df: DataFrame) -> DataFrame:
        return small_df.withColumn(
            name, lead(value_col).over(Window.partitionBy(key).orderBy(*order_by))
        )

    def lead_with_self_join(large_df: DataFrame) -> DataFrame:
        numbered = number_rows(large_df, [key, *order_by], "_position")
        next_rows = numbered.selectExpr(
            key, "_position - 1 AS _position", f"{value_col} AS {name}"
        )
        return lookup_join(numbered, next_rows, ["_position", key], "left").drop(
            "_position"
        )

    return apply_by_group_size(
        df, [key], max_rows, lead_with_window, lead_with_self_join
    )


def find_missing_ranges(
    df: DataFrame, key: str, sequence_col: str, max_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return ``first_missing`` and ``last_missing`` for each gap in a key's integer sequence.

    The values themselves are never sorted. They are packed into 64-bit bitmap words before the shuffle, and only run
    boundaries, where a bit differs from the previous one, are unpacked and sorted. The column may have a decimal type.
    """
    bitmaps = df.groupBy(
        key, expr(f"{sequence_col} - pmod({sequence_col}, 64) AS _word")
    ).agg(expr(f"bit_or(shiftleft(1L, int(pmod({sequence_col}, 64)))) AS _bits"))
    # Carry each word's highest bit into the next word to detect transitions across word boundaries.
    within_word = "_word, _bits, _bits ^ shiftleft(_bits, 1)"
    carry = "_word + 64, 0L, shiftrightunsigned(_bits, 63)"
    stacked = bitmaps.selectExpr(
        key, f"stack(2, {within_word}, {carry}) AS (_word, _bits, _flips)"
    )
    flips = stacked.groupBy(key, "_word").agg(
        bit_or("_bits").alias("_bits"), bit_xor("_flips").alias("_flips")
    )
    positions = flips.withColumn(
        "_place",
        expr("explode(filter(sequence(0, 63), place -> getbit(_flips, place) = 1))"),
    )
    boundaries = positions.selectExpr(
        key,
        "_word + _place AS first_missing",
        "getbit(_bits, _place) = 0 AS _opens_gap",
    )
    with_next = with_next_value(
        materialize(boundaries, "edges"),
        key,
        ["first_missing"],
        "first_missing",
        "_next",
        max_rows,
    )
    gaps = with_next.where("_opens_gap AND _next IS NOT NULL")
    return gaps.selectExpr(key, "first_missing", "_next - 1 AS last_missing")
