"""Run-length encode monthly snapshots and update the resulting runs incrementally.

Snapshots are numerous and rarely change, so they are not shuffled individually. Each key's year is
packed into one row of twelve slots before the shuffle, which also deduplicates months. Each year
is then reduced to contiguous segments of equal values, and these are merged into runs.

A run records its ``missing`` months, so it can be split without reading any snapshots. It also
records its reach: the range from the last month of the previous run (``reach_start``) to the first
month of the next (``reach_end``). Months outside this range cannot affect it. Null means unbounded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridledger.functions.months import month_count

_SEGMENT_COLUMNS = [
    "state",
    "start_month",
    "end_month",
    "missing",
    "reach_start",
    "reach_end",
    "fresh",
]
_EMPTY_MONTHS_SQL = "CAST(array() AS array<date>)"


def collapse_runs(
    snapshots: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    order: Sequence[str] = (),
) -> DataFrame:
    """Collapse each key's rows, ordered by ``report_month``, into runs of equal ``value_cols``.

    Duplicate months keep the first row by the ascending ``order`` columns. Only a value change
    (compared null-safely) ends a run; missing months do not. Each run has a 1-based ``run_no``, its
    first and last observed month, a ``snapshots`` count and an ``is_latest`` flag.
    """
    runs = merge_run_segments(
        build_run_segments(
            pack_months_by_year(snapshots, keys, value_cols, order), keys
        ),
        keys,
    )
    metadata_exprs = [
        "start_month",
        "end_month",
        "snapshots",
        "reach_end IS NULL AS is_latest",
    ]
    return runs.selectExpr(*keys, "run_no", *value_cols, *metadata_exprs)


def pack_months_by_year(
    snapshots: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Aggregate to one row per key and year, with twelve ``slots`` holding each month's first row.

    A slot holds the ``order`` columns and a ``state`` struct of ``value_cols``, or null if the
    month is missing. ``last_month`` is the latest observed month and identifies the year.
    """
    fields_sql = ", ".join([*order, f"struct({', '.join(value_cols)}) AS state"])
    slots_sql = ", ".join(
        f"min(entry) FILTER (WHERE month = {month})" for month in range(1, 13)
    )
    return (
        snapshots.selectExpr(
            "*", "month(report_month) AS month", f"struct({fields_sql}) AS entry"
        )
        .groupBy(*keys, expr("year(report_month) AS year"))
        .agg(
            expr("max(report_month) AS last_month"),
            expr(f"array({slots_sql}) AS slots"),
        )
        .drop("year")
    )


def explode_month_slots(packed_years: DataFrame) -> DataFrame:
    """Explode non-null :func:`pack_months_by_year` slots into their fields and ``report_month``."""
    non_null_slots = packed_years.selectExpr(
        "*", "posexplode(slots) AS (index, slot)"
    ).filter("slot IS NOT NULL")
    month_sql = "make_date(year(last_month), index + 1, 1) AS report_month"
    return non_null_slots.selectExpr("*", month_sql, "slot.*")


def build_run_segments(packed_years: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each year into segments of consecutive months with equal ``state``, marked ``fresh``."""
    lookahead_matches_sql = ", ".join(
        f"state <=> get(slots, index + {offset}).state" for offset in range(1, 13)
    )
    segment_length_sql = f"int(array_position(array({lookahead_matches_sql}), false))"
    return (
        explode_month_slots(packed_years)
        .filter("NOT state <=> get(slots, index - 1).state")
        .selectExpr(
            *keys,
            "state",
            "report_month AS start_month",
            f"add_months(report_month, {segment_length_sql} - 1) AS end_month",
            f"{_EMPTY_MONTHS_SQL} AS missing",
            "date(NULL) AS reach_start",
            "date(NULL) AS reach_end",
            "true AS fresh",
        )
    )


def split_runs(
    runs: DataFrame, keys: Sequence[str], value_cols: Sequence[str], months_col: str
) -> DataFrame:
    """Split ``runs`` into segments by removing the months in the sorted array ``months_col``."""
    split_months_sql = (
        f"filter({months_col}, month -> month BETWEEN start_month AND end_month)"
    )
    starts_sql = (
        "array_prepend(transform(cuts, month -> add_months(month, 1)), start_month)"
    )
    ends_sql = (
        "array_append(transform(cuts, month -> add_months(month, -1)), end_month)"
    )
    observed_months_sql = (
        "array_except(sequence(first, last, INTERVAL 1 MONTH), missing)"
    )
    missing_months_sql = (
        "filter(missing, month -> month BETWEEN start_month AND end_month)"
    )
    return (
        runs.selectExpr(
            "*",
            f"{split_months_sql} AS cuts",
            f"struct({', '.join(value_cols)}) AS state",
        )
        .selectExpr(
            "*", f"inline(arrays_zip({starts_sql}, {ends_sql})) AS (first, last)"
        )
        .filter("first <= last")
        .selectExpr(
            "*",
            f"if(size(missing) * size(cuts) > 0, {observed_months_sql}, array(first, last)) seen",
        )
        .withColumns(
            {
                "start_month": expr("array_min(seen)"),
                "end_month": expr("array_max(seen)"),
            }
        )
        .filter("start_month IS NOT NULL")
        .withColumns(
            {
                "missing": expr(f"coalesce({missing_months_sql}, {_EMPTY_MONTHS_SQL})"),
                "fresh": expr("false"),
            }
        )
        .select(*keys, *_SEGMENT_COLUMNS)
    )


def _time_window_sql(keys: Sequence[str]) -> str:
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY end_month, start_month)"


def clamp_reach(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Clamp each run's reach to the adjacent runs, ensuring it still covers the run itself."""
    reach_start_sql = f"greatest(reach_start, lag(end_month) {_time_window_sql(keys)})"
    reach_end_sql = f"least(reach_end, lead(start_month) {_time_window_sql(keys)})"
    return runs.selectExpr(
        "* EXCEPT (reach_start, reach_end)",
        f"if({reach_start_sql} > start_month, start_month, {reach_start_sql}) AS reach_start",
        f"if({reach_end_sql} < end_month, end_month, {reach_end_sql}) AS reach_end",
    )


def merge_run_segments(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build runs by merging each ``fresh`` segment with adjacent segments of the same state.

    Two segments of existing runs never merge directly, so the input only needs those within reach
    of a fresh segment, regardless of any omitted segments between them.
    """
    window = _time_window_sql(keys)
    gap_months_sql = "sequence(after, add_months(start_month, -1), INTERVAL 1 MONTH)"
    return (
        clamp_reach(segments, keys)
        .selectExpr(
            "*",
            f"state <=> lag(state) {window} AND (fresh OR lag(fresh) {window}) AS continues",
            f"add_months(lag(end_month) {window}, 1) AS after",
        )
        .selectExpr(
            "*",
            f"count_if(NOT continues) {window} AS run_no",
            f"if(continues AND after < start_month, {gap_months_sql}, array()) AS gap",
        )
        .groupBy(*keys, "run_no", "state")
        .agg(
            expr("min(start_month) AS start_month"),
            expr("max(end_month) AS end_month"),
            expr("sort_array(flatten(collect_list(gap || missing))) AS missing"),
            expr("min_by(reach_start, end_month) AS reach_start"),
            expr("max_by(reach_end, end_month) AS reach_end"),
        )
        .withColumn("span", month_count("start_month", "end_month"))
        .selectExpr(
            "* EXCEPT (state, span)",
            "state.*",
            "bigint(span - size(missing)) snapshots",
        )
    )
