"""Operators on month intervals, from ``start_month`` to ``end_month`` inclusive.

Window functions here run over the distinct months or intervals of one key, so window partition
size is bounded by the date range, regardless of key skew in the raw records.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridledger.functions.months import explode_months

COVERS_MONTH = "report_month BETWEEN start_month AND end_month"

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"


def _time_window_sql(
    keys: Sequence[str], order_sql: str = "start_month, end_month"
) -> str:
    return f"PARTITION BY {', '.join(keys)} ORDER BY {order_sql}"


def drop_inverted_intervals(intervals: DataFrame) -> DataFrame:
    """Drop intervals that end before they start, since they cover no months."""
    return intervals.filter("start_month <= end_month")


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Merge overlapping and adjacent intervals with the same ``keys`` and ``within`` values.

    ``merged`` counts the source intervals of each row. The result stays partitioned by ``keys``.
    """
    group_cols = [*keys, *within]
    window = _time_window_sql(group_cols)
    previous_max_end_sql = f"max(end_month) OVER ({window} {_PRECEDING_FRAME})"
    return (
        drop_inverted_intervals(intervals)
        .repartition(*keys)
        .selectExpr(
            "*", f"start_month > add_months({previous_max_end_sql}, 1) AS after_gap"
        )
        .selectExpr("*", f"count_if(after_gap) OVER ({window}) AS stretch")
        .groupBy(*group_cols, "stretch")
        .agg(
            expr("min(start_month) AS start_month"),
            expr("max(end_month) AS end_month"),
            expr("count(*) AS merged"),
        )
        .drop("stretch")
    )


def flag_overlaps(
    intervals: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag overlapping intervals per key without a self-join. Intervals must not be inverted."""
    window = _time_window_sql(keys)
    overlaps_previous = (
        f"max(end_month) OVER ({window} {_PRECEDING_FRAME}) >= start_month"
    )
    overlaps_next = f"lead(start_month) OVER ({window}) <= end_month"
    return intervals.selectExpr(
        "*", f"({overlaps_previous} OR {overlaps_next}) <=> true AS {flag_col}"
    )


def compute_interval_totals(
    intervals: DataFrame, keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Split each key's intervals into disjoint ones with a ``covering`` count and summed measures.

    Uses a sweep line: each interval adds its non-null measures at its start and subtracts them
    after its end. Only these two deltas are shuffled, with partial aggregation by month.
    """
    measures = {"covering": "1", **measures}
    window = _time_window_sql(keys, "step_month")
    return (
        drop_inverted_intervals(intervals)
        .selectExpr("*", "explode(array(1, -1)) AS step")
        .groupBy(
            *keys,
            expr("if(step = 1, start_month, add_months(end_month, 1)) AS step_month"),
        )
        .agg(
            *(
                expr(f"sum(if(step = 1, {m}, -({m}))) AS {name}")
                for name, m in measures.items()
            )
        )
        .selectExpr(
            *keys,
            "step_month AS start_month",
            f"add_months(lead(step_month) OVER ({window}), -1) AS end_month",
            *(
                f"sum({name}) OVER ({window} {_CUMULATIVE_FRAME}) AS {name}"
                for name in measures
            ),
        )
        .filter("covering > 0")
    )


def compute_monthly_totals(
    intervals: DataFrame, keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Explode :func:`compute_interval_totals` into one row per key and covered ``report_month``."""
    month = explode_months("start_month", "end_month").alias("report_month")
    return compute_interval_totals(intervals, keys, measures).select(
        *keys, month, "covering", *measures
    )


def join_covering_intervals(
    monthly_df: DataFrame, interval_totals: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Range-join each key and ``report_month`` to its :func:`compute_interval_totals` row.

    The intervals are not exploded into months. They are already partitioned by key, so a
    sort-merge join needs no shuffle if ``monthly_df`` is too. Without the hint, Spark might
    underestimate the size of ``monthly_df`` and broadcast it.
    """
    hinted_totals = interval_totals.withColumnRenamed(key, "_key").hint("merge")
    joined_df = monthly_df.join(
        hinted_totals, expr(f"{key} = _key AND {COVERS_MONTH}"), how
    )
    return joined_df.drop("_key", "start_month", "end_month")
