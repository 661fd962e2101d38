"""Skew-tolerant operators for selecting rows per group and joining group aggregates to rows.

None of these sends all rows of a hot key to one task. Top-N selections are pruned in each input
partition before the shuffle (Spark's window group limit), and group values are aggregated first
and joined back.

``order`` lists SQL sort expressions, such as ``"report_month DESC"``. Ties are broken arbitrarily,
so results are deterministic only if tied rows are exact duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``."""
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
    ranked_df = df.selectExpr("*", f"row_number() OVER ({window}) AS {rank_col}")
    return ranked_df.filter(f"{rank_col} <= {limit:d}")


def keep_first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the entire first row of each group, including any null values."""
    return top_per_group(df, keys, order, 1, "_rank").drop("_rank")


def keep_last_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row of each group by the ascending ``order`` columns."""
    return keep_first_per_group(df, keys, [f"{column} DESC" for column in order])


def min_order_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the keys and ``order`` columns of each group's first row in ascending order."""
    min_order = expr(f"min(struct({', '.join(order)})) AS _first")
    return df.groupBy(*keys).agg(min_order).select(*keys, "_first.*")


def latest_non_null(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Return each group's latest row with a non-null ``value_col``; ``tiebreakers`` orders ties."""
    non_null_df = df.filter(f"{time_col} IS NOT NULL AND {value_col} IS NOT NULL")
    return keep_first_per_group(non_null_df, keys, [f"{time_col} DESC", *tiebreakers])


def join_group_values(
    df: DataFrame,
    group_values: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: str = "true",
) -> DataFrame:
    """Join ``df`` to ``group_values`` on null-safe key equality and the ``where`` condition.

    The null-safe condition also makes Spark reshuffle ``group_values`` instead of reusing the
    aggregation's partitioning, which adaptive query execution needs in order to split skewed keys.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    key_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined_df = df.join(
        group_values.withColumnsRenamed(key_aliases),
        expr(f"{key_condition} AND ({where})"),
        how,
    )
    return joined_df.drop(*key_aliases.values())


def anti_join_groups(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not occur in ``other_df``."""
    return join_group_values(df, other_df.select(*keys).distinct(), keys, "anti")


def flag_matching_groups(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each row's key occurs in ``other_df``."""
    flagged_keys = other_df.select(*keys).distinct().withColumn(flag_col, expr("true"))
    return join_group_values(df, flagged_keys, keys, "left").fillna({flag_col: False})


def propagate_first_values(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Overwrite ``columns`` in every row with the values from its group's first row."""
    first_values = keep_first_per_group(df, keys, order).select(*keys, *columns)
    return join_group_values(df.drop(*columns), first_values, keys)


def with_group_total(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the sum of ``value_col`` over the row's group."""
    totals = df.groupBy(*keys).agg(expr(f"sum({value_col}) AS {output_col}"))
    return join_group_values(df, totals, keys)


def keep_group_max_rows(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return all rows with their group's maximum ``value_col``; all-null groups are dropped."""
    max_values = df.groupBy(*keys).agg(expr(f"max({value_col}) AS {value_col}"))
    return join_group_values(
        df, max_values.filter(f"{value_col} IS NOT NULL"), [*keys, value_col]
    )


def keep_complete_groups(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the rows of groups that have no nulls in any of ``columns``."""
    not_null_condition = " AND ".join(f"{column} IS NOT NULL" for column in columns)
    groups = df.groupBy(*keys).agg(expr(f"bool_and({not_null_condition}) AS _complete"))
    return join_group_values(df, groups.filter("_complete").drop("_complete"), keys)
