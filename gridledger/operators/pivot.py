"""Pivot tables whose columns come from a dimension table rather than from the facts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collect_pivot_values(dimension: DataFrame, pivot_col: str) -> list[str]:
    """Collect sorted, distinct non-null values, raising if they exceed Spark's pivot limit."""
    max_values = int(dimension.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = (
        dimension.select(pivot_col)
        .dropna()
        .distinct()
        .orderBy(pivot_col)
        .take(max_values + 1)
    )
    if len(rows) > max_values:
        raise ValueError(
            f"{pivot_col} has more values than spark.sql.pivotMaxValues ({max_values}) allows"
        )
    return [row[0] for row in rows]


def _make_unique_column_names(names: Sequence[str]) -> list[str]:
    """Trim names and number any case-insensitive duplicates, such as ``Oil`` and ``oil``."""
    used_names: dict[str, str] = {}
    for name in names:
        unique_name = base_name = name.strip() or "(blank)"
        suffix = 1
        while unique_name.lower() in used_names:
            suffix += 1
            unique_name = f"{base_name} ({suffix})"
        used_names[unique_name.lower()] = unique_name
    return list(used_names.values())


def pivot_zero_filled(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    value_col: str,
    pivot_values: Sequence[str],
) -> DataFrame:
    """Pivot one value per ``index_col`` and ``pivot_col`` to wide format, filling nulls with 0."""
    if not pivot_values:
        return df.select(index_col).distinct()
    agg_exprs = [
        F.zeroifnull(F.max(F.when(df[pivot_col] == value, df[value_col])))
        for value in pivot_values
    ]
    return (
        df.groupBy(index_col)
        .agg(*agg_exprs)
        .toDF(*_make_unique_column_names([index_col, *pivot_values]))
    )


def unpivot(
    wide_df: DataFrame, pivot_col: str, value_col: str, pivot_values: Sequence[str]
) -> DataFrame:
    """Unpivot the output of :func:`pivot_zero_filled`, restoring the original pivot values."""
    index_col = wide_df.columns[0]
    temp_cols = [f"_{index}" for index in range(len(pivot_values))]
    map_keys = F.array(*map(F.lit, pivot_values)).cast("array<string>")
    entries = F.explode(F.map_from_arrays(map_keys, F.array(*temp_cols)))
    return wide_df.toDF(index_col, *temp_cols).select(
        index_col, entries.alias(pivot_col, value_col)
    )
