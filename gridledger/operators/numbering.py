"""Gapless row numbers and surrogate keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from gridledger.operators.groups import join_group_values
from gridledger.scratch import materialize


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows from 1 by the ascending ``order`` columns, for groups of any size.

    ``row_number()`` would sort a whole group, or without keys the whole table, in one task. This
    range-partitions the rows instead, so only the per-partition counts are summed sequentially.
    The sorted rows are materialized so both steps see the same partitions even if tasks retry.
    """
    sort_cols = [*keys, *order]
    partitioned_df = materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _slot",
        )
    )
    return number_sliced_rows(partitioned_df, keys, output_col)


def number_sliced_rows(
    partitioned_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Number materialized rows by ``_slice``; ``_slot`` must be consecutive per group and slice."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    partition_offsets = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(expr("count(*) AS size"), expr("max(_slot) AS last_slot"))
        .selectExpr(
            *keys,
            "_slice",
            f"sum(size) OVER ({partition_clause} ORDER BY _slice) - last_slot AS _shift",
        )
    )
    joined_df = join_group_values(partitioned_df, partition_offsets, [*keys, "_slice"])
    return joined_df.selectExpr(
        "* EXCEPT (_slice, _slot, _shift)", f"_slot + _shift AS {output_col}"
    )


def paginate_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    offset: int = 0,
    length: int | None = None,
) -> DataFrame:
    """Add a 1-based ``position`` per group, then apply ``offset`` and the optional ``length``."""
    numbered_df = number_rows(df, keys, order, "position").filter(
        f"position > {offset:d}"
    )
    return (
        numbered_df
        if length is None
        else numbered_df.filter(f"position <= {offset + length:d}")
    )


def number_lookup_entries(
    entries: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Number rows from 1 in a lookup table that does not grow with data volume, such as fuels."""
    row_number_sql = f"row_number() OVER (ORDER BY {', '.join(order)})"
    return entries.selectExpr("*", f"bigint({row_number_sql}) AS {output_col}")


def assign_surrogate_keys(
    existing_df: DataFrame, new_df: DataFrame, id_col: str, order: Sequence[str]
) -> DataFrame:
    """Assign consecutive ids to ``new_df`` in ``order``, starting after the maximum existing id."""
    max_id = existing_df.agg(expr(f"coalesce(max({id_col}), 0)")).scalar()
    return number_rows(new_df, [], order, id_col).withColumn(
        id_col, col(id_col) + max_id
    )


def build_new_lookup_entries(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    order: Sequence[str],
) -> DataFrame:
    """Return the first incoming entry for each new key, with ids continuing from the existing ones.

    Intended for lookup tables that do not grow with data volume: runs in one task with no shuffle.
    """
    order_sql = ", ".join(order)
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {id_col} NULLS LAST, {order_sql})"
    return (
        incoming_df.unionByName(
            existing_df.select(*keys, id_col), allowMissingColumns=True
        )
        .coalesce(1)
        .selectExpr(
            "*", f"{rank_sql} AS _rank", f"coalesce(max({id_col}) OVER (), 0) AS _last"
        )
        .filter(f"_rank = 1 AND {id_col} IS NULL")
        .selectExpr(
            f"* EXCEPT ({id_col}, _rank, _last)",
            f"_last + row_number() OVER (ORDER BY {order_sql}) AS {id_col}",
        )
    )
