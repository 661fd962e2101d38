"""DataFrame helpers shared by the operators."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Row limit for broadcasting a table of one or two numeric columns, about 100 MB.
BROADCAST_ROWS = 4_000_000
# Maximum number of join keys to salt, and maximum salt values per key per shuffle partition.
SALTED_KEYS, LOTS_PER_PARTITION = 1000, 8
# Ids sampled per range. At this sample size, range weights vary by about a sixth.
SAMPLES_PER_RANGE = 32


def nest_input_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Add ``working_cols``, nesting the input columns in a ``row`` struct to avoid name clashes."""
    return df.select(
        F.struct("*").alias("row"), *(c.alias(name) for name, c in working_cols.items())
    )


def restore_input_columns(df: DataFrame, *added_cols: str) -> DataFrame:
    """Undo :func:`nest_input_columns` and append ``added_cols``, replacing any of the same name."""
    input_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in input_cols), *added_cols
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a narrow, materialized DataFrame if it is small. Otherwise its joins shuffle."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    key_counts: DataFrame,
    salt_by: Column,
    rows_per_salt: int,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``key``, salting skewed keys with a hash of ``salt_by``.

    ``key_counts`` holds the row ``count`` per key. Only the :data:`SALTED_KEYS` most frequent keys
    are considered, which bounds the broadcast size. Any other key has under 0.1% of the rows.
    """
    hot_keys = (
        key_counts.filter(F.col("count") > rows_per_salt)
        .orderBy(F.desc("count"))
        .limit(SALTED_KEYS)
    )
    max_salts = LOTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    target_salts = F.expr(f"least(ceil(count / {rows_per_salt:d}), {max_salts})")
    salt_counts = hot_keys.select(F.xxhash64(key), target_salts).collect()
    if not salt_counts:
        return df.join(lookup_df, key, how)
    salt_table = pa.table(list(zip(*salt_counts)), ["_hash", "_lots"])
    hot_keys, num_salts = F.broadcast(
        df.sparkSession.createDataFrame(salt_table)
    ), F.expr("nvl(_lots, 1)")

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined = input_df.join(hot_keys, F.xxhash64(key) == F.col("_hash"), "left")
        return joined.withColumn("_salt", salt).drop("_hash", "_lots")

    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    salted_df = add_salt(df, F.pmod(F.xxhash64(salt_by), num_salts))
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def uniform(*columns: Column | str) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) that depends only on ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def deterministic_sum(value: str) -> Column:
    """Sum to nine decimal places. Unlike a sum of doubles, the result is order-independent."""
    return F.expr(f"double(sum(CAST({value} AS decimal(28, 9))))")


def compute_range_bounds(
    df: DataFrame, key: str, weight_fraction: Column, num_ranges: int
) -> list[int]:
    """Return ascending bounds that split the integer ``key`` into about ``num_ranges`` even ranges.

    ``weight_fraction`` is a row's fraction of the total weight. Unlike Spark's own range sampling,
    the bounds depend only on the data, so they are stable across partitionings and runs.
    """
    sample_df = (
        df.filter(uniform(key) < weight_fraction * (num_ranges * SAMPLES_PER_RANGE))
        .select(key)
        .dropna()
    )
    keys = np.sort(sample_df.distinct().toArrow()[key].to_numpy())
    if not len(keys):
        return []
    return np.unique(keys[np.arange(1, num_ranges) * len(keys) // num_ranges]).tolist()


def range_partition_id(key: Column | str, bounds: Sequence[int]) -> Column:
    """Return the number of ascending ``bounds`` less than ``key``, or 0 for a null key."""
    bounds_array = np.array(bounds, np.int64)

    @F.arrow_udf("int")
    def count_bounds_below(keys: pa.Array) -> pa.Array:
        filled_keys = keys.cast(pa.int64()).fill_null(np.iinfo(np.int64).min)
        return pa.array(
            np.searchsorted(bounds_array, filled_keys.to_numpy()), pa.int32()
        )

    return count_bounds_below(key)
