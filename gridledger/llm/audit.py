"""Audit filter interactions: what each filter removes, and at what loss, in every filter order.

A single pass counts the rows of each part by the set of filters they fail. With five filters, the
32 counts form a 2x2x2x2x2 tensor. Every metric for every order is a contraction of that tensor with
one vector per axis, which selects the rows that pass that filter, the rows that fail it, or both.
Only the counts are shuffled, regardless of how many rows a part has.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import permutations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.frames import restore_input_columns, nest_input_columns
from gridledger.llm.tasks import map_groups

# Eight filters already have 40,320 permutations.
MAX_FILTERS = 8

_PASS, _FAIL, _ALL = (1, 0), (0, 1), (1, 1)


def flag_duplicates(df: DataFrame, key_col: str, digest_col: str) -> DataFrame:
    """Add ``is_copy``, which is true if a row with a smaller key has the same digest.

    Rows tied for the smallest key are all originals. A row with a null key or digest is never
    flagged and never causes another row to be. Only the originals are joined back, on their own
    keys, so large duplicate groups don't skew the join. Input columns are preserved, except that an
    existing ``is_copy`` is replaced.
    """
    keyed = nest_input_columns(df, key=F.col(key_col), digest=F.col(digest_col))
    originals = keyed.groupBy("digest").agg(
        F.min("key").alias("key"), F.lit(True).alias("first")
    )
    is_copy = "first IS NULL AND key IS NOT NULL AND digest IS NOT NULL AS is_copy"
    flagged = keyed.join(originals, ["key", "digest"], "left").selectExpr(
        "row", is_copy
    )
    return restore_input_columns(flagged, "is_copy")


def audit_filters(
    df: DataFrame,
    failures: Mapping[str, Column],
    part: Column,
    losses: Mapping[str, Column] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return filter metrics with one row per ``part``, ``filter_order`` and ``step``.

    ``failures`` maps each filter name to its failure condition. The metrics count the part's rows
    that remain after the step (``kept``), are dropped by it (``removed``), fail its filter but were
    dropped earlier (``redundant``), and fail only its filter (``unique_fails``). Each condition in
    ``losses`` adds a column counting the removed rows that match it. ``shapley`` is the filter's
    removed count summed over all orders, i.e. its Shapley value times the number of orders.

    Null conditions are treated as false, and a null part as the empty string. Duplicate rows are
    counted individually. Zero counts are included, but empty input gives empty output. Only the
    given expressions are read.
    """
    names, losses = list(failures), losses or {}
    if not 0 < len(names) <= MAX_FILTERS:
        raise ValueError(f"An audit takes 1 to {MAX_FILTERS} filters, not {len(names)}")
    bitmask = sum(
        _to_indicator(fails) * 2**axis for axis, fails in enumerate(failures.values())
    )
    counts = (
        df.select(
            F.coalesce(part.cast("string"), F.lit("")).alias("part"),
            bitmask.alias("cell"),
            F.array(F.lit(1), *map(_to_indicator, losses.values())).alias("tallies"),
        )
        .groupBy("part", "cell")
        .agg(F.array(*(F.sum(F.col("tallies")[i]) for i in range(1 + len(losses)))))
    )
    metrics = ["kept", "removed", "redundant", "unique_fails", *losses, "shapley"]
    return map_groups(
        counts.select(F.col("part").alias("lot"), "*"),
        partial(_audit_part, names, separator),
        "part string, filter_order string, step int"
        + "".join(f", `{m}` long" for m in metrics),
    )


def _to_indicator(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def contract_tensor(
    tensor: np.ndarray, selections: Sequence[Sequence[tuple[int, int]]]
) -> np.ndarray:
    """Contract the tensor with each selection (one vector per filter), keeping its last axis."""
    num_filters = tensor.ndim - 1
    count_axis = num_filters
    selection_axis = num_filters + 1
    vectors = np.array(selections, np.int64)
    operands = [
        arg
        for axis in range(num_filters)
        for arg in (vectors[:, axis], [selection_axis, axis])
    ]
    return np.einsum(
        tensor,
        [*range(num_filters), count_axis],
        *operands,
        [selection_axis, count_axis],
    )


def _audit_part(
    names: list[str],
    separator: str,
    parts: Sequence[str],
    cells: Sequence[int],
    counts: Sequence,
) -> Iterator[tuple]:
    axes = range(len(names))
    flat_counts = np.zeros((2 ** len(names), len(counts[0])), np.int64)
    flat_counts[list(cells)] = counts
    tensor = flat_counts.reshape(*(2 for _ in axes), -1, order="F")
    steps = [(order, step) for order in permutations(axes) for step in axes]

    def count_rows(earlier: tuple, current: tuple, later: tuple) -> np.ndarray:
        """Count the rows per step that match the earlier, current and later filters' selectors."""
        offsets = np.array([np.argsort(order) - step for order, step in steps])
        return contract_tensor(
            tensor, np.array([earlier, current, later])[np.sign(offsets) + 1]
        )

    kept = count_rows(_PASS, _PASS, _ALL)[:, 0]
    removed = count_rows(_PASS, _FAIL, _ALL)
    redundant = count_rows(_ALL, _FAIL, _ALL)[:, 0] - removed[:, 0]
    unique_fails = count_rows(_PASS, _FAIL, _PASS)[:, 0]
    step_filters = [order[step] for order, step in steps]
    shapley = np.zeros(len(names), np.int64)
    np.add.at(shapley, step_filters, removed[:, 0])
    metrics = np.column_stack(
        [
            kept,
            removed[:, 0],
            redundant,
            unique_fails,
            removed[:, 1:],
            shapley[step_filters],
        ]
    )
    for (order, step), row in zip(steps, metrics.tolist()):
        yield parts[0], separator.join(names[axis] for axis in order), step + 1, *row
