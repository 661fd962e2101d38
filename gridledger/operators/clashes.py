"""Resolve conflicts on multiple unique keys with the semantics of row-by-row inserts.

Rejected rows do not block later ones: given (1, x), (2, x), (2, y), the first and third are kept,
whereas deduplicating on each key in turn would lose the third. Instead, each iteration accepts, in
parallel, every row that ranks first on all its keys, then drops the rows that conflict with them.
Typical data converges in one or two iterations.

A long conflict chain would shrink by only two rows per iteration. So when an iteration leaves most
rows pending, the next also resolves a bounded number of the earliest rows sequentially. This is
safe because their outcome never depends on later rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridledger.operators.groups import keep_first_per_group, anti_join_groups
from gridledger.operators.merging import union_all_by_name
from gridledger.scratch import materialize, scratch_scope

# Maximum number of rows resolved sequentially per iteration.
MAX_SEQUENTIAL_ROWS = 200_000


def resolve_unique_conflicts(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    walked: int = MAX_SEQUENTIAL_ROWS,
) -> DataFrame:
    """Return the rows to insert, treating each column in ``keys`` as a separate unique constraint.

    Nulls never conflict. The first key and the ascending ``order`` columns must not be null.
    ``walked`` limits the number of rows resolved sequentially per iteration.
    """
    with scratch_scope(incoming_df.sparkSession) as persist_result:
        pending_df = materialize(
            _drop_conflicting_rows(
                keep_first_per_group(incoming_df, keys, order), existing_df, keys
            )
        )
        accepted_dfs, pending_count, stalled = [], pending_df.count(), False
        while pending_count:
            insertable_df = _keep_first_on_all_keys(pending_df, keys, order)
            if stalled:
                insertable_df = insertable_df.unionByName(
                    _resolve_sequentially(pending_df, keys, order, walked)
                ).distinct()
            accepted_dfs.append(materialize(insertable_df))
            pending_df = materialize(
                _drop_conflicting_rows(pending_df, accepted_dfs[-1], keys)
            )
            previous_count, pending_count = pending_count, pending_df.count()
            stalled = pending_count > previous_count / 2
        return persist_result(
            union_all_by_name([*accepted_dfs, pending_df]).select(*incoming_df.columns)
        )


def _drop_conflicting_rows(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    for key in keys:
        df = anti_join_groups(df, existing_df.filter(f"{key} IS NOT NULL"), [key])
    return df


def _keep_first_on_all_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the rows that rank first on each of their non-null keys."""
    candidates = keep_first_per_group(df, keys[:1], order)
    for key in keys[1:]:
        first_rows = keep_first_per_group(df.filter(f"{key} IS NOT NULL"), [key], order)
        eligible_df = first_rows.unionByName(df.filter(f"{key} IS NULL")).select(*order)
        candidates = candidates.join(eligible_df, list(order), "semi")
    return candidates


def _resolve_sequentially(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], max_rows: int
) -> DataFrame:
    """Check the first ``max_rows`` rows in order and return those that can be inserted."""

    # Self-contained, so that executors can run it without this package being installed on them.
    def filter_conflicts(batches):
        seen_keys = set()
        for batch in batches:
            keep_mask = []
            for values in zip(*(batch[key].to_pylist() for key in keys)):
                row_keys = {
                    (key, value)
                    for key, value in zip(keys, values)
                    if value is not None
                }
                keep_mask.append(seen_keys.isdisjoint(row_keys))
                if keep_mask[-1]:
                    seen_keys |= row_keys
            yield batch.filter(keep_mask)

    return df.orderBy(*order).limit(max_rows).mapInArrow(filter_conflicts, df.schema)
