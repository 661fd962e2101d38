"""Lookups, conditional inserts and updates, as operations on whole tables."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridledger.functions.text import fold_case_and_accents
from gridledger.operators.groups import keep_first_per_group

# The column of a lookup that holds its codes in lower case and without accents.
LOOKUP_KEY = "_code"


def union_all_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """All rows of all frames, repeats included, with columns matched by name."""
    first, *others = frames = list(frames)
    if not others:
        return first
    # Every union is analyzed as a whole, so halves are joined rather than one frame at a time.
    middle = len(frames) // 2
    return union_all_by_name(frames[:middle]).unionByName(
        union_all_by_name(frames[middle:])
    )


def build_code_lookup(
    entries: DataFrame, code: str, order: str, **values: str
) -> DataFrame:
    """A lookup for :func:`resolve_code`: the ``values`` of the first entry of each code.

    A list of codes does not grow with the data, so it is grouped in one task and not shuffled.
    """
    firsts = [
        expr(f"min_by({source}, {order}) AS {name}") for name, source in values.items()
    ]
    return (
        entries.coalesce(1)
        .groupBy(fold_case_and_accents(code).alias(LOOKUP_KEY))
        .agg(*firsts)
    )


def resolve_code(rows: DataFrame, code: str, lookup: DataFrame) -> DataFrame:
    """Add the lookup's values for ``code``, ignoring case and accents; null if it is unlisted."""
    keyed = rows.withColumn(LOOKUP_KEY, fold_case_and_accents(code))
    return keyed.join(lookup, LOOKUP_KEY, "left").drop(LOOKUP_KEY)


def update_matching(
    stored: DataFrame, updates: DataFrame, keys: Sequence[str], flag: str = "matched"
) -> DataFrame:
    """``stored`` with the columns of ``updates`` overwritten where the key matches.

    A null overwrites like any other value, ``flag`` tells which rows matched, and nothing is
    inserted. ``updates`` has at most one row per key.
    """
    changed = [column for column in updates.columns if column not in keys]
    fresh = updates.selectExpr(
        *keys, "true AS _hit", *(f"{c} AS _new_{c}" for c in changed)
    )
    values = [
        f"if(_hit, _new_{c}, {c}) AS {c}" if c in changed else c for c in stored.columns
    ]
    return stored.join(fresh, list(keys), "left").selectExpr(
        *values, f"_hit <=> true AS {flag}"
    )


def find_rows_to_insert(
    stored: DataFrame, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """The rows to insert under one unique key: a stored row wins, then the first to arrive."""
    return keep_first_per_group(rows, keys, order).join(
        stored.select(*keys), list(keys), "anti"
    )
