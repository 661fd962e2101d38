"""Write operations that a job can apply to a warehouse table."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gridledger.operators.merging import union_all_by_name
from gridledger.schemas import TABLES


@dataclass(frozen=True)
class Change:
    """Rows to write to one table; the subclass determines the write mode."""

    table: str
    rows: DataFrame


class Replace(Change):
    """Overwrite the whole table with these rows."""


class Append(Change):
    """Append these rows to the table."""


class Insert(Change):
    """Insert rows whose key is not in the table yet, dropping exact duplicates."""


class Upsert(Change):
    """Insert these rows, replacing all existing rows with the same keys."""


class Patch(Change):
    """Delete existing rows equal to any of these, and insert those flagged in the ``stays`` column."""


@dataclass(frozen=True)
class Staged(Change):
    """Rows that the warehouse has already written, to be added to the table on commit."""

    writes: list


def combine_changes(changes: Sequence[Change]) -> list[Change]:
    """Return a commit's changes with each table's inserts combined into one.

    Every change applies to the pre-commit snapshot, so only additive changes may share a table.
    """
    tables = [change.table for change in changes]
    inserts = defaultdict(list)
    other_changes = []
    for change in changes:
        if (
            isinstance(change, Replace | Upsert | Patch)
            and tables.count(change.table) > 1
        ):
            raise ValueError(
                "A table that a commit rewrites can take no other change in it"
            )
        if isinstance(change, Insert):
            inserts[change.table].append(TABLES[change.table].conform(change.rows))
        else:
            other_changes.append(change)
    return other_changes + [
        Insert(name, union_all_by_name(dfs).distinct()) for name, dfs in inserts.items()
    ]
