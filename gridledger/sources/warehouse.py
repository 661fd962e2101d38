"""The warehouse: typed Parquet tables with atomic multi-table commits.

::

    <root>/_versions/0000000007.json              the writes that make up each table
    <root>/production/write=<id>/year=2021/plant_bucket=3/part-*.parquet

A version lists write directories, and Spark discovers and prunes their partitions. An update
rewrites the affected year and bucket partitions, and readers skip those in all earlier writes.
"""

from collections.abc import Callable, Mapping, Sequence
from copy import copy
from functools import partial
from itertools import product
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gridledger.operators.groups import join_group_values
from gridledger.operators.merging import union_all_by_name
from gridledger.schemas import PLANT_BUCKET_COLUMN, TABLES
from gridledger.scratch import materialize, observe_metrics
from gridledger.session import run_concurrently
from gridledger.sizes import MIN_BUCKETS
from gridledger.sources.changes import (
    Change,
    Insert,
    Patch,
    Replace,
    Staged,
    Upsert,
    combine_changes,
)
from gridledger.sources.versions import VersionLog

# Maps partition columns to their selected values. An omitted column matches any value.
PartitionSpec = dict[str, list]


class Write(NamedTuple):
    """Metadata for a write directory: row count, partitions, and whether it overwrites them."""

    name: str
    rows: int | None
    part: PartitionSpec
    replaces: bool = False


_BASE_WRITE = Write("base", None, {})


def _build_partition_predicate(spec: PartitionSpec) -> str:
    conditions = (
        f"{column} IN ({', '.join([*map(repr, spec[column]), 'NULL'])})"
        for column in spec
    )
    return " AND ".join(conditions) or "true"


def _is_superseded(write: Write, *later_writes: Write) -> bool:
    """Return whether ``later_writes`` have overwritten every partition of ``write``."""
    overwritten = [other.part for other in later_writes if other.replaces]
    partitions = (
        dict(zip(write.part, values)) for values in product(*write.part.values())
    )
    return all(
        any(all(p.get(c) in spec[c] for c in spec) for spec in overwritten)
        for p in partitions
    )


class Warehouse:
    """A view of the latest version under ``root``. Only one job may write at a time.

    ``buckets`` is fixed by the first commit; :func:`gridledger.sizes.compute_bucket_count` suggests
    a value. ``base`` maps table names to loaders for external, read-only initial data.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        buckets: int = MIN_BUCKETS,
        base: Mapping[str, Callable[[], DataFrame]] | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.base = base or {}
        writes = {name: [_BASE_WRITE] for name in self.base}
        self._versions = VersionLog(
            spark, self.root, dict(buckets=buckets, writes=writes, stages=[])
        )
        self._opened: dict[str, tuple[list[Write], DataFrame]] = {}

    @property
    def version(self) -> int:
        return self._versions.number

    def __getitem__(self, name: str) -> DataFrame:
        """Return a table, empty if never written. Fact tables include ``year`` for pruning."""
        return self.stored(name).drop(*TABLES[name].hidden)

    def stored(self, name: str) -> DataFrame:
        """Return a table with its metadata, partition and ``write`` columns.

        The DataFrame is reused until the table changes, so its files are listed only once.
        """
        writes = self.writes(name)
        cached = self._opened.get(name)
        if not cached or cached[0] != writes:
            cached = self._opened[name] = writes, self._read(name, writes)
        return cached[1]

    def writes(self, name: str) -> list[Write]:
        return [
            Write(*write) for write in self._versions.current["writes"].get(name, [])
        ]

    def has_table(self, name: str) -> bool:
        return any(write.rows != 0 for write in self.writes(name))

    def near(self, name: str, df: DataFrame) -> DataFrame:
        """Prune :meth:`stored` to the buckets and years in ``df`` and, for facts, to its months."""
        stored_df = self.stored(name)
        partitions = self._partitions(name, df)
        if not partitions or not self.has_table(name):
            return stored_df
        agg_exprs = [
            f"collect_set({value}) AS {column}" for column, value in partitions.items()
        ]
        if "report_month" in TABLES[name].key:
            agg_exprs.append(
                "CAST(collect_set(report_month) AS array<string>) AS report_month"
            )
        return stored_df.filter(
            _build_partition_predicate(df.selectExpr(*agg_exprs).first().asDict())
        )

    def since(self, name: str, previous: "Warehouse") -> tuple[DataFrame, DataFrame]:
        """Return the rows overwritten and the rows written since the ``previous`` version."""
        new_writes = [
            write for write in self.writes(name) if write not in previous.writes(name)
        ]
        is_overwritten = " OR ".join(
            [
                "false",
                *(
                    _build_partition_predicate(write.part)
                    for write in new_writes
                    if write.replaces
                ),
            ]
        )
        return previous.stored(name).filter(is_overwritten), self._read(
            name, new_writes
        )

    def flag_appended(self, name: str) -> DataFrame:
        """Return a table with an ``is_new`` flag on rows that did not come from ``base``."""
        flagged_df = self.stored(name).selectExpr(
            "*", f"write != '{_BASE_WRITE.name}' AS is_new"
        )
        return flagged_df.drop(*TABLES[name].hidden)

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query, binding each ``{name}`` placeholder to the table of that name."""
        tables = {name: self[name] for name in TABLES if f"{{{name}}}" in query}
        return self.spark.sql(query, **tables)

    @property
    def finished_stages(self) -> list[str]:
        """Completed job stages, which can be skipped on restart."""
        return self._versions.current["stages"]

    def mark_finished(self, stage: str) -> None:
        self.adopt(self, stage)

    def draft(self, name: str) -> "Warehouse":
        """Create or reopen a named draft whose commits are isolated until :meth:`adopt`."""
        draft = copy(self)
        draft_dir = f"{self.root}/_drafts/{name}-{self.version}"
        draft._versions = VersionLog(self.spark, draft_dir, self._versions.current)
        return draft

    def adopt(self, draft: "Warehouse", *stages: str) -> None:
        """Publish a draft's tables and mark ``stages`` finished, discarding its own markers."""
        self._versions.publish(
            draft._versions.current | {"stages": [*self.finished_stages, *stages]}
        )

    def stage(self, name: str, df: DataFrame) -> Staged:
        """Stage rows for an append so that other changes in the same commit can read them."""
        writes = self._write(name, df)
        return Staged(name, self._read(name, writes).drop(*TABLES[name].hidden), writes)

    def commit(self, *changes: Change) -> None:
        """Write the changes concurrently, then publish them atomically."""
        changes = combine_changes(changes)
        results = run_concurrently(
            self.spark, *(partial(self._apply, change) for change in changes)
        )
        manifest = {
            name: self.writes(name) for name in self._versions.current["writes"]
        }
        for name, new_writes in zip((change.table for change in changes), results):
            writes = manifest.get(name, []) + new_writes
            manifest[name] = [
                write
                for i, write in enumerate(writes)
                if not _is_superseded(*writes[i:])
            ]
        self._versions.publish(self._versions.current | {"writes": manifest})

    def _apply(self, change: Change) -> list[Write]:
        name = change.table
        table = TABLES[change.table].kept
        key_cols = list(TABLES[change.table].key)
        match change:
            case Staged():
                return change.writes
            case Replace():
                return self._write(name, change.rows, replacing={})
            case Patch():
                return self._merge(
                    name, table.conform(change.rows, "stays"), table.columns
                )
            case Upsert() if self.has_table(name):
                return self._merge(
                    name, table.conform(change.rows, "true AS stays"), key_cols
                )
            case Insert() if self.has_table(name):
                existing_df = self.near(name, change.rows.select(*key_cols))
                return self._write(
                    name, change.rows.join(existing_df, key_cols, "anti")
                )
        return self._write(name, change.rows)

    def _merge(
        self, name: str, source_df: DataFrame, key_cols: Sequence[str]
    ) -> list[Write]:
        """Rewrite affected partitions, deleting matched keys and inserting rows flagged ``stays``."""
        source_df, get_metrics = self._watch(
            source_df, self._partitions(name, source_df.select(*key_cols))
        )
        source_df = materialize(source_df)
        row_count, spec = get_metrics()
        if not row_count:
            return []
        unmatched_df = join_group_values(
            self.stored(name).filter(_build_partition_predicate(spec)),
            source_df,
            key_cols,
            "anti",
        )
        conformed_dfs = map(
            TABLES[name].kept.conform, [unmatched_df, source_df.filter("stays")]
        )
        return self._write(name, union_all_by_name(conformed_dfs), replacing=spec)

    def _partitions(self, name: str, df: DataFrame) -> dict[str, str]:
        return TABLES[name].partitions(self._versions.current["buckets"], df.columns)

    def _watch(
        self, df: DataFrame, partitions: Mapping[str, str]
    ) -> tuple[DataFrame, Callable]:
        """Observe the row count and :data:`PartitionSpec` of ``df`` in the job that writes it."""
        agg_exprs = {
            column: f"sort_array(collect_set({value}))"
            for column, value in partitions.items()
        }
        df, get_observed = observe_metrics(df, count="count(*)", **agg_exprs)

        def get_metrics() -> tuple[int, PartitionSpec]:
            metrics = get_observed()
            if (
                len(metrics.get(PLANT_BUCKET_COLUMN, []))
                == self._versions.current["buckets"]
            ):
                del metrics[PLANT_BUCKET_COLUMN]
            return metrics.pop("count", 0), metrics

        return df, get_metrics

    def _write(
        self, name: str, df: DataFrame, replacing: PartitionSpec | None = None
    ) -> list[Write]:
        df = TABLES[name].kept.conform(df)
        write_id = f"w{uuid4().hex}"
        if partitions := self._partitions(name, df):
            # Rebalancing splits large partitions and coalesces small ones to even out file sizes.
            df = df.selectExpr(
                "*", *(f"{value} AS {c}" for c, value in partitions.items())
            )
            df = df.hint("rebalance", *partitions)
        df, get_metrics = self._watch(df, {column: column for column in partitions})
        df = df.sortWithinPartitions(*partitions, *TABLES[name].order)
        df.write.parquet(
            f"{self.root}/{name}/write={write_id}", partitionBy=list(partitions)
        )
        row_count, spec = get_metrics()
        if replacing is not None:
            return [Write(write_id, row_count, replacing, replaces=True)]
        return [Write(write_id, row_count, spec)] if row_count else []

    def _read(self, name: str, writes: Sequence[Write]) -> DataFrame:
        table = TABLES[name].kept
        table_dir = f"{self.root}/{name}"
        dfs = []
        partitions = table.partitions(self._versions.current["buckets"], table.columns)
        if paths := [
            f"{table_dir}/write={write.name}" for write in writes if write.rows
        ]:
            schema = ", ".join(
                [table.ddl, "write string", *(f"{c} int" for c in partitions)]
            )
            dfs.append(
                self.spark.read.schema(schema)
                .option("basePath", table_dir)
                .parquet(*paths)
            )
        if _BASE_WRITE in writes or not dfs:
            base_df = (
                table.conform(self.base[name]())
                if _BASE_WRITE in writes
                else table.empty(self.spark)
            )
            partition_exprs = (
                f"{value} AS {column}" for column, value in partitions.items()
            )
            dfs.append(
                base_df.selectExpr(
                    "*", f"'{_BASE_WRITE.name}' AS write", *partition_exprs
                )
            )
        overwrite_predicates = [
            _build_partition_predicate(
                {"write": [earlier.name for earlier in writes[:i]]} | write.part
            )
            for i, write in enumerate(writes)
            if i and write.replaces
        ]
        df = union_all_by_name(dfs)
        return (
            df.filter(f"({' OR '.join(overwrite_predicates)}) IS NOT TRUE")
            if overwrite_predicates
            else df
        )
