"""Incrementally compress monthly generator snapshots into intervals.

Each runs table has a companion snapshot table, partitioned by year, that records the arrival order
and status of every month. It is used to distinguish new months from redelivered ones. Runs are
partitioned by the year in which the next run starts, with open runs in a separate partition. A
batch therefore reads only the years it covers and rewrites only the partitions whose runs change.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridledger.domain import ARRIVAL_ORDER, GENERATOR_KEY
from gridledger.operators.groups import join_group_values
from gridledger.operators.intervals import drop_inverted_intervals
from gridledger.operators.runs import (
    collapse_runs,
    split_runs,
    pack_months_by_year,
    merge_run_segments,
    explode_month_slots,
    clamp_reach,
    build_run_segments,
)
from gridledger.schemas import YEAR_PARTITION_COLUMN, TABLES
from gridledger.scratch import materialize, observe_metrics
from gridledger.sources.changes import Append, Change, Patch, Replace
from gridledger.sources.records import parse_generator_snapshots
from gridledger.sources.warehouse import Warehouse

_INTERVALS_TABLE = "status_intervals"
_SNAPSHOT_TABLES = {
    _INTERVALS_TABLE: "ingested_snapshots",
    "status_runs": "status_snapshots",
}
_YEAR_KEY = [*GENERATOR_KEY, YEAR_PARTITION_COLUMN]


def _pack_yearly_snapshots(snapshots: DataFrame) -> DataFrame:
    yearly_snapshots = pack_months_by_year(
        snapshots, GENERATOR_KEY, ["status"], ARRIVAL_ORDER
    )
    return TABLES["status_snapshots"].conform(
        yearly_snapshots, f"year(last_month) AS {YEAR_PARTITION_COLUMN}"
    )


def _build_runs_from_years(yearly_snapshots: DataFrame) -> DataFrame:
    return merge_run_segments(
        build_run_segments(yearly_snapshots, GENERATOR_KEY), GENERATOR_KEY
    )


def status_runs(snapshots: DataFrame) -> DataFrame:
    """Build each generator's status runs, keeping the first arrival of any duplicate month."""
    return TABLES["status_runs"].conform(
        _build_runs_from_years(_pack_yearly_snapshots(snapshots))
    )


def replace_status_history(warehouse: Warehouse, snapshots: DataFrame) -> list[Change]:
    """Prepare changes that replace the full history of the generators in ``snapshots``.

    The snapshots are read once. Stored yearly snapshots and runs that already match are left
    unchanged, so reloading the same statuses writes to neither table.
    """
    snapshot_table = _SNAPSHOT_TABLES[_INTERVALS_TABLE]
    yearly_snapshots = materialize(_pack_yearly_snapshots(snapshots))
    snapshot_change = Append(snapshot_table, yearly_snapshots)
    runs_change = Append(_INTERVALS_TABLE, _build_runs_from_years(yearly_snapshots))
    if warehouse.has_table(snapshot_table):
        snapshot_change = Patch(
            snapshot_table,
            _find_changed_years(
                _read_matching_generators(warehouse, snapshot_table, yearly_snapshots),
                yearly_snapshots,
            ),
        )
    if warehouse.has_table(_INTERVALS_TABLE):
        runs_change = _diff_runs(
            _INTERVALS_TABLE,
            _read_matching_generators(warehouse, _INTERVALS_TABLE, yearly_snapshots),
            runs_change.rows,
        )
    return [snapshot_change, runs_change]


def load_status_intervals(warehouse: Warehouse, feed: DataFrame) -> None:
    """Replace the stored status history of the generators in a feed."""
    warehouse.commit(
        *replace_status_history(warehouse, parse_generator_snapshots(feed))
    )


def _read_matching_generators(
    warehouse: Warehouse, table: str, yearly_snapshots: DataFrame
) -> DataFrame:
    generator_keys = yearly_snapshots.select(*GENERATOR_KEY)
    return warehouse.near(table, generator_keys).join(
        generator_keys, GENERATOR_KEY, "semi"
    )


def _find_changed_years(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the ``stored`` and ``incoming`` rows for each generator-year in which they differ.

    A month redelivered with the same status is not a change and keeps its first arrival.
    """
    old_slot = "array_min(transform(filter(rows, row -> NOT row.stays), row -> row.slots[month]))"
    new_slot = "get(filter(rows, row -> row.stays), 0).slots[month]"
    is_unchanged = f"{old_slot}.state <=> {new_slot}.state AND ({old_slot} > {new_slot}) IS NOT TRUE"
    stored, incoming = (
        df.selectExpr(
            *_YEAR_KEY, f"struct(last_month, slots, {is_incoming} AS stays) AS row"
        )
        for df, is_incoming in [(stored, False), (incoming, True)]
    )
    return (
        stored.union(incoming)
        .groupBy(*_YEAR_KEY)
        .agg(expr("collect_list(row) AS rows"))
        .filter(f"NOT forall(sequence(0, 11), month -> {is_unchanged})")
        .selectExpr(*GENERATOR_KEY, "inline(rows)")
    )


def _diff_runs(table: str, old_runs: DataFrame, new_runs: DataFrame) -> Patch:
    """Build the patch from ``old_runs`` to ``new_runs``, omitting runs present in both."""
    storage_schema = TABLES[table].kept
    signed_runs = storage_schema.conform(old_runs, "-1 AS sign").union(
        storage_schema.conform(new_runs, "1 AS sign")
    )
    net_counts = signed_runs.groupBy(*storage_schema.columns).agg(
        expr("sum(sign) net"), expr("max(sign) = 1 stays")
    )
    return Patch(table, net_counts.filter("net != 0"))


def extend_status_history(
    warehouse: Warehouse, snapshots: DataFrame, table: str
) -> list[Change]:
    """Prepare changes that merge a batch, even a late or repeated one, into the runs in ``table``.

    Each new month is split out of the run that contains it, then merged with adjacent runs of the
    same status. An observed month therefore overrides one only implied by an imported interval.
    """
    snapshot_table = _SNAPSHOT_TABLES[table]
    new_snapshots, get_metrics = observe_metrics(
        _filter_new_months(
            warehouse, snapshot_table, _pack_yearly_snapshots(snapshots)
        ),
        years=f"collect_set({YEAR_PARTITION_COLUMN})",
    )
    staged_snapshots = warehouse.stage(snapshot_table, new_snapshots)
    if not staged_snapshots.writes:
        return []
    if not warehouse.has_table(table):
        return [
            staged_snapshots,
            Append(table, _build_runs_from_years(staged_snapshots.rows)),
        ]
    affected_runs = materialize(
        _find_affected_runs(
            warehouse, table, staged_snapshots.rows, get_metrics()["years"]
        )
    )
    segments = split_runs(affected_runs, GENERATOR_KEY, ["status"], "news")
    merged_runs = merge_run_segments(
        segments.union(build_run_segments(staged_snapshots.rows, GENERATOR_KEY)),
        GENERATOR_KEY,
    )
    return [staged_snapshots, _diff_runs(table, affected_runs, merged_runs)]


def _filter_new_months(
    warehouse: Warehouse, snapshot_table: str, yearly_snapshots: DataFrame
) -> DataFrame:
    """Drop the months that are already stored with the same or an earlier arrival."""
    if not warehouse.has_table(snapshot_table):
        return yearly_snapshots
    first_month = "int(array_position(transform(slots, slot -> slot IS NULL), false))"
    yearly_snapshots, get_metrics = observe_metrics(
        yearly_snapshots,
        oldest=f"string(min(make_date({YEAR_PARTITION_COLUMN}, {first_month}, 1)))",
    )
    yearly_snapshots = materialize(yearly_snapshots)
    if not (oldest_month := get_metrics().get("oldest")):
        return yearly_snapshots
    # File statistics let this filter skip files whose months all precede the batch.
    stored = warehouse.near(snapshot_table, yearly_snapshots).filter(
        f"last_month >= DATE'{oldest_month}'"
    )
    stored = stored.join(yearly_snapshots, _YEAR_KEY, "semi").groupBy(*_YEAR_KEY)
    is_duplicate = "exists(known, earlier -> earlier[month] <= slot)"
    return (
        yearly_snapshots.join(
            stored.agg(expr("collect_list(slots) AS known")), _YEAR_KEY, "left"
        )
        .withColumn(
            "slots",
            expr(f"transform(slots, (slot, month) -> if({is_duplicate}, NULL, slot))"),
        )
        .filter("exists(slots, slot -> slot IS NOT NULL)")
    )


def _reach_overlap_sql(start_month: str, end_month: str) -> str:
    """Build a predicate, suited to Parquet pushdown, for a run's reach overlapping a month range."""
    start_condition = f"(reach_start IS NULL OR reach_start <= {end_month})"
    return f"{start_condition} AND (reach_end IS NULL OR reach_end >= {start_month})"


def _find_affected_runs(
    warehouse: Warehouse, table: str, new_snapshots: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Return the stored runs that ``new_snapshots`` may change, with the new months as an array."""
    overlaps_years = " OR ".join(
        _reach_overlap_sql(f"DATE'{y:04d}-01-01'", f"DATE'{y:04d}-12-01'")
        for y in years
    )
    runs = warehouse.near(table, new_snapshots).filter(
        f"{YEAR_PARTITION_COLUMN} >= {min(years)} AND ({overlaps_years})"
    )
    months_by_generator = explode_month_slots(new_snapshots).groupBy(*GENERATOR_KEY)
    return (
        drop_inverted_intervals(runs)
        .join(
            months_by_generator.agg(
                expr("sort_array(collect_list(report_month)) AS news")
            ),
            GENERATOR_KEY,
        )
        .filter(f"exists(news, month -> {_reach_overlap_sql('month', 'month')})")
    )


def replace_repaired_intervals(warehouse: Warehouse, intervals: DataFrame) -> Change:
    """Prepare a full overwrite with repaired intervals. Unchanged ones keep their missing months."""
    columns = TABLES[_INTERVALS_TABLE].columns
    gaps = (
        warehouse.stored(_INTERVALS_TABLE)
        .filter("size(missing) > 0")
        .select(*columns, "missing")
    )
    return _prepare_interval_overwrite(
        join_group_values(intervals.select(*columns), gaps, columns, "left")
    )


def import_intervals(warehouse: Warehouse, intervals: DataFrame) -> list[Change]:
    """Prepare a full overwrite with imported intervals, clearing the now stale snapshot table."""
    snapshot_table = _SNAPSHOT_TABLES[_INTERVALS_TABLE]
    return [
        _prepare_interval_overwrite(intervals),
        Replace(snapshot_table, TABLES[snapshot_table].empty(warehouse.spark)),
    ]


def _prepare_interval_overwrite(intervals: DataFrame) -> Change:
    """Prepare the overwrite. Inverted intervals cover no months and don't limit valid ones' reach."""
    conformed = TABLES[_INTERVALS_TABLE].kept.conform(intervals)
    return Replace(
        _INTERVALS_TABLE,
        clamp_reach(conformed, [*GENERATOR_KEY, "start_month <= end_month"]),
    )


def build_generator_versions(feed: DataFrame) -> DataFrame:
    """Build every version of each generator's owner, fuel and capacity, with its observed months."""
    is_capacity_valid = "nameplate_mw_text IS NULL OR nameplate_mw IS NOT NULL"
    snapshots = parse_generator_snapshots(
        feed.withColumn("fuel_code", expr("upper(fuel_code)"))
    )
    tracked_columns = ["entity_id", "fuel_code", "nameplate_mw"]
    versions = collapse_runs(
        snapshots.filter(is_capacity_valid),
        GENERATOR_KEY,
        tracked_columns,
        ARRIVAL_ORDER,
    )
    return TABLES["generator_history"].conform(
        versions.withColumnRenamed("run_no", "version_no")
    )


def load_generator_history(warehouse: Warehouse, feed: DataFrame) -> None:
    """Rebuild ``generator_history``, which tracks the attribute changes ``generators`` omits."""
    warehouse.commit(Replace("generator_history", build_generator_versions(feed)))
