"""Refresh a warehouse from a batch of inputs and log every changed row."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridledger.loads.build import load_responses, load_side_files
from gridledger.loads.taxonomy import FuelMatchKey
from gridledger.operators.merging import union_all_by_name
from gridledger.schemas import STORED_TABLES, TableProvider
from gridledger.sources.changes import Append
from gridledger.sources.warehouse import Warehouse
from gridledger.stages import run_stages_atomically


def refresh_warehouse(
    warehouse: Warehouse,
    inputs: TableProvider,
    by: FuelMatchKey | None = None,
    run: str = "refresh",
) -> DataFrame:
    """Load both feeds, classify fuels ``by`` code or id, and locate plants from the atlas.

    The refresh is atomic for readers. A restart resumes at the interrupted stage, while a later
    refresh reruns every stage. Returns the entries this refresh added to ``change_log``.
    """
    version = warehouse.version + 1

    def log_changes(staging: Warehouse) -> None:
        # Only the partitions that were written to are compared, not whole tables.
        entries = union_all_by_name(
            changed_rows(name, *staging.since(name, warehouse))
            for name in STORED_TABLES
        )
        staging.commit(
            Append("change_log", entries.selectExpr("*", f"{version} AS version"))
        )

    side_files = ["fuel_taxonomy", "plant_atlas", "facet_values"]
    stages = {
        "responses": (load_responses, ["feed_responses", "facet_values"]),
        "side_files": (partial(load_side_files, by=by), side_files),
        "change_log": (log_changes, []),
    }
    run_stages_atomically(warehouse, inputs, run, stages)
    return warehouse["change_log"].filter(f"version = {version}")


def _pair_old_and_new(
    old: DataFrame, new: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Pair the ``old`` and ``new`` row for each key, avoiding a shuffle if ``old`` is empty."""
    row_sql = f"struct({', '.join(columns)})"
    if old.isEmpty():
        return new.selectExpr(
            *key, f"if(false, {row_sql}, NULL) AS old", f"{row_sql} AS new"
        )
    sides = {"old": old, "new": new}
    combined = union_all_by_name(
        df.selectExpr(*columns, f"'{side}' AS age") for side, df in sides.items()
    )
    if list(key) == list(columns):
        # The key covers every column, so use two presence flags, which Spark aggregates without sorting.
        flags = combined.groupBy(*key).agg(
            *(expr(f"bool_or(age = '{side}') AS is_{side}") for side in sides)
        )
        return flags.selectExpr(
            *key, *(f"if(is_{side}, {row_sql}, NULL) AS {side}" for side in sides)
        )
    return combined.groupBy(*key).agg(
        *(expr(f"max(if(age = '{side}', {row_sql}, NULL)) {side}") for side in sides)
    )


def changed_rows(name: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """Return a change log entry for each changed key, with the ``action`` and both rows as JSON.

    Status intervals are identified by all their columns, so a change is a delete plus an insert.
    """
    table = STORED_TABLES[name]
    key = table.columns if name == "status_intervals" else table.key
    diff_sql = ", ".join(
        f"if(old.{c} <=> new.{c}, NULL, '{c}')" for c in sorted(table.columns)
    )
    json_options = "map('ignoreNullFields', 'false')"
    return (
        _pair_old_and_new(old, new, key, table.columns)
        .filter("NOT old <=> new")
        .selectExpr(
            f"'{name}' AS table_name",
            f"{key[0]} AS subject_id",
            "if(old IS NULL, 'inserted', if(new IS NULL, 'deleted', 'updated')) AS action",
            f"if(action = 'updated', array_compact(array({diff_sql})), NULL) AS changed_columns",
            *(
                f"to_json({side}, {json_options}) AS {side}_row"
                for side in ("old", "new")
            ),
        )
    )


def summarize_changes(change_log: DataFrame) -> DataFrame:
    """Count changed rows and list changed columns per table and plant, owner or fuel."""
    counts = (
        expr(f"count_if(action = '{action}') AS {action}")
        for action in ("inserted", "updated", "deleted")
    )
    columns_sql = "array_join(sort_array(array_distinct(flatten(collect_set(changed_columns)))), ',')"
    return change_log.groupBy("table_name", "subject_id").agg(
        *counts, expr(f"nullif({columns_sql}, '') AS changed_columns")
    )
