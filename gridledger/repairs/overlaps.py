"""Merge overlapping status intervals caused by repeated loads."""

from pyspark.sql import DataFrame

from gridledger.domain import GENERATOR_KEY
from gridledger.loads.history import replace_repaired_intervals
from gridledger.operators.intervals import flag_overlaps, merge_intervals
from gridledger.scratch import materialize
from gridledger.sources.warehouse import Warehouse


def compacted(intervals: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent intervals per generator and status, preserving month coverage.

    Any remaining overlaps have conflicting statuses and are flagged as ``contradicted``.
    """
    merged = merge_intervals(intervals, GENERATOR_KEY, within=["status"])
    return flag_overlaps(merged, GENERATOR_KEY, "contradicted")


def compact_status_intervals(warehouse: Warehouse) -> DataFrame:
    """Merge overlapping or adjacent status intervals in the warehouse and return the result."""
    intervals = materialize(compacted(warehouse["status_intervals"]))
    warehouse.commit(replace_repaired_intervals(warehouse, intervals))
    return intervals
