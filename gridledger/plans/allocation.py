"""Allocate plant-level generation to generators, which do not report their own output."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridledger.domain import FACT_KEY
from gridledger.operators.intervals import COVERS_MONTH, compute_interval_totals
from gridledger.plans.selections import filter_measured, service_intervals
from gridledger.schemas import TableProvider

_GENERATOR_COLUMNS = ["gen_id", "technology", "ba_code"]
_INTERVAL_KEY = ["site", "start_month", "end_month"]
# An equality predicate would become a join key and force another shuffle of the facts.
_SAME_FUEL_CONDITION = "fuel_id >= burns AND fuel_id <= burns"


def _build_capacity_intervals(
    generators: DataFrame, capacity_col: str, *by: str
) -> DataFrame:
    """Sum nameplate capacity per plant and ``by`` columns, for each interval between changes."""
    interval_totals = compute_interval_totals(
        generators, ["site", *by], {capacity_col: "nameplate_mw"}
    )
    return interval_totals.selectExpr(
        *_INTERVAL_KEY, *by, f"double({capacity_col}) AS {capacity_col}"
    )


def _join_intervals(
    facts: DataFrame, intervals: DataFrame, where: str = "true"
) -> DataFrame:
    """Left-join ``intervals`` by plant and month, preserving the facts' sort order by plant."""
    join_condition = expr(f"plant_id = site AND {COVERS_MONTH} AND ({where})")
    return facts.join(intervals.hint("merge"), join_condition, "left").drop(
        *_INTERVAL_KEY, "burns"
    )


def allocated_generation(tables: TableProvider) -> DataFrame:
    """Allocate each measured fact to that month's available generators by nameplate capacity.

    If any generators use the fact's fuel, only those receive a share and ``basis`` is ``fuel``.
    Otherwise all do and ``basis`` is ``plant``. A fact with no available generators keeps one row
    with basis ``none``, so allocations always sum to the original facts.

    Facts are shuffled and sorted once, by plant. Capacity totals are joined before the individual
    generators, so no task has to buffer fact-generator pairs.
    """
    intervals = service_intervals(tables).filter("nameplate_mw > 0")
    generators = intervals.withColumnsRenamed({"plant_id": "site", "fuel_id": "burns"})
    facts = _join_intervals(
        filter_measured(tables["production"]),
        _build_capacity_intervals(generators, "plant_mw"),
    )
    facts = _join_intervals(
        facts,
        _build_capacity_intervals(generators, "fuel_mw", "burns"),
        _SAME_FUEL_CONDITION,
    )
    return _join_intervals(
        facts, generators, "fuel_mw IS NULL OR burns = fuel_id"
    ).selectExpr(
        *FACT_KEY,
        *_GENERATOR_COLUMNS,
        "if(fuel_mw > 0, 'fuel', if(plant_mw > 0, 'plant', 'none')) AS basis",
        """double(net_generation * coalesce(nameplate_mw, 1)) / coalesce(fuel_mw, plant_mw, 1)
            AS net_generation""",
    )
