"""Filters and joins shared by the reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from gridledger.domain import (
    AVAILABLE_STATUSES,
    GENERATOR_KEY,
    PLANT_MONTH_KEY,
    STORAGE,
)
from gridledger.functions.months import covers
from gridledger.operators.intervals import (
    join_covering_intervals,
    merge_intervals,
    compute_interval_totals,
)
from gridledger.plans.output import monthly_net_generation
from gridledger.schemas import (
    YEAR_PARTITION_COLUMN,
    GENERATION_TOTAL_TYPE,
    TableProvider,
)


def report_year() -> Column:
    return expr("year(report_month) AS year")


def total_generation() -> Column:
    """Return the exact sum of ``net_generation``, cast to the same type at every aggregation level."""
    return expr(
        f"CAST(sum(net_generation) AS {GENERATION_TOTAL_TYPE}) AS net_generation"
    )


def filter_by_year(production: DataFrame, year: int | None) -> DataFrame:
    """Filter facts to ``year``, if given, allowing partition pruning and predicate pushdown."""
    if year is None:
        return production
    if YEAR_PARTITION_COLUMN in production.columns:
        production = production.filter(f"{YEAR_PARTITION_COLUMN} = {year:d}")
    start_date = date(year, 1, 1)
    end_date = date(year, 12, 31)
    return production.filter(
        f"report_month BETWEEN DATE'{start_date}' AND DATE'{end_date}'"
    )


def filter_measured(production: DataFrame) -> DataFrame:
    return production.filter("net_generation IS NOT NULL")


def select_fuels(
    fuels: DataFrame, code: str | None = None, exclude: Sequence[str] = ()
) -> DataFrame:
    """Filter fuels by exact code and excluded subcategories; any exclusion also drops unclassified fuels."""
    if code is not None:
        fuels = fuels.filter(col("fuel_code") == code)
    return fuels.filter(~col("subcategory").isin(*exclude)) if exclude else fuels


def classified_fuels(tables: TableProvider) -> DataFrame:
    return tables["fuels"].filter("subcategory IS NOT NULL")


def generating_fuels(tables: TableProvider) -> DataFrame:
    """Return classified fuels except storage, which only discharges energy generated elsewhere."""
    return select_fuels(tables["fuels"], exclude=[STORAGE])


def generating_facts(tables: TableProvider, year: int | None = None) -> DataFrame:
    """Return production facts inner-joined to :func:`generating_fuels`."""
    return filter_by_year(tables["production"], year).join(
        generating_fuels(tables), "fuel_id"
    )


def sum_generation_by_plant(
    tables: TableProvider, facts: DataFrame, *by: str | Column
) -> DataFrame:
    """Sum generation by plant and ``by``, then inner-join the plant attributes.

    Aggregating first means the join shuffles a few rows per plant rather than all its facts.
    """
    totals = facts.groupBy("plant_id", *by).agg(total_generation())
    return totals.join(tables["plants"], "plant_id")


def filter_by_status(
    intervals: DataFrame, statuses: Sequence[str] = AVAILABLE_STATUSES
) -> DataFrame:
    return intervals.filter(col("status").isin(*statuses))


def generators_as_of(
    tables: TableProvider, as_of: date, statuses: Sequence[str] = AVAILABLE_STATUSES
) -> DataFrame:
    """Return one row per generator that has any of ``statuses`` in the month of ``as_of``."""
    current_intervals = filter_by_status(tables["status_intervals"], statuses).filter(
        covers(as_of)
    )
    return tables["generators"].join(current_intervals, GENERATOR_KEY, "semi")


def service_intervals(
    tables: TableProvider, statuses: Sequence[str] = AVAILABLE_STATUSES
) -> DataFrame:
    """Join generators to their merged, non-overlapping intervals in any of ``statuses``."""
    merged_intervals = merge_intervals(
        filter_by_status(tables["status_intervals"], statuses), GENERATOR_KEY
    )
    return merged_intervals.join(tables["generators"], GENERATOR_KEY)


def actual_and_potential_generation(tables: TableProvider) -> DataFrame:
    """Return net generation and full-load ``possible_mwh`` per measured plant-month with capacity."""
    capacity = compute_interval_totals(
        service_intervals(tables), ["plant_id"], {"mw": "nameplate_mw"}
    )
    possible_mwh_sql = f"CAST(mw * 24 * day(last_day(report_month)) AS {GENERATION_TOTAL_TYPE}) AS possible_mwh"
    generation = monthly_net_generation(filter_measured(tables["production"]))
    plant_months = join_covering_intervals(
        generation, capacity.filter("mw > 0"), "plant_id"
    )
    return plant_months.selectExpr(*PLANT_MONTH_KEY, "net_generation", possible_mwh_sql)
