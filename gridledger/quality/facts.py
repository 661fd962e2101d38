"""Quality checks for monthly facts: unit mismatches, gaps, outliers and generation above capacity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from gridledger.domain import AVAILABLE_STATUSES, EXPECTED_UNITS, PLANT_MONTH_KEY
from gridledger.functions.months import month_count
from gridledger.functions.text import match_text
from gridledger.operators.groups import flag_matching_groups
from gridledger.operators.intervals import (
    join_covering_intervals,
    compute_interval_totals,
)
from gridledger.plans.output import monthly_net_generation
from gridledger.plans.selections import filter_measured, actual_and_potential_generation
from gridledger.schemas import TableProvider


def unit_audit(tables: TableProvider, facts_per_row: str = "1") -> DataFrame:
    """How many facts name a unit other than megawatt hours. A missing unit is no mismatch."""
    net_matches, gross_matches = (
        match_text(f"{m}_units", f"'{EXPECTED_UNITS}'") for m in ("net", "gross")
    )
    mismatches = tables["production"].filter(~net_matches | ~gross_matches)
    return mismatches.selectExpr(f"coalesce(sum({facts_per_row}), 0) AS mismatches")


def find_reporting_gaps(tables: TableProvider) -> DataFrame:
    """Find month ranges with no measured generation between a plant's consecutive reports."""
    previous_month_sql = (
        "lag(report_month) OVER (PARTITION BY plant_id ORDER BY report_month)"
    )
    return (
        monthly_net_generation(filter_measured(tables["production"]))
        .selectExpr(
            "plant_id",
            f"add_months({previous_month_sql}, 1) AS gap_start",
            "add_months(report_month, -1) AS gap_end",
        )
        .filter("gap_start <= gap_end")
        .withColumn("months", month_count("gap_start", "gap_end"))
    )


def _doubled_median_sql(sorted_array: str) -> str:
    return f"{sorted_array}[(size({sorted_array}) - 1) div 2] + {sorted_array}[size({sorted_array}) div 2]"


def find_outliers(
    tables: TableProvider, mad_threshold: int = 10, min_months: int = 12
) -> DataFrame:
    """Find facts more than ``mad_threshold`` median absolute deviations (MAD) from the series median.

    A series is one plant and fuel. It has at most one value per month, so its size is bounded and
    both exact medians can be computed from one array after a single shuffle. To keep the comparison
    in integer arithmetic, each median is doubled: values are scaled by 100, medians by 200 and MADs
    by 400.
    """
    return (
        filter_measured(tables["production"])
        .selectExpr("*", "CAST(net_generation * 100 AS bigint) AS value")
        .repartition("plant_id", "fuel_id")
        .groupBy("plant_id", "fuel_id")
        .agg(
            expr("collect_list(struct(report_month, net_generation, value)) AS series")
        )
        .filter(f"size(series) >= {min_months:d}")
        .selectExpr("*", "sort_array(series.value) AS sizes")
        .selectExpr("*", f"{_doubled_median_sql('sizes')} AS median")
        .selectExpr(
            "*", "sort_array(transform(sizes, v -> abs(2 * v - median))) AS distances"
        )
        .selectExpr("*", f"{_doubled_median_sql('distances')} AS deviation")
        .selectExpr(
            "*",
            f"""inline(filter(series, fact -> deviation > 0
                AND 2 * abs(2 * fact.value - median) > {mad_threshold:d} * deviation))""",
        )
        .selectExpr(
            "plant_id",
            "report_month",
            "fuel_id",
            "net_generation",
            "median / 200 AS median_generation",
            "deviation / 400 AS median_deviation",
        )
    )


def find_generation_without_capacity(tables: TableProvider) -> DataFrame:
    """Find plant-months with positive net generation but no available generator.

    ``reason`` is ``no_history`` if the plant has no status intervals, ``not_covered`` if none of
    them covers the month, and ``out_of_service`` otherwise.
    """
    intervals = tables["status_intervals"].withColumn(
        "active", col("status").isin(*AVAILABLE_STATUSES)
    )
    coverage = compute_interval_totals(
        intervals, ["plant_id"], {"available": "if(active, 1, 0)"}
    )
    generation = monthly_net_generation(tables["production"]).filter(
        "net_generation > 0"
    )
    plant_months = join_covering_intervals(generation, coverage, "plant_id", "left")
    without_capacity = plant_months.filter("coalesce(available, 0) = 0")
    reason_sql = """CASE
        WHEN NOT has_history THEN 'no_history'
        WHEN covering IS NULL THEN 'not_covered'
        ELSE 'out_of_service' END"""
    flagged = flag_matching_groups(
        without_capacity, intervals, ["plant_id"], "has_history"
    )
    return flagged.selectExpr(
        *PLANT_MONTH_KEY, "net_generation", f"{reason_sql} AS reason"
    )


def find_generation_above_capacity(
    tables: TableProvider, margin_pct: int = 10
) -> DataFrame:
    """Find plant-months where generation exceeds available capacity by more than ``margin_pct``.

    The margin allows for generators exceeding their nameplate capacity in cold weather.
    """
    exceeds_capacity = f"100 * net_generation > {100 + margin_pct:d} * possible_mwh"
    return actual_and_potential_generation(tables).filter(exceeds_capacity)
