"""Forecast a year of monthly generation per state and fuel subcategory.

A forecast is the product of level, seasonal factor and growth rate. Seasonality and growth are
pooled across states within a subcategory to stabilize small series. Medians provide robustness to
data entry errors and outages; their groups hold at most one value per state and month.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridledger.domain import REPORT_YEAR
from gridledger.plans.output import (
    explode_reported_months,
    aggregate_plant_years,
    sum_plant_years,
)
from gridledger.plans.selections import generating_fuels, filter_measured
from gridledger.schemas import TableProvider
from gridledger.scratch import materialize

# Weight of the subcategory's pooled seasonal factor, in years of a series' own history.
SEASONAL_PRIOR_WEIGHT = 4

_SERIES_KEY = ["state", "subcategory"]


def _filter_complete_years(history: DataFrame) -> DataFrame:
    """Keep months from complete years with positive output, adding the yearly mean as ``level``."""
    year_window = "OVER (PARTITION BY state, subcategory, year)"
    return history.selectExpr(
        "*",
        f"count(*) {year_window} AS months",
        f"double(sum(net_generation) {year_window}) / 12 AS level",
    ).filter("months = 12 AND level > 0")


def _compute_seasonal_factors(complete_years: DataFrame) -> DataFrame:
    weight = SEASONAL_PRIOR_WEIGHT
    weighted_avg_sql = (
        f"(count(*) * median(ratio) + {weight} * max(common)) / (count(*) + {weight})"
    )
    return (
        complete_years.selectExpr("*", "net_generation / level AS ratio")
        .selectExpr(
            "*", "median(ratio) OVER (PARTITION BY subcategory, month) AS common"
        )
        .groupBy(*_SERIES_KEY, "month")
        .agg(expr(f"{weighted_avg_sql} AS season"))
    )


def _compute_growth_rates(complete_years: DataFrame) -> DataFrame:
    series_window = "OVER (PARTITION BY state, subcategory ORDER BY year)"
    yoy_ratio_sql = f"if(lag(year) {series_window} = year - 1, level / lag(level) {series_window}, NULL)"
    return (
        complete_years.filter("month = 1")
        .withColumn("step", expr(yoy_ratio_sql))
        .groupBy("subcategory")
        .agg(expr("median(step) AS growth"))
    )


def forecast_generation(
    tables: TableProvider, year: int = REPORT_YEAR + 1
) -> DataFrame:
    """Return twelve monthly forecasts for each series that is complete in the year before ``year``.

    The model is fitted on earlier months only; ``actual`` and ``year_ago`` are included for comparison.
    """
    facts = filter_measured(tables["production"]).filter(
        f"report_month <= DATE'{year:04d}-12-31'"
    )
    plant_years = aggregate_plant_years(facts, "fuel_id").join(
        generating_fuels(tables), "fuel_id"
    )
    totals = explode_reported_months(
        sum_plant_years(plant_years.join(tables["plants"], "plant_id"), *_SERIES_KEY)
    )
    monthly = materialize(totals.drop("report_month")).repartition("subcategory")
    complete_years = _filter_complete_years(monthly.filter(f"year < {year:d}"))
    actuals = monthly.filter(f"year = {year:d}").selectExpr(
        *_SERIES_KEY, "month", "net_generation AS actual"
    )
    series_window = "OVER (PARTITION BY state, subcategory)"
    # Give the last quarter extra weight, since it reflects plant openings and closures.
    level_sql = f"(median(adjusted) {series_window} + median(if(month > 9, adjusted, NULL)) {series_window}) / 2"
    return (
        monthly.filter(f"year = {year - 1:d}")
        .join(
            _compute_seasonal_factors(complete_years), [*_SERIES_KEY, "month"], "left"
        )
        .selectExpr("*", "if(season > 0, net_generation / season, NULL) AS adjusted")
        .selectExpr("*", f"count(*) {series_window} AS months", f"{level_sql} AS level")
        .filter("months = 12")
        .join(_compute_growth_rates(complete_years), "subcategory", "left")
        .join(actuals, [*_SERIES_KEY, "month"], "left")
        .selectExpr(
            *_SERIES_KEY,
            f"make_date({year:d}, month, 1) AS report_month",
            "actual",
            "net_generation AS year_ago",
            "coalesce(level * season * coalesce(growth, 1), net_generation) AS forecast",
        )
    )


def evaluate_forecast_error(forecasts: DataFrame) -> DataFrame:
    """Return total absolute error of the model and a seasonal naive baseline on months with actuals."""
    return forecasts.selectExpr(
        "count(actual) AS months",
        "sum(abs(forecast - actual)) AS model_error",
        "double(sum(abs(year_ago - actual))) AS baseline_error",
    )
