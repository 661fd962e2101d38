"""Plant-level reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridledger.domain import PLANT_MONTH_KEY, REPORT_FUEL, REPORT_LIMIT
from gridledger.functions.months import month_number
from gridledger.functions.ratios import ratio
from gridledger.functions.text import concat_distinct
from gridledger.operators.groups import keep_first_per_group, top_per_group
from gridledger.plans.output import aggregate_plant_months
from gridledger.plans.selections import (
    generating_facts,
    filter_measured,
    actual_and_potential_generation,
    sum_generation_by_plant,
    report_year,
    select_fuels,
    total_generation,
)
from gridledger.schemas import GENERATION_TOTAL_TYPE, TableProvider


def using_fuel(tables: TableProvider, fuel_code: str = REPORT_FUEL) -> DataFrame:
    """Return the plant and location of each fact row for a fuel; plants appear once per month."""
    facts = tables["production"].join(
        select_fuels(tables["fuels"], fuel_code), "fuel_id", "semi"
    )
    plant_facts = facts.join(tables["plants"], "plant_id")
    return plant_facts.select("plant_id", "plant_name", "county_name", "state")


def monthly_detail(tables: TableProvider) -> DataFrame:
    """Return non-storage facts with plant locations, sorted by month, for maps and dashboards."""
    # Including plant_id in the sort key lets a single month span multiple partitions.
    facts = generating_facts(tables).join(tables["plants"], "plant_id")
    return facts.orderBy("report_month", "plant_id").select(
        "report_month",
        "state",
        "county_name",
        "plant_name",
        "longitude",
        "latitude",
        "subcategory",
        "net_generation",
    )


def top_per_state(tables: TableProvider, limit: int = REPORT_LIMIT) -> DataFrame:
    """Return the top plants by generation per state and year, with their share of the total."""
    plant_totals = sum_generation_by_plant(
        tables, filter_measured(tables["production"]), report_year()
    )
    top_plants = top_per_group(
        plant_totals, ["state", "year"], ["net_generation DESC", "plant_id"], limit
    )
    state_totals = plant_totals.groupBy("state", "year").agg(
        expr("sum(net_generation) AS total")
    )
    return top_plants.join(state_totals, ["state", "year"]).select(
        "state",
        "year",
        "place",
        "plant_id",
        "plant_name",
        "net_generation",
        ratio("net_generation", "total").alias("share"),
    )


def trailing_year(tables: TableProvider) -> DataFrame:
    """Return monthly plant generation with its rolling 12-calendar-month sum and year-ago value."""
    window_prefix = "PARTITION BY plant_id ORDER BY month_no RANGE BETWEEN"
    trailing_window = f"OVER ({window_prefix} 11 PRECEDING AND CURRENT ROW)"
    year_ago_window = f"OVER ({window_prefix} 12 PRECEDING AND 12 PRECEDING)"
    return (
        aggregate_plant_months(tables["production"])
        .withColumn("month_no", month_number("report_month"))
        .selectExpr(
            *PLANT_MONTH_KEY,
            "net_generation",
            f"CAST(sum(net_generation) {trailing_window} AS {GENERATION_TOTAL_TYPE}) AS trailing_generation",
            f"count(net_generation) {trailing_window} AS trailing_months",
            f"max(net_generation) {year_ago_window} AS year_ago_generation",
        )
    )


def capacity_factor(tables: TableProvider) -> DataFrame:
    """Return each plant's annual capacity factor, based on its available capacity.

    Only months with both capacity and measured generation count, so gaps don't lower the factor.
    """
    return (
        actual_and_potential_generation(tables)
        .groupBy("plant_id", report_year())
        .agg(
            expr("count(*) AS months"),
            total_generation(),
            expr(f"CAST(sum(possible_mwh) AS {GENERATION_TOTAL_TYPE}) AS possible_mwh"),
        )
        .withColumn("capacity_factor", ratio("net_generation", "possible_mwh"))
    )


def fuel_switches(tables: TableProvider) -> DataFrame:
    """Find the years in which a plant's primary subcategory differs from the previous year's."""
    annual_totals = (
        generating_facts(tables)
        .groupBy("plant_id", report_year(), "subcategory")
        .agg(total_generation())
        .filter("net_generation > 0")
        .repartition("plant_id")
    )
    plant_window = "OVER (PARTITION BY plant_id ORDER BY year)"
    return (
        keep_first_per_group(
            annual_totals, ["plant_id", "year"], ["net_generation DESC", "subcategory"]
        )
        .selectExpr(
            "plant_id",
            "year",
            f"lag(year) {plant_window} AS from_year",
            f"lag(subcategory) {plant_window} AS from_subcategory",
            f"lag(net_generation) {plant_window} AS from_generation",
            "subcategory AS to_subcategory",
            "net_generation AS to_generation",
        )
        .filter("from_year = year - 1 AND from_subcategory != to_subcategory")
        .drop("from_year")
    )


def profile(tables: TableProvider) -> DataFrame:
    """Summarize each plant's generators, technologies, fuels and lifetime generation in one row."""
    generators = tables["generators"]
    generator_summary = generators.groupBy("plant_id").agg(
        expr("count(*) AS generators"),
        expr("sum(nameplate_mw) AS capacity_mw"),
        concat_distinct("technology").alias("technologies"),
    )
    production_summary = (
        tables["production"]
        .groupBy("plant_id", "fuel_id")
        .agg(
            expr("min(report_month) AS first"),
            expr("max(report_month) AS last"),
            total_generation(),
        )
        .join(tables["fuels"], "fuel_id", "left")
        .groupBy("plant_id")
        .agg(
            concat_distinct("fuel_code").alias("fuel_codes"),
            expr("min(first) AS first_month"),
            expr("max(last) AS last_month"),
            total_generation(),
        )
    )
    plants = tables["plants"].select("plant_id", "plant_name", "state")
    joined = plants.join(generator_summary, "plant_id", "left").join(
        production_summary, "plant_id", "left"
    )
    return joined.fillna({"generators": 0})
