"""Entry points that run each report against the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridledger.domain import REPORT_DATE, REPORT_FUEL, REPORT_LIMIT, REPORT_YEAR
from gridledger.loads.history import build_generator_versions
from gridledger.operators.pivot import unpivot
from gridledger.plans import (
    allocation,
    capacity,
    estimates,
    generation,
    owners,
    plants,
    publishing,
    statuses,
)
from gridledger.schemas import GENERATION_TOTAL_TYPE
from gridledger.scratch import new_scratch_path
from gridledger.sources.extracts import Extracts
from gridledger.sources.folder import DataFolder


def generation_by_state(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Rank states by generation for the given year."""
    return generation.by_state(DataFolder(spark, data_dir), year)


def primary_fuel_by_state(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    grain: generation.Grain = "fuel",
) -> DataFrame:
    """Return each state's primary fuel and its share of generation for the given year."""
    return generation.primary_fuel_by_state(DataFolder(spark, data_dir), year, grain)


def generation_by_state_subcategory(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return generation per state and subcategory, excluding storage."""
    return generation.by_state_subcategory(DataFolder(spark, data_dir), year)


def generation_by_county(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return generation per county for the given year."""
    return generation.by_county(DataFolder(spark, data_dir), year)


def monthly_generation_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly generation per subcategory, excluding storage."""
    return generation.monthly_by_subcategory(DataFolder(spark, data_dir))


def annual_generation_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual generation per subcategory, excluding storage."""
    return generation.annual_by_subcategory(DataFolder(spark, data_dir))


def state_fuel_mix_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's annual fuel mix by category, with year-over-year growth."""
    return generation.fuel_mix_trend(DataFolder(spark, data_dir))


def generation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual totals at every level of the location and fuel hierarchies."""
    return generation.rollup(DataFolder(spark, data_dir))


def station_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of gross generation that plants consume themselves."""
    return generation.station_use(DataFolder(spark, data_dir))


def generators_by_start_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count generators by the year they entered service."""
    return capacity.generators_by_start_year(DataFolder(spark, data_dir))


def top_plants_by_capacity(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    limit: int = REPORT_LIMIT,
) -> DataFrame:
    """Return the top plants by capacity as of a date, broken down by subcategory."""
    return capacity.top_plants(DataFolder(spark, data_dir), as_of, limit)


def plant_capacity_by_subcategory(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return capacity per plant and subcategory as of a date, along with the plant total."""
    return capacity.by_plant_subcategory(DataFolder(spark, data_dir), as_of)


def capacity_by_subcategory(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return in-service capacity per subcategory as of a date."""
    return capacity.by_subcategory(DataFolder(spark, data_dir), as_of)


def capacity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-service capacity per subcategory and month."""
    return capacity.by_month(DataFolder(spark, data_dir))


def capacity_by_technology(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return generator count, capacity and age per technology as of a date."""
    return capacity.by_technology(DataFolder(spark, data_dir), as_of)


def capacity_by_authority(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return capacity per balancing authority and fuel category as of a date."""
    return capacity.by_authority(DataFolder(spark, data_dir), as_of)


def capacity_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return capacity added and retired per subcategory and year."""
    return capacity.turnover(DataFolder(spark, data_dir))


def capacity_by_entity(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Rank owners by capacity as of a date."""
    return owners.capacity_by_entity(DataFolder(spark, data_dir), as_of)


def owner_concentration(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the ownership concentration of each state's capacity as of a date."""
    return owners.concentration(DataFolder(spark, data_dir), as_of)


def generation_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute annual generation to owners by their share of capacity."""
    return owners.attributed_generation(DataFolder(spark, data_dir))


def ownership_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group owners that are connected through jointly owned plants."""
    return owners.groups(DataFolder(spark, data_dir))


def plants_using_fuel(
    spark: SparkSession, data_dir: str, fuel_code: str = REPORT_FUEL
) -> DataFrame:
    """Return the plant and location of each fact row for the given fuel."""
    return plants.using_fuel(DataFolder(spark, data_dir), fuel_code)


def monthly_plant_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-storage facts enriched with plant location and subcategory."""
    return plants.monthly_detail(DataFolder(spark, data_dir))


def top_plants_per_state(
    spark: SparkSession, data_dir: str, limit: int = REPORT_LIMIT
) -> DataFrame:
    """Return the top plants by generation per state and year."""
    return plants.top_per_state(DataFolder(spark, data_dir), limit)


def trailing_year_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly plant generation with its rolling 12-month sum and year-ago value."""
    return plants.trailing_year(DataFolder(spark, data_dir))


def plant_capacity_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant's annual capacity factor (actual over potential generation)."""
    return plants.capacity_factor(DataFolder(spark, data_dir))


def fuel_switching_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plants whose primary subcategory changed between consecutive years."""
    return plants.fuel_switches(DataFolder(spark, data_dir))


def plant_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each plant's generators, fuels and lifetime generation in one row."""
    return plants.profile(DataFolder(spark, data_dir))


def expand_status_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each generator's status for every month of its history."""
    return statuses.expand_to_months(DataFolder(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return generator status transitions per year."""
    return statuses.transitions(DataFolder(spark, data_dir))


def approx_reporting_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct generating plants per subcategory, by state and year."""
    return estimates.reporting_plants(DataFolder(spark, data_dir))


def approx_generation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly generation quantiles per subcategory and year."""
    return estimates.generation_quantiles(DataFolder(spark, data_dir))


def state_fuel_matrix(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Write the state-by-subcategory pivot table, read it back and unpivot it to long format."""
    tables = DataFolder(spark, data_dir)
    pivot_values = generation.collect_matrix_columns(tables)
    wide_df = generation.state_fuel_matrix(tables, year, pivot_values)
    extracts = Extracts(spark, new_scratch_path(spark, "extracts"))
    extracts.publish({"state_fuel_matrix": lambda: wide_df})
    long_df = unpivot(
        extracts["state_fuel_matrix"], "subcategory", "net_generation", pivot_values
    )
    return long_df.withColumn(
        "net_generation", long_df["net_generation"].cast(GENERATION_TOTAL_TYPE)
    )


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    as_of: date = REPORT_DATE,
    fuel_code: str = REPORT_FUEL,
    limit: int = REPORT_LIMIT,
) -> DataFrame:
    """Publish the fourteen standard reports to a scratch directory and return their row counts."""
    extracts = Extracts(spark, new_scratch_path(spark, "extracts"))
    tables = DataFolder(spark, data_dir)
    return publishing.publish_reports(tables, extracts, year, as_of, fuel_code, limit)


def ownership_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return capacity transferred per year and pair of owners, based on the generator feed."""
    return owners.transfers(
        build_generator_versions(DataFolder(spark, data_dir)["generator_feed"])
    )


def capacity_drift(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compare stored owners, fuels and capacities with the generator feed as of a date."""
    tables = DataFolder(spark, data_dir)
    return capacity.drift(
        tables, build_generator_versions(tables["generator_feed"]), as_of
    )


def allocate_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each fact's generation to eligible generators in proportion to their capacity."""
    return allocation.allocated_generation(DataFolder(spark, data_dir))
