"""Exploratory queries over the warehouse tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_format, expr

from gridledger.domain import (
    FACT_KEY,
    GENERATOR_KEY,
    REPORT_DATE,
    REPORT_LIMIT,
    REPORT_YEAR,
    UNKNOWN_AUTHORITY,
)
from gridledger.functions.ratios import percent_of
from gridledger.functions.text import build_label, concat_distinct
from gridledger.operators.groups import with_group_total, keep_group_max_rows
from gridledger.operators.pivot import collect_pivot_values, pivot_zero_filled
from gridledger.plans import generation, selections
from gridledger.plans.output import monthly_net_generation
from gridledger.plans.selections import report_year, total_generation
from gridledger.scratch import new_scratch_path, temp_table
from gridledger.sources.extracts import Extracts
from gridledger.sources.folder import DataFolder

_FACT_COLUMNS = [*FACT_KEY, "net_generation"]


def facts_of_year(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the fact rows for one calendar year."""
    return selections.filter_by_year(
        DataFolder(spark, data_dir)["production"], year
    ).select(*_FACT_COLUMNS)


def facts_without_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows for classified fuels, excluding storage."""
    return selections.generating_facts(DataFolder(spark, data_dir)).select(
        *_FACT_COLUMNS
    )


def facts_with_place_and_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join facts to plants and classified fuels, adding the location and fuel hierarchies."""
    tables = DataFolder(spark, data_dir)
    facts = tables["production"].join(selections.classified_fuels(tables), "fuel_id")
    enriched_facts = facts.join(tables["plants"], "plant_id")
    return enriched_facts.select(
        *_FACT_COLUMNS, "state", "county_name", "category", "subcategory", "fuel_code"
    )


def facts_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each fact row as generating, consuming, idle or unreported by its net generation."""
    direction_sql = """CASE
        WHEN net_generation > 0 THEN 'generating'
        WHEN net_generation < 0 THEN 'consuming'
        WHEN net_generation = 0 THEN 'idle'
        ELSE 'unreported' END"""
    return DataFolder(spark, data_dir)["production"].selectExpr(
        *_FACT_COLUMNS, f"{direction_sql} AS direction"
    )


def consuming_fact_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows with negative net generation, alongside the total row count."""
    production = DataFolder(spark, data_dir)["production"]
    return production.selectExpr(
        "count_if(net_generation < 0) AS consuming", "count(*) AS facts"
    )


def yearly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact row count and latest report month for each year."""
    by_year = DataFolder(spark, data_dir)["production"].groupBy(report_year())
    return by_year.agg(
        expr("count(*) AS facts"), expr("max(report_month) AS last_month")
    )


def plant_fuel_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (plant, fuel) pairs in the production table."""
    return (
        DataFolder(spark, data_dir)["production"]
        .select("plant_id", "fuel_id")
        .distinct()
    )


def lifetime_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total generation per plant and fuel across all years."""
    by_plant_fuel = DataFolder(spark, data_dir)["production"].groupBy(
        "plant_id", "fuel_id"
    )
    return by_plant_fuel.agg(total_generation())


def generation_of_every_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total generation per fuel, including fuels with no production rows."""
    tables = DataFolder(spark, data_dir)
    totals = tables["production"].groupBy("fuel_id").agg(total_generation())
    fuel_totals = totals.join(tables["fuels"], "fuel_id", "right")
    return fuel_totals.select("fuel_id", "fuel_code", "net_generation")


def best_yearly_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant's maximum generation in a calendar year."""
    production = DataFolder(spark, data_dir)["production"]
    yearly_totals = production.groupBy("plant_id", report_year()).agg(
        total_generation()
    )
    return yearly_totals.groupBy("plant_id").agg(
        expr("max(net_generation) AS best_generation")
    )


def peak_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant's peak generation month, including ties."""
    monthly_totals = monthly_net_generation(DataFolder(spark, data_dir)["production"])
    return keep_group_max_rows(monthly_totals, ["plant_id"], "net_generation")


def leading_states(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the top state by generation per subcategory, computing the totals only once."""
    totals = generation.by_state_subcategory(DataFolder(spark, data_dir), year)
    extracts = Extracts(spark, new_scratch_path(spark, "extracts"))
    with temp_table(totals) as materialized_totals:
        top_states = keep_group_max_rows(
            materialized_totals, ["subcategory"], "net_generation"
        )
        extracts.publish({"leading_states": lambda: top_states})
    return extracts["leading_states"]


def available_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which a generator was in service or on standby."""
    return selections.filter_by_status(DataFolder(spark, data_dir)["status_intervals"])


def intervals_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status intervals with ``YYYY-MM-DD`` string months, for tools without a date type."""
    formatted_months = {
        column: date_format(column, "yyyy-MM-dd")
        for column in ("start_month", "end_month")
    }
    return DataFolder(spark, data_dir)["status_intervals"].withColumns(formatted_months)


def generator_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known generator's status intervals with its owner, fuel and capacity."""
    tables = DataFolder(spark, data_dir)
    generators = tables["generators"].select(
        *GENERATOR_KEY, "entity_id", "fuel_id", "nameplate_mw"
    )
    return generators.join(tables["status_intervals"], GENERATOR_KEY)


def available_generators(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the generators in service or on standby as of the given date."""
    return selections.generators_as_of(DataFolder(spark, data_dir), as_of)


def generators_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return generators with null balancing authority and capacity set to the report defaults."""
    return DataFolder(spark, data_dir)["generators"].selectExpr(
        *GENERATOR_KEY,
        f"coalesce(ba_code, '{UNKNOWN_AUTHORITY}') AS ba_code",
        "coalesce(nameplate_mw, 0.00) AS nameplate_mw",
    )


def generators_per_technology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count generators per technology, including those with a null technology."""
    by_technology = DataFolder(spark, data_dir)["generators"].groupBy("technology")
    return by_technology.agg(expr("count(*) AS generators"))


def generators_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all generators sorted by operating month ascending, nulls first."""
    generators = DataFolder(spark, data_dir)["generators"]
    return generators.orderBy("operating_month", *GENERATOR_KEY)


def largest_generators(
    spark: SparkSession, data_dir: str, limit: int = REPORT_LIMIT
) -> DataFrame:
    """Return the top generators by nameplate capacity."""
    generators = DataFolder(spark, data_dir)["generators"]
    return generators.orderBy(col("nameplate_mw").desc(), *GENERATOR_KEY).limit(limit)


def generators_with_owner_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each generator's capacity alongside its owner's total capacity."""
    generators = DataFolder(spark, data_dir)["generators"]
    capacities = generators.select(*GENERATOR_KEY, "entity_id", "nameplate_mw")
    return with_group_total(capacities, ["entity_id"], "nameplate_mw", "owner_mw")


def summer_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each generator's summer capacity as a percentage of its nameplate capacity."""
    summer_pct = percent_of("summer_mw", "nameplate_mw").alias("summer_pct")
    return DataFolder(spark, data_dir)["generators"].select(*GENERATOR_KEY, summer_pct)


def statuses_per_generator(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct statuses in each generator's history."""
    by_generator = DataFolder(spark, data_dir)["status_intervals"].groupBy(
        *GENERATOR_KEY
    )
    return by_generator.agg(concat_distinct("status").alias("statuses"))


def plant_capacity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each plant's nameplate capacity into one column per fuel category."""
    tables = DataFolder(spark, data_dir)
    generators = tables["generators"].join(tables["fuels"], "fuel_id")
    capacity_totals = generators.groupBy("plant_id", "category").agg(
        expr("sum(nameplate_mw) AS mw")
    )
    pivot_values = collect_pivot_values(tables["fuels"], "category")
    return pivot_zero_filled(
        capacity_totals, "plant_id", "category", "mw", pivot_values
    )


def plant_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build plant labels that include county and state to disambiguate duplicate names."""
    label = build_label("plant_name", "county_name", "state").alias("label")
    return DataFolder(spark, data_dir)["plants"].select("plant_id", label)


def owner_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the owners with human-readable column names."""
    return DataFolder(spark, data_dir)["entities"].selectExpr(
        "entity_id AS `Owner Id`",
        "entity_name AS `Owner Name`",
        "sector_name AS Sector",
    )
