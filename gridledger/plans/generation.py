"""Generation reports by location, period and fuel."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridledger.domain import CLIPPED_GROSS, REPORT_YEAR, UNCLASSIFIED
from gridledger.functions.ratios import percent_of, ratio
from gridledger.operators.pivot import collect_pivot_values, pivot_zero_filled
from gridledger.plans.selections import (
    classified_fuels,
    generating_facts,
    generating_fuels,
    filter_by_year,
    filter_measured,
    sum_generation_by_plant,
    report_year,
    total_generation,
)
from gridledger.schemas import GENERATION_TOTAL_TYPE, TableProvider

Grain = Literal["fuel", "subcategory"]


def by_state(tables: TableProvider, year: int = REPORT_YEAR) -> DataFrame:
    """Rank states by total generation, including storage and unknown fuels."""
    plant_totals = sum_generation_by_plant(
        tables, filter_by_year(tables["production"], year)
    )
    state_totals = plant_totals.groupBy("state").agg(total_generation())
    return state_totals.orderBy("net_generation", ascending=False)


def by_county(tables: TableProvider, year: int = REPORT_YEAR) -> DataFrame:
    """Sum generation per unnormalized county name; totals reconcile with :func:`by_state`."""
    plant_totals = sum_generation_by_plant(
        tables, filter_by_year(tables["production"], year)
    )
    county_totals = plant_totals.groupBy("state", "county_name").agg(total_generation())
    return county_totals.selectExpr("*", f"{year:d} AS year")


def primary_fuel_by_state(
    tables: TableProvider, year: int = REPORT_YEAR, grain: Grain = "fuel"
) -> DataFrame:
    """Return each state's top classified fuel, including ties, with its share of the state total.

    Fuels (e.g. two kinds of coal) are ranked separately unless ``grain`` is ``"subcategory"``.
    """
    group_cols = {"fuel": ["fuel_id", "subcategory"], "subcategory": ["subcategory"]}[
        grain
    ]
    facts = filter_by_year(tables["production"], year).join(
        classified_fuels(tables), "fuel_id"
    )
    return (
        sum_generation_by_plant(tables, facts, *group_cols)
        .groupBy("state", *group_cols)
        .agg(total_generation())
        .selectExpr(
            "*",
            "max(net_generation) OVER (PARTITION BY state) AS most",
            f"CAST(sum(net_generation) OVER (PARTITION BY state) AS {GENERATION_TOTAL_TYPE}) AS total",
        )
        .filter("net_generation = most")
        .withColumn("share_pct", percent_of("net_generation", "total"))
        .selectExpr(
            "state",
            "subcategory AS primary_fuel",
            "share_pct",
            "total AS state_generation",
        )
        .orderBy("state_generation", ascending=False)
    )


def by_state_subcategory(tables: TableProvider, year: int | None = None) -> DataFrame:
    """Sum generation per state and subcategory, excluding storage; defaults to all years."""
    plant_totals = sum_generation_by_plant(
        tables, generating_facts(tables, year), "subcategory"
    )
    return plant_totals.groupBy("state", "subcategory").agg(total_generation())


def collect_matrix_columns(tables: TableProvider) -> list[str]:
    return collect_pivot_values(generating_fuels(tables), "subcategory")


def state_fuel_matrix(
    tables: TableProvider, year: int = REPORT_YEAR, headings: list[str] | None = None
) -> DataFrame:
    """Pivot generation to one row per state and one column per subcategory.

    ``headings`` defaults to every generating subcategory, including those with no data.
    """
    headings = collect_matrix_columns(tables) if headings is None else headings
    long_df = by_state_subcategory(tables, year)
    return pivot_zero_filled(
        long_df, "state", "subcategory", "net_generation", headings
    )


def monthly_by_subcategory(tables: TableProvider) -> DataFrame:
    """Return monthly generation per subcategory, excluding storage."""
    monthly_totals = (
        generating_facts(tables)
        .groupBy("report_month", "subcategory")
        .agg(total_generation())
    )
    return monthly_totals.select("report_month", "net_generation", "subcategory")


def annual_by_subcategory(tables: TableProvider) -> DataFrame:
    """Return annual generation per subcategory, excluding storage."""
    return (
        generating_facts(tables)
        .groupBy("subcategory", report_year())
        .agg(total_generation())
    )


def fuel_mix_trend(tables: TableProvider) -> DataFrame:
    """Return each fuel category's share of annual state generation and year-over-year growth."""
    category = expr(f"coalesce(category, '{UNCLASSIFIED}') AS category")
    prior_year_frame = "ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    return (
        sum_generation_by_plant(
            tables, filter_measured(generating_facts(tables)), report_year(), category
        )
        .groupBy("state", "year", "category")
        .agg(total_generation())
        .repartition("state")
        .selectExpr(
            "*",
            "sum(net_generation) OVER (PARTITION BY state, year) AS total",
            f"max(net_generation) OVER (PARTITION BY state, category {prior_year_frame}) AS previous",
        )
        .select(
            "state",
            "year",
            "category",
            "net_generation",
            ratio("net_generation", "total").alias("share"),
            expr("previous AS previous_generation"),
            ratio(
                "net_generation - previous", "if(previous > 0, previous, NULL)"
            ).alias("growth"),
        )
    )


def rollup(tables: TableProvider) -> DataFrame:
    """Roll up annual generation and plant counts to every combination of location and fuel level.

    Fuels are rolled up within each plant first. Each plant then has one row per fuel group and
    belongs to one county, so plant counts are additive across locations and stay exact without a
    distinct count.
    """
    fuel_cols = [
        expr(f"coalesce({c}, '{UNCLASSIFIED}') AS {c}")
        for c in ("category", "subcategory")
    ]
    plant_totals = (
        tables["production"]
        .join(tables["fuels"], "fuel_id", "left")
        .groupBy("plant_id", report_year(), *fuel_cols)
        .agg(total_generation())
        .repartition("plant_id")
    )
    fuel_rollup = (
        _expand_hierarchy_levels(
            plant_totals, "fuel_level", category="category", subcategory="subcategory"
        )
        .groupBy("plant_id", "year", "fuel_level", "category", "subcategory")
        .agg(total_generation())
        .join(tables["plants"], "plant_id")
    )
    return (
        _expand_hierarchy_levels(
            fuel_rollup, "place_level", state="state", county="county_name"
        )
        .groupBy(
            "year",
            "place_level",
            "fuel_level",
            "state",
            "county_name",
            "category",
            "subcategory",
        )
        .agg(total_generation(), expr("count(*) AS plants"))
    )


def _expand_hierarchy_levels(
    df: DataFrame, level_col: str, **hierarchy: str
) -> DataFrame:
    """Explode each row into ``all`` plus one row per hierarchy level, nulling the finer columns.

    Unlike grouping sets, this preserves the input partitioning for the downstream aggregation.
    """
    levels_sql = ", ".join(f"'{name}'" for name in ["all", *hierarchy])
    exploded = df.selectExpr(
        "*", f"posexplode(array({levels_sql})) AS (depth, {level_col})"
    )
    masked_cols = {
        c: expr(f"if(depth > {i}, {c}, NULL)") for i, c in enumerate(hierarchy.values())
    }
    return exploded.withColumns(masked_cols)


def station_use(tables: TableProvider) -> DataFrame:
    """Return station use (gross minus net) and its share of gross, per subcategory and year.

    Only facts with a non-null net value and a positive, unclipped gross value are summed.
    """
    usable_condition = (
        "net_generation IS NOT NULL AND gross_generation > 0 "
        f"AND gross_generation != {CLIPPED_GROSS}"
    )
    return (
        generating_facts(tables)
        .selectExpr("*", f"({usable_condition}) <=> true AS usable")
        .groupBy("subcategory", report_year())
        .agg(
            expr("count_if(usable) AS usable_rows"),
            expr("count_if(NOT usable) AS unusable_rows"),
            expr("sum(gross_generation) FILTER (WHERE usable) AS gross_generation"),
            expr("sum(gross_generation - net_generation) FILTER (WHERE usable)")
            .cast(GENERATION_TOTAL_TYPE)
            .alias("own_use"),
        )
        .withColumn("own_use_share", ratio("own_use", "gross_generation"))
    )
