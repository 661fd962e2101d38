"""Publish the fourteen standard reports as one batch."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridledger.domain import REPORT_DATE, REPORT_FUEL, REPORT_LIMIT, REPORT_YEAR
from gridledger.operators.merging import union_all_by_name
from gridledger.plans import capacity, generation, owners, plants
from gridledger.plans.selections import total_generation
from gridledger.quality.facts import unit_audit
from gridledger.schemas import TableProvider
from gridledger.scratch import materialize_all, scratch_scope
from gridledger.sources.extracts import Extracts


def _preaggregate_facts(tables: TableProvider) -> list[TableProvider]:
    """Return two table providers with pre-aggregated facts: by plant and year, and by month.

    Re-aggregating the sums is exact, so eight reports can read these instead of the fact table.
    """
    facts = tables["production"]
    year_start = expr("trunc(report_month, 'year') AS report_month")
    aggregates = materialize_all(
        facts.groupBy("plant_id", year_start, "fuel_id").agg(total_generation()),
        facts.groupBy("report_month", "fuel_id", "net_units", "gross_units").agg(
            total_generation(), expr("count(*) AS facts")
        ),
    )
    dimensions = {name: tables[name] for name in ("plants", "fuels")}
    return [dimensions | {"production": aggregate} for aggregate in aggregates]


def publish_reports(
    tables: TableProvider,
    extracts: Extracts,
    year: int = REPORT_YEAR,
    as_of: date = REPORT_DATE,
    fuel_code: str = REPORT_FUEL,
    limit: int = REPORT_LIMIT,
) -> DataFrame:
    """Publish a new version of the standard reports, then read them back and return row counts."""
    with scratch_scope(extracts.spark):
        annual_tables, monthly_tables = _preaggregate_facts(tables)
        reports = {
            "monthly_plant_detail": partial(plants.monthly_detail, tables),
            "state_fuel_matrix": partial(
                generation.state_fuel_matrix, annual_tables, year
            ),
            "primary_fuel_by_state": partial(
                generation.primary_fuel_by_state, annual_tables, year
            ),
            "generation_by_state": partial(generation.by_state, annual_tables, year),
            "generation_by_county": partial(generation.by_county, annual_tables, year),
            "generation_by_state_subcategory": partial(
                generation.by_state_subcategory, annual_tables
            ),
            "monthly_generation_by_subcategory": partial(
                generation.monthly_by_subcategory, monthly_tables
            ),
            "annual_generation_by_subcategory": partial(
                generation.annual_by_subcategory, monthly_tables
            ),
            "plants_using_fuel": partial(plants.using_fuel, tables, fuel_code),
            "top_plants_by_capacity": partial(
                capacity.top_plants, tables, as_of, limit
            ),
            "capacity_by_entity": partial(owners.capacity_by_entity, tables, as_of),
            "capacity_by_subcategory": partial(capacity.by_subcategory, tables, as_of),
            "generators_by_start_year": partial(
                capacity.generators_by_start_year, tables
            ),
            "unit_audit": partial(unit_audit, monthly_tables, "facts"),
        }
        extracts.publish(reports)
    return union_all_by_name(
        extracts[name].selectExpr(f"'{name}' AS report", "count(*) AS row_count")
        for name in reports
    )
