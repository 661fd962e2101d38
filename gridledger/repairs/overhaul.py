"""Run all routine warehouse repairs and publish the results atomically."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridledger.domain import FACT_KEY
from gridledger.quality.facts import unit_audit
from gridledger.quality.places import find_implausible_coordinates
from gridledger.repairs import gross, locations, overlaps, units
from gridledger.schemas import TableProvider
from gridledger.scratch import materialize
from gridledger.sources.records import MEASURE_COLUMNS
from gridledger.sources.warehouse import Warehouse
from gridledger.stages import run_stages_atomically

log = logging.getLogger(__name__)


def repair_warehouse(
    warehouse: Warehouse, inputs: TableProvider, run_id: str = "repair"
) -> None:
    """Repair counties, coordinates, units, clipped values and overlapping intervals, in that order.

    Each call rechecks the data, unless ``run_id`` names an unfinished run, which is resumed.
    Atlas rows located far from their plant's stored state supply a county but no coordinates.
    """

    def attach_plausible_coordinates(staging: Warehouse, atlas: DataFrame) -> None:
        implausible = materialize(
            find_implausible_coordinates(warehouse["plants"], atlas)
        )
        locations.attach_coordinates(staging, atlas, implausible)

    stages = {
        "atlas_counties": (
            locations.backfill_counties_from_atlas,
            ["plant_atlas", "facet_values"],
        ),
        "feed_counties": (locations.backfill_counties_from_feed, ["generator_feed"]),
        "coordinates": (attach_plausible_coordinates, ["plant_atlas"]),
        "units": (units.convert_units, []),
        "gross": (gross.restate_gross_generation, ["production_feed"]),
        "intervals": (overlaps.compact_status_intervals, []),
    }
    run_stages_atomically(warehouse, inputs, run_id, stages)
    locations.log_unlocated_count(warehouse)
    log.info(
        "%d facts are left in other units", unit_audit(warehouse).first().mismatches
    )


def summarize_plant_repairs(before: TableProvider, after: TableProvider) -> DataFrame:
    """Summarize each plant's location, intervals and facts after repairs, counting changed facts."""
    values_sql = f"struct({', '.join(MEASURE_COLUMNS)}, net_units, gross_units)"
    fact_totals = (
        after["production"]
        .join(
            before["production"].selectExpr(*FACT_KEY, f"{values_sql} AS old"),
            FACT_KEY,
            "left",
        )
        .groupBy("plant_id")
        .agg(
            expr("count(*) AS facts"),
            expr(f"count_if(NOT {values_sql} <=> old) AS changed_facts"),
            *(expr(f"sum({measure}) AS {measure}") for measure in MEASURE_COLUMNS),
        )
    )
    interval_counts = (
        after["status_intervals"].groupBy("plant_id").agg(expr("count(*) AS intervals"))
    )
    plants = (
        after["plants"].drop("plant_name").join(interval_counts, "plant_id", "left")
    )
    return plants.join(fact_totals, "plant_id", "left").fillna(
        0, ["intervals", "facts", "changed_facts"]
    )
