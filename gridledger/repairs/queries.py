"""Dry runs that preview each repair on the stored tables in a data directory.

Each repair runs in full but writes to a scratch warehouse, leaving the directory unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from gridledger.domain import FACT_KEY
from gridledger.repairs import (
    gross,
    links,
    locations,
    overhaul,
    overlaps,
    spellings,
    units,
)
from gridledger.scratch import materialize, new_scratch_path
from gridledger.sources.csv_files import write_csv
from gridledger.sources.folder import DataFolder, prepare_dry_run

_LOCATION_COLUMNS = ["plant_id", "state", "county_name"]


def unlocated_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plants whose county is unknown."""
    return locations.find_unlocated_plants(DataFolder(spark, data_dir)["plants"])


def backfill_counties_from_atlas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unlocated plant's location and lookup outcome after the atlas backfill."""
    inputs, warehouse = prepare_dry_run(spark, data_dir)
    atlas = inputs["plant_atlas"]
    facets = inputs["facet_values"]
    outcomes = locations.backfill_counties_from_atlas(warehouse, atlas, facets)
    return warehouse["plants"].select(*_LOCATION_COLUMNS).join(outcomes, "plant_id")


def backfill_counties_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unlocated plant's location and source month after the generator feed backfill."""
    inputs, warehouse = prepare_dry_run(spark, data_dir)
    unlocated = locations.find_unlocated_plants(warehouse["plants"])
    source_months = locations.backfill_counties_from_feed(
        warehouse, inputs["generator_feed"]
    )
    target_plants = (
        warehouse["plants"]
        .select(*_LOCATION_COLUMNS)
        .join(unlocated, "plant_id", "semi")
    )
    return target_plants.join(source_months, "plant_id", "left")


def attach_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant's coordinates after updating them from the atlas."""
    inputs, warehouse = prepare_dry_run(spark, data_dir)
    plants = locations.attach_coordinates(warehouse, inputs["plant_atlas"])
    return plants.select("plant_id", "latitude", "longitude", "matched")


def repair_plant_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant's location and county source after all three location repairs."""
    inputs, warehouse = prepare_dry_run(spark, data_dir)
    atlas = inputs["plant_atlas"]
    feed = inputs["generator_feed"]
    facets = inputs["facet_values"]
    return locations.repair_plant_locations(warehouse, atlas, feed, facets).drop(
        "plant_name"
    )


def clipped_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plants with a clipped gross generation value."""
    return gross.find_clipped_plants(DataFolder(spark, data_dir)["production"])


def restate_gross_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clipped plants' facts with gross generation before and after restatement."""
    inputs, warehouse = prepare_dry_run(spark, data_dir)
    facts = gross.restate_gross_generation(warehouse, inputs["production_feed"])
    return facts.select(
        *FACT_KEY, "net_generation", "old_gross", "gross_generation", "restated"
    )


def compact_status_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status intervals after merging overlapping or adjacent ones, with conflicts flagged."""
    _, warehouse = prepare_dry_run(spark, data_dir)
    return overlaps.compact_status_intervals(warehouse)


def unify_county_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plants whose county name is corrected from a rare spelling to the common one."""
    inputs, warehouse = prepare_dry_run(spark, data_dir)
    corrected = spellings.unify_county_spellings(warehouse, inputs["generator_feed"])
    return corrected.select(*_LOCATION_COLUMNS, "old_county")


def convert_generation_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """The facts that were not in megawatt hours, converted."""
    _, warehouse = prepare_dry_run(spark, data_dir)
    return units.convert_units(warehouse)


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each plant after all routine repairs, including its number of changed facts."""
    inputs, warehouse = prepare_dry_run(spark, data_dir)
    overhaul.repair_warehouse(warehouse, inputs)
    return overhaul.summarize_plant_repairs(inputs, warehouse)


def link_atlas_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return atlas rows with no known plant id and their unique match by name and state, if any."""
    tables = DataFolder(spark, data_dir)
    atlas = tables["plant_atlas"]
    matches = materialize(
        links.match_atlas_to_plants(atlas, tables["plants"], tables["facet_values"])
    )
    write_csv(
        links.fill_atlas_plant_ids(atlas, matches),
        new_scratch_path(spark, "plant_atlas"),
    )
    return matches
