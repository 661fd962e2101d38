"""Backfill plant locations. A known county is never overwritten."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridledger.domain import ARRIVAL_ORDER, UNKNOWN_COUNTY
from gridledger.loads.counties import (
    prepare_new_counties,
    write_plant_locations,
    standardize_county_names,
)
from gridledger.loads.lookups import build_state_code_lookup
from gridledger.operators.groups import (
    flag_matching_groups,
    keep_last_per_group,
    latest_non_null,
)
from gridledger.operators.merging import resolve_code, update_matching
from gridledger.scratch import materialize
from gridledger.session import run_concurrently
from gridledger.sources.changes import Change, Replace
from gridledger.sources.csv_files import parse_atlas
from gridledger.sources.quarantine import build_payload_sql, quarantine
from gridledger.sources.records import parse_generator_records
from gridledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def find_unlocated_plants(plants: DataFrame) -> DataFrame:
    return plants.filter(f"county_name = '{UNKNOWN_COUNTY}'")


def resolve_counties_from_atlas(
    plants: DataFrame, atlas: DataFrame, facets: DataFrame
) -> DataFrame:
    """Look up plants with an unknown county in the atlas and return them with an ``outcome``.

    A ``fixed`` plant takes the county and state of its first atlas row, even if the state differs.
    The other outcomes are ``not_listed``, ``incomplete`` (a row lacks a value) and ``unknown_state``.
    """
    atlas_locations = (
        parse_atlas(atlas, "county", "state_name")
        .groupBy("plant_id")
        .agg(
            expr("bool_and(county IS NOT NULL AND state_name IS NOT NULL) AS complete"),
            expr("min_by(county, line_no) AS atlas_county"),
            expr("min_by(state_name, line_no) AS state_name"),
        )
    )
    outcome_sql = """CASE
        WHEN complete IS NULL THEN 'not_listed'
        WHEN NOT complete THEN 'incomplete'
        WHEN atlas_state IS NULL THEN 'unknown_state'
        ELSE 'fixed' END"""
    joined = find_unlocated_plants(plants).join(atlas_locations, "plant_id", "left")
    return (
        resolve_code(
            joined, "state_name", build_state_code_lookup(facets, "atlas_state")
        )
        .withColumn("outcome", expr(outcome_sql))
        .withColumns(
            {
                "state": expr("if(outcome = 'fixed', atlas_state, state)"),
                "county_name": expr("if(outcome = 'fixed', atlas_county, county_name)"),
            }
        )
        .select(*plants.columns, "outcome")
    )


def resolve_counties_from_feed(plants: DataFrame, feed: DataFrame) -> DataFrame:
    """Return unlocated plants that the feed resolves, with the latest county and its ``source_month``."""
    records = parse_generator_records(feed).filter("state IS NOT NULL")
    latest_counties = latest_non_null(
        records, ["plant_id"], "report_month", "county", ARRIVAL_ORDER
    ).selectExpr(
        "plant_id",
        "upper(state) AS state",
        "county AS county_name",
        "report_month AS source_month",
    )
    return (
        find_unlocated_plants(plants)
        .drop("state", "county_name")
        .join(latest_counties, "plant_id")
    )


def _update_plant_locations(warehouse: Warehouse, updates: DataFrame) -> None:
    write_plant_locations(warehouse, updates)
    log_unlocated_count(warehouse)


def log_unlocated_count(warehouse: Warehouse) -> None:
    if log.isEnabledFor(logging.INFO):
        unlocated_count = find_unlocated_plants(warehouse["plants"]).count()
        log.info("%d plants are left without a county", unlocated_count)


def backfill_counties_from_atlas(
    warehouse: Warehouse, atlas: DataFrame, facets: DataFrame
) -> DataFrame:
    """Backfill unknown counties from the atlas and log how many plants still lack one.

    Returns ``(plant_id, outcome)`` for each plant looked up; see :func:`resolve_counties_from_atlas`.
    """
    outcomes = materialize(
        resolve_counties_from_atlas(warehouse["plants"], atlas, facets)
    )
    _update_plant_locations(warehouse, outcomes.filter("outcome = 'fixed'"))
    return outcomes.select("plant_id", "outcome")


def backfill_counties_from_feed(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Backfill unknown counties with the latest one reported by each plant's generators.

    Returns ``(plant_id, source_month)`` for the updated plants.
    """
    updates = materialize(resolve_counties_from_feed(warehouse["plants"], feed))
    _update_plant_locations(warehouse, updates)
    return updates.select("plant_id", "source_month")


def _extract_coordinates(
    atlas: DataFrame, implausible: DataFrame | None = None
) -> tuple[DataFrame, Change]:
    """Return coordinates from each plant's last valid row, even if null, and the quarantine change."""
    parsed = parse_atlas(
        atlas.selectExpr("*", "struct(*) AS line"), "latitude", "longitude"
    )
    implausible_rows = atlas.limit(0) if implausible is None else implausible
    validated = flag_matching_groups(
        parsed, implausible_rows, ["line_no"], "implausible"
    ).selectExpr(
        "*",
        """CASE WHEN plant_id IS NULL THEN 'no_key' WHEN unreadable THEN 'bad_coordinate'
            WHEN implausible THEN 'implausible_coordinate' END AS reason""",
    )
    latest_valid = keep_last_per_group(
        validated.filter("reason IS NULL"), ["plant_id"], ["line_no"]
    )
    rejected = validated.filter("reason IS NOT NULL").selectExpr(
        "'plant_atlas' AS source",
        "line_no AS seq",
        "plant_id",
        "reason",
        f"{build_payload_sql(['line.*'])} AS payload",
    )
    return latest_valid.select("plant_id", "latitude", "longitude"), quarantine(
        rejected
    )


def attach_coordinates(
    warehouse: Warehouse, atlas: DataFrame, implausible: DataFrame | None = None
) -> DataFrame:
    """Update plant coordinates from the atlas and quarantine malformed rows.

    Rows whose ``line_no`` appears in ``implausible`` are also quarantined. Returns the plants
    with a ``matched`` flag.
    """
    coordinates, quarantine_change = _extract_coordinates(atlas, implausible)
    plants = update_matching(warehouse["plants"], coordinates, ["plant_id"])
    warehouse.commit(Replace("plants", plants), quarantine_change)
    return plants


def prepare_atlas_changes(
    warehouse: Warehouse, atlas: DataFrame, facets: DataFrame
) -> list[Change]:
    """Build the changes that apply atlas counties and coordinates in a single write to ``plants``."""
    plants = warehouse["plants"]
    county_updates, (coordinates, quarantine_change) = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            resolve_counties_from_atlas(plants, atlas, facets).filter(
                "outcome = 'fixed'"
            )
        ),
        lambda: _extract_coordinates(atlas),
    )
    counties = standardize_county_names(plants, county_updates).select(
        "plant_id", "state", "county_name"
    )
    with_counties = update_matching(plants, counties, ["plant_id"]).drop("matched")
    plants_change = Replace(
        "plants", update_matching(with_counties, coordinates, ["plant_id"])
    )
    return [
        plants_change,
        quarantine_change,
        prepare_new_counties(warehouse, county_updates, "plant_id"),
    ]


def repair_plant_locations(
    warehouse: Warehouse, atlas: DataFrame, feed: DataFrame, facets: DataFrame
) -> DataFrame:
    """Backfill counties from the atlas, falling back to the feed, then update coordinates.

    Returns every plant with its ``county_source``: ``stored``, ``atlas``, ``feed`` or ``none``.
    """
    atlas_outcomes = backfill_counties_from_atlas(warehouse, atlas, facets)
    feed_updates = backfill_counties_from_feed(warehouse, feed)
    attach_coordinates(warehouse, atlas)
    source_sql = """CASE
        WHEN outcome IS NULL THEN 'stored'
        WHEN source_month IS NOT NULL THEN 'feed'
        WHEN outcome = 'fixed' THEN 'atlas'
        ELSE 'none' END"""
    plants = warehouse["plants"]
    joined = plants.join(atlas_outcomes, "plant_id", "left").join(
        feed_updates, "plant_id", "left"
    )
    return joined.selectExpr(*plants.columns, f"{source_sql} AS county_source")
