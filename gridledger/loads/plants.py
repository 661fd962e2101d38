"""Load plants from their earliest records in the generator and production feeds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridledger.domain import CHRONOLOGICAL_ORDER, SUBTOTAL_FUEL, UNKNOWN_COUNTY
from gridledger.loads.counties import prepare_new_counties, write_plant_locations
from gridledger.operators.groups import keep_first_per_group
from gridledger.operators.merging import union_all_by_name
from gridledger.schemas import COORDINATE_TYPE, TableProvider
from gridledger.scratch import materialize, temp_table
from gridledger.sources.changes import Append, Upsert
from gridledger.sources.records import parse_generator_records, parse_production_records
from gridledger.sources.responses import extract_listed_plants
from gridledger.sources.warehouse import Warehouse

# Maps each feed to the table that holds rows for its loaded plants.
_FEED_TABLES = {"generator": "status_intervals", "production": "production"}
_LOCATABLE_CONDITION = (
    "plant_id IS NOT NULL AND report_month IS NOT NULL AND state IS NOT NULL"
)


def build_plant_upserts(plants: DataFrame, records: DataFrame) -> DataFrame:
    """Build the plant rows to upsert from typed generator records, with an ``action`` column.

    Only each plant's oldest record is used. New plants are marked ``inserted``. Stored plants with
    an unknown county are marked ``located`` if that record provides one. Stored names and
    coordinates are never overwritten.
    """
    oldest_records = keep_first_per_group(
        records.filter(_LOCATABLE_CONDITION), ["plant_id"], CHRONOLOGICAL_ORDER
    ).selectExpr(
        "plant_id",
        "plant_name",
        "state",
        f"coalesce(county, '{UNKNOWN_COUNTY}') AS county_name",
    )
    stored = plants.selectExpr(
        "plant_id",
        "plant_name AS old_name",
        "county_name AS old_county",
        "latitude",
        "longitude",
    )
    resolves_unknown_county = (
        f"old_county = '{UNKNOWN_COUNTY}' AND county_name != old_county"
    )
    return (
        oldest_records.join(stored, "plant_id", "left")
        .filter(f"old_county IS NULL OR {resolves_unknown_county}")
        .selectExpr(
            "plant_id",
            "if(old_county IS NULL, plant_name, old_name) AS plant_name",
            "upper(state) AS state",
            "county_name",
            "latitude",
            "longitude",
            "if(old_county IS NULL, 'inserted', 'located') AS action",
        )
    )


def upsert_plants(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Apply :func:`build_plant_upserts` for a generator feed and return ``(plant_id, action)``."""
    upserts = materialize(
        build_plant_upserts(warehouse["plants"], parse_generator_records(feed))
    )
    write_plant_locations(warehouse, upserts)
    return upserts.select("plant_id", "action")


def find_production_only_plants(
    plants: DataFrame, records: DataFrame, listed_plants: DataFrame
) -> DataFrame:
    """Return new plant rows for the typed generation records whose plant is not stored.

    Production records have no plant names or counties, so the name comes from ``listed_plants``
    and the county is set to unknown, in the state of the plant's oldest record. Plants with only
    subtotal records are excluded.
    """
    return (
        records.filter(_LOCATABLE_CONDITION)
        .groupBy("plant_id")
        .agg(
            expr(
                f"upper(min_by(state, struct({', '.join(CHRONOLOGICAL_ORDER)}))) AS state"
            ),
            expr(f"bool_and(fuel_code <=> '{SUBTOTAL_FUEL}') AS only_subtotals"),
        )
        .join(plants.select("plant_id"), "plant_id", "anti")
        .filter("NOT only_subtotals")
        .join(listed_plants.filter("feed = 'production'"), "plant_id", "left")
        .selectExpr(
            "plant_id",
            "plant_name",
            "state",
            f"'{UNKNOWN_COUNTY}' AS county_name",
            *(
                f"CAST(NULL AS {COORDINATE_TYPE}) AS {column}"
                for column in ("latitude", "longitude")
            ),
        )
    )


def add_production_plants(
    warehouse: Warehouse, feed: DataFrame, responses: DataFrame
) -> None:
    """Append :func:`find_production_only_plants` rows, named from plant lists in ``responses``."""
    records = parse_production_records(feed)
    listed_plants = extract_listed_plants(responses)
    new_plants = materialize(
        find_production_only_plants(warehouse["plants"], records, listed_plants)
    )
    warehouse.commit(
        Append("plants", new_plants),
        prepare_new_counties(warehouse, new_plants, "plant_id"),
    )


def backfill_plant_names(warehouse: Warehouse) -> None:
    """Backfill names for plants stored before the production feed's plant list arrived."""
    plant_names = warehouse["listed_plants"].filter(
        "feed = 'production' AND plant_name IS NOT NULL"
    )
    unnamed_plants = warehouse["plants"].filter("plant_name IS NULL").drop("plant_name")
    with temp_table(unnamed_plants.join(plant_names, "plant_id")) as backfilled:
        if not backfilled.isEmpty():
            warehouse.commit(Upsert("plants", backfilled))


def pending_plants(tables: TableProvider, listed_plants: DataFrame) -> DataFrame:
    """Return each feed's ``listed_plants`` that have no rows loaded from that feed yet."""
    loaded_plants = union_all_by_name(
        tables[table].selectExpr(f"'{feed}' AS feed", "plant_id")
        for feed, table in _FEED_TABLES.items()
    )
    return listed_plants.join(loaded_plants.distinct(), ["feed", "plant_id"], "anti")
