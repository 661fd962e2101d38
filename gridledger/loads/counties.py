"""Load counties. Names are matched within a state, ignoring case and accents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from gridledger.domain import UNKNOWN_COUNTY
from gridledger.functions.text import fold_case_and_accents
from gridledger.operators.groups import min_order_per_group, join_group_values
from gridledger.operators.numbering import build_new_lookup_entries
from gridledger.sources.changes import Append, Change, Upsert
from gridledger.sources.records import get_arrival_order_columns
from gridledger.sources.warehouse import Warehouse

COUNTY_KEY = ["state", "county_key"]


def with_county_key(rows: DataFrame) -> DataFrame:
    return rows.withColumn("county_key", fold_case_and_accents("county_name"))


def _get_first_county_spellings(
    plants: DataFrame, incoming: DataFrame, *order_by: str
) -> DataFrame:
    """Return each county's first spelling, from stored plants in id order, then ``incoming``."""
    stored_names = plants.selectExpr(
        "state", "county_name", "false is_new", "array(plant_id) position"
    )
    incoming_names = incoming.selectExpr(
        "state", "county_name", "true", f"array({', '.join(order_by)})"
    )
    first_spelling = expr("min(struct(is_new, position, county_name)) AS first")
    counties = (
        with_county_key(stored_names.union(incoming_names))
        .groupBy(*COUNTY_KEY)
        .agg(first_spelling)
    )
    return counties.select(*COUNTY_KEY, "first.*")


def prepare_new_counties(
    warehouse: Warehouse, incoming: DataFrame, *order_by: str
) -> Change:
    """Assign ids, in first-seen order, to new counties from stored plants and ``incoming``.

    Every job that sets plant locations calls this, so stored plants are only scanned when the
    ``counties`` table does not exist yet.
    """
    stored_counties = with_county_key(warehouse["counties"])
    normalized_state = {"state": expr("upper(state)")}
    plants = warehouse["plants"].filter(lit(not warehouse.has_table("counties")))
    spellings = _get_first_county_spellings(
        plants.withColumns(normalized_state),
        incoming.withColumns(normalized_state),
        *order_by,
    )
    new_counties = build_new_lookup_entries(
        stored_counties, spellings, COUNTY_KEY, "county_id", ["is_new", "position"]
    )
    return Append("counties", new_counties)


def standardize_county_names(plants: DataFrame, changed_plants: DataFrame) -> DataFrame:
    """Return ``changed_plants`` with each county's stored spelling, or its first one if new."""
    spellings = _get_first_county_spellings(plants, changed_plants, "plant_id").select(
        *COUNTY_KEY, "county_name"
    )
    return join_group_values(
        with_county_key(changed_plants).drop("county_name"), spellings, COUNTY_KEY
    )


def write_plant_locations(warehouse: Warehouse, changed_plants: DataFrame) -> None:
    """Upsert the full rows of plants newly assigned to a county, and insert any new counties."""
    standardized = standardize_county_names(warehouse["plants"], changed_plants)
    warehouse.commit(
        Upsert("plants", standardized),
        prepare_new_counties(warehouse, changed_plants, "plant_id"),
    )


def ensure_counties(warehouse: Warehouse, feed: DataFrame) -> None:
    """Insert missing counties referenced by stored plants or generator records. Ids are stable."""
    county_records = feed.filter("state IS NOT NULL").selectExpr(
        "*", f"coalesce(county, '{UNKNOWN_COUNTY}') AS county_name"
    )
    first_occurrences = min_order_per_group(
        county_records, ["state", "county_name"], get_arrival_order_columns(feed)
    )
    warehouse.commit(
        prepare_new_counties(
            warehouse, first_occurrences, *get_arrival_order_columns(feed)
        )
    )
