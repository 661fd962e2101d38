"""Exploratory queries over the raw feeds and plant atlas in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gridledger.domain import ARRIVAL_ORDER, GENERATOR_KEY, CHRONOLOGICAL_ORDER
from gridledger.functions.parsing import parse_decimal, parse_month
from gridledger.functions.text import fold_case_and_accents, match_text
from gridledger.loads.lookups import build_facet_lookup
from gridledger.loads.screening import with_fuel_ids
from gridledger.operators import clashes, groups, merging, numbering
from gridledger.operators.runs import collapse_runs
from gridledger.schemas import CAPACITY_TYPE
from gridledger.sources.csv_files import parse_atlas
from gridledger.sources.folder import DataFolder
from gridledger.sources.records import (
    get_arrival_order_columns,
    drop_subtotals,
    parse_generator_snapshots,
)

_LISTING_COLUMNS = ["line_no", "plant_id", "plant_name"]


def fuel_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production feed without subtotal rows."""
    return drop_subtotals(DataFolder(spark, data_dir)["production_feed"])


def resolved_production_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each generation record's fuel and state codes; unknown codes resolve to null."""
    tables = DataFolder(spark, data_dir)
    records = with_fuel_ids(tables["production_feed"], tables["fuels"])
    state_lookup = build_facet_lookup(tables["facet_values"], "state", "listed_state")
    resolved_records = merging.resolve_code(records, "state", state_lookup)
    return resolved_records.select(
        "seq", "fuel_code", "fuel_id", "state", "listed_state"
    )


def first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first generation record per plant, by arrival order."""
    feed = DataFolder(spark, data_dir)["production_feed"]
    return groups.keep_first_per_group(
        feed, ["plant_id"], get_arrival_order_columns(feed)
    )


def last_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last generation record per plant, by arrival order."""
    feed = DataFolder(spark, data_dir)["production_feed"]
    return groups.keep_last_per_group(
        feed, ["plant_id"], get_arrival_order_columns(feed)
    )


def record_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each plant's generation records in period order, for offset pagination."""
    feed = DataFolder(spark, data_dir)["production_feed"]
    records = feed.select(
        "plant_id", "period", *get_arrival_order_columns(feed)
    ).distinct()
    return numbering.paginate_per_key(
        records, ["plant_id"], ["period", *get_arrival_order_columns(feed)]
    )


def deliveries_of_both_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the generator and production feeds into one delivery log, keeping duplicates."""
    tables = DataFolder(spark, data_dir)
    return merging.union_all_by_name(
        tables[f"{feed_name}_feed"].selectExpr(
            f"'{feed_name}' AS feed", "seq", "plant_id", "period"
        )
        for feed_name in ("generator", "production")
    )


def period_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw period in the production feed with its count and parsed month."""
    by_period = DataFolder(spark, data_dir)["production_feed"].groupBy("period")
    counts = by_period.agg(expr("count(*) AS records"))
    return counts.withColumn("report_month", parse_month("period"))


def capacity_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw nameplate capacity in the feed with its count and parsed value."""
    by_raw_capacity = DataFolder(spark, data_dir)["generator_feed"].groupBy(
        expr("nameplate_mw AS written")
    )
    counts = by_raw_capacity.agg(expr("count(*) AS records"))
    return counts.withColumn("nameplate_mw", parse_decimal("written", CAPACITY_TYPE))


def ownership_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each generator's snapshots into ownership intervals."""
    snapshots = parse_generator_snapshots(DataFolder(spark, data_dir)["generator_feed"])
    runs = collapse_runs(snapshots, GENERATOR_KEY, ["entity_id"], ARRIVAL_ORDER)
    return runs.drop("run_no", "is_latest")


def latest_reported_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each generator's latest non-null balancing authority, if any."""
    snapshots = parse_generator_snapshots(DataFolder(spark, data_dir)["generator_feed"])
    latest_authorities = groups.latest_non_null(
        snapshots, GENERATOR_KEY, "report_month", "ba_code", ARRIVAL_ORDER
    )
    return latest_authorities.select(*GENERATOR_KEY, "report_month", "ba_code")


def snapshots_with_first_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot with the name and location from its plant's earliest snapshot.

    These are the values that the warehouse stores for the plant.
    """
    snapshots = parse_generator_snapshots(DataFolder(spark, data_dir)["generator_feed"])
    plant_columns = ["plant_name", "state", "county"]
    updated_snapshots = groups.propagate_first_values(
        snapshots, ["plant_id"], CHRONOLOGICAL_ORDER, plant_columns
    )
    return updated_snapshots.select(
        "seq", *GENERATOR_KEY, "report_month", *plant_columns
    )


def provisional_owner_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign unused surrogate keys, in arrival order, to owner names not yet in the warehouse."""
    tables = DataFolder(spark, data_dir)
    feed = tables["generator_feed"]
    existing_owners = tables["entities"]
    owner_names = groups.min_order_per_group(
        feed, ["entity_name"], get_arrival_order_columns(feed)
    )
    new_owners = owner_names.filter("entity_name IS NOT NULL").join(
        existing_owners, "entity_name", "anti"
    )
    used_ids = existing_owners.select("entity_id").union(feed.select("entity_id"))
    return numbering.assign_surrogate_keys(
        used_ids, new_owners, "entity_id", get_arrival_order_columns(feed)
    )


def complete_atlas_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the atlas rows of plants that have a county and a state on every row."""
    listings = parse_atlas(DataFolder(spark, data_dir)["plant_atlas"]).filter(
        "plant_id IS NOT NULL"
    )
    complete_listings = groups.keep_complete_groups(
        listings, ["plant_id"], ["county", "state_name"]
    )
    return complete_listings.select("line_no", "plant_id", "county", "state_name")


def _get_atlas_listings(tables: DataFolder) -> DataFrame:
    return (
        parse_atlas(tables["plant_atlas"])
        .filter("plant_id IS NOT NULL")
        .select(*_LISTING_COLUMNS)
    )


def atlas_only_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first atlas row for each plant that is not in the warehouse."""
    tables = DataFolder(spark, data_dir)
    new_plants = merging.find_rows_to_insert(
        tables["plants"], _get_atlas_listings(tables), ["plant_id"], ["line_no"]
    )
    return new_plants.select(*_LISTING_COLUMNS)


def unmistakably_new_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return atlas plants whose id and name are both new, ruling out renumbered existing plants."""
    tables = DataFolder(spark, data_dir)
    name_key = {"name_key": fold_case_and_accents("plant_name")}
    existing_plants = tables["plants"].withColumns(name_key)
    listings = _get_atlas_listings(tables).withColumns(name_key)
    new_plants = clashes.resolve_unique_conflicts(
        existing_plants, listings, ["plant_id", "name_key"], ["line_no"]
    )
    return new_plants.select(*_LISTING_COLUMNS)


def atlas_name_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether atlas names match those of existing plants, ignoring case and accents."""
    tables = DataFolder(spark, data_dir)
    existing_plants = tables["plants"].selectExpr(
        "plant_id", "plant_name AS stored_name"
    )
    names_match = match_text("plant_name", "stored_name").alias("agrees")
    return (
        _get_atlas_listings(tables)
        .join(existing_plants, "plant_id")
        .select(*_LISTING_COLUMNS, "stored_name", names_match)
    )
