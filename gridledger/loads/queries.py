"""Dry runs of each load against a data folder's inputs and stored tables.

Each load runs in full but writes to a scratch warehouse, leaving the data folder unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gridledger.domain import FACT_KEY, GENERATOR_KEY
from gridledger.loads import (
    build,
    counties,
    history,
    inventory,
    lookups,
    owners,
    plants,
    production,
    refresh,
    relational,
    retrial,
    screening,
    taxonomy,
)
from gridledger.operators.groups import flag_matching_groups
from gridledger.operators.merging import union_all_by_name
from gridledger.scratch import materialize, new_scratch_path
from gridledger.sources.changes import Insert
from gridledger.sources.csv_files import read_taxonomy_csv, write_csv
from gridledger.sources.extracts import Extracts
from gridledger.sources.folder import (
    DataFolder,
    create_scratch_warehouse,
    prepare_dry_run,
)
from gridledger.sources.records import MEASURE_COLUMNS, drop_subtotals
from gridledger.sources.responses import extract_list_entries, extract_listed_plants
from gridledger.sources.warehouse import Warehouse

# Column headers of a taxonomy file exported for editing.
_TAXONOMY_HEADER = {
    "fuel_id": "id",
    "fuel_code": "code",
    "fuel_description": "name",
    "category": "Category",
    "subcategory": "Subcategory",
}


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from raw inputs only and return each plant with its row counts."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    build.build_warehouse(warehouse, DataFolder(spark, data_dir))
    plant_counts = warehouse["plants"].join(
        build.count_rows_per_plant(warehouse), "plant_id", "left"
    )
    return plant_counts.fillna(
        0, ["generators", "intervals", "facts", "classified_facts"]
    )


def refresh_warehouse(
    spark: SparkSession, data_dir: str, by: taxonomy.FuelMatchKey = "id"
) -> DataFrame:
    """Refresh from the folder's inputs and return changed row counts per plant, owner and fuel."""
    inputs, warehouse = prepare_dry_run(spark, data_dir)
    return refresh.summarize_changes(refresh.refresh_warehouse(warehouse, inputs, by))


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored tables to a warehouse, reopen it and return row counts and control totals."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    build.create_warehouse(warehouse, DataFolder(spark, data_dir))
    return build.summarize_tables(Warehouse(spark, warehouse.root))


def load_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all six lookup tables from the code lists and return their entries."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    lookups.load_lookups(warehouse, DataFolder(spark, data_dir)["facet_values"])
    return union_all_by_name(
        lookups.get_lookup_rows(warehouse, table).selectExpr(
            f"'{facet}' AS facet", "code", "description", "lookup_id"
        )
        for table, facet in lookups.LOOKUP_FACETS.items()
    )


def usable_facet_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code list and plant list entries that have the fields a lookup requires."""
    inputs = DataFolder(spark, data_dir)
    sources = [inputs["facet_values"], extract_list_entries(inputs["feed_responses"])]
    entries = union_all_by_name(
        df.select("facet", "code", "description") for df in sources
    )
    return lookups.clean_facets(entries)


def merge_fuel_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fuels after adding those listed only by the production feed."""
    inputs, warehouse = prepare_dry_run(spark, data_dir)
    lookups.merge_fuel_lists(warehouse, inputs["facet_values"])
    return warehouse.flag_appended("fuels")


def load_fuel_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fuel's subcategory and category after loading the taxonomy."""
    inputs, warehouse = prepare_dry_run(spark, data_dir)
    fuels = taxonomy.load_fuel_hierarchy(warehouse, inputs["fuel_taxonomy"])
    return fuels.select("fuel_id", "fuel_code", "subcategory", "category", "listed")


def reclassify_fuels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the taxonomy as CSV by fuel id and return yearly generation by old and new labels."""
    inputs, warehouse = prepare_dry_run(spark, data_dir)
    path = new_scratch_path(spark, "taxonomy")
    taxonomy_rows = inputs["fuel_taxonomy"].orderBy("line_no")
    write_csv(taxonomy_rows.drop("line_no").withColumnsRenamed(_TAXONOMY_HEADER), path)
    taxonomy.load_fuel_hierarchy(warehouse, read_taxonomy_csv(spark, path), by="id")
    return taxonomy.summarize_reclassified_generation(
        inputs["production"], inputs["fuels"], warehouse["fuels"]
    )


def normalise_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and orphan row counts for the fourteen normalized tables."""
    tables = DataFolder(spark, data_dir)
    output = Extracts(spark, new_scratch_path(spark, "normalized"))
    return relational.normalise_warehouse(tables, tables["facet_values"], output)


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's outcome and record count."""
    inputs, warehouse = prepare_dry_run(spark, data_dir)
    screening.log_responses(warehouse, inputs["feed_responses"])
    return warehouse["response_log"]


def reject_generator_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected generator records with their rejection reasons."""
    inputs, warehouse = prepare_dry_run(spark, data_dir)
    screening.validate_generator_feed(
        warehouse, inputs["generator_feed"], inputs["facet_values"]
    )
    return warehouse["quarantine"].select("seq", "plant_id", "reason")


def reject_production_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected generation records with their rejection reasons and invalid values."""
    inputs, warehouse = prepare_dry_run(spark, data_dir)
    lookups.merge_fuel_lists(warehouse, inputs["facet_values"])
    screening.screen_production_feed(warehouse, inputs["production_feed"])
    return warehouse["quarantine"].select("seq", "plant_id", "reason", "bad_value")


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected generation record's replay outcome after adding the feed's fuels."""
    inputs, warehouse = prepare_dry_run(spark, data_dir)
    production.load_production_records(warehouse, inputs["production_feed"])
    lookups.merge_fuel_lists(warehouse, inputs["facet_values"])
    outcomes = retrial.replay_quarantine(warehouse)
    outcome_columns = ["seq", "plant_id", "first_reason", "outcome", "reason"]
    inserted = outcomes.filter("outcome = 'inserted'").join(
        warehouse["production"], FACT_KEY
    )
    return inserted.select(
        *outcome_columns, "report_month", "fuel_id", *MEASURE_COLUMNS
    ).unionByName(
        outcomes.filter("outcome != 'inserted'").select(*outcome_columns),
        allowMissingColumns=True,
    )


def pending_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed plants not yet loaded from each feed."""
    tables = DataFolder(spark, data_dir)
    return plants.pending_plants(
        tables, extract_listed_plants(tables["feed_responses"])
    )


def ensure_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every county with its id, flagging those found only in the generator feed."""
    inputs, warehouse = prepare_dry_run(spark, data_dir)
    counties.ensure_counties(warehouse, inputs["generator_feed"])
    stored_plants = warehouse["plants"].withColumn("state", expr("upper(state)"))
    keyed_tables = map(counties.with_county_key, (warehouse["counties"], stored_plants))
    flagged = flag_matching_groups(*keyed_tables, counties.COUNTY_KEY, "has_plant")
    return flagged.selectExpr(
        "state", "county_name", "county_id", "NOT has_plant AS is_new"
    )


def upsert_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert plants from the generator feed and return every plant with the action taken."""
    inputs, warehouse = prepare_dry_run(spark, data_dir)
    actions = plants.upsert_plants(warehouse, inputs["generator_feed"])
    merged = (
        warehouse["plants"]
        .drop("latitude", "longitude")
        .join(actions, "plant_id", "left")
    )
    return merged.fillna({"action": "kept"})


def add_production_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add and return the plants found only in the production feed."""
    inputs, warehouse = prepare_dry_run(spark, data_dir)
    plants.add_production_plants(
        warehouse, inputs["production_feed"], inputs["feed_responses"]
    )
    new_plants = warehouse.flag_appended("plants").filter("is_new")
    return new_plants.select("plant_id", "plant_name", "state", "county_name")


def load_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all owners after adding those from the generator feed."""
    inputs, warehouse = prepare_dry_run(spark, data_dir)
    owners.load_entities(warehouse, inputs["generator_feed"])
    return warehouse.flag_appended("entities").drop("sector_name")


def load_entities_unique_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's new owners and whether each is accepted under a unique name constraint."""
    inputs, warehouse = prepare_dry_run(spark, data_dir)
    outcomes = owners.load_entities_unique_names(warehouse, inputs["generator_feed"])
    return outcomes.select("entity_id", "entity_name", "plant_id", "accepted")


def _get_first_accepted_snapshots(inputs: DataFolder) -> DataFrame:
    validated = screening.validate_generator_records(
        inputs["generator_feed"], inputs["facet_values"], inputs["fuels"]
    )
    return materialize(owners.get_first_snapshots(screening.filter_accepted(validated)))


def generator_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved balancing authority for each generator in the flattened feed."""
    inputs = DataFolder(spark, data_dir)
    first_snapshots = _get_first_accepted_snapshots(inputs)
    resolved = inventory.resolve_authority(first_snapshots, inputs["facet_values"])
    return resolved.select(*GENERATOR_KEY, "ba_code")


def load_generators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all generators after adding those from the flattened feed."""
    inputs, warehouse = prepare_dry_run(spark, data_dir)
    generators = inventory.build_generator_rows(
        _get_first_accepted_snapshots(inputs), inputs["facet_values"]
    )
    warehouse.commit(Insert("generators", generators))
    return warehouse.flag_appended("generators")


def load_status_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all status intervals after replacing the history of the generators in the feed."""
    inputs, warehouse = prepare_dry_run(spark, data_dir)
    history.load_status_intervals(warehouse, inputs["generator_feed"])
    snapshots = warehouse["ingested_snapshots"]
    return flag_matching_groups(
        warehouse["status_intervals"], snapshots, GENERATOR_KEY, "from_feed"
    )


def generator_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each generator's owner, fuel and capacity."""
    inputs, warehouse = prepare_dry_run(spark, data_dir)
    history.load_generator_history(warehouse, inputs["generator_feed"])
    return warehouse["generator_history"]


def load_generator_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved responses and return all generators with their status interval counts."""
    inputs, warehouse = prepare_dry_run(spark, data_dir)
    inventory.load_generator_inventory(
        warehouse, inputs["feed_responses"], inputs["facet_values"]
    )
    grouped_intervals = warehouse["status_intervals"].groupBy(*GENERATOR_KEY)
    counts = grouped_intervals.agg(expr("count(*) AS intervals"))
    generators = warehouse.flag_appended("generators").join(
        counts, GENERATOR_KEY, "left"
    )
    return generators.fillna({"intervals": 0})


def load_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production facts after loading the saved responses."""
    inputs, warehouse = prepare_dry_run(spark, data_dir)
    production.load_production(
        warehouse, inputs["feed_responses"], inputs["facet_values"]
    )
    return warehouse.flag_appended("production").drop("year")


def resume_production_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load once, resume it and return the outcome for each plant in the feed."""
    inputs, warehouse = prepare_dry_run(spark, data_dir)
    feed = inputs["production_feed"]
    if not production.resume_production_load(warehouse, feed, max_commits=1):
        warehouse = Warehouse(spark, warehouse.root, base=warehouse.base)
        production.resume_production_load(warehouse, feed)
    facts = warehouse.flag_appended("production")
    outcomes = facts.groupBy("plant_id").agg(
        expr("if(bool_or(is_new), 'loaded', 'skipped') AS outcome"),
        expr("count(*) AS facts"),
        expr("sum(net_generation) AS net_generation"),
    )
    feed_plants = feed.select("plant_id").distinct()
    return feed_plants.join(outcomes, "plant_id", "left").fillna(
        {"outcome": "empty", "facts": 0}
    )


def sum_split_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts summed over each fuel's prime movers, alongside the first prime mover's value."""
    inputs = DataFolder(spark, data_dir)
    feed = drop_subtotals(inputs["production_feed"])
    records = screening.filter_accepted(
        screening.validate_production_records(feed, inputs["fuels"])
    )
    return production.summed_facts(records).drop("net_units", "gross_units")


def apply_production_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts inserted or updated by a newer fetch, with their previous values."""
    inputs, warehouse = prepare_dry_run(spark, data_dir)
    changes = production.apply_production_revisions(
        warehouse, inputs["production_feed"]
    )
    return changes.drop("net_units", "gross_units")
