"""Entry points that run the data quality checks on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gridledger.loads import lookups
from gridledger.quality import constraints, facts, feeds, fetches, places
from gridledger.sources.folder import DataFolder, create_scratch_warehouse


def unit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many facts are not in megawatt hours."""
    return facts.unit_audit(DataFolder(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find month ranges missing from each plant's reporting history."""
    return facts.find_reporting_gaps(DataFolder(spark, data_dir))


def generation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly generation outliers that are likely data entry errors."""
    return facts.find_outliers(DataFolder(spark, data_dir))


def generation_without_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plant-months with generation but no available generator."""
    return facts.find_generation_without_capacity(DataFolder(spark, data_dir))


def missing_data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing plant and generator data by state."""
    return places.profile_missing_data(DataFolder(spark, data_dir))


def infer_county_from_neighbour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest missing counties from the nearest plant with a known county."""
    return places.infer_counties_from_neighbours(DataFolder(spark, data_dir)["plants"])


def location_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find atlas rows that conflict with a plant's stored state or county."""
    tables = DataFolder(spark, data_dir)
    atlas = tables["plant_atlas"]
    facets = tables["facet_values"]
    return places.find_location_conflicts(tables["plants"], atlas, facets)


def implausible_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find atlas rows that place a plant far outside its state, e.g. due to swapped coordinates."""
    tables = DataFolder(spark, data_dir)
    return places.find_implausible_coordinates(tables["plants"], tables["plant_atlas"])


def county_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county name variant with its proposed canonical spelling."""
    tables = DataFolder(spark, data_dir)
    return places.cluster_county_spellings(tables["plants"], tables["generator_feed"])


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each unique key, foreign key and length constraint in the stored tables."""
    tables = DataFolder(spark, data_dir)
    return constraints.count_violations(tables, tables["facet_values"])


def check_lookup_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lookup values, fuel labels and units that exceed the relational column length limits."""
    folder = DataFolder(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, data_dir)
    lookups.load_lookups(warehouse, folder["facet_values"])
    tables = {name: warehouse[name] for name in lookups.LOOKUP_FACETS}
    fuels = folder["fuels"].union(
        lookups.find_production_only_fuels(folder, folder["facet_values"])
    )
    return constraints.profile_text_lengths(
        tables | {"fuels": fuels, "production": folder["production"]}
    )


def constraint_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the duplicate keys, orphaned foreign keys and overlong strings that violate each rule."""
    tables = DataFolder(spark, data_dir)
    return constraints.find_violating_values(tables, tables["facet_values"])


def reconcile_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find production feed subtotals that do not match their detail records."""
    return feeds.reconcile_subtotals(DataFolder(spark, data_dir)["production_feed"])


def page_production_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each plant's production records and return one row per page."""
    return feeds.pages(DataFolder(spark, data_dir)["production_feed"])


def approx_heavy_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter plants that account for a large share of the production feed's rows."""
    return feeds.find_heavy_hitter_plants(
        DataFolder(spark, data_dir)["production_feed"]
    )


def generation_above_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plant-months where generation exceeds available capacity."""
    return facts.find_generation_above_capacity(DataFolder(spark, data_dir))


def refusal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records a load would reject, by feed and reason."""
    return feeds.summarize_rejections(DataFolder(spark, data_dir))


def incomplete_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plants that need to be refetched from the API."""
    tables = DataFolder(spark, data_dir)
    return fetches.find_incomplete_fetches(
        tables["feed_responses"], tables["fetch_log"]
    )
