"""Quality checks for incorrect or missing plant location data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from gridledger.domain import GENERATOR_KEY, UNKNOWN_AUTHORITY, UNKNOWN_COUNTY
from gridledger.functions.text import fold_case_and_accents, match_text
from gridledger.loads.lookups import build_state_code_lookup
from gridledger.operators.components import connected_components
from gridledger.operators.groups import join_group_values, keep_first_per_group
from gridledger.operators.merging import resolve_code
from gridledger.operators.nearest import find_nearest_site
from gridledger.operators.spelling import build_single_edit_edges
from gridledger.schemas import TableProvider
from gridledger.scratch import materialize
from gridledger.sources.csv_files import parse_atlas

VALID_COORDINATES_CONDITION = "abs(latitude) <= 90 AND abs(longitude) <= 180"

_UNKNOWN_COUNTY_CONDITION = f"county_name = '{UNKNOWN_COUNTY}'"


def find_location_conflicts(
    plants: DataFrame, atlas: DataFrame, facets: DataFrame
) -> DataFrame:
    """Find atlas rows that conflict with a plant's state or county; state conflicts take precedence."""
    parsed_atlas = parse_atlas(atlas, "county", "state_name")
    atlas_rows = resolve_code(
        parsed_atlas, "state_name", build_state_code_lookup(facets, "atlas_state")
    )
    conflict = F.when(~match_text("atlas_state", "state"), "state").when(
        ~expr(_UNKNOWN_COUNTY_CONDITION) & ~match_text("atlas_county", "county_name"),
        "county",
    )
    return (
        atlas_rows.selectExpr(
            "line_no", "plant_id", "atlas_state", "county AS atlas_county"
        )
        .join(plants, "plant_id")
        .select(
            "line_no", "plant_id", "state", "county_name", "atlas_state", "atlas_county"
        )
        .withColumn("conflict", conflict)
        .filter("conflict IS NOT NULL")
    )


def find_implausible_coordinates(
    plants: DataFrame, atlas: DataFrame, max_degrees: int = 10
) -> DataFrame:
    """Find atlas rows that place a plant more than ``max_degrees`` from its state's densest grid cell.

    Coordinates are attached to plants without a range check, so consider running this first. The
    densest cell is the one-degree cell with the most plants in the atlas, a reference that is robust
    to outliers. ``swapped`` flags rows that would be plausible with latitude and longitude exchanged.
    """
    coordinates = parse_atlas(atlas, "latitude", "longitude").dropna(
        subset=["latitude", "longitude"]
    )
    atlas_rows = coordinates.join(plants.select("plant_id", "state"), "plant_id")
    cell_counts = (
        atlas_rows.filter(VALID_COORDINATES_CONDITION)
        .groupBy(
            "state", expr("floor(latitude) AS north"), expr("floor(longitude) AS east")
        )
        .agg(expr("count(DISTINCT plant_id) AS plants"))
    )
    densest_cells = keep_first_per_group(
        cell_counts, ["state"], ["plants DESC", "north", "east"]
    )

    def in_range_sql(lat_column: str, lon_column: str) -> str:
        return f"(abs({lat_column} - north) <= {max_degrees:d} AND abs({lon_column} - east) <= {max_degrees:d})"

    return (
        join_group_values(atlas_rows, densest_cells, ["state"])
        .filter(f"NOT {in_range_sql('latitude', 'longitude')}")
        .withColumn("swapped", expr(in_range_sql("longitude", "latitude")))
        .select("line_no", "plant_id", "state", "latitude", "longitude", "swapped")
    )


def cluster_county_spellings(plants: DataFrame, feed: DataFrame) -> DataFrame:
    """Cluster county name variants and propose the spelling used by the most plants in each cluster.

    Clusters are the connected components formed by linking spellings one edit apart within a state,
    ignoring case, accents and surrounding spaces.
    """
    plant_counties = plants.selectExpr(
        "plant_id", "upper(state) AS state", "county_name"
    ).union(feed.selectExpr("plant_id", "upper(state)", "county"))
    spellings = materialize(
        plant_counties.filter(f"state IS NOT NULL AND NOT {_UNKNOWN_COUNTY_CONDITION}")
        .groupBy("state", "county_name")
        .agg(expr("count(DISTINCT plant_id) AS plants"))
        .withColumn("word", F.trim(fold_case_and_accents("county_name")))
    )
    edges = build_single_edit_edges(
        spellings.selectExpr("state AS scope", "word").distinct()
    ).selectExpr(
        "to_json(array(scope, word)) AS node", "to_json(array(scope, other)) AS other"
    )
    clustered = (
        spellings.selectExpr("*", "to_json(array(state, word)) AS node")
        .join(connected_components(edges), "node", "left")
        .selectExpr(
            "state", "county_name", "plants", "coalesce(component, node) AS component"
        )
    )
    canonical_names = clustered.groupBy("component").agg(
        expr("min(struct(-plants, county_name)).county_name AS proposed_name"),
        expr("count(*) AS spellings"),
    )
    return join_group_values(clustered, canonical_names, ["component"]).drop(
        "component"
    )


def infer_counties_from_neighbours(
    plants: DataFrame, radius_m: int = 50_000
) -> DataFrame:
    """Suggest missing counties for geocoded plants from the nearest same-state plant with a known county."""
    geocoded = plants.filter(VALID_COORDINATES_CONDITION).withColumnsRenamed(
        {"plant_id": "id", "state": "scope"}
    )
    targets = geocoded.filter(_UNKNOWN_COUNTY_CONDITION)
    candidates = geocoded.filter(f"NOT {_UNKNOWN_COUNTY_CONDITION}")
    suggestions = find_nearest_site(targets, candidates, radius_m).join(
        candidates.selectExpr("id AS site_id", "county_name AS suggested_county"),
        "site_id",
    )
    return (
        targets.select("id")
        .join(suggestions, "id", "left")
        .selectExpr(
            "id AS plant_id",
            "site_id AS neighbour_id",
            "suggested_county",
            "distance_m",
        )
    )


def profile_missing_data(tables: TableProvider) -> DataFrame:
    """Count, per state, the plants and generators missing each kind of data that reports depend on."""
    intervals = tables["status_intervals"]
    interval_counts = intervals.groupBy(*GENERATOR_KEY).agg(
        expr("count(*) AS intervals")
    )
    generator_counts = (
        tables["generators"]
        .join(interval_counts, GENERATOR_KEY, "left")
        .groupBy("plant_id")
        .agg(
            expr("count(*) AS generators"),
            expr(
                f"count_if(ba_code IS NULL OR ba_code = '{UNKNOWN_AUTHORITY}') AS no_authority"
            ),
            expr("count_if(nameplate_mw IS NULL) AS no_capacity"),
            expr("count_if(intervals IS NULL) AS no_status"),
        )
    )
    fact_counts = (
        tables["production"].groupBy("plant_id").agg(expr("count(*) AS facts"))
    )
    return (
        tables["plants"]
        .join(generator_counts, "plant_id", "left")
        .join(fact_counts, "plant_id", "left")
        .groupBy("state")
        .agg(
            expr("count(*) AS plants"),
            expr(f"count_if({_UNKNOWN_COUNTY_CONDITION}) AS no_county"),
            expr("count_if(latitude IS NULL OR longitude IS NULL) AS no_coordinates"),
            expr("count_if(facts IS NULL) AS no_production"),
            *(
                expr(f"coalesce(sum({column}), 0) AS {column}")
                for column in generator_counts.columns[1:]
            ),
        )
    )
