"""Match atlas rows with a missing or unknown plant id to plants by name and state."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridledger.domain import UNKNOWN_COUNTY
from gridledger.functions.text import fold_case_and_accents
from gridledger.loads.lookups import build_state_code_lookup
from gridledger.operators.groups import join_group_values
from gridledger.operators.merging import resolve_code, update_matching
from gridledger.sources.csv_files import parse_atlas


def match_atlas_to_plants(
    atlas: DataFrame, plants: DataFrame, facets: DataFrame
) -> DataFrame:
    """Return each unmatched atlas row's number of ``candidates``, and the ``plant_id`` if unique.

    Matching on name and state ignores case and accents. The result also flags whether the atlas
    row provides a county or coordinates that the plant lacks. Plants are aggregated by join key
    first, so that common names don't cause a many-to-many join.
    """
    join_keys = {
        "name_key": fold_case_and_accents("plant_name"),
        "state_key": fold_case_and_accents("state"),
    }
    candidates = (
        plants.withColumns(join_keys)
        .dropna(subset=list(join_keys))
        .groupBy(*join_keys)
        .agg(
            expr("count(*) AS candidates"),
            expr("if(count(*) = 1, max(plant_id), NULL) AS sole"),
            expr(f"bool_and(county_name = '{UNKNOWN_COUNTY}') AS unlocated"),
            expr("bool_and(latitude IS NULL OR longitude IS NULL) AS unmapped"),
        )
    )
    unmatched = parse_atlas(atlas, "plant_name", "state_name").join(
        plants, "plant_id", "anti"
    )
    atlas_rows = resolve_code(
        unmatched, "state_name", build_state_code_lookup(facets, "state")
    ).withColumns(join_keys)
    has_coordinates = "latitude IS NOT NULL AND longitude IS NOT NULL"
    return join_group_values(
        atlas_rows, candidates, list(join_keys), "left"
    ).selectExpr(
        "line_no",
        "plant_id AS atlas_plant_id",
        "state",
        "coalesce(candidates, 0) AS candidates",
        "sole AS plant_id",
        "sole IS NOT NULL AND unlocated AND county IS NOT NULL AS offers_county",
        f"sole IS NOT NULL AND unmapped AND {has_coordinates} AS offers_coordinates",
    )


def fill_atlas_plant_ids(atlas: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the atlas with only its plant ids updated from :func:`match_atlas_to_plants`."""
    matched_ids = matches.filter("plant_id IS NOT NULL").select("line_no", "plant_id")
    return update_matching(atlas, matched_ids, ["line_no"]).drop("matched")
