"""Correct misspelled county names in the plants table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridledger.loads.counties import prepare_new_counties
from gridledger.quality.places import cluster_county_spellings
from gridledger.scratch import materialize
from gridledger.sources.changes import Upsert
from gridledger.sources.warehouse import Warehouse


def correct_county_spellings(
    plants: DataFrame, feed: DataFrame, min_ratio: int = 2
) -> DataFrame:
    """Return the plants whose county spelling is corrected, with the original in ``old_county``.

    Two distinct counties can differ by one letter, so a spelling is only replaced by one used by
    at least ``min_ratio`` times as many plants.
    """
    spellings = materialize(cluster_county_spellings(plants, feed))
    proposed = spellings.selectExpr(
        "state", "county_name AS proposed_name", "plants AS supporters"
    )
    corrections = spellings.join(proposed, ["state", "proposed_name"]).filter(
        f"county_name != proposed_name AND supporters >= {min_ratio:d} * plants"
    )
    affected_plants = plants.join(corrections, ["state", "county_name"])
    county_columns = {
        "old_county": col("county_name"),
        "county_name": col("proposed_name"),
    }
    return affected_plants.withColumns(county_columns).select(
        *plants.columns, "old_county"
    )


def unify_county_spellings(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Replace rare county spellings with the common one and return the updated plants."""
    corrected = materialize(correct_county_spellings(warehouse["plants"], feed))
    warehouse.commit(
        Upsert("plants", corrected),
        prepare_new_counties(warehouse, corrected, "plant_id"),
    )
    return corrected
