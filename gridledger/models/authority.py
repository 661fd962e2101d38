"""Impute a balancing authority for the many generators that are missing one.

Authorities serve territories, so a plant most likely shares the authority of nearby plants.
Each area containing a plant, from the whole country down to a half-degree grid cell, votes for its
most common authority, weighted by how many of its plants agree. An owner's plants within a state
also count as an area.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridledger.domain import GENERATOR_KEY, UNKNOWN_AUTHORITY, UNKNOWN_COUNTY
from gridledger.functions.text import fold_case_and_accents
from gridledger.models.holdout import (
    HOLD_OUT_EVERY,
    flag_holdout_rows,
    filter_training_rows,
)
from gridledger.operators.groups import join_group_values
from gridledger.schemas import TableProvider
from gridledger.scratch import materialize


def _grid_cell_sql(degrees: float, offset: float) -> str:
    row, column = (
        f"floor({axis} / {degrees} + {offset})" for axis in ("latitude", "longitude")
    )
    return f"concat({row}, '/', {column})"


# Vote weight per area expression. Offset grids compensate for plants near a cell boundary.
_AREA_WEIGHTS = {
    "'everywhere'": 0.01,
    "state": 1,
    "concat(state, '/', owner)": 0.5,
    f"if(county_name = '{UNKNOWN_COUNTY}', NULL, concat(state, '/', trim(county_key)))": 3,
} | {
    _grid_cell_sql(degrees, offset): 1 for degrees in (2, 1, 0.5) for offset in (0, 0.5)
}
_AREA_KEY = ["kind", "area"]
# Country and state areas are skewed join keys but have few votes, so those are always broadcast.
_BROAD_AREA_CONDITION = "kind < 2"


def _build_plant_areas(plants: DataFrame, generators: DataFrame) -> DataFrame:
    """Return one row per plant and area, using the lowest owner id if a plant has several."""
    owners = generators.groupBy("plant_id").agg(expr("min(entity_id) AS owner"))
    area_structs = ", ".join(
        f"struct({kind} AS kind, {area} AS area, {weight} AS weight)"
        for kind, (area, weight) in enumerate(_AREA_WEIGHTS.items())
    )
    return (
        plants.join(owners, "plant_id", "left")
        .withColumn("county_key", fold_case_and_accents("county_name"))
        .selectExpr("plant_id", f"inline(array({area_structs}))")
        .filter("area IS NOT NULL")
    )


def _compute_area_votes(areas: DataFrame, training: DataFrame) -> DataFrame:
    """Return each area's most common authority by plant count. A single plant gives 0.5 confidence."""
    return (
        areas.join(training.select("plant_id", "known_code").distinct(), "plant_id")
        .groupBy(*_AREA_KEY, "known_code")
        .agg(expr("count(*) AS plants"))
        .groupBy(*_AREA_KEY)
        .agg(
            expr("min(struct(-plants, known_code)).known_code AS code"),
            # Decimal sums are order-independent, so ties don't depend on partitioning.
            expr("CAST(max(plants) / (sum(plants) + 1) AS decimal(7,6)) AS confidence"),
        )
    )


def impute_authorities(
    tables: TableProvider, hold_out_every: int | None = HOLD_OUT_EVERY
) -> DataFrame:
    """Return the generators of known plants with their ``known_code``, if any, and a prediction."""
    plants = tables["plants"]
    known_code_sql = f"nullif(ba_code, '{UNKNOWN_AUTHORITY}') AS known_code"
    all_generators = tables["generators"].selectExpr(*GENERATOR_KEY, known_code_sql)
    generators = flag_holdout_rows(
        all_generators.join(plants, "plant_id", "semi"), "known_code", hold_out_every
    )

    areas = _build_plant_areas(plants, tables["generators"])
    votes = materialize(
        _compute_area_votes(areas, filter_training_rows(generators, "known_code"))
    )
    broad_votes = join_group_values(
        areas.filter(_BROAD_AREA_CONDITION),
        materialize(votes.filter(_BROAD_AREA_CONDITION)),
        _AREA_KEY,
    )
    plant_votes = join_group_values(
        areas.filter(f"NOT {_BROAD_AREA_CONDITION}"), votes, _AREA_KEY
    ).union(broad_votes)
    predictions = (
        plant_votes.groupBy("plant_id", "code")
        .agg(expr("sum(weight * confidence) AS score"))
        .groupBy("plant_id")
        .agg(expr("min(struct(-score, code)).code AS predicted_code"))
    )
    return join_group_values(generators, predictions, ["plant_id"], "left")


def evaluate_holdout_accuracy(imputed: DataFrame) -> DataFrame:
    """Return the number of held-out generators and the prediction accuracy on them."""
    return imputed.filter("held_out").selectExpr(
        "count(*) AS generators", "avg(int(predicted_code <=> known_code)) AS accuracy"
    )
