"""Restate gross generation values that were clipped to the maximum of a legacy column type."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridledger.domain import ARRIVAL_ORDER, CLIPPED_GROSS, FACT_KEY, PLANT_MONTH_KEY
from gridledger.functions.text import fold_case_and_accents
from gridledger.loads.screening import (
    filter_accepted,
    quarantine_rejected,
    validate_production_records,
)
from gridledger.operators.groups import keep_last_per_group
from gridledger.operators.merging import update_matching
from gridledger.scratch import materialize, scratch_scope
from gridledger.sources.changes import Upsert
from gridledger.sources.records import drop_subtotals
from gridledger.sources.warehouse import Warehouse


def find_clipped_plants(production: DataFrame) -> DataFrame:
    """Find plants with a gross value equal to the legacy column's maximum."""
    return (
        production.filter(f"gross_generation = {CLIPPED_GROSS}")
        .select("plant_id")
        .distinct()
    )


def restated_facts(facts: DataFrame, records: DataFrame, fuels: DataFrame) -> DataFrame:
    """Update ``facts`` with the gross value of their latest accepted record, even if it is null."""
    latest_records = keep_last_per_group(records, FACT_KEY, ARRIVAL_ORDER).select(
        *PLANT_MONTH_KEY,
        fold_case_and_accents("fuel_code").alias("code_key"),
        "gross_generation",
    )
    # Stored fuels may share a code, in which case one record restates the facts of each fuel.
    fuel_lookup = fuels.select(
        "fuel_id", fold_case_and_accents("fuel_code").alias("code_key")
    )
    updates = latest_records.join(fuel_lookup, "code_key").drop("code_key")
    existing_facts = facts.withColumn("old_gross", col("gross_generation"))
    return update_matching(existing_facts, updates, FACT_KEY, "restated")


def restate_gross_generation(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Overwrite all gross values from ``feed`` for plants with clipped values, without inserting facts.

    Returns those plants' facts with their ``old_gross`` value and a ``restated`` flag.
    """
    production = warehouse["production"]
    fuels = warehouse["fuels"]
    with scratch_scope(warehouse.spark) as materialize_result:
        clipped_plants = materialize(find_clipped_plants(production))
        records = drop_subtotals(feed).join(clipped_plants, "plant_id", "semi")
        validated = materialize(
            validate_production_records(records, fuels, measures=["gross"])
        )
        facts = production.join(clipped_plants, "plant_id", "semi")
        facts = materialize_result(
            restated_facts(facts, filter_accepted(validated), fuels)
        )
        changed = facts.filter("NOT gross_generation <=> old_gross")
        warehouse.commit(Upsert("production", changed), quarantine_rejected(validated))
    return facts
