"""Bringing facts that were reported in other units to megawatt hours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.domain import EXPECTED_UNITS
from gridledger.functions.text import fold_case_and_accents
from gridledger.schemas import GENERATION_TYPE, TABLES
from gridledger.scratch import materialize
from gridledger.sources.changes import Upsert
from gridledger.sources.warehouse import Warehouse

# Megawatt hours per unit, keyed by lowercase unit name.
MWH_CONVERSION_FACTORS = {
    "kilowatthours": "0.001",
    "kwh": "0.001",
    "megawatthours": "1",
    "mwh": "1",
    "gigawatthours": "1000",
    "gwh": "1000",
}

_MEASURES = ("net", "gross")


def convert_facts_to_mwh(production: DataFrame) -> DataFrame:
    """The facts that change when each measure is restated in megawatt hours.

    A measure stays as it is if its unit is missing or unknown, or if the result would not fit.
    """
    when_clauses = " ".join(
        f"WHEN '{unit}' THEN {factor}"
        for unit, factor in MWH_CONVERSION_FACTORS.items()
    )
    facts = production.filter(
        " OR ".join(f"{m}_units != '{EXPECTED_UNITS}'" for m in _MEASURES)
    )
    for measure in _MEASURES:
        value_col = f"{measure}_generation"
        units_col = f"{measure}_units"
        flag_col = f"{measure}_converts"
        factor_sql = f"CASE unit {when_clauses} END"
        converted_sql = f"try_cast({value_col} * {factor_sql} AS {GENERATION_TYPE})"
        is_convertible = f"{factor_sql} IS NOT NULL AND ({value_col} IS NULL OR {converted_sql} IS NOT NULL)"
        facts = facts.withColumn(
            "unit", F.trim(fold_case_and_accents(units_col))
        ).withColumns(
            {
                flag_col: F.expr(
                    f"{is_convertible} AND {units_col} != '{EXPECTED_UNITS}'"
                ),
                value_col: F.expr(
                    f"if({is_convertible}, {converted_sql}, {value_col})"
                ),
                units_col: F.expr(
                    f"if({is_convertible}, '{EXPECTED_UNITS}', {units_col})"
                ),
            }
        )
    return TABLES["production"].conform(facts.filter("net_converts OR gross_converts"))


def convert_units(warehouse: Warehouse) -> DataFrame:
    """Restate facts in megawatt hours, rewriting only their folders; returns those converted."""
    converted = materialize(convert_facts_to_mwh(warehouse["production"]))
    warehouse.commit(Upsert("production", converted))
    return converted
