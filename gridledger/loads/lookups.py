"""Populate lookup tables from the service's code lists (facets)."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from gridledger.functions.text import fold_case_and_accents
from gridledger.operators.merging import build_code_lookup
from gridledger.operators.numbering import build_new_lookup_entries
from gridledger.schemas import TableProvider
from gridledger.session import run_concurrently
from gridledger.sources.changes import Append
from gridledger.sources.warehouse import Warehouse

# Maps each lookup table to the facet under which the service lists its codes.
LOOKUP_FACETS = {
    "states": "state",
    "technologies": "technology",
    "fuels": "energy_source_code",
    "sectors": "sector",
    "statuses": "status",
    "balancing_authorities": "balancing_authority_code",
}
PRODUCTION_FUEL_FACET = "fuel2002"


def get_facet_entries(facets: DataFrame, facet: str) -> DataFrame:
    """Return the entries of one facet that have a non-null code."""
    return facets.filter(col("facet") == facet).filter("code IS NOT NULL")


def build_facet_lookup(facets: DataFrame, facet: str, output_column: str) -> DataFrame:
    """Build a lookup from a code to its first spelling in the facet, in ``output_column``."""
    return build_code_lookup(
        get_facet_entries(facets, facet), "code", "seq", **{output_column: "code"}
    )


def build_state_code_lookup(facets: DataFrame, output_column: str) -> DataFrame:
    """Build a lookup from a state's full name to its code, in ``output_column``."""
    return build_code_lookup(
        get_facet_entries(facets, "state"),
        "description",
        "seq",
        **{output_column: "code"},
    )


def clean_facets(facets: DataFrame) -> DataFrame:
    """Keep the entries that have a code and, except for technologies, a description.

    A technology's code is already its name, so its description is set to null.
    """
    valid_entries = facets.filter(
        "code IS NOT NULL AND (description IS NOT NULL OR facet = 'technology')"
    )
    return valid_entries.withColumn(
        "description", expr("if(facet = 'technology', NULL, description)")
    )


def get_lookup_rows(tables: TableProvider, table: str) -> DataFrame:
    """Return any of the six lookup tables as ``(lookup_id, code, description)``."""
    if table != "fuels":
        return tables[table]
    return tables[table].selectExpr(
        "fuel_id AS lookup_id", "fuel_code AS code", "fuel_description AS description"
    )


def _filter_non_conflicting_states(
    stored: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Check candidate states in ``seq`` order, keeping those whose code and name are both unused."""
    entry_struct = "struct(seq, code, description, code_key, name_key)"
    has_conflict = "other.code_key = state.code_key OR other.name_key = state.name_key"
    is_rejected = f"state.seq IS NOT NULL AND exists(kept, other -> {has_conflict})"
    return (
        stored.unionByName(candidates, allowMissingColumns=True)
        .coalesce(1)
        .withColumn("name_key", fold_case_and_accents("description"))
        .selectExpr(f"sort_array(collect_list({entry_struct})) AS states")
        .selectExpr(f"""inline(aggregate(states, slice(states, 1, 0), (kept, state) ->
                if({is_rejected}, kept, concat(kept, array(state)))))""")
        .filter("seq IS NOT NULL")
    )


def _find_new_entries(
    tables: TableProvider, table: str, entries: DataFrame
) -> DataFrame:
    code_key = {"code_key": fold_case_and_accents("code")}
    stored = get_lookup_rows(tables, table).withColumns(code_key)
    candidates = entries.withColumns(code_key)
    if table == "states":
        candidates = _filter_non_conflicting_states(stored, candidates)
    new_entries = build_new_lookup_entries(
        stored, candidates, ["code_key"], "lookup_id", ["seq"]
    )
    if table != "fuels":
        return new_entries
    return new_entries.selectExpr(
        "lookup_id AS fuel_id",
        "code AS fuel_code",
        "description AS fuel_description",
        "NULL AS subcategory",
        "NULL AS category",
    )


def load_lookups(warehouse: Warehouse, facets: DataFrame) -> None:
    """Append missing codes to the six lookup tables, assigning ids in arrival order.

    Codes are compared ignoring case and accents. State names must also be unique.
    """
    entries = clean_facets(facets)
    tasks = [
        partial(_find_new_entries, warehouse, table, get_facet_entries(entries, facet))
        for table, facet in LOOKUP_FACETS.items()
    ]
    warehouse.commit(
        *map(Append, LOOKUP_FACETS, run_concurrently(warehouse.spark, *tasks))
    )


def find_production_only_fuels(tables: TableProvider, facets: DataFrame) -> DataFrame:
    """Return unclassified ``fuels`` rows for the codes that only the production feed lists."""
    return _find_new_entries(
        tables, "fuels", get_facet_entries(facets, PRODUCTION_FUEL_FACET)
    )


def merge_fuel_lists(warehouse: Warehouse, facets: DataFrame) -> None:
    """Append the fuels that only the production feed lists, leaving stored fuels unchanged."""
    warehouse.commit(Append("fuels", find_production_only_fuels(warehouse, facets)))
