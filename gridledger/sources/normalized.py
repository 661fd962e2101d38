"""Expose the warehouse as fourteen normalized tables for relational databases and their queries.

The stored tables denormalize county, sector, fuel class, technology and authority names so that
reports need fewer joins. This module replaces those names with lookup IDs. A name missing from its
lookup table gets a null ID, so populate the lookups first if the warehouse was imported.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridledger.domain import UNKNOWN_AUTHORITY
from gridledger.functions.text import fold_case_and_accents, match_text
from gridledger.operators.merging import build_code_lookup, resolve_code
from gridledger.schemas import YEAR_PARTITION_COLUMN, TableProvider

# Lookup IDs start at 1, so 0 is free for generators without a balancing authority.
UNKNOWN_AUTHORITY_ID = 0

# Each entry is (child table, parent table, *key columns).
FOREIGN_KEYS = [
    ("counties", "states", "state"),
    ("fuel_subcategories", "fuel_categories", "category_id"),
    ("fuels", "fuel_subcategories", "subcategory_id"),
    ("entities", "sectors", "sector_id"),
    ("plants", "counties", "county_id"),
    ("generators", "plants", "plant_id"),
    ("generators", "entities", "entity_id"),
    ("generators", "fuels", "fuel_id"),
    ("generators", "technologies", "tech_id"),
    ("generators", "balancing_authorities", "ba_id"),
    ("status_intervals", "generators", "plant_id", "gen_id"),
    ("status_intervals", "statuses", "status"),
    ("production", "plants", "plant_id"),
    ("production", "fuels", "fuel_id"),
]


def get_all_authorities(tables: TableProvider) -> DataFrame:
    """Return the balancing authorities, adding the unknown-authority placeholder if missing."""
    authorities = tables["balancing_authorities"]
    unknown_values = [UNKNOWN_AUTHORITY_ID, UNKNOWN_AUTHORITY]
    unknown_df = authorities.sparkSession.sql("SELECT ?, ?, NULL", unknown_values)
    existing_unknown_df = authorities.filter(
        match_text("code", f"'{UNKNOWN_AUTHORITY}'")
    )
    return authorities.union(unknown_df.filter(~existing_unknown_df.exists()))


def canonicalize_codes(df: DataFrame, column: str, lookup_df: DataFrame) -> DataFrame:
    """Standardize the case and accents of the codes in ``column`` to match the lookup table."""
    resolved_df = resolve_code(
        df, column, build_code_lookup(lookup_df, "code", "lookup_id", listed="code")
    )
    return resolved_df.withColumn(column, expr(f"coalesce(listed, {column})")).drop(
        "listed"
    )


def _replace_with_lookup_id(
    df: DataFrame, column: str, lookup_df: DataFrame
) -> DataFrame:
    """Join on ``column`` and replace it with the ID, which must be the lookup's first column."""
    id_column = lookup_df.columns[0]
    id_lookup_df = build_code_lookup(
        lookup_df, column, id_column, **{id_column: id_column}
    )
    return resolve_code(df, column, id_lookup_df).drop(column)


def _normalize_plants(tables: TableProvider) -> DataFrame:
    join_keys = {
        "state": expr("upper(state)"),
        "county_name": fold_case_and_accents("county_name"),
    }
    plants = tables["plants"].withColumns(join_keys)
    counties = tables["counties"].withColumns(join_keys)
    joined_df = plants.join(counties, list(join_keys), "left")
    return joined_df.select(
        "plant_id", "plant_name", "county_id", "latitude", "longitude"
    )


def build_normalized_tables(tables: TableProvider) -> dict[str, DataFrame]:
    """Return the normalized tables by name, in dependency order (parent tables first)."""
    sectors = tables["sectors"].toDF("sector_id", "sector_code", "sector_name")
    technologies = tables["technologies"].selectExpr(
        "lookup_id AS tech_id", "code AS technology"
    )
    authorities = get_all_authorities(tables).toDF("ba_id", "ba_code", "ba_name")
    intervals = canonicalize_codes(
        tables["status_intervals"], "status", tables["statuses"]
    )
    subcategories = tables["fuel_subcategories"]
    fuels = tables["fuels"].join(subcategories, "subcategory", "left")
    generators = _replace_with_lookup_id(
        tables["generators"], "technology", technologies
    )
    return {
        "states": tables["states"].selectExpr(
            "code AS state", "description AS state_name"
        ),
        "counties": tables["counties"],
        "fuel_categories": tables["fuel_categories"],
        "fuel_subcategories": subcategories,
        "fuels": fuels.select(
            "fuel_id", "fuel_code", "fuel_description", "subcategory_id"
        ),
        "balancing_authorities": authorities,
        "sectors": sectors,
        "technologies": technologies,
        "statuses": tables["statuses"].selectExpr("code AS status", "description"),
        "entities": _replace_with_lookup_id(
            tables["entities"].drop("sector_name"), "sector_code", sectors
        ),
        "plants": _normalize_plants(tables),
        "generators": _replace_with_lookup_id(generators, "ba_code", authorities),
        "status_intervals": intervals,
        "production": tables["production"].drop(YEAR_PARTITION_COLUMN),
    }
