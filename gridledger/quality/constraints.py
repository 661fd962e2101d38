"""Unique key, foreign key and string length constraints, which Parquet does not enforce.

All rules are checked together. Each table is scanned once and emits the value to check for each
applicable rule. Values are partially aggregated before a single shuffle, so a hot key referenced by
a third of all rows costs no more than any other, and no join is needed. Nulls never violate a rule.
"""

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gridledger.domain import FACT_KEY, GENERATOR_KEY, UNKNOWN_AUTHORITY
from gridledger.functions.text import fold_case_and_accents
from gridledger.operators.merging import union_all_by_name
from gridledger.schemas import TABLES, TableProvider
from gridledger.scratch import observe_metrics
from gridledger.session import run_concurrently
from gridledger.sources.changes import Replace
from gridledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Generic value columns shared by all rules, by data type. Columns that a rule doesn't use are null.
_VALUE_COLUMNS_BY_TYPE = {
    "bigint": ["id_1", "id_2"],
    "string": ["text_1", "text_2"],
    "date": ["date_1", "date_2"],
}
_VALUE_COLUMNS = [
    column for columns in _VALUE_COLUMNS_BY_TYPE.values() for column in columns
]


@dataclass(frozen=True)
class RuleTerm:
    """The table, columns and row filter that supply values to a rule.

    For each value, rows in excess of ``allowed`` count as violations, unless the value also appears
    in a term of the same rule with ``excuses`` set, such as the parent side of a foreign key.
    """

    table: str
    columns: Sequence[str]
    where: str = "true"
    loosely: bool = False
    allowed: int = 0
    excuses: bool = False


Rule = Sequence[RuleTerm]


def unique(table: str, *columns: str, loosely: bool = False) -> Rule:
    """Build a uniqueness rule; ``loosely`` makes it case- and accent-insensitive."""
    return [RuleTerm(table, columns, loosely=loosely, allowed=1)]


def foreign_key(child: RuleTerm, parent: RuleTerm) -> Rule:
    return [child, replace(parent, excuses=True)]


def same_name_foreign_key(
    child: str, parent: str, *columns: str, loosely: bool = False
) -> Rule:
    """Build a foreign key rule between identically named columns."""
    return foreign_key(
        *(RuleTerm(table, columns, loosely=loosely) for table in (child, parent))
    )


def facet_foreign_key(table: str, column: str, facet: str, where: str = "true") -> Rule:
    """Build a foreign key rule that references the codes of an API facet."""
    codes = RuleTerm("facet_values", ["code"], f"facet = '{facet}'")
    return foreign_key(RuleTerm(table, [column], where), codes)


def max_length(table: str, column: str, max_chars: int) -> Rule:
    return [RuleTerm(table, [column], f"char_length({column}) > {max_chars:d}")]


STORED_TABLE_RULES = {
    "plant_key": unique("plants", "plant_id"),
    "entity_key": unique("entities", "entity_id"),
    "fuel_key": unique("fuels", "fuel_id"),
    "generator_key": unique("generators", *GENERATOR_KEY),
    "production_key": unique("production", *FACT_KEY),
    "interval_key": unique("status_intervals", *TABLES["status_intervals"].columns),
    "fuel_code_unique": unique("fuels", "fuel_code", loosely=True),
    "entity_name_unique": unique("entities", "entity_name", loosely=True),
    "production_plant": same_name_foreign_key("production", "plants", "plant_id"),
    "production_fuel": same_name_foreign_key("production", "fuels", "fuel_id"),
    "generator_plant": same_name_foreign_key("generators", "plants", "plant_id"),
    "generator_entity": same_name_foreign_key("generators", "entities", "entity_id"),
    "generator_fuel": same_name_foreign_key("generators", "fuels", "fuel_id"),
    "interval_generator": same_name_foreign_key(
        "status_intervals", "generators", *GENERATOR_KEY
    ),
    "plant_state": facet_foreign_key("plants", "state", "state"),
    "entity_sector": facet_foreign_key("entities", "sector_code", "sector"),
    "generator_technology": facet_foreign_key("generators", "technology", "technology"),
    "interval_status": facet_foreign_key("status_intervals", "status", "status"),
    "generator_authority": facet_foreign_key(
        "generators",
        "ba_code",
        "balancing_authority_code",
        f"ba_code != '{UNKNOWN_AUTHORITY}'",
    ),
    "plant_name_length": max_length("plants", "plant_name", 100),
    "county_name_length": max_length("plants", "county_name", 50),
    "entity_name_length": max_length("entities", "entity_name", 80),
    "gen_id_length": max_length("generators", "gen_id", 6),
}

# Maximum character lengths of the lookup, fuel and unit columns in a relational copy of the data.
LENGTH_LIMITS = {
    "state_code": ("states", "code", 2),
    "state_name": ("states", "description", 30),
    "sector_code": ("sectors", "code", 30),
    "sector_name": ("sectors", "description", 30),
    "status_code": ("statuses", "code", 2),
    "status_description": ("statuses", "description", 100),
    "authority_code": ("balancing_authorities", "code", 7),
    "authority_name": ("balancing_authorities", "description", 150),
    "technology": ("technologies", "code", 50),
    "fuel_code": ("fuels", "fuel_code", 4),
    "fuel_description": ("fuels", "fuel_description", 50),
    "subcategory": ("fuels", "subcategory", 20),
    "category": ("fuels", "category", 20),
    "net_units": ("production", "net_units", 30),
    "gross_units": ("production", "gross_units", 30),
}

# Rules for the lookup tables, which exist only in a warehouse built from the raw inputs.
LOOKUP_RULES = {
    "state_key": unique("states", "code", loosely=True),
    "state_name_unique": unique("states", "description", loosely=True),
    "technology_key": unique("technologies", "lookup_id"),
    "sector_key": unique("sectors", "lookup_id"),
    "status_key": unique("statuses", "code", loosely=True),
    "authority_key": unique("balancing_authorities", "lookup_id"),
    "authority_code_unique": unique("balancing_authorities", "code", loosely=True),
    "county_key": unique("counties", "county_id"),
    "county_name_unique": unique("counties", "state", "county_name", loosely=True),
    "category_key": unique("fuel_categories", "category_id"),
    "subcategory_key": unique("fuel_subcategories", "subcategory_id"),
    "county_state": facet_foreign_key("counties", "state", "state"),
    "plant_county": same_name_foreign_key(
        "plants", "counties", "state", "county_name", loosely=True
    ),
    "fuel_subcategory": same_name_foreign_key(
        "fuels", "fuel_subcategories", "subcategory"
    ),
    "subcategory_category": same_name_foreign_key(
        "fuel_subcategories", "fuel_categories", "category_id"
    ),
    "listed_category_length": max_length("fuel_categories", "category", 20),
    "listed_subcategory_length": max_length("fuel_subcategories", "subcategory", 20),
    **{f"{name}_length": max_length(*limit) for name, limit in LENGTH_LIMITS.items()},
}


def _rule_entry_sql(rule_no: int, term: RuleTerm) -> str:
    """Build the SQL struct for a row's entry under one rule, using the schema shared by all rules."""
    not_null_conditions = [f"{column} IS NOT NULL" for column in term.columns]
    fields = {
        "rule_no": rule_no,
        "applies": " AND ".join([f"({term.where})", *not_null_conditions]),
        "allowed": term.allowed,
        "excuses": term.excuses,
    }
    for data_type, value_columns in _VALUE_COLUMNS_BY_TYPE.items():
        columns = [c for c in term.columns if TABLES[term.table].types[c] == data_type]
        source_columns = [
            f"{column}_folded" if term.loosely else column for column in columns
        ]
        null_padding = [f"CAST(NULL AS {data_type})"] * (
            len(value_columns) - len(source_columns)
        )
        fields.update(zip(value_columns, source_columns + null_padding, strict=True))
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def _explode_rule_entries(
    df: DataFrame, terms: Sequence[tuple[int, RuleTerm]]
) -> DataFrame:
    folded_columns = {
        f"{c}_folded": fold_case_and_accents(c)
        for _, t in terms
        if t.loosely
        for c in t.columns
    }
    entries_sql = ", ".join(_rule_entry_sql(rule_no, term) for rule_no, term in terms)
    return (
        df.withColumns(folded_columns)
        .selectExpr(f"inline(array({entries_sql}))")
        .filter("applies")
    )


def _count_violations_per_value(
    tables: TableProvider, facets: DataFrame, rules: Iterable[Rule]
) -> DataFrame:
    terms_by_table = defaultdict(list)
    for rule_no, rule in enumerate(rules):
        for term in rule:
            terms_by_table[term.table].append((rule_no, term))

    def build_entries(table: str) -> DataFrame:
        return _explode_rule_entries(
            facets if table == "facet_values" else tables[table], terms_by_table[table]
        )

    entry_dfs = run_concurrently(
        facets.sparkSession,
        *(partial(build_entries, table) for table in terms_by_table),
    )
    entries = union_all_by_name(entry_dfs)
    return (
        entries.groupBy("rule_no", *_VALUE_COLUMNS)
        .agg(expr("if(bool_or(excuses), 0, count(*) - max(allowed)) AS violations"))
        .filter("violations > 0")
    )


def _build_rule_index(spark: SparkSession, rule_names: Iterable[str]) -> DataFrame:
    return spark.sql("SELECT posexplode(?) AS (rule_no, rule)", [list(rule_names)])


def count_violations(
    tables: TableProvider,
    facets: DataFrame,
    rules: Mapping[str, Rule] = STORED_TABLE_RULES,
) -> DataFrame:
    """Return ``(rule, violations)`` for every rule, including those with no violations."""
    violations = _count_violations_per_value(tables, facets, rules.values())
    all_rules = violations.unionByName(
        _build_rule_index(facets.sparkSession, rules), allowMissingColumns=True
    )
    agg_exprs = expr("max(rule) AS rule"), expr(
        "coalesce(sum(violations), 0) AS violations"
    )
    return all_rules.groupBy("rule_no").agg(*agg_exprs).drop("rule_no")


def find_violating_values(
    tables: TableProvider,
    facets: DataFrame,
    rules: Mapping[str, Rule] = STORED_TABLE_RULES,
) -> DataFrame:
    """Return ``(rule, value, violations)`` for each value counted by :func:`count_violations`.

    Composite values are concatenated in type order: ids, then strings, then dates.
    """
    violations = _count_violations_per_value(tables, facets, rules.values())
    return violations.join(
        _build_rule_index(facets.sparkSession, rules), "rule_no"
    ).selectExpr(
        "rule", f"concat_ws(' / ', {', '.join(_VALUE_COLUMNS)}) AS value", "violations"
    )


def profile_text_lengths(tables: TableProvider) -> DataFrame:
    """Return the non-null count, violation count and longest length per :data:`LENGTH_LIMITS` entry."""
    metrics_by_table = defaultdict(list)
    for rule, (table, column, limit) in LENGTH_LIMITS.items():
        metrics_by_table[table].append(
            f"""struct('{rule}' AS rule, {limit} AS max_length, count({column}) AS checked,
                count_if(length({column}) > {limit}) AS violations,
                max(length({column})) AS longest)"""
        )
    return union_all_by_name(
        tables[table]
        .selectExpr(f"array({', '.join(metrics)}) AS rules")
        .selectExpr("inline(rules)")
        for table, metrics in metrics_by_table.items()
    )


def record_violations(warehouse: Warehouse, facets: DataFrame) -> DataFrame:
    """Validate a warehouse, overwrite ``constraint_violations`` with the counts and log violated rules."""
    rules = (
        STORED_TABLE_RULES | LOOKUP_RULES
        if warehouse.has_table("states")
        else STORED_TABLE_RULES
    )
    violations_sql = "collect_list(if(violations > 0, struct(violations, rule), NULL))"
    counts, get_metrics = observe_metrics(
        count_violations(warehouse, facets, rules), breaches=violations_sql
    )
    warehouse.commit(Replace("constraint_violations", counts))
    for violation in get_metrics()["breaches"]:
        log.warning("%d rows violate %s", *violation)
    return warehouse["constraint_violations"]
