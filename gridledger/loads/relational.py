"""Export a normalized copy of the stored tables that satisfies foreign key constraints."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from gridledger.domain import GENERATOR_KEY
from gridledger.functions.text import fold_case_and_accents
from gridledger.loads.lookups import LOOKUP_FACETS, load_lookups
from gridledger.operators.groups import flag_matching_groups, keep_first_per_group
from gridledger.operators.merging import union_all_by_name
from gridledger.operators.numbering import number_lookup_entries
from gridledger.schemas import GENERATION_TOTAL_TYPE, TABLES, TableProvider
from gridledger.scratch import materialize, scratch_scope
from gridledger.sources.extracts import Extracts
from gridledger.sources.folder import create_scratch_warehouse
from gridledger.sources.normalized import (
    FOREIGN_KEYS,
    get_all_authorities,
    build_normalized_tables,
    canonicalize_codes,
)
from gridledger.sources.quarantine import build_payload_sql


class _ForeignKey(NamedTuple):
    """Columns that reference the same-named columns of ``parent``, or its code if it is a lookup."""

    subject: str
    parent: str
    columns: list[str]


# Foreign keys of the stored tables. Parents come before children so that rejections cascade.
_FOREIGN_KEYS = {
    "entities": [_ForeignKey("sector", "sectors", ["sector_code"])],
    "plants": [_ForeignKey("state", "states", ["state"])],
    "generators": [
        _ForeignKey("plant", "plants", ["plant_id"]),
        _ForeignKey("owner", "entities", ["entity_id"]),
        _ForeignKey("fuel", "fuels", ["fuel_id"]),
        _ForeignKey("technology", "technologies", ["technology"]),
        _ForeignKey("authority", "balancing_authorities", ["ba_code"]),
    ],
    "status_intervals": [
        _ForeignKey("generator", "generators", GENERATOR_KEY),
        _ForeignKey("status", "statuses", ["status"]),
    ],
    "production": [
        _ForeignKey("plant", "plants", ["plant_id"]),
        _ForeignKey("fuel", "fuels", ["fuel_id"]),
    ],
}
_PARENT_TABLES = {
    foreign_key.parent
    for foreign_keys in _FOREIGN_KEYS.values()
    for foreign_key in foreign_keys
}
_CONTROL_TOTALS = {"generators": "nameplate_mw", "production": "net_generation"}
# Short table names used in the summary.
_SHORT_NAMES = {
    "balancing_authorities": "authorities",
    "fuel_categories": "categories",
    "fuel_subcategories": "subcategories",
}


def normalise_warehouse(
    tables: TableProvider, facets: DataFrame, output: Extracts
) -> DataFrame:
    """Publish the fourteen normalized tables and a ``quarantine`` table of orphan rows.

    Ids depend only on the input, so reruns are deterministic. Returns each table's ``row_count`` as
    read back, its rejected row count (``refused``), and a control ``total`` in MW or MWh.
    """
    with scratch_scope(output.spark):
        lookups = create_scratch_warehouse(output.spark)
        load_lookups(lookups, facets)
        accepted = {name: lookups[name] for name in LOOKUP_FACETS}
        accepted |= {
            "balancing_authorities": get_all_authorities(lookups),
            "fuels": tables["fuels"],
        }
        rejected = []
        for name in _FOREIGN_KEYS:
            validated = _flag_orphan_rows(
                name, TABLES[name].conform(tables[name]), accepted
            )
            accepted[name] = validated.filter("reason IS NULL").drop("reason")
            rejected.append(
                validated.filter("reason IS NOT NULL").selectExpr(
                    f"'{name}' AS source",
                    "reason",
                    f"{build_payload_sql(accepted[name].columns)} AS payload",
                )
            )
        accepted["plants"] = canonicalize_codes(
            accepted["plants"], "state", accepted["states"]
        )
        normalized = build_normalized_tables(
            accepted | _build_label_dimensions(accepted["plants"], accepted["fuels"])
        )
        output_tables = normalized | {"quarantine": union_all_by_name(rejected)}
        output.publish(
            {name: partial(output_tables.get, name) for name in output_tables}
        )
    _check_referential_integrity(output)
    return _summarize_tables(output, list(normalized))


def _flag_orphan_rows(
    table_name: str, df: DataFrame, parent_tables: TableProvider
) -> DataFrame:
    """Add a ``reason`` column with each row's first foreign key violation, if any."""
    flagged, when_clauses = df, []
    for subject, parent, columns in _FOREIGN_KEYS[table_name]:
        parent_df = parent_tables[parent]
        join_keys = columns
        if "code" in parent_df.columns:
            parent_df = parent_df.withColumn("code", fold_case_and_accents("code"))
            join_keys = ["code"]
            flagged = flagged.withColumn("code", fold_case_and_accents(columns[0]))
        flagged = flag_matching_groups(flagged, parent_df, join_keys, f"has_{subject}")
        is_orphan = f"{columns[0]} IS NOT NULL AND NOT has_{subject}"
        when_clauses.append(f"WHEN {is_orphan} THEN 'unknown_{subject}'")
    validated = flagged.selectExpr(
        *df.columns, f"CASE {' '.join(when_clauses)} END AS reason"
    )
    return materialize(validated) if table_name in _PARENT_TABLES else validated


def _build_label_dimensions(
    plants: DataFrame, fuels: DataFrame
) -> dict[str, DataFrame]:
    """Build county and fuel class dimensions, deduplicated and numbered by lowest plant or fuel id."""

    def build_dimension(
        df: DataFrame, keys: list[str], order_by: str, id_column: str
    ) -> DataFrame:
        deduplicated = keep_first_per_group(df.dropna(subset=keys), keys, [order_by])
        return materialize(number_lookup_entries(deduplicated, [order_by], id_column))

    keyed_plants = plants.withColumn("county_key", fold_case_and_accents("county_name"))
    counties = build_dimension(
        keyed_plants, ["state", "county_key"], "plant_id", "county_id"
    )
    categories = build_dimension(fuels, ["category"], "fuel_id", "category_id")
    subcategories = build_dimension(
        fuels, ["subcategory"], "fuel_id", "subcategory_id"
    ).join(categories.select("category", "category_id"), "category", "left")
    dimensions = dict(
        counties=counties, fuel_categories=categories, fuel_subcategories=subcategories
    )
    return {name: TABLES[name].conform(df) for name, df in dimensions.items()}


def _check_referential_integrity(output: Extracts) -> None:
    orphans = union_all_by_name(
        output[child]
        .select(*columns)
        .dropna()
        .distinct()
        .join(output[parent], columns, "anti")
        .selectExpr(f"'{child} to {parent}' AS reference")
        for child, parent, *columns in FOREIGN_KEYS
    )
    if violations := sorted(row.reference for row in orphans.distinct().collect()):
        raise RuntimeError(
            f"References dangle in {output.root}: {', '.join(violations)}"
        )


def _summarize_tables(output: Extracts, table_names: list[str]) -> DataFrame:
    counts = union_all_by_name(
        output[name].selectExpr(
            f"'{_SHORT_NAMES.get(name, name)}' AS table_name",
            "count(*) AS row_count",
            f"CAST(sum({_CONTROL_TOTALS.get(name, 'NULL')}) AS {GENERATION_TOTAL_TYPE}) AS total",
        )
        for name in table_names
    )
    rejected_by_table = output["quarantine"].groupBy(col("source").alias("table_name"))
    summary = counts.join(
        rejected_by_table.agg(expr("count(*) AS refused")), "table_name", "left"
    )
    return summary.select("table_name", "row_count", "refused", "total").fillna(
        {"refused": 0}
    )
