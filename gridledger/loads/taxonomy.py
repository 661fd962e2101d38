"""Load the fuel hierarchy from a manually maintained file with one row per fuel."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from gridledger.functions.text import fold_case_and_accents
from gridledger.operators.groups import keep_first_per_group, keep_last_per_group
from gridledger.operators.merging import update_matching
from gridledger.operators.numbering import build_new_lookup_entries
from gridledger.plans.selections import report_year, total_generation
from gridledger.sources.changes import Change, Replace
from gridledger.sources.csv_files import require_columns
from gridledger.sources.quarantine import build_payload_sql, quarantine
from gridledger.sources.warehouse import Warehouse

FuelMatchKey = Literal["code", "id"]


def _resolve_match_key(taxonomy: DataFrame, by: FuelMatchKey | None) -> FuelMatchKey:
    """Resolve the match key, preferring codes by default because ids differ between warehouses."""
    by = by or ("code" if "fuel_code" in taxonomy.columns else "id")
    require_columns("The taxonomy", taxonomy.columns, [f"fuel_{by}"])
    return by


def _has_labels_sql(by: FuelMatchKey) -> str:
    """Return a SQL predicate for rows that have both a category and a subcategory.

    A file keyed by id is an export of the fuels table, where an empty string means no label.
    """
    condition = "IS NOT NULL" if by == "code" else "!= ''"
    return f"(category {condition} AND subcategory {condition}) IS TRUE"


def _select_labelled_rows(taxonomy: DataFrame, by: FuelMatchKey) -> DataFrame:
    """Return the labelled rows, with the category of each subcategory's first row as ``parent``.

    The file has one row per fuel and does not grow with the data, so one partition is enough.
    """
    parent_sql = "first(category) OVER (PARTITION BY subcategory ORDER BY line_no)"
    return (
        taxonomy.filter(_has_labels_sql(by))
        .coalesce(1)
        .withColumn("parent", expr(parent_sql))
    )


def classify_fuels(
    fuels: DataFrame, taxonomy: DataFrame, by: FuelMatchKey | None = None
) -> DataFrame:
    """Assign each fuel the subcategory of its last taxonomy row; fuels not ``listed`` are unchanged."""
    by = _resolve_match_key(taxonomy, by)
    join_key = {
        "fuel": fold_case_and_accents("fuel_code") if by == "code" else col("fuel_id")
    }
    last_rows = keep_last_per_group(
        _select_labelled_rows(taxonomy, by).withColumns(join_key), ["fuel"], ["line_no"]
    )
    labels = last_rows.selectExpr("fuel", "subcategory", "parent AS category")
    return update_matching(
        fuels.withColumns(join_key), labels, ["fuel"], "listed"
    ).drop("fuel")


def _append_new_labels(
    existing: DataFrame, labelled_rows: DataFrame, label_column: str
) -> DataFrame:
    new_entries = build_new_lookup_entries(
        existing, labelled_rows, [label_column], f"{label_column}_id", ["line_no"]
    )
    return existing.unionByName(new_entries.select(*existing.columns))


def prepare_hierarchy_changes(
    warehouse: Warehouse, taxonomy: DataFrame, by: FuelMatchKey | None = None
) -> list[Change]:
    """Return the changes that :func:`load_fuel_hierarchy` commits, with the fuels change first."""
    by = _resolve_match_key(taxonomy, by)
    labelled_rows = _select_labelled_rows(taxonomy, by)
    categories = _append_new_labels(
        warehouse["fuel_categories"], labelled_rows, "category"
    )
    parents = keep_first_per_group(labelled_rows, ["subcategory"], ["line_no"]).join(
        categories, "category"
    )
    parent_ids = parents.select("subcategory", "category_id")
    updated_subcategories = update_matching(
        warehouse["fuel_subcategories"], parent_ids, ["subcategory"]
    )
    subcategories = _append_new_labels(
        updated_subcategories.drop("matched"), parents, "subcategory"
    )
    unlabelled_rows = taxonomy.filter(f"NOT {_has_labels_sql(by)}").selectExpr(
        "'fuel_taxonomy' AS source",
        "line_no AS seq",
        "'no_label' AS reason",
        f"{build_payload_sql(taxonomy.columns)} AS payload",
    )
    return [
        Replace("fuels", classify_fuels(warehouse["fuels"], taxonomy, by)),
        Replace("fuel_categories", categories),
        Replace("fuel_subcategories", subcategories),
        quarantine(unlabelled_rows),
    ]


def load_fuel_hierarchy(
    warehouse: Warehouse, taxonomy: DataFrame, by: FuelMatchKey | None = None
) -> DataFrame:
    """Assign ids to new categories and subcategories in file order, and link the fuels to them.

    Rows are matched to fuels ``by`` code or id. Rows missing either label are quarantined; when
    matching by id, an empty label counts as missing. Returns the result of :func:`classify_fuels`.
    """
    changes = prepare_hierarchy_changes(warehouse, taxonomy, by)
    warehouse.commit(*changes)
    return changes[0].rows


def summarize_reclassified_generation(
    production: DataFrame, old_fuels: DataFrame, new_fuels: DataFrame
) -> DataFrame:
    """Aggregate yearly generation by the fuels' category and subcategory before and after a load."""
    old_labels, new_labels = (
        fuels.selectExpr(
            "fuel_id", *(f"{c} AS {prefix}_{c}" for c in ("category", "subcategory"))
        )
        for prefix, fuels in {"old": old_fuels, "new": new_fuels}.items()
    )
    return (
        production.groupBy("fuel_id", report_year())
        .agg(expr("count(*) AS facts"), total_generation())
        .join(old_labels, "fuel_id")
        .join(new_labels, "fuel_id")
        .groupBy("year", *old_labels.columns[1:], *new_labels.columns[1:])
        .agg(expr("count(*) AS fuels"), expr("sum(facts) AS facts"), total_generation())
    )
