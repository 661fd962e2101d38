"""Build a complete warehouse from exported tables or from raw inputs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridledger.loads.batch import PreparedLoad, commit_loads
from gridledger.loads.counties import prepare_new_counties
from gridledger.loads.history import import_intervals
from gridledger.loads.inventory import prepare_generator_load
from gridledger.loads.lookups import find_production_only_fuels, load_lookups
from gridledger.loads.production import prepare_production_load
from gridledger.loads.taxonomy import FuelMatchKey, prepare_hierarchy_changes
from gridledger.quality.constraints import record_violations
from gridledger.repairs.locations import prepare_atlas_changes, log_unlocated_count
from gridledger.schemas import STORED_TABLES, TableProvider
from gridledger.session import run_concurrently
from gridledger.sources.changes import Replace
from gridledger.sources.responses import flatten_generator_responses
from gridledger.sources.warehouse import Warehouse
from gridledger.stages import run_stages


def load_responses(
    warehouse: Warehouse, responses: DataFrame, facets: DataFrame
) -> None:
    """Load both feeds concurrently. Equivalent to loading generators and then production."""

    def prepare_generators() -> PreparedLoad:
        return prepare_generator_load(
            warehouse, flatten_generator_responses(responses), facets
        )

    def prepare_production() -> PreparedLoad:
        staged_fuels = warehouse.stage(
            "fuels", find_production_only_fuels(warehouse, facets)
        )
        load = prepare_production_load(
            warehouse, responses, warehouse["fuels"].union(staged_fuels.rows)
        )
        return PreparedLoad(load.plants, [staged_fuels, *load.changes])

    commit_loads(
        warehouse,
        *run_concurrently(warehouse.spark, prepare_generators, prepare_production),
    )


def load_side_files(
    warehouse: Warehouse,
    taxonomy: DataFrame,
    atlas: DataFrame,
    facets: DataFrame,
    by: FuelMatchKey | None = None,
) -> None:
    """Classify fuels and enrich plants with counties and coordinates from the atlas."""
    fuel_changes, plant_changes = run_concurrently(
        warehouse.spark,
        lambda: prepare_hierarchy_changes(warehouse, taxonomy, by),
        lambda: prepare_atlas_changes(warehouse, atlas, facets),
    )
    warehouse.commit(*plant_changes, *fuel_changes)
    log_unlocated_count(warehouse)


STAGES = {
    "lookups": (load_lookups, ["facet_values"]),
    "responses": (load_responses, ["feed_responses", "facet_values"]),
    "side_files": (load_side_files, ["fuel_taxonomy", "plant_atlas", "facet_values"]),
    "constraints": (record_violations, ["facet_values"]),
}


def build_warehouse(
    warehouse: Warehouse, inputs: TableProvider, run: str = "initial"
) -> None:
    """Run all load stages and record any violations in ``constraint_violations``.

    The warehouse tracks the completed stages of each ``run``, so a restart resumes from the
    interrupted stage. Use a new run name to load newer inputs into the same warehouse.
    """
    run_stages(warehouse, inputs, run, STAGES)


def create_warehouse(warehouse: Warehouse, exported_tables: TableProvider) -> None:
    """Overwrite the six reporting tables with exported data, in a layout suited to the reports."""
    changes = [
        Replace(name, exported_tables[name])
        for name in STORED_TABLES
        if name != "status_intervals"
    ]
    if warehouse.has_table("counties"):
        changes.append(
            prepare_new_counties(warehouse, exported_tables["plants"], "plant_id")
        )
    warehouse.commit(
        *changes, *import_intervals(warehouse, exported_tables["status_intervals"])
    )


def summarize_tables(warehouse: Warehouse) -> DataFrame:
    """Return row counts and control totals per stored table, split by year for the fact table."""
    return warehouse.sql(
        """SELECT 'production' AS table_name, year, count(*) AS row_count,
                  sum(net_generation) AS total
           FROM {production} GROUP BY year
           UNION ALL SELECT 'generators', NULL, count(*), sum(nameplate_mw) FROM {generators}
           UNION ALL SELECT 'status_intervals', NULL, count(*), NULL FROM {status_intervals}
           UNION ALL SELECT 'plants', NULL, count(*), NULL FROM {plants}
           UNION ALL SELECT 'entities', NULL, count(*), NULL FROM {entities}
           UNION ALL SELECT 'fuels', NULL, count(*), NULL FROM {fuels}"""
    )


def count_rows_per_plant(tables: TableProvider) -> DataFrame:
    """Return generator, interval and fact counts and total net generation for each loaded plant."""
    fuel_subcategories = tables["fuels"].select("fuel_id", "subcategory")
    facts = tables["production"].join(fuel_subcategories, "fuel_id", "left")
    combined = facts.selectExpr(
        "plant_id", "'facts' AS kind", "subcategory", "net_generation"
    )
    for kind, table in {
        "generators": "generators",
        "intervals": "status_intervals",
    }.items():
        tagged_rows = tables[table].selectExpr("plant_id", f"'{kind}' AS kind")
        combined = combined.unionByName(tagged_rows, allowMissingColumns=True)
    return combined.groupBy("plant_id").agg(
        *(
            expr(f"count_if(kind = '{k}') AS {k}")
            for k in ("generators", "intervals", "facts")
        ),
        expr("count(subcategory) AS classified_facts"),
        expr("sum(net_generation) AS net_generation"),
    )
