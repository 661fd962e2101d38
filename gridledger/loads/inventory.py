"""Load saved generator responses into counties, plants, owners, generators and intervals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.domain import (
    ISLAND_AUTHORITY,
    ISLAND_STATE,
    CHRONOLOGICAL_ORDER,
    UNKNOWN_AUTHORITY,
)
from gridledger.functions.text import match_text
from gridledger.loads.batch import PreparedLoad, commit_loads
from gridledger.loads.counties import standardize_county_names
from gridledger.loads.history import extend_status_history, replace_status_history
from gridledger.loads.lookups import (
    LOOKUP_FACETS,
    get_facet_entries,
    build_facet_lookup,
)
from gridledger.loads.owners import (
    prepare_new_owners,
    get_first_snapshots,
    build_sector_lookup,
)
from gridledger.loads.plants import build_plant_upserts
from gridledger.loads.screening import (
    filter_accepted,
    quarantine_rejected,
    validate_generator_records,
)
from gridledger.operators.groups import propagate_first_values
from gridledger.operators.merging import resolve_code
from gridledger.schemas import TABLES
from gridledger.scratch import materialize, scratch_scope
from gridledger.session import run_concurrently
from gridledger.sources.changes import Change, Insert
from gridledger.sources.responses import flatten_generator_responses
from gridledger.sources.warehouse import Warehouse


def resolve_authority(first_snapshots: DataFrame, facets: DataFrame) -> DataFrame:
    """Standardize ``ba_code`` against the code list, using a fallback if missing or unlisted.

    The fallback depends on the plant's state, taken from its oldest record.
    """
    authorities = build_facet_lookup(
        facets, LOOKUP_FACETS["balancing_authorities"], "listed"
    )
    with_plant_state = propagate_first_values(
        first_snapshots, ["plant_id"], CHRONOLOGICAL_ORDER, ["state"]
    )
    is_island_state = match_text("state", f"'{ISLAND_STATE}'")
    fallback = F.when(is_island_state, ISLAND_AUTHORITY).otherwise(UNKNOWN_AUTHORITY)
    resolved = resolve_code(with_plant_state, "ba_code", authorities)
    return resolved.withColumn("ba_code", F.coalesce("listed", fallback)).drop("listed")


def build_generator_rows(first_snapshots: DataFrame, facets: DataFrame) -> DataFrame:
    """Build ``generators`` rows from each generator's first accepted snapshot."""
    technologies = build_facet_lookup(facets, LOOKUP_FACETS["technologies"], "listed")
    resolved = resolve_code(
        resolve_authority(first_snapshots, facets), "technology", technologies
    )
    return TABLES["generators"].conform(
        resolved.withColumn("technology", F.col("listed"))
    )


def prepare_generator_load(
    warehouse: Warehouse,
    feed: DataFrame,
    facets: DataFrame,
    *,
    in_batches: bool = False,
) -> PreparedLoad:
    """Prepare a generator feed's changes to plants, owners, generators, intervals and quarantine.

    Stored generators and owners are not updated. The records replace their generators' status
    history, or extend it incrementally if ``in_batches`` is set.
    """
    validated = materialize(
        validate_generator_records(feed, facets, warehouse["fuels"])
    )
    snapshots = filter_accepted(validated)

    def prepare_inventory() -> PreparedLoad:
        first_snapshots = materialize(get_first_snapshots(snapshots))
        stored_plants = warehouse["plants"]
        sectors = build_sector_lookup(get_facet_entries(facets, "sector"), "seq")
        plants, *changes = run_concurrently(
            warehouse.spark,
            lambda: materialize(
                standardize_county_names(
                    stored_plants, build_plant_upserts(stored_plants, first_snapshots)
                )
            ),
            lambda: prepare_new_owners(warehouse, first_snapshots, sectors),
            lambda: Insert("generators", build_generator_rows(first_snapshots, facets)),
        )
        return PreparedLoad(plants, changes)

    def prepare_history() -> list[Change]:
        if in_batches:
            return extend_status_history(warehouse, snapshots, "status_intervals")
        return replace_status_history(warehouse, snapshots)

    load, history_changes = run_concurrently(
        warehouse.spark, prepare_inventory, prepare_history
    )
    return PreparedLoad(
        load.plants, [*load.changes, *history_changes, quarantine_rejected(validated)]
    )


def load_generator_records(
    warehouse: Warehouse, feed: DataFrame, facets: DataFrame
) -> None:
    """Load generator records in a single commit."""
    with scratch_scope(warehouse.spark):
        commit_loads(warehouse, prepare_generator_load(warehouse, feed, facets))


def load_generator_inventory(
    warehouse: Warehouse, responses: DataFrame, facets: DataFrame
) -> None:
    """Load saved generator responses, parsing each only once."""
    load_generator_records(warehouse, flatten_generator_responses(responses), facets)
