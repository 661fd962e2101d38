"""Load owners from each generator's first snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridledger.domain import GENERATOR_KEY, CHRONOLOGICAL_ORDER
from gridledger.functions.text import fold_case_and_accents
from gridledger.operators.clashes import resolve_unique_conflicts
from gridledger.operators.groups import keep_first_per_group
from gridledger.operators.merging import (
    find_rows_to_insert,
    build_code_lookup,
    resolve_code,
)
from gridledger.scratch import materialize
from gridledger.sources.changes import Append, Change
from gridledger.sources.quarantine import build_payload_sql, quarantine
from gridledger.sources.records import parse_generator_snapshots
from gridledger.sources.warehouse import Warehouse

_OWNER_RECORD_ORDER = ["plant_id", *CHRONOLOGICAL_ORDER]
_OWNER_RECORD_COLUMNS = [
    "entity_id",
    "entity_name",
    "sector_code",
    *_OWNER_RECORD_ORDER,
]


def get_first_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each generator's oldest snapshot, which determines its stored attributes."""
    return keep_first_per_group(snapshots, GENERATOR_KEY, CHRONOLOGICAL_ORDER)


def _select_owner_records(first_snapshots: DataFrame) -> DataFrame:
    return first_snapshots.filter("entity_id IS NOT NULL").select(
        *_OWNER_RECORD_COLUMNS
    )


def build_sector_lookup(sectors: DataFrame, order_by: str) -> DataFrame:
    """Build a lookup from a sector's ``code`` to its first non-null ``description``."""
    valid_sectors = sectors.filter("description IS NOT NULL")
    return build_code_lookup(valid_sectors, "code", order_by, sector_name="description")


def prepare_new_owners(
    warehouse: Warehouse, first_snapshots: DataFrame, sectors: DataFrame
) -> Change:
    """Prepare an append of the first record for each new owner id. Names need not be unique."""
    new_owners = find_rows_to_insert(
        warehouse["entities"],
        _select_owner_records(first_snapshots),
        ["entity_id"],
        _OWNER_RECORD_ORDER,
    )
    return Append("entities", resolve_code(new_owners, "sector_code", sectors))


def load_entities(warehouse: Warehouse, feed: DataFrame) -> None:
    """Insert the first record of each new owner in a generator feed. Stored owners are unchanged."""
    first_snapshots = get_first_snapshots(parse_generator_snapshots(feed))
    warehouse.commit(
        prepare_new_owners(
            warehouse,
            first_snapshots,
            build_sector_lookup(warehouse["sectors"], "lookup_id"),
        )
    )


def validate_unique_names(entities: DataFrame, first_snapshots: DataFrame) -> DataFrame:
    """Return one row per new owner id, flagged ``accepted`` if it passes the unique name check.

    The row is the id's accepted record, or its first record if all of its names are already in use.
    """
    name_key = {"name_key": fold_case_and_accents("entity_name")}
    new_owner_records = _select_owner_records(first_snapshots).join(
        entities.select("entity_id"), "entity_id", "anti"
    )
    candidates = materialize(new_owner_records.withColumns(name_key))
    accepted = resolve_unique_conflicts(
        entities.withColumns(name_key),
        candidates,
        ["entity_id", "name_key"],
        _OWNER_RECORD_ORDER,
    )
    validated = accepted.withColumn("accepted", expr("true")).unionByName(
        candidates.withColumn("accepted", expr("false"))
    )
    return keep_first_per_group(
        validated, ["entity_id"], ["accepted DESC", *_OWNER_RECORD_ORDER]
    ).drop("name_key")


def load_entities_unique_names(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Insert new owners with unused names, quarantine the rest and return the validation results."""
    first_snapshots = get_first_snapshots(parse_generator_snapshots(feed))
    validated = materialize(
        validate_unique_names(warehouse["entities"], first_snapshots)
    )
    sectors = build_sector_lookup(warehouse["sectors"], "lookup_id")
    new_owners = resolve_code(validated.filter("accepted"), "sector_code", sectors)
    rejected = validated.filter("NOT accepted").selectExpr(
        "'owners' AS source",
        *_OWNER_RECORD_ORDER,
        "'name_taken' AS reason",
        "entity_name AS bad_value",
        f"{build_payload_sql(_OWNER_RECORD_COLUMNS)} AS payload",
    )
    warehouse.commit(Append("entities", new_owners), quarantine(rejected))
    return validated
