"""Replay rejected generation records from quarantine without refetching them."""

from pyspark.sql import DataFrame

from gridledger.domain import FACT_KEY
from gridledger.loads.production import find_new_facts
from gridledger.loads.screening import validate_production_records
from gridledger.operators.groups import flag_matching_groups
from gridledger.schemas import TABLES
from gridledger.scratch import materialize, scratch_scope
from gridledger.sources.changes import Append, Patch
from gridledger.sources.warehouse import Warehouse

_QUARANTINE_KEY = list(TABLES["quarantine"].key)
# Responses contain records from both feeds; only generation records have a prime mover.
_GENERATION_RECORD_CONDITION = """source IN ('production_feed', 'feed_responses') AND record_no >= 0
    AND array_contains(json_object_keys(payload), 'prime_mover')"""


def parse_quarantined_records(quarantine: DataFrame) -> DataFrame:
    """Return the raw quarantined generation records, each with its quarantine entry as ``held``."""
    record_sql = f"from_json(payload, '{TABLES['production_feed'].ddl}') AS record"
    entries = quarantine.filter(_GENERATION_RECORD_CONDITION).selectExpr(
        "struct(*) AS held", record_sql
    )
    return entries.select(
        "record.*", "held.source", "held.record_no", "held.payload_hash", "held"
    )


def replay_quarantine(warehouse: Warehouse) -> DataFrame:
    """Load quarantined generation records that are now valid, e.g. because their fuel was added.

    For duplicate keys, a stored fact takes precedence, then the first record. Only records rejected
    again stay in quarantine, with their current reason. Facts and quarantine are updated in one
    commit, so an interruption cannot lose or duplicate records.
    Returns each record's ``first_reason`` and ``outcome``: inserted, duplicate or refused.
    """
    with scratch_scope(warehouse.spark) as materialize_result:
        quarantined = parse_quarantined_records(warehouse["quarantine"])
        validated = materialize(
            validate_production_records(quarantined, warehouse["fuels"])
        )
        accepted = validated.filter("reason IS NULL").drop("held")
        new_facts = materialize(
            find_new_facts(warehouse.near("production", accepted), accepted)
        )
        outcomes = materialize_result(
            flag_matching_groups(
                validated, new_facts, _QUARANTINE_KEY, "inserted"
            ).selectExpr(
                *_QUARANTINE_KEY,
                *FACT_KEY,
                "held.reason AS first_reason",
                "if(inserted, 'inserted', if(reason IS NULL, 'duplicate', 'refused')) AS outcome",
                "reason",
            )
        )
        changed = validated.filter(
            "NOT (reason <=> held.reason AND bad_value <=> held.bad_value)"
        )
        rejected = TABLES["quarantine"].conform(
            changed.filter("reason IS NOT NULL"), "true stays"
        )
        patch_rows = rejected.union(changed.selectExpr("held.*", "false"))
        warehouse.commit(
            Append("production", new_facts), Patch("quarantine", patch_rows)
        )
    return outcomes
