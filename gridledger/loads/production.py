"""Load monthly generation records into one production fact per plant, month and fuel."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from gridledger.domain import ARRIVAL_ORDER, FACT_KEY
from gridledger.loads.batch import PreparedLoad, commit_loads
from gridledger.loads.lookups import merge_fuel_lists
from gridledger.loads.plants import find_production_only_plants
from gridledger.loads.screening import (
    filter_accepted,
    filter_accepted_generation,
    quarantine_rejected,
    validate_production_records,
)
from gridledger.operators.groups import keep_first_per_group
from gridledger.scratch import (
    materialize,
    materialize_all,
    observe_metrics,
    scratch_scope,
    temp_table,
)
from gridledger.session import run_concurrently
from gridledger.sources.changes import Append, Upsert
from gridledger.sources.records import MEASURE_COLUMNS, drop_subtotals
from gridledger.sources.responses import (
    deduplicate_plant_listings,
    flatten_list_responses,
    filter_plant_list_responses,
    flatten_production_responses,
)
from gridledger.sources.warehouse import Warehouse

OnDuplicate = Literal["first", "sum"]

# Target records per commit in a resumable load, which limits the work lost to an interruption.
RECORDS_PER_CHUNK = 2_000_000_000
MIN_CHUNKS = 3

# Broadcast threshold: this many plant ids take tens of megabytes on each executor.
BROADCAST_PLANTS = 2_000_000

_ARRIVAL_STRUCT = f"struct({', '.join(ARRIVAL_ORDER)})"
_UNIT_COLUMNS = ("net_units", "gross_units")
_PRIME_MOVER_KEY = [*FACT_KEY, "prime_mover"]


def first_facts(records: DataFrame) -> DataFrame:
    """Return the first accepted record for each plant, month and fuel."""
    return keep_first_per_group(records, FACT_KEY, ARRIVAL_ORDER)


def summed_facts(records: DataFrame) -> DataFrame:
    """Build facts by summing the first accepted record of each of a fuel's ``prime_movers``.

    ``first_net`` is the net generation that :func:`first_facts` would have kept instead.
    """
    return (
        keep_first_per_group(records, _PRIME_MOVER_KEY, ARRIVAL_ORDER)
        .groupBy(*FACT_KEY)
        .agg(
            expr("count(*) AS prime_movers"),
            *(expr(f"sum({column}) AS {column}") for column in MEASURE_COLUMNS),
            expr(f"min_by(net_generation, {_ARRIVAL_STRUCT}) AS first_net"),
            *(
                expr(f"min_by({unit_column}, {_ARRIVAL_STRUCT}) AS {unit_column}")
                for unit_column in _UNIT_COLUMNS
            ),
        )
    )


def find_new_facts(
    stored: DataFrame, records: DataFrame, on_duplicate: OnDuplicate = "first"
) -> DataFrame:
    """Build facts from accepted records, excluding those whose key is already in ``stored``."""
    facts = {"first": first_facts, "sum": summed_facts}[on_duplicate](records)
    return facts.join(stored, FACT_KEY, "anti")


def _read_candidate_duplicates(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Read the stored facts that ``records`` may duplicate, filtered by plant to reduce shuffle.

    If there are too many plants to broadcast, return all facts in the matching buckets and months.
    """
    if not warehouse.has_table("production"):
        return warehouse.stored("production")
    plant_ids, get_metrics = observe_metrics(
        records.select("plant_id").distinct(), plants="count(*)"
    )
    stored, materialized_ids = run_concurrently(
        warehouse.spark,
        lambda: warehouse.near("production", records),
        lambda: materialize(plant_ids),
    )
    if get_metrics().get("plants", 0) > BROADCAST_PLANTS:
        return stored
    return stored.join(broadcast(materialized_ids), "plant_id", "semi")


def prepare_production_load(
    warehouse: Warehouse,
    responses: DataFrame,
    fuels: DataFrame,
    on_duplicate: OnDuplicate = "first",
) -> PreparedLoad:
    """Prepare the new facts, plants and quarantine rows from production responses.

    Plant lists in the responses are also stored, to supply plant names for this and later loads.
    """
    validated, listings = materialize_all(
        validate_production_records(flatten_production_responses(responses), fuels),
        flatten_list_responses(filter_plant_list_responses(responses)),
    )
    stored_listings = warehouse["listed_plants"]
    new_listings = deduplicate_plant_listings(listings).join(
        stored_listings, ["feed", "plant_id"], "anti"
    )
    plants = find_production_only_plants(
        warehouse["plants"], validated, stored_listings.unionByName(new_listings)
    )
    records = filter_accepted_generation(validated)
    facts = find_new_facts(
        _read_candidate_duplicates(warehouse, records), records, on_duplicate
    )
    quarantine_change = quarantine_rejected(
        validated.unionByName(listings, allowMissingColumns=True)
    )
    new_plants, *staged_changes = run_concurrently(
        warehouse.spark,
        lambda: materialize(plants),
        lambda: warehouse.stage("production", facts),
        lambda: warehouse.stage("listed_plants", new_listings),
    )
    return PreparedLoad(new_plants, [*staged_changes, quarantine_change])


def load_production(
    warehouse: Warehouse,
    responses: DataFrame,
    facets: DataFrame,
    on_duplicate: OnDuplicate = "first",
) -> None:
    """Add production-only fuels, then load the saved production responses in a single commit."""
    merge_fuel_lists(warehouse, facets)
    with scratch_scope(warehouse.spark):
        load = prepare_production_load(
            warehouse, responses, warehouse["fuels"], on_duplicate
        )
        commit_loads(warehouse, load)


def load_production_records(
    warehouse: Warehouse, feed: DataFrame, into: str = "production"
) -> None:
    """Append a feed's facts that are not stored yet, and quarantine its invalid records."""
    with scratch_scope(warehouse.spark):
        validated = materialize(
            validate_production_records(drop_subtotals(feed), warehouse["fuels"])
        )
        records = filter_accepted(validated)
        facts = find_new_facts(warehouse.near(into, records), records)
        warehouse.commit(Append(into, facts), quarantine_rejected(validated))


def resume_production_load(
    warehouse: Warehouse,
    feed: DataFrame,
    lots: int | None = None,
    max_commits: int | None = None,
) -> bool:
    """Load the plants that have no facts yet, committing in ``lots`` chunks hashed by plant id.

    Each plant is committed atomically, so any stored fact marks its plant as loaded. A run that
    was interrupted or reached ``max_commits`` can simply be restarted. Returns whether the load
    is complete. By default, the number of chunks scales with the size of the feed.
    """
    lots = lots or max(MIN_CHUNKS, feed.count() // RECORDS_PER_CHUNK)
    with temp_table(
        warehouse["production"].select("plant_id").distinct()
    ) as loaded_plants:
        pending_records = drop_subtotals(feed).join(loaded_plants, "plant_id", "anti")
        validated = validate_production_records(pending_records, warehouse["fuels"])
        chunk_id_sql = f"pmod(xxhash64(plant_id), {lots:d}) AS lot"
        staged = materialize(validated.selectExpr("*", chunk_id_sql), split_by="lot")
        # Plants with no valid records stay pending forever, so process fully rejected chunks last.
        chunk_stats = (
            staged.groupBy("lot")
            .agg(expr("bool_and(reason IS NOT NULL) AS barren"))
            .collect()
        )
        pending_chunks = sorted((row.barren, row.lot) for row in chunk_stats)
        for _, chunk_id in pending_chunks[:max_commits]:
            records = staged.filter(f"lot = {chunk_id}")
            facts_change = Append("production", first_facts(filter_accepted(records)))
            warehouse.commit(facts_change, quarantine_rejected(records))
    return max_commits is None or len(pending_chunks) <= max_commits


def build_fact_upserts(production: DataFrame, records: DataFrame) -> DataFrame:
    """Build the facts to upsert from accepted ``records``, with the ``action`` and old values.

    Each fact takes the latest values from the prime mover that reported it first.
    """
    values_struct = f"struct({', '.join([*MEASURE_COLUMNS, *_UNIT_COLUMNS])})"
    incoming = (
        records.groupBy(*_PRIME_MOVER_KEY)
        .agg(
            expr(f"min({_ARRIVAL_STRUCT}) AS first"),
            expr(f"max_by({values_struct}, {_ARRIVAL_STRUCT}) AS last"),
        )
        .groupBy(*FACT_KEY)
        .agg(expr("min_by(last, first) AS fresh"))
        .select(*FACT_KEY, "fresh.*")
    )
    stored = production.selectExpr(
        *FACT_KEY,
        "net_generation AS old_net",
        "gross_generation AS old_gross",
        "true AS stored",
    )
    is_unchanged = "net_generation <=> old_net AND gross_generation <=> old_gross"
    return (
        incoming.join(stored, FACT_KEY, "left")
        .filter(f"stored IS NULL OR NOT ({is_unchanged})")
        .withColumn("action", expr("if(stored, 'update', 'insert')"))
        .select(
            *FACT_KEY,
            "action",
            *MEASURE_COLUMNS,
            "old_net",
            "old_gross",
            *_UNIT_COLUMNS,
        )
    )


def apply_production_revisions(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Upsert facts from a newer extract, rewriting only the partitions that change.

    No rows are deleted. Returns the applied changes from :func:`build_fact_upserts`.
    """
    with scratch_scope(warehouse.spark) as retain:
        validated = materialize(
            validate_production_records(drop_subtotals(feed), warehouse["fuels"])
        )
        records = filter_accepted(validated)
        upserts = retain(
            build_fact_upserts(warehouse.near("production", records), records)
        )
        warehouse.commit(Upsert("production", upserts), quarantine_rejected(validated))
    return upserts
