"""Streaming jobs that ingest saved responses and monitor fetch health."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, window

from gridledger.loads.batch import commit_loads
from gridledger.loads.inventory import prepare_generator_load
from gridledger.loads.lookups import load_lookups, merge_fuel_lists
from gridledger.loads.plants import backfill_plant_names
from gridledger.loads.production import prepare_production_load
from gridledger.session import run_concurrently
from gridledger.sources.changes import Replace
from gridledger.sources.responses import classify_responses, flatten_generator_responses
from gridledger.sources.warehouse import Warehouse
from gridledger.streaming.landing import Landing

_LOOKUP_STAGE = "ingest/lookups"


def ingest_batch(
    warehouse: Warehouse, responses_df: DataFrame, facets: DataFrame
) -> None:
    """Merge a batch of responses from both feeds in one commit; a plant may span batches."""
    snapshots_df = flatten_generator_responses(responses_df)
    loads = run_concurrently(
        warehouse.spark,
        lambda: prepare_generator_load(
            warehouse, snapshots_df, facets, in_batches=True
        ),
        lambda: prepare_production_load(warehouse, responses_df, warehouse["fuels"]),
    )
    commit_loads(warehouse, *loads)
    backfill_plant_names(warehouse)


def ingest_incremental(
    warehouse: Warehouse, landing: Landing, facets: DataFrame
) -> None:
    """Incrementally load responses that arrive in ID order into the warehouse.

    The warehouse may be new, or already built or imported. Lookup tables are populated on the first
    run; refresh them with the lookup load if codes change.
    """
    if _LOOKUP_STAGE not in warehouse.finished_stages:
        load_lookups(warehouse, facets)
        merge_fuel_lists(warehouse, facets)
        warehouse.mark_finished(_LOOKUP_STAGE)
    responses_df = landing.read(warehouse.spark, "feed_responses")
    landing.run(responses_df, lambda batch: ingest_batch(warehouse, batch, facets))


def aggregate_hourly_health(responses_df: DataFrame) -> DataFrame:
    """Count responses, unusable responses and records received per endpoint and UTC hour."""
    return (
        classify_responses(responses_df)
        .groupBy("endpoint", window("fetched_at", "1 hour"))
        .agg(
            expr("count(*) AS responses"),
            expr("count_if(outcome != 'ok') AS unusable"),
            expr("sum(records) AS records"),
        )
        .selectExpr(
            "endpoint", "window.start AS hour_start", "responses", "unusable", "records"
        )
    )


def watch_fetch(warehouse: Warehouse, landing: Landing) -> None:
    """Update ``fetch_health``, keeping one row of state per endpoint and hour."""
    health_df = aggregate_hourly_health(landing.read(warehouse.spark, "feed_responses"))
    landing.run(
        health_df,
        lambda batch: warehouse.commit(Replace("fetch_health", batch)),
        "complete",
    )
