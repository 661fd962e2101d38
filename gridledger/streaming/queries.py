"""Queries that replay an archived feed through a streaming job and return its output table.

The jobs write to a scratch warehouse, and stop and restart between batches.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridledger.loads.build import count_rows_per_plant
from gridledger.sources.folder import (
    DataFolder,
    create_scratch_warehouse,
    prepare_dry_run,
)
from gridledger.sources.records import get_arrival_order_columns
from gridledger.streaming import generation, generators, responses
from gridledger.streaming.replay import replay


def _select_feed_fields(feed: DataFrame, fields: list[str]) -> DataFrame:
    return feed.select(*get_arrival_order_columns(feed), *fields)


def ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all responses incrementally into a new warehouse and return row counts per plant."""
    inputs = DataFolder(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, data_dir)
    job = partial(
        responses.ingest_incremental, warehouse, facets=inputs["facet_values"]
    )
    replay(inputs["feed_responses"], "response_id", job)
    return count_rows_per_plant(warehouse).drop("classified_facts")


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return response, failure and record counts per endpoint and hour."""
    inputs, warehouse = prepare_dry_run(spark, data_dir)
    replay(
        inputs["feed_responses"],
        "response_id",
        partial(responses.watch_fetch, warehouse),
    )
    return warehouse["fetch_health"]


def stream_status_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each generator's intervals of unchanged status."""
    inputs, warehouse = prepare_dry_run(spark, data_dir)
    archive_df = _select_feed_fields(inputs["generator_feed"], generators.STATUS_FIELDS)
    replay(archive_df, "seq", partial(generators.maintain_status_runs, warehouse))
    return warehouse["status_runs"].select(
        "plant_id", "gen_id", "start_month", "end_month", "status", "snapshots"
    )


def stream_current_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each generator's latest status, owner and capacity."""
    inputs, warehouse = prepare_dry_run(spark, data_dir)
    archive_df = _select_feed_fields(inputs["generator_feed"], generators.FLEET_FIELDS)
    replay(archive_df, "seq", partial(generators.maintain_fleet, warehouse))
    return warehouse["current_fleet"]


def stream_production_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first accepted record for each plant, month and fuel."""
    inputs, warehouse = prepare_dry_run(spark, data_dir)
    replay(
        inputs["production_feed"], "seq", partial(generation.maintain_facts, warehouse)
    )
    return warehouse["streamed_production"].drop("year")


def stream_monthly_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals per subcategory with all revisions applied."""
    inputs, warehouse = prepare_dry_run(spark, data_dir)
    archive_df = _select_feed_fields(
        inputs["production_feed"], generation.TOTALS_FIELDS
    )
    replay(archive_df, "seq", partial(generation.maintain_monthly_totals, warehouse))
    return generation.get_totals_by_subcategory(warehouse)
