"""Streaming jobs for generation records.

A record can duplicate or revise a fact of any age, so these jobs need the full history. They look
up only the batch's months in append-only tables instead of holding every fact in streaming state.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridledger.domain import ARRIVAL_ORDER, FACT_KEY
from gridledger.loads.production import load_production_records
from gridledger.loads.screening import filter_accepted, validate_production_records
from gridledger.plans.selections import generating_fuels
from gridledger.schemas import GENERATION_TOTAL_TYPE
from gridledger.sources.changes import Replace
from gridledger.sources.records import drop_subtotals, parse_production_records
from gridledger.sources.warehouse import Warehouse
from gridledger.streaming.landing import Landing

# Feed fields required for the monthly totals, in addition to the arrival order columns.
TOTALS_FIELDS = ["plant_id", "period", "fuel_code", "prime_mover", "net_generation"]


def append_first_facts(warehouse: Warehouse, batch: DataFrame) -> None:
    """Append the batch's previously unseen facts and quarantine its invalid records."""
    load_production_records(warehouse, batch, into="streamed_production")


def maintain_facts(warehouse: Warehouse, landing: Landing) -> None:
    """Load ``streamed_production`` from records that arrive in ``seq`` order."""
    records_df = landing.read(warehouse.spark, "production_feed")
    landing.run(records_df, lambda batch: append_first_facts(warehouse, batch))


def _get_latest_revisions(existing_df: DataFrame, batch: DataFrame) -> DataFrame:
    """Return batch records that are the latest per fact and prime mover, with prior values."""
    fields = [
        *FACT_KEY,
        "prime_mover",
        f"struct({', '.join(ARRIVAL_ORDER)}, net_generation) AS record",
    ]
    combined_df = existing_df.selectExpr(*fields, "false AS fresh").union(
        batch.selectExpr(*fields, "true")
    )
    return (
        combined_df.groupBy(*FACT_KEY, "prime_mover")
        .agg(
            expr("max(record) AS new"),
            expr("max(record) FILTER (WHERE NOT fresh) AS old"),
        )
        .filter("NOT new <=> old")
        .selectExpr("*", "new.*", "old.seq AS old_seq", "old.net_generation AS old_net")
    )


def revise_monthly_totals(warehouse: Warehouse, batch: DataFrame) -> None:
    """Apply a batch's deltas to the monthly totals without a full recomputation.

    Totals and revision history are updated in one commit, so reprocessing a batch has no effect.
    """
    validated_df = validate_production_records(
        batch, warehouse["fuels"], measures=["net"]
    )
    existing_df = warehouse.near(
        "generation_revisions", parse_production_records(batch)
    )
    staged_revisions = warehouse.stage(
        "generation_revisions",
        _get_latest_revisions(existing_df, filter_accepted(validated_df)),
    )
    deltas_df = staged_revisions.rows.selectExpr(
        "report_month",
        "fuel_id",
        "int(old_seq IS NULL) AS records",
        "int(net_generation IS NOT NULL) - int(old_net IS NOT NULL) AS measured",
        "coalesce(net_generation, 0) - coalesce(old_net, 0) AS net_generation",
    )
    totals_df = (
        warehouse["monthly_generation"]
        .unionByName(deltas_df)
        .groupBy("report_month", "fuel_id")
        .agg(
            *(
                expr(f"sum({c}) AS {c}")
                for c in ("records", "measured", "net_generation")
            )
        )
    )
    warehouse.commit(staged_revisions, Replace("monthly_generation", totals_df))


def maintain_monthly_totals(warehouse: Warehouse, landing: Landing) -> None:
    """Update ``monthly_generation`` from records and revisions that may arrive out of order."""
    feed_df = drop_subtotals(landing.read(warehouse.spark, "production_feed"))
    landing.run(feed_df, lambda batch: revise_monthly_totals(warehouse, batch))


def get_totals_by_subcategory(warehouse: Warehouse) -> DataFrame:
    """Return monthly totals by subcategory, excluding energy storage.

    Totals are stored per fuel, so fuels can safely be reclassified.
    """
    return (
        warehouse["monthly_generation"]
        .join(generating_fuels(warehouse), "fuel_id")
        .groupBy("report_month", "subcategory")
        .agg(
            expr("sum(records) AS records"),
            expr("if(sum(measured) > 0, sum(net_generation), NULL)")
            .cast(GENERATION_TOTAL_TYPE)
            .alias("net_generation"),
        )
    )
