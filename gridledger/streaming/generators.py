"""Streaming jobs for generator snapshots. Batches may arrive in any order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridledger.domain import GENERATOR_KEY, CHRONOLOGICAL_ORDER
from gridledger.loads.history import extend_status_history
from gridledger.sources.changes import Upsert
from gridledger.sources.records import parse_generator_snapshots
from gridledger.sources.warehouse import Warehouse
from gridledger.streaming.landing import Landing

# Feed fields required by each job, in addition to the arrival order columns.
STATUS_FIELDS = ["plant_id", "period", "gen_id", "status"]
FLEET_FIELDS = [*STATUS_FIELDS, "entity_id", "nameplate_mw"]


def maintain_status_runs(warehouse: Warehouse, landing: Landing) -> None:
    """Update ``status_runs``; a late snapshot splits or extends the run its month falls into."""

    def process_batch(batch: DataFrame) -> None:
        warehouse.commit(*extend_status_history(warehouse, batch, "status_runs"))

    snapshots_df = parse_generator_snapshots(
        landing.read(warehouse.spark, "generator_feed")
    )
    landing.run(
        snapshots_df.select(*GENERATOR_KEY, *CHRONOLOGICAL_ORDER, "status"),
        process_batch,
    )


def get_latest_fleet(feed_df: DataFrame) -> DataFrame:
    """Return each generator's first and last month, with the last month's first-reported values."""
    ranking_expr = "struct(-unix_date(report_month), seq, record_no, status, entity_id, nameplate_mw)"
    return (
        parse_generator_snapshots(feed_df)
        .groupBy(*GENERATOR_KEY)
        .agg(
            expr("min(report_month) AS first_month"),
            expr("max(report_month) AS last_month"),
            expr(f"min({ranking_expr}) AS newest"),
        )
        .selectExpr(
            "* EXCEPT (newest)",
            "newest.status",
            "newest.entity_id",
            "newest.nameplate_mw",
        )
    )


def maintain_fleet(warehouse: Warehouse, landing: Landing) -> None:
    """Upsert changes into ``current_fleet``, keeping one row of state per generator."""

    def upsert_batch(updates_df: DataFrame) -> None:
        warehouse.commit(Upsert("current_fleet", updates_df))

    landing.run(
        get_latest_fleet(landing.read(warehouse.spark, "generator_feed")),
        upsert_batch,
        "update",
    )
