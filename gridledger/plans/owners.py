"""Reports on capacity ownership and the generation attributed to owners."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridledger.domain import REPORT_DATE
from gridledger.functions.ratios import ratio
from gridledger.operators.components import connected_components
from gridledger.operators.groups import join_group_values
from gridledger.operators.intervals import (
    COVERS_MONTH,
    join_covering_intervals,
    compute_interval_totals,
)
from gridledger.plans.capacity import capacity_mw_sql
from gridledger.plans.output import explode_reported_months, aggregate_plant_years
from gridledger.plans.selections import (
    generators_as_of,
    filter_measured,
    service_intervals,
)
from gridledger.schemas import TableProvider
from gridledger.scratch import materialize_all


def capacity_by_entity(tables: TableProvider, as_of: date = REPORT_DATE) -> DataFrame:
    """Rank owners with a non-null sector by their in-service and standby capacity."""
    return (
        generators_as_of(tables, as_of)
        .groupBy("entity_id")
        .agg(expr("sum(nameplate_mw) AS capacity_mw"))
        .join(tables["entities"].filter("sector_code IS NOT NULL"), "entity_id")
        .select("entity_id", "entity_name", "capacity_mw", "sector_code", "sector_name")
        .orderBy("capacity_mw", ascending=False)
    )


def concentration(tables: TableProvider, as_of: date = REPORT_DATE) -> DataFrame:
    """Return each state's largest owner and Herfindahl-Hirschman index (HHI) of capacity shares."""
    return (
        generators_as_of(tables, as_of)
        .filter("entity_id IS NOT NULL AND nameplate_mw > 0")
        .groupBy("plant_id", "entity_id")
        .agg(expr("sum(nameplate_mw) AS mw"))
        .join(tables["plants"], "plant_id")
        .groupBy("state", "entity_id")
        .agg(expr(capacity_mw_sql("sum(mw)", "mw")))
        .groupBy("state")
        .agg(
            expr("count(*) AS owners"),
            expr(capacity_mw_sql("sum(mw)", "capacity_mw")),
            expr("min_by(entity_id, struct(-mw, entity_id)) AS top_entity_id"),
            ratio("max(mw)", "sum(mw)").alias("top_share"),
            ratio("sum(mw * mw)", "pow(sum(mw), 2)").alias("concentration"),
        )
    )


def _compute_ownership_stakes(
    intervals: DataFrame, plant_capacity: DataFrame
) -> DataFrame:
    """Compute each owner's ``stake`` per interval of constant owner and plant capacity."""
    owner_capacity = compute_interval_totals(
        intervals, ["plant_id", "entity_id"], {"mw": "nameplate_mw"}
    )
    plant_totals = plant_capacity.selectExpr(
        "plant_id", "start_month AS since", "end_month AS until", "total"
    )
    overlap_condition = "since <= end_month AND start_month <= until"
    return join_group_values(
        owner_capacity, plant_totals, ["plant_id"], where=overlap_condition
    ).select(
        "plant_id",
        "entity_id",
        expr("greatest(start_month, since) AS start_month"),
        expr("least(end_month, until) AS end_month"),
        ratio("mw", "total").alias("stake"),
    )


def attributed_generation(tables: TableProvider) -> DataFrame:
    """Return annual generation per owner, prorating each plant-month by available capacity.

    Unattributed generation gets a null ``entity_id``, so each year's rows sum to its total. Plants
    with many owners can cause skew, so owners are matched only in joins that Spark can split.
    """
    plant_years, intervals = materialize_all(
        aggregate_plant_years(filter_measured(tables["production"])),
        service_intervals(tables).filter("nameplate_mw > 0"),
    )
    plant_capacity = compute_interval_totals(
        intervals, ["plant_id"], {"total": "nameplate_mw"}
    )
    overlaps_year = "year BETWEEN year(start_month) AND year(end_month)"
    with_stakes = join_group_values(
        plant_years,
        _compute_ownership_stakes(intervals, plant_capacity),
        ["plant_id"],
        where=overlaps_year,
    )
    attributed = explode_reported_months(with_stakes).filter(COVERS_MONTH)
    plant_months = explode_reported_months(plant_years.repartition("plant_id"))
    unattributed = join_covering_intervals(
        plant_months, plant_capacity, "plant_id", "anti"
    )
    return (
        attributed.unionByName(unattributed, allowMissingColumns=True)
        .groupBy("entity_id", "year")
        .agg(
            expr("count(DISTINCT plant_id) AS plants"),
            expr("sum(net_generation * coalesce(stake, 1)) AS net_generation"),
        )
    )


def groups(tables: TableProvider) -> DataFrame:
    """Group owners into connected components linked by jointly owned plants.

    Each owner gets an edge to the plant's lowest ``entity_id``, which yields the same components
    as generating all pairwise edges.
    """
    owned_generators = tables["generators"].filter("entity_id IS NOT NULL")
    shared_plants = (
        owned_generators.groupBy("plant_id")
        .agg(expr("min(entity_id) AS other"), expr("max(entity_id) AS highest"))
        .filter("other < highest")
    )
    plant_owners = owned_generators.selectExpr(
        "plant_id", "entity_id AS node"
    ).distinct()
    component_labels = connected_components(
        join_group_values(plant_owners, shared_plants, ["plant_id"])
    )
    owners = (
        owned_generators.groupBy("entity_id")
        .agg(expr("sum(nameplate_mw) AS mw"))
        .join(component_labels.toDF("entity_id", "label"), "entity_id", "left")
        .selectExpr("entity_id", "mw", "coalesce(label, entity_id) AS component")
    )
    group_totals = owners.groupBy("component").agg(
        expr("min(entity_id) AS group_id"),
        expr("count(*) AS group_owners"),
        expr(capacity_mw_sql("sum(mw)", "group_mw")),
    )
    return join_group_values(owners, group_totals, ["component"]).drop(
        "component", "mw"
    )


def transfers(versions: DataFrame) -> DataFrame:
    """Return the count and capacity of generator transfers per year and pair of owners.

    ``versions`` has the ``generator_history`` schema. Versions without an owner are skipped.
    """
    previous_owner_sql = (
        "lag(entity_id) OVER (PARTITION BY plant_id, gen_id ORDER BY version_no)"
    )
    return (
        versions.filter("entity_id IS NOT NULL")
        .selectExpr(
            "*", f"{previous_owner_sql} AS from_entity_id", "entity_id AS to_entity_id"
        )
        .filter("from_entity_id != to_entity_id")
        .groupBy(expr("year(start_month) AS year"), "from_entity_id", "to_entity_id")
        .agg(
            expr("count(*) AS transfers"),
            expr(capacity_mw_sql("sum(nameplate_mw)", "capacity_mw")),
        )
    )
