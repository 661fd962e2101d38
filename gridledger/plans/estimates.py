"""Approximate reports that trade a small, bounded error for fixed-size state per group."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridledger.plans.selections import (
    classified_fuels,
    generating_facts,
    filter_measured,
    report_year,
)
from gridledger.schemas import TableProvider

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def reporting_plants(tables: TableProvider) -> DataFrame:
    """Estimate distinct generating plants per subcategory: by state, by year, by both and overall.

    HyperLogLog sketches are built once at the finest grain and merged for the coarser grains.
    """
    grains = [["state", "year"], ["state"], ["year"], []]
    return (
        tables["production"]
        .filter("net_generation > 0")
        .join(classified_fuels(tables), "fuel_id")
        .groupBy("plant_id", "subcategory", report_year())
        .agg(expr("count(*) AS facts"))
        .join(tables["plants"], "plant_id")
        .groupBy("subcategory", "state", "year")
        .agg(
            expr("sum(facts) AS facts"),
            expr(f"hll_sketch_agg(plant_id, {SKETCH_BITS}) AS seen"),
        )
        .groupingSets(
            [["subcategory", *grain] for grain in grains],
            "subcategory",
            "state",
            "year",
        )
        .agg(
            expr("sum(facts) AS facts"),
            expr("hll_sketch_estimate(hll_union_agg(seen)) AS plants"),
        )
    )


def generation_quantiles(tables: TableProvider) -> DataFrame:
    """Estimate monthly generation quantiles per subcategory and year, with exact min and max."""
    probabilities_sql = ", ".join(map(str, QUANTILES.values()))
    return (
        filter_measured(generating_facts(tables))
        .groupBy("subcategory", report_year())
        .agg(
            expr("count(*) AS facts"),
            expr("min(net_generation) AS lowest"),
            expr("max(net_generation) AS highest"),
            expr(
                f"percentile_approx(net_generation, array({probabilities_sql}), {QUANTILE_ACCURACY}) AS q"
            ),
        )
        .selectExpr(
            "* EXCEPT (q)", *(f"q[{i}] AS {name}" for i, name in enumerate(QUANTILES))
        )
    )
