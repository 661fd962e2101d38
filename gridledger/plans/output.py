"""Monthly generation per plant, summed across fuels.

Most plants burn one fuel, so grouping by plant and month would still shuffle nearly every fact row.
To reduce the shuffle, each year's monthly sums are packed into an array in a single row and
exploded back into monthly rows downstream.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridledger.domain import PLANT_MONTH_KEY
from gridledger.schemas import GENERATION_TOTAL_TYPE


def aggregate_plant_years(production: DataFrame, *by: str) -> DataFrame:
    """Aggregate generation per plant, ``year`` and the ``by`` columns.

    ``sums`` holds twelve exact monthly totals, and ``filed`` is a bitmask of the reported months.
    """
    sums_sql = ", ".join(
        f"sum(net_generation) FILTER (WHERE month = {month})" for month in range(1, 13)
    )
    return (
        production.withColumn("month", expr("month(report_month)"))
        .groupBy("plant_id", expr("year(report_month) AS year"), *by)
        .agg(
            expr(f"array({sums_sql}) AS sums"),
            expr("bit_or(shiftleft(1, month)) AS filed"),
        )
    )


def sum_plant_years(plant_years: DataFrame, *by: str) -> DataFrame:
    """Sum the :func:`aggregate_plant_years` arrays element-wise, per ``year`` and ``by``."""
    sums_sql = ", ".join(
        f"CAST(sum(sums[{i}]) AS {GENERATION_TOTAL_TYPE})" for i in range(12)
    )
    return plant_years.groupBy("year", *by).agg(
        expr(f"array({sums_sql}) sums"), expr("bit_or(filed) filed")
    )


def explode_reported_months(plant_years: DataFrame) -> DataFrame:
    """Explode :func:`aggregate_plant_years` output into one row per ``report_month`` with facts."""
    return (
        plant_years.selectExpr("*", "explode(sequence(1, 12)) AS month")
        .filter("bit_get(filed, month) = 1")
        .selectExpr(
            "* EXCEPT (sums, filed)",
            "make_date(year, month, 1) AS report_month",
            "sums[month - 1] AS net_generation",
        )
    )


def aggregate_plant_months(production: DataFrame) -> DataFrame:
    """Sum generation per plant and reported month, partitioned by plant for windows and joins."""
    return explode_reported_months(
        aggregate_plant_years(production).repartition("plant_id")
    )


def monthly_net_generation(production: DataFrame) -> DataFrame:
    """Return ``net_generation`` per plant and month; null if all the month's values are null."""
    return aggregate_plant_months(production).select(*PLANT_MONTH_KEY, "net_generation")
