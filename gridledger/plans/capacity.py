"""Point-in-time and time series reports on generating capacity."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from gridledger.domain import (
    GENERATOR_KEY,
    IN_SERVICE_STATUSES,
    REPORT_DATE,
    REPORT_LIMIT,
    UNCLASSIFIED,
    UNKNOWN_AUTHORITY,
)
from gridledger.functions.months import covers, month_count
from gridledger.functions.ratios import ratio
from gridledger.functions.text import fold_case_and_accents
from gridledger.operators.intervals import compute_monthly_totals
from gridledger.plans.selections import (
    classified_fuels,
    generators_as_of,
    service_intervals,
)
from gridledger.schemas import CAPACITY_TOTAL_TYPE, TableProvider


def capacity_mw_sql(total_sql: str, alias: str) -> str:
    """Build the SQL expression for a capacity total named ``alias``, coalescing null to 0."""
    return f"CAST(coalesce({total_sql}, 0) AS {CAPACITY_TOTAL_TYPE}) AS {alias}"


def generators_by_start_year(tables: TableProvider) -> DataFrame:
    """Count generators by the year they entered service, regardless of later status."""
    grouped_by_year = tables["generators"].groupBy(
        expr("year(operating_month) AS year")
    )
    return grouped_by_year.agg(expr("count(*) AS generators")).orderBy("year")


def by_subcategory(tables: TableProvider, as_of: date = REPORT_DATE) -> DataFrame:
    """Sum in-service capacity (excluding standby) per subcategory, defaulting to 0."""
    grouped_by_fuel = generators_as_of(tables, as_of, IN_SERVICE_STATUSES).groupBy(
        "fuel_id"
    )
    return (
        grouped_by_fuel.agg(expr("sum(nameplate_mw) AS mw"))
        .join(classified_fuels(tables), "fuel_id", "right")
        .groupBy("subcategory")
        .agg(expr(capacity_mw_sql("sum(mw)", "capacity_mw")))
        .selectExpr(f"{as_of.year} AS year", "*")
    )


def by_month(tables: TableProvider) -> DataFrame:
    """Return monthly in-service generator counts and capacity per subcategory over all history."""
    intervals = service_intervals(tables, IN_SERVICE_STATUSES).join(
        classified_fuels(tables), "fuel_id"
    )
    return compute_monthly_totals(
        intervals, ["subcategory"], {"mw": "nameplate_mw"}
    ).selectExpr(
        "report_month",
        "subcategory",
        "covering AS generators",
        capacity_mw_sql("mw", "capacity_mw"),
    )


def by_plant_subcategory(
    tables: TableProvider, as_of: date = REPORT_DATE, known_owners_only: bool = False
) -> DataFrame:
    """Return available capacity per plant and subcategory, along with the plant total.

    ``entity_name`` is the owner name that sorts first, or null if no owner is in ``entities``.
    """
    return (
        generators_as_of(tables, as_of)
        .join(classified_fuels(tables), "fuel_id")
        .join(tables["entities"], "entity_id", "inner" if known_owners_only else "left")
        .groupBy("plant_id", "subcategory")
        .agg(
            expr("min(entity_name) AS entity_name"),
            expr("sum(nameplate_mw) AS subcategory_mw"),
        )
        .selectExpr("*", "sum(subcategory_mw) OVER (PARTITION BY plant_id) AS total")
        .join(tables["plants"], "plant_id")
        .selectExpr(
            "plant_id",
            "plant_name",
            "entity_name",
            "subcategory",
            "state",
            "county_name",
            "subcategory_mw",
            f"CAST(total AS {CAPACITY_TOTAL_TYPE}) AS plant_mw",
        )
    )


def top_plants(
    tables: TableProvider, as_of: date = REPORT_DATE, limit: int = REPORT_LIMIT
) -> DataFrame:
    """Return the top :func:`by_plant_subcategory` rows by plant capacity, for known owners only.

    ``limit`` counts rows, not plants.
    """
    plant_capacity = by_plant_subcategory(tables, as_of, known_owners_only=True)
    return plant_capacity.orderBy(
        col("plant_mw").desc(), "plant_id", "subcategory"
    ).limit(limit)


def by_technology(tables: TableProvider, as_of: date = REPORT_DATE) -> DataFrame:
    """Summarize available generators per technology: count, capacity and capacity-weighted age."""
    age_months = month_count("operating_month", f"DATE'{as_of:%Y-%m-%d}'") - 1
    weight = expr(
        "if(nameplate_mw > 0 AND operating_month IS NOT NULL, nameplate_mw, NULL)"
    )
    return (
        generators_as_of(tables, as_of)
        .withColumns({"months_run": age_months, "weight": weight})
        .groupBy("technology")
        .agg(
            expr("count(*) AS generators"),
            expr("count(DISTINCT plant_id) AS plants"),
            *(
                expr(f"sum({mw_col}) AS {mw_col}")
                for mw_col in ("nameplate_mw", "summer_mw", "winter_mw")
            ),
            ratio("sum(weight * months_run)", "sum(weight) * 12").alias(
                "mean_age_years"
            ),
        )
    )


def by_authority(tables: TableProvider, as_of: date = REPORT_DATE) -> DataFrame:
    """Return available capacity per balancing authority and fuel category."""
    return (
        generators_as_of(tables, as_of)
        .join(tables["fuels"], "fuel_id", "left")
        .groupBy(
            expr(f"coalesce(ba_code, '{UNKNOWN_AUTHORITY}') AS ba_code"),
            expr(f"coalesce(category, '{UNCLASSIFIED}') AS category"),
        )
        .agg(
            expr("count(*) AS generators"),
            expr("count(DISTINCT entity_id) AS owners"),
            expr(capacity_mw_sql("sum(nameplate_mw)", "capacity_mw")),
        )
        .withColumn(
            "share",
            ratio("capacity_mw", "sum(capacity_mw) OVER (PARTITION BY ba_code)"),
        )
    )


def turnover(tables: TableProvider) -> DataFrame:
    """Return capacity added and retired per subcategory and year, with the running balance.

    Retirements are not recorded, so a generator counts as retired in the year its status history
    ends, provided it ends before the latest month in the dataset.
    """
    intervals = tables["status_intervals"]
    max_end_month = intervals.agg(expr("max(end_month)")).scalar()
    last_months = intervals.groupBy(*GENERATOR_KEY).agg(
        expr("max(end_month) AS last_month")
    )
    cumulative_window = "OVER (PARTITION BY subcategory ORDER BY year)"
    return (
        tables["generators"]
        .filter("operating_month IS NOT NULL")
        .join(classified_fuels(tables), "fuel_id")
        .join(
            last_months.filter(col("last_month") < max_end_month), GENERATOR_KEY, "left"
        )
        .selectExpr(
            "subcategory",
            "nameplate_mw",
            "explode(map(true, year(operating_month), false, year(last_month))) AS (enters, year)",
        )
        .filter("year IS NOT NULL")
        .groupBy("subcategory", "year")
        .agg(
            expr("count_if(enters) AS added"),
            expr("count_if(NOT enters) AS retired"),
            expr(
                capacity_mw_sql("sum(nameplate_mw) FILTER (WHERE enters)", "added_mw")
            ),
            expr(
                capacity_mw_sql(
                    "sum(nameplate_mw) FILTER (WHERE NOT enters)", "retired_mw"
                )
            ),
        )
        .selectExpr(
            "*",
            capacity_mw_sql(
                f"sum(added_mw - retired_mw) {cumulative_window}", "balance_mw"
            ),
        )
    )


def drift(
    tables: TableProvider, versions: DataFrame, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compare stored generator attributes with those reported for ``as_of``, per subcategory.

    A stored generator keeps the values of its oldest snapshot, so capacity reports miss later
    changes of owner, rating and fuel. ``versions`` has the ``generator_history`` schema. Only
    available generators with a version covering that month are compared.
    """
    reported = versions.filter(covers(as_of)).selectExpr(
        *GENERATOR_KEY,
        "entity_id AS owner",
        "fuel_code AS burns",
        "nameplate_mw AS rating",
    )
    return (
        generators_as_of(tables, as_of)
        .join(reported, GENERATOR_KEY)
        .join(classified_fuels(tables), "fuel_id")
        .withColumn(
            "same_fuel",
            fold_case_and_accents("fuel_code").eqNullSafe(
                fold_case_and_accents("burns")
            ),
        )
        .groupBy("subcategory")
        .agg(
            expr("count(*) AS generators"),
            expr("count_if(NOT entity_id <=> owner) AS other_owner"),
            expr("count_if(NOT same_fuel) AS other_fuel"),
            expr("count_if(NOT nameplate_mw <=> rating) AS other_rating"),
            expr(capacity_mw_sql("sum(nameplate_mw)", "stored_mw")),
            expr(capacity_mw_sql("sum(rating)", "reported_mw")),
        )
    )
