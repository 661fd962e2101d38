"""Monthly generator status and status transitions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridledger.domain import GENERATOR_KEY
from gridledger.functions.months import explode_months, month_count
from gridledger.operators.intervals import flag_overlaps, drop_inverted_intervals
from gridledger.schemas import TableProvider


def expand_to_months(tables: TableProvider) -> DataFrame:
    """Explode status intervals to one row per generator and month, for joining to monthly facts.

    Overlaps are resolved by latest start, then latest end. Only months from overlapping intervals
    are shuffled and compared; all other intervals are exploded within their partition.
    """
    intervals = flag_overlaps(
        drop_inverted_intervals(tables["status_intervals"]), GENERATOR_KEY, "overlaps"
    )
    months = intervals.withColumn(
        "report_month", explode_months("start_month", "end_month")
    )
    precedence = (
        "struct(-unix_date(start_month), -unix_date(end_month), status IS NULL, status)"
    )
    resolved_overlaps = (
        months.filter("overlaps")
        .groupBy(*GENERATOR_KEY, "report_month")
        .agg(expr(f"min({precedence}).status AS status"), expr("count(*) AS covering"))
    )
    non_overlapping = months.filter("NOT overlaps").withColumn("covering", expr("1L"))
    return non_overlapping.select(*resolved_overlaps.columns).union(resolved_overlaps)


def transitions(tables: TableProvider) -> DataFrame:
    """Count status transitions per year, with the mean duration of the previous status."""
    window_sql = (
        "OVER (PARTITION BY plant_id, gen_id ORDER BY start_month, end_month, status)"
    )
    return (
        tables["status_intervals"]
        .filter("status IS NOT NULL")
        .withColumn("months", month_count("start_month", "end_month"))
        .selectExpr(
            *GENERATOR_KEY,
            "year(start_month) AS year",
            f"lag(status) {window_sql} AS from_status",
            "status AS to_status",
            f"lag(months) {window_sql} AS months_before",
        )
        .filter("from_status != to_status")
        .groupBy("year", "from_status", "to_status")
        .agg(
            expr("count(*) AS transitions"),
            expr("count(DISTINCT plant_id, gen_id) AS generators"),
            expr("avg(months_before) AS mean_months_before"),
        )
    )
