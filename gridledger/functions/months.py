"""Calendar arithmetic. Months are represented by their first day, and intervals are inclusive."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr


def month_number(month: str) -> Column:
    """Return a sequential month index, where consecutive months differ by one."""
    return expr(f"year({month}) * 12 + month({month})")


def month_count(start: str, end: str) -> Column:
    """Return the number of months from ``start`` to ``end``, inclusive."""
    return expr(
        f"(year({end}) - year({start})) * 12 + month({end}) - month({start}) + 1"
    )


def explode_months(start: str, end: str) -> Column:
    """Generate one row per month from ``start`` to ``end``. Requires ``start <= end``."""
    return expr(f"explode(sequence({start}, {end}, INTERVAL 1 MONTH))")


def covers(day: date) -> Column:
    """Check whether the month of ``day`` falls between ``start_month`` and ``end_month``."""
    return expr(
        f"DATE'{date(day.year, day.month, 1)}' BETWEEN start_month AND end_month"
    )
