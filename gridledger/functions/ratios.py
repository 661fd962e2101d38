"""Ratio and percentage expressions that return null when the denominator is zero."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def ratio(part: str, total: str) -> Column:
    """Return ``part / total`` as an unrounded double."""
    return expr(f"try_divide(CAST({part} AS double), CAST({total} AS double))")


def percent_of(part: str, total: str) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half away from zero to one decimal.

    Uses integer division to avoid double rounding: a decimal quotient is already rounded, which
    could push a value just below the midpoint onto it.
    """
    tenths_sql = f"(abs({part}) * 2000 + abs({total})) div nullif(abs({total}) * 2, 0)"
    return expr(f"if(({part} < 0) = ({total} < 0), 1, -1) * ({tenths_sql}) / 10D")
