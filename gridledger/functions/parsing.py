"""Parse raw feed and file strings into typed values. Invalid input yields null, never an error."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_DIGITS = r"\A\d+\z"
_MONTH = r"\A\d{4}-\d\d\z"
# Validation is done in these regexes because extra expressions per number would make the generated
# code too large to compile. The cast validates number syntax; this pattern rejects what the cast
# would let through: non-ASCII digits, control characters, and positive exponents too large for any
# string to offset with zeros.
_NUMBER = r"\A[-+. \d]*+(?:[eE](?:-\d++|\+?0*1?\d{1,9}) *)?\z"
# Fast path: nearly all values are plain decimals, which need only this short match.
_PLAIN_DECIMAL = r"[-.\d]*+\z"
_NUMBER_PREFIX = r"\A *+[-+]?(?=\.?\d)"
_ZERO = r"0*+\.?0*+(?:[eE][-+]?\d++)? *\z"
# Rescaling 1e-999999999 would hang a task, so detect underflow before casting. A value rounds to
# zero if its negative exponent has more than n digits and it has well under 10**n integer digits.
_UNDERFLOW = "|".join(
    rf"\d{{0,{min(10**n - 40, 2**31 - 1)}}}+(?:\.\d*+)?[eE]-0*+\d{{{n + 1},}}+ *\z"
    for n in range(2, 11)
)
_SCIENTIFIC_ZERO = rf"{_NUMBER_PREFIX}(?=[.\d]*+[eE])(?:{_ZERO}|{_UNDERFLOW})"
# A 64-bit integer has at most 19 significant digits. Within that limit, a scale of 19 is enough to
# detect a fractional part.
_EXCESS_PRECISION = r"[-+. 0]*+[1-9](?:\.?\d){18}[.0]*+[1-9]"


def parse_month(text: str) -> Column:
    """Parse a strict ``YYYY-MM`` string into the first day of that month."""
    return expr(
        f"if({text} RLIKE r'{_MONTH}', try_cast({text} || '-01' AS date), NULL)"
    )


def parse_decimal(text: str, decimal_type: str) -> Column:
    """Parse a string as ``decimal_type``, rounding half away from zero.

    Underflow yields 0 and overflow yields null, regardless of mantissa or exponent length.
    """
    castable_pattern = rf"\A(?:{_PLAIN_DECIMAL}|(?!{_SCIENTIFIC_ZERO}){_NUMBER})"
    sanitized_sql = f"if({text} RLIKE r'{castable_pattern}', {text}, if({text} RLIKE r'{_SCIENTIFIC_ZERO}', '0', NULL))"
    return expr(f"try_cast({sanitized_sql} AS {decimal_type})")


def parse_integer(text: str) -> Column:
    """Parse a numeric string as an exact 64-bit integer.

    Fractional values yield null, because rounding an id would turn it into a different id.
    """
    fixed_point_sql = f"try_cast(try_cast({text} AS decimal(38,19)) AS string)"
    # A tiny value that was rounded to 0 is trimmed to an empty string, which casts to null.
    integer_sql = f"trim(LEADING '0' FROM replace({fixed_point_sql}, '.{'0' * 19}'))"
    nonzero_sql = rf"if({text} RLIKE r'\A(?!{_SCIENTIFIC_ZERO}|{_EXCESS_PRECISION}){_NUMBER}', {integer_sql}, NULL)"
    sanitized_sql = f"if({text} RLIKE r'{_NUMBER_PREFIX}{_ZERO}', '0', {nonzero_sql})"
    return expr(
        f"try_cast(if({text} RLIKE r'{_DIGITS}', {text}, {sanitized_sql}) AS bigint)"
    )


def parse_id(text: str) -> Column:
    """Parse a digits-only id as a 64-bit integer."""
    return expr(
        f"CASE WHEN {text} RLIKE r'{_DIGITS}' THEN try_cast({text} AS bigint) END"
    )


def blank_to_null(text: str) -> Column:
    """Convert the spreadsheet missing-value markers ``''`` and ``'NA'`` to null."""
    return expr(f"CASE WHEN {text} NOT IN ('', 'NA') THEN {text} END")
