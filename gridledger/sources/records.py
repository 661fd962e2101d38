"""Parse typed records from feed tables or flattened responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from gridledger.domain import ARRIVAL_ORDER, SUBTOTAL_FUEL
from gridledger.functions.parsing import parse_decimal, parse_month
from gridledger.schemas import CAPACITY_TYPE, GENERATION_TYPE

CAPACITY_COLUMNS = ("nameplate_mw", "summer_mw", "winter_mw")
MEASURE_COLUMNS = ("net_generation", "gross_generation")


def get_arrival_order_columns(feed: DataFrame) -> list[str]:
    """Return the feed's sort columns. Only feeds read from responses need ``record_no``."""
    return [column for column in ARRIVAL_ORDER if column in feed.columns]


def _parse_columns(
    records: DataFrame, source: str, parsed_columns: dict[str, Column]
) -> DataFrame:
    """Replace columns with their parsed values, keeping the raw values as ``<column>_text``."""
    columns = {"report_month": parse_month("period")} | parsed_columns
    columns |= {f"{name}_text": expr(name) for name in parsed_columns}
    lineage_defaults = {"source": f"'{source}'", "record_no": "0"}
    columns |= {
        name: expr(value)
        for name, value in lineage_defaults.items()
        if name not in records.columns
    }
    return records.withColumns(columns)


def parse_generator_records(feed: DataFrame) -> DataFrame:
    """Add ``report_month`` and parse capacities and operating month. Invalid values become null."""
    parsed_columns = {
        name: parse_decimal(name, CAPACITY_TYPE) for name in CAPACITY_COLUMNS
    }
    parsed_columns["operating_month"] = parse_month("operating_month")
    return _parse_columns(feed, "generator_feed", parsed_columns)


def parse_generator_snapshots(feed: DataFrame) -> DataFrame:
    """Return the parsed records that have a generator ID and a valid report month."""
    return parse_generator_records(feed).filter(
        "report_month IS NOT NULL AND gen_id IS NOT NULL"
    )


def parse_production_records(feed: DataFrame) -> DataFrame:
    """Add ``report_month`` and parse the measures. Invalid values become null."""
    return _parse_columns(
        feed,
        "production_feed",
        {m: parse_decimal(m, GENERATION_TYPE) for m in MEASURE_COLUMNS},
    )


def drop_subtotals(records: DataFrame) -> DataFrame:
    """Drop monthly plant subtotals. Records with a null fuel code are kept for later rejection."""
    return records.filter(f"NOT fuel_code <=> '{SUBTOTAL_FUEL}'")
