"""Pre-load validation and profiling of the feeds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridledger.domain import ARRIVAL_ORDER, PLANT_MONTH_KEY, SUBTOTAL_FUEL
from gridledger.loads.lookups import find_production_only_fuels
from gridledger.loads.screening import (
    validate_generator_records,
    validate_production_records,
)
from gridledger.operators.numbering import number_rows
from gridledger.schemas import GENERATION_TOTAL_TYPE, TableProvider
from gridledger.scratch import materialize
from gridledger.sources.records import (
    get_arrival_order_columns,
    parse_production_records,
)

# Maximum number of records that the API returns per request.
PAGE_SIZE = 5_000

_PAGE_BOUND_EXPRS = [
    "min(struct(period, seq)) AS first",
    "max(struct(period, seq)) AS last",
]


def reconcile_subtotals(feed: DataFrame, tolerance_mwh: int = 1) -> DataFrame:
    """Find plant-months whose subtotal is missing, has no detail records, or differs from their sum.

    Resent records are deduplicated by keeping the first arrival, consistent with the load.
    """
    problem_sql = f"""CASE
        WHEN subtotal IS NULL THEN 'no_subtotal'
        WHEN detail_total IS NULL THEN 'no_detail'
        WHEN abs(subtotal - detail_total) > {tolerance_mwh:d} THEN 'mismatch' END"""
    return (
        parse_production_records(feed.filter("fuel_code IS NOT NULL"))
        .filter("report_month IS NOT NULL AND net_generation IS NOT NULL")
        .selectExpr("*", f"fuel_code = '{SUBTOTAL_FUEL}' AS is_subtotal")
        .groupBy(
            *PLANT_MONTH_KEY,
            "is_subtotal",
            expr("upper(fuel_code)"),
            expr("if(is_subtotal, NULL, prime_mover)"),
        )
        .agg(expr("min_by(net_generation, struct(seq, record_no)) AS net"))
        .groupBy(*PLANT_MONTH_KEY)
        .agg(
            expr("max(net) FILTER (WHERE is_subtotal) AS subtotal"),
            expr("sum(net) FILTER (WHERE NOT is_subtotal) AS detail_total"),
        )
        .selectExpr(
            "*",
            f"CAST(subtotal - detail_total AS {GENERATION_TOTAL_TYPE}) AS difference",
            f"{problem_sql} AS problem",
        )
        .filter("problem IS NOT NULL")
    )


def _summarize_plant_records(records: DataFrame) -> DataFrame:
    """Return each plant's distinct record count, with its ``first`` and ``last`` record.

    A plant's records mostly arrive consecutively, so each block of 64 ``seq`` values is shuffled as
    a single bitmap, which also deduplicates them.
    """
    return (
        records.groupBy(
            "plant_id",
            expr("shiftright(seq, 6)"),
            *get_arrival_order_columns(records)[1:],
        )
        .agg(
            expr("bit_or(shiftleft(1L, seq & 63)) AS seen"),
            *map(expr, _PAGE_BOUND_EXPRS),
        )
        .groupBy("plant_id")
        .agg(
            expr("sum(bit_count(seen)) AS records"),
            expr("min(first) AS first"),
            expr("max(last) AS last"),
        )
    )


def pages(feed: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate each plant's records in period order and return each page's size and bounds.

    Nearly all plants fit on one page and need no sorting. The rest are hot keys, so their records
    are numbered with a distributed sort instead of a window function.
    """
    records = feed.select("plant_id", "period", *get_arrival_order_columns(feed))
    plant_stats = materialize(_summarize_plant_records(records))
    fits_one_page = f"records <= {page_size:d}"
    hot_plants = materialize(
        plant_stats.filter(f"NOT {fits_one_page}").select("plant_id")
    )
    hot_plant_records = records.join(hot_plants, "plant_id", "semi").distinct()
    hot_plant_pages = (
        number_rows(
            hot_plant_records,
            ["plant_id"],
            ["period", *get_arrival_order_columns(feed)],
            "position",
        )
        .groupBy("plant_id", expr(f"int((position - 1) div {page_size:d}) AS page_no"))
        .agg(expr("count(*) AS records"), *map(expr, _PAGE_BOUND_EXPRS))
    )
    return hot_plant_pages.unionByName(
        plant_stats.filter(fits_one_page).selectExpr("*", "0 AS page_no")
    ).selectExpr(
        "plant_id",
        "page_no",
        "records",
        "first.period AS first_period",
        "first.seq AS first_seq",
        "last.period AS last_period",
        "last.seq AS last_seq",
    )


def find_heavy_hitter_plants(feed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find plants with at least ``min_share`` of a feed's rows, without computing every plant's count.

    A frequent-items sketch with ``2 / min_share`` counters finds candidates with no false negatives.
    A second pass counts them exactly and puts all other plants in one group, which bounds the input
    to the unpartitioned window.
    """
    candidates = feed.freqItems(["plant_id"], min_share / 2).first()[0]
    candidates_sql = ", ".join(["NULL", *(f"{plant_id:d}L" for plant_id in candidates)])
    return (
        feed.groupBy(
            expr(f"if(plant_id IN ({candidates_sql}), plant_id, NULL) AS plant_id")
        )
        .agg(expr("count(*) AS records"))
        .selectExpr("*", "sum(records) OVER () AS total_records")
        .filter(f"plant_id IS NOT NULL AND records / total_records >= {min_share:e}")
    )


def summarize_rejections(tables: TableProvider) -> DataFrame:
    """Count the records a load would reject by feed and reason, with the most frequent invalid value.

    If one value causes most rejections, it is usually a code missing from the lookup tables.
    """
    fuels = tables["fuels"]
    facets = tables["facet_values"]
    generator_records = validate_generator_records(
        tables["generator_feed"], facets, fuels
    )
    all_fuels = materialize(fuels.union(find_production_only_fuels(tables, facets)))
    production_records = validate_production_records(
        tables["production_feed"], all_fuels
    )
    rejection_columns = ["source", "reason", "bad_value"]
    return (
        generator_records.select(*rejection_columns, *ARRIVAL_ORDER)
        .union(production_records.select(*rejection_columns, *ARRIVAL_ORDER))
        .filter("reason IS NOT NULL")
        .distinct()
        .groupBy(*rejection_columns)
        .count()
        .groupBy("source", "reason")
        .agg(
            expr("sum(count) AS records"),
            expr("min(struct(-count, bad_value)).bad_value AS commonest_value"),
            expr("max(count) AS commonest_records"),
        )
    )
