"""Fetch completeness checks, so that only the affected plants need to be refetched."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridledger.operators.groups import join_group_values
from gridledger.scratch import materialize
from gridledger.sizes import repartition_for_parsing
from gridledger.sources.responses import (
    GENERATOR_JSON_FIELDS,
    PRODUCTION_JSON_FIELDS,
    classify_responses,
)

_REQUEST_KEY = ["endpoint", "plant_id", "expected"]


def _summarize_pages(responses: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Return each response's record counts, formatting-independent hash and, if logged, ``offset``."""
    json_fields = sorted(
        {*GENERATOR_JSON_FIELDS.values(), *PRODUCTION_JSON_FIELDS.values()}
    )
    log_entries = fetch_log.selectExpr(
        "response_id", "request_id", "coalesce(page_offset, 0) AS offset"
    )
    return (
        classify_responses(
            repartition_for_parsing(
                responses.filter("plant_id IS NOT NULL"), "response_id"
            ),
            json_fields,
        )
        .selectExpr(
            "* EXCEPT (body, data, facets)",
            "CASE outcome WHEN 'ok' THEN coalesce(total, records) WHEN 'empty' THEN 0 END expected",
            "md5(to_json(data)) AS fingerprint",
        )
        .join(log_entries, "response_id", "left")
    )


def _compute_request_coverage(pages: DataFrame) -> DataFrame:
    """Count the distinct record offsets below the expected total in each request's logged pages."""
    window_sql = f"""OVER (PARTITION BY {", ".join(_REQUEST_KEY)}, request_id ORDER BY offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return (
        pages.filter("offset IS NOT NULL")
        .selectExpr(
            "*",
            "least(CAST(offset AS decimal(20)) + records, nvl(expected, 0)) AS stop",
        )
        .selectExpr(
            "*", f"stop - greatest(offset, max(stop) {window_sql}, 0) AS further"
        )
        .groupBy(*_REQUEST_KEY, "request_id")
        .agg(expr("bigint(sum(greatest(further, 0))) AS covered"))
    )


def _count_unlogged_records(pages: DataFrame) -> DataFrame:
    """Count the records on deduplicated pages that have no copy in the fetch log, as ``loose``."""
    return (
        pages.groupBy(*_REQUEST_KEY, "fingerprint")
        .agg(expr("if(count(offset) = 0, max(records), 0) AS records"))
        .groupBy(*_REQUEST_KEY)
        .agg(expr("sum(records) AS loose"))
    )


def find_incomplete_fetches(responses: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Find plant and endpoint pairs for which no request returned a complete result.

    A request's pages must cover every offset up to their reported ``total``. Overlaps count once,
    and coverage is not combined across requests. Unlogged pages count as a separate request, or
    towards a logged request with the same total if they do not exceed its missing record count.

    ``problem`` is either ``pages_missing``, reported for the most complete request, or ``never_answered``.
    An empty response counts as complete only if no other response reports any records.
    """
    pages = materialize(_summarize_pages(responses, fetch_log))
    unlogged_counts = _count_unlogged_records(pages)
    precedence = "struct(expected IS NULL, expected = 0, expected - received, expected, received)"
    return (
        join_group_values(
            _compute_request_coverage(pages), unlogged_counts, _REQUEST_KEY
        )
        .selectExpr(
            *_REQUEST_KEY,
            "covered + if(covered + loose <= expected, loose, 0) AS received",
        )
        .union(unlogged_counts)
        .groupBy("endpoint", "plant_id")
        .agg(expr(f"min({precedence}) AS best"))
        .selectExpr("endpoint", "plant_id", "best.expected", "best.received")
        .filter("expected IS NULL OR received < expected")
        .selectExpr(
            "*", "if(expected IS NULL, 'never_answered', 'pages_missing') AS problem"
        )
    )
