"""Validate feed records. Invalid records get a rejection reason and do not block the load."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridledger.domain import SUBTOTAL_FUEL
from gridledger.functions.text import fold_case_and_accents
from gridledger.operators.merging import LOOKUP_KEY, build_code_lookup, resolve_code
from gridledger.schemas import TABLES
from gridledger.scratch import temp_table
from gridledger.sizes import repartition_for_parsing
from gridledger.sources import records as typed
from gridledger.sources.changes import Change, Insert, Replace
from gridledger.sources.quarantine import (
    WHOLE_RESPONSE_RECORD_NO,
    build_payload_sql,
    quarantine,
)
from gridledger.sources.responses import classify_responses
from gridledger.sources.warehouse import Warehouse

# Maps each facet to the generator field that must contain one of its codes.
_FACET_FIELDS = {
    "state": "state",
    "technology": "technology",
    "sector": "sector_code",
    "status": "status",
}


class _ValidationRule(NamedTuple):
    """A rejection ``reason``, with SQL for the failure condition and the offending ``field``."""

    reason: str
    fails: str
    field: str = "string(NULL)"


def _build_parse_rule(reason: str, column: str) -> _ValidationRule:
    return _ValidationRule(
        reason, f"{column}_text IS NOT NULL AND {column} IS NULL", f"{column}_text"
    )


_PERIOD_RULE = _ValidationRule("bad_period", "report_month IS NULL", "period")
_FUEL_RULE = _ValidationRule("unknown_fuel", "fuel_id IS NULL", "fuel_code")


def with_fuel_ids(records: DataFrame, fuels: DataFrame) -> DataFrame:
    """Add the lowest ``fuel_id`` whose code matches ``fuel_code``."""
    lookup = build_code_lookup(fuels, "fuel_code", "fuel_id", fuel_id="fuel_id")
    return resolve_code(records, "fuel_code", lookup)


def _apply_validation_rules(
    records: DataFrame,
    feed: str,
    rules: Sequence[_ValidationRule],
    exempt: str = "false",
) -> DataFrame:
    """Add the first failed rule's ``reason`` and ``bad_value``, and the raw record as ``payload``.

    All three are null for a record that passes or is ``exempt``.
    """
    when_clauses = " ".join(
        f"WHEN {rule.fails} THEN {i}" for i, rule in enumerate(rules, 1)
    )
    flagged = records.selectExpr(
        "*", f"CASE WHEN {exempt} THEN NULL {when_clauses} END AS failed"
    )

    text_columns = [column for column in records.columns if column.endswith("_text")]
    raw_columns = [
        f"{c}_text AS {c}" if f"{c}_text" in text_columns else c
        for c in TABLES[feed].columns
    ]
    result_exprs = {
        "reason": f"elt(failed, {', '.join(repr(rule.reason) for rule in rules)})",
        "bad_value": f"elt(failed, {', '.join(rule.field for rule in rules)})",
        "payload": f"if(failed IS NULL, NULL, {build_payload_sql(raw_columns)})",
    }
    # Placeholder rows for unusable responses already have a validation result, so preserve it.
    result_exprs |= {
        c: f"coalesce({c}, {sql})"
        for c, sql in result_exprs.items()
        if c in records.columns
    }
    validated = flagged.withColumns(
        {column: expr(sql) for column, sql in result_exprs.items()}
    )
    return validated.drop("failed", "period", *text_columns)


def validate_generator_records(
    feed: DataFrame, facets: DataFrame, fuels: DataFrame
) -> DataFrame:
    """Return typed generator records with their ``fuel_id`` and rejection ``reason``, if any.

    A missing county, name, owner or capacity is allowed, as is an unknown authority.
    """
    records = with_fuel_ids(typed.parse_generator_records(feed), fuels)
    # Share one lookup across all four fields so Spark builds it once.
    facets_by_code = facets.coalesce(1).groupBy(
        fold_case_and_accents("code").alias(LOOKUP_KEY)
    )
    facet_lookup = facets_by_code.agg(expr("collect_set(facet) AS lists"))
    facet_rules = []
    for facet, field in _FACET_FIELDS.items():
        is_listed = f"array_contains(lists, '{facet}') IS TRUE AS {facet}_listed"
        records = resolve_code(records, field, facet_lookup).selectExpr(
            "* EXCEPT (lists)", is_listed
        )
        facet_rules.append(
            _ValidationRule(f"unknown_{facet}", f"NOT {facet}_listed", field)
        )
    rules = [
        _ValidationRule("no_key", "plant_id IS NULL OR gen_id IS NULL"),
        _PERIOD_RULE,
        *facet_rules,
        _FUEL_RULE,
        _build_parse_rule("bad_operating_month", "operating_month"),
        *(
            _build_parse_rule("bad_capacity", column)
            for column in typed.CAPACITY_COLUMNS
        ),
    ]
    validated = _apply_validation_rules(records, "generator_feed", rules)
    return validated.drop(*(f"{facet}_listed" for facet in _FACET_FIELDS))


def validate_production_records(
    feed: DataFrame, fuels: DataFrame, measures: Sequence[str] = ("net", "gross")
) -> DataFrame:
    """Return typed generation records with their ``fuel_id`` and rejection ``reason``, if any.

    Only the given ``measures`` must parse successfully. Subtotals are never rejected.
    """
    records = with_fuel_ids(typed.parse_production_records(feed), fuels)
    rules = [
        _ValidationRule("no_key", "plant_id IS NULL"),
        _PERIOD_RULE,
        _FUEL_RULE,
        *(
            _build_parse_rule(f"bad_{measure}", f"{measure}_generation")
            for measure in measures
        ),
    ]
    return _apply_validation_rules(
        records, "production_feed", rules, exempt=f"fuel_code = '{SUBTOTAL_FUEL}'"
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    return validated.filter("reason IS NULL").drop(
        "reason", "bad_value", "payload", "source"
    )


def filter_accepted_generation(validated: DataFrame) -> DataFrame:
    """Return the accepted generation records, excluding subtotals."""
    return typed.drop_subtotals(filter_accepted(validated))


def quarantine_rejected(validated: DataFrame) -> Change:
    return quarantine(validated.filter("reason IS NOT NULL"))


def _commit_validation_results(
    warehouse: Warehouse, validated: DataFrame, table: str
) -> None:
    with temp_table(validated) as staged:
        warehouse.commit(
            Replace(table, filter_accepted(staged)), quarantine_rejected(staged)
        )


def validate_generator_feed(
    warehouse: Warehouse, feed: DataFrame, facets: DataFrame
) -> None:
    """Write valid, typed records to ``accepted_generator_records`` and quarantine invalid ones."""
    validated = validate_generator_records(feed, facets, warehouse["fuels"])
    _commit_validation_results(warehouse, validated, "accepted_generator_records")


def screen_production_feed(warehouse: Warehouse, feed: DataFrame) -> None:
    """Write valid, typed records to ``accepted_production_records`` and quarantine invalid ones."""
    validated = validate_production_records(
        typed.drop_subtotals(feed), warehouse["fuels"]
    )
    _commit_validation_results(warehouse, validated, "accepted_production_records")


def log_responses(warehouse: Warehouse, responses: DataFrame) -> None:
    """Record every response in ``response_log`` and quarantine the unusable ones."""
    classified = classify_responses(
        repartition_for_parsing(responses, "response_id")
    ).selectExpr(
        *TABLES["response_log"].columns, "if(outcome = 'ok', NULL, body) AS payload"
    )
    with temp_table(classified) as staged:
        unusable = staged.filter("outcome != 'ok'").selectExpr(
            "'feed_responses' AS source",
            "response_id AS seq",
            f"{WHOLE_RESPONSE_RECORD_NO} AS record_no",
            "plant_id",
            "outcome AS reason",
            "payload",
        )
        warehouse.commit(Insert("response_log", staged), quarantine(unusable))
