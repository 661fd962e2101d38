import json

from gridledger.loads.lookups import load_lookups
from gridledger.quality import constraints, feeds, fetches, places
from gridledger.quality import facts as fact_checks
from gridledger.schemas import STORED_TABLES
from tests.samples import (
    make_facets,
    make_facts,
    make_fuels,
    generator_feed,
    make_intervals,
    production_feed,
    make_responses,
    rows,
    seed_warehouse,
    table,
)


def make_monthly_series(plant_id: int, values: list) -> list[tuple]:
    return [
        (plant_id, f"{2020 + n // 12}-{n % 12 + 1:02d}", 1, v, None)
        for n, v in enumerate(values)
    ]


def test_unit_audit_ignores_null_units_but_flags_trailing_space():
    units = [
        (None, "MegaWattHöurs"),
        (None, None),
        (None, "kWh"),
        ("x", "y"),
        ("megawatthours ", None),
    ]
    production_df = table("production", "net_units gross_units", units)
    assert rows(fact_checks.unit_audit({"production": production_df})) == [3]


def test_reporting_gaps_are_bounded_by_months_with_values():
    production_df = make_facts(
        *make_monthly_series(1, [None, 0, None, None, 4, 5, None]),
        (1, "2021-02", 2, 1, None),
    )
    assert rows(fact_checks.find_reporting_gaps({"production": production_df})) == [
        (1, "2020-03", "2020-04", 2),
        (1, "2020-07", "2021-01", 7),
    ]


def test_outliers_must_strictly_exceed_ten_deviations():
    baseline = [1.00] * 5 + [1.02] * 5
    production_df = make_facts(
        *make_monthly_series(1, [*baseline, 0.91, 1.12, None]),
        *make_monthly_series(2, [*baseline, 99]),
        *make_monthly_series(3, [1] * 12 + [99]),
    )
    outliers_df = fact_checks.find_outliers({"production": production_df})
    assert rows(outliers_df) == [(1, "2020-12", 1, 1.12, 1.01, 0.01)]


def test_generation_without_capacity_is_classified_by_reason():
    intervals_df = make_intervals(
        (1, "a", "SB", "2020-01", "2020-01"),
        (1, "b", None, "2020-01", "2020-02"),
        (2, "a", "OP", "2020-05", "2019-01"),
    )
    production_df = make_facts(
        *make_monthly_series(1, [1, 1, 1, 0]),
        *make_monthly_series(2, [1]),
        *make_monthly_series(3, [1]),
    )
    tables = {"production": production_df, "status_intervals": intervals_df}
    result_df = fact_checks.find_generation_without_capacity(tables)
    assert rows(result_df, "plant_id report_month reason") == [
        (1, "2020-02", "out_of_service"),
        (1, "2020-03", "not_covered"),
        (2, "2020-01", "not_covered"),
        (3, "2020-01", "no_history"),
    ]


def test_subtotals_are_reconciled_against_first_received_records():
    subtotal = {"fuel_code": "ALL", "net_generation": 21}
    feed_df = production_feed(
        subtotal,
        {},
        {"prime_mover": None},
        {"fuel_code": "bit", "net_generation": 500},
        subtotal | {"prime_mover": "ALL", "net_generation": 500},
        subtotal | {"plant_id": 2},
        {"plant_id": 3, "fuel_code": "all"},
        subtotal | {"plant_id": 4},
        {"plant_id": 4, "net_generation": "19.994"},
    )
    assert rows(feeds.reconcile_subtotals(feed_df), "plant_id difference problem") == [
        (2, None, "no_detail"),
        (3, None, "no_subtotal"),
        (4, 1.01, "mismatch"),
    ]


def test_pages_count_duplicate_records_once():
    periods = [
        {"period": period} for period in ["2021-02", None, "2021-01", "x", "2021-01"]
    ]
    feed_df = production_feed(
        *periods, *[{"plant_id": 2, "seq": 9}] * 3, {"plant_id": 3, "seq": 10}
    )
    assert rows(feeds.pages(feed_df, page_size=2)) == [
        (1, 0, 2, None, 2, "2021-01", 3),
        (1, 1, 2, "2021-01", 5, "2021-02", 1),
        (1, 2, 1, "x", 4, "x", 4),
        (2, 0, 1, "2021-01", 9, "2021-01", 9),
        (3, 0, 1, "2021-01", 10, "2021-01", 10),
    ]


def test_county_spellings_cluster_transitively_within_state():
    spellings = [
        "Harris",
        "Harris",
        " HÁRRIS",
        "Harirs",
        "Hairs",
        "Hars",
        "NA",
        "Orange",
    ]
    plant_rows = [(plant_id, "TX", county) for plant_id, county in enumerate(spellings)]
    feed_df = generator_feed(
        *[{"plant_id": 20, "state": "tx", "county": "Harrs"}] * 5,
        {"state": "NM", "county": "Haris"},
    )
    clusters_df = places.cluster_county_spellings(
        table("plants", "plant_id state county_name", plant_rows), feed_df
    )
    assert rows(
        clusters_df.select("state", "proposed_name", "spellings").distinct()
    ) == [
        ("NM", "Haris", 1),
        ("TX", "Harris", 6),
        ("TX", "Orange", 1),
    ]


def test_county_inference_requires_nearby_same_state_plant_with_county_and_coordinates():
    plant_rows = [
        (1, "TX", "NA", 30, -100),
        (2, "TX", "NA", 30.001, -100),
        (3, "NM", "Across", 30, -100),
        (5, "TX", "East", 30, -99.9),
        (4, "TX", "West", 30, -100.1),
        (6, "TX", "NA", 35, -100),
        (7, "TX", "NA", -100, 30),
        (8, "TX", "NA", 30, None),
    ]
    plants_df = table(
        "plants", "plant_id state county_name latitude longitude", plant_rows
    )
    assert rows(places.infer_counties_from_neighbours(plants_df)) == [
        (1, 4, "West", 9630),
        (2, 4, "West", 9630),
        (6, None, None, None),
    ]


def test_violations_are_counted_per_row_and_ignore_nulls(spark):
    interval = (1, "G1", "op", "2021-01", "2021-02")
    null_status = (1, "G1", None, "2021-01", "2021-02")
    tables = {
        name: table_def.empty(spark) for name, table_def in STORED_TABLES.items()
    } | {
        "plants": table(
            "plants",
            "plant_id state plant_name",
            [(1, "TX", "é" * n) for n in (100, 101)],
        ),
        "entities": table(
            "entities", "entity_id entity_name", enumerate(["É", "e", "e ", None, None])
        ),
        "generators": table(
            "generators",
            "plant_id gen_id ba_code",
            [(1, "g1", "UNKNOWN"), (1, "1234567", "TX")],
        ),
        "status_intervals": make_intervals(
            interval, interval, null_status, null_status
        ),
        "production": make_facts(
            *make_monthly_series(9, [1, 2]), *make_monthly_series(1, [1]) * 3
        ),
    }
    violation_counts = dict(rows(constraints.count_violations(tables, make_facets())))
    assert violation_counts == dict.fromkeys(constraints.STORED_TABLE_RULES, 0) | {
        "plant_key": 1,
        "plant_name_length": 1,
        "entity_name_unique": 1,
        "generator_authority": 1,
        "gen_id_length": 1,
        "interval_key": 1,
        "interval_generator": 4,
        "interval_status": 2,
        "production_key": 2,
        "production_plant": 2,
        "production_fuel": 5,
    }
    violations_df = constraints.find_violating_values(tables, make_facets())
    rule_totals = rows(violations_df.groupBy("rule").sum("violations"))
    assert dict(rule_totals) == {
        rule: count for rule, count in violation_counts.items() if count
    }


def test_violating_values_are_formatted_as_strings():
    tables = {name: table(name, "", []) for name in STORED_TABLES}
    tables["production"] = make_facts(
        *[(7, "2021-01", 3, 1, 1)] * 3, (7, "2021-02", 3, 1, 1)
    )
    assert rows(constraints.find_violating_values(tables, make_facets())) == [
        ("production_fuel", "3", 4),
        ("production_key", "7 / 3 / 2021-01-01", 2),
        ("production_plant", "7", 4),
    ]


def test_detects_swapped_coordinates_when_no_coordinates_are_stored():
    plants_df = table(
        "plants", "plant_id state", [(1, "TX"), (2, "TX"), (3, "TX"), (4, "NM")]
    )
    lines = [(1, 30.5, -99.5), (2, 30.1, -99.1), (2, 31, 98), (2, 70, "NA"), (4, 1, 1)]
    lines += [(3, -90, 31)] * 3
    atlas_rows = [(line_no, *line) for line_no, line in enumerate(lines, 1)]
    atlas_df = table("plant_atlas", "line_no plant_id latitude longitude", atlas_rows)
    implausible_df = places.find_implausible_coordinates(plants_df, atlas_df)
    assert rows(implausible_df, "line_no swapped") == [
        (3, False),
        (6, True),
        (7, True),
        (8, True),
    ]


def part(plant_id: int, total: int, *periods: str, indent: int | None = None) -> tuple:
    payload = {
        "response": {"total": total, "data": [{"period": period} for period in periods]}
    }
    return "production", plant_id, json.dumps(payload, indent=indent)


def test_fetch_is_complete_if_any_request_returned_all_records():
    responses_df = make_responses(
        *[part(1, 3, "a", "b"), part(1, 3, "c")],
        *[part(2, 4, "a", "b"), part(2, 4, "a", "b", indent=1), ("production", 2, "")],
        *[("production", 3, ""), part(3, 0)],
        *[part(4, 2, "a"), part(4, 0)],
        ("generator", 1, "{}"),
    )
    assert rows(
        fetches.find_incomplete_fetches(responses_df, table("fetch_log", "", []))
    ) == [
        ("generator", 1, None, 0, "never_answered"),
        ("production", 2, 4, 2, "pages_missing"),
        ("production", 4, 2, 1, "pages_missing"),
    ]


def test_logged_offsets_distinguish_revised_page_from_identical_next_page():
    responses_df = make_responses(
        part(1, 2, "a"), part(1, 2, "b"), part(2, 2, "a"), part(2, 2, "a")
    )
    log_df = table(
        "fetch_log", "response_id page_offset", [(1, None), (2, 0), (3, 0), (4, 1)]
    )
    assert rows(
        fetches.find_incomplete_fetches(responses_df, log_df), "plant_id received"
    ) == [(1, 1)]


def test_overlapping_pages_and_other_requests_do_not_mask_missing_records():
    pages = [
        part(plant_id, 5, *periods)
        for plant_id in range(1, 6)
        for periods in ("abc", "de")
    ]
    request_offsets = [
        (1, 0),
        (2, 2),
        (3, 0),
        (3, 2),
        (4, 0),
        (5, 3),
        (6, 0),
        (6, 3),
        (7, 0),
    ]
    log_rows = [
        (response_id, *entry) for response_id, entry in enumerate(request_offsets, 1)
    ]
    log_df = table("fetch_log", "response_id request_id page_offset", log_rows)
    incomplete_df = fetches.find_incomplete_fetches(make_responses(*pages), log_df)
    assert rows(incomplete_df, "plant_id received") == [(1, 3), (2, 4), (3, 3)]


def test_rejection_summary_deduplicates_records_and_uses_fuels_from_both_feeds():
    duplicate = {"seq": 9, "fuel_code": "X"}
    records = [{"fuel_code": code} for code in ("HYG", "Y", "Y", "ALL")] + [
        duplicate
    ] * 3
    tables = {
        "fuels": make_fuels(),
        "facet_values": make_facets(),
        "generator_feed": generator_feed({}, {"fuel_code": "HYG"}),
        "production_feed": production_feed(*records, {"period": "?", "fuel_code": "X"}),
    }
    assert rows(feeds.summarize_rejections(tables)) == [
        ("generator_feed", "unknown_fuel", 1, "HYG", 1),
        ("production_feed", "bad_period", 1, "?", 1),
        ("production_feed", "unknown_fuel", 3, "Y", 2),
    ]


def test_location_conflicts_prioritize_state_over_county_and_ignore_unknown_counties():
    plants_df = table(
        "plants", "plant_id state county_name", [(1, "tx", "Doña"), (2, "TX", "NA")]
    )
    lines = [
        (1, "TEXAS", "DONA"),
        (1, "Hawaii", "Elm"),
        (1, "Atlantis", "Doña "),
        (1, "NA", ""),
    ]
    lines += [(2, "Texas", "Elm"), (3, "Hawaii", "Elm")]
    atlas_rows = [(line_no, *line) for line_no, line in enumerate(lines, 1)]
    atlas_df = table("plant_atlas", "line_no plant_id state_name county", atlas_rows)
    assert rows(places.find_location_conflicts(plants_df, atlas_df, make_facets())) == [
        (2, 1, "tx", "Doña", "HI", "Elm", "state"),
        (3, 1, "tx", "Doña", None, "Doña ", "county"),
    ]


def test_missing_plant_and_generator_data_is_counted_per_state():
    plant_rows = [
        (1, "TX", "NA", 1, None),
        (2, "TX", "na", 1, 1),
        (3, "HI", "Oak", None, 1),
    ]
    generator_rows = [(1, "a", "UNKNOWN", 0), (1, "A", None, None)]
    generator_rows += [(2, "a", "unknown", 1), (9, "a", None, 1)]
    tables = {
        "plants": table(
            "plants", "plant_id state county_name latitude longitude", plant_rows
        ),
        "generators": table(
            "generators", "plant_id gen_id ba_code nameplate_mw", generator_rows
        ),
        "status_intervals": make_intervals(
            *((1, "a", s, "2020-01", "2020-02") for s in ("OP", None))
        ),
        "production": make_facts(*make_monthly_series(1, [None, 1])),
    }
    columns = "state plants no_county no_coordinates no_production"
    columns += " generators no_authority no_capacity no_status"
    assert rows(places.profile_missing_data(tables), columns) == [
        ("HI", 1, 0, 1, 1, 0, 0, 0, 0),
        ("TX", 2, 1, 1, 1, 3, 2, 1, 2),
    ]


def test_flags_generation_more_than_ten_percent_above_capacity():
    generator_rows = [(1, "a", 1), (1, "b", 50)]
    tables = {
        "generators": table(
            "generators", "plant_id gen_id nameplate_mw", generator_rows
        ),
        "status_intervals": make_intervals(
            (1, "a", "OP", "2020-01", "2020-02"),
            (1, "a", "SB", "2020-02", "2020-02"),
            (1, "b", "OS", "2020-01", "2020-03"),
        ),
        "production": make_facts(*make_monthly_series(1, [818.40, 765.61, 9999])),
    }
    assert rows(fact_checks.find_generation_above_capacity(tables)) == [
        (1, "2020-02", 765.61, 696)
    ]


def test_counts_length_violations_for_lookups_and_units_in_loaded_warehouse(warehouse):
    facets_df = make_facets(
        [("state", "TX", "🙂" * 30), ("state", "TEX", "é" * 31), ("technology", "", "")]
    )
    load_lookups(warehouse, facets_df)
    fact_rows = [
        (1, "2021-01", n, unit) for n, unit in enumerate(["x" * 31, "x" * 31, None])
    ]
    production_df = table(
        "production", "plant_id report_month fuel_id net_units", fact_rows
    )
    seed_warehouse(warehouse, production=production_df)
    violation_counts = dict(
        rows(
            constraints.record_violations(warehouse, facets_df).filter("violations > 0")
        )
    )
    length_violations = {
        rule: count
        for rule, count in violation_counts.items()
        if rule.endswith("_length")
    }
    assert length_violations == {
        "state_code_length": 1,
        "state_name_length": 1,
        "net_units_length": 2,
    }
    assert rows(constraints.profile_text_lengths(warehouse).filter("checked > 0")) == [
        ("net_units", 30, 2, 2, 31),
        ("state_code", 2, 2, 1, 3),
        ("state_name", 30, 2, 1, 31),
        ("technology", 50, 1, 0, 0),
    ]
