import json

import pytest

from gridledger.loads import (
    counties,
    history,
    inventory,
    lookups,
    owners,
    plants,
    production,
    relational,
    screening,
    taxonomy,
)
from gridledger.sources.csv_files import read_taxonomy_csv
from gridledger.sources.extracts import Extracts
from gridledger.sources.records import parse_generator_snapshots
from gridledger.sources.responses import extract_listed_plants
from gridledger.sources.warehouse import Warehouse
from tests.samples import (
    collect_tables,
    make_facets,
    make_facts,
    make_fuels,
    generator_feed,
    make_intervals,
    make_list_response,
    make_data_page,
    production_feed,
    make_responses,
    rows,
    seed_warehouse,
    table,
)


def run_and_assert_idempotent(job, warehouse, *inputs):
    """Run a job, assert that a rerun leaves all tables unchanged, and return the first result."""
    result = job(warehouse, *inputs)
    first_run_tables = collect_tables(warehouse)
    job(warehouse, *inputs)
    assert collect_tables(warehouse) == first_run_tables
    return result


def make_stored_plants(*plant_rows):
    return table("plants", "plant_id plant_name state county_name latitude", plant_rows)


def test_lookups_keep_first_valid_entry_per_code(warehouse):
    entries = [
        ("state", "A", "x"),
        ("state", "B", "X"),
        ("state", "B", "y"),
        ("state", None, "z"),
        ("sector", "nameless", None),
        ("technology", "Écluse", None),
        ("technology", "ECLUSE", "named"),
        ("technology", "Dams", "named"),
    ]
    run_and_assert_idempotent(lookups.load_lookups, warehouse, make_facets(entries))
    assert rows(warehouse["states"]) == [(1, "A", "x"), (2, "B", "y")]
    assert rows(warehouse["technologies"]) == [(1, "Écluse", None), (2, "Dams", None)]
    assert rows(warehouse["sectors"]) == []


def test_new_fuel_ids_start_after_max_existing_id(warehouse):
    seed_warehouse(warehouse, fuels=make_fuels())
    run_and_assert_idempotent(lookups.merge_fuel_lists, warehouse, make_facets())
    assert rows(warehouse["fuels"])[:3] == rows(make_fuels())
    assert rows(warehouse["fuels"], "fuel_id fuel_code")[3:] == [(8, "ALL"), (9, "HYG")]


def test_hierarchy_keeps_first_category_per_subcategory_and_last_line_per_fuel(
    warehouse,
):
    seed_warehouse(warehouse, fuels=make_fuels())
    lines = [
        (1, "BIT", "Fossil", "Solid"),
        (2, "NG", "Other", "Solid"),
        (3, "bit", "Other", "Waste"),
        (4, "MWH", None, "Batteries"),
    ]
    taxonomy_df = table(
        "fuel_taxonomy", "line_no fuel_code category subcategory", lines
    )
    run_and_assert_idempotent(taxonomy.load_fuel_hierarchy, warehouse, taxonomy_df)
    assert rows(warehouse["fuels"], "fuel_code subcategory category") == [
        ("BIT", "Waste", "Other"),
        ("MWH", "Storage", None),
        ("NG", "Solid", "Fossil"),
    ]
    assert rows(warehouse["fuel_categories"]) == [(1, "Fossil"), (2, "Other")]
    assert rows(warehouse["fuel_subcategories"]) == [(1, "Solid", 1), (2, "Waste", 2)]
    assert rows(warehouse["quarantine"], "seq reason") == [(4, "no_label")]


@pytest.mark.parametrize(
    ("file", "by", "fuel"),
    [
        ("id,code,name,Category,Subcategory\n5,BIT,Coal,Other,Waste\n", None, "BIT"),
        ("id,code,name,Category,Subcategory\n5,BIT,Coal,Other,Waste\n", "id", "NG"),
        ("id,Category,Subcategory\n,Other,Waste\n5,Other,Waste\n", None, "NG"),
    ],
)
def test_fuels_match_by_id_when_requested_or_codes_are_missing(
    spark, tmp_path, file, by, fuel
):
    (tmp_path / "fuels.csv").write_text(file)
    classified = taxonomy.classify_fuels(
        make_fuels(), read_taxonomy_csv(spark, tmp_path / "fuels.csv"), by
    )
    assert rows(classified.filter("listed"), "fuel_code subcategory") == [
        (fuel, "Waste")
    ]


def test_reclassified_generation_is_grouped_by_year_and_old_and_new_class():
    line = 1, 7, "Other", "Dams"
    taxonomy_df = table("fuel_taxonomy", "line_no fuel_id category subcategory", [line])
    facts = [(1, "2020-01", 7, 1, 0), (1, "2021-01", 7, 2, 0), (2, "2021-05", 7, 3, 0)]
    facts += [(1, "2021-01", 1, None, 0), (1, "2021-01", 99, 4, 0)]
    classified = taxonomy.classify_fuels(make_fuels(), taxonomy_df, "id")
    assert rows(
        taxonomy.summarize_reclassified_generation(
            make_facts(*facts), make_fuels(), classified
        )
    ) == [
        (2020, None, "Storage", "Other", "Dams", 1, 1, 1),
        (2021, None, "Storage", "Other", "Dams", 1, 2, 5),
        (2021, "Fossil", "Coal", "Fossil", "Coal", 1, 1, None),
    ]


def test_rejections_cascade_from_owner_to_generators_and_status_intervals(
    spark, tmp_path
):
    plant_rows = [(1, "tx", "Doña"), (2, "TX", "DONA"), (3, "ZZ", "Oak")]
    generators = [(1, "a", 1, "boilers", "unknown", 5), (1, "b", 2, None, None, 7)]
    tables = {
        "fuels": make_fuels(),
        "entities": table(
            "entities", "entity_id sector_code", [(1, None), (2, "utility ")]
        ),
        "plants": table("plants", "plant_id state county_name", plant_rows),
        "generators": table(
            "generators",
            "plant_id gen_id entity_id technology ba_code nameplate_mw",
            generators,
        ),
        "status_intervals": make_intervals(
            *((1, gen, "op", "2020-01", "2020-02") for gen in "ab")
        ),
        "production": make_facts(
            *((p, "2021-01", f, 10, 0) for p, f in [(1, 1), (3, 1), (1, 99)])
        ),
    }
    output = Extracts(spark, tmp_path)
    summary = relational.normalise_warehouse(tables, make_facets(), output)
    assert rows(summary.filter("refused > 0")) == [
        ("entities", 1, 1, None),
        ("generators", 1, 1, 5),
        ("plants", 2, 1, None),
        ("production", 1, 2, 10),
        ("status_intervals", 1, 1, None),
    ]
    assert rows(
        output["quarantine"].filter("source != 'production'"), "source reason"
    ) == [
        ("entities", "unknown_sector"),
        ("generators", "unknown_owner"),
        ("plants", "unknown_state"),
        ("status_intervals", "unknown_generator"),
    ]
    assert rows(output["counties"]) == [(1, "TX", "Doña")]
    assert rows(output["generators"], "tech_id ba_id") == [(1, 0)]
    expected_subcategories = [(1, "Coal", 1), (2, "Gas", 1), (3, "Storage", None)]
    assert rows(output["fuel_subcategories"]) == expected_subcategories


def test_generator_validation_reports_first_failed_check():
    cases = [
        ({"gen_id": None, "period": "x"}, "no_key"),
        ({"period": "2021-13", "state": "ZZ"}, "bad_period"),
        ({"state": "TX "}, "unknown_state"),
        ({"technology": None}, "unknown_technology"),
        ({"sector_code": "OP"}, "unknown_sector"),
        ({"status": ""}, "unknown_status"),
        ({"fuel_code": "HYG"}, "unknown_fuel"),
        ({"operating_month": ""}, "bad_operating_month"),
        ({"winter_mw": "9999.995"}, "bad_capacity"),
        (
            {"state": "tx", "fuel_code": "bït", "ba_code": "?", "nameplate_mw": None},
            None,
        ),
    ]
    feed = generator_feed(*(overrides for overrides, _ in cases))
    validated = screening.validate_generator_records(feed, make_facets(), make_fuels())
    assert [reason for _, reason in rows(validated, "seq reason")] == [
        r for _, r in cases
    ]


def test_rejected_production_records_are_quarantined_once_with_full_payload(warehouse):
    seed_warehouse(warehouse, fuels=make_fuels())
    bad = {
        "seq": 9,
        "net_generation": "n/a",
        "gross_generation": "W",
        "prime_mover": None,
    }
    feed = production_feed(
        {}, {"fuel_code": "ALL", "period": None}, {"fuel_code": None}, bad, bad
    )
    run_and_assert_idempotent(screening.screen_production_feed, warehouse, feed)
    assert rows(warehouse["accepted_production_records"], "seq net_generation") == [
        (1, 10)
    ]
    rejected = rows(warehouse["quarantine"], "seq reason bad_value payload")
    assert [row[:3] for row in rejected] == [
        (3, "unknown_fuel", None),
        (9, "bad_net", "n/a"),
    ]
    assert json.loads(rejected[1][3]) == feed.filter("seq = 9").first().asDict()


def test_invalid_responses_are_quarantined_with_their_body(warehouse):
    responses = make_responses(
        make_data_page("generator", 1, {}), ("production", 2, '{"error": "busy"}')
    )
    run_and_assert_idempotent(screening.log_responses, warehouse, responses)
    assert rows(warehouse["response_log"], "response_id outcome") == [
        (1, "ok"),
        (2, "error"),
    ]
    assert rows(warehouse["quarantine"], "seq reason payload") == [
        (2, "error", '{"error": "busy"}')
    ]


def test_county_ids_are_stable_and_assigned_in_first_seen_order(warehouse):
    seed_warehouse(warehouse, plants=make_stored_plants((9, "P", "NM", "Oak", None)))
    names = ["Doña Ana", "DONA ANA", None, "OAK"]
    feed = generator_feed(*({"state": "nm", "county": name} for name in names))
    run_and_assert_idempotent(counties.ensure_counties, warehouse, feed)
    counties.ensure_counties(warehouse, generator_feed({"county": "Oak"}))
    assert rows(warehouse["counties"]) == [
        (1, "NM", "Oak"),
        (2, "NM", "Doña Ana"),
        (3, "NM", "NA"),
        (4, "TX", "Oak"),
    ]


def test_plant_upsert_updates_county_only_when_unknown(warehouse):
    seed_warehouse(
        warehouse,
        plants=make_stored_plants(
            (1, "One", "TX", "NA", 30), (2, "Two", "TX", "Oak", 31)
        ),
    )
    feed = generator_feed(
        {"plant_id": 1, "county": "OAK"},
        {"plant_id": 2, "county": "Elm"},
        {"plant_id": 3, "county": "Elm", "period": "2021-02"},
        {"plant_id": 3, "county": None, "state": "tx"},
    )
    actions = run_and_assert_idempotent(plants.upsert_plants, warehouse, feed)
    assert rows(actions) == [(1, "located"), (3, "inserted")]
    assert rows(
        warehouse["plants"], "plant_id plant_name state county_name latitude"
    ) == [
        (1, "One", "TX", "Oak", 30),
        (2, "Two", "TX", "Oak", 31),
        (3, "Alpha", "TX", "NA", None),
    ]


def test_subtotal_rows_supply_state_but_do_not_create_plants(warehouse):
    feed = production_feed(
        {"plant_id": 1, "period": "2021-02"},
        {"plant_id": 1, "fuel_code": "ALL", "state": "hi"},
        {"plant_id": 2, "fuel_code": "ALL"},
        {"plant_id": 3, "fuel_code": None},
    )
    responses = make_responses(
        make_list_response("plantCode", ("1", "One")),
        make_list_response("plantid", (3, "Other feed")),
    )
    plants.add_production_plants(warehouse, feed, responses)
    assert rows(warehouse["plants"], "plant_id plant_name state county_name") == [
        (1, "One", "HI", "NA"),
        (3, None, "TX", "NA"),
    ]
    assert rows(warehouse["counties"]) == [(1, "HI", "NA"), (2, "TX", "NA")]


def test_pending_plants_are_tracked_per_feed():
    tables = {
        "production": make_facts((1, "2021-01", 1, None, None)),
        "status_intervals": make_intervals(),
    }
    responses = make_responses(
        make_list_response("plantCode", ("01", "A"), (2, "B")),
        make_list_response("plantid", (1, "A")),
    )
    pending = plants.pending_plants(tables, extract_listed_plants(responses))
    assert rows(pending) == [("generator", 1, "A"), ("production", 2, "B")]


@pytest.fixture
def owner_feed():
    return generator_feed(
        {"gen_id": "a", "entity_id": 1, "entity_name": "x"},
        {"gen_id": "b", "entity_id": 2, "entity_name": "X"},
        {"gen_id": "c", "entity_id": 2, "entity_name": "y"},
        {"gen_id": "d", "entity_id": 3, "entity_name": "ÿ"},
        {"gen_id": "a", "entity_id": 4, "entity_name": "later", "period": "2021-02"},
    )


def test_load_entities_allows_duplicate_names(warehouse, owner_feed):
    run_and_assert_idempotent(owners.load_entities, warehouse, owner_feed)
    assert rows(warehouse["entities"], "entity_id entity_name") == [
        (1, "x"),
        (2, "X"),
        (3, "ÿ"),
    ]


def test_owners_violating_unique_name_constraint_are_quarantined(warehouse, owner_feed):
    run_and_assert_idempotent(owners.load_entities_unique_names, warehouse, owner_feed)
    assert rows(warehouse["entities"], "entity_id entity_name") == [(1, "x"), (2, "y")]
    assert rows(warehouse["quarantine"], "reason bad_value") == [("name_taken", "ÿ")]


@pytest.mark.parametrize(
    ("statuses", "expected"),
    [
        (
            [(1, "OP"), (2, "OP"), (3, "SB"), (4, "OP")],
            [(1, 2, "OP"), (3, 3, "SB"), (4, 4, "OP")],
        ),
        ([(6, "OP"), (1, "OP"), (6, "SB")], [(1, 6, "OP")]),
        ([(1, None), (2, None), (6, "op")], [(1, 2, None), (6, 6, "op")]),
    ],
)
def test_status_runs_split_only_on_status_change(statuses, expected):
    feed = generator_feed(
        *({"period": f"2021-0{m}", "status": status} for m, status in statuses)
    )
    runs = history.status_runs(parse_generator_snapshots(feed))
    assert (
        rows(runs.selectExpr("month(start_month)", "month(end_month)", "status"))
        == expected
    )


def test_status_intervals_are_replaced_only_for_generators_in_feed(warehouse):
    unaffected = (1, "g1", "OS", "2019-01", "2019-05")
    seed_warehouse(
        warehouse,
        status_intervals=make_intervals(
            (1, "G1", "OS", "2019-01", "2019-05"), unaffected
        ),
    )
    run_and_assert_idempotent(
        history.load_status_intervals, warehouse, generator_feed({})
    )
    assert rows(warehouse["status_intervals"]) == [
        (1, "G1", "OP", "2021-01", "2021-01"),
        unaffected,
    ]


def test_reverting_to_earlier_values_starts_a_new_version():
    feed = generator_feed(
        {"period": "2021-01"},
        {"period": "2021-03", "fuel_code": "bit", "nameplate_mw": "100.004"},
        {"period": "2021-04", "nameplate_mw": "lots"},
        {"period": "2021-04", "entity_id": None},
        {"period": "2021-05"},
    )
    assert rows(
        history.build_generator_versions(feed),
        "version_no end_month entity_id is_latest",
    ) == [
        (1, "2021-03", 10, False),
        (2, "2021-04", None, False),
        (3, "2021-05", 10, True),
    ]


def test_generator_load_populates_all_tables_from_earliest_valid_record(warehouse):
    seed_warehouse(warehouse, fuels=make_fuels())
    responses = make_responses(
        make_data_page(
            "generator", 1, {"period": "2021-02", "nameplate_mw": 120, "status": "SB"}
        ),
        make_data_page(
            "generator",
            1,
            {"period": "2020-12", "state": "?"},
            {"technology": "BOILERS"},
        ),
        make_data_page(
            "generator",
            2,
            {"state": "hi", "ba_code": "?"},
            {"gen_id": 2, "ba_code": "west"},
        ),
        make_data_page("generator", 2, {"gen_id": 3, "period": "2021-05"}),
        ("generator", 3, "{"),
    )
    run_and_assert_idempotent(
        inventory.load_generator_inventory, warehouse, responses, make_facets()
    )
    assert rows(
        warehouse["generators"], "plant_id gen_id technology ba_code nameplate_mw"
    ) == [
        (1, "G1", "Boilers", "UNKNOWN", 100),
        (2, "2", "Boilers", "WEST", 100),
        (2, "3", "Boilers", "HECO", 100),
        (2, "G1", "Boilers", "HECO", 100),
    ]
    assert rows(warehouse["entities"]) == [(10, "North", "utility", "Utility")]
    assert rows(warehouse["counties"]) == [(1, "TX", "Ash"), (2, "HI", "Ash")]
    assert warehouse["status_intervals"].count() == 5
    assert rows(warehouse["quarantine"], "seq reason") == [
        (2, "unknown_state"),
        (5, "malformed"),
    ]


@pytest.fixture
def production_responses():
    return make_responses(
        make_data_page(
            "production",
            1,
            {},
            {"prime_mover": "GT", "net_generation": 15},
            {"fuel_code": "ALL"},
        ),
        make_data_page(
            "production",
            1,
            {"net_generation": 99},
            {"period": "2020-01"},
            {"fuel_code": "?"},
        ),
        make_data_page("production", 2, {"fuel_code": "hyg", "net_generation": None}),
        make_data_page("production", None, {}),
        make_list_response("plantCode", (2, "Two")),
        ("plantCode", None, "{}"),
    )


def test_deduplication_prefers_existing_facts_then_first_record(
    warehouse, production_responses
):
    seed_warehouse(
        warehouse, fuels=make_fuels(), production=make_facts((1, "2020-01", 1, 3, 3))
    )
    run_and_assert_idempotent(
        production.load_production, warehouse, production_responses, make_facets()
    )
    assert rows(warehouse["production"], "plant_id year fuel_id net_generation") == [
        (1, 2020, 1, 3),
        (1, 2021, 1, 10),
        (2, 2021, 9, None),
    ]
    assert rows(warehouse["plants"], "plant_id plant_name") == [(1, None), (2, "Two")]
    assert rows(warehouse["quarantine"], "reason") == [
        "no_data",
        "no_key",
        "unknown_fuel",
    ]


def test_on_duplicate_sum_aggregates_across_prime_movers(
    warehouse, production_responses
):
    seed_warehouse(warehouse, fuels=make_fuels())
    production.load_production(
        warehouse, production_responses, make_facets(), on_duplicate="sum"
    )
    assert rows(warehouse["production"], "net_generation") == [None, 10, 25]


def test_resumed_load_commits_plants_atomically_and_skips_fully_rejected_plants(
    spark, warehouse
):
    seed_warehouse(
        warehouse, fuels=make_fuels(), production=make_facts((0, "2019-01", 1, 1, 1))
    )
    valid = [
        {"plant_id": p, "period": f"202{year}-01"}
        for p in range(9)
        for year in range(3)
    ]
    feed = production_feed(
        *valid, *({"plant_id": p, "fuel_code": "?"} for p in range(20, 29))
    )
    counts_by_run = []
    for _ in range(2):
        warehouse = Warehouse(spark, warehouse.root)
        production.resume_production_load(warehouse, feed, lots=2, max_commits=1)
        counts_by_run.append(
            dict(rows(warehouse["production"].groupBy("plant_id").count()))
        )
    assert counts_by_run[1] == {0: 1} | dict.fromkeys(range(1, 9), 3)
    assert (
        1 < len(counts_by_run[0]) < 9
        and counts_by_run[0].items() <= counts_by_run[1].items()
    )
    assert warehouse["quarantine"].count() == 9


def test_revisions_upsert_latest_record_of_first_prime_mover(warehouse):
    existing = [
        (1, "2021-01", 1, 10, 11),
        (2, "2021-01", 1, 10, 11),
        (9, "2019-01", 1, 1, 1),
    ]
    seed_warehouse(warehouse, fuels=make_fuels(), production=make_facts(*existing))
    feed = production_feed(
        {},
        {"net_generation": None},
        {"prime_mover": "GT", "net_generation": 77},
        {"plant_id": 2},
        {"plant_id": 3},
    )
    changes = production.apply_production_revisions(warehouse, feed)
    assert rows(changes, "plant_id action net_generation old_net") == [
        (1, "update", None, 10),
        (3, "insert", 10, None),
    ]
    assert rows(production.apply_production_revisions(warehouse, feed)) == []
    expected = [(1, None), (2, 10), (3, 10), (9, 1)]
    assert rows(warehouse["production"], "plant_id net_generation") == expected
