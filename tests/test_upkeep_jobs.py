"""Tests for warehouse refresh, quarantine replay, and linking unmatched atlas rows to plants."""

import json

import pytest

from gridledger.loads import lookups, production, refresh, retrial
from gridledger.loads.build import build_warehouse, load_responses
from gridledger.repairs import links, locations
from gridledger.sources.folder import DataFolder
from gridledger.sources.warehouse import Warehouse
from tests.samples import (
    collect_tables,
    make_facets,
    make_facts,
    make_fuels,
    make_intervals,
    make_data_page,
    production_feed,
    make_responses,
    rows,
    seed_warehouse,
    table,
)

PLANT_COLUMNS = "plant_id plant_name state county_name latitude longitude"
ATLAS_COLUMNS = "line_no plant_id plant_name state_name county latitude longitude"


def fail(*_, **__):
    raise OSError("machine lost")


def test_build_runs_fewer_than_100_spark_jobs(spark, warehouse, data_root, count_rows):
    inputs = DataFolder(spark, data_root / "sf0.001")
    assert count_rows(lambda: build_warehouse(warehouse, inputs))["jobs"] < 100


def test_refresh_is_atomic_resumable_rerunnable_and_logs_changes(
    spark, warehouse, monkeypatch
):
    seed_warehouse(
        warehouse,
        fuels=make_fuels(),
        plants=table(
            "plants",
            PLANT_COLUMNS,
            [(1, "A", "TX", "NA", 1, 1), (2, "B", "TX", "Elm", 2, 2)],
        ),
        production=make_facts((1, "2021-01", 1, 5, 6)),
        status_intervals=make_intervals((1, "G1", "SB", "2020-01", "2020-12")),
    )
    taxonomy_rows = [
        (1, 1, "NG", "Fossil", "Black"),
        (2, 5, "BIT", "", ""),
        (3, 5, "?", "Fossil", "Gas"),
    ]
    pages = [
        make_data_page("generator", 1, {}),
        make_data_page("production", 1, {}, {"period": "2021-02"}),
    ]
    inputs = {
        "facet_values": make_facets(),
        "feed_responses": make_responses(*pages, ("production", 2, "")),
        "plant_atlas": table(
            "plant_atlas", ATLAS_COLUMNS, [(n, n, "", "", "", 2, 2) for n in (1, 2)]
        ),
        "fuel_taxonomy": table(
            "fuel_taxonomy",
            "line_no fuel_id fuel_code category subcategory",
            taxonomy_rows,
        ),
    }
    tables_before = collect_tables(warehouse)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(refresh, "changed_rows", fail)
        refresh.refresh_warehouse(warehouse, inputs, by="id")
    warehouse = Warehouse(spark, warehouse.root)
    assert collect_tables(warehouse) == tables_before

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "load_responses", fail)
        changes_df = refresh.refresh_warehouse(warehouse, inputs, by="id")
    assert rows(refresh.summarize_changes(changes_df)) == [
        ("entities", 10, 1, 0, 0, None),
        ("fuels", 1, 0, 1, 0, "subcategory"),
        ("fuels", 8, 1, 0, 0, None),
        ("fuels", 9, 1, 0, 0, None),
        ("generators", 1, 1, 0, 0, None),
        ("plants", 1, 0, 1, 0, "county_name,latitude,longitude"),
        ("production", 1, 1, 0, 0, None),
        ("status_intervals", 1, 1, 0, 1, None),
    ]
    [row_versions] = rows(changes_df.filter("table_name = 'plants'"), "old_row new_row")
    assert [json.loads(row)["county_name"] for row in row_versions] == ["NA", "Ash"]
    assert rows(warehouse["quarantine"], "reason") == ["malformed", "no_label"]

    inputs["feed_responses"] = make_responses(
        *pages, make_data_page("production", 2, {}), first_id=10
    )
    changes_df = refresh.refresh_warehouse(warehouse, inputs, by="id")
    assert rows(changes_df, "table_name subject_id action") == [
        ("production", 2, "inserted")
    ]
    assert rows(warehouse["change_log"].groupBy("version").count()) == [(2, 9), (3, 1)]


def test_insert_only_changes_are_logged_without_shuffle(count_rows):
    inserted_df = make_facts((1, "2021-01", 1, 5, None), (2, "2021-01", 1, 7, 8))
    changes_df = refresh.changed_rows("production", make_facts(), inserted_df)
    entries = []
    columns = "subject_id action changed_columns old_row new_row"
    assert (
        count_rows(lambda: entries.extend(rows(changes_df, columns)))["shuffled"] == 0
    )
    assert [entry[:4] for entry in entries] == [
        (n, "inserted", None, None) for n in (1, 2)
    ]
    assert [json.loads(entry[4])["gross_generation"] for entry in entries] == [None, 8]


def test_interval_diff_is_null_safe_and_avoids_sort():
    unchanged_row = (1, "G1", None, "2020-01", "2020-12")
    old_df = make_intervals(unchanged_row, (2, "G1", "OP", "2020-01", "2020-12"))
    new_df = make_intervals(unchanged_row, (2, "G1", "OP", "2020-01", "2021-01"))
    changes_df = refresh.changed_rows("status_intervals", old_df, new_df)
    assert "Sort" not in changes_df._jdf.queryExecution().executedPlan().toString()
    assert rows(changes_df, "subject_id action") == [(2, "deleted"), (2, "inserted")]


def test_load_does_not_shuffle_facts_of_other_plants(
    warehouse, configure, count_rows, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    existing_facts = [(plant_id, "2021-01", 1, 5, 6) for plant_id in range(4000)]
    seed_warehouse(
        warehouse, fuels=make_fuels(), production=make_facts(*existing_facts)
    )

    def load_plant(plant_id: int) -> None:
        responses_df = make_responses(
            make_data_page("production", plant_id, {}, {"fuel_code": "NG"})
        )
        production.load_production(warehouse, responses_df, make_facets())

    assert count_rows(lambda: load_plant(1))["shuffled"] < 200
    monkeypatch.setattr(production, "BROADCAST_PLANTS", 0)
    load_plant(2)
    loaded_df = warehouse["production"].filter("plant_id IN (1, 2)")
    expected = [(1, 1, 5), (1, 5, 10), (2, 1, 5), (2, 5, 10)]
    assert rows(loaded_df, "plant_id fuel_id net_generation") == expected


def test_quarantine_replay_matches_direct_load_with_known_fuels(
    spark, warehouse, tmp_path, monkeypatch
):
    unknown_fuel_cases = [
        {},
        {"net_generation": 99},
        {"net_generation": "?"},
        {"period": "?"},
    ]
    feed = production_feed(
        {}, *({"fuel_code": "hyg"} | c for c in unknown_fuel_cases), {"fuel_code": None}
    )
    reference_warehouse = Warehouse(spark, tmp_path / "direct")
    seed_warehouse(reference_warehouse, fuels=make_fuels())
    lookups.merge_fuel_lists(reference_warehouse, make_facets())
    production.load_production_records(reference_warehouse, feed)

    seed_warehouse(warehouse, fuels=make_fuels())
    production.load_production_records(warehouse, feed)
    lookups.merge_fuel_lists(warehouse, make_facets())
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("gridledger.files.create_text", fail)
        retrial.replay_quarantine(warehouse)
    assert rows(
        retrial.replay_quarantine(warehouse), "seq first_reason outcome reason"
    ) == [
        (2, "unknown_fuel", "inserted", None),
        (3, "unknown_fuel", "duplicate", None),
        (4, "unknown_fuel", "refused", "bad_net"),
        (5, "bad_period", "refused", "bad_period"),
        (6, "unknown_fuel", "refused", "unknown_fuel"),
    ]
    assert collect_tables(warehouse) == collect_tables(reference_warehouse)
    writes_before = [warehouse.writes(name) for name in ("production", "quarantine")]
    assert rows(retrial.replay_quarantine(warehouse), "outcome") == ["refused"] * 3
    assert [
        warehouse.writes(name) for name in ("production", "quarantine")
    ] == writes_before


def test_quarantine_replay_reprocesses_only_production_records_from_responses(
    warehouse,
):
    seed_warehouse(warehouse, fuels=make_fuels().filter("fuel_code = 'BIT'"))
    pages = [
        make_data_page(endpoint, 1, {}, {"fuel_code": "MWH"})
        for endpoint in ("generator", "production")
    ]
    load_responses(
        warehouse,
        make_responses(*pages, ("production", 1, '{"prime_mover": 1}')),
        make_facets(),
    )
    seed_warehouse(warehouse, fuels=make_fuels())
    assert rows(retrial.replay_quarantine(warehouse), "seq outcome") == [
        (2, "inserted")
    ]
    assert rows(warehouse["production"], "fuel_id") == [1, 7]
    assert rows(warehouse["quarantine"], "seq reason") == [
        (1, "unknown_fuel"),
        (3, "no_data"),
    ]


def test_links_unmatched_atlas_row_only_on_unique_name_and_state_match(warehouse):
    plants = [(1, "Peña", "TX", "NA", 1, None), (2, "Peña", "NM", "Elm", 1, 1)]
    other_plants = enumerate(["Twin", "twin", None, "NA"], 3)
    plants += [(plant_id, name, "TX", "NA", 1, 1) for plant_id, name in other_plants]
    seed_warehouse(warehouse, plants=table("plants", PLANT_COLUMNS, plants))
    atlas_rows = [
        (1, None, "PENA", "texas", "Oak", "30", "-99"),
        (2, 99, "Peña", "New Mexico", "Oak", "30", "-99"),
        (3, 98, "Peña", "Texas", "Ash", "30", "west"),
        (4, 97, "Twin", "Texas", "Oak", "30", "-99"),
        (5, 96, "Peña ", "Texas", "Oak", "30", "-99"),
        (6, 95, "NA", "Texas", "Oak", "30", "-99"),
        (7, 94, "Peña", "Atlantis", "Oak", "30", "-99"),
        (8, 2, "Twin", "Texas", "NA", "30", "-99"),
    ]
    atlas_df = table("plant_atlas", ATLAS_COLUMNS, atlas_rows)
    matches_df = links.match_atlas_to_plants(
        atlas_df, warehouse["plants"], make_facets()
    )
    assert rows(matches_df) == [
        (1, None, "TX", 1, 1, True, True),
        (2, 99, "NM", 1, 2, False, False),
        (3, 98, "TX", 1, 1, True, False),
        (4, 97, "TX", 2, None, False, False),
        (5, 96, "TX", 0, None, False, False),
        (6, 95, "TX", 0, None, False, False),
        (7, 94, None, 0, None, False, False),
    ]
    linked_df = links.fill_atlas_plant_ids(atlas_df, matches_df)
    assert [plant_id for _, plant_id in rows(linked_df, "line_no plant_id")] == [
        1,
        2,
        1,
        97,
        96,
        95,
        94,
        2,
    ]
    assert rows(linked_df.drop("plant_id")) == rows(atlas_df.drop("plant_id"))
    locations.backfill_counties_from_atlas(warehouse, linked_df, make_facets())
    assert rows(warehouse["plants"].filter("plant_id = 1"), "county_name") == ["Oak"]
