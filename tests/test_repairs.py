import logging

import pytest

from gridledger.repairs import gross, locations, overhaul, overlaps, spellings, units
from gridledger.sources.changes import Append
from gridledger.sources.csv_files import read_atlas_csv
from gridledger.sources.warehouse import Warehouse
from tests.samples import (
    collect_tables,
    make_facets,
    make_facts,
    make_fuels,
    generator_feed,
    make_intervals,
    production_feed,
    rows,
    seed_warehouse,
    table,
)


@pytest.fixture
def with_plants(warehouse):
    plant_rows = [(plant_id, "TX", "NA", 1, 1) for plant_id in range(1, 6)] + [
        (6, "NM", "Doña Ana", 1, 1)
    ]
    seed_warehouse(
        warehouse,
        plants=table(
            "plants", "plant_id state county_name latitude longitude", plant_rows
        ),
    )
    return warehouse


@pytest.fixture
def atlas():
    lines = [
        (1, 1, "DONA ANA", "new mexico", "10", "20"),
        (2, 1, "Elm", "Texas", "11.0000005", "NA"),
        (3, 2, "Elm", "Texas", "12", "22"),
        (4, 2, "NA", "Texas", "north", "23"),
        (5, 3, "Elm", "Atlantis", None, None),
        (6, 6, "Elm", "Texas", "1000", "26"),
        (7, 99, "Elm", "Texas", "1", "2"),
        (8, None, "Elm", "Texas", "1", "2"),
    ]
    return table(
        "plant_atlas", "line_no plant_id county state_name latitude longitude", lines
    )


@pytest.fixture
def feed():
    monthly_counties = enumerate([None, "Ash", "Oak", None], 1)
    records = [
        {"plant_id": 4, "period": f"2021-0{m}", "county": county}
        for m, county in monthly_counties
    ]
    return generator_feed(*records, {"plant_id": 1, "county": "OAK"}, {"plant_id": 6})


def test_atlas_backfill_only_updates_plants_with_complete_entries(
    with_plants, atlas, caplog
):
    with caplog.at_level(logging.INFO, "gridledger"):
        outcomes_df = locations.backfill_counties_from_atlas(
            with_plants, atlas, make_facets()
        )
    assert rows(outcomes_df)[:4] == [
        (1, "fixed"),
        (2, "incomplete"),
        (3, "unknown_state"),
        (4, "not_listed"),
    ]
    known_county_df = with_plants["plants"].filter("county_name != 'NA'")
    assert rows(known_county_df, "plant_id state county_name") == [
        (1, "NM", "Doña Ana"),
        (6, "NM", "Doña Ana"),
    ]
    assert "4 plants are left without a county" in caplog.text


def test_feed_backfill_uses_latest_county_with_spelling_from_lowest_plant_id(
    with_plants, feed
):
    assert rows(locations.backfill_counties_from_feed(with_plants, feed)) == [
        (1, "2021-01"),
        (4, "2021-03"),
    ]
    assert rows(with_plants["plants"].filter("plant_id IN (1, 4)"), "county_name") == [
        "OAK",
        "OAK",
    ]
    assert rows(with_plants["counties"], "county_name") == ["Doña Ana", "NA", "OAK"]
    assert rows(locations.backfill_counties_from_feed(with_plants, feed)) == []


def test_last_valid_atlas_line_sets_both_coordinates(with_plants, atlas):
    locations.attach_coordinates(with_plants, atlas)
    assert rows(with_plants["plants"], "plant_id latitude longitude") == [
        (1, 11.000001, None),
        (2, 12, 22),
        (3, None, None),
        (4, 1, 1),
        (5, 1, 1),
        (6, 1, 1),
    ]
    quarantined = rows(with_plants["quarantine"], "seq reason payload")
    assert [row[:2] for row in quarantined] == [
        (4, "bad_coordinate"),
        (6, "bad_coordinate"),
        (8, "no_key"),
    ]
    assert '"latitude":"north"' in quarantined[0][2]


def test_location_repair_prefers_atlas_over_feed_and_is_idempotent(
    with_plants, atlas, feed
):
    repaired_df = locations.repair_plant_locations(
        with_plants, atlas, feed, make_facets()
    )
    assert rows(repaired_df, "plant_id county_name county_source") == [
        (1, "Doña Ana", "atlas"),
        (2, "NA", "none"),
        (3, "NA", "none"),
        (4, "Oak", "feed"),
        (5, "NA", "none"),
        (6, "Doña Ana", "stored"),
    ]
    before = collect_tables(with_plants)
    locations.repair_plant_locations(with_plants, atlas, feed, make_facets())
    assert collect_tables(with_plants) == before


def test_restates_all_gross_values_for_plant_with_clipped_value(warehouse):
    fact_rows = [
        (1, "2021-01", 1, 1, "999999.99"),
        (1, "2021-02", 1, 2, 5),
        (1, "2021-03", 1, 3, 6),
        (2, "2021-01", 1, 4, 7),
    ]
    seed_warehouse(warehouse, fuels=make_fuels(), production=make_facts(*fact_rows))
    feed_df = production_feed(
        {"gross_generation": 1},
        {"gross_generation": 1_200_000, "prime_mover": "GT", "net_generation": "n/a"},
        {"gross_generation": "W"},
        {"gross_generation": None, "period": "2021-02", "fuel_code": "bit"},
        {"period": "2021-04"},
        {"plant_id": 2, "gross_generation": 8},
        {"plant_id": 2, "gross_generation": "W"},
    )
    assert rows(gross.restate_gross_generation(warehouse, feed_df), "restated") == [
        False,
        True,
        True,
    ]
    assert rows(gross.restate_gross_generation(warehouse, feed_df)) == []
    after = rows(warehouse["production"], "net_generation gross_generation")
    assert after == [(1, 1_200_000), (2, None), (3, 6), (4, 7)]
    assert rows(warehouse["quarantine"], "seq reason") == [(3, "bad_gross")]


def test_compaction_merges_contiguous_intervals_and_flags_status_conflicts(warehouse):
    intervals_df = make_intervals(
        (1, "a", "OP", "2020-01", "2020-06"),
        (1, "a", "OP", "2020-02", "2020-03"),
        (1, "a", "OP", "2020-07", "2020-08"),
        (1, "a", "OP", "2020-10", "2020-10"),
        (1, "a", None, "2020-08", "2020-09"),
        (1, "a", "SB", "2020-12", "2020-10"),
    )
    seed_warehouse(warehouse, status_intervals=intervals_df)
    assert rows(
        overlaps.compact_status_intervals(warehouse).drop("plant_id", "gen_id")
    ) == [
        (None, "2020-08", "2020-09", 1, True),
        ("OP", "2020-01", "2020-08", 3, True),
        ("OP", "2020-10", "2020-10", 1, False),
    ]
    assert rows(overlaps.compact_status_intervals(warehouse), "merged") == [1, 1, 1]


def test_unit_conversion_is_idempotent_and_skips_unknown_units(warehouse):
    mwh = "megawatthours"
    fact_rows = [
        (1, 1005, "kilowatthours", 2, "MWh "),
        (2, 5, "barrels", None, "GWh"),
        (3, 10**11, "GWh", 7, None),
        (4, 8, mwh, 9, mwh),
    ]
    columns = "plant_id net_generation net_units gross_generation gross_units"
    keyed_rows = [("2021-01", 1, *fact) for fact in fact_rows]
    seed_warehouse(
        warehouse,
        production=table("production", f"report_month fuel_id {columns}", keyed_rows),
    )
    assert rows(units.convert_units(warehouse), "plant_id") == [1, 2]
    assert rows(units.convert_units(warehouse)) == []
    converted_rows = [(1, 1.01, mwh, 2, mwh), (2, 5, "barrels", None, mwh)]
    assert rows(warehouse["production"], columns) == converted_rows + fact_rows[2:]


def test_county_spelling_is_replaced_only_by_much_more_frequent_variant(warehouse):
    names = ["Harris", "Harris", "Haris", "HARRIS", "Clark", "Clarke"]
    plant_rows = [(plant_id, "TX", name) for plant_id, name in enumerate(names)]
    seed_warehouse(
        warehouse, plants=table("plants", "plant_id state county_name", plant_rows)
    )
    updated_df = spellings.unify_county_spellings(warehouse, generator_feed())
    assert rows(updated_df, "plant_id old_county") == [(2, "Haris"), (3, "HARRIS")]
    assert rows(warehouse["plants"], "county_name") == [
        "Clark",
        "Clarke",
        *["Harris"] * 4,
    ]


def test_quarantines_distinct_invalid_rows_with_same_line_number_across_files(
    with_plants,
):
    for latitude in ("north", "south", "north"):
        atlas_df = table("plant_atlas", "line_no plant_id latitude", [(1, 1, latitude)])
        locations.attach_coordinates(with_plants, atlas_df)
    assert rows(with_plants["quarantine"], "seq reason") == [(1, "bad_coordinate")] * 2


def test_each_atlas_repair_requires_only_its_own_columns(spark, with_plants, tmp_path):
    (tmp_path / "points.csv").write_text("Plant_Code,Longitude,Latitude\n1,-99,30\n")
    (tmp_path / "counties.csv").write_text("Plant_Code,County,State\n1,Elm,Texas\n")
    counties_df, points_df = (
        read_atlas_csv(spark, path) for path in sorted(tmp_path.glob("*.csv"))
    )
    locations.attach_coordinates(with_plants, points_df)
    locations.backfill_counties_from_atlas(with_plants, counties_df, make_facets())
    with pytest.raises(ValueError, match="no column for latitude, longitude"):
        locations.attach_coordinates(with_plants, counties_df)
    assert rows(with_plants["plants"])[0] == (1, None, "TX", "Elm", 30, -99)


def test_warehouse_repair_is_atomic_and_skips_completed_steps_on_restart(
    spark, with_plants, monkeypatch
):
    def fail(*_):
        raise OSError("machine lost")

    fact_rows = [
        (1, "2021-01", 1, 5000, 999999.99, "kWh"),
        (1, "2021-02", 1, 1, 2, None),
    ]
    columns = "plant_id report_month fuel_id net_generation gross_generation net_units"
    overlapping = [
        (1, "a", "OP", "2020-01", "2020-03"),
        (1, "a", "OP", "2020-02", "2020-09"),
    ]
    production_df = table("production", columns, fact_rows)
    seed_warehouse(
        with_plants,
        fuels=make_fuels(),
        production=production_df,
        status_intervals=make_intervals(*overlapping),
    )
    lines = [(1, 1, "Elm", 30, -80), (2, 2, None, 30, -80), (3, 3, "Oak", -80, 30)]
    atlas_df = table("plant_atlas", "line_no plant_id county latitude longitude", lines)
    inputs = {
        "plant_atlas": atlas_df.fillna({"state_name": "Texas"}),
        "facet_values": make_facets(),
        "generator_feed": generator_feed({"plant_id": 2}),
        "production_feed": production_feed({"gross_generation": 2_000_000}),
    }
    before = collect_tables(with_plants)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(overlaps, "compact_status_intervals", fail)
        overhaul.repair_warehouse(with_plants, inputs)
    reopened = Warehouse(spark, with_plants.root)
    assert collect_tables(reopened) == before

    monkeypatch.setattr(gross, "restate_gross_generation", fail)
    overhaul.repair_warehouse(reopened, inputs)
    assert rows(
        overhaul.summarize_plant_repairs(with_plants, Warehouse(spark, reopened.root))
    )[:3] == [
        (1, "TX", "Elm", 30, -80, 1, 2, 1, 6, 2_000_002),
        (2, "TX", "Ash", 30, -80, 0, 0, 0, None, None),
        (3, "TX", "Oak", 1, 1, 0, 0, 0, None, None),
    ]
    assert rows(reopened["quarantine"], "seq reason") == [(3, "implausible_coordinate")]


def test_warehouse_repair_detects_new_issues_on_each_run(with_plants):
    inputs = {
        "plant_atlas": table("plant_atlas", "line_no", []),
        "facet_values": make_facets(),
        "generator_feed": generator_feed(),
        "production_feed": production_feed(),
    }
    columns = "plant_id report_month fuel_id net_generation net_units"
    for month in ("2021-01", "2021-02"):
        fact_df = table("production", columns, [(1, month, 1, 5000, "kwh")])
        with_plants.commit(Append("production", fact_df))
        overhaul.repair_warehouse(with_plants, inputs)
    assert (
        rows(with_plants["production"], "net_generation net_units")
        == [(5, "megawatthours")] * 2
    )
