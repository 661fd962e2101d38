"""Test the reports on a synthetic warehouse small enough to verify by hand."""

from datetime import date

import pytest

from gridledger.plans import capacity, generation, owners, plants, statuses
from gridledger.plans.publishing import publish_reports
from gridledger.sources.extracts import Extracts
from tests.samples import make_facts, collect_in_order, make_intervals, rows, table

BIT, SUB, NG, OOG, SUN, WND, MWH, OTH = range(1, 9)
GENERATOR_COLUMNS = "plant_id gen_id entity_id fuel_id nameplate_mw operating_month"


def make_net_facts(*fact_rows):
    return make_facts(*((*fact, None) for fact in fact_rows))


@pytest.fixture(scope="module")
def tables():
    return {
        "plants": table(
            "plants",
            "plant_id plant_name state county_name",
            [
                (1, "Alpha", "TX", "Harris"),
                (2, "Beta", "TX", "Orange"),
                (3, "Gamma", "HI", "NA"),
                (4, "Delta", "CA", "Orange"),
            ],
        ),
        "entities": table(
            "entities",
            "entity_id entity_name sector_code",
            [(10, "North", "u"), (20, "South", "u")],
        ),
        "fuels": table(
            "fuels",
            "fuel_id fuel_code subcategory category",
            [
                (BIT, "BIT", "Coal", "Fossil"),
                (SUB, "SUB", "Coal", "Fossil"),
                (NG, "NG", "Natural Gas", "Fossil"),
                (OOG, "OOG", "Other Gas", "Fossil"),
                (SUN, "SUN", "Solar", "Renewable"),
                (WND, "WND", "Wind", "Renewable"),
                (MWH, "MWH", "Storage", None),
                (OTH, "OTH", None, None),
            ],
        ),
        "production": make_net_facts(
            (1, "2020-12", BIT, 5),
            (1, "2021-01", BIT, 40),
            (1, "2021-01", SUB, 30),
            (2, "2021-01", NG, 50),
            (2, "2021-02", MWH, -20),
            (2, "2021-02", OTH, 7),
            (3, "2021-01", OOG, 4),
            (3, "2021-02", OOG, 6),
            (3, "2021-01", SUN, 10),
            (4, "2021-01", SUN, 0),
        ),
        "generators": table(
            "generators",
            GENERATOR_COLUMNS,
            [
                (1, "G1", 10, BIT, 100, "1980-05"),
                (1, "G2", 10, NG, 50, "2001-01"),
                (2, "G1", 20, NG, 120, "2001-07"),
                (2, "B1", 20, MWH, None, "2020-03"),
                (3, "G1", 20, SUN, 8, "2020-09"),
            ],
        ),
        "status_intervals": make_intervals(
            (1, "G1", "OP", "2021-01", "2021-12"),
            (1, "G1", "OP", "2021-11", "2021-12"),
            (1, "G2", "OP", "2021-01", "2021-05"),
            (1, "G2", "SB", "2021-12", "2022-02"),
            (2, "G1", "OP", "2021-01", "2022-02"),
            (2, "B1", "OP", "2021-01", "2022-02"),
            (3, "G1", "OP", "2021-01", "2021-11"),
        ),
    }


def test_state_and_county_totals_include_storage_and_unclassified_fuels(tables):
    assert collect_in_order(generation.by_state(tables)) == [
        ("TX", 107),
        ("HI", 20),
        ("CA", 0),
    ]
    assert collect_in_order(generation.by_state(tables, 2020)) == [("TX", 5)]
    assert rows(generation.by_county(tables)) == [
        ("CA", "Orange", 0, 2021),
        ("HI", "NA", 20, 2021),
        ("TX", "Harris", 70, 2021),
        ("TX", "Orange", 37, 2021),
    ]


def test_primary_fuel_keeps_ties_and_ranks_by_fuel_unless_grain_is_subcategory(tables):
    assert rows(generation.primary_fuel_by_state(tables)) == [
        ("CA", "Solar", None, 0),
        ("HI", "Other Gas", 50, 20),
        ("HI", "Solar", 50, 20),
        ("TX", "Natural Gas", 50, 100),
    ]
    by_subcategory_df = generation.primary_fuel_by_state(tables, grain="subcategory")
    assert collect_in_order(by_subcategory_df)[0] == ("TX", "Coal", 70, 100)


def test_extracts_keep_one_row_per_fact(tables):
    assert rows(plants.using_fuel(tables)) == [(3, "Gamma", "NA", "HI")] * 2
    months = collect_in_order(plants.monthly_detail(tables), "report_month")
    assert months == ["2020-12", *["2021-01"] * 6, "2021-02"]


def test_subcategory_totals_exclude_storage(tables):
    assert rows(generation.by_state_subcategory(tables), "net_generation") == [
        0,
        10,
        10,
        50,
        75,
    ]
    monthly_df = generation.monthly_by_subcategory(tables)
    assert rows(monthly_df, "net_generation") == [4, 5, 6, 10, 50, 70]
    assert rows(generation.annual_by_subcategory(tables))[:2] == [
        ("Coal", 2020, 5),
        ("Coal", 2021, 70),
    ]


def test_state_fuel_matrix_includes_column_for_unused_subcategory(tables):
    matrix_df = generation.state_fuel_matrix(tables)
    assert matrix_df.columns == [
        "state",
        "Coal",
        "Natural Gas",
        "Other Gas",
        "Solar",
        "Wind",
    ]
    assert rows(matrix_df) == [
        ("CA", 0, 0, 0, 0, 0),
        ("HI", 0, 0, 10, 10, 0),
        ("TX", 70, 50, 0, 0, 0),
    ]


def test_year_over_year_growth_requires_consecutive_years(tables):
    production_df = make_net_facts(
        *(
            (1, f"{y}-01", BIT, v)
            for y, v in [(2017, 4), (2019, 0), (2020, 5), (2021, 6)]
        )
    )
    trend_df = generation.fuel_mix_trend(tables | {"production": production_df})
    assert rows(trend_df, "year share previous_generation growth") == [
        (2017, 1, None, None),
        (2019, None, None, None),
        (2020, 1, 0, None),
        (2021, 1, 5, 0.2),
    ]


def test_rollup_counts_distinct_plants_at_every_level(tables):
    rollup_df = generation.rollup(tables).filter("year = 2021 AND place_level = 'all'")
    assert rows(
        rollup_df.filter("subcategory IS NULL"), "category net_generation plants"
    ) == [
        (None, 127, 4),
        ("Fossil", 130, 3),
        ("Renewable", 10, 2),
        ("Unclassified", -13, 1),
    ]


def test_station_use_ignores_clipped_and_missing_values(tables):
    measures = [(90, 100), (5, "999999.99"), (None, 7), (0, 0), (3, None)]
    production_df = make_facts(
        *((plant_id, "2021-01", BIT, *pair) for plant_id, pair in enumerate(measures))
    )
    station_use_df = generation.station_use(tables | {"production": production_df})
    assert rows(station_use_df) == [("Coal", 2021, 1, 4, 100, 10, 0.1)]


def test_capacity_counts_each_generator_once_with_inclusive_interval_bounds(tables):
    ranked_df = owners.capacity_by_entity(tables)
    assert collect_in_order(ranked_df, "entity_id capacity_mw") == [
        (10, 150),
        (20, 120),
    ]
    november_df = owners.capacity_by_entity(tables, date(2021, 11, 30))
    assert collect_in_order(november_df, "entity_id capacity_mw") == [
        (20, 128),
        (10, 100),
    ]


def test_top_plants_limit_applies_to_rows(tables):
    columns = "plant_id subcategory subcategory_mw plant_mw"
    assert collect_in_order(capacity.top_plants(tables), columns) == [
        (1, "Coal", 100, 150),
        (1, "Natural Gas", 50, 150),
        (2, "Natural Gas", 120, 120),
        (2, "Storage", None, 120),
    ]
    assert collect_in_order(capacity.top_plants(tables, limit=2), "plant_id") == [1, 1]


def test_in_service_capacity_excludes_standby_and_keeps_zero_capacity_subcategories(
    tables,
):
    in_service = {"Coal": 100, "Natural Gas": 120, "Storage": 0}
    actual = dict(rows(capacity.by_subcategory(tables), "subcategory capacity_mw"))
    assert actual == in_service | {"Other Gas": 0, "Solar": 0, "Wind": 0}
    december_df = capacity.by_month(tables).filter("report_month = '2021-12-01'")
    assert dict(rows(december_df, "subcategory capacity_mw")) == in_service


def test_generator_additions_ignore_status_and_retirements_use_end_of_status_history(
    tables,
):
    assert collect_in_order(capacity.generators_by_start_year(tables)) == [
        (1980, 1),
        (2001, 2),
        (2020, 2),
    ]
    coal_df = capacity.turnover(tables).filter("subcategory = 'Coal'")
    assert rows(coal_df, "year added retired balance_mw") == [
        (1980, 1, 0, 100),
        (2021, 0, 1, 0),
    ]


def test_generation_is_allocated_by_capacity_with_remainder_unattributed(tables):
    generator_rows = [
        (1, "G1", 10, BIT, 30, None),
        (1, "G2", None, NG, 10, None),
        (2, "G1", 10, NG, 1, None),
    ]
    attributed_df = owners.attributed_generation(
        tables | {"generators": table("generators", GENERATOR_COLUMNS, generator_rows)}
    )
    assert rows(attributed_df) == [
        (None, 2020, 1, 5),
        (None, 2021, 3, 37.5),
        (10, 2021, 2, 89.5),
    ]


def test_ownership_shares_change_in_month_new_owner_is_added():
    tables = {
        "generators": table(
            "generators",
            GENERATOR_COLUMNS,
            [(1, "a", 10, BIT, 30, None), (1, "b", 20, BIT, 10, None)],
        ),
        "status_intervals": make_intervals(
            (1, "a", "OP", "2020-11", "2021-01"), (1, "b", "SB", "2020-12", "2021-02")
        ),
        "production": make_net_facts(
            *(
                (1, m, BIT, 100)
                for m in ("2020-11", "2020-12", "2021-01", "2021-02", "2021-03")
            )
        ),
    }
    assert rows(
        owners.attributed_generation(tables), "entity_id year net_generation"
    ) == [
        (None, 2021, 100),
        (10, 2020, 175),
        (10, 2021, 75),
        (20, 2020, 25),
        (20, 2021, 125),
    ]


def test_owners_are_grouped_transitively_by_shared_plants():
    plant_owners = [
        (1, 30),
        (1, 20),
        (2, 20),
        (2, 10),
        (3, 40),
        (3, 40),
        (3, None),
        (4, None),
        (4, 50),
    ]
    generator_rows = [
        (plant_id, n, entity_id, BIT, n or None, None)
        for n, (plant_id, entity_id) in enumerate(plant_owners)
    ]
    assert rows(
        owners.groups(
            {"generators": table("generators", GENERATOR_COLUMNS, generator_rows)}
        )
    ) == [
        (10, 10, 3, 6),
        (20, 10, 3, 6),
        (30, 10, 3, 6),
        (40, 40, 1, 9),
        (50, 50, 1, 8),
    ]


def test_capacity_factor_counts_only_months_with_capacity_and_generation(tables):
    factors_df = plants.capacity_factor(tables)
    assert rows(factors_df, "plant_id year months net_generation possible_mwh") == [
        (1, 2021, 1, 70, 150 * 24 * 31),
        (2, 2021, 2, 37, 120 * 24 * 59),
        (3, 2021, 2, 20, 8 * 24 * 59),
    ]


def test_missing_months_do_not_extend_trailing_year_window():
    values = [("2020-01", 1), ("2020-02", 2), ("2020-12", None), ("2021-01", 8)]
    trailing_df = plants.trailing_year(
        {"production": make_net_facts(*((1, m, BIT, v) for m, v in values))}
    )
    assert rows(trailing_df)[2:] == [
        (1, "2020-12", None, 3, 2, None),
        (1, "2021-01", 8, 10, 2, 1),
    ]


def test_fuel_switch_requires_positive_primary_fuel_generation_in_consecutive_years(
    tables,
):
    yearly_generation = [
        (2016, NG, 1),
        (2018, BIT, 5),
        (2018, NG, 5),
        (2019, NG, 2),
        (2020, SUN, 0),
    ]
    production_df = make_net_facts(
        *((1, f"{year}-06", fuel, value) for year, fuel, value in yearly_generation)
    )
    switches_df = plants.fuel_switches(tables | {"production": production_df})
    assert rows(switches_df) == [(1, 2019, "Coal", 5, "Natural Gas", 2)]


def test_overlapping_month_takes_status_from_latest_starting_interval():
    intervals_df = make_intervals(
        (1, "a", "OP", "2021-01", "2021-03"),
        (1, "a", None, "2021-02", "2021-02"),
        (1, "a", "SB", "2021-02", "2021-02"),
        (1, "a", None, "2021-05", "2021-05"),
        (1, "a", "OS", "2021-09", "2021-01"),
    )
    monthly_df = statuses.expand_to_months({"status_intervals": intervals_df})
    assert rows(monthly_df, "report_month status covering") == [
        ("2021-01", "OP", 1),
        ("2021-02", "SB", 3),
        ("2021-03", "OP", 1),
        ("2021-05", None, 1),
    ]


def test_status_transitions_are_detected_across_gaps(tables):
    assert rows(statuses.transitions(tables)) == [(2021, "OP", "SB", 1, 1, 5)]


def test_republishing_overwrites_every_extract(spark, tables, tmp_path):
    first_counts = dict(rows(publish_reports(tables, Extracts(spark, tmp_path))))
    second_counts = dict(
        rows(publish_reports(tables, Extracts(spark, tmp_path), fuel_code="WND"))
    )
    assert len(first_counts) == 14 and first_counts["plants_using_fuel"] == 2
    assert second_counts == first_counts | {"plants_using_fuel": 0}
    matrix_df = spark.read.parquet(Extracts(spark, tmp_path).path("state_fuel_matrix"))
    assert matrix_df.count() == 3 and "Natural Gas" in matrix_df.columns
