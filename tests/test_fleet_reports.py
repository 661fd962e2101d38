"""Test generator and owner reports against manually calculated results."""

import pytest

from gridledger.explore.stored import generators_by_age
from gridledger.plans import allocation, capacity, output, owners, plants
from tests.samples import (
    make_facts,
    make_fuels,
    collect_in_order,
    make_intervals,
    rows,
    table,
)

GENERATOR_COLUMNS = "plant_id gen_id entity_id technology fuel_id ba_code nameplate_mw summer_mw operating_month"
VERSION_COLUMNS = (
    "plant_id gen_id version_no start_month end_month entity_id fuel_code nameplate_mw"
)


@pytest.fixture(scope="module")
def tables():
    """Build tables where all generators but ``off`` and ``gone`` are available in December 2021."""
    generators = [
        (1, "a", 20, "Boilers", 1, "WEST", 30, 25, "2011-12"),
        (1, "b", 10, "Boilers", 1, "WEST", 10, None, "2001-12"),
        (1, "c", 10, "boilers", 5, "WEST", 20, None, "2022-06"),
        (1, "off", 30, "Boilers", 5, "WEST", 500, 500, "1990-01"),
        (2, "a", 30, "Boilers", 7, "WEST", 20, 5, None),
        (2, "b", None, None, 99, None, 5, None, None),
        (2, "gone", 30, "Dams", 1, "WEST", 500, 500, "1990-01"),
        (3, "a", 40, None, 1, "UNKNOWN", None, None, "2000-01"),
    ]
    intervals = [
        (*gen[:2], "OP", "2021-01", "2021-12") for gen in generators if len(gen[1]) == 1
    ]
    intervals += [
        (1, "a", "SB", "2021-12", "2022-05"),
        (1, "off", "OS", "2021-01", "2022-05"),
        (2, "gone", "OP", "2020-01", "2021-11"),
    ]
    plant_rows = [
        (1, "One", "TX"),
        (2, "Two", "TX"),
        (3, "Three", "HI"),
        (4, "Bare", "HI"),
    ]
    return {
        "plants": table("plants", "plant_id plant_name state", plant_rows),
        "entities": table("entities", "entity_id entity_name", [(10, "North")]),
        "fuels": make_fuels(),
        "generators": table("generators", GENERATOR_COLUMNS, generators),
        "status_intervals": make_intervals(*intervals),
        "production": make_facts(
            (1, "2021-12", 1, 100, None),
            (1, "2021-12", 7, -6, None),
            (1, "2021-11", 5, None, None),
            (1, "2022-06", 99, 7, None),
            (3, "2021-12", 1, 0, None),
        ),
    }


def test_concentration_uses_owned_positive_capacity_and_breaks_ties_by_lowest_id(
    tables,
):
    assert rows(owners.concentration(tables)) == [
        ("TX", 3, 80, 10, 3 / 8, (9 + 9 + 4) / 64)
    ]


def test_technology_age_is_capacity_weighted(tables):
    assert rows(capacity.by_technology(tables)) == [
        (None, 2, 2, 5, None, None, None),
        ("Boilers", 3, 2, 60, 30, None, (30 * 10 + 10 * 20) / 40),
        ("boilers", 1, 1, 20, None, None, -0.5),
    ]


def test_authority_capacity_is_grouped_by_category_with_defaults_for_nulls(tables):
    assert rows(capacity.by_authority(tables)) == [
        ("UNKNOWN", "Fossil", 1, 1, 0, 0),
        ("UNKNOWN", "Unclassified", 1, 0, 5, 1),
        ("WEST", "Fossil", 3, 2, 60, 0.75),
        ("WEST", "Unclassified", 1, 1, 20, 0.25),
    ]


def test_profile_includes_all_plants_and_generators(tables):
    assert rows(plants.profile(tables).drop("plant_name", "state")) == [
        (1, 4, 560, "Boilers, boilers", "BIT, MWH, NG", "2021-11", "2022-06", 101),
        (2, 3, 525, "Boilers, Dams", None, None, None, None),
        (3, 1, None, None, "BIT", "2021-12", "2021-12", 0),
        (4, 0, None, None, None, None, None, None),
    ]


def test_plant_capacity_includes_unknown_owners_except_in_top_plants(tables):
    columns = "plant_id subcategory entity_name subcategory_mw plant_mw"
    assert rows(capacity.by_plant_subcategory(tables), columns) == [
        (1, "Coal", "North", 40, 60),
        (1, "Gas", "North", 20, 60),
        (2, "Storage", None, 20, 20),
        (3, "Coal", None, None, None),
    ]
    assert collect_in_order(capacity.top_plants(tables), columns) == [
        (1, "Coal", "North", 10, 30),
        (1, "Gas", "North", 20, 30),
    ]


def test_allocation_matches_by_fuel_then_falls_back_to_plant_or_unallocated(tables):
    allocated = allocation.allocated_generation(tables)
    assert rows(allocated, "plant_id fuel_id gen_id basis net_generation") == [
        (1, 1, "a", "fuel", 75),
        (1, 1, "b", "fuel", 25),
        (1, 7, "a", "plant", -3),
        (1, 7, "b", "plant", -1),
        (1, 7, "c", "plant", -2),
        (1, 99, None, "none", 7),
        (3, 1, None, "none", 0),
    ]


def test_allocation_plan_has_no_blocking_operators_after_join(tables):
    plan = (
        allocation.allocated_generation(tables)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    post_join_plan = plan[: plan.index("Join")]
    assert not any(
        op in post_join_plan for op in ("Sort [", "Window", "Aggregate", "Exchange")
    )


def test_allocation_shares_reflect_monthly_generator_availability():
    generators = [
        (1, "a", 1, 30),
        (1, "b", 1, 10),
        (1, "c", None, 10),
        (1, "idle", 1, 0),
    ]
    input_tables = {
        "generators": table(
            "generators", "plant_id gen_id fuel_id nameplate_mw", generators
        ),
        "status_intervals": make_intervals(
            (1, "a", "OP", "2021-01", "2021-02"),
            (1, "a", "SB", "2021-02", "2021-02"),
            (1, "b", "OP", "2021-02", "2021-03"),
            (1, "b", "OP", "2021-06", "9999-12"),
            (1, "c", "OP", "2021-01", "2021-04"),
            (1, "idle", "OP", "2021-01", "2021-06"),
        ),
        "production": make_facts(
            *((1, f"2021-0{month}", 1, 8, None) for month in range(1, 7))
        ),
    }
    allocated = allocation.allocated_generation(input_tables)
    assert rows(allocated, "report_month gen_id basis net_generation") == [
        ("2021-01", "a", "fuel", 8),
        ("2021-02", "a", "fuel", 6),
        ("2021-02", "b", "fuel", 2),
        ("2021-03", "b", "fuel", 8),
        ("2021-04", "c", "plant", 8),
        ("2021-05", None, "none", 8),
        ("2021-06", "b", "fuel", 8),
    ]


@pytest.fixture(scope="module")
def versions():
    version_rows = [
        (1, "a", 1, "2019-01", "2020-10", 20, "BIT", 30),
        (1, "a", 2, "2020-11", "2020-12", None, "BIT", 30),
        (1, "a", 3, "2021-01", "2021-12", 10, "NG", 35),
        (1, "a", 4, "2022-01", "2022-02", 20, "NG", None),
        (1, "b", 1, "2019-01", "2021-03", 20, "BIT", 8),
        (1, "b", 2, "2021-04", "2021-11", 10, "BIT", 8),
        (1, "b", 3, "2021-12", "2022-02", 10, "bit", 10),
        (2, "gone", 1, "2019-01", "2022-02", 10, "NG", 1),
    ]
    return table("generator_history", VERSION_COLUMNS, version_rows)


def test_transfers_ignore_null_owners_and_non_ownership_changes(versions):
    assert rows(owners.transfers(versions)) == [
        (2021, 20, 10, 2, 43),
        (2022, 10, 20, 1, 0),
    ]


def test_drift_compares_available_generators_with_point_in_time_version(
    tables, versions
):
    assert rows(capacity.drift(tables, versions)) == [("Coal", 2, 1, 1, 1, 40, 45)]


def test_generators_are_sorted_by_operating_month_with_nulls_first(
    spark, tables, tmp_path
):
    tables["generators"].repartition(3).write.parquet(
        str(tmp_path / "generators.parquet")
    )
    actual = collect_in_order(
        generators_by_age(spark, str(tmp_path)), "plant_id gen_id"
    )
    assert (
        " ".join(f"{plant}{gen}" for plant, gen in actual)
        == "2a 2b 1off 2gone 3a 1b 1a 1c"
    )


def test_monthly_sum_is_exact_when_unscaled_decimal_exceeds_64_bits(spark):
    facts = spark.range(100_000).crossJoin(
        make_facts((1, "2021-01", 1, "999999999999.99", None))
    )
    [total] = output.monthly_net_generation(facts).select("net_generation").first()
    assert str(total) == "99999999999999000.00"
