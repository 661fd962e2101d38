"""Test approximate and ML queries against exact results, holdout data and simple baselines."""

import math

import numpy
import pytest
from pyspark.sql.functions import expr

from gridledger.catalog import QUERIES
from gridledger.models import authority, forecast, gross, seasonal
from gridledger.plans import estimates
from gridledger.quality.feeds import find_heavy_hitter_plants
from gridledger.schemas import STORED_TABLES
from gridledger.sources.folder import DataFolder
from tests.comparing import connect
from tests.samples import make_facts, make_fuels, rows, table


@pytest.fixture(scope="module")
def large(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = DataFolder(spark, data_root / "sf0.01")
    return {name: folder[name] for name in STORED_TABLES}


def with_column(tables, table_name: str, column: str, sql_expr: str):
    return tables | {table_name: tables[table_name].withColumn(column, expr(sql_expr))}


def test_approx_plant_counts_are_within_tolerance_at_every_grouping_level(spark, large):
    exact = connect(large).execute(
        """SELECT subcategory, state, year(report_month) AS year, count(*), count(DISTINCT plant_id)
           FROM production JOIN plants USING (plant_id) JOIN fuels USING (fuel_id)
           WHERE net_generation > 0 AND subcategory IS NOT NULL
           GROUP BY subcategory, CUBE (state, year)"""
    )
    exact = {row[:3]: row[3:] for row in exact.fetchall()}
    actual = {
        row[:3]: row[3:]
        for row in rows(QUERIES["approx_reporting_plants"](spark, large))
    }
    assert actual.keys() == exact.keys()
    for group, (fact_count, plant_count) in exact.items():
        assert actual[group] == (
            fact_count,
            pytest.approx(plant_count, rel=0.05, abs=2),
        )


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, large):
    exact = connect(large).execute(
        """SELECT subcategory, year(report_month), list_sort(list(net_generation::DOUBLE))
           FROM production JOIN fuels USING (fuel_id)
           WHERE net_generation IS NOT NULL AND subcategory <> 'Storage' GROUP BY ALL"""
    )
    exact = {row[:2]: row[2] for row in exact.fetchall()}
    actual = rows(QUERIES["approx_generation_quantiles"](spark, large))
    assert len(actual) == len(exact)
    for row in actual:
        values = exact[row[:2]]
        assert row[2:5] == (len(values), values[0], values[-1])
        for estimate, quantile in zip(
            row[5:], estimates.QUANTILES.values(), strict=True
        ):
            min_rank = max(math.floor((quantile - 0.005) * len(values)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(values)), len(values))
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_finds_all_heavy_hitters_regardless_of_partition_distribution(spark):
    plant_expr = "if(id < 200, -1, if(id % 99 = 0, -2, if(id > 19900, -3, id)))"
    feed = spark.range(20_000, numPartitions=7).selectExpr(f"{plant_expr} AS plant_id")
    assert rows(find_heavy_hitter_plants(feed)) == [
        (-2, 200, 20_000),
        (-1, 200, 20_000),
    ]
    assert rows(find_heavy_hitter_plants(feed.filter("plant_id >= 0"))) == []
    assert rows(find_heavy_hitter_plants(feed.limit(0))) == []


def test_capacity_matrix_includes_all_classified_capacity(spark, data_root):
    folder = str(data_root / "sf0.001")
    expected = connect(folder).execute(
        """SELECT plant_id, category, sum(nameplate_mw) AS mw
           FROM generators JOIN fuels USING (fuel_id)
           WHERE category IS NOT NULL GROUP BY plant_id, category HAVING mw <> 0"""
    )
    matrix = [
        row.asDict()
        for row in QUERIES["plant_capacity_matrix"](spark, folder).collect()
    ]
    actual = {
        (r["plant_id"], c, mw)
        for r in matrix
        for c, mw in r.items()
        if c != "plant_id" and mw
    }
    assert actual == set(expected.fetchall())


def test_authority_imputation_outperforms_state_mode_baseline(spark, large):
    [(baseline,)] = (
        connect(large)
        .execute(
            """WITH known AS (FROM generators JOIN plants USING (plant_id) WHERE ba_code <> 'UNKNOWN'),
           counts AS (SELECT state, ba_code, count(*) n
                      FROM known WHERE plant_id % 5 > 0 GROUP BY ALL),
           guesses AS (SELECT state, first(ba_code ORDER BY n DESC, ba_code) guess
                       FROM counts GROUP BY 1)
           SELECT avg((ba_code IS NOT DISTINCT FROM guess)::INT)
           FROM known LEFT JOIN guesses USING (state) WHERE plant_id % 5 = 0"""
        )
        .fetchall()
    )
    imputed = QUERIES["impute_balancing_authority"](spark, large)
    assert imputed.filter("predicted_code IS NULL").isEmpty()
    assert (
        authority.evaluate_holdout_accuracy(imputed).first().accuracy > baseline + 0.05
    )


def test_holdout_authorities_do_not_leak_into_predictions(tables):
    altered = with_column(
        tables, "generators", "ba_code", "if(plant_id % 5 = 0, 'LEAK', ba_code)"
    )
    columns = "plant_id gen_id predicted_code"
    expected = rows(authority.impute_authorities(tables), columns)
    assert rows(authority.impute_authorities(altered), columns) == expected


def test_plant_with_unseen_features_gets_authority_unless_training_set_is_empty():
    tables = {
        "plants": table(
            "plants", "plant_id state county_name", [(5, "TX", "Ash"), (2, "NM", "NA")]
        ),
        "generators": table(
            "generators",
            "plant_id gen_id ba_code",
            [(5, "a", "W"), (2, "a", None), (3, "a", "X")],
        ),
    }
    assert rows(authority.impute_authorities(tables, None), "predicted_code") == [
        "W",
        "W",
    ]
    assert rows(authority.impute_authorities(tables), "predicted_code") == [None, None]


def test_gross_estimates_halve_net_generation_baseline_error(spark, large):
    error = gross.evaluate_holdout_error(
        QUERIES["estimate_gross_generation"](spark, large)
    ).first()
    assert error.model_error < error.baseline_error / 2


def test_holdout_gross_values_do_not_leak_and_outliers_get_estimates():
    production = make_facts(
        (1, "2021-01", 1, 100, 110),
        (2, "2021-01", 1, 100, 9_000),
        (3, "2021-01", 1, 1_000_000, "999999.99"),
        (4, "2021-01", 1, -3, None),
        (5, "2021-01", 1, 200, 390),
        (6, "2021-01", 5, 10, None),
        (7, "2021-01", 7, 10, 19),
    )
    estimated = gross.estimate_gross({"production": production, "fuels": make_fuels()})
    assert rows(estimated.filter("held_out"), "plant_id") == [5]
    assert rows(estimated, "estimated_gross") == pytest.approx(
        [0, 11, 110, 110, 220, 1_100_000]
    )


def test_forecasts_outperform_seasonal_naive_baseline(spark, large):
    forecasts = QUERIES["forecast_state_generation"](spark, large)
    assert set(rows(forecasts.groupBy("state", "subcategory").count(), "count")) == {12}
    error = forecast.evaluate_forecast_error(forecasts).first()
    assert error.model_error < 0.95 * error.baseline_error


def test_forecast_year_actuals_do_not_leak_into_forecasts(tables):
    override_expr = "if(year(report_month) = 2022, 1, net_generation)"
    columns = "state subcategory report_month forecast"
    expected = rows(forecast.forecast_generation(tables), columns)
    altered = with_column(tables, "production", "net_generation", override_expr)
    assert rows(forecast.forecast_generation(altered), columns) == expected


def test_forecasts_zero_and_negative_series_but_skips_incomplete_series():
    levels = {1: 0, 2: -4, 3: 7, 4: 7}
    facts = [
        (p, f"2021-{m:02d}", 1, v, None)
        for p, v in levels.items()
        for m in range(1, 13)
    ]
    tables = {
        "production": make_facts(*facts[:-1]),
        "plants": table(
            "plants", "plant_id state", [(plant, f"S{plant}") for plant in levels]
        ),
        "fuels": make_fuels(),
    }
    forecasts = forecast.forecast_generation(tables).select(
        "state", "actual", "forecast"
    )
    assert rows(forecasts.distinct()) == [
        ("S1", None, 0),
        ("S2", None, -4),
        ("S3", None, 7),
    ]


def lloyd_cost(points, seed: int) -> float:
    centroids = numpy.random.default_rng(seed).choice(points, 6, replace=False)
    for _ in range(100):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        labels = squared_distances.argmin(axis=1)
        centroids = numpy.array([points[labels == c].mean(axis=0) for c in set(labels)])
    return squared_distances.min(axis=1).sum()


def test_clustering_cost_is_close_to_best_of_ten_local_kmeans_runs(spark, large):
    profiles = seasonal.build_seasonal_profiles(DataFolder(spark, large))
    result = QUERIES["cluster_seasonal_profiles"](spark, large).join(
        profiles, "plant_id"
    )
    points, labels, distances = map(
        numpy.array, zip(*rows(result, "profile cluster_id distance"))
    )
    centroids = numpy.array([points[labels == c].mean(axis=0) for c in range(6)])
    centroid_distances = numpy.linalg.norm(points[:, None] - centroids, axis=2)
    assert len(points) == profiles.count()
    assert distances == pytest.approx(
        centroid_distances[numpy.arange(len(points)), labels]
    )
    assert (centroid_distances.argmin(axis=1) == labels).mean() > 0.98
    assert (distances**2).sum() < 1.15 * min(
        lloyd_cost(points, seed) for seed in range(10)
    )


def test_clustering_handles_fewer_profiles_than_clusters_and_empty_input():
    series = {
        1: [1] * 10 + [5, 5],
        2: [10] * 10 + [50, 50],
        3: [0] * 12,
        4: [-1] + [9] * 11,
        5: [1] * 11,
    }
    facts = [
        (p, f"2021-{m:02d}", 1, v, None)
        for p, s in series.items()
        for m, v in enumerate(s, 1)
    ]
    tables = {"production": make_facts(*facts)}
    assert rows(seasonal.cluster_profiles(tables)) == [(1, 11, 0, 0), (2, 11, 0, 0)]
    assert rows(seasonal.cluster_profiles(tables, year=1999)) == []
