"""Correctness and I/O cost tests for status runs under incremental loads and full reloads."""

import random
from itertools import groupby

import pytest

from gridledger.loads import history
from gridledger.loads.lookups import load_lookups
from gridledger.operators.runs import explode_month_slots
from gridledger.repairs.overlaps import compact_status_intervals
from gridledger.schemas import UNDATED_YEAR
from gridledger.sources.records import parse_generator_snapshots
from gridledger.sources.warehouse import Warehouse
from gridledger.streaming.responses import ingest_batch
from tests.samples import (
    make_facets,
    generator_feed,
    make_intervals,
    make_data_page,
    make_responses,
    rows,
)

FLEET_SIZE = 400
TABLES = ["status_intervals", "ingested_snapshots"]


def month(offset: int) -> str:
    return f"{2000 + offset // 12}-{offset % 12 + 1:02d}"


def extend(warehouse: Warehouse, feed, table_name: str = "status_intervals") -> None:
    warehouse.commit(
        *history.extend_status_history(
            warehouse, parse_generator_snapshots(feed), table_name
        )
    )


def make_status_snapshots(*statuses: tuple, first_seq: int = 1):
    """Build a feed for one generator from ``(period, status)`` pairs."""
    numbered = enumerate(statuses, first_seq)
    return generator_feed(
        *({"seq": n, "period": p, "status": s} for n, (p, s) in numbered)
    )


def make_fleet_snapshots(
    spark,
    months: range,
    num_plants: int = FLEET_SIZE,
    seq: int = 0,
    status: str | None = None,
):
    """Build monthly snapshots for one generator per plant; by default, status alternates every five months."""
    alternating_status = (
        f"if((id div {num_plants} + id % {num_plants}) div 5 % 2 = 0, 'OP', 'SB')"
    )
    plant_months_df = spark.range(
        months.start * num_plants, months.stop * num_plants
    ).selectExpr(
        f"id + {seq} AS seq",
        f"id % {num_plants} AS plant_id",
        f"date_format(add_months(DATE'2000-01-01', id div {num_plants}), 'yyyy-MM') AS period",
        f"{repr(status) if status else alternating_status} AS status",
    )
    return plant_months_df.crossJoin(generator_feed({}).drop(*plant_months_df.columns))


def reference_status_intervals(snapshots: list[dict]) -> list[tuple]:
    first_statuses = {}
    for snapshot in sorted(snapshots, key=lambda snapshot: snapshot["seq"]):
        first_statuses.setdefault(
            (snapshot["plant_id"], snapshot["period"]), snapshot["status"]
        )
    runs = groupby(
        sorted(first_statuses), key=lambda key: (key[0], first_statuses[key])
    )
    intervals = [
        (plant_id, status, [period for _, period in run])
        for (plant_id, status), run in runs
    ]
    return [
        (plant_id, periods[0], periods[-1], status, len(periods))
        for plant_id, status, periods in intervals
    ]


@pytest.mark.parametrize("seed", range(3))
def test_runs_match_reference_after_each_out_of_order_batch(warehouse, seed):
    rng = random.Random(seed)
    snapshots = [
        {
            "plant_id": plant_id,
            "period": month(n),
            "status": status,
            "seq": rng.getrandbits(40),
        }
        for plant_id in range(90)
        for n in rng.choices(range(72), k=rng.choice([2, 6, 30, 120]))
        for status in rng.choices(["OP", "SB", None], [plant_id % 3 * 10 + 1, 1, 1])
    ]
    snapshots.sort(
        key=lambda snapshot: int(snapshot["period"][:4]) * seed + rng.gauss(0, 3)
    )
    batch_size = len(snapshots) // 5 + 1
    for stop in range(batch_size, 6 * batch_size, batch_size):
        extend(
            warehouse,
            generator_feed(*snapshots[stop - batch_size : stop]),
            "status_runs",
        )
        actual = rows(
            warehouse["status_runs"], "plant_id start_month end_month status snapshots"
        )
        assert actual == reference_status_intervals(snapshots[:stop])


def test_history_is_partitioned_by_year_with_separate_partition_for_open_runs(
    warehouse,
):
    extend(
        warehouse,
        make_status_snapshots(("2018-03", "OP"), ("2020-01", "SB"), ("2021-05", "OP")),
    )
    run_partitions = rows(warehouse.stored("status_intervals"), "start_month year")
    assert run_partitions == [
        ("2018-03", 2020),
        ("2020-01", 2021),
        ("2021-05", UNDATED_YEAR),
    ]
    assert rows(warehouse.stored("ingested_snapshots"), "year") == [2018, 2020, 2021]


@pytest.mark.parametrize("late", ["none", "recent", "oldest"])
def test_incremental_load_io_does_not_grow_with_history(
    spark, tmp_path, count_rows, late
):
    metrics = []
    for first_month in (144, 0):
        warehouse = Warehouse(spark, tmp_path / str(first_month), buckets=2)
        extend(
            warehouse, make_fleet_snapshots(spark, range(first_month, 180), seq=10**6)
        )
        late_months = {
            "none": range(0),
            "recent": range(174, 175),
            "oldest": range(first_month + 3, first_month + 4),
        }
        batch_df = make_fleet_snapshots(spark, range(180, 181)).union(
            make_fleet_snapshots(spark, late_months[late], 40, status="OS")
        )
        metrics.append(count_rows(lambda: extend(warehouse, batch_df)))
        assert warehouse["status_intervals"].filter(
            "status = 'OS'"
        ).count() == 40 * len(late_months[late])
    for metric in ("read", "shuffled", "written"):
        assert 0 < metrics[1][metric] <= 1.05 * metrics[0][metric], metrics


def test_ingest_batch_io_does_not_grow_with_history(spark, tmp_path, count_rows):
    def make_status_responses(months, first_id: int, num_plants: int = 30):
        statuses = [
            {"period": month(n), "status": ["OP", "SB"][n // 4 % 2]} for n in months
        ]
        responses = [
            make_data_page("generator", plant_id, *statuses)
            for plant_id in range(num_plants)
        ]
        return make_responses(*responses, first_id=first_id)

    metrics = []
    for first_month in (96, 0):
        warehouse = Warehouse(spark, tmp_path / str(first_month), buckets=2)
        load_lookups(warehouse, make_facets())
        ingest_batch(
            warehouse,
            make_status_responses(set(range(first_month, 120)) - {100}, 1),
            make_facets(),
        )
        batch_df = make_status_responses([100, 120], 100)
        metrics.append(
            count_rows(lambda: ingest_batch(warehouse, batch_df, make_facets()))
        )
    assert all(
        metrics[1][metric] <= 1.05 * metrics[0][metric]
        for metric in ("read", "written")
    ), metrics


def test_redelivered_months_read_only_their_year_partition_and_no_runs(
    spark, warehouse, count_rows
):
    extend(warehouse, make_fleet_snapshots(spark, range(120)))
    writes_before = list(map(warehouse.writes, TABLES))
    redelivered_df = make_fleet_snapshots(
        spark, range(30, 31), 17, seq=10**6, status="OS"
    )
    metrics = count_rows(lambda: extend(warehouse, redelivered_df))
    assert metrics["read"] < FLEET_SIZE + 100 and metrics["written"] == 17
    assert list(map(warehouse.writes, TABLES)) == writes_before


def test_reloading_unchanged_statuses_scans_the_feed_once_and_rewrites_nothing(
    spark, warehouse, tmp_path, count_rows
):
    history.load_status_intervals(
        warehouse, make_fleet_snapshots(spark, range(60), status="OP")
    )
    writes_before = list(map(warehouse.writes, TABLES))
    make_fleet_snapshots(spark, range(60), seq=10**6, status="OP").write.parquet(
        str(tmp_path / "feed")
    )
    feed = spark.read.parquet(str(tmp_path / "feed"))
    metrics = count_rows(lambda: history.load_status_intervals(warehouse, feed))
    assert list(map(warehouse.writes, TABLES)) == writes_before
    assert (
        60 * FLEET_SIZE < metrics["read"] < 2 * 60 * FLEET_SIZE
        and metrics["written"] == 5 * FLEET_SIZE
    )


def test_reload_overwrites_only_changed_year_partitions(spark, warehouse):
    feed = make_fleet_snapshots(spark, range(72))
    history.load_status_intervals(warehouse, feed)
    revised_df = feed.filter(
        "NOT (plant_id = 7 AND (period < '2001' OR period = '2003-06'))"
    )
    history.load_status_intervals(warehouse, revised_df)
    assert warehouse.writes("ingested_snapshots")[-1].part["year"] == [2000, 2003]
    assert len(warehouse.writes("ingested_snapshots")[-1].part["plant_bucket"]) == 1
    assert UNDATED_YEAR not in warehouse.writes("status_intervals")[-1].part["year"]
    assert (
        explode_month_slots(warehouse["ingested_snapshots"]).count()
        == revised_df.count()
    )
    expected_df = history.status_runs(parse_generator_snapshots(revised_df)).drop(
        "snapshots"
    )
    assert rows(warehouse["status_intervals"]) == rows(expected_df)


def test_reload_skips_unchanged_year_loaded_in_multiple_batches(warehouse):
    statuses = [("2020-01", "OP"), ("2020-02", "SB"), ("2020-04", "SB")]
    extend(warehouse, make_status_snapshots(*statuses[:2]))
    extend(warehouse, make_status_snapshots(statuses[2], first_seq=3))
    writes_before = list(map(warehouse.writes, TABLES))
    history.load_status_intervals(warehouse, make_status_snapshots(*statuses))
    assert list(map(warehouse.writes, TABLES)) == writes_before


def test_preserves_anomalous_imported_intervals_unless_snapshot_overlaps(warehouse):
    intervals = [
        (1, "G1", "OP", "2015-01", "2015-03"),
        (1, "G1", "OP", "2015-08", "2016-12"),
        (1, "G1", "OS", "2019-05", "2018-01"),
        (1, "G1", "SB", "2016-03", "2016-04"),
    ]
    warehouse.commit(*history.import_intervals(warehouse, make_intervals(*intervals)))
    extend(warehouse, make_status_snapshots(("2020-01", "OP")))
    intervals[1] = (1, "G1", "OP", "2015-08", "2020-01")
    assert rows(warehouse["status_intervals"]) == intervals
    extend(
        warehouse,
        make_status_snapshots(("2016-04", "OA"), ("2018-06", "OA"), first_seq=2),
    )
    assert rows(warehouse["status_intervals"], "start_month end_month status") == [
        ("2015-01", "2015-03", "OP"),
        ("2015-08", "2016-03", "OP"),
        ("2016-03", "2016-03", "SB"),
        ("2016-04", "2016-04", "OA"),
        ("2016-05", "2016-12", "OP"),
        ("2018-06", "2018-06", "OA"),
        ("2019-05", "2018-01", "OS"),
        ("2020-01", "2020-01", "OP"),
    ]


def test_missing_months_in_run_are_still_tracked_after_compaction(warehouse):
    extend(warehouse, make_status_snapshots(("2020-01", "OP"), ("2020-09", "OP")))
    compact_status_intervals(warehouse)
    extend(warehouse, make_status_snapshots(("2020-05", "SB"), first_seq=3))
    assert rows(warehouse["status_intervals"], "start_month end_month") == [
        (period, period) for period in ("2020-01", "2020-05", "2020-09")
    ]
