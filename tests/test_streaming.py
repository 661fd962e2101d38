"""Tests for streaming jobs with late-arriving records, restarts and replayed micro-batches."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from gridledger.loads import history
from gridledger.loads.build import create_warehouse, load_responses
from gridledger.loads.lookups import load_lookups
from gridledger.operators.runs import explode_month_slots
from gridledger.schemas import STORED_TABLES
from gridledger.sources.records import parse_generator_snapshots
from gridledger.sources.warehouse import Warehouse
from gridledger.streaming import generation, generators
from gridledger.streaming.landing import Landing
from gridledger.streaming.replay import replay
from gridledger.streaming.responses import ingest_incremental, watch_fetch
from tests.samples import (
    make_facets,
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


class CrashAfterCommit(Warehouse):
    """Warehouse that fails after committing a batch, before Spark checkpoints it as complete."""

    def commit(self, *changes):
        super().commit(*changes)
        raise OSError("machine lost")


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Write each batch to the landing zone and restart the job; the last batch is applied twice."""
    landing = Landing(str(tmp_path / "landing"), str(tmp_path / "checkpoint"))

    def run(job, batches, *job_args) -> Warehouse:
        for batch_df in batches:
            batch_df.write.mode("append").parquet(landing.folder)
            if batch_df is batches[-1]:
                with pytest.raises(StreamingQueryException, match="machine lost"):
                    job(CrashAfterCommit(spark, warehouse.root), landing, *job_args)
            job(Warehouse(spark, warehouse.root), landing, *job_args)
        return Warehouse(spark, warehouse.root)

    return run


def test_late_snapshot_splits_run_and_lower_seq_overrides_status(deliver):
    first_df = generator_feed(
        {"seq": 1},
        {"seq": 2, "period": "2021-03"},
        {"seq": 3, "gen_id": "quiet"},
        {"seq": 9, "plant_id": 2, "status": "OS"},
    )
    late_df = generator_feed(
        {"seq": 4, "period": "2021-02", "status": "SB"},
        {"seq": 5, "status": "OS"},
        {"seq": 6, "plant_id": 2, "status": None},
    )
    warehouse = deliver(generators.maintain_status_runs, [first_df, late_df])
    assert rows(warehouse["status_runs"]) == [
        (1, "G1", "OP", "2021-01", "2021-01", 1),
        (1, "G1", "OP", "2021-03", "2021-03", 1),
        (1, "G1", "SB", "2021-02", "2021-02", 1),
        (1, "quiet", "OP", "2021-01", "2021-01", 1),
        (2, "G1", None, "2021-01", "2021-01", 1),
    ]
    assert rows(explode_month_slots(warehouse["status_snapshots"]), "seq") == [
        1,
        2,
        3,
        4,
        6,
        9,
    ]


def test_late_snapshot_updates_only_generator_start_month(deliver):
    first_df = generator_feed(
        {"period": "2021-05", "nameplate_mw": "?"}, {"gen_id": "quiet"}
    )
    late_df = generator_feed(
        {"seq": 3, "status": "OS"}, {"seq": 4, "period": "2021-05", "status": "SB"}
    )
    assert rows(
        deliver(generators.maintain_fleet, [first_df, late_df])["current_fleet"]
    ) == [
        (1, "G1", "2021-01", "2021-05", "OP", 10, None),
        (1, "quiet", "2021-01", "2021-01", "OP", 10, 100),
    ]


def test_facts_keep_first_valid_record_across_batches(warehouse, deliver):
    seed_warehouse(warehouse, fuels=make_fuels())
    first_df = production_feed({"net_generation": "?"}, {"net_generation": None})
    late_df = production_feed(
        {"seq": 3}, {"seq": 4, "period": "1999-01"}, {"seq": 5, "period": "?"}
    )
    warehouse = deliver(generation.maintain_facts, [first_df, late_df])
    facts = rows(warehouse["streamed_production"], "year seq net_generation")
    assert facts == [(1999, 4, 10), (2021, 2, None)]
    assert rows(warehouse["quarantine"], "seq reason") == [
        (1, "bad_net"),
        (5, "bad_period"),
    ]


def test_totals_use_highest_seq_regardless_of_arrival_order(warehouse, deliver):
    seed_warehouse(warehouse, fuels=make_fuels())
    first_df = production_feed(
        {"seq": 1},
        {"seq": 9, "prime_mover": None, "net_generation": 5},
        {"seq": 2, "fuel_code": "NG"},
        {"seq": 3, "fuel_code": "MWH"},
    )
    second_df = production_feed(
        {"seq": 4, "net_generation": 12, "gross_generation": "?"},
        {"seq": 5, "prime_mover": None, "net_generation": 500},
        {"seq": 6, "fuel_code": "ng", "net_generation": None},
    )
    warehouse = deliver(generation.maintain_monthly_totals, [first_df, second_df])
    assert rows(generation.get_totals_by_subcategory(warehouse)) == [
        ("2021-01", "Coal", 2, 17),
        ("2021-01", "Gas", 1, None),
    ]


def test_late_responses_are_counted_by_utc_event_hour(deliver, configure):
    configure("spark.sql.session.timeZone", "Asia/Kolkata")
    body = make_data_page("generator", 1, {}, {})[2]

    def make_batch(*responses):
        records = [
            ("generator", f"2023-07-01 {time}Z", status, body)
            for time, status in responses
        ]
        return table("feed_responses", "endpoint fetched_at http_status body", records)

    batches = [
        make_batch(("01:00:00", 200), ("20:00:00", 200)),
        make_batch(("01:59:59", 503)),
    ]
    health_df = deliver(watch_fetch, batches)["fetch_health"]
    hourly_df = health_df.selectExpr(
        "unix_seconds(hour_start) % 86400 / 3600", "* EXCEPT (hour_start)"
    )
    assert rows(hourly_df) == [(1, "generator", 2, 1, 2), (20, "generator", 1, 0, 2)]


def test_ingests_plant_data_split_across_batches(deliver):
    first_df = make_responses(
        make_data_page("generator", 1, {}, {"period": "2021-03"}),
        make_data_page("production", 1, {}),
        make_list_response("plantCode", (2, "Listed early")),
    )
    second_df = make_responses(
        make_data_page(
            "generator", 1, {"period": "2021-02", "status": "SB"}, {"status": "?"}
        ),
        make_data_page("production", 1, {"net_generation": 99}),
        make_data_page("production", 2, {"fuel_code": "HYG"}),
        ("production", 3, ""),
        first_id=4,
    )
    warehouse = deliver(ingest_incremental, [first_df, second_df], make_facets())
    assert rows(warehouse["status_intervals"], "start_month status") == [
        ("2021-01", "OP"),
        ("2021-02", "SB"),
        ("2021-03", "OP"),
    ]
    assert rows(warehouse["plants"], "plant_id plant_name county_name") == [
        (1, "Alpha", "Ash"),
        (2, "Listed early", "NA"),
    ]
    assert rows(warehouse["production"], "plant_id net_generation") == [
        (1, 10),
        (2, 10),
    ]
    assert warehouse["generators"].count() == 1
    assert rows(warehouse["quarantine"], "seq reason") == [
        (4, "unknown_status"),
        (7, "malformed"),
    ]


def test_late_snapshot_splits_run_from_full_load(warehouse, deliver):
    load_lookups(warehouse, make_facets())
    load_responses(
        warehouse,
        make_responses(make_data_page("generator", 1, {}, {"period": "2021-03"})),
        make_facets(),
    )
    late_page = make_data_page(
        "generator", 1, {"period": "2021-02", "status": "SB"}, {"status": "SB"}
    )
    batches = [
        make_responses(late_page, first_id=2),
        make_responses(make_data_page("production", 1, {}), first_id=3),
    ]
    warehouse = deliver(ingest_incremental, batches, make_facets())
    assert rows(warehouse["status_intervals"], "start_month end_month status") == [
        ("2021-01", "2021-01", "OP"),
        ("2021-02", "2021-02", "SB"),
        ("2021-03", "2021-03", "OP"),
    ]


def test_snapshot_overrides_month_covered_only_by_imported_interval(warehouse, deliver):
    seed_warehouse(
        warehouse,
        status_intervals=make_intervals((1, "G1", "OP", "2020-01", "2020-12")),
    )
    late_snapshots = [
        {"period": period, "status": "SB"} for period in ("2020-06", "2021-02")
    ]
    first_page = make_data_page("generator", 1, {})
    second_page = make_data_page("generator", 1, *late_snapshots)
    batches = [make_responses(first_page), make_responses(second_page, first_id=2)]
    warehouse = deliver(ingest_incremental, batches, make_facets())
    assert rows(warehouse["status_intervals"], "start_month end_month status") == [
        ("2020-01", "2020-05", "OP"),
        ("2020-06", "2020-06", "SB"),
        ("2020-07", "2021-01", "OP"),
        ("2021-02", "2021-02", "SB"),
    ]


def test_backfills_plant_name_from_late_list_response(deliver):
    data_page = make_data_page("production", 2, {})
    list_response = make_list_response("plantCode", (2, "Listed late"))
    batches = [make_responses(data_page), make_responses(list_response, first_id=2)]
    warehouse = deliver(ingest_incremental, batches, make_facets())
    assert rows(warehouse["plants"], "plant_name") == ["Listed late"]


def test_incremental_runs_match_full_load_regardless_of_batch_boundaries(warehouse):
    rng = random.Random(4)
    snapshots = [
        {
            "gen_id": gen_id,
            "period": f"{2020 + n // 12}-{n % 12 + 1:02d}",
            "status": status,
        }
        for n in range(24)
        for gen_id in range(12)
        for status in rng.choices(["OP", "OP", "OP", "SB", None], k=rng.randint(0, 2))
    ]
    for _ in range(6):
        snapshots.insert(
            rng.randrange(len(snapshots)), snapshots.pop(rng.randrange(100))
        )
    feed = parse_generator_snapshots(generator_feed(*snapshots))
    for batch_index in range(4):
        batch_df = feed.filter(f"(seq - 1) * 4 div {len(snapshots)} = {batch_index}")
        warehouse.commit(
            *history.extend_status_history(warehouse, batch_df, "status_runs")
        )
    assert rows(warehouse["status_runs"]) == rows(history.status_runs(feed))


def extend_runs(warehouse: Warehouse, feed) -> None:
    snapshots_df = parse_generator_snapshots(feed)
    warehouse.commit(
        *history.extend_status_history(warehouse, snapshots_df, "status_runs")
    )


@pytest.mark.parametrize(
    ("apply", "sample"),
    [
        (extend_runs, generator_feed),
        (generation.append_first_facts, production_feed),
        (generation.revise_monthly_totals, production_feed),
    ],
)
def test_batch_shuffle_does_not_grow_with_history(
    spark, tmp_path, count_rows, apply, sample
):
    def make_feed(months: range, num_plants: int, first_seq: int):
        plant_months_df = spark.range(
            months.start * num_plants, months.stop * num_plants
        ).selectExpr(
            f"id + {first_seq} AS seq",
            f"id % {num_plants} AS plant_id",
            f"date_format(add_months(DATE'2015-01-01', id div {num_plants}), 'yyyy-MM') AS period",
        )
        return plant_months_df.crossJoin(sample({}).drop(*plant_months_df.columns))

    shuffled_rows = []
    for num_months in (12, 60):
        warehouse = Warehouse(spark, tmp_path / str(num_months), buckets=2)
        seed_warehouse(warehouse, fuels=make_fuels())
        apply(warehouse, make_feed(range(60 - num_months, 60), 500, 0))
        batch_df = make_feed(range(60, 61), 500, 0).union(
            make_feed(range(50, 52), 2, 10**6)
        )
        shuffled_rows.append(count_rows(lambda: apply(warehouse, batch_df))["shuffled"])
    assert 0 < shuffled_rows[1] < 1.1 * shuffled_rows[0]


def test_next_batch_does_not_restore_overwritten_history(warehouse):
    def extend_history(*overrides):
        snapshots_df = parse_generator_snapshots(generator_feed(*overrides))
        warehouse.commit(
            *history.extend_status_history(warehouse, snapshots_df, "status_intervals")
        )

    extend_history({"period": "2019-01", "status": "OS"}, {"gen_id": "quiet"})
    history.load_status_intervals(warehouse, generator_feed({}))
    extend_history({"period": "2021-02"}, {"gen_id": "quiet", "period": "2021-03"})
    assert rows(warehouse["status_intervals"]) == [
        (1, "G1", "OP", "2021-01", "2021-02"),
        (1, "quiet", "OP", "2021-01", "2021-03"),
    ]

    exported_tables = {name: warehouse[name] for name in STORED_TABLES}
    exported_tables["status_intervals"] = make_intervals(
        (1, "G1", "SB", "2020-05", "2021-03")
    )
    create_warehouse(warehouse, exported_tables)
    extend_history({"period": "2021-04", "status": "SB"})
    assert rows(warehouse["status_intervals"]) == [
        (1, "G1", "SB", "2020-05", "2021-04")
    ]


@pytest.mark.parametrize(
    "arrivals", [[], [5], [-(2**63), 0, 0, 2**63 - 1], list(range(50))]
)
def test_replay_delivers_each_row_once_in_batches_ordered_by_seq(spark, arrivals):
    batches = []

    def collect_batches(landing: Landing) -> None:
        stream_df = landing.read(spark, "production_feed")
        landing.run(stream_df, lambda batch_df: batches.append(rows(batch_df, "seq")))

    replay(
        production_feed(*({"seq": seq} for seq in arrivals)).select("seq"),
        "seq",
        collect_batches,
    )
    assert [seq for batch in batches for seq in batch] == arrivals
    assert len(batches) == min(len(arrivals), 3)


def test_new_file_with_old_mtime_is_not_skipped(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    processed_ids = []
    landing_dir.mkdir()
    landing = Landing(str(landing_dir), str(tmp_path / "checkpoint"), json_files=True)
    for response_id, mtime in [(1, 1_700_000_000), (2, 1_000_000_000)]:
        path = landing_dir / f"{response_id}-generator-7.json"
        path.write_text("{}")
        os.utime(path, (mtime, mtime))
        stream_df = landing.read(spark, "feed_responses")
        landing.run(
            stream_df,
            lambda batch_df: processed_ids.extend(rows(batch_df, "response_id")),
        )
    assert processed_ids == [1, 2]
