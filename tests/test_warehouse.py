from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import expr

from gridledger import files, sizes
from gridledger.scratch import materialize, new_scratch_path, scratch_scope, temp_table
from gridledger.session import run_concurrently
from gridledger.sizes import compute_bucket_count
from gridledger.sources.changes import Append, Insert, Patch, Replace, Upsert
from gridledger.sources.folder import DataFolder, prepare_dry_run
from gridledger.sources.upkeep import compact, find_unreferenced_folders
from gridledger.sources.versions import ConcurrentWriteError
from gridledger.sources.warehouse import Warehouse
from tests.samples import make_facts, make_fuels, make_intervals, rows, seed_warehouse

OLD = (1, "2020-01", 1, 5, 6)
NEW = (1, "2021-01", 1, 7, 8)


def get_input_paths(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_unwritten_table_is_empty_with_expected_schema(warehouse):
    assert warehouse["fuels"].dtypes == make_fuels().dtypes
    assert rows(warehouse["production"]) == []


def test_reopened_warehouse_resolves_table_names_in_sql(spark, warehouse):
    seed_warehouse(warehouse, production=make_facts(OLD, NEW), fuels=make_fuels())
    seed_warehouse(warehouse, production=make_facts(OLD, NEW))
    joined_df = Warehouse(spark, warehouse.root).sql(
        "SELECT year, fuel_code FROM {production} JOIN {fuels} USING (fuel_id)"
    )
    assert rows(joined_df) == [(2020, "BIT"), (2021, "BIT")]


def test_failed_commit_leaves_all_tables_unchanged(spark, warehouse):
    seed_warehouse(warehouse, production=make_facts(OLD), fuels=make_fuels())
    failing_df = warehouse["fuels"].withColumn(
        "fuel_code", expr("string(raise_error('lost'))")
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.commit(
            Replace("production", make_facts(NEW)), Replace("fuels", failing_df)
        )
    reopened = Warehouse(spark, warehouse.root)
    assert rows(reopened["production"], "year") == [2020]
    assert rows(reopened["fuels"]) == rows(make_fuels())


def test_stale_snapshot_is_readable_but_rejects_writes(spark, warehouse):
    seed_warehouse(warehouse, production=make_facts(OLD))
    snapshot = Warehouse(spark, warehouse.root)
    seed_warehouse(warehouse, production=make_facts(NEW))
    assert rows(snapshot["production"], "year") == [2020]
    with pytest.raises(ConcurrentWriteError):
        seed_warehouse(snapshot, fuels=make_fuels())


def test_insert_skips_existing_keys(warehouse):
    seed_warehouse(warehouse, production=make_facts(OLD))
    warehouse.commit(Insert("production", make_facts((1, "2020-01", 1, 99, 99), NEW)))
    assert rows(warehouse["production"], "net_generation") == [5, 7]


def test_upsert_rewrites_only_affected_year_and_bucket(spark, tmp_path, count_rows):
    warehouse = Warehouse(spark, tmp_path, buckets=8)
    records = [
        (plant_id, f"{year}-01", 1, 3, 3)
        for plant_id in range(400)
        for year in (2020, 2021)
    ]
    seed_warehouse(warehouse, production=make_facts(*records))
    initial_partitions = {
        str(file.parent) for file in get_input_paths(warehouse["production"])
    }
    row_counts = count_rows(
        lambda: warehouse.commit(Upsert("production", make_facts(NEW)))
    )
    [stale_partition] = find_unreferenced_folders(warehouse)
    assert (
        len(initial_partitions) == 16
        and "/year=2021/plant_bucket=" in stale_partition
        and row_counts["written"] < 80
    )
    assert rows(warehouse["production"], "gross_generation") == [3] * 799 + [8]
    assert (
        stale_partition in initial_partitions
        and count_rows(warehouse["production"].collect)["read"] == 800
    )


def test_version_manifest_lists_writes_not_partition_folders(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, buckets=16)
    records = [
        (plant_id, f"{year}-01", 1, 3, 3)
        for plant_id in range(200)
        for year in (2020, 2021)
    ]
    warehouse.commit(Append("production", make_facts(*records)))
    [write] = Warehouse(spark, tmp_path).writes("production")
    assert (write.rows, write.part) == (400, {"year": [2020, 2021]})
    assert len(get_input_paths(warehouse["production"])) == 32
    assert next(tmp_path.glob("_versions/*.json")).stat().st_size < 200


def test_dataframe_is_reused_while_table_is_unchanged(warehouse):
    seed_warehouse(warehouse, production=make_facts(OLD))
    production_df = warehouse.stored("production")
    seed_warehouse(warehouse, fuels=make_fuels())
    warehouse.commit(Append("production", make_facts()))
    assert warehouse.stored("production") is production_df


def test_write_is_dropped_from_manifest_when_all_its_partitions_are_replaced(warehouse):
    warehouse.commit(Append("production", make_facts(OLD, NEW)))
    for net_generation in range(3):
        for month in ("2020-01", "2021-01"):
            warehouse.commit(
                Upsert("production", make_facts((1, month, 1, net_generation, 0)))
            )
    assert len(warehouse.writes("production")) == 2
    assert rows(warehouse["production"], "year net_generation") == [
        (2020, 2),
        (2021, 2),
    ]


def test_patch_deletes_and_inserts_rows_and_can_empty_a_partition(warehouse):
    null_record = (1, "2019-01", 1, None, None)
    seed_warehouse(warehouse, production=make_facts(null_record, OLD))
    patch_df = make_facts(null_record, NEW).selectExpr(
        "*", "net_generation IS NOT NULL AS stays"
    )
    warehouse.commit(Patch("production", patch_df))
    assert rows(warehouse["production"], "year") == [2020, 2021]


def test_since_returns_rows_replaced_and_written_after_snapshot(spark, warehouse):
    seed_warehouse(warehouse, production=make_facts(OLD, NEW), fuels=make_fuels())
    snapshot = Warehouse(spark, warehouse.root)
    warehouse.commit(Upsert("production", make_facts((1, "2021-01", 1, 0, 0))))
    warehouse.commit(Append("production", make_facts((1, "2020-02", 1, 1, 1))))
    replaced_df, written_df = warehouse.since("production", snapshot)
    assert (
        rows(replaced_df, "net_generation"),
        rows(written_df, "net_generation"),
    ) == ([7], [0, 1])
    assert list(map(rows, warehouse.since("fuels", snapshot))) == [[], []]


def test_bucket_count_scales_with_input_size():
    assert [compute_bucket_count(size) for size in (0, 1 << 40, 1 << 50)] == [
        4,
        256,
        4096,
    ]


def test_dry_run_derives_bucket_count_from_folder_size(spark, data_root, monkeypatch):
    folder = str(data_root / "sf0.001")
    monkeypatch.setattr(sizes, "INPUT_BYTES_PER_BUCKET", files.size(spark, folder) // 9)
    _, warehouse = prepare_dry_run(spark, folder)
    seed_warehouse(
        warehouse,
        production=make_facts(
            *((plant_id, "2020-01", 1, 3, 3) for plant_id in range(200))
        ),
    )
    assert len({file.parent for file in get_input_paths(warehouse["production"])}) == 9


def test_upsert_rewrites_only_affected_buckets(warehouse):
    records = [(plant_id, "G1", "OP", "2020-01", "2020-06") for plant_id in range(20)]
    seed_warehouse(
        warehouse,
        status_intervals=make_intervals(
            *records, (3, "G1", "SB", "2020-07", "2020-08")
        ),
    )
    [initial_write] = warehouse.writes("status_intervals")
    records[3] = (3, "G1", "OS", "2021-01", "2021-01")
    warehouse.commit(Upsert("status_intervals", make_intervals(records[3])))
    untouched_df = warehouse.stored("status_intervals").filter(
        f"write = '{initial_write.name}'"
    )
    assert len(set(rows(untouched_df, "plant_bucket"))) == 1
    assert rows(warehouse["status_intervals"]) == records


def test_fact_lookup_is_pruned_to_matching_months_and_buckets(warehouse):
    months = ["2020-01", "2021-01", "2021-02"]
    records = [(plant_id, month, 1, 3, 3) for plant_id in range(20) for month in months]
    seed_warehouse(warehouse, production=make_facts(*records))
    candidates = rows(
        warehouse.near("production", make_facts(NEW)), "plant_id report_month"
    )
    assert (
        (1, "2021-01") in candidates
        and len(candidates) < 20
        and {month for _, month in candidates} == {"2021-01"}
    )
    assert rows(warehouse.near("production", make_facts())) == []


def test_staged_rows_are_readable_but_not_in_table_until_committed(warehouse):
    staged = warehouse.stage("production", make_facts(OLD, NEW))
    assert rows(staged.rows, "year") == [2020, 2021]
    assert not warehouse.has_table("production")
    warehouse.commit(staged)
    assert set(get_input_paths(warehouse["production"])) == set(
        get_input_paths(staged.rows)
    )


def test_warehouse_opens_latest_version(spark, warehouse):
    for version in range(12):
        assert Warehouse(spark, warehouse.root).version == version
        warehouse.mark_finished(f"step {version}")
    reopened = Warehouse(spark, warehouse.root)
    assert reopened.version == len(reopened.finished_stages) == 12


def test_commit_allows_multiple_changes_to_a_table_only_if_append_only(warehouse):
    warehouse.commit(
        Append("production", make_facts(OLD)), Append("production", make_facts(NEW))
    )
    assert warehouse["production"].count() == 2
    with pytest.raises(ValueError, match="no other change"):
        warehouse.commit(
            Append("production", make_facts(OLD)), Upsert("production", make_facts(NEW))
        )


def test_compaction_merges_files_and_preserves_rows(warehouse):
    warehouse.commit(
        *(Append("production", make_facts((1, "2021-01", n, n, n))) for n in range(3))
    )
    compact(warehouse, "production")
    assert (
        len(get_input_paths(warehouse["production"])) == 1
        and len(find_unreferenced_folders(warehouse)) == 3
    )
    assert rows(warehouse["production"], "fuel_id") == [0, 1, 2]


def test_dry_run_does_not_modify_source_warehouse(spark, warehouse):
    seed_warehouse(warehouse, production=make_facts(OLD, NEW))
    _, dry_run_warehouse = prepare_dry_run(spark, warehouse.root)
    dry_run_warehouse.commit(
        Insert("production", make_facts(OLD, (2, "2021-01", 1, 3, 3)))
    )
    assert rows(dry_run_warehouse.flag_appended("production"), "plant_id is_new") == [
        (1, False),
        (1, False),
        (2, True),
    ]
    dry_run_warehouse.commit(Upsert("production", make_facts((1, "2020-01", 1, 0, 0))))
    assert rows(dry_run_warehouse["production"], "net_generation") == [0, 3, 7]
    assert rows(DataFolder(spark, warehouse.root)["production"], "net_generation") == [
        5,
        7,
    ]


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_folder = Path(urlparse(spark.sparkContext.getCheckpointDir()).path).parent
    assert all(
        file.is_relative_to(shared_folder)
        for file in get_input_paths(materialize(make_fuels()))
    )


def test_new_scratch_path_raises_on_cluster_without_checkpoint_dir():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(session, "table")


def test_scratch_scope_deletes_only_files_written_inside_it(spark):
    outer_df = materialize(make_fuels())
    with scratch_scope(spark):
        scoped_dfs = run_concurrently(
            spark, lambda: materialize(outer_df), lambda: materialize(outer_df)
        )
        with temp_table(outer_df) as temp_df:
            assert temp_df.count() == 3
        assert not any(file.exists() for file in get_input_paths(temp_df))
        assert scoped_dfs[0].count() == 3
    assert not any(file.exists() for df in scoped_dfs for file in get_input_paths(df))
    assert outer_df.count() == 3
