"""End-to-end CLI tests, from JSON and CSV input files to reports."""

from itertools import groupby

import pytest

from gridledger import cli
from gridledger.catalog import JOBS, QUERIES, STREAMS, Job
from gridledger.loads import build
from gridledger.sources.warehouse import Warehouse
from tests.samples import (
    FACETS,
    make_fuels,
    make_list_response,
    make_data_page,
    rows,
    seed_warehouse,
    table,
)

JOIN_ALL_FOREIGN_KEYS_SQL = """
    SELECT state_name, county_name, category, sector_name, technology, ba_code, description
    FROM generators
    JOIN plants USING (plant_id) JOIN counties USING (county_id) JOIN states USING (state)
    JOIN fuels USING (fuel_id)
    JOIN fuel_subcategories USING (subcategory_id) JOIN fuel_categories USING (category_id)
    JOIN entities USING (entity_id) JOIN sectors USING (sector_id)
    JOIN technologies USING (tech_id) JOIN balancing_authorities USING (ba_id)
    JOIN status_intervals USING (plant_id, gen_id) JOIN statuses USING (status)"""


@pytest.fixture
def inputs(tmp_path):
    """Write synthetic API responses and reference CSVs to disk and return their directory."""
    by_facet = groupby(FACETS, key=lambda entry: entry[0])
    responses = [
        make_list_response(facet, *(entry[1:] for entry in entries))
        for facet, entries in by_facet
    ]
    responses += [
        make_list_response("plantCode", (1, "Alpha"), (2, "Beta"), (3, "Not fetched")),
        make_data_page("generator", 1, {}, {"period": "2021-12"}),
        make_data_page("production", 1, {}, {"period": "2020-02", "net_generation": 4}),
        make_data_page("production", 2, {"fuel_code": "HYG", "net_generation": 7}),
    ]
    folder = tmp_path / "power"
    (folder / "responses").mkdir(parents=True)
    for response_id, (endpoint, plant_id, body) in enumerate(responses):
        suffix = f"-{plant_id}" if plant_id else ""
        (folder / "responses" / f"{response_id}-{endpoint}{suffix}.json").write_text(
            body
        )
    (folder / "plant_atlas.csv").write_text(
        "Plant_Code,State,County,Latitude,Longitude\n2,New Mexico,Elm,33.5,-106\n"
    )
    (folder / "fuel_taxonomy.csv").write_text(
        "id,symbol,Subcategory,Category\n1,BIT,Coal,Fossil\n"
    )
    return folder


def run(*words) -> None:
    cli.main([str(arg) for arg in words])


def test_build_resumes_after_failure_and_can_be_queried(
    spark, inputs, monkeypatch, capsys
):
    def fail(*_):
        raise OSError("machine lost")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setitem(build.STAGES, "side_files", (fail, ()))
        run("build", "--warehouse", inputs)
    for completed_stage in ("lookups", "responses"):
        monkeypatch.setitem(build.STAGES, completed_stage, (fail, ()))
    run("build", "--warehouse", inputs)

    warehouse = Warehouse(spark, inputs)
    assert rows(warehouse["plants"]) == [
        (1, "Alpha", "TX", "Ash", None, None),
        (2, "Beta", "NM", "Elm", 33.5, -106),
    ]
    assert rows(build.count_rows_per_plant(warehouse)) == [
        (1, 1, 1, 2, 2, 14),
        (2, 0, 0, 1, 0, 7),
    ]
    assert set(rows(warehouse["constraint_violations"], "violations")) == {0}

    run("build", "--warehouse", inputs)
    assert Warehouse(spark, inputs).version == warehouse.version

    run(
        "query",
        "generation_by_state",
        inputs,
        "--year",
        2020,
        "--csv",
        inputs / "report",
    )
    assert rows(spark.read.csv(str(inputs / "report"), header=True)) == [("TX", "4.00")]
    run("query", "pending_plants", inputs)
    assert "Not fetched" in capsys.readouterr().out
    run("sql", "SELECT category FROM {fuel_categories}", "--warehouse", inputs)
    assert "Fossil" in capsys.readouterr().out
    run("status", "--warehouse", inputs)
    assert "finished initial/constraints" in capsys.readouterr().out

    run(
        "sql",
        JOIN_ALL_FOREIGN_KEYS_SQL,
        "--normalized",
        "--warehouse",
        inputs,
        "--csv",
        inputs / "joined",
    )
    assert rows(spark.read.csv(str(inputs / "joined"), header=True)) == [
        ("Texas", "Ash", "Fossil", "Utility", "Boilers", "UNKNOWN", "In service")
    ]
    run("export", "--warehouse", inputs, "--output", inputs / "export")
    assert len(list((inputs / "export").iterdir())) == 14
    exported = spark.read.csv(str(inputs / "export" / "plants"), header=True)
    assert rows(exported, "plant_name county_id") == [("Alpha", "1"), ("Beta", "3")]


def test_response_files_can_be_streamed(spark, inputs, tmp_path):
    path_args = [
        "--landing",
        inputs / "responses",
        "--checkpoint",
        tmp_path / "progress",
    ]
    options = ["--json-files", "--files-per-batch", 6]
    run("stream", "fetch-health", "--warehouse", inputs, *path_args, *options)
    health = Warehouse(spark, inputs)["fetch_health"].filter("endpoint = 'production'")
    assert rows(health.groupBy().sum("responses", "records")) == [(2, 3)]


def test_exported_tables_are_imported_repaired_and_published(
    spark, data_root, tmp_path, capsys
):
    path_args = [
        "--inputs",
        data_root / "sf0.001",
        "--warehouse",
        tmp_path / "warehouse",
    ]
    run("import", *path_args, "--buckets", 3)
    before = Warehouse(spark, tmp_path / "warehouse")["plants"]
    run("job", "counties-from-atlas", *path_args)
    run("compact", "plants", *path_args[2:])
    after = Warehouse(spark, tmp_path / "warehouse")["plants"]
    assert after.count() == before.count()
    assert (
        after.filter("county_name = 'NA'").count()
        < before.filter("county_name = 'NA'").count()
    )
    run(
        "publish",
        tmp_path / "warehouse",
        "--output",
        tmp_path / "out",
        "--as-of",
        "2020-06-15",
    )
    assert "capacity_by_entity" in capsys.readouterr().out
    run("repair", *path_args)
    repaired = Warehouse(spark, tmp_path / "warehouse")["plants"]
    assert (
        repaired.filter("county_name = 'NA'").count()
        < after.filter("county_name = 'NA'").count()
    )
    run(
        "normalise",
        tmp_path / "warehouse",
        *path_args[:2],
        "--output",
        tmp_path / "relational",
    )
    assert "subcategories" in capsys.readouterr().out


def test_taxonomy_with_ids_and_codes_can_use_either_join_key(
    spark, warehouse, tmp_path
):
    csv_text = 'id,code,name,Category,Subcategory\n1,NG,,Fossil,Black\n7,?,,"",""\n'
    (tmp_path / "fuel_taxonomy.csv").write_text(csv_text)
    for key, labels in {"id": ["Black", "Gas"], "code": ["Coal", "Black"]}.items():
        seed_warehouse(Warehouse(spark, warehouse.root), fuels=make_fuels())
        run(
            "job",
            "load-taxonomy",
            "--warehouse",
            warehouse.root,
            "--inputs",
            tmp_path,
            "--by",
            key,
        )
        after = Warehouse(spark, warehouse.root)
        assert [row[3] for row in rows(after["fuels"])] == [*labels, "Storage"]
        assert rows(after["quarantine"], "seq reason") == [(2, "no_label")]


def test_refresh_uses_linked_atlas(spark, warehouse, inputs, tmp_path, capsys):
    plants = table(
        "plants", "plant_id plant_name state county_name", [(9, "Gamma", "TX", "NA")]
    )
    seed_warehouse(warehouse, fuels=make_fuels(), plants=plants)
    (inputs / "plant_atlas.csv").write_text(
        "Plant_Code,Plant_Name,State,County,Latitude,Longitude\n,GAMMA,Texas,Oak,31,-99\n"
    )
    path_args = ["--warehouse", warehouse.root, "--inputs", inputs]
    run("link", *path_args, "--no-line-breaks", "--output", tmp_path / "linked")
    run("refresh", *path_args, "--by", "id", "--atlas", tmp_path / "linked")
    assert "updated" in capsys.readouterr().out
    locations = rows(
        Warehouse(spark, warehouse.root)["plants"], "plant_id county_name latitude"
    )
    assert locations == [(1, "Ash", None), (2, "NA", None), (9, "Oak", 31)]


def test_every_query_is_listed_with_a_description(capsys):
    run("list")
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(QUERIES) and all(line.endswith(".") for line in lines)


def test_query_rejects_unsupported_option(capsys):
    with pytest.raises(SystemExit):
        run("query", "unit_audit", "anywhere", "--as-of", "2020-01-01")
    assert "unit_audit takes no --as-of" in capsys.readouterr().err


def test_job_accepts_only_supported_options(monkeypatch, capsys, tmp_path):
    calls = []
    spy_job = Job(lambda _, on_duplicate: calls.append(on_duplicate))
    monkeypatch.setitem(JOBS, "load-production", spy_job)
    run("job", "load-production", "--warehouse", tmp_path, "--on-duplicate", "sum")
    assert calls == ["sum"]
    with pytest.raises(SystemExit):
        run("job", "check", "--warehouse", tmp_path, "--lots", 2)
    assert "check takes no --lots" in capsys.readouterr().err


@pytest.mark.parametrize(("kind", "names"), [("job", JOBS), ("stream", STREAMS)])
def test_jobs_and_streams_are_listed_with_a_description(capsys, kind, names):
    run("list", kind)
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(":")[0] for line in lines] == list(names)
    assert all(line.endswith(".") for line in lines)


def test_missing_warehouse_fails_instead_of_reading_as_empty(tmp_path):
    with pytest.raises(SystemExit, match="holds no warehouse"):
        run("sql", "SELECT count(*) FROM plants", "--warehouse", tmp_path)
