import csv

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from gridledger.quality.feeds import pages
from gridledger.scratch import new_scratch_path
from gridledger.sources import csv_files
from gridledger.sources.records import parse_generator_records, parse_production_records
from gridledger.sources.responses import (
    to_feed_table,
    classify_responses,
    flatten_generator_responses,
    extract_listed_plants,
    drop_unusable_responses,
    flatten_production_responses,
    read_response_files,
)
from tests.samples import (
    collect_in_order,
    make_list_response,
    make_data_page,
    make_responses,
    rows,
    table,
)

VALID_BODY = (
    '{"response": {"total": 2,\n "other": [1], "data": [{"period": "2021-01"}, {}]}}'
)

# The malformed bodies are synthetic test data.
RESPONSE_CASES = [
    (200, VALID_BODY, "ok", 2),
    (200, f"\n {VALID_BODY} \n", "ok", 2),
    (200, '{"error": null, "response": {"data": [], "facets": [{"id": 1}]}}', "ok", 1),
    (200, '{"response": {"data": [1, null, {"period": "2021-01"}]}}', "ok", 3),
    (503, VALID_BODY, "http_error", 0),
    (None, VALID_BODY, "http_error", 0),
    (200, None, "malformed", 0),
    (200, " ", "malformed", 0),
    (200, "null", "malformed", 0),
    (200, "<html></html>", "malformed", 0),
    (200, VALID_BODY[:-1], "malformed", 0),
    (200, VALID_BODY[:-6], "malformed", 0),
    (200, f"[{VALID_BODY}]", "malformed", 0),
    (200, VALID_BODY + VALID_BODY, "malformed", 0),
    (200, f"{VALID_BODY},{VALID_BODY}", "malformed", 0),
    (200, VALID_BODY + "]", "malformed", 0),
    (200, VALID_BODY + "]}", "malformed", 0),
    (200, VALID_BODY + "}", "malformed", 0),
    (200, VALID_BODY + ",", "malformed", 0),
    (200, VALID_BODY + ", null]} junk", "malformed", 0),
    (200, VALID_BODY + ', {"error": "x"}], "more": [{}', "malformed", 0),
    (200, '{"response": {"data": [{"period": 01.5}]}}', "malformed", 0),
    (200, '{"response": {"data": [{"period": 1.}]}}', "malformed", 0),
    (200, '{"a": 1, "a": 2, "response": {"data": [1, {"b": 1, "b": 2}]}}', "ok", 2),
    (200, '""', "malformed", 0),
    (200, "12", "malformed", 0),
    (200, "[]", "malformed", 0),
    (200, '{"response": {"data": [{}', "malformed", 0),
    (200, '{"response": {"data": [{"period": NaN}]}}', "malformed", 0),
    (200, VALID_BODY.replace('"', "'"), "malformed", 0),
    (200, '{"error": "no", "response": {"total": 0}}', "error", 0),
    (200, '{"response": [], "error": {"code": 1}}', "error", 0),
    (200, '{"response": {"total": "0", "data": [{}]}}', "empty", 0),
    (200, '{"response": {"totalFacets": 0}}', "empty", 0),
    (200, "{}", "no_data", 0),
    (200, '{"response": "later"}', "no_data", 0),
    (200, '{"response": {"total": 3, "data": {"period": "2021-01"}}}', "no_data", 0),
]


def test_classify_responses_assigns_first_matching_outcome():
    responses_df = table(
        "feed_responses", "http_status body", [case[:2] for case in RESPONSE_CASES]
    )
    assert (
        collect_in_order(
            classify_responses(responses_df), "http_status body outcome records"
        )
        == RESPONSE_CASES
    )


def test_parses_quoted_and_unquoted_values_consistently():
    body = r"""{"response": {"data": [
        {"generatorid": 1, "entityid": "7", "nameplate-capacity-mw": 1.005, "county": "Doña"},
        {"generatorid": "01", "entityid": "x", "nameplate-capacity-mw": "12345.6"}]}}"""
    parsed_df = parse_generator_records(
        flatten_generator_responses(make_responses(("generator", 3, body)))
    )
    assert rows(
        parsed_df, "record_no plant_id gen_id entity_id nameplate_mw county"
    ) == [
        (0, 3, "1", 7, 1.01, "Doña"),
        (1, 3, "01", None, None, None),
    ]


@pytest.mark.parametrize("stray", ["", "7, "])
def test_preserves_unquoted_number_text_and_json_like_strings(stray):
    body = rf"""{{"response": {{"data": [{stray}
        {{"generatorid" : 1.10, "entityid": 12.5, "county": ": 1.50,"}},
        {{"county": "a\": 2.50}}", "entityid": 12.0, "generatorid":1E1
        }}, {{"generatorid": -0}}]}}}}"""
    records_df = flatten_generator_responses(
        make_responses(("generator", 3, body))
    ).filter("gen_id IS NOT NULL")
    assert collect_in_order(records_df, "gen_id entity_id county") == [
        ("1.10", None, ": 1.50,"),
        ("1E1", 12, 'a": 2.50}'),
        ("-0", None, None),
    ]


def test_preserves_unquoted_number_text_regardless_of_whitespace():
    paddings = ["", " ", "\r\n\t", " " * 5000]
    records = (
        f'{{"county": "a{s}:{s}1.50,", "generatorid"{s}:{s}1.10{s}}}'
        for s in ("", "  ")
    )
    padded_records = (f'{{"generatorid"{s}:{s}-2.50{s}}}' for s in paddings)
    body = f'{{"response": {{"data": [{", ".join([*records, *padded_records])}]}}}}'
    assert collect_in_order(
        flatten_generator_responses(make_responses(("generator", 3, body))),
        "gen_id county",
    ) == [
        ("1.10", "a:1.50,"),
        ("1.10", "a  :  1.50,"),
        *[("-2.50", None)] * len(paddings),
    ]


def test_unquoted_measure_is_not_double_rounded():
    record = (
        '{"generation": 2.6749999999999998, "gross-generation": "2.6749999999999998"}'
    )
    responses_df = make_responses(
        ("production", 1, f'{{"response": {{"data": [{record}]}}}}')
    )
    parsed_df = parse_production_records(flatten_production_responses(responses_df))
    assert rows(parsed_df, "net_generation gross_generation") == [(2.67, 2.67)]


def test_large_unquoted_numbers_keep_two_decimal_places():
    response = make_data_page(
        "production", 1, {"net_generation": 987654321098.765, "gross_generation": 1e12}
    )
    parsed_df = parse_production_records(
        flatten_production_responses(make_responses(response))
    )
    assert rows(parsed_df, "net_generation gross_generation") == [
        (987654321098.77, None)
    ]


def test_unusable_response_yields_single_error_row():
    responses_df = make_responses(
        make_data_page("production", 1, {}, {}),
        ("production", 2, "{"),
        make_data_page("generator", 3, {}),
    )
    flattened_df = flatten_production_responses(responses_df)
    assert rows(flattened_df, "seq record_no reason payload") == [
        (1, 0, None, None),
        (1, 1, None, None),
        (2, None, "malformed", "{"),
    ]
    assert drop_unusable_responses(flattened_df).count() == 2


def test_converts_responses_to_feed_table_in_arrival_order():
    responses_df = make_responses(
        make_data_page("production", 1, {}, {"period": "?"}),
        ("production", 2, "{"),
        make_data_page("production", None, {}),
        make_data_page("production", 3, {}),
    )
    feed = to_feed_table(flatten_production_responses(responses_df), "production_feed")
    assert rows(feed, "seq record_no plant_id period") == [
        (1, 0, 1, "2021-01"),
        (1, 1, 1, "?"),
        (4, 0, 3, "2021-01"),
    ]


def test_feed_ordering_supports_large_response_ids():
    responses_df = make_responses(
        make_data_page("production", 1, {}, {}, {}), first_id=2**62
    )
    feed = to_feed_table(flatten_production_responses(responses_df), "production_feed")
    assert rows(feed, "seq record_no") == [(2**62, 0), (2**62, 1), (2**62, 2)]
    assert rows(pages(feed), "records") == [3]
    assert rows(pages(feed, page_size=2), "page_no records") == [(0, 2), (1, 1)]


def test_deduplicates_listed_plants_by_numeric_id_keeping_first_name():
    responses_df = make_responses(
        make_list_response(
            "plantid", ("007", None), (8, "Eight"), ("x", "No id"), (None, "No id")
        ),
        make_list_response("plantid", (7, "Seven")),
        make_list_response("plantCode", ("7", "Seven")),
    )
    assert rows(extract_listed_plants(responses_df)) == [
        ("generator", 7, None),
        ("generator", 8, "Eight"),
        ("production", 7, "Seven"),
    ]


def test_parses_response_metadata_from_filename(spark, tmp_path):
    (tmp_path / "day1").mkdir()
    (tmp_path / "day1" / "0012-generator-77.json").write_text(VALID_BODY)
    (tmp_path / "13-plantCode.json").write_text("{}")
    (tmp_path / "notes.txt").write_text("not a response")
    responses_df = read_response_files(spark.read, str(tmp_path))
    assert rows(responses_df, "response_id endpoint plant_id body") == [
        (12, "generator", 77, VALID_BODY),
        (13, "plantCode", None, "{}"),
    ]


def test_invalid_response_filename_raises(spark, tmp_path):
    (tmp_path / "generator.json").write_text(VALID_BODY)
    with pytest.raises(Exception, match="Not the name of a response file"):
        flatten_generator_responses(
            read_response_files(spark.read, str(tmp_path))
        ).collect()


@given(st.lists(st.text("a ,;\"\\\n\t#ñ'", min_size=1), min_size=10, max_size=30))
@example(
    [
        "ends in \\",
        '"',
        '""',
        "a\r\nb",
        "a\rb",
        " padded ",
        '\\"',
        "#remark",
        "x" * 20_000,
    ]
)
@example(["", None, "null", "\\N"])
def test_csv_round_trip_preserves_arbitrary_text(spark, texts):
    lines = [(n, n, text, text) for n, text in enumerate(texts)]
    path = new_scratch_path(spark, "atlas")
    csv_files.write_csv(
        table("plant_atlas", "line_no plant_id plant_name remark", lines), path
    )
    atlas_df = csv_files.read_atlas_csv(spark, path)
    assert rows(atlas_df, "line_no plant_id plant_name remark") == lines


def test_atlas_reader_maps_columns_by_header_and_numbers_lines_in_file_order(
    spark, tmp_path
):
    header = ["Longitude", "State", "Owner.Name", "County", "Plant_Code", "Latitude"]
    lines_by_file = {
        "a.csv": [
            ["-70.1234565", "Texas", "x,\ny", "NA", "9", ""],
            ["1", "", "", " Ash", "", "1e3"],
        ],
        "b.csv": [["NA", "Texas", "", "Oak", "9", "2"]],
    }
    for filename, lines in lines_by_file.items():
        with open(tmp_path / filename, "w", newline="", encoding="utf-8-sig") as file:
            csv.writer(file).writerows([header, *lines])
    atlas_df = csv_files.parse_atlas(csv_files.read_atlas_csv(spark, tmp_path))
    assert rows(
        atlas_df, "line_no plant_id county state_name latitude longitude unreadable"
    ) == [
        (1, 9, None, "Texas", None, -70.123457, False),
        (2, None, " Ash", None, None, 1, True),
        (3, 9, "Oak", "Texas", 2, None, False),
    ]


def test_splitting_large_csv_across_partitions_preserves_rows_and_line_numbers(
    spark, tmp_path, configure
):
    names = [f'Mill {n}, "é" \\' if n % 3 else None for n in range(6000)]
    for filename, plant_ids in {
        "a.csv": range(5000),
        "b.csv": range(5000, 6000),
    }.items():
        with open(tmp_path / filename, "w", newline="", encoding="utf-8") as file:
            lines = [["Plant_Code", "plant_name"], *([n, names[n]] for n in plant_ids)]
            csv.writer(file).writerows([*lines[:9], [], [" \t"], *lines[9:]])
    configure("spark.sql.files.maxPartitionBytes", "8k")
    assert not csv_files.has_line_breaks(spark, tmp_path)
    expected = [(n + 1, n, name) for n, name in enumerate(names)]
    unsplit_df, split_df = (
        csv_files.read_atlas_csv(spark, tmp_path, multiline)
        for multiline in (True, False)
    )
    assert rows(unsplit_df) == rows(split_df) == expected
    scans = (
        csv_files._read_raw_csv(spark, tmp_path / "a.csv", multiline)
        for multiline in (True, False)
    )
    unsplit_partitions, split_partitions = (
        scan.selectExpr("spark_partition_id()").distinct().count() for scan in scans
    )
    assert unsplit_partitions == 1 and split_partitions > 10


@pytest.mark.parametrize("value", ['"two\nlines"', '"two\rlines"', '"""\n"""', '"a"b"'])
def test_detects_possible_multiline_csv_records(spark, tmp_path, value):
    (tmp_path / "atlas.csv").write_bytes(f"plant_id,remark\n1,{value}\n".encode())
    assert csv_files.has_line_breaks(spark, tmp_path)


def test_missing_csv_column_error_includes_column_name(spark, tmp_path):
    (tmp_path / "fuels.csv").write_text("id,symbol,Category\n1,BIT,Fossil\n")
    with pytest.raises(ValueError, match="subcategory"):
        csv_files.read_taxonomy_csv(spark, tmp_path / "fuels.csv")
