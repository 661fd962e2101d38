from datetime import date

from gridledger.functions.months import covers, explode_months, month_count
from gridledger.functions.parsing import (
    blank_to_null,
    parse_decimal,
    parse_id,
    parse_integer,
    parse_month,
)
from gridledger.functions.ratios import percent_of, ratio
from gridledger.functions.text import (
    build_label,
    concat_distinct,
    fold_case_and_accents,
    match_text,
)
from tests.samples import make_df, collect_in_order


def assert_parses(column, valid: dict, invalid: list):
    inputs = [*valid, *invalid]
    actual = collect_in_order(
        make_df("text string", [[text] for text in inputs]).select(column)
    )
    assert dict(zip(inputs, actual)) == valid | dict.fromkeys(invalid)


def test_parse_month_accepts_only_yyyy_mm():
    invalid = ["2021-13", "2021-00", "2021-7", "2021", "2021-03-01", "", None]
    invalid += [
        " 2021-03",
        "2021-03\n",
        "2021-3 ",
        "2021-3T",
        "2021--3",
        "+202-03",
        "20210-3",
    ]
    assert_parses(
        parse_month("text"), {"2021-03": "2021-03", "1899-12": "1899-12"}, invalid
    )


def test_parse_decimal_rounds_half_away_from_zero_and_rejects_overflow():
    valid = {
        "1.005": 1.01,
        "-1.005": -1.01,
        " +.5 ": 0.5,
        "7.": 7,
        "1.25E3": 1250,
        "1e-9": 0,
    }
    valid["9999.994"] = 9999.99
    invalid = [
        "9999.995",
        "1,204.5",
        "12 MW",
        "NaN",
        "Infinity",
        "--",
        ".",
        "1e",
        "١٢",
        "",
        None,
    ]
    invalid += [
        "1 2",
        "1.2.3",
        "+-1",
        "5-",
        " ",
        "\t5",
        "5\n",
        "1 e2",
        "e2",
        "1e2e3",
        ".e1",
    ]
    assert_parses(
        parse_decimal("text", "decimal(6,2)"), valid, [*invalid, "1e999999999999"]
    )


def test_parse_decimal_handles_extreme_exponents():
    zeros = [
        "1e-9999",
        "1e-10000",
        "-1E-999999999",
        f"1e-{'9' * 400} ",
        "0e50",
        "-0.0e+999999999",
    ]
    valid = dict.fromkeys(zeros, 0) | {
        f"1{'0' * 12_000}e-12000": 1,
        f".{'0' * 12_000}5e12001": 5,
    }
    valid |= {f"1{'0' * 100_000}e-100000": 1, f"-.{'0' * 100_000}25E+100001": -2.5}
    assert_parses(
        parse_decimal("text", "decimal(6,2)"), valid, ["1e10000", f"0.1e{'9' * 400}"]
    )


def test_parse_id_accepts_only_digits_within_int64_range():
    valid = {"007": 7, "9223372036854775807": 2**63 - 1}
    assert_parses(
        parse_id("text"),
        valid,
        ["9223372036854775808", "-1", "1.0", " 1", "x", "", None],
    )


def test_parse_integer_accepts_decimal_and_scientific_notation():
    valid = {
        " 12": 12,
        "1.2e1": 12,
        "12.0": 12,
        "-3": -3,
        "9223372036854775807": 2**63 - 1,
    }
    assert_parses(
        parse_integer("text"), valid, ["1e19", "9223372036854775808", "12.5", "x", None]
    )


def test_parse_integer_rejects_any_nonzero_fraction():
    valid = {
        f"12.{'0' * 50}": 12,
        f"12{'0' * 100_000}e-100000": 12,
        "0e-999999999": 0,
        "-.0": 0,
    }
    valid |= {"1200e-2": 12, ".05e2": 5, "-9223372036854775808.0": -(2**63)}
    invalid = [
        "12.00000000000000000001",
        f"11.{'9' * 50}",
        "1e-999999999",
        "1201e-2",
        ".",
        "",
        "-",
    ]
    assert_parses(parse_integer("text"), valid, [*invalid, "9223372036854775808.0"])


def test_blank_to_null_matches_only_empty_string_and_exact_na():
    assert_parses(
        blank_to_null("text"), {"na": "na", " ": " ", "NA ": "NA "}, ["", "NA", None]
    )


def test_folding_normalises_case_and_accents_but_preserves_whitespace():
    expected = {
        "Doña Ana": "dona ana",
        "DOÑA  ": "dona  ",
        "ÉÖỆ": "eoe",
        "ΟΔΌΣ": "οδοσ",
        "電": "電",
    }
    assert_parses(fold_case_and_accents("text"), expected, [None])


def test_folding_removes_strokes_and_expands_ligatures():
    expected = {
        "Søren": "soren",
        "Łódź": "lodz",
        "Straße": "strasse",
        "STRASSE": "strasse",
    }
    assert_parses(
        fold_case_and_accents("text"), expected | {"Cœur": "coeur", "ǼǾĐ": "aeod"}, []
    )


def test_match_text_propagates_nulls():
    pairs = make_df("a string, b string", [("Doña", "DONA"), ("a", "a "), (None, "a")])
    assert collect_in_order(pairs.select(match_text("a", "b"))) == [True, False, None]


def test_build_label_skips_blank_parts():
    df = make_df("a string, b string, c string", [(" x ", None, "z"), ("", "y", " ")])
    assert collect_in_order(df.select(build_label("a", "b", "c"))) == ["x / z", "y"]


def test_concat_distinct_deduplicates_sorts_and_returns_null_for_no_values():
    df = make_df(
        "k int, w string", [(1, "b"), (1, "B"), (1, "b"), (1, None), (2, None), (3, "")]
    )
    result = df.groupBy("k").agg(concat_distinct("w")).orderBy("k")
    assert collect_in_order(result) == [(1, "B, b"), (2, None), (3, "")]


def test_percentages_round_exactly():
    just_below_half = ("1224999999999999999.99", "10000000000000000000")
    pairs = [(49, 400), (-49, 400), (49, -400), (1, 0), (None, 5), just_below_half]
    df = make_df("part decimal(24,2), total decimal(24,2)", pairs)
    percentages = collect_in_order(df.select(percent_of("part", "total")))
    assert percentages == [12.3, -12.3, -12.3, None, None, 12.2]


def test_ratio_returns_null_for_zero_denominator():
    df = make_df("part int, total int", [(1, 4), (1, 0)])
    assert collect_in_order(df.select(ratio("part", "total"))) == [0.25, None]


def test_intervals_include_entire_end_month():
    interval = make_df("start_month date, end_month date", [("2020-11", "2021-01")])
    assert collect_in_order(
        interval.select(month_count("start_month", "end_month"))
    ) == [3]
    months = interval.select(explode_months("start_month", "end_month"))
    assert collect_in_order(months) == ["2020-11", "2020-12", "2021-01"]
    days = [date(2020, 10, 31), date(2021, 1, 31), date(2021, 2, 1)]
    assert collect_in_order(interval.select(*map(covers, days))) == [
        (False, True, False)
    ]
