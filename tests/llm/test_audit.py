import random
from collections import Counter
from itertools import permutations

import pyarrow.parquet
import pytest
from pyspark.sql.functions import col

from gridledger.llm import queries
from gridledger.llm.audit import audit_filters, flag_duplicates
from tests.llm.corpora import assert_matches_sql, prose, table


def apply_in_every_order(rows: list[dict], names: str) -> list[tuple]:
    results = []
    for group in {row["cell"] or "" for row in rows}:
        group_rows, steps, shapley = (
            [row for row in rows if (row["cell"] or "") == group],
            [],
            Counter(),
        )
        for order in permutations(names):
            remaining = group_rows
            for step, name in enumerate(order, 1):
                removed, remaining = [r for r in remaining if r[name]], [
                    r for r in remaining if not r[name]
                ]
                failing = [row for row in group_rows if row[name]]
                exclusive = sum(
                    sum(bool(row[other]) for other in names) == 1 for row in failing
                )
                lost = sum(bool(row["part"]) for row in removed)
                counts = (
                    len(remaining),
                    len(removed),
                    len(failing) - len(removed),
                    exclusive,
                    lost,
                )
                steps.append((name, (group, "".join(order), step, *counts)))
                shapley[name] += len(removed)
        results += [(*row, shapley[name]) for name, row in steps]
    return sorted(results)


@pytest.mark.parametrize("names", ["A", "ABC", "ABCDE"])
def test_audit_matches_applying_filters_in_every_order(names):
    rng = random.Random(names)
    rows = [
        {
            "cell": rng.choice(["x", "x", "y", "", None]),
            "part": rng.choice([True, False, None]),
        }
        | {name: rng.choice([True, None, *[False] * n]) for n, name in enumerate(names)}
        for _ in range(300)
    ]
    rows.append(rows[0] | {"cell": "alone"})
    schema = ", ".join(
        ["cell string", *(f"{name} boolean" for name in ["part", *names])]
    )
    flags_df = table(schema, [row.values() for row in rows]).repartition(4)
    failure_conditions = {name: col(name) for name in names}
    audit_df = audit_filters(
        flags_df, failure_conditions, col("cell"), {"lost": col("part")}
    )
    assert sorted(audit_df.collect()) == apply_in_every_order(rows, names)


def test_audit_accepts_empty_input_but_requires_filters():
    empty_df = table("short boolean, lang string", [])
    assert audit_filters(empty_df, {"short": col("short")}, col("lang")).isEmpty()
    with pytest.raises(ValueError, match="1 to 8 filters"):
        audit_filters(empty_df, {}, col("lang"))


def test_flags_duplicate_only_if_matching_row_has_smaller_key():
    expected = [
        (1, "a", False),
        (1, "a", False),
        (2, "a", True),
        (2, "a", True),
        (2, "b", False),
    ]
    expected += [(None, "a", False), (3, None, False), (4, None, False)]
    df = table(
        "first long, row string, is_copy int", [(*row[:2], 7) for row in expected]
    )
    assert Counter(flag_duplicates(df, "first", "row").collect()) == Counter(expected)


def test_query_matches_sql_on_sample_data(data_root):
    data_dir = data_root / "sf0.01"
    assert_matches_sql(queries.filter_interactions, data_dir, "documents", "labels")


def test_query_matches_sql_on_thresholds_and_edge_cases(tmp_path):
    def make_text(num_words: int) -> str:
        return "\v".join(f"w{i}" for i in range(num_words))

    values = [
        None,
        "",
        " ",
        make_text(199),
        make_text(200),
        "a a A A",
        "a a a",
        "a a a",
    ]
    values += [
        "ABC" + "🙂" * 97,
        "ABC" + "É" * 96,
        *"#$%&*|",
        prose(1, 100_000),
        make_text(200),
    ]
    docs = [
        (n, text, [None, "", "xx", "yy"][n % 4], "mine")
        for n, text in enumerate(values)
    ]
    labels = [(0, 1, 1), (0, 1, 0), (1, None, 1), (3, 1, None), (17, 1, 1)]
    labels += [(99, 1, 1), (None, 1, 1)]
    tables = {
        "documents": (
            "doc_id long, text string, lang string, A string",
            docs + docs[3:5],
        ),
        "labels": ("doc_id long, quality int, toxic int", labels),
    }
    for name, content in tables.items():
        pyarrow.parquet.write_table(
            table(*content).toArrow(), tmp_path / f"{name}.parquet"
        )
    assert_matches_sql(queries.filter_interactions, tmp_path, "documents", "labels")
