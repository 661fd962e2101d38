import math
import random

import numpy as np
import pyarrow.parquet
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from gridledger.llm import negatives, queries
from gridledger.llm.negatives import mine_hard_negatives, quantize_dense
from gridledger.llm.strassen import inner_products
from tests.llm.corpora import table

LABELLED_VECTOR_SCHEMA = "id long, label string, vector array<long>"


def brute_force_triples(
    rows: list[tuple],
    anchor_modulus: int,
    num_positives: int = 5,
    num_negatives: int = 10,
) -> list[tuple]:
    triples = []
    for anchor_id, anchor_label, vector in (
        row for row in rows if row[0] % anchor_modulus == 0
    ):
        scored = [
            (sum(x * y for x, y in zip(vector, v)), vec_id, label)
            for vec_id, label, v in rows
        ]
        scored.sort(key=lambda entry: (-entry[0], entry[1]))
        positives = [
            (score, vec_id)
            for score, vec_id, label in scored
            if label == anchor_label and vec_id != anchor_id
        ]
        for pos_score, pos_id in positives[:num_positives]:
            hard_negatives = [
                e
                for e in scored
                if e[2] != anchor_label
                and 30 * pos_score <= 100 * e[0] <= 90 * pos_score
            ]
            ranked = enumerate(hard_negatives[:num_negatives], 1)
            triples += [
                (anchor_id, pos_id, rank, neg_id, pos_score, score)
                for rank, (score, neg_id, _) in ranked
            ]
    return sorted(triples)


def mine_triples(rows: list[tuple], anchor_modulus: int, **kwargs) -> list[tuple]:
    triples_df = mine_hard_negatives(
        table(LABELLED_VECTOR_SCHEMA, rows), col("id") % anchor_modulus == 0, **kwargs
    )
    return sorted(triples_df.collect())


@pytest.mark.parametrize(
    "shape", [(1, 1, 1), (2, 2, 2), (7, 5, 3), (33, 18, 67), (4, 0, 3)]
)
@pytest.mark.parametrize("leaf_side", [1, 4])
@pytest.mark.parametrize("bits", [8, 63])
def test_strassen_matches_naive_product_even_with_integer_overflow(
    shape, leaf_side, bits
):
    rng = np.random.default_rng(bits)
    left, right = (rng.integers(-(2**bits), 2**bits, (n, shape[1])) for n in shape[::2])
    exact = left.astype(object) @ right.astype(object).T
    wrapped = (exact + 2**63) % 2**64 - 2**63
    assert inner_products(left, right, leaf_side).tolist() == wrapped.tolist()


@pytest.mark.parametrize(("dimensions", "block_size"), [(2, 70), (37, 8192), (37, 150)])
def test_merged_heaps_match_brute_force_with_ties_and_heavily_duplicated_vector(
    dimensions, block_size, monkeypatch
):
    monkeypatch.setattr(negatives, "TILE_ANCHORS", 35)
    monkeypatch.setattr(negatives, "TILE_CANDIDATES", 45)
    rng = random.Random(dimensions)
    vectors = [rng.choices(range(-2, 4), k=dimensions) for _ in range(200)]
    vectors += vectors[:1] * 100
    vec_ids = rng.sample(range(-500, 500), len(vectors))
    rows = [
        (vec_id, rng.choice("aaabbc"), vector)
        for vec_id, vector in zip(vec_ids, vectors)
    ]
    expected = brute_force_triples(rows, 3, 3, 4)
    assert len(expected) > 500
    assert (
        mine_triples(rows, 3, positives=3, negatives=4, block_size=block_size)
        == expected
    )


def test_score_window_is_inclusive_and_empty_when_positive_scores_below_zero():
    rows = [
        (0, "a", [1]),
        (1, "a", [100]),
        (2, "a", [0]),
        (3, "a", [-100]),
        (100, "sole", [1]),
    ]
    rows += [(n, "b", [x]) for n, x in enumerate([29, 30, 90, 91, 0, -50], 4)]
    assert mine_triples(rows, 100) == [
        (0, 1, 1, 6, 100, 90),
        (0, 1, 2, 5, 100, 30),
        (0, 2, 1, 8, 0, 0),
    ]


def test_handles_nulls_duplicate_ids_and_ragged_vectors():
    valid_rows = [
        (-(2**63), "a", [1, 1]),
        (1, "a", [10]),
        (3, "b", [2, 3, 50]),
        (2**63 - 1, "b", [5]),
    ]
    valid_rows += [(5, "a", []), (7, "b", [])]
    ignored_rows = [
        (None, "b", [5]),
        (9, None, [5]),
        (11, "b", None),
        (13, "b", [5, None]),
    ]
    ignored_rows += [valid_rows[0], valid_rows[1], (3, "c", [6])]
    df = table(
        f"{LABELLED_VECTOR_SCHEMA}, windows int, is_anchor int",
        [(*r, 0, 0) for r in valid_rows + ignored_rows],
    )
    assert sorted(
        mine_hard_negatives(df, col("id") % 2 == 0).collect()
    ) == brute_force_triples(valid_rows, 2)
    assert mine_triples([], 2) == mine_triples(valid_rows[1:], 2) == []


def test_raises_only_when_final_score_exceeds_64_bits():
    big = 2**40
    rows = [(0, "a", [big, big]), (1, "a", [big + 10, -big]), (3, "b", [-big, big + 5])]
    assert mine_triples(rows, 2) == [(0, 1, 1, 3, 10 * big, 5 * big)]
    with pytest.raises(PythonException, match="exceeds 64 bits"):
        mine_triples([*rows, (5, "b", [big])], 2)


def test_quantization_rounds_down_and_returns_null_for_non_finite_vectors():
    vectors = [[0.5, -0.001, 0.0], [], None, [1.0, None], [math.nan], [-math.inf]]
    actual = (
        table("v array<float>", zip(vectors)).select(quantize_dense("v", 256)).collect()
    )
    assert [row[0] for row in actual] == [[128, -1, 0], [], None, None, None, None]


def test_query_matches_brute_force_on_sample_embeddings(spark, data_root):
    embeddings = pyarrow.parquet.read_table(
        data_root / "sf0.1/embeddings.parquet"
    ).to_pylist()
    rows = [
        (row["vec_id"], row["label"], [math.floor(256 * x) for x in row["embedding"]])
        for row in embeddings
    ]
    triples_df = queries.sample_hard_negatives(
        queries.read_table(spark, data_root / "sf0.1", "embeddings")
    )
    assert sorted(triples_df.collect()) == brute_force_triples(rows, 100)


def test_wide_vectors_are_split_into_more_blocks_without_changing_triples(
    monkeypatch, count_rows
):
    rng = random.Random(5)
    rows = [
        (vec_id, rng.choice("ab"), rng.choices(range(-2, 4), k=200))
        for vec_id in range(120)
    ]
    results, shuffle_counts = [], []
    for components in 120 * 200, 10 * 200:
        monkeypatch.setattr(negatives, "BLOCK_COMPONENTS", components)
        shuffle_counts.append(
            count_rows(lambda: results.append(mine_triples(rows, 3)))["shuffled"]
        )
    assert results[0] == results[1] == brute_force_triples(rows, 3) != []
    assert shuffle_counts[1] > 1.2 * shuffle_counts[0]
