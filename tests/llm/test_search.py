import math
import random

import pytest
from pyspark.errors import PythonException

from gridledger.llm import queries
from gridledger.llm.search import quantize, find_top_matches
from tests.llm.corpora import assert_matches_sql, table

SPARSE_VECTOR_SCHEMA = "id long, vector map<long, long>"


def search(query_rows, candidates, k: int, **options) -> list[tuple]:
    matches = find_top_matches(
        table(SPARSE_VECTOR_SCHEMA, query_rows),
        table(SPARSE_VECTOR_SCHEMA, candidates),
        k,
        **options,
    )
    return sorted(map(tuple, matches.collect()))


def brute_force_top_k(query_rows, candidates, k: int) -> list[tuple]:
    matches = []
    for query_id, query in query_rows:
        scores = sorted(
            (-sum(weight * vector.get(term, 0) for term, weight in query.items()), key)
            for key, vector in candidates
            if key != query_id
        )
        matches += [
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(scores[:k], 1)
        ]
    return sorted(matches)


@pytest.mark.parametrize(
    "terms, weight, block_size",
    [(6, 2, 1000), (6, 2, 17), (300, 3, 90), (12, 10**8, 90)],
)
def test_dense_sparse_tied_and_huge_vectors_match_brute_force(
    terms, weight, block_size
):
    rng = random.Random(terms)

    def make_vector() -> dict:
        sampled_terms = rng.sample(range(terms), rng.randint(0, 5))
        return {term * 10**10: rng.randint(-weight, weight) for term in sampled_terms}

    shared_vector = make_vector()
    candidates = [
        (key, make_vector() if key % 3 else shared_vector) for key in range(-50, 150)
    ]
    expected = brute_force_top_k(candidates[::4], candidates, 7)
    assert search(candidates[::4], candidates, 7, block_size=block_size) == expected


def test_ranks_negative_scores_when_fewer_than_k_candidates():
    rows = [
        (1, {0: 2}),
        (2, {0: -3}),
        (3, {}),
        (4, {0: None}),
        (None, {0: 9}),
        (5, None),
    ]
    assert search(rows[:1], rows, 20) == [(1, 1, 3, 0), (1, 2, 4, 0), (1, 3, 2, -6)]
    assert search(rows[:1], rows, 1, skip_own_id=False) == [(1, 1, 1, 4)]


def test_deduplicates_queries_but_not_candidates():
    assert search([(1, {0: 1})] * 2, [(2, {0: 5})] * 2, 5) == [
        (1, 1, 2, 5),
        (1, 2, 2, 5),
    ]


def test_either_table_may_be_empty():
    assert search([], [(1, {0: 1})], 3) == search([(1, {0: 1})], [], 3) == []


def test_ignores_columns_with_conflicting_names():
    df = table(
        f"{SPARSE_VECTOR_SCHEMA}, score string, draw long",
        [(1, {0: 2}, "x", 0), (2, {0: 3}, "y", 0)],
    )
    assert sorted(find_top_matches(df, df, 1).collect()) == [(1, 1, 2, 6), (2, 1, 1, 6)]


def test_accepts_large_norm_vectors_if_top_scores_fit_in_64_bits():
    rows = [(1, {0: 64 * 5 * 10**7}), (2, {0: 31, 1: 5}), (3, {})]
    assert search(rows[:1], rows, 1) == [(1, 1, 2, 31 * 64 * 5 * 10**7)]
    cancelling_rows = [(2, {0: 2**40 + 3, 1: -(2**40)})]
    assert search([(1, {0: 2**40, 1: 2**40})], cancelling_rows, 1) == [
        (1, 1, 2, 3 * 2**40)
    ]


def test_score_overflow_fails_the_job():
    with pytest.raises(PythonException, match="64 bits"):
        search([(1, {0: 2**40})], [(2, {0: 2**40})], 1)


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors():
    vectors = [
        [0.5, 0.01, -0.01],
        [],
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf],
    ]
    df = table("id long, v array<float>", enumerate(vectors)).select(
        "id", quantize("v", 64)
    )
    assert [row[1] for row in sorted(df.collect())] == [{0: 32, 2: -1}, {}, *[None] * 5]


def test_nearest_vectors_matches_reference_sql(data_root):
    assert_matches_sql(queries.nearest_vectors, data_root / "sf0.01", "embeddings")
