"""Exact top-k inner product search over sparse integer vectors, with term-at-a-time scoring.

Queries and candidates are partitioned into blocks of bounded size, and each pair of query block and
candidate block is processed in a task. The task builds an inverted index of its candidates,
accumulates each query term's weighted postings into dense score arrays, and selects each query's
top k with a partial sort. Spark merges the results. Nothing is broadcast, collected or pruned.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.operators.groups import top_per_group
from gridledger.scratch import materialize_all

# Queries scored per batch, sized so that their score arrays stay in the CPU cache.
QUERY_BATCH_SIZE = 32


def quantize(vector: Column | str, scale: float) -> Column:
    """Quantize a dense vector to a sparse map from index to ``floor(scale * x)``, dropping zeros.

    Returns null if the vector is null or has a null or non-finite component.
    """
    all_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    quantized = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    entries = F.transform(
        quantized, lambda x, index: F.struct(index.alias("term"), x.alias("x"))
    )
    return F.when(
        all_finite, F.map_from_entries(F.filter(entries, lambda entry: entry["x"] != 0))
    )


def find_top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    key: str = "id",
    vector: str = "vector",
    skip_own_id: bool = True,
    block_size: int = 8192,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id, rank, match_id, score``.

    Both inputs have an integer ``key`` and a ``vector`` that maps integer terms to integer weights.
    A missing or null weight is 0, so a candidate that shares no term with a query scores 0 and is
    still ranked. Ties are broken by the smaller id. Scores are exact: if a final score overflows
    64 bits, the job fails instead of wrapping around.

    Rows with a null id or vector are dropped. Duplicate candidates are kept and duplicate queries
    are deduplicated; different queries with the same id share one ranking. The result is empty if
    either input is empty. Other columns are ignored.
    """

    def select_valid_rows(table: DataFrame) -> DataFrame:
        typed_df = table.select(
            F.col(key).cast("long"), F.col(vector).cast("map<long, long>")
        )
        return typed_df.toDF("id", "vector").filter(
            "id IS NOT NULL AND vector IS NOT NULL"
        )

    valid_queries = select_valid_rows(queries).withColumn(
        "entries", F.sort_array(F.map_entries("vector"))
    )
    valid_queries, valid_candidates = materialize_all(
        *(
            table.select(
                "id",
                "vector",
                F.xxhash64(F.monotonically_increasing_id()).alias("draw"),
            )
            for table in (
                valid_queries.dropDuplicates(["id", "entries"]),
                select_valid_rows(candidates),
            )
        )
    )
    num_query_blocks, num_candidate_blocks = (
        max(1, math.ceil(table.count() / block_size))
        for table in (valid_queries, valid_candidates)
    )

    def group_by_block(table: DataFrame, query_block: str, candidate_block: str):
        block_exprs = [
            f"{query_block} AS query_block",
            f"{candidate_block} AS row_block",
        ]
        return table.selectExpr(*block_exprs, "id", "vector").groupBy(
            "query_block", "row_block"
        )

    block_matches = (
        group_by_block(
            valid_queries,
            f"pmod(draw, {num_query_blocks})",
            f"explode(sequence(0L, {num_candidate_blocks - 1}))",
        )
        .cogroup(
            group_by_block(
                valid_candidates,
                f"explode(sequence(0L, {num_query_blocks - 1}))",
                f"pmod(draw, {num_candidate_blocks})",
            )
        )
        .applyInArrow(
            lambda left, right: _search_tile(left, right, k, skip_own_id),
            "query_id long, match_id long, score long",
        )
    )
    top_matches = top_per_group(
        block_matches, ["query_id"], ["score DESC", "match_id"], k, "rank"
    )
    return top_matches.select("query_id", "rank", "match_id", "score")


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    matches = [np.empty((3, 0), np.int64)]
    if queries.num_rows and candidates.num_rows:
        candidates = candidates.sort_by("id")
        candidate_ids = candidates["id"].to_numpy()
        score_dtype = _choose_score_dtype(queries, candidates, skip_own_id)
        build_index = partial(_build_inverted_index, score_dtype)
        excluded_score = np.iinfo(score_dtype).min
        index = build_index(candidates)
        for start in range(0, queries.num_rows, QUERY_BATCH_SIZE):
            batch = queries.slice(start, QUERY_BATCH_SIZE)
            query_ids = batch["id"].to_numpy()
            scores = np.zeros((len(query_ids), len(candidate_ids)), score_dtype)
            for term, (query_rows, weights) in build_index(batch).items():
                if term in index:
                    _accumulate_scores(scores, query_rows, weights, *index[term])
            if skip_own_id:
                scores[query_ids[:, None] == candidate_ids] = excluded_score
            query_idx, match_idx = np.nonzero(
                _top_k_mask(scores, k) & (scores != excluded_score)
            )
            matches.append(
                np.stack(
                    [
                        query_ids[query_idx],
                        candidate_ids[match_idx],
                        scores[query_idx, match_idx],
                    ]
                )
            )
    return pa.table(list(np.hstack(matches)), ["query_id", "match_id", "score"])


def _flatten_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, term and weight of every entry in a table's vectors."""
    vectors = table["vector"].combine_chunks()
    offsets = vectors.offsets.to_numpy()
    entry_slice = slice(offsets[0], offsets[-1])
    row_indices = np.repeat(np.arange(len(vectors)), np.diff(offsets))
    return (
        row_indices,
        vectors.keys[entry_slice].to_numpy(),
        vectors.items[entry_slice].fill_null(0).to_numpy(),
    )


def _choose_score_dtype(
    queries: pa.Table, candidates: pa.Table, skip_own_id: bool
) -> type:
    """Return the narrowest dtype that holds all scores. Partial sums may wrap if the total fits.

    A score is bounded by the product of its vectors' norms. Where that bound exceeds 64 bits, the
    exact score is computed to check for overflow.
    """
    query_norms, candidate_norms = map(_norm_upper_bounds, (queries, candidates))
    for query_idx in np.flatnonzero(query_norms * candidate_norms.max() >= 2**63):
        [query] = queries.slice(query_idx, 1).to_pylist()
        query_weights = {term: weight for term, weight in query["vector"] if weight}
        for row in candidates.filter(
            query_norms[query_idx] * candidate_norms >= 2**63
        ).to_pylist():
            score = sum(
                query_weights.get(term, 0) * (weight or 0)
                for term, weight in row["vector"]
            )
            if abs(score) >= 2**63 and not (skip_own_id and row["id"] == query["id"]):
                raise OverflowError(
                    f"The score of {query['id']} and {row['id']} exceeds 64 bits"
                )
    return np.int32 if query_norms.max() * candidate_norms.max() < 2**31 else np.int64


def _norm_upper_bounds(table: pa.Table) -> np.ndarray:
    """Return each vector's L2 norm, with a safety margin for floating-point error."""
    row_indices, _, weights = _flatten_vectors(table)
    return 1.000001 * np.sqrt(
        np.bincount(row_indices, weights.astype(float) ** 2, table.num_rows)
    )


def _build_inverted_index(
    weight_type: type, table: pa.Table
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each term to its posting list of row indices and weights."""
    row_indices, terms, weights = _flatten_vectors(table)
    order = np.argsort(terms, kind="stable")
    unique_terms, starts = np.unique(terms[order], return_index=True)
    columns = row_indices[order], weights[order].astype(weight_type)
    return dict(
        zip(
            unique_terms.tolist(),
            zip(*(np.split(column, starts[1:]) for column in columns)),
        )
    )


def _accumulate_scores(
    scores, query_rows, query_weights, candidate_rows, candidate_weights
) -> None:
    """Add one term's weighted postings to the scores of the queries that contain it."""
    if len(candidate_rows) * 8 < scores.shape[1]:
        scores[np.ix_(query_rows, candidate_rows)] += np.outer(
            query_weights, candidate_weights
        )
    else:
        # Scatter a long posting list into a dense vector once, then add it to whole score rows.
        dense_weights = np.zeros(scores.shape[1], scores.dtype)
        dense_weights[candidate_rows] = candidate_weights
        scores[query_rows] += np.outer(query_weights, dense_weights)


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest scores per row, breaking ties by lowest column index."""
    k = min(k, scores.shape[1])
    kth_score = np.partition(scores, -k)[:, [-k]]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    return is_above | is_tied & (
        is_tied.cumsum(axis=1) <= k - is_above.sum(axis=1, keepdims=True)
    )
