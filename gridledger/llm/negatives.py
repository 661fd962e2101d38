"""Hard negative mining for contrastive training: rows of other labels that score near a positive.

Anchors and candidates are partitioned into blocks of bounded size, and each pair of anchor block
and candidate block is processed in a task. The task runs a tiled matrix multiplication and keeps a
small top-k heap of candidates for each of an anchor's score windows. Spark merges the heaps.

The first pass fills one heap per anchor with its positives, whose scores define the windows for the
second pass. Blocks are assigned by id hash, so a frequent label or vector causes no skew. Nothing
is broadcast, collected or pruned.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.strassen import inner_products
from gridledger.operators.groups import keep_first_per_group, top_per_group
from gridledger.scratch import materialize, observe_metrics

# Anchors and candidates per matrix multiplication, sized so that the scores fit in the CPU cache.
TILE_ANCHORS, TILE_CANDIDATES = 128, 2048
# Approximate limit on vector components per block (32 MB), so wider vectors mean fewer rows.
BLOCK_COMPONENTS = 1 << 22

_INPUT_COLUMNS = ["id", "label", "vector"]
_MATCH_COLUMNS = ["anchor_id", "positive_id", "positive_score", "match_id", "score"]
_UNBOUNDED_SCORE_WINDOW = f"""array(struct(0L AS positive_id, 0L AS positive_score,
    {-(2**63)}L AS low, {2**63 - 1}L AS high)) AS windows"""


class _SearchConfig(NamedTuple):
    """Number of matches to keep per window, and whether their label must match or differ."""

    size: int
    same_label: bool


def quantize_dense(vector: Column | str, scale: float) -> Column:
    """Quantize each component to ``floor(scale * x)``; return null if any is null or non-finite."""
    all_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window_percent: tuple[int, int] = (30, 90),
    block_size: int = 8192,
) -> DataFrame:
    """Mine training triplets from ``df (id, label, vector)``, with integer ids and components.

    A row's score is its inner product with the anchor. An anchor's ``positives`` are the
    top-scoring other rows with the same label. For each positive, the ``negatives`` are the
    top-scoring rows with a different label whose score is within ``window_percent`` of the
    positive's, inclusive. If fewer rows qualify, all are returned. The output columns are
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Ties are broken by the smaller id. Scores are exact: a 64-bit overflow fails the job. Shorter
    vectors are zero-padded, so an empty vector scores 0. Rows with a null id, label, vector or
    component are dropped. Rows are deduplicated by id, keeping the first by label and vector. The
    result is empty if there are no anchors. Other columns are ignored.
    """
    valid_df = df.select(
        F.col("id").cast("long"),
        "label",
        F.col("vector").cast("array<long>"),
        is_anchor.alias("is_anchor"),
    ).filter(
        "id IS NOT NULL AND label IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    deduped_df = keep_first_per_group(
        valid_df, ["id"], ["label", "vector", "is_anchor DESC"]
    )
    candidates, num_candidate_blocks = _materialize_and_count_blocks(
        deduped_df, block_size
    )
    anchors, num_anchor_blocks = _materialize_and_count_blocks(
        candidates.filter("is_anchor"), block_size
    )
    blocks = [num_anchor_blocks, num_candidate_blocks]
    top_positives = _search_windows(
        anchors.selectExpr("*", _UNBOUNDED_SCORE_WINDOW),
        candidates,
        blocks,
        _SearchConfig(positives, True),
    )
    anchors_with_windows = anchors.join(
        materialize(_build_score_windows(top_positives, *window_percent)), "id"
    )
    return _search_windows(
        anchors_with_windows, candidates, blocks, _SearchConfig(negatives, False)
    ).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "match_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _materialize_and_count_blocks(
    df: DataFrame, block_size: int
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with the number of blocks its rows and components need."""
    component_blocks_expr = f"sum(size(vector)) / {BLOCK_COMPONENTS}"
    num_blocks_expr = (
        f"ceil(greatest(1, count(*) / {block_size:d}, {component_blocks_expr}))"
    )
    observed_df, get_metrics = observe_metrics(df, blocks=num_blocks_expr)
    return materialize(observed_df), get_metrics().get("blocks", 1)


def _build_score_windows(
    positives: DataFrame, min_percent: int, max_percent: int
) -> DataFrame:
    """Compute the integer score bounds for each positive's negatives, grouped by anchor."""
    low, high = (
        f"CAST(score AS decimal(19)) * {percent:d} / 100"
        for percent in (min_percent, max_percent)
    )
    window = f"""struct(match_id AS positive_id, score AS positive_score,
        bigint(ceil({low})) AS low, bigint(floor({high})) AS high)"""
    anchors = positives.groupBy(F.col("anchor_id").alias("id"))
    return anchors.agg(F.expr(f"collect_list({window}) AS windows"))


def _search_windows(
    anchors: DataFrame, candidates: DataFrame, blocks: list[int], config: _SearchConfig
) -> DataFrame:
    """Return the top candidates in each of the anchors' ``windows``, with their ``rank``."""
    hash_exprs = [f"pmod(xxhash64(id), {count})" for count in blocks]
    replicate_exprs = [f"explode(sequence(0L, {count - 1}))" for count in blocks]

    def group_by_block(
        df: DataFrame, anchor_block: str, candidate_block: str, *extra_columns: str
    ):
        columns = [
            f"{anchor_block} AS across",
            f"{candidate_block} AS down",
            *_INPUT_COLUMNS,
            *extra_columns,
        ]
        return df.selectExpr(*columns).groupBy("across", "down")

    block_matches = (
        group_by_block(anchors, hash_exprs[0], replicate_exprs[1], "windows")
        .cogroup(group_by_block(candidates, replicate_exprs[0], hash_exprs[1]))
        .applyInArrow(
            lambda left, right: _search_block(left, right, config),
            ", ".join(f"{column} long" for column in _MATCH_COLUMNS),
        )
    )
    return top_per_group(
        block_matches,
        _MATCH_COLUMNS[:2],
        ["score DESC", "match_id"],
        config.size,
        "rank",
    )


def _search_block(
    anchors: pa.Table, candidates: pa.Table, config: _SearchConfig
) -> pa.Table:
    heaps = defaultdict(list)
    windows = anchors["windows"].to_pylist()
    for anchor, ids, scores in _iter_candidate_scores(
        anchors, candidates.sort_by("id"), config.same_label
    ):
        for window_index, window in enumerate(windows[anchor]):
            _update_heap(
                heaps[anchor, window_index],
                config.size,
                window["low"],
                window["high"],
                ids,
                scores,
            )
    anchor_ids = anchors["id"].to_pylist()
    matches = []
    for (anchor, window_index), heap in heaps.items():
        row_prefix = [
            anchor_ids[anchor],
            *map(windows[anchor][window_index].get, _MATCH_COLUMNS[1:3]),
        ]
        matches += [(*row_prefix, -negated_id, score) for score, negated_id in heap]
    return pa.table(
        list(np.array(matches, np.int64).reshape(-1, len(_MATCH_COLUMNS)).T),
        _MATCH_COLUMNS,
    )


def _update_heap(
    heap: list, size: int, low: int, high: int, ids: np.ndarray, scores: np.ndarray
) -> None:
    """Update a bounded min-heap of ``(score, -id)`` with the top scores in ``[low, high]``."""
    min_score = heap[0][0] if heap and len(heap) == size else low
    eligible = np.flatnonzero((scores >= min_score) & (scores <= high))
    if len(eligible) > size:
        eligible = eligible[np.argsort(~scores[eligible], kind="stable")[:size]]
    for score, candidate_id in zip(scores[eligible].tolist(), ids[eligible].tolist()):
        (heapq.heappush if len(heap) < size else heapq.heappushpop)(
            heap, (score, -candidate_id)
        )


def _iter_candidate_scores(
    anchors: pa.Table, candidates: pa.Table, same_label: bool
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each anchor's row index with the ids and scores of its eligible candidates, by tile."""
    if not anchors.num_rows or not candidates.num_rows:
        return
    combined = pa.concat_tables(
        table.select(_INPUT_COLUMNS) for table in (anchors, candidates)
    )
    ids = combined["id"].to_numpy()
    vectors = _pad_vectors(combined["vector"].combine_chunks())
    labels = combined["label"].combine_chunks().dictionary_encode().indices.to_numpy()
    norms = np.linalg.norm(vectors, axis=1) * (1 + 1e-9)
    group_keys, exclusion_keys = (
        (labels, ids) if same_label else (np.zeros_like(labels), labels)
    )
    for anchor_rows, candidate_rows in _tiles(group_keys, anchors.num_rows):
        for anchor, scores in zip(
            anchor_rows, inner_products(vectors[anchor_rows], vectors[candidate_rows])
        ):
            is_eligible = exclusion_keys[candidate_rows] != exclusion_keys[anchor]
            rows = candidate_rows[is_eligible]
            for row in rows[norms[rows] * norms[anchor] >= 2**63]:
                exact_score = vectors[anchor].astype(object) @ vectors[row].astype(
                    object
                )
                if not -(2**63) <= exact_score < 2**63:
                    raise OverflowError(
                        f"A score of anchor {ids[anchor]} exceeds 64 bits"
                    )
            yield anchor, ids[rows], scores[is_eligible]


def _pad_vectors(vectors: pa.ListArray) -> np.ndarray:
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max()), np.int64)
    matrix[np.arange(sizes.max()) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _tiles(
    group_keys: np.ndarray, num_anchors: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield tiles of anchor and candidate row indices per group. Anchor rows must come first."""
    for group_key in np.unique(group_keys[:num_anchors]):
        rows = np.flatnonzero(group_keys == group_key)
        sides = (rows[rows < num_anchors], TILE_ANCHORS), (
            rows[rows >= num_anchors],
            TILE_CANDIDATES,
        )
        yield from product(
            *(
                np.split(side, range(tile_size, len(side), tile_size))
                for side, tile_size in sides
            )
        )
