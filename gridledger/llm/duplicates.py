"""Near-duplicate detection using b-bit MinHash, verified against the full shingle sets.

1. Documents with identical shingle sets are reduced to one representative.
2. Documents that share a band key form a bucket, whose smallest id is its anchor. Each document is
   verified against at most two anchors, which connects even huge duplicate groups in linear time.
3. Hot buckets, such as those from templated pages, are pruned of documents that have too many
   unique shingles to match anything. Pruning is exact and also takes linear time.
4. Documents that co-occur in many buckets are pooled into one, so they are compared only once.
5. Buckets that still span several components are searched exhaustively so that no edge is missed.
   Sketches are compared across components, tile by tile, and every candidate is verified.

Text is shuffled only if both the MinHash estimate and the more precise parity sketch allow a match.
Candidate pairs are never materialized. Instead, documents with the same neighbours are grouped into
cells of bounded size. Each verification batch (``trial``) holds the texts of at most two cells and
emits only a spanning forest.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.frames import (
    LOTS_PER_PARTITION,
    broadcast_if_small,
    join_salted,
    restore_input_columns,
    nest_input_columns,
)
from gridledger.llm.minhash import (
    SimilarityConfig,
    estimate_jaccard,
    estimate_pairwise_jaccard,
    hashed_shingles,
    symmetric_difference_lower_bounds,
    build_shingle_sets,
    sketch_texts,
)
from gridledger.llm.tasks import map_groups
from gridledger.operators.components import connected_components
from gridledger.operators.groups import join_group_values, keep_first_per_group
from gridledger.scratch import materialize, materialize_all, scratch_scope
from gridledger.session import run_concurrently

# Maximum number of signatures along one side of a tile.
TILE_SIDE = 512
# Above this many tiles per side, tiling a bucket costs more than counting its shingles.
HOT_BUCKET_TILES = 8
# Target shingles per cell, including duplicates, which also bounds the cell's text size.
SHINGLES_PER_CELL = 250_000
# Target documents per cell. Anchor cells can be smaller, as only the anchor's text is replicated.
CROWD_CELL, ANCHOR_CELL = 256, 16
# Minimum rows per salt value when salting a bucket or a duplicate group.
ROWS_PER_SALT = 64

_SKETCH_COLUMNS = ["id", "words", "size", "signature", "parity"]


def find_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    tile_side: int = TILE_SIDE,
    cell_shingles: int = SHINGLES_PER_CELL,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each row of ``docs (doc_id, text)``.

    ``component_id`` is the smallest id in the connected component, and that document is kept. There
    are no false positives, and a match right at the threshold is missed less than once in 100,000.

    A text shorter than the shingle size forms a single shingle. A null or wordless text has no
    shingles and matches nothing. Long texts are not truncated. Rows that share an id are treated as
    one document, which can match through any of their texts. Rows with a null id are dropped. Empty
    input gives empty output, and other columns are ignored.
    """
    texts = docs.selectExpr("bigint(doc_id) AS id", "text").filter("id IS NOT NULL")
    with scratch_scope(docs.sparkSession) as keep_result:
        sketches = materialize(sketch_texts(texts, likeness))
        labels = _find_duplicate_components(
            sketches.filter("size > 0"), texts, likeness, tile_side, cell_shingles
        )
        anchored_labels = _with_anchors(
            labels.withColumnRenamed("node", "id"), "component"
        )
        return keep_result(
            sketches.join(anchored_labels, "id", "left").selectExpr(
                "id AS doc_id",
                "size AS n_shingles",
                "coalesce(anchor, id) AS component_id",
                "coalesce(anchor, id) = id AS kept",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all their columns.

    Rows that share an id are deduplicated to one with the smallest text. Rows with a null id are
    all kept.
    """
    flagged_ids = (
        find_near_duplicates(docs, likeness)
        .groupBy(F.col("doc_id").alias("id"), "kept")
        .count()
        .filter("NOT kept OR count > 1")
    )
    duplicate_ids = materialize(flagged_ids.select("id", "kept"))
    nested = nest_input_columns(docs, id=F.col("doc_id"))
    deduped = nested.join(broadcast_if_small(duplicate_ids), "id", "anti")
    repeated_ids = duplicate_ids.filter("kept")
    if not repeated_ids.isEmpty():
        repeated_rows = nested.join(broadcast_if_small(repeated_ids), "id", "semi")
        deduped = deduped.unionByName(
            keep_first_per_group(repeated_rows, ["id"], ["row.text", "to_json(row)"])
        )
    return restore_input_columns(deduped)


def _find_duplicate_components(
    sketches: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
    tile_side: int,
    cell_shingles: int,
) -> DataFrame:
    """Return ``(node, component)`` for every document that has a near-duplicate."""
    banded = sketches.select("id", "digest", "bands")
    representatives, exact_duplicates = run_concurrently(
        sketches.sparkSession,
        lambda: materialize(keep_first_per_group(banded, ["digest"], ["id"])),
        lambda: materialize(_with_anchors(sketches.select("id", "digest"), "digest")),
    )
    band_keys = representatives.selectExpr("id", "explode(bands) AS bucket")
    members = materialize(_with_anchors(band_keys, "bucket"))
    candidate_ids = broadcast_if_small(materialize(members.select("id").distinct()))
    signatures, texts = materialize_all(
        sketches.select(*_SKETCH_COLUMNS).join(candidate_ids, "id", "semi").distinct(),
        texts.join(candidate_ids, "id", "semi").distinct(),
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        tile_sketches = tiles.select(
            "tile", "across", "down", "side", "component", "cell", *_SKETCH_COLUMNS
        )
        candidate_fn = partial(_generate_candidates, likeness)
        candidates = map_groups(
            tile_sketches, candidate_fn, "trial long, id long, component long"
        )
        candidate_texts = (
            candidates.distinct().join(texts, "id").select("trial", "component", "text")
        )
        return map_groups(
            candidate_texts,
            partial(_find_spanning_edges, likeness),
            "node long, other long",
        )

    anchored = _select_candidate_anchors(members, signatures, likeness)
    tiles = _build_anchor_tiles(
        _assign_cells(anchored, ["anchor"], cell_shingles, ANCHOR_CELL), signatures
    )
    labels = connected_components(
        find_edges(tiles).union(exact_duplicates.select("id", "anchor"))
    )

    labelled = members.join(
        labels.withColumnRenamed("node", "id"), "id", "left"
    ).selectExpr(
        "bucket",
        "id",
        "anchor",
        "nvl(component, id) AS component",
        "nvl(component, id) AS side",
    )
    unresolved = _merge_buckets_by_anchor(
        _prune_hot_buckets(
            _get_unresolved_members(labelled), signatures, texts, likeness, tile_side
        )
    )
    # Assign each document to the largest group it shares a bucket with, as a member or a neighbour.
    assignments = (
        unresolved.groupBy("id", "component")
        .agg(F.expr("max_by(largest, struct(inside, largest)) AS crowd"))
        .join(signatures, "id")
        .selectExpr("*", "component != crowd AS fringe")
    )
    cell_sketches = _assign_cells(
        assignments, ["crowd", "fringe"], cell_shingles, CROWD_CELL
    )
    merge_edges = materialize(
        find_edges(
            _tiles(unresolved, cell_sketches, _choose_tile_size(unresolved, tile_side))
        )
    )
    return (
        labels
        if merge_edges.isEmpty()
        else _merge_components(labels, connected_components(merge_edges))
    )


def _with_anchors(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is shared by several documents, adding the min id as ``anchor``."""
    key_stats = df.groupBy(key).agg(
        *map(F.expr, ["min(id) anchor", "max(id) last", "count(*) count"])
    )
    shared_keys = materialize(key_stats.filter("anchor < last"))
    return join_salted(
        df,
        shared_keys.select(key, "anchor"),
        key,
        shared_keys,
        F.col("id"),
        ROWS_PER_SALT,
    )


def _select_candidate_anchors(
    members: DataFrame, signatures: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return ``(id, words, anchor)`` for each id's smallest and most similar candidate anchors."""
    return (
        members.filter("id != anchor")
        .select("id", "anchor")
        .distinct()
        .join(signatures, "id")
        .join(signatures.selectExpr("id AS anchor", "signature AS other"), "anchor")
        .withColumn("estimate", estimate_jaccard("signature", "other"))
        .filter(F.col("estimate") >= likeness.least_estimate)
        .groupBy("id", "words")
        .agg(
            F.expr(
                "array(min(anchor), max_by(anchor, struct(estimate, ~anchor))) AS anchors"
            )
        )
        .selectExpr("id", "words", "explode(array_distinct(anchors)) AS anchor")
    )


def _assign_cells(
    df: DataFrame, keys: Sequence[str], cell_shingles: int, documents: int
) -> DataFrame:
    """Add a ``cell`` column that splits each group based on its row count and total ``words``."""
    df = materialize(df)
    num_cells = F.expr(
        f"ceil(greatest(sum(words) / {cell_shingles:d}, count(*) / {documents:d})) AS cells"
    )
    cell = F.xxhash64(*keys, F.expr("pmod(xxhash64(id), cells)"))
    return join_group_values(df, df.groupBy(*keys).agg(num_cells), keys).withColumn(
        "cell", cell
    )


def _build_anchor_tiles(anchored: DataFrame, signatures: DataFrame) -> DataFrame:
    """Build one tile per cell, pairing its documents with their anchor but not with each other."""
    return (
        anchored.selectExpr("cell", "stack(2, anchor, true, id, false) AS (id, across)")
        .distinct()
        .selectExpr(
            "*", "cell AS tile", "NOT across AS down", "id AS side", "id AS component"
        )
        .join(signatures, "id")
    )


def _get_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that have more than one ``side``.

    A side is a group whose members need no further comparison with each other. Each row also gets
    its bucket's ``largest`` side and the member counts ``inside`` and ``outside`` that side.
    """
    members = members.drop("largest", "inside", "outside")
    side_counts = members.groupBy("bucket", "side").count()
    buckets = side_counts.groupBy("bucket").agg(
        F.expr("max_by(side, count) AS largest"),
        F.expr("max(count) AS inside"),
        F.expr("sum(count) - max(count) AS outside"),
    )
    buckets = materialize(buckets.filter("outside > 0"))
    sizes = buckets.selectExpr("bucket", "inside + outside AS count")
    return materialize(
        join_salted(members, buckets, "bucket", sizes, F.col("id"), ROWS_PER_SALT)
    )


def _merge_buckets_by_anchor(unsettled: DataFrame) -> DataFrame:
    """Pool documents with the same smallest anchor into one bucket if that reduces comparisons.

    Similar documents share many bands and would be compared once per band. A pool is searched
    exhaustively, so its members form a single side in their other buckets, most of which can then
    be skipped.
    """
    doc_stats = unsettled.groupBy("id", "component").agg(
        F.expr("xxhash64(min(anchor)) AS pool"),
        F.expr("sum(outside + if(side = largest, 0, inside)) AS meetings"),
    )
    saves_work = F.expr("sum(double(meetings)) >= pow(count(*), 2) AS saves")
    selected_pools = doc_stats.groupBy("pool").agg(saves_work).filter("saves")
    pooled_docs = materialize(
        join_group_values(doc_stats, selected_pools, ["pool"], "semi")
    )
    members = unsettled.join(pooled_docs.select("id", "pool"), "id", "left")
    return _get_unresolved_members(
        members.selectExpr(
            "bucket", "id", "component", "coalesce(pool, side) AS side"
        ).union(pooled_docs.select("pool", "id", "component", "component"))
    )


def _prune_hot_buckets(
    unsettled: DataFrame,
    sizes: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
    tile_side: int,
) -> DataFrame:
    """Drop the members of hot buckets that cannot match another component in those buckets.

    A document's overlap with any document in another component is bounded by the number of shingles
    that its own component shares with all the others.
    """
    is_hot = F.col("outside") > HOT_BUCKET_TILES * tile_side
    hot_members = unsettled.filter(is_hot)
    if hot_members.isEmpty():
        return unsettled
    hot_docs = materialize(hot_members.select("id", "component").distinct())
    shared_counts = materialize(
        _count_shared_shingles(texts.join(broadcast_if_small(hot_docs), "id"), likeness)
    )
    meets_threshold = f"100 * shared >= {likeness.percent:d} * size"
    candidates = join_group_values(
        hot_docs.join(sizes, "id"),
        shared_counts,
        ["component"],
        "semi",
        meets_threshold,
    )
    retained = hot_members.join(materialize(candidates.select("id")), "id", "semi")
    return _get_unresolved_members(unsettled.filter(~is_hot).unionByName(retained))


def _count_shared_shingles(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Count the distinct shingles of each ``component`` that are ``shared`` with another one."""
    shingle = F.explode(hashed_shingles("text", likeness.words)).alias("shingle")
    shingles = texts.select("component", shingle).distinct()
    frequencies = shingles.groupBy("shingle").agg(
        F.min("component").alias("sole"), F.count("*").alias("n")
    )
    return (
        shingles.selectExpr("component", "1 AS shared")
        .union(frequencies.filter("n = 1").selectExpr("sole", "-1"))
        .groupBy("component")
        .agg(F.sum("shared").alias("shared"))
    )


def _choose_tile_size(unsettled: DataFrame, max_side: int) -> int:
    """Choose a tile side length that gives every task several tiles, even with one hot bucket.

    Smaller tiles shuffle more copies of each sketch, so they are only used to avoid idle tasks.
    """
    num_comparisons = unsettled.agg(F.expr("sum(double(outside))")).first()[0] or 0
    num_tasks = int(unsettled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(
        max(
            int(math.sqrt(num_comparisons / num_tasks / LOTS_PER_PARTITION)),
            ROWS_PER_SALT,
        ),
        max_side,
    )


def _tiles(unsettled: DataFrame, described: DataFrame, side: int) -> DataFrame:
    """Split each bucket into tiles so that any two members of different sides share a tile.

    Members outside the bucket's largest side fill the first blocks. Members inside it fill the
    later blocks and need no comparison with each other, so they are only paired with the first.
    """
    outside_blocks = f"ceil(outside / {side:d})"
    inside_blocks = (
        f"ceil(inside / least({side:d}, greatest(outside, {ROWS_PER_SALT})))"
    )
    blocks = unsettled.selectExpr(
        "id",
        "bucket",
        "side",
        f"""if(side = largest, {outside_blocks} + pmod(xxhash64(id), {inside_blocks}),
            pmod(xxhash64(id), {outside_blocks})) AS block""",
        f"explode(sequence(0, {outside_blocks} + if(side = largest, 0, {inside_blocks}) - 1)) AS mate",
    )
    tiles = blocks.selectExpr(
        "id",
        "side",
        "xxhash64(bucket, least(block, mate), greatest(block, mate)) AS tile",
        "block <= mate AS across",
        "block >= mate AS down",
    )
    return tiles.join(described, "id")


def _merge_components(labels: DataFrame, merges: DataFrame) -> DataFrame:
    """Apply component ``merges`` to ``labels``, adding any previously unlabelled documents."""
    relabelled = labels.join(merges.toDF("component", "merged"), "component", "left")
    new_labels = merges.join(labels, "node", "anti")
    return materialize(
        new_labels.union(relabelled.select("node", F.coalesce("merged", "component")))
    )


def _generate_candidates(
    likeness: SimilarityConfig, *columns: Sequence
) -> Iterator[tuple]:
    """Assign both documents of each candidate pair in a tile to the batch for their two cells."""
    *array_columns, parities = columns
    across, down, sides, components, cells, ids, _, sizes, signatures = map(
        np.array, array_columns
    )
    left = np.flatnonzero(across)
    right = np.flatnonzero(down)
    min_sizes = np.minimum.outer(sizes[left], sizes[right])
    is_candidate = (
        (sides[left, None] != sides[right])
        & (components[left, None] != components[right])
        # Avoid emitting each pair twice when a block is compared with itself.
        & (~down[left, None] | (left[:, None] < right))
        & (
            100 * min_sizes
            >= likeness.percent * np.maximum.outer(sizes[left], sizes[right])
        )
        & (
            estimate_pairwise_jaccard(signatures[left], signatures[right])
            >= likeness.least_estimate
        )
    )
    pair_left, pair_right = (
        indices[positions]
        for indices, positions in zip((left, right), np.nonzero(is_candidate))
    )
    min_diffs = symmetric_difference_lower_bounds(parities, pair_left, pair_right)
    total_sizes = sizes[pair_left] + sizes[pair_right]
    is_candidate[is_candidate] = likeness.allows(min_diffs, total_sizes)
    for sources, targets, mask in (left, right, is_candidate), (
        right,
        left,
        is_candidate.T,
    ):
        for i in np.flatnonzero(mask.any(axis=1)):
            # The batch id is the wrapping sum of the two cell ids, so both sides get the same id.
            for batch_id in np.unique(
                cells[targets[mask[i]]] + cells[sources[i]]
            ).tolist():
                yield batch_id, ids[sources[i]], components[sources[i]]


def _find_spanning_edges(
    likeness: SimilarityConfig, components: Sequence[int], texts: Sequence[str]
) -> Iterator[tuple[int, int]]:
    """Compare exact shingle sets and yield an edge whenever two components are merged.

    One pivot text from the largest component is compared with all the others. After that, only
    texts still outside its component need the same comparison.
    """
    shingle_sets = build_shingle_sets(texts, likeness.words)
    labels = np.array(
        [
            component
            for component, shingles in zip(components, shingle_sets)
            if len(shingles)
        ]
    )
    shingle_sets = [shingles for shingles in shingle_sets if len(shingles)]
    sizes, shingle_sets = np.array(
        [len(shingles) for shingles in shingle_sets]
    ), _diff_against_majority(shingle_sets)
    flat_shingles = np.concatenate(shingle_sets)
    lengths = np.array([len(shingles) for shingles in shingle_sets])
    offsets = lengths.cumsum() - lengths
    in_current = np.zeros(flat_shingles.max() + 1, bool)
    _, first_indices, component_sizes = np.unique(
        labels, return_index=True, return_counts=True
    )
    pivot = first_indices[component_sizes.argmax()]
    for iteration, i in enumerate([pivot, *range(len(shingle_sets))]):
        if iteration and labels[i] == labels[pivot]:
            continue
        in_current[shingle_sets[i]] = True
        overlaps = np.add.reduceat(in_current[flat_shingles], offsets, dtype=int)
        in_current[shingle_sets[i]] = False
        is_match = likeness.allows(
            lengths[i] + lengths - 2 * overlaps, sizes[i] + sizes
        )
        matched_labels = np.unique(labels[is_match & (labels != labels[i])])
        yield from ((labels[i], label) for label in matched_labels)
        labels[np.isin(labels, matched_labels)] = labels[i]


def _diff_against_majority(shingle_sets: list[np.ndarray]) -> list[np.ndarray]:
    """Shrink the sets while preserving their pairwise symmetric differences.

    Each result holds the shingles on which the set differs from the majority, plus a shared
    sentinel so that no result is empty.
    """
    frequencies = np.bincount(np.concatenate(shingle_sets))
    majority = np.append(
        np.flatnonzero(2 * frequencies > len(shingle_sets)), len(frequencies)
    )
    return [
        np.setxor1d(shingles, majority, assume_unique=True) for shingles in shingle_sets
    ]
