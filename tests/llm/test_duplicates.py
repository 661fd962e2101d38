import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pyarrow.parquet
import pytest

from gridledger.llm import duplicates, queries
from gridledger.llm.duplicates import drop_near_duplicates, find_near_duplicates
from gridledger.llm.minhash import (
    SimilarityConfig,
    estimate_jaccard,
    estimate_pairwise_jaccard,
    symmetric_difference_lower_bounds,
    build_shingle_sets,
    sketch_texts,
)
from tests.llm.corpora import (
    TEXT_SCHEMA,
    assert_matches_sql,
    prose,
    table,
    texts,
    words,
)


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


def get_shingles(text: str, width: int) -> set:
    tokens = text.split()
    return {
        tuple(tokens[i : i + width]) for i in range(max(1, len(tokens) - width + 1))
    }


def brute_force_duplicates(values: list[str], config: SimilarityConfig) -> list[tuple]:
    shingle_sets = [get_shingles(text, config.words) for text in values]
    labels = list(range(len(values)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if 100 * len(left & right) >= config.percent * len(left | right):
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def make_near_duplicate_corpus() -> list[str]:
    """Generate near-threshold clusters, a chain of successive edits, and texts sharing a passage."""
    rng, values = random.Random(3), []

    def mutate(tokens: list[str], num_changes: int) -> list[str]:
        positions = rng.sample(range(len(tokens)), num_changes)
        return [
            f"x{rng.random()}" if i in positions else word
            for i, word in enumerate(tokens)
        ]

    for cluster, max_changes in enumerate([2, 6, 9]):
        values += [
            mutate(words(cluster, 100), rng.randint(0, max_changes)) for _ in range(70)
        ]
    values += [mutate(words("no centre", 100), 3) for _ in range(70)]
    revision = words("chain", 100)
    values += [revision := mutate(revision, 3) for _ in range(40)]
    values += [
        words("passage", 60) + words(n, rng.randint(3, 40), "north") for n in range(80)
    ]
    rng.shuffle(values)
    return [" ".join(tokens) for tokens in values]


def test_two_bit_minhash_gives_unbiased_jaccard_estimates():
    overlaps = [0, 100, 300, 400, 450]
    pairs = [(i * 1000, overlap) for i, overlap in enumerate(overlaps * 40)]
    values = [
        make_numbered_words(start + shift, start + shift + 450)
        for start, n in pairs
        for shift in (0, 450 - n)
    ]
    sketches_df = sketch_texts(
        texts(*values).withColumnRenamed("doc_id", "id"), SimilarityConfig(words=1)
    )
    signatures = np.array([row.signature for row in sorted(sketches_df.collect())])
    assert signatures[0].nbytes == 64
    estimates = estimate_pairwise_jaccard(signatures[::2], signatures[1::2]).diagonal()
    errors = estimates.reshape(40, -1) - [
        overlap / (900 - overlap) for overlap in overlaps
    ]
    assert abs(errors.mean(axis=0)).max() < 0.02 and errors.std(axis=0).max() < 0.055

    rows = zip(range(len(pairs)), signatures[::2].tolist(), signatures[1::2].tolist())
    estimates_df = table("n long, a array<long>, b array<long>", rows).select(
        "n", estimate_jaccard("a", "b")
    )
    assert [row[1] for row in sorted(estimates_df.collect())] == pytest.approx(
        estimates
    )


@pytest.mark.parametrize("width", [1, 2, 5])
def test_shingle_ids_preserve_set_sizes_and_overlaps(width):
    rng = random.Random(width)
    values = [" ".join(rng.choices(["a", "b", "ab"], k=1 + n % 12)) for n in range(60)]
    null_ids, *id_arrays, blank_ids = build_shingle_sets([None, *values, " "], width)
    sets = [
        (ids.tolist(), get_shingles(text, width))
        for ids, text in zip(id_arrays, values, strict=True)
    ]
    assert len(null_ids) == len(blank_ids) == 0
    assert all(len(ids) == len(shingles) for ids, shingles in sets)
    for (ids, shingles), (other_ids, other_shingles) in combinations(sets, 2):
        assert len({*ids} & {*other_ids}) == len(shingles & other_shingles)


@pytest.mark.parametrize(
    "likeness, sizes",
    [
        (SimilarityConfig(2), {}),
        (SimilarityConfig(2), {"tile_side": 8, "cell_shingles": 1500}),
        (SimilarityConfig(5, 60), {}),
    ],
)
def test_components_match_brute_force_for_large_buckets(likeness, sizes):
    values = make_near_duplicate_corpus()
    result_df = find_near_duplicates(texts(*values), likeness, **sizes)
    assert sorted(result_df.collect()) == brute_force_duplicates(values, likeness)


def test_templated_pages_are_compared_only_if_they_have_little_unique_text(monkeypatch):
    def make_page(page_id: int, unique_words: int) -> str:
        return f"{make_numbered_words(0, 81)} {make_numbered_words(1000 * page_id, 1000 * page_id + unique_words)}"

    # The last page is the bare template. The two before it just meet and just miss the threshold.
    values = [make_page(n, 22 + n % 30) for n in range(1, 401)]
    values += [make_page(401, 20), make_page(402, 21), make_page(403, 0)]
    original_tiles = duplicates._tiles
    tiled_ids = set()

    def spy_tiles(unresolved_df, sketches_df, tile_size):
        tiled_ids.update(row.id for row in unresolved_df.collect())
        return original_tiles(unresolved_df, sketches_df, tile_size)

    monkeypatch.setattr(duplicates, "_tiles", spy_tiles)
    actual = sorted(
        find_near_duplicates(texts(*values), SimilarityConfig(2), tile_side=1).collect()
    )
    assert actual == brute_force_duplicates(values, SimilarityConfig(2))
    assert [row.component_id for row in actual[-3:]] == [400, 401, 400]
    assert {400, 402} <= tiled_ids and len(tiled_ids) < len(values) / 5


def test_parity_sketches_of_any_length_never_overestimate_symmetric_difference():
    values = [
        make_numbered_words(start, stop)
        for start in (0, 9, 30)
        for stop in (40, 250, 265, 300, 1100)
    ]
    sketches_df = sketch_texts(
        texts(*values).withColumnRenamed("doc_id", "id"), SimilarityConfig(words=1)
    )
    left, right = np.triu_indices(len(values))
    bounds = symmetric_difference_lower_bounds(
        [row.parity for row in sorted(sketches_df.collect())], left, right
    )
    for a, b, bound in zip(left, right, bounds):
        set_a = get_shingles(values[a], 1)
        set_b = get_shingles(values[b], 1)
        assert bound <= len(set_a ^ set_b)
        assert bound >= 0.7 * len(set_a ^ set_b) or len(set_a & set_b) < 0.7 * len(
            set_a | set_b
        )


def test_templated_forms_are_compared_once_and_only_similar_texts_are_shuffled(
    monkeypatch,
):
    rng = random.Random(8)
    answers = [rng.choices(range(30), k=50) for _ in range(300)]
    # Two forms just meet the similarity threshold when they share 17 of the 50 fields.
    answers += [answers[n][:n] + [-n] * (50 - n) for n in (15, 16, 17, 18)]
    values = [
        " ".join(
            f"w{i}" if i % 12 != 5 else f"f{i}v{fields[i // 12]}" for i in range(600)
        )
        for fields in answers
    ]
    original_map_groups = duplicates.map_groups
    row_counts = []

    def spy_map_groups(df, func, schema):
        row_counts.append((df.columns[0], df.count()))
        return original_map_groups(df, func, schema)

    monkeypatch.setattr(duplicates, "map_groups", spy_map_groups)
    actual = sorted(find_near_duplicates(texts(*values), SimilarityConfig(2)).collect())
    assert actual == brute_force_duplicates(values, SimilarityConfig(2))
    assert [row.component_id for row in actual[-4:]] == [300, 301, 17, 18]
    assert (
        sum(count for step, count in row_counts if step == "trial") < len(values) / 10
    )
    assert sum(count for step, count in row_counts if step == "tile") < 20 * len(values)


def test_tiling_spreads_single_bucket_across_tasks_and_covers_all_pairs(spark):
    bucket_df = spark.range(600).selectExpr(
        "id",
        "0L bucket",
        "if(id < 200, 0L, id) side",
        "0L largest",
        "200L inside",
        "400L outside",
    )
    tile_size = duplicates._choose_tile_size(bucket_df, duplicates.TILE_SIDE)
    across = defaultdict(list)
    down = defaultdict(list)
    for row in duplicates._tiles(
        bucket_df, bucket_df.select("id"), tile_size
    ).collect():
        across[row.tile] += [row.id] * row.across
        down[row.tile] += [row.id] * row.down
    covered_pairs = {
        tuple(sorted(pair))
        for tile in across
        for pair in product(across[tile], down[tile])
    }
    assert covered_pairs >= {
        (left, right) for left, right in combinations(range(600), 2) if right >= 200
    }
    assert len(across) >= 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    large_df = spark.range(100_000).selectExpr("4000L AS outside")
    assert (
        duplicates._choose_tile_size(large_df, duplicates.TILE_SIDE)
        == duplicates.TILE_SIDE
    )


def test_applies_exact_threshold_and_handles_edge_cases():
    long_text = prose(1, 150_000)
    expected = [
        (1, make_numbered_words(0, 101), 100, 1),
        (2, make_numbered_words(0, 81), 80, 1),
        (3, make_numbered_words(200, 301), 100, 3),
        (4, make_numbered_words(200, 280), 79, 4),
        (5, None, 0, 5),
        (6, "", 0, 6),
        (7, " \n", 0, 7),
        (8, "Word", 1, -9),
        (-9, " wORD\t", 1, -9),
        (10, "É", 1, 10),
        (11, "é", 1, 11),
        (12, "a b a b", 2, 12),
        (12, "a b a b", 2, 12),
        (13, "b\va\fb", 2, 12),
        (13, make_numbered_words(400, 501), 100, 12),
        (14, make_numbered_words(400, 500), 99, 12),
        (15, long_text, len(get_shingles(long_text.lower(), 2)), 15),
        (16, f"{long_text} more", len(get_shingles(long_text.lower(), 2)) + 1, 15),
        (
            17,
            long_text[:500_000],
            len(get_shingles(long_text[:500_000].lower(), 2)),
            17,
        ),
    ]
    rows = [
        (doc_id, text, "x", "y") for doc_id, text, *_ in [*expected, (None, "Word")]
    ]
    docs_df = table(f"{TEXT_SCHEMA}, id string, component_id string", rows)
    assert sorted(
        find_near_duplicates(docs_df, SimilarityConfig(words=2)).collect()
    ) == sorted(
        (doc_id, size, component_id, doc_id == component_id)
        for doc_id, _, size, component_id in expected
    )


def test_deduplication_keeps_one_row_per_component_with_all_columns():
    text, other_text = prose(1, 200), prose(2, 200)
    expected = [(1, text, "a"), (4, other_text, "d"), (5, None, "e"), (None, text, "f")]
    duplicate_rows = [
        (2, text, "b"),
        (3, f"{text} More.", "c"),
        (3, f"{text} More.", "c"),
        (4, other_text, "d"),
    ]
    deduplicated_df = drop_near_duplicates(
        table(f"{TEXT_SCHEMA}, kept string", duplicate_rows + expected)
    )
    assert sorted(deduplicated_df.collect(), key=lambda row: row.kept) == expected


def test_empty_input_returns_no_rows():
    assert drop_near_duplicates(texts()).isEmpty()


def test_query_matches_sql(data_root):
    assert_matches_sql(queries.near_duplicates, data_root / "sf0.01", "documents")


def compute_exact_components(
    docs: list[dict], config: SimilarityConfig
) -> dict[int, int]:
    """Map each document to its connected component using exact pairwise shingle overlaps."""
    inverted_index, sizes, components = defaultdict(list), {}, {}
    for doc in docs:
        doc_id, text = doc["doc_id"], (doc["text"] or "").encode().lower()
        shingles = set(map(hash, get_shingles(text, config.words) - {()}))
        sizes[doc_id], components[doc_id] = len(shingles), {doc_id}
        overlaps = Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        )
        for other_id, overlap in overlaps.items():
            if 100 * overlap >= config.percent * (
                len(shingles) + sizes[other_id] - overlap
            ):
                merged = components[doc_id] | components[other_id]
                components |= dict.fromkeys(merged, merged)
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return {doc_id: min(members) for doc_id, members in components.items()}


def test_five_word_shingles_find_all_components_in_sample_corpus(spark, data_root):
    path = str(data_root / "sf0.1" / "documents.parquet")
    expected = compute_exact_components(
        pyarrow.parquet.read_table(path).to_pylist(), SimilarityConfig()
    )
    assert (
        sum(doc_id != component_id for doc_id, component_id in expected.items()) > 500
    )
    result_df = find_near_duplicates(spark.read.parquet(path)).select(
        "doc_id", "component_id"
    )
    assert dict(result_df.collect()) == expected


def test_links_all_pairs_at_threshold_and_none_just_below():
    """Texts of 90 shingles have Jaccard similarity 80/100 at a 10-word shift and 79/101 at 11."""
    shifts = [10, 11] * 2000
    starts = [
        1000 * i + offset for i, shift in enumerate(shifts) for offset in (0, shift)
    ]
    result_df = find_near_duplicates(
        texts(*(make_numbered_words(start, start + 94) for start in starts))
    )
    dropped_df = result_df.filter("NOT kept").select("doc_id", "component_id")
    assert dict(dropped_df.collect()) == {
        doc_id + 1: doc_id for doc_id in range(0, len(starts), 4)
    }
