"""Test the operators on hand-written edge cases and against plain Python on generated data."""

import math
import random
from collections import Counter
from itertools import combinations, groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridledger.operators import clashes, groups, intervals, merging, numbering, pivot
from gridledger.operators.components import connected_components
from gridledger.operators.nearest import EARTH_RADIUS_M, find_nearest_site
from gridledger.operators.runs import collapse_runs
from gridledger.operators.spelling import build_single_edit_edges
from tests.samples import make_df, rows

READINGS = [
    (1, 1, None),
    (1, 2, 5),
    (1, 3, 5),
    (1, 4, None),
    (None, 5, 2),
    (2, 6, None),
]


@pytest.fixture
def readings():
    return make_df("k int, t int, v int", READINGS).repartition(3)


def month(offset: int) -> str:
    return f"{2020 + offset // 12}-{offset % 12 + 1:02d}"


def reference_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def test_first_and_last_per_group_return_whole_rows(readings):
    duplicated_df = readings.union(readings)
    assert rows(groups.keep_first_per_group(duplicated_df, ["k"], ["t"]), "t v") == [
        (1, None),
        (5, 2),
        (6, None),
    ]
    assert rows(groups.keep_last_per_group(duplicated_df, ["k"], ["t"]), "t v") == [
        (4, None),
        (5, 2),
        (6, None),
    ]
    assert rows(groups.latest_non_null(duplicated_df, ["k"], "t", "v"), "t") == [3, 5]


def test_null_key_forms_its_own_group(readings):
    totals_df = groups.with_group_total(readings, ["k"], "v", "total")
    assert rows(totals_df, "t total") == [
        (1, 10),
        (2, 10),
        (3, 10),
        (4, 10),
        (5, 2),
        (6, None),
    ]
    assert rows(groups.keep_complete_groups(readings, ["k"], ["v"]), "t") == [5]
    propagated_df = groups.propagate_first_values(readings, ["k"], ["t"], ["v"])
    assert rows(propagated_df, "v") == [None] * 5 + [2]


def test_group_max_keeps_ties_and_drops_all_null_groups(readings):
    assert rows(groups.keep_group_max_rows(readings, ["k"], "v"), "t") == [2, 3, 5]


def test_update_matching_writes_nulls_and_does_not_insert():
    target_df = make_df("k int, v int, w int", [(1, 1, 1), (2, 2, 2)])
    updated_df = merging.update_matching(
        target_df, make_df("k int, v int", [(1, None), (3, 3)]), ["k"]
    )
    assert rows(updated_df) == [(1, None, 1, True), (2, 2, 2, False)]


def test_insert_skips_existing_keys_and_keeps_first_duplicate():
    incoming_df = make_df("k int, t int", [(1, 1), (2, 3), (2, 2)])
    assert rows(
        merging.find_rows_to_insert(make_df("k int", [[1]]), incoming_df, ["k"], ["t"])
    ) == [(2, 2)]


def reference_sequential_insert(existing, incoming):
    accepted = list(existing)
    for position, (key, name) in enumerate(incoming):
        if all(
            key != other_key and (name is None or name != other_name)
            for other_key, other_name in accepted
        ):
            accepted.append((key, name))
            yield position


def get_accepted_positions(existing, incoming, **options):
    candidates_df = make_df(
        "k int, name string, t int", [(*row, t) for t, row in enumerate(incoming)]
    )
    existing_df = make_df("k int, name string", existing)
    return rows(
        clashes.resolve_unique_conflicts(
            existing_df, candidates_df, ["k", "name"], ["t"], **options
        ),
        "t",
    )


def test_rejected_row_does_not_block_later_inserts():
    assert get_accepted_positions(
        [], [(1, "x"), (2, "x"), (2, "y"), (3, None), (4, None)]
    ) == [0, 2, 3, 4]


KEY_NAME_PAIRS = st.tuples(st.integers(0, 12), st.none() | st.sampled_from("abcdefgh"))


@given(
    st.lists(KEY_NAME_PAIRS, max_size=2),
    st.lists(KEY_NAME_PAIRS, min_size=20, max_size=40),
)
def test_conflict_resolution_on_two_unique_keys_matches_sequential_insert(
    existing, incoming
):
    expected = list(reference_sequential_insert(existing, incoming))
    assert get_accepted_positions(existing, incoming) == expected


def test_resolves_long_conflict_chain():
    chain = [((i + 1) // 2, f"name {i // 2}") for i in range(5_000)]
    assert get_accepted_positions([], chain) == list(range(0, 5_000, 2))


def test_resolves_conflict_chain_longer_than_per_pass_limit():
    chain = [((i + 1) // 2, f"name {i // 2}") for i in range(30_000)]
    assert get_accepted_positions([], chain, walked=11_001) == list(range(0, 30_000, 2))


def test_row_numbers_are_consecutive_per_group_across_partitions(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values = [(None if t % 10 == 0 else int(t % 3 > 0), t) for t in range(300)]
    numbered_df = numbering.number_rows(
        make_df("k int, t int", values), ["k"], ["t"], "n"
    )
    key_counts = Counter()
    expected = [(t, key_counts.update([k]) or key_counts[k]) for k, t in values]
    assert rows(numbered_df, "t n") == expected


def test_pagination_applies_offset_and_length_per_key(readings):
    page_df = numbering.paginate_per_key(readings, ["k"], ["t"], offset=1, length=2)
    assert rows(page_df, "t position") == [(2, 2), (3, 3)]


def test_surrogate_keys_continue_from_max_existing_id():
    new_df = make_df("t int", [[30], [10], [20]])
    keyed_df = numbering.assign_surrogate_keys(
        make_df("id bigint", [[2], [7]]), new_df, "id", ["t"]
    )
    assert rows(keyed_df) == [(10, 8), (20, 9), (30, 10)]


def test_lookup_assigns_next_ids_to_first_entry_of_each_new_key():
    existing_df = make_df("id bigint, key string", [[2, "a"], [7, "b"]])
    incoming_df = make_df(
        "t int, key string", [[30, "c"], [5, "a"], [10, "e"], [20, "d"], [25, "e"]]
    )
    new_df = numbering.build_new_lookup_entries(
        existing_df, incoming_df, ["key"], "id", ["t"]
    )
    assert rows(new_df) == [(10, "e", 8), (20, "d", 9), (30, "c", 10)]


@given(
    st.dictionaries(st.integers(0, 40), st.sampled_from([None, "OP", "SB"]), min_size=8)
)
def test_collapse_runs_matches_reference_implementation(statuses):
    snapshots = [
        (1, month(offset), status) for offset, status in sorted(statuses.items())
    ]
    runs = [
        list(run) for _, run in groupby(snapshots, key=lambda snapshot: snapshot[2])
    ]
    expected = [
        (n, run[0][2], run[0][1], run[-1][1], len(run)) for n, run in enumerate(runs, 1)
    ]
    result_df = collapse_runs(
        make_df("k int, report_month date, status string", snapshots), ["k"], ["status"]
    )
    assert rows(result_df, "run_no status start_month end_month snapshots") == expected


def test_collapse_runs_spans_years_and_keeps_first_value_of_duplicate_month():
    originals = [
        (1, month(offset), "OP", offset) for offset in range(5, 40) if offset != 17
    ]
    duplicates = [
        (1, month(20), "SB", 99),
        (1, month(30), None, 0),
        (1, month(30), None, 0),
    ]
    snapshots_df = make_df(
        "k int, report_month date, status string, t int", originals + duplicates
    )
    assert rows(
        collapse_runs(snapshots_df.repartition(3), ["k"], ["status"], ["t"])
    ) == [
        (1, 1, "OP", month(5), month(29), 24, False),
        (1, 2, None, month(30), month(30), 1, False),
        (1, 3, "OP", month(31), month(39), 9, True),
    ]


SPANS = st.lists(
    st.tuples(st.integers(0, 40), st.integers(-1, 6)), min_size=6, max_size=12
)


def make_spans_df(spans):
    records = [
        (1, month(start), month(start + length), length) for start, length in spans
    ]
    return make_df("k int, start_month date, end_month date, weight int", records)


@given(SPANS)
def test_merged_intervals_preserve_coverage_and_are_not_adjacent(spans):
    covered = sorted(
        {n for start, length in spans for n in range(start, start + length + 1)}
    )
    starts = [month(n) for n in covered if n - 1 not in covered]
    ends = [month(n) for n in covered if n + 1 not in covered]
    merged_df = intervals.merge_intervals(make_spans_df(spans), ["k"])
    assert rows(merged_df, "start_month end_month") == list(zip(starts, ends))


@given(SPANS)
def test_monthly_totals_match_expanded_intervals(spans):
    counts, weights = Counter(), Counter()
    for start, length in spans:
        for offset in range(start, start + length + 1):
            counts[month(offset)] += 1
            weights[month(offset)] += length
    totals_df = intervals.compute_monthly_totals(
        make_spans_df(spans), ["k"], {"total": "weight"}
    )
    expected = [(m, counts[m], weights[m]) for m in sorted(counts)]
    assert rows(totals_df, "report_month covering total") == expected


def test_pivot_round_trips_special_characters_and_colliding_column_names():
    pivot_values = ["Oil", "a.b `c`", "it's", "oil", "state"]
    long_df = make_df(
        "state string, kind string, v int", [("TX", "Oil", 1), ("TX", "oil", 2)]
    )
    wide_df = pivot.pivot_zero_filled(long_df, "state", "kind", "v", pivot_values)
    assert wide_df.columns == [
        "state",
        "Oil",
        "a.b `c`",
        "it's",
        "oil (2)",
        "state (2)",
    ]
    assert rows(pivot.unpivot(wide_df, "kind", "v", pivot_values), "kind v") == list(
        zip(pivot_values, [1, 0, 0, 2, 0])
    )


def test_collect_pivot_values_raises_above_limit(configure, readings):
    configure("spark.sql.pivotMaxValues", "2")
    assert pivot.collect_pivot_values(readings, "v") == [2, 5]
    with pytest.raises(ValueError, match="pivotMaxValues"):
        pivot.collect_pivot_values(readings, "t")


def test_connected_components_match_reference_on_chain_star_and_random_edges():
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(300)] + [(400, n) for n in range(401, 500)]
    edges += [tuple(rng.sample(range(600, 800), 2)) for _ in range(90)]
    edges_df = make_df("node bigint, other bigint", [*edges, *edges[:5], (999, 999)])
    labelled = rows(connected_components(edges_df), "component node")
    actual = {
        frozenset(n for _, n in members)
        for _, members in groupby(labelled, lambda r: r[0])
    }
    assert actual == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def is_one_edit_apart(word: str, other: str) -> bool:
    longer, shorter = sorted([word, other], key=len, reverse=True)
    if len(longer) > len(shorter):
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))
    mismatches = [i for i in range(len(word)) if word[i] != other[i]]
    first = mismatches[0]
    is_transposed = word[first : first + 2] == other[first : first + 2][::-1]
    return len(mismatches) == 1 or mismatches == [first, first + 1] and is_transposed


def test_single_edit_edges_yield_same_components_as_brute_force():
    rng = random.Random(2)
    words = {"".join(rng.choices("abcñ ", k=rng.randint(4, 6))) for _ in range(300)}
    words |= {"", "x", "stream", "strema", "tsrema", "maerts"}
    scoped_words = [("A", word) for word in words] + [("B", "streams")]
    edges = rows(
        build_single_edit_edges(make_df("scope string, word string", scoped_words)),
        "word other",
    )
    assert all(is_one_edit_apart(*edge) for edge in edges)
    all_pairs = [pair for pair in combinations(words, 2) if is_one_edit_apart(*pair)]
    assert reference_connected_components(
        words, edges
    ) == reference_connected_components(words, all_pairs)


def great_circle_metres(point, site) -> int:
    lat, lon, site_lat, site_lon = map(math.radians, (*point[2:], *site[2:]))
    lon_term = math.cos(lat) * math.cos(site_lat) * math.sin((site_lon - lon) / 2) ** 2
    angle = 2 * math.asin(math.sqrt(math.sin((site_lat - lat) / 2) ** 2 + lon_term))
    return math.floor(EARTH_RADIUS_M * angle + 0.5)


def test_nearest_site_matches_brute_force_in_dense_clusters_and_near_pole_and_antimeridian():
    rng = random.Random(3)
    areas = [
        (40, -100, 2),
        (40.1, -100, 0.0002),
        (89.8, 0, 0.2),
        (0, 180, 0.3),
        (-20, 20, 0),
    ]
    locations = []
    for latitude, longitude, spread in areas * 120:
        longitude += rng.uniform(-1, 1) * (180 if latitude > 89 else spread)
        latitude += rng.uniform(-spread, spread)
        coordinates = round(latitude, 6), round((longitude + 180) % 360 - 180, 6)
        locations.append((len(locations), rng.choice("AAB"), *coordinates))
    points, sites = locations[:200], locations[200:]
    expected = []
    for point in points:
        distance, site_id = min(
            (great_circle_metres(point, s), s[0]) for s in sites if s[1] == point[1]
        )
        if distance <= 50_000:
            expected.append((point[0], site_id, distance))
    ddl = "id bigint, scope string, latitude decimal(9,6), longitude decimal(9,6)"
    result_df = find_nearest_site(
        make_df(ddl, points), make_df(ddl, sites), 50_000, sites_per_cell=4
    )
    assert len(expected) < len(points)
    assert rows(result_df) == expected
