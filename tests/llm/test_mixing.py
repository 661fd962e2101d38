import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from gridledger.llm import queries
from gridledger.llm.mixing import (
    golden_step,
    mix_sources,
    resample_by_mix,
    schedule_by_mix,
    word_count,
)
from tests.llm.corpora import evaluate_on_texts, table

DOC_SIZE_SCHEMA = "doc_id long, source string, n long"


def run_mix_sources(docs, weights: dict, **kwargs):
    docs = table(DOC_SIZE_SCHEMA, docs) if isinstance(docs, list) else docs
    return mix_sources(
        docs, col("n"), table("source string, weight double", weights.items()), **kwargs
    )


def compute_expected_targets(sizes: dict, weights: dict, max_epochs: int = 3) -> dict:
    """Compute per-source targets, capping and redistributing until none exceeds its epoch limit."""
    capped = {}
    while True:
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        budget = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s, target in targets.items()
            if target > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(1)
    sources = ["hot"] * 400 + ["mid"] * 160 + ["low"] * 35 + [None] * 5
    return [
        (doc_id, source, rng.randint(0, 90)) for doc_id, source in enumerate(sources)
    ]


WEIGHTS = {"hot": 1, "mid": 2, "low": 1, None: 3}


@pytest.fixture(scope="module")
def planned(corpus):
    plan = run_mix_sources(corpus, WEIGHTS, block_size=32)
    return plan.usage().collect(), plan.spans.collect()


def test_word_count_splits_on_ascii_whitespace():
    counts = evaluate_on_texts(
        word_count("text"), None, "", " \t\n", "a\vb\fc\r\nd ", "a\u00a0b \x1cc"
    )
    assert counts == [0, 0, 0, 4, 2]


def test_redistributes_excess_until_no_source_exceeds_its_limit(corpus, planned):
    usage, _ = planned
    sizes, sampled_tokens = Counter(), Counter()
    for row in usage:
        sizes[row.source] += row.size
        sampled_tokens[row.source] += row.taken
    targets = compute_expected_targets(sizes, WEIGHTS)
    assert targets["low"] == 3 * sizes["low"] > sum(sizes.values()) / 7
    assert sorted((row.doc_id, row.size) for row in usage) == [
        (d, n) for d, _, n in corpus
    ]
    assert {row.source: row.source_size for row in usage} == sizes
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    assert sampled_tokens == {
        source: round(target) for source, target in targets.items()
    }


def test_documents_repeat_only_after_full_epoch_of_their_source(planned):
    for row in planned[0]:
        epochs = row.target / row.source_size
        assert (
            math.floor(epochs) * row.size <= row.taken <= math.ceil(epochs) * row.size
        )


def test_blocks_are_contiguous_and_full_except_last_per_source(planned):
    blocks = defaultdict(list)
    for span in planned[1]:
        blocks[span.slot].append(span)
    assert sorted(blocks) == list(range(len(blocks)))
    last_slots = {blocks[slot][0].source: slot for slot in sorted(blocks)}
    for slot, spans in blocks.items():
        positions = sorted(
            span.offset + i for span in spans for i in range(span.length)
        )
        assert positions == list(
            range(len(positions) if slot in last_slots.values() else 32)
        )
        assert len({span.source for span in spans}) == 1


def test_every_schedule_prefix_has_target_proportions(planned):
    schedule = [
        source
        for _, source in sorted({(span.slot, span.source) for span in planned[1]})
    ]
    totals, seen = Counter(schedule), Counter()
    for length, source in enumerate(schedule, 1):
        seen[source] += 1
        assert all(
            abs(seen[s] - length * totals[s] / len(schedule)) < 3 for s in totals
        )


def test_schedule_matches_golden_ratio_reference(planned):
    usage, spans = planned
    block_counts = {row.source: math.ceil(round(row.target) / 32) for row in usage}
    block_sources = [
        s
        for s in sorted(block_counts, key=lambda s: s or "")
        for _ in range(block_counts[s])
    ]
    step = golden_step(len(block_sources))
    assert abs(step / len(block_sources) - 0.618) < 0.13
    expected = {
        slot: block_sources[slot * step % len(block_sources)]
        for slot in range(len(block_sources))
    }
    assert {span.slot: span.source for span in spans} == expected

    # In slot order, each source yields its documents sequentially, one epoch at a time.
    sizes = {row.doc_id: row.size for row in usage}
    cursors = {}
    for span in sorted(spans):
        epoch, doc_id, position = cursors.get(span.source, (0, None, 0))
        assert span.epoch >= epoch and span.start == position
        assert not position or span.doc_id == doc_id
        stop = span.start + span.length
        cursors[span.source] = span.epoch, span.doc_id, stop % sizes[span.doc_id]


def test_scheduled_rows_have_epoch_and_slots_of_their_spans(corpus, planned):
    docs_df = table(
        f"{DOC_SIZE_SCHEMA}, Epoch string, taken string",
        [(*row, "old", "mine") for row in corpus],
    )
    plan = run_mix_sources(docs_df, WEIGHTS, block_size=32)
    slots = defaultdict(list)
    for span in sorted(planned[1]):
        slots[span.doc_id, span.epoch].append(span.slot)
    scheduled = schedule_by_mix(docs_df, plan).collect()
    assert all(row.slots == slots[row.doc_id, row.epoch] for row in scheduled)
    resampled = resample_by_mix(docs_df, plan).drop("Epoch").collect()
    assert Counter(row[:-2] for row in scheduled) == Counter(resampled)


def test_plan_depends_on_seed_but_not_on_partitioning(corpus, planned):
    shuffled_df = table(DOC_SIZE_SCHEMA, corpus[::-1]).repartition(5)
    assert set(
        run_mix_sources(shuffled_df, WEIGHTS, block_size=32).spans.collect()
    ) == set(planned[1])
    assert set(
        run_mix_sources(shuffled_df, WEIGHTS, block_size=32, seed=1).spans.collect()
    ) != set(planned[1])


@pytest.mark.parametrize("points", [1, 2, 6, 144, 30030, 10**12])
def test_golden_step_is_coprime_with_point_count(points):
    assert math.gcd(golden_step(points), points) == 1


def test_handles_nulls_duplicates_and_unweighted_sources():
    docs = [(1, "a", 3), (1, "a", 3), (None, "a", 4), (2, "a", None), (3, "a", -5)]
    docs += [(4, "unlisted", 7), (5, "unwanted", 3), (6, "empty", 0)]
    usage_df = run_mix_sources(
        docs, {"a": 1, "unwanted": 0, "empty": 9, "absent": 9}
    ).usage()
    assert {
        row.doc_id: (row.size, row.target, row.taken) for row in usage_df.collect()
    } == {
        1: (6, 20, 12),
        None: (4, 20, 8),
        2: (0, 20, 0),
        3: (0, 20, 0),
        4: (7, 0, 0),
        5: (3, 0, 0),
        6: (0, 0, 0),
    }


def test_oversized_total_is_capped_at_epoch_limits_even_for_huge_document():
    usage_df = run_mix_sources(
        [(1, "a", 5_000_000), (2, "b", 1)], {"a": 1, "b": 1}, total=10**9
    ).usage()
    assert {row.doc_id: row.taken for row in usage_df.collect()} == {
        1: 15_000_000,
        2: 3,
    }


def test_empty_input_returns_empty_plan():
    plan = run_mix_sources([], WEIGHTS)
    assert plan.usage().isEmpty() and plan.spans.isEmpty()


def test_resampling_preserves_rows_despite_column_name_collisions():
    schema = f"{DOC_SIZE_SCHEMA}, size string, copies string, row string"
    small = (1, "a", 10, "x", "y", "z")
    large = (2, "b", 50, None, None, None)
    docs_df = table(schema, [small, large, (3, "c", 20, "x", "y", "z")])
    resampled_df = resample_by_mix(docs_df, run_mix_sources(docs_df, {"a": 5, "b": 1}))
    assert resampled_df.columns == docs_df.columns
    assert sorted(map(tuple, resampled_df.collect())) == [small, small, small, large]


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_row_repeat_counts_match_planned_token_usage(
    corpus, configure, capsys, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    # Use many tiny sources so that cutoffs fall early in, late in and exactly at the end of a document.
    tiny_rows = [
        (doc_id, f"tiny{n}", 1 + (n + (doc_id or 0)) % 5)
        for n in range(30)
        for doc_id in (None, 1, 2)
    ]
    rows = [*corpus, *tiny_rows, corpus[0], (1, "tiny0", 0), (1, "unlisted", 5)]
    docs_df = table(DOC_SIZE_SCHEMA, rows)
    plan = run_mix_sources(
        docs_df, WEIGHTS | {f"tiny{n}": (1 + n) / 10_000 for n in range(30)}, seed=7
    )
    sampling_rates = {
        (row.doc_id, row.source): row.taken / (row.size or 1)
        for row in plan.usage().collect()
    }
    assert {0, 1 / 4, 1 / 2, 3 / 4} <= {rate % 1 for rate in sampling_rates.values()}
    resampled_df = resample_by_mix(docs_df, plan)
    expected = [row for row in rows for _ in range(int(sampling_rates[row[:2]] + 0.5))]
    assert Counter(map(tuple, resampled_df.collect())) == Counter(expected)
    resampled_df.explain()
    assert ("hashpartitioning" in capsys.readouterr().out) == (broadcast_bytes == "-1")


def test_standard_mix_weights_sources_in_code_point_order_without_python_udfs(
    python_steps,
):
    sources = ["B", "a", "b", "é", None]
    rows = [(doc_id, source, "word " * 18) for doc_id, source in enumerate(sources)]
    usage_df = queries.plan_standard_mix(
        table("doc_id long, source string, text string", rows)
    ).usage()
    assert [row.taken for row in sorted(usage_df.collect())] == [10, 20, 30, 10, 20]
    assert not python_steps(usage_df)
