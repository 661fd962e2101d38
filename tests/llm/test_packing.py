import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet
import pytest
from tokenizers import Tokenizer

from gridledger.llm import queries
from gridledger.llm.packing import assemble_sequences, cut_documents, pack_pieces
from tests.llm.corpora import TEXT_SCHEMA, prose, table, texts, get_tokenizer_path

WORD_TOKENIZER = queries.PACKING_TOKENIZER


def collect_sequence_lengths(packed_rows, capacity: int) -> list[list[int]]:
    """Return the piece lengths per sequence, asserting each is contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length)):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length)
    assert all(sum(lengths) <= capacity for lengths in sequences.values())
    return sorted(sequences.values())


def pack_lengths(lengths, capacity: int, **kwargs) -> list[list[int]]:
    pieces_df = table("number long, length long", enumerate(lengths))
    packed_rows = pack_pieces(pieces_df, capacity, **kwargs).collect()
    assert sorted((row.number, row.length) for row in packed_rows) == list(
        enumerate(lengths)
    )
    return collect_sequence_lengths(packed_rows, capacity)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_concatenated_pieces_match_full_text_tokenization(name):
    rng = random.Random(0)
    edge_cases = [
        *"aAé'sΣİ1.字🙂 \t\n\v\x1c\x85\u00a0\u2003\u0301",
        "'ll",
        "<|endoftext|>",
    ]
    values = [None, "", " \n", "a " * 15, "a " * 16, prose(1, 30_000)]
    values += ["".join(rng.choices(edge_cases, k=25)) for _ in range(300)]
    values += [
        " ".join(
            f"A{chr(code)}{suffix}"
            for code in range(0x180)
            for suffix in ("", ",", "?!")
        )
    ]
    tokens_by_doc = defaultdict(list)
    for row in sorted(
        cut_documents(texts(*values), get_tokenizer_path(name), capacity=16).collect()
    ):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.start == row.piece * 16 == len(tokens_by_doc[row.doc_id])
        assert 0 < row.length == len(ids) <= 16
        tokens_by_doc[row.doc_id] += ids
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for text in values
    ]
    assert list(tokens_by_doc.values()) == expected


def test_assigns_piece_to_best_fit_bin():
    assert pack_lengths([14, 10, 9, 1], 20) == [[10, 9, 1], [14]]


def reference_best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    bins = []
    for length in sorted(lengths, reverse=True):
        if candidate_bins := [
            items for items in bins if sum(items) + length <= capacity
        ]:
            max(candidate_bins, key=sum).append(length)
        else:
            bins.append([length])
    return sorted(bins)


@pytest.mark.parametrize("longest", [30, 100])
def test_single_group_matches_reference_best_fit_decreasing(longest):
    lengths = random.Random(longest).choices(range(1, longest + 1), k=400)
    # In this order, ties between bins go to the older bin, as in the reference implementation.
    lengths.sort(reverse=True)
    assert pack_lengths(lengths, 100, order=["number"]) == reference_best_fit(
        lengths, 100
    )


def test_packing_is_independent_of_partitioning():
    rng = random.Random(5)
    rows = [(n // 3, n % 3, rng.randint(1, 70)) for n in range(1200)] + [
        (None, 0, 7)
    ] * 600
    schema = "doc_id long, piece int, length long"
    input_dfs = table(schema, rows).coalesce(1), table(schema, rows[::-1]).repartition(
        7
    )
    coalesced, repartitioned = (
        Counter(pack_pieces(df, 100, group_size=60).collect()) for df in input_dfs
    )
    assert coalesced == repartitioned and coalesced.total() == len(rows)


def test_rows_with_same_anti_affinity_key_never_share_a_sequence_after_merging():
    pieces_df = table("text long, length long", [(n % 20, 1) for n in range(60)])
    packed_df = pack_pieces(
        pieces_df, 100, group_size=20, window=2, order=["text"], apart=["text"]
    )
    packed_rows = packed_df.collect()
    assert len({(row.sequence_id, row.text) for row in packed_rows}) == 60
    assert len(collect_sequence_lengths(packed_rows, 100)) <= 4


def test_sequence_ids_follow_piece_order():
    rng = random.Random(6)
    pieces_df = table(
        "turn long, length long", [(n, rng.randint(1, 50)) for n in range(1000)]
    )
    packed_rows = pack_pieces(
        pieces_df, 100, nearly_full=0, order=["turn"], window=50
    ).collect()
    window_ids = [
        row.turn // 50 for row in sorted(packed_rows, key=lambda row: row.sequence_id)
    ]
    assert window_ids == sorted(window_ids)


def test_pieces_keep_passthrough_columns_and_spread_across_document_slots():
    rows = [
        (1, "a " * 29, "x", [3, 4, 8, 9, 20, 21]),
        (2, None, None, None),
        (3, "a", "y", []),
    ]
    docs_df = table(f"{TEXT_SCHEMA}, source string, places array<long>", rows)
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)
    pieces = sorted(
        cut_documents(
            docs_df, tokenizer_path, 10, carry=["source"], slots="places"
        ).collect()
    )
    assert [row.source for row in pieces] == ["x", "x", "x", None, "y"]
    assert [row.slot for row in pieces] == [4, 9, 21, None, None]


def test_merges_underfull_bins_across_groups():
    assert pack_lengths([1] * 96, 100, group_size=4) == [[1] * 96]


def test_packing_is_near_optimal_with_many_small_groups():
    rng = random.Random(2)
    lengths = [min(100, 1 + int(rng.expovariate(1 / 25))) for _ in range(3000)]
    assert len(pack_lengths(lengths, 100, group_size=150)) <= 1.01 * math.ceil(
        sum(lengths) / 100
    )


def test_packing_terminates_when_no_bins_can_be_merged():
    assert pack_lengths([6] * 40, 10, group_size=5) == [[6]] * 40


def test_invalid_lengths_get_null_offsets_and_extra_columns_are_preserved():
    rows = [(length, "a", "b", "c", "d") for length in (None, -1, 11, 0, 10)]
    pieces_df = table(
        "length long, item string, `a.b` string, Offset string, row string", rows
    )
    packed_df = pack_pieces(pieces_df, 10)
    assert packed_df.columns == [
        "length",
        "item",
        "a.b",
        "row",
        "sequence_id",
        "offset",
    ]
    offsets = {
        row.length: row.offset
        for row in packed_df.filter("item = 'a' AND row = 'd'").collect()
    }
    assert offsets == {None: None, -1: None, 11: None, 0: 0, 10: 0}


def test_packs_duplicate_rows_and_null_ids():
    docs_df = table(
        f"{TEXT_SCHEMA}, length string",
        [(1, "a b", "x"), (1, "a b", "x"), (None, None, "x")],
    )
    packed_df = pack_pieces(cut_documents(docs_df, get_tokenizer_path(WORD_TOKENIZER)))
    assert collect_sequence_lengths(packed_df.collect(), 2048) == [[3, 3, 1]]
    [sequence] = assemble_sequences(packed_df).collect()
    token_ids = (
        Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER)).encode("a b").ids
    )
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *token_ids,
        0,
        *token_ids,
        0,
        0,
    ]
    assert sequence.offsets == [0, 3, 6]


def test_empty_input_returns_no_sequences():
    assert pack_pieces(
        cut_documents(texts(), get_tokenizer_path(WORD_TOKENIZER))
    ).isEmpty()


def test_query_packs_all_tokens_in_sample_data(spark, data_root):
    packed_rows = queries.packed_sequences(spark, str(data_root / "sf0.001")).collect()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    expected = []
    for doc in pyarrow.parquet.read_table(
        data_root / "sf0.001/documents.parquet"
    ).to_pylist():
        ids = np.array(
            tokenizer.encode(doc["text"], add_special_tokens=False).ids + [0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 2048)):
            piece_tokens = ids[start : start + 2048]
            expected.append(
                (
                    doc["doc_id"],
                    piece,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    assert (
        len(collect_sequence_lengths(packed_rows, 2048))
        <= sum(row.length for row in packed_rows) / 2048 + 2
    )
