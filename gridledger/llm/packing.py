"""Tokenize documents and pack them into training sequences without unnecessary truncation.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language
modeling", 2024). The pieces are ranked and partitioned into groups of bounded size, and each group
is packed by best-fit decreasing. Nearly full bins are final. The rest become the items of the next
level, which has fewer groups, as in a tree reduction. Packing uses only lengths, never the tokens.
"""

import math
from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.frames import restore_input_columns, nest_input_columns
from gridledger.llm.tasks import map_batches, map_groups
from gridledger.llm.token_ids import encode_batch, make_encoder
from gridledger.operators.numbering import number_rows
from gridledger.scratch import materialize, scratch_scope

SEQUENCE_LENGTH = 2048
ID_BYTES = 4
# Factor by which the group size grows at each level when packing starts from small groups.
GROUP_GROWTH = 16


def cut_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
    carry: Sequence[str] = (),
    slots: str | None = None,
) -> DataFrame:
    """Tokenize ``docs (doc_id, text)``, append ``eos_id``, and split every ``capacity`` tokens.

    Returns ``doc_id, piece, start, length`` and ``ids`` (little-endian uint32), followed by the
    pass-through columns in ``carry``. ``slots`` names an array column of the schedule positions a
    document spans; if given, each piece gets the ``slot`` that contains its midpoint.

    Null or empty text yields only ``eos_id``, and a null or empty slots array yields a null slot.
    Each row is treated as a separate document, even if its id is null or duplicated. Empty input
    gives an empty result. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_and_split(batches):
        encode = make_encoder(tokenizer_json)
        eos_bytes = array("I", [eos_id]).tobytes()
        for batch in batches:
            columns = (column.to_pylist() for column in batch.columns[1:])
            for ids, doc_id, doc_slots, *carry_values in zip(
                encode_batch(encode, batch[0]), *columns
            ):
                for *piece, midpoint in _pieces(ids + eos_bytes, capacity):
                    slot = (
                        doc_slots[int(midpoint * len(doc_slots))] if doc_slots else None
                    )
                    yield doc_id, *piece, *carry_values, slot

    slots_col = (
        (F.col(slots) if slots else F.lit(None)).cast("array<long>").alias("slot")
    )
    texts = docs.select("text", F.col("doc_id").cast("long"), slots_col, *carry)
    carry_schema = "".join(
        f"`{name}` {data_type}, " for name, data_type in texts.dtypes[3:]
    )
    schema = f"doc_id long, piece int, start long, length long, ids binary, {carry_schema}slot long"
    pieces = map_batches(texts, tokenize_and_split, schema)
    return pieces if slots else pieces.drop("slot")


def _pieces(ids: bytes, capacity: int) -> Iterator[tuple]:
    """Yield each piece's index, start, length, ids, and midpoint as a fraction of the document."""
    num_tokens = len(ids) // ID_BYTES
    for piece_index, start in enumerate(range(0, num_tokens, capacity)):
        length = min(capacity, num_tokens - start)
        piece_ids = ids[start * ID_BYTES : (start + length) * ID_BYTES]
        yield piece_index, start, length, piece_ids, (start + length / 2) / num_tokens


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    nearly_full: float = 0.99,
    group_size: int = 20_000,
    order: Sequence[str] = (),
    window: int | None = None,
    apart: Sequence[str] = (),
) -> DataFrame:
    """Assign each row a ``sequence_id`` and the ``offset`` of its ``length`` tokens within it.

    Sequences have no gaps and hold at most ``capacity`` tokens. A task packs at most ``group_size``
    items at a time. Every level is materialized, so executor loss cannot change an assignment.

    Sequence ids increase with the ``order`` columns of their longest pieces. If ``window`` is set,
    each piece is first packed in a group of only that many neighbours, to roughly preserve order.
    Rows with equal values in the ``apart`` columns never share a sequence.

    Ties are broken by a hash of the row's scalar columns, so the result depends only on the data,
    not on its partitioning. Duplicate rows are packed individually. A row whose length is null,
    negative or above ``capacity`` gets nulls. Empty input gives an empty result. Other columns are
    preserved, except that existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    scalar_columns = [
        name for name, dtype in pieces.dtypes if "<" not in dtype and dtype != "variant"
    ]
    keyed_df = materialize(
        nest_input_columns(
            pieces,
            handle=F.monotonically_increasing_id(),
            size=F.col("length").cast("long"),
            turn=F.struct(F.lit(0), *order),
            kin=F.array(*[F.xxhash64(*apart)] if apart else []).cast("array<long>"),
        ).withColumn(
            "draw", F.xxhash64(*(F.col("row")[name] for name in scalar_columns))
        )
    )
    valid_df = keyed_df.drop("row").filter(F.col("size").between(0, capacity))
    with scratch_scope(pieces.sparkSession) as materialize_result:
        # `handle` depends on partitioning, but only breaks ties between otherwise equivalent rows.
        items = materialize(
            number_rows(valid_df, [], ["turn", "draw", "handle"], "item")
        )
        group_sizes = window or group_size, group_size
        levels = _pack_levels(items, capacity, capacity * nearly_full, *group_sizes)
        assignments = levels.pop()
        for level in reversed(levels):
            parents = assignments.selectExpr(
                "item AS bin", "bin AS parent", "offset AS shift"
            )
            assignments = level.join(parents, "bin", "left").selectExpr(
                "item",
                "coalesce(parent, bin) AS bin",
                "offset + coalesce(shift, 0) AS offset",
            )
        assignments = materialize_result(
            assignments.join(items, "item").selectExpr(
                "handle", "bin sequence_id", "offset"
            )
        )
    return restore_input_columns(
        keyed_df.join(assignments, "handle", "left"), "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Build one training row per ``sequence_id``, with its token ``ids`` and piece ``offsets``."""
    pieces = F.expr("sort_array(collect_list(struct(offset, ids))) AS pieces")
    return (
        packed_pieces.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces, X'', (before, piece) -> concat(before, piece.ids)) AS ids",
            "pieces.offset AS offsets",
        )
    )


def _pack_levels(
    items: DataFrame,
    capacity: int,
    min_fill: float,
    group_size: int,
    max_group_size: int,
) -> list[DataFrame]:
    """Repack underfull bins until they fit in one group or the group count stops decreasing."""
    levels, prev_num_groups = [], math.inf
    while True:
        num_items = max(items.count(), 1)
        num_groups = math.ceil(num_items / group_size)
        if levels and num_groups > 1:
            items = number_rows(items, [], ["item"], "rank")
        group_key = f"({'rank' if levels else 'item'} - 1) div {math.ceil(num_items / num_groups)}"
        keyed_items = items.selectExpr(
            f"{group_key if num_groups > 1 else 0} AS lot", "item", "size", "kin"
        )
        schema = "item long, bin long, offset long, fill long, kin array<long>"
        levels.append(
            materialize(map_groups(keyed_items, partial(_best_fit, capacity), schema))
        )
        if num_groups == 1 or num_groups >= prev_num_groups:
            return levels
        items = (
            levels[-1]
            .filter(F.col("fill") < min_fill)
            .selectExpr("item", "fill AS size", "kin")
        )
        prev_num_groups = num_groups
        group_size = min(group_size * GROUP_GROWTH, max_group_size)


def _best_fit(
    capacity: int, items: Sequence[int], sizes: Sequence[int], kins: Sequence[list[int]]
) -> Iterator[tuple]:
    """Pack items by best-fit decreasing, separating those that share a conflict key in ``kins``.

    A bin takes the id of its first item, whose output row also holds the bin's fill and all of its
    conflict keys.
    """
    open_bins = []
    assignments = []
    fills = {}
    bin_keys = defaultdict(set)
    for size, item, conflict_keys in sorted(
        zip(sizes, items, kins), key=lambda row: (-row[0], row[1])
    ):
        best_index = bisect_left(open_bins, (size,))
        while best_index < len(open_bins) and not bin_keys[
            open_bins[best_index][1]
        ].isdisjoint(conflict_keys):
            best_index += 1
        free_space, bin_id = (
            open_bins.pop(best_index)
            if best_index < len(open_bins)
            else (capacity, item)
        )
        assignments.append((item, bin_id, capacity - free_space))
        fills[bin_id] = capacity - free_space + size
        bin_keys[bin_id].update(conflict_keys)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    for item, bin_id, offset in assignments:
        yield item, bin_id, offset, fills.get(item), list(bin_keys.get(item, ()))
