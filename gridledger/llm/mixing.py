"""Mix sources to target weights using a low-discrepancy schedule.

The mix is a sequence of slots, each holding one block of tokens from one source. Slot ``i`` gets
the golden-ratio point ``i * 0.618... mod 1`` and is assigned to the source whose cumulative weight
interval contains that point. Any run of slots, such as a training batch, therefore has close to the
target proportions. A source's n-th slot is filled with the n-th block of its shuffled documents.

Only ids and sizes are shuffled, and only built-in functions are used. No window partition holds
more than about the square root of a source's document or slot count, or one row per source.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.frames import restore_input_columns, nest_input_columns
from gridledger.operators.groups import join_group_values
from gridledger.scratch import materialize, materialize_all

GOLDEN_SECTION = (math.sqrt(5) - 1) / 2
_DOCUMENT_KEY = ["doc_id", "source"]
# The order in which a source's documents are read; see :func:`_with_shuffle_keys`.
_SHUFFLE_ORDER = "struct(section, draw, doc_id)"


class MixPlan(NamedTuple):
    """A plan for sampling and ordering the documents of a corpus."""

    # One row per document: doc_id, source, size, and its source's source_size and target.
    documents: DataFrame
    # One row per span: ``length`` tokens of a document from ``start``, placed at ``offset`` in the
    # block for ``slot``. Also includes doc_id, source and the source's epoch.
    spans: DataFrame
    # One row per source, giving its cutoff: the final ``epoch``, the last document's sort key
    # (``last_turn``) and whether at least half of that document is read (``mostly_read``).
    # ``seed`` and the ``documents`` count allow any other document's sort key to be recomputed.
    ends: DataFrame

    def usage(self) -> DataFrame:
        """Return the documents with ``taken``, the number of tokens read, including repeats."""
        usage_df = self.spans.groupBy(*_DOCUMENT_KEY).agg(
            F.sum("length").alias("taken")
        )
        return join_group_values(
            self.documents, usage_df, _DOCUMENT_KEY, "left"
        ).fillna({"taken": 0})


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: DataFrame,
    total: int | None = None,
    max_epochs: int = 3,
    block_size: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``total`` tokens, defaulting to the token count of ``docs (doc_id, source)``.

    The total is allocated by ``weights (source, weight)``. Each target is capped at ``max_epochs``
    times its source's size, and the excess is redistributed. Each source contributes its rounded
    target, so its last block may be partial and end mid-document. The plan is deterministic for the
    given rows and seed, regardless of row order or partitioning.

    Null is a valid source or id. Null and negative sizes are treated as 0. Empty documents and
    sources without a positive weight are never sampled. Rows with the same id and source count as
    one document with their sizes summed. Empty input gives an empty plan. Other columns are ignored.
    """
    row_sizes_df = docs.select(
        *_DOCUMENT_KEY, F.greatest(size.cast("long"), F.lit(0)).alias("size")
    )
    doc_sizes_df = materialize(
        row_sizes_df.groupBy(*_DOCUMENT_KEY).agg(F.sum("size").alias("size"))
    )
    sources_df = materialize(
        _with_quotas(
            _allocate_token_targets(doc_sizes_df, weights, total, max_epochs),
            block_size,
        )
    )
    documents_df = join_group_values(doc_sizes_df, sources_df, ["source"])
    blocks_df = _split_into_blocks(
        documents_df.selectExpr("*", f"{seed:d} AS seed"), block_size
    )
    spans_df = blocks_df.join(_build_schedule(sources_df), ["source_no", "block"])
    return MixPlan(
        documents_df.select(*_DOCUMENT_KEY, "size", "source_size", "target"),
        spans_df.select("slot", "offset", *_DOCUMENT_KEY, "epoch", "start", "length"),
        _get_last_spans(spans_df),
    )


def resample_by_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Repeat each row of the ``docs`` the plan was built from, once per time the mix reads it.

    Texts are never truncated: each source's last, partially read document is rounded up or down.
    Texts need no shuffle either, since each row only needs the source cutoffs and the list of empty
    documents. Spark broadcasts both tables unless their materialized size is too large.
    """
    cutoffs_df, empty_docs_df = materialize_all(
        plan.ends, plan.documents.filter("size = 0").select(*_DOCUMENT_KEY)
    )
    nested_df = nest_input_columns(docs, doc_id=F.col("doc_id"), source=F.col("source"))
    nested_df = join_group_values(
        join_group_values(nested_df, empty_docs_df, _DOCUMENT_KEY, "anti"),
        cutoffs_df,
        ["source"],
    )
    num_copies_sql = f"epoch + int({_SHUFFLE_ORDER} < last_turn OR {_SHUFFLE_ORDER} = last_turn AND mostly_read)"
    return restore_input_columns(
        _with_shuffle_keys(nested_df).selectExpr(
            "row", f"explode(array_repeat(0, {num_copies_sql}))"
        )
    )


def schedule_by_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the rows of :func:`resample_by_mix` with their positions in the schedule.

    Adds the source's zero-based ``epoch`` and the sorted ``slots`` in which the row is read. The
    join shuffles the texts once. Existing columns with those names are replaced; others are kept.
    """
    reads_df = plan.spans.groupBy(*_DOCUMENT_KEY, "epoch").agg(
        F.sum("length").alias("taken"),
        F.sort_array(F.collect_list("slot")).alias("slots"),
    )
    mostly_read_df = join_group_values(
        reads_df, plan.documents, _DOCUMENT_KEY, "semi", "2 * taken >= size"
    )
    nested_df = nest_input_columns(docs, doc_id=F.col("doc_id"), source=F.col("source"))
    return restore_input_columns(
        join_group_values(nested_df, materialize(mostly_read_df), _DOCUMENT_KEY),
        "epoch",
        "slots",
    )


def _allocate_token_targets(
    doc_sizes_df: DataFrame, weights: DataFrame, total: int | None, max_epochs: int
) -> DataFrame:
    """Allocate tokens by water-filling: each source gets its weight times a level, up to its cap.

    With sources sorted by cap / weight, each gives a candidate level by assuming that all earlier
    sources are capped and splitting the remainder among the rest. No candidate exceeds the true
    level and one equals it, so the maximum is used.
    """
    sources_df = doc_sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    positive_weights = weights.filter("weight > 0").groupBy("source")
    weighted_df = join_group_values(
        sources_df,
        positive_weights.agg(F.expr("double(max(weight)) AS weight")),
        ["source"],
        "left",
    )
    total_sql = "sum(source_size) OVER ()" if total is None else f"{total:d}"
    window_prefix = "ORDER BY most / weight, source ROWS BETWEEN"
    return (
        weighted_df.selectExpr(
            "*", f"if(weight IS NULL, 0, source_size * {max_epochs:d}) AS most"
        )
        .selectExpr(
            "*",
            f"""({total_sql} + most - sum(most) OVER ({window_prefix} UNBOUNDED PRECEDING AND CURRENT ROW))
                / sum(weight) OVER ({window_prefix} CURRENT ROW AND UNBOUNDED FOLLOWING) AS level""",
        )
        .selectExpr(
            "source",
            "source_size",
            "documents",
            "least(double(most), weight * max(level) OVER ()) AS target",
        )
    )


def _with_quotas(sources_df: DataFrame, block_size: int) -> DataFrame:
    """Add each source's integer token quota, block count and the start of its point interval."""
    return sources_df.selectExpr(
        "*",
        "bigint(round(target)) AS quota",
        f"(bigint(round(target)) + {block_size - 1:d}) div {block_size:d} AS blocks",
    ).selectExpr(
        "*",
        "row_number() OVER (ORDER BY source) AS source_no",
        "sum(blocks) OVER (ORDER BY source) - blocks AS first_point",
    )


def golden_step(num_points: int) -> int:
    """Return a step near ``0.618 * num_points`` that is coprime with ``num_points``.

    Such a step visits each point once, so every source gets exactly its number of slots. Among
    nearby steps, the one with the lowest discrepancy is the one whose continued fraction, like that
    of the golden ratio, has the smallest terms.
    """

    def sum_continued_fraction_terms(step: int) -> int:
        dividend, term_sum = num_points, 0
        while step:
            term_sum += dividend // step
            dividend, step = step, dividend % step
        return term_sum

    ideal_step = round(num_points * GOLDEN_SECTION)
    candidates = sorted(
        range(max(1, ideal_step - 100), ideal_step + 100),
        key=lambda step: abs(step - ideal_step),
    )
    return min(
        (step for step in candidates if math.gcd(step, num_points) == 1),
        key=sum_continued_fraction_terms,
    )


def _build_schedule(sources_df: DataFrame) -> DataFrame:
    """Assign a ``source_no`` and one of its blocks (``block``) to every ``slot``."""
    num_slots = sources_df.agg(F.sum("blocks")).first()[0] or 0
    bin_size = math.isqrt(num_slots) + 1
    point_sql = f"bigint(CAST(id AS decimal(19)) * {golden_step(num_slots):d} % {max(num_slots, 1):d})"
    points_df = sources_df.sparkSession.range(num_slots).selectExpr(
        "id AS slot", f"{point_sql} AS point", f"{point_sql} div {bin_size} AS cell"
    )
    # Explode each interval into the bins it overlaps to turn the range join into an equi-join.
    intervals_df = sources_df.filter("blocks > 0").selectExpr(
        "source_no",
        "first_point",
        "blocks",
        f"explode(sequence(first_point div {bin_size}, (first_point + blocks - 1) div {bin_size})) cell",
    )
    assigned_df = (
        points_df.join(intervals_df, "cell")
        .filter("point - first_point BETWEEN 0 AND blocks - 1")
        .selectExpr("slot", "source_no", f"slot div {bin_size} AS section", "1 AS size")
    )
    return _with_cumulative_offset(assigned_df, "slot").selectExpr(
        "slot", "source_no", "position AS block"
    )


def _with_shuffle_keys(df: DataFrame) -> DataFrame:
    """Add the ``section`` and ``draw`` sort keys that order a source's documents in an epoch."""
    num_sections_sql = "ceil(sqrt(documents))"
    return df.selectExpr("*", "xxhash64(seed, epoch, doc_id) AS draw").selectExpr(
        "*", f"epoch * {num_sections_sql} + pmod(draw, {num_sections_sql}) AS section"
    )


def _split_into_blocks(documents_df: DataFrame, block_size: int) -> DataFrame:
    """Reshuffle each source for every epoch and split its token quota into blocks."""
    epochs_sql = "explode(sequence(0, int((quota - 1) div source_size))) AS epoch"
    shuffled_df = _with_shuffle_keys(
        documents_df.filter("size > 0 AND quota > 0").selectExpr("*", epochs_sql)
    )
    return (
        _with_cumulative_offset(shuffled_df, "draw, doc_id")
        .filter("position < quota")
        .selectExpr(
            "*", "least(position + size, quota) AS stop", f"{block_size:d}L AS width"
        )
        .selectExpr(
            "*", "explode(sequence(position div width, (stop - 1) div width)) AS block"
        )
        .selectExpr(
            "*",
            "greatest(position - block * width, 0) AS offset",
            "greatest(block * width - position, 0) AS start",
            "least(stop, (block + 1) * width) - greatest(position, block * width) AS length",
        )
    )


def _get_last_spans(spans_df: DataFrame) -> DataFrame:
    cutoff_sql = f"""struct(seed, documents, epoch, {_SHUFFLE_ORDER} AS last_turn,
        2 * (start + length) >= size AS mostly_read)"""
    last_span = F.expr(f"max_by({cutoff_sql}, struct(slot, offset)) AS latest")
    return spans_df.groupBy("source").agg(last_span).select("source", "latest.*")


def _with_cumulative_offset(df: DataFrame, order_by: str) -> DataFrame:
    """Add ``position``, the exclusive running total of ``size`` within each source.

    Rows are ordered by ``section``, then by ``order_by``.
    """
    section_offsets_df = (
        df.groupBy("source_no", "section")
        .agg(F.sum("size").alias("size"))
        .selectExpr(
            "source_no",
            "section",
            "sum(size) OVER (PARTITION BY source_no ORDER BY section) - size AS section_start",
        )
    )
    section_window = (
        f"PARTITION BY source_no, section ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    )
    return df.join(section_offsets_df, ["source_no", "section"]).selectExpr(
        "*", f"section_start + sum(size) OVER ({section_window}) - size AS position"
    )
