"""Attach the previous document's text, in id order, without a single-partition sort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.frames import compute_range_bounds, range_partition_id

RANGES_PER_PARTITION = 8


def with_previous_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, text`` and the ``previous`` id's text, wrapping around to the largest id.

    Texts are range-partitioned by id in a single shuffle. The last document of each range is
    replicated to the next range as a boundary row (``guest``), so no window spans multiple ranges.

    Rows with a duplicate id all get the same previous text, and the next id gets the maximum of
    their texts. If there is only one id, it is its own predecessor. Null text is treated as empty.
    A row with a null id is never a predecessor and gets an empty previous text. Empty input gives
    an empty result. Other columns are ignored.
    """
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = RANGES_PER_PARTITION * num_partitions
    row_count, max_id = docs.agg(F.count("doc_id"), F.max("doc_id")).first()
    bounds = sorted(
        {
            *compute_range_bounds(
                docs, "doc_id", F.lit(1 / max(row_count, 1)), num_ranges
            ),
            max_id or 0,
        }
    )
    partition_key = (
        f"if(doc_id IS NULL, {len(bounds)} + stray, (range + guest) % {len(bounds)})"
    )
    window = "OVER (PARTITION BY lot ORDER BY guest DESC, doc_id, text)"
    is_new_id = f"lag(guest) {window} = 1 OR lag(doc_id) {window} != doc_id"
    return (
        docs.select(
            "doc_id", "text", range_partition_id("doc_id", bounds).alias("range")
        )
        .fillna({"text": ""})
        .withColumn("is_last", F.col("doc_id").isin(bounds))
        .selectExpr("*", "explode(if(is_last, array(0, 1), array(0))) AS guest")
        .selectExpr("*", f"pmod(hash(text), {num_ranges}) AS stray")
        .selectExpr("doc_id", "text", "guest", f"{partition_key} AS lot")
        .repartitionById(num_partitions, "lot")
        .selectExpr("*", f"if({is_new_id}, lag(text) {window}, NULL) AS before")
        .selectExpr(
            "doc_id",
            "text",
            "guest",
            f"nvl(last(before, true) {window}, '') AS previous",
        )
        .filter("guest = 0")
        .drop("guest")
    )
