"""Backfill a streaming job's tables from an archived feed."""

from collections.abc import Callable
from functools import partial
from itertools import pairwise
from math import ceil

from pyspark.sql import DataFrame

from gridledger import files
from gridledger.scratch import new_scratch_path
from gridledger.session import run_concurrently
from gridledger.streaming.landing import Landing


def replay(
    archive_df: DataFrame,
    order_col: str,
    job: Callable[[Landing], None],
    num_batches: int = 3,
) -> None:
    """Split an archive into consecutive ranges of ``order_col`` and run ``job`` on each.

    The job stops after each batch and restarts from its checkpoint, as it does in scheduled runs
    on live data. Columns missing from the archive are read as null.
    """
    min_value, max_value, row_count = archive_df.selectExpr(
        f"min({order_col})", f"max({order_col})", "count(*)"
    ).first()
    if not row_count:
        return
    spark = archive_df.sparkSession
    boundaries = sorted(
        {
            min_value + (max_value + 1 - min_value) * i // num_batches
            for i in range(num_batches + 1)
        }
    )
    # Spark reads a small file with at most one task, so give each batch one file per core.
    rows_per_file = ceil(
        row_count / num_batches / spark.sparkContext.defaultParallelism
    )

    def write_batch(start: int, stop: int) -> str:
        batch_dir = new_scratch_path(spark, "delivery")
        batch = archive_df.filter(f"{order_col} BETWEEN {start} AND {stop - 1}")
        batch.write.option("maxRecordsPerFile", rows_per_file).parquet(batch_dir)
        return batch_dir

    batch_dirs = run_concurrently(
        spark, *(partial(write_batch, *bounds) for bounds in pairwise(boundaries))
    )
    landing = Landing(
        new_scratch_path(spark, "landing"), new_scratch_path(spark, "checkpoint")
    )
    for batch_index, batch_dir in enumerate(batch_dirs):
        files.move(spark, batch_dir, f"{landing.folder}/{batch_index}")
        job(landing)
