"""Bucketing and partitioning heuristics based on file size. They never affect results."""

from urllib.parse import unquote

from pyspark.sql import DataFrame

from gridledger import files

# Spark's default minimum split size for a file scan task.
SPLIT_BYTES = 4 * 1024 * 1024
# Up to this size, parsing in a single task is faster than shuffling the input.
SMALL_INPUT_BYTES = 512 * 1024

INPUT_BYTES_PER_BUCKET = 4 * 1024**3
MIN_BUCKETS = 4
MAX_BUCKETS = 4096


def compute_bucket_count(input_bytes: int) -> int:
    """Return the number of plant buckets for a warehouse loaded from ``input_bytes`` of input."""
    return min(max(input_bytes // INPUT_BYTES_PER_BUCKET, MIN_BUCKETS), MAX_BUCKETS)


def repartition_for_parsing(df: DataFrame, id_col: str) -> DataFrame:
    """Repartition an input that is expensive to parse if its scan would leave most cores idle.

    Spark splits files by compressed size, and JSON compresses about 30x. Inputs that already
    have enough parallelism are not shuffled.
    """
    spark, paths = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if len(paths) >= cores / 2:
        return df
    total_bytes = sum(files.size(spark, unquote(path)) for path in paths)
    if SMALL_INPUT_BYTES < total_bytes < cores * SPLIT_BYTES / 2:
        return df.repartition(cores, id_col)
    return df
