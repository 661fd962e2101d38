"""Materialize intermediate results to storage that survives executor loss.

All results are written to one directory that this process creates under ``spark.checkpoint.dir``
and deletes when the application exits.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from gridledger import files
from gridledger.session import run_concurrently

_RUN_FOLDER = f"gridledger-{uuid4().hex}"
_SCOPE: ContextVar[list[str]] = ContextVar("scratch_scope")


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is valid until the application exits."""
    run_folder = f"{_get_scratch_root(spark)}/{_RUN_FOLDER}"
    fs, hadoop_path = files.get_filesystem_and_path(spark, run_folder)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return f"{run_folder}/{label}-{uuid4().hex}"


def materialize(rows: DataFrame, split_by: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet, optionally partitioned by ``split_by``, and read them back.

    Unlike caching, this truncates the lineage, survives executor loss, and gives the optimizer
    accurate size statistics for downstream joins.
    """
    return _write_copy(_SCOPE.get([]), rows, split_by)


def _write_copy(
    scope: list[str], rows: DataFrame, split_by: str | None = None
) -> DataFrame:
    path = new_scratch_path(rows.sparkSession, "table")
    scope.append(path)
    rows.write.parquet(path, partitionBy=split_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """:func:`materialize` independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, rows) for rows in dfs)
    )


def observe_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, Callable[[], dict]]:
    """Attach SQL ``aggregates`` as observed metrics, computed by the job that writes ``rows``.

    Returns the DataFrame to write and a function that retrieves the metrics afterwards. They are
    empty if Spark determined that there are no rows without running a job.
    """
    observation = Observation()
    observed = rows.observe(
        observation, *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )
    return observed, lambda: (
        observation.get if observation._jo.getRow().length() else {}
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the files that :func:`materialize` wrote inside the block.

    Yields a function that materializes into the parent scope, for results needed after the block.
    """
    materialize_in_parent = partial(_write_copy, _SCOPE.get([]))
    scratch_paths: list[str] = []
    token = _SCOPE.set(scratch_paths)
    try:
        yield materialize_in_parent
    finally:
        _SCOPE.reset(token)
        for path in scratch_paths:
            fs, hadoop_path = files.get_filesystem_and_path(spark, path)
            fs.delete(hadoop_path, True)


@contextmanager
def temp_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a block, which is also a :func:`scratch_scope`."""
    with scratch_scope(rows.sparkSession):
        yield materialize(rows)
