"""Versioned manifest files that track which Parquet folders are current.

Writers put data into new folders and then publish the next manifest. Changes are therefore atomic
for readers, a failed write leaves the previous version intact, and nothing is ever overwritten or
deleted.
"""

import json
from bisect import bisect_left

from pyspark.sql import SparkSession

from gridledger import files

VERSIONS_FOLDER = "_versions"


class ConcurrentWriteError(RuntimeError):
    """Another writer published first. Reopen the location and run the job again."""


class VersionLog:
    """Loads the latest version under ``root`` when opened, then tracks only its own commits."""

    def __init__(self, spark: SparkSession, root: str, initial: dict | None = None):
        self._spark = spark
        self._folder = f"{root}/{VERSIONS_FOLDER}"
        self.number = self._newest()
        self.current = initial or {}
        if self.number:
            self.current = json.loads(files.read_text(spark, self._path(self.number)))

    def publish(self, manifest: dict) -> None:
        try:
            files.create_text(
                self._spark, self._path(self.number + 1), json.dumps(manifest)
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{exc} was published by another writer"
            ) from None
        self.number, self.current = self.number + 1, manifest

    def _newest(self) -> int:
        """Find the latest version by exponential search, relying on contiguous version numbers."""

        def is_missing(version: int) -> bool:
            return not files.exists(self._spark, self._path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"
