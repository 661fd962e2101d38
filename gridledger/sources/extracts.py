"""Report extracts for a dashboard: one Parquet folder per report, published atomically."""

from collections.abc import Callable, Mapping
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridledger.session import run_concurrently
from gridledger.sources.versions import VersionLog


class Extracts:
    """The latest version of the report extracts, stored at ``<root>/<report>/<version folder>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._versions = VersionLog(spark, self.root)

    def __getitem__(self, report: str) -> DataFrame:
        schema = StructType.fromJson(self._versions.current[report]["schema"])
        return self.spark.read.schema(schema).parquet(self.path(report))

    def path(self, report: str) -> str:
        return f"{self.root}/{self._versions.current[report]['folder']}"

    def publish(self, reports: Mapping[str, Callable[[], DataFrame]]) -> None:
        """Run the reports concurrently and publish a new version once all are written."""
        version_folder = f"edition-{self._versions.number + 1}-{uuid4().hex[:8]}"

        def write_report(name: str) -> dict:
            df = reports[name]()
            folder = f"{name}/{version_folder}"
            df.write.parquet(f"{self.root}/{folder}")
            return {"folder": folder, "schema": df.schema.jsonValue()}

        manifest_entries = run_concurrently(
            self.spark, *(partial(write_report, name) for name in reports)
        )
        self._versions.publish(
            self._versions.current | dict(zip(reports, manifest_entries))
        )
