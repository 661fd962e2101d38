"""Read a landing directory as a streaming file source."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gridledger.schemas import INPUT_TABLES
from gridledger.scratch import scratch_scope
from gridledger.sources.responses import read_response_files

# By default Spark ignores files over a week older than the latest, which could skip a copied fetch.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Landing:
    """The source directory, checkpoint location and trigger settings for one streaming job.

    By default a job processes the available files and stops; setting ``every``, for example to
    ``"5 minutes"``, keeps it polling at that interval. Files are Parquet or, with ``json_files``,
    one saved response each, and may be in subdirectories.
    """

    folder: str
    checkpoint: str
    files_per_batch: int | None = None
    every: str | None = None
    json_files: bool = False

    def read(self, spark: SparkSession, feed: str) -> DataFrame:
        """Return a streaming DataFrame for an input table, reading the oldest files first."""
        reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if self.json_files:
            return read_response_files(reader, str(self.folder))
        reader = reader.option("recursiveFileLookup", True)
        if feed == "feed_responses":
            return reader.schema(INPUT_TABLES[feed].ddl).parquet(str(self.folder))
        # ``record_no`` orders records that share a ``seq``, such as those from one response.
        records_df = reader.schema(f"{INPUT_TABLES[feed].ddl}, record_no int").parquet(
            str(self.folder)
        )
        return records_df.fillna({"record_no": 0})

    def run(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame], None],
        output_mode: str = "append",
    ) -> None:
        """Call ``batch_handler`` on each micro-batch of ``stream_df``, checkpointing after each."""
        spark = stream_df.sparkSession

        def process_batch(batch: DataFrame, _: int) -> None:
            with scratch_scope(spark):
                batch_handler(batch)

        trigger_options = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger_options)
        )
        writer.start(checkpointLocation=str(self.checkpoint)).awaitTermination()
