"""Read inputs, exported tables or a warehouse from a data folder, and set up dry runs against it."""

from functools import partial
from operator import getitem

from pyspark.sql import DataFrame, SparkSession

from gridledger import files
from gridledger.schemas import INPUT_TABLES, LOOKUP_TABLES, STORED_TABLES, TABLES
from gridledger.scratch import materialize, new_scratch_path
from gridledger.sizes import compute_bucket_count
from gridledger.sources import responses
from gridledger.sources.csv_files import read_atlas_csv, read_taxonomy_csv
from gridledger.sources.versions import VERSIONS_FOLDER
from gridledger.sources.warehouse import Warehouse


class DataFolder:
    """Reads the tables in a folder using their declared schemas.

    Tables are stored as ``<name>.parquet``. Inputs may instead be in their raw format:
    ``plant_atlas.csv``, ``fuel_taxonomy.csv``, and JSON files under ``responses/``. Missing code
    lists and flattened feeds are derived from the responses. If the folder contains a warehouse,
    all non-input tables are read from it. ``atlas`` overrides the atlas source with a CSV path, and
    ``line_breaks`` is passed to :func:`~gridledger.sources.csv_files.read_atlas_csv`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        atlas: str | None = None,
        line_breaks: bool | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._atlas = atlas
        self._line_breaks = line_breaks
        is_warehouse = files.exists(spark, f"{self.root}/{VERSIONS_FOLDER}")
        self._warehouse = Warehouse(spark, self.root) if is_warehouse else None
        self._fetched: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in INPUT_TABLES:
            return self._warehouse[name] if self._warehouse else self._parquet(name)
        has_path_override = name == "plant_atlas" and self._atlas
        if not has_path_override and files.exists(
            self.spark, f"{self.root}/{name}.parquet"
        ):
            return self._parquet(name)
        if name not in self._fetched:
            self._fetched[name] = self._as_fetched(name)
        return self._fetched[name]

    def _as_fetched(self, name: str) -> DataFrame:
        match name:
            case "plant_atlas":
                path = self._atlas or f"{self.root}/{name}.csv"
                return read_atlas_csv(self.spark, path, self._line_breaks)
            case "fuel_taxonomy":
                return read_taxonomy_csv(self.spark, f"{self.root}/{name}.csv")
            case "feed_responses":
                return responses.read_response_files(
                    self.spark.read, f"{self.root}/responses"
                )
            case "generator_feed":
                flattened_df = responses.flatten_generator_responses(
                    self["feed_responses"]
                )
                return responses.to_feed_table(flattened_df, name)
            case "production_feed":
                flattened_df = responses.flatten_production_responses(
                    self["feed_responses"]
                )
                return responses.to_feed_table(flattened_df, name)
            case "facet_values":
                return materialize(
                    responses.extract_facet_values(self["feed_responses"])
                )
            case "fetch_log":
                return INPUT_TABLES[name].empty(self.spark)
        raise KeyError(name)

    def _parquet(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name].ddl).parquet(
            f"{self.root}/{name}.parquet"
        )

    def exports(self) -> dict[str, DataFrame]:
        """Read the Parquet exports of the stored tables, even if the folder also has a warehouse."""
        return {name: self._parquet(name) for name in STORED_TABLES}

    def stored_names(self) -> list[str]:
        """Return the names of the stored tables and lookup tables present in the folder."""
        table_names = [*STORED_TABLES, *LOOKUP_TABLES]
        if self._warehouse:
            return list(filter(self._warehouse.has_table, table_names))
        file_names = files.list_names(
            self.spark, self.root, f"{{{','.join(table_names)}}}.parquet"
        )
        return [name.removesuffix(".parquet") for name in file_names]


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str | None = None, base_tables: dict | None = None
) -> Warehouse:
    """Create an application-scoped warehouse, with buckets sized for ``data_dir`` if given."""
    num_buckets = compute_bucket_count(
        files.size(spark, str(data_dir)) if data_dir else 0
    )
    return Warehouse(
        spark, new_scratch_path(spark, "warehouse"), num_buckets, base_tables
    )


def prepare_dry_run(spark: SparkSession, data_dir: str) -> tuple[DataFolder, Warehouse]:
    """Return the input folder and a scratch warehouse seeded with its stored tables."""
    folder = DataFolder(spark, data_dir)
    base_tables = {
        name: partial(getitem, folder, name) for name in folder.stored_names()
    }
    return folder, create_scratch_warehouse(spark, data_dir, base_tables)
