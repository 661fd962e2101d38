"""Read a folder's raw inputs as typed rows, without dropping or deduplicating records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gridledger.functions.text import fold_case_and_accents
from gridledger.operators.merging import LOOKUP_KEY, resolve_code
from gridledger.scratch import new_scratch_path
from gridledger.sources import csv_files, records, responses
from gridledger.sources.changes import Replace
from gridledger.sources.folder import DataFolder, create_scratch_warehouse

_LINEAGE_COLUMNS = ["seq AS response_id", "record_no"]


def _get_typed_columns(json_fields: dict[str, str]) -> list[str]:
    return ["report_month" if column == "period" else column for column in json_fields]


def read_generator_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per generator snapshot in the valid responses."""
    feed = responses.flatten_generator_responses(
        DataFolder(spark, data_dir)["feed_responses"]
    )
    parsed_df = records.parse_generator_records(responses.drop_unusable_responses(feed))
    return parsed_df.selectExpr(
        *_LINEAGE_COLUMNS,
        "plant_id",
        *_get_typed_columns(responses.GENERATOR_JSON_FIELDS)
    )


def read_production_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per generation record in the valid responses, including subtotals."""
    feed = responses.flatten_production_responses(
        DataFolder(spark, data_dir)["feed_responses"]
    )
    parsed_df = records.parse_production_records(
        responses.drop_unusable_responses(feed)
    )
    return parsed_df.selectExpr(
        *_LINEAGE_COLUMNS,
        "plant_id",
        *_get_typed_columns(responses.PRODUCTION_JSON_FIELDS)
    )


def read_list_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per entry in the valid plant list and code list responses."""
    entries = responses.extract_list_entries(
        DataFolder(spark, data_dir)["feed_responses"]
    )
    return entries.selectExpr(*_LINEAGE_COLUMNS, "facet", "code", "description")


def _export_csv(spark: SparkSession, data_dir: str, table: str) -> str:
    path = new_scratch_path(spark, table)
    csv_files.write_csv(DataFolder(spark, data_dir)[table], path)
    return path


def read_plant_atlas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the atlas after a CSV round trip, parsed as it is for the repair jobs."""
    atlas = csv_files.read_atlas_csv(spark, _export_csv(spark, data_dir, "plant_atlas"))
    return csv_files.parse_atlas(atlas).drop(
        "remark", "latitude_text", "longitude_text"
    )


def read_fuel_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the taxonomy after a CSV round trip, with each row's count of matching ``facts``."""
    tables = DataFolder(spark, data_dir)
    taxonomy = csv_files.read_taxonomy_csv(
        spark, _export_csv(spark, data_dir, "fuel_taxonomy")
    )
    fuel_counts = (
        tables["production"].groupBy("fuel_id").count().join(tables["fuels"], "fuel_id")
    )
    code_counts = fuel_counts.groupBy(
        fold_case_and_accents("fuel_code").alias(LOOKUP_KEY)
    ).agg(expr("sum(count) AS facts"))
    return resolve_code(taxonomy, "fuel_code", code_counts).fillna({"facts": 0})


def read_generator_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flattened generator feed and parse its months and capacities."""
    parsed_df = records.parse_generator_records(
        DataFolder(spark, data_dir)["generator_feed"]
    )
    return parsed_df.select(
        "seq", "plant_id", *_get_typed_columns(responses.GENERATOR_JSON_FIELDS)
    )


def read_production_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flattened production feed and parse its months and measures."""
    parsed_df = records.parse_production_records(
        DataFolder(spark, data_dir)["production_feed"]
    )
    return parsed_df.select(
        "seq", "plant_id", *_get_typed_columns(responses.PRODUCTION_JSON_FIELDS)
    )


def production_by_year_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the production facts to a warehouse and read them back with their ``year`` partition."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    warehouse.commit(Replace("production", DataFolder(spark, data_dir)["production"]))
    return warehouse["production"]
