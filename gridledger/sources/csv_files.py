"""Read and write the two CSV reference datasets: the plant atlas and the fuel taxonomy."""

from collections.abc import Container, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from gridledger.functions.parsing import blank_to_null, parse_decimal, parse_integer
from gridledger.operators.numbering import number_sliced_rows
from gridledger.schemas import COORDINATE_TYPE, TABLES
from gridledger.scratch import materialize, scratch_scope

# Quotes are doubled inside quoted values, and backslashes are ordinary characters (RFC 4180).
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Only unquoted empty fields are null. Spark's default nullValue also matches quoted empty strings.
_READ_OPTIONS = _CSV_OPTIONS | {"enforceSchema": False, "nullValue": "\0"}
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_COMPLETE_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

# Alternative headers used in the published files, in lowercase.
_ATLAS_HEADER_ALIASES = {"plant_code": "plant_id", "state": "state_name"}
_TAXONOMY_HEADER_ALIASES = {
    "id": "fuel_id",
    "code": "fuel_code",
    "symbol": "fuel_code",
    "name": "fuel_description",
    "fueldescription": "fuel_description",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header to a new folder, preserving values exactly."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Return whether any CSV line is an incomplete record. This scan can be split across tasks."""
    return (
        not spark.read.text(str(path))
        .filter(~col("value").rlike(_COMPLETE_RECORD_PATTERN))
        .isEmpty()
    )


def _read_raw_csv(spark: SparkSession, path: str, line_breaks: bool) -> DataFrame:
    """Read all columns as strings and drop whitespace-only lines, which multiLine mode keeps."""
    raw_df = spark.read.options(**_READ_OPTIONS, multiLine=line_breaks).csv(str(path))
    first_column, *other_columns = (
        f"`{header.replace('`', '``')}`" for header in raw_df.columns
    )
    blank_conditions = [
        rf"{first_column} RLIKE r'\A[\x00-\x20]+\z'",
        *(f"{c} IS NULL" for c in other_columns),
    ]
    return raw_df.filter(f"({' AND '.join(blank_conditions)}) IS NOT TRUE")


def _read_by_header(
    spark: SparkSession,
    path: str,
    table: str,
    aliases: Mapping[str, str],
    required_columns: Sequence[str],
    line_breaks: bool = True,
) -> DataFrame:
    """Read the table's columns that are present in the CSV files, ignoring header order and case.

    An explicit CSV schema would bind by position, so columns are read as strings and selected by
    name. The files are parsed once and materialized as Parquet. If ``line_no`` is missing, rows are
    numbered by file and position, using per-split row counts to avoid a sort.
    """
    raw_df = _read_raw_csv(spark, path, line_breaks)
    file_headers = {header.strip().lower(): header for header in raw_df.columns}
    header_map = {
        name: file_headers[alias]
        for alias, name in aliases.items()
        if alias in file_headers
    } | file_headers
    require_columns(str(path), header_map, required_columns)
    columns = [
        (parse_integer if data_type == "bigint" else expr)(
            f"`{header_map[name]}`"
        ).alias(name)
        for name, data_type in TABLES[table].types.items()
        if name in header_map
    ]
    if "line_no" in header_map:
        return materialize(raw_df.select(*columns))
    split_key = expr(
        "struct(_metadata.file_path, _metadata.file_block_start) AS _slice"
    )
    indexed_df = raw_df.select(
        *columns, split_key, expr("monotonically_increasing_id() AS _slot")
    )
    with scratch_scope(spark) as materialize_result:
        numbered_df = number_sliced_rows(materialize(indexed_df), [], "line_no")
        return materialize_result(
            numbered_df.selectExpr("line_no", "* EXCEPT (line_no)")
        )


def require_columns(
    source: str, available_columns: Container[str], required_columns: Sequence[str]
) -> None:
    """Raise if a required column is missing, since treating it as blank would erase stored values."""
    if missing_columns := [
        name for name in required_columns if name not in available_columns
    ]:
        raise ValueError(f"{source} has no column for {', '.join(missing_columns)}")


def read_atlas_csv(
    spark: SparkSession, path: str, line_breaks: bool | None = None
) -> DataFrame:
    """Read ``plant_atlas`` with coordinates as strings. Each job checks its own required columns.

    ``line_breaks`` says whether any value spans multiple lines. If so, each file is read by one
    task; otherwise large files are split across tasks. Rows and line numbers are the same in both
    modes. If omitted, it is detected with an extra scan.
    """
    if line_breaks is None:
        line_breaks = has_line_breaks(spark, path)
    return _read_by_header(
        spark, path, "plant_atlas", _ATLAS_HEADER_ALIASES, ["plant_id"], line_breaks
    )


def read_taxonomy_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``fuel_taxonomy``, which identifies fuels by code, by ID or by both."""
    required_columns = ["category", "subcategory"]
    return _read_by_header(
        spark, path, "fuel_taxonomy", _TAXONOMY_HEADER_ALIASES, required_columns
    )


def parse_atlas(atlas: DataFrame, *required_columns: str) -> DataFrame:
    """Convert blanks to null, parse coordinates, and flag parse failures as ``unreadable``.

    The atlas must contain ``required_columns``. Other missing columns are filled with nulls.
    """
    require_columns("The atlas", atlas.columns, required_columns)
    missing_columns = [
        name for name in TABLES["plant_atlas"].columns if name not in atlas.columns
    ]
    atlas = atlas.selectExpr(
        "*", *(f"string(NULL) AS {name}" for name in missing_columns)
    )
    axes = ("latitude", "longitude")
    unreadable_sql = " OR ".join(
        f"{axis}_text IS NOT NULL AND {axis} IS NULL" for axis in axes
    )
    return atlas.withColumns(
        {name: blank_to_null(name) for name in ("plant_name", "county", "state_name")}
        | {f"{axis}_text": blank_to_null(axis) for axis in axes}
        | {axis: parse_decimal(axis, COORDINATE_TYPE) for axis in axes}
    ).withColumn("unreadable", expr(unreadable_sql))
