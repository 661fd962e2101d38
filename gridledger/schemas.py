"""The declared schema, key and file layout of every input and warehouse table."""

from collections.abc import Container
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

CAPACITY_TYPE = "decimal(6,2)"
CAPACITY_TOTAL_TYPE = "decimal(16,2)"
GENERATION_TYPE = "decimal(14,2)"
GENERATION_TOTAL_TYPE = "decimal(24,2)"
COORDINATE_TYPE = "decimal(9,6)"

YEAR_PARTITION_COLUMN = "year"
PLANT_BUCKET_COLUMN = "plant_bucket"
# The year partition for rows that have no date yet, such as runs that are still open.
UNDATED_YEAR = 9999


class TableProvider(Protocol):
    """Anything that returns DataFrames by table name: a warehouse, a data folder or a dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


def _parse_column_types(ddl: str) -> dict[str, str]:
    return dict(field.split(" ") for field in ddl.split(", ") if field)


@dataclass(frozen=True)
class Table:
    """A table's schema, merge key and partitioning.

    ``dated_by`` names the column to partition by year, and ``by_plant`` adds plant id hash buckets.
    ``notes`` is the DDL of nullable metadata columns that jobs store for internal use.
    """

    ddl: str
    key: tuple[str, ...] = ()
    by_plant: bool = False
    dated_by: str | None = None
    notes: str = ""

    @property
    def types(self) -> dict[str, str]:
        return _parse_column_types(self.ddl)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def kept(self) -> "Table":
        """The physical table definition, including the metadata columns in ``notes``."""
        return replace(self, ddl=", ".join(filter(None, [self.ddl, self.notes])))

    @property
    def hidden(self) -> list[str]:
        """The metadata and partition columns that are hidden from readers."""
        year_columns = (
            [] if self.dated_by == "report_month" else [YEAR_PARTITION_COLUMN]
        )
        return [
            *_parse_column_types(self.notes),
            "write",
            *year_columns,
            PLANT_BUCKET_COLUMN,
        ]

    @property
    def order(self) -> list[str]:
        """The file sort order. Months come first so that file statistics allow data skipping."""
        month_columns = [
            c for c in ("report_month", "last_month", "start_month") if c in self.types
        ]
        return [
            *(month_columns if self.dated_by else []),
            *(self.key or self.columns[:1]),
        ]

    def partitions(
        self, num_buckets: int, available_columns: Container[str]
    ) -> dict[str, str]:
        """Return SQL expressions for the partition columns derivable from ``available_columns``."""
        partition_exprs = {}
        if self.dated_by in available_columns:
            partition_exprs[YEAR_PARTITION_COLUMN] = (
                f"coalesce(year({self.dated_by}), {UNDATED_YEAR})"
            )
        if self.by_plant:
            partition_exprs[PLANT_BUCKET_COLUMN] = (
                f"int(pmod(xxhash64(bigint(plant_id)), {num_buckets:d}))"
            )
        return partition_exprs

    def conform(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Select and cast this table's columns in schema order, followed by ``extra_exprs``."""
        missing = (
            _parse_column_types(self.notes).keys() - df.columns if self.notes else ()
        )
        cast_exprs = (
            f"CAST({'NULL' if c in missing else c} AS {t}) {c}"
            for c, t in self.types.items()
        )
        return df.selectExpr(*cast_exprs, *extra_exprs)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame that the optimizer can prune from joins and unions."""
        nulls = ", ".join(f"CAST(NULL AS {t}) AS {c}" for c, t in self.types.items())
        return spark.sql(f"SELECT {nulls} WHERE false")


_GENERATOR_FIELDS = (
    "gen_id string, status string, plant_name string, state string, county string, "
    "entity_id bigint, entity_name string, sector_code string, technology string, "
    "fuel_code string, ba_code string"
)
_CAPACITY_FIELDS = f"nameplate_mw {CAPACITY_TYPE}, summer_mw {CAPACITY_TYPE}, winter_mw {CAPACITY_TYPE}"
_FACT_KEY_FIELDS = "plant_id bigint, report_month date, fuel_id bigint"
_MEASURE_FIELDS = (
    f"net_generation {GENERATION_TYPE}, gross_generation {GENERATION_TYPE}, "
    "net_units string, gross_units string"
)
_INTERVAL_FIELDS = (
    "plant_id bigint, gen_id string, status string, start_month date, end_month date"
)
_LOOKUP_TABLE = Table(
    "lookup_id bigint, code string, description string", ("lookup_id",)
)
_GENERATOR_KEY = ("plant_id", "gen_id")
_FACT_KEY = ("plant_id", "report_month", "fuel_id")
_FACT_TABLE_OPTIONS = {"key": _FACT_KEY, "by_plant": True, "dated_by": "report_month"}
# Keyed by generator, as its runs form one history. See gridledger.operators.runs for the metadata columns.
_INTERVAL_TABLE_OPTIONS = {
    "key": _GENERATOR_KEY,
    "by_plant": True,
    "dated_by": "reach_end",
    "notes": "missing array<date>, reach_start date, reach_end date",
}
# One row per generator and year in each load or batch, with a slot per month (null if no data).
_MONTHLY_STATUS_TABLE = Table(
    "plant_id bigint, gen_id string, last_month date, "
    "slots array<struct<seq:bigint,record_no:int,state:struct<status:string>>>",
    _GENERATOR_KEY,
    by_plant=True,
    dated_by="last_month",
)

INPUT_TABLES = {
    "feed_responses": Table(
        "response_id bigint, endpoint string, plant_id bigint, fetched_at timestamp, "
        "http_status int, body string"
    ),
    "fetch_log": Table("response_id bigint, request_id bigint, page_offset bigint"),
    "generator_feed": Table(
        f"seq bigint, plant_id bigint, period string, {_GENERATOR_FIELDS}, operating_month string, "
        "nameplate_mw string, summer_mw string, winter_mw string"
    ),
    "production_feed": Table(
        "seq bigint, plant_id bigint, period string, state string, fuel_code string, "
        "prime_mover string, net_generation string, gross_generation string, "
        "net_units string, gross_units string"
    ),
    "plant_atlas": Table(
        "line_no bigint, plant_id bigint, plant_name string, county string, state_name string, "
        "latitude string, longitude string, remark string"
    ),
    "facet_values": Table("seq bigint, facet string, code string, description string"),
    "fuel_taxonomy": Table(
        "line_no bigint, fuel_id bigint, fuel_code string, fuel_description string, "
        "category string, subcategory string"
    ),
}

# Reporting tables. Counties, sectors and fuel classes are denormalized into the rows that use them
# to avoid a chain of joins in every report.
STORED_TABLES = {
    "fuels": Table(
        "fuel_id bigint, fuel_code string, fuel_description string, subcategory string, "
        "category string",
        ("fuel_id",),
    ),
    "entities": Table(
        "entity_id bigint, entity_name string, sector_code string, sector_name string",
        ("entity_id",),
    ),
    "plants": Table(
        "plant_id bigint, plant_name string, state string, county_name string, "
        f"latitude {COORDINATE_TYPE}, longitude {COORDINATE_TYPE}",
        ("plant_id",),
        by_plant=True,
    ),
    "generators": Table(
        "plant_id bigint, gen_id string, entity_id bigint, technology string, fuel_id bigint, "
        f"ba_code string, {_CAPACITY_FIELDS}, operating_month date",
        _GENERATOR_KEY,
    ),
    "status_intervals": Table(_INTERVAL_FIELDS, **_INTERVAL_TABLE_OPTIONS),
    "production": Table(
        f"{_FACT_KEY_FIELDS}, {_MEASURE_FIELDS}", **_FACT_TABLE_OPTIONS
    ),
}

LOOKUP_TABLES = {
    "states": _LOOKUP_TABLE,
    "technologies": _LOOKUP_TABLE,
    "sectors": _LOOKUP_TABLE,
    "statuses": _LOOKUP_TABLE,
    "balancing_authorities": _LOOKUP_TABLE,
    "counties": Table(
        "county_id bigint, state string, county_name string", ("county_id",)
    ),
    "fuel_categories": Table("category_id bigint, category string", ("category_id",)),
    "fuel_subcategories": Table(
        "subcategory_id bigint, subcategory string, category_id bigint",
        ("subcategory_id",),
    ),
}

# Internal tables for job state and operational monitoring.
WORKING_TABLES = {
    "quarantine": Table(
        "source string, seq bigint, record_no int, plant_id bigint, reason string, "
        "bad_value string, payload string, payload_hash bigint",
        ("source", "seq", "record_no", "payload_hash"),
    ),
    "response_log": Table(
        "response_id bigint, endpoint string, plant_id bigint, outcome string, records bigint",
        ("response_id",),
    ),
    "listed_plants": Table(
        "feed string, plant_id bigint, plant_name string", ("feed", "plant_id")
    ),
    "accepted_generator_records": Table(
        f"seq bigint, record_no int, plant_id bigint, report_month date, {_GENERATOR_FIELDS}, "
        f"operating_month date, {_CAPACITY_FIELDS}"
    ),
    "accepted_production_records": Table(
        f"seq bigint, record_no int, {_FACT_KEY_FIELDS}, state string, prime_mover string, {_MEASURE_FIELDS}"
    ),
    "generator_history": Table(
        "plant_id bigint, gen_id string, version_no int, start_month date, end_month date, "
        f"entity_id bigint, fuel_code string, nameplate_mw {CAPACITY_TYPE}, is_latest boolean",
        _GENERATOR_KEY,
    ),
    "change_log": Table(
        "version bigint, table_name string, subject_id bigint, action string, "
        "changed_columns array<string>, old_row string, new_row string",
        ("version", "table_name", "subject_id"),
    ),
    "constraint_violations": Table("rule string, violations bigint", ("rule",)),
    "ingested_snapshots": _MONTHLY_STATUS_TABLE,
    "status_snapshots": _MONTHLY_STATUS_TABLE,
    "status_runs": Table(
        f"{_INTERVAL_FIELDS}, snapshots bigint", **_INTERVAL_TABLE_OPTIONS
    ),
    "current_fleet": Table(
        "plant_id bigint, gen_id string, first_month date, last_month date, status string, "
        f"entity_id bigint, nameplate_mw {CAPACITY_TYPE}",
        _GENERATOR_KEY,
        by_plant=True,
    ),
    "streamed_production": Table(
        f"{_FACT_KEY_FIELDS}, seq bigint, {_MEASURE_FIELDS}", **_FACT_TABLE_OPTIONS
    ),
    "generation_revisions": Table(
        f"{_FACT_KEY_FIELDS}, prime_mover string, seq bigint, record_no int, net_generation {GENERATION_TYPE}, "
        f"old_seq bigint, old_net {GENERATION_TYPE}",
        **_FACT_TABLE_OPTIONS,
    ),
    "monthly_generation": Table(
        "report_month date, fuel_id bigint, records bigint, measured bigint, "
        f"net_generation {GENERATION_TOTAL_TYPE}",
        ("report_month", "fuel_id"),
    ),
    "fetch_health": Table(
        "endpoint string, hour_start timestamp, responses bigint, unusable bigint, records bigint",
        ("endpoint", "hour_start"),
    ),
}

TABLES = INPUT_TABLES | STORED_TABLES | LOOKUP_TABLES | WORKING_TABLES
