"""Helpers for building small test DataFrames and collecting results as plain Python values.

All locations, owners, plants and API responses here are synthetic test data.
"""

import json
from datetime import date
from decimal import Decimal

import pyarrow
from pyspark.sql import DataFrame, SparkSession

from gridledger.schemas import TABLES, Table
from gridledger.sources.changes import Replace
from gridledger.sources.responses import GENERATOR_JSON_FIELDS, PRODUCTION_JSON_FIELDS
from gridledger.sources.warehouse import Warehouse

DEFAULT_SNAPSHOT = {
    "plant_id": 1,
    "period": "2021-01",
    "gen_id": "G1",
    "status": "OP",
    "plant_name": "Alpha",
    "state": "TX",
    "county": "Ash",
    "entity_id": 10,
    "entity_name": "North",
    "sector_code": "utility",
    "technology": "Boilers",
    "fuel_code": "BIT",
    "operating_month": "1990-05",
    "nameplate_mw": "100",
}
DEFAULT_PRODUCTION_RECORD = {
    "plant_id": 1,
    "period": "2021-01",
    "state": "TX",
    "fuel_code": "BIT",
    "prime_mover": "ST",
    "net_generation": "10",
    "gross_generation": "11",
    "net_units": "megawatthours",
    "gross_units": "megawatthours",
}
FACETS = [
    ("state", "TX", "Texas"),
    ("state", "HI", "Hawaii"),
    ("state", "NM", "New Mexico"),
    ("technology", "Boilers", None),
    ("energy_source_code", "BIT", "Black coal"),
    ("energy_source_code", "NG", "Gas"),
    ("sector", "utility", "Utility"),
    ("status", "OP", "In service"),
    ("status", "SB", "Standby"),
    ("balancing_authority_code", "WEST", "Western grid"),
    ("fuel2002", "bit", "coal again"),
    ("fuel2002", "ALL", "Every fuel"),
    ("fuel2002", "HYG", None),
]


def make_df(ddl: str, rows) -> DataFrame:
    """Build a DataFrame from tuples. Values are cast via strings, so ``"2021-03"`` is a month."""
    table_def = Table(ddl)
    columns = {
        name: pyarrow.array(
            [None if r[i] is None else str(r[i]) for r in rows], pyarrow.string()
        )
        for i, name in enumerate(table_def.columns)
    }
    return table_def.conform(
        SparkSession.active().createDataFrame(pyarrow.table(columns))
    )


def table(name: str, columns: str, rows) -> DataFrame:
    """Build the named table from values for the space-separated ``columns``; the rest are null."""
    return _from_dicts(
        name, [dict(zip(columns.split(), row, strict=True)) for row in rows]
    )


def _from_dicts(name: str, records: list[dict]) -> DataFrame:
    table_def = TABLES[name]
    return make_df(
        table_def.ddl,
        [[r.get(column) for column in table_def.columns] for r in records],
    )


def generator_feed(*changes: dict) -> DataFrame:
    """Build snapshots in arrival order, applying each dict of overrides to valid defaults."""
    numbered = enumerate(changes, 1)
    return _from_dicts(
        "generator_feed",
        [DEFAULT_SNAPSHOT | {"seq": n} | change for n, change in numbered],
    )


def production_feed(*changes: dict) -> DataFrame:
    """Build production rows in arrival order, applying each dict of overrides to valid defaults."""
    numbered = enumerate(changes, 1)
    return _from_dicts(
        "production_feed",
        [DEFAULT_PRODUCTION_RECORD | {"seq": n} | change for n, change in numbered],
    )


def make_facets(entries=FACETS) -> DataFrame:
    numbered = [(seq, *entry) for seq, entry in enumerate(entries, 1)]
    return table("facet_values", "seq facet code description", numbered)


def make_fuels() -> DataFrame:
    fuel_rows = [
        (1, "BIT", "Coal", "Fossil"),
        (5, "NG", "Gas", "Fossil"),
        (7, "MWH", "Storage", None),
    ]
    return table("fuels", "fuel_id fuel_code subcategory category", fuel_rows)


def make_facts(*rows) -> DataFrame:
    """Build production facts from ``(plant_id, month, fuel_id, net, gross)`` tuples."""
    return table(
        "production",
        "plant_id report_month fuel_id net_generation gross_generation",
        rows,
    )


def make_intervals(*rows) -> DataFrame:
    """Build status intervals from ``(plant_id, gen_id, status, start, end)`` tuples."""
    return make_df(TABLES["status_intervals"].ddl, rows)


def make_data_page(endpoint: str, plant_id: int | None, *changes: dict) -> tuple:
    """Return a valid data page response as ``(endpoint, plant_id, body)``."""
    defaults, json_fields = {
        "generator": (DEFAULT_SNAPSHOT, GENERATOR_JSON_FIELDS),
        "production": (DEFAULT_PRODUCTION_RECORD, PRODUCTION_JSON_FIELDS),
    }[endpoint]
    data = [
        {f: (defaults | change).get(c) for c, f in json_fields.items()}
        for change in changes
    ]
    body = json.dumps({"response": {"total": len(data), "data": data}}, indent=1)
    return endpoint, plant_id, body


def make_list_response(endpoint: str, *entries: tuple) -> tuple:
    """Return a valid response listing ``(id, name)`` entries as ``(endpoint, None, body)``."""
    facets = [{"id": code, "name": name} for code, name in entries]
    return (
        endpoint,
        None,
        json.dumps({"response": {"totalFacets": len(facets), "facets": facets}}),
    )


def make_responses(*responses: tuple, first_id: int = 1) -> DataFrame:
    numbered = [
        (n, *response, 200, "2023-07-01")
        for n, response in enumerate(responses, first_id)
    ]
    columns = "response_id endpoint plant_id body http_status fetched_at"
    return table("feed_responses", columns, numbered)


def seed_warehouse(warehouse: Warehouse, **tables: DataFrame) -> None:
    warehouse.commit(*(Replace(name, df) for name, df in tables.items()))


def _to_plain_value(value):
    if type(value) is date:
        return f"{value:%Y-%m}"
    return float(value) if isinstance(value, Decimal) else value


def collect_in_order(result: DataFrame, columns: str = "*") -> list:
    """Collect rows as tuples of plain Python values, or as scalars for a single column."""
    records = [
        tuple(map(_to_plain_value, row))
        for row in result.select(*columns.split()).collect()
    ]
    return [row if len(row) > 1 else row[0] for row in records]


def rows(result: DataFrame, columns: str = "*") -> list:
    """Return the output of :func:`collect_in_order`, sorted with nulls first."""

    def sort_key(row):
        return [
            (value is not None, value)
            for value in (row if type(row) is tuple else [row])
        ]

    return sorted(collect_in_order(result, columns), key=sort_key)


def collect_tables(warehouse: Warehouse) -> dict[str, list]:
    """Collect the rows of every existing table so that warehouses can be compared."""
    return {name: rows(warehouse[name]) for name in TABLES if warehouse.has_table(name)}
