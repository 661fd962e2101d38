"""Generate small tables of edge-case data that still satisfy their key constraints.

Values are sampled from small pools, so ties, conflicts and overlaps are common, and nullable
columns are often null. All data, including the malformed response bodies, is synthetic.
"""

import json
import random
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow
from pyarrow import parquet

from gridledger.schemas import TABLES
from gridledger.sources.responses import (
    GENERATOR_JSON_FIELDS,
    PLANT_LIST_ENDPOINTS,
    PRODUCTION_JSON_FIELDS,
)

PLANTS = [-5, 0, *range(1, 13), 2**62]
MONTHS = [date(year, month, 1) for year in (2020, 2021, 2022) for month in range(1, 13)]
STATES = ["TX", "TX", "TX", "HI", "HI", "NM", "tx", "ZZ"]
STATE_NAMES = ["Texas", "TEXAS", "Hawaii", "Hawaïi", "New Mexico", "Texas ", "NA", ""]
COUNTIES = [
    "NA",
    "NA",
    "NA",
    "na",
    "Doña",
    "DONA",
    "dona ",
    "Dnoa",
    "Oak",
    "Oaks",
    "",
    "it's",
]
NAMES = [
    "North",
    "NORTH",
    "Nörth",
    "South",
    "South ",
    "",
    "NA",
    "x" * 101,
    'a,"b"\\\n',
    "電力",
]
FUELS = ["BIT", "BIT", "NG", "NG", "bit", "OOG", "MWH", "SUN", "ALL", "all", "NG "]
CAPACITIES = ["0", "0.01", "1.5", "100", "100", "-3", "9999.99"]
GENERATION = [
    "0",
    "0.01",
    "10",
    "10",
    "12",
    "-10",
    "250.5",
    "999999.99",
    "999999999999.99",
]
EDGE_CASE_NUMBERS = ["1.005", "-0.005", " 7 ", "1e2", ".5", "+4.", "", "n/a", "1e13"]
TECHNOLOGIES = ["Boilers", "BOILERS", "Dams"]
STATUSES = ["OP", "OP", "OP", "SB", "OS", "op", ""]
AUTHORITIES = ["WEST", "west", "EAST", "UNKNOWN"]
SECTORS = ["utility", "Utility", "industry"]
UNITS = ["megawatthours"] * 4 + [
    "MegaWatthoúrs",
    "megawatthours ",
    "kilowatthours",
    "GWh",
    "",
]

CODE_LISTS = {
    "state": ["TX", "tx", "HI", "NM"],
    "technology": TECHNOLOGIES,
    "energy_source_code": ["BIT", "bit", "NG", "OOG", "MWH"],
    "sector": SECTORS,
    "status": ["OP", "SB", "OS"],
    "balancing_authority_code": ["WEST", "West"],
    "fuel2002": ["ALL", "SUN", "ng"],
}

# Candidate values keyed by column name, or by name and type where the name is ambiguous.
VALUE_POOLS = {
    "plant_id": PLANTS,
    "entity_id": [-1, *range(14)],
    "fuel_id": range(9),
    "gen_id": ["1", "01", "GT1", "gt1", "", "LONGNAME"],
    "period": [f"{month:%Y-%m}" for month in MONTHS[17:29]] + ["2021-13", "2021-7"],
    "status": STATUSES,
    "state": STATES,
    "state_name": STATE_NAMES,
    "technology": TECHNOLOGIES,
    "fuel_code": FUELS,
    "ba_code": AUTHORITIES,
    "sector_code": SECTORS,
    "prime_mover": ["ST", "st", "GT"],
    "subcategory": ["Coal", "Coal", "coal", "Gas", "Storage", "storage", "a.b `c`"],
    "category": ["Fossil", "Other", "Unclassified"],
    "operating_month string": ["1990-05", "2021-12", "2022-03"] * 4 + ["soon"],
    **dict.fromkeys(
        ["report_month", "start_month", "end_month", "operating_month"], MONTHS
    ),
    **dict.fromkeys(["county", "county_name"], COUNTIES),
    **dict.fromkeys(["plant_name", "entity_name", "sector_name"], NAMES),
    **dict.fromkeys(["fuel_description", "remark"], NAMES),
    **dict.fromkeys(["nameplate_mw", "summer_mw", "winter_mw"], CAPACITIES),
    **dict.fromkeys(["net_generation", "gross_generation"], GENERATION),
    **dict.fromkeys(["net_units", "gross_units"], UNITS),
    "latitude": ["40", "40", "40.1", "39.9", "90", "91"],
    "longitude": ["-100", "-100", "-100.2", "180"],
}

# Per table: row count before deduplication, non-nullable columns and unique key columns.
TABLE_SPECS = {
    "generator_feed": (900, ["plant_id"], ["seq"]),
    "production_feed": (900, ["plant_id"], ["seq"]),
    "plant_atlas": (22, [], ["line_no"]),
    "fuel_taxonomy": (12, [], ["line_no"]),
    "fuels": (20, ["fuel_id", "fuel_code"], ["fuel_id"]),
    "entities": (6, ["entity_id"], ["entity_id"]),
    "plants": (20, ["plant_id", "state", "county_name"], ["plant_id"]),
    "generators": (70, ["plant_id", "gen_id"], ["plant_id", "gen_id"]),
    "status_intervals": (
        260,
        ["plant_id", "gen_id", "start_month", "end_month"],
        TABLES["status_intervals"].columns,
    ),
    "production": (1500, TABLES["production"].key, TABLES["production"].key),
}

_ARROW_TYPES = {
    "bigint": pyarrow.int64(),
    "int": pyarrow.int32(),
    "string": pyarrow.string(),
    "date": pyarrow.date32(),
    "timestamp": pyarrow.timestamp("us", "UTC"),
    **{
        f"decimal({p},{s})": pyarrow.decimal128(p, s)
        for p, s in [(6, 2), (14, 2), (9, 6)]
    },
}


def _generate_value(rng: random.Random, column: str, data_type: str):
    pool = VALUE_POOLS.get(f"{column} {data_type}", VALUE_POOLS[column])
    if data_type.startswith("decimal"):
        return Decimal(rng.choice(pool))
    is_numeric = column.endswith(("_mw", "_generation", "itude"))
    return rng.choice(EDGE_CASE_NUMBERS if is_numeric and rng.random() < 0.2 else pool)


def _generate_row(
    rng: random.Random, table_name: str, seq: int, required_cols: Sequence[str] = ()
) -> dict:
    row = {}
    for column, data_type in TABLES[table_name].types.items():
        if column in ("seq", "line_no"):
            row[column] = seq
        elif column in required_cols or rng.random() > 0.08:
            row[column] = _generate_value(rng, column, data_type)
    return row


def _generate_rows(rng: random.Random, table_name: str) -> list[dict]:
    row_count, required_cols, key_cols = TABLE_SPECS[table_name]
    candidates = [
        _generate_row(rng, table_name, i * 3 - 7, required_cols)
        for i in range(row_count)
    ]
    rows = list({tuple(map(row.get, key_cols)): row for row in candidates}.values())
    if table_name.endswith("_feed"):
        return rows + rng.choices(rows, k=40)
    excluded_plants = rng.sample(PLANTS, 3)
    return [row for row in rows if row.get("plant_id") not in excluded_plants]


def _generate_code_lists(rng: random.Random) -> list[dict]:
    entries = [
        (facet, code)
        for facet, codes in CODE_LISTS.items()
        for code in [*codes * 2, None]
    ]
    rng.shuffle(entries)
    descriptions = rng.choices([*STATE_NAMES[:5], None], k=len(entries))
    return [
        {"seq": seq, "facet": facet, "code": code, "description": description}
        for seq, ((facet, code), description) in enumerate(zip(entries, descriptions))
    ]


def _generate_body(rng: random.Random, endpoint: str) -> str | None:
    row_count = rng.choice([0, 1, 5, 12, 12, 12])
    if endpoint in PLANT_LIST_ENDPOINTS:
        json_fields = (
            GENERATOR_JSON_FIELDS if endpoint == "generator" else PRODUCTION_JSON_FIELDS
        )
        rows = [_generate_row(rng, f"{endpoint}_feed", 0) for _ in range(row_count)]
        data = [
            {json_fields[c]: value for c, value in row.items() if c in json_fields}
            for row in rows
        ]
        response = {"total": rng.choice([row_count, str(row_count), 30]), "data": data}
    else:
        plant_ids = rng.choices([*PLANTS, "007", "x", None, str(2**63)], k=row_count)
        facets = [
            {"id": plant_id, "name": rng.choice([*NAMES, None])}
            for plant_id in plant_ids
        ]
        response = {"totalFacets": row_count, "facets": facets}
    valid_body = json.dumps({"response": response}, indent=rng.choice([None, 1]))
    invalid_bodies = [
        valid_body[:-1],
        valid_body + valid_body,
        f"[{valid_body}]",
        '{"error": "busy"}',
        "{}",
        "",
        None,
    ]
    return valid_body if rng.random() < 0.8 else rng.choice(invalid_bodies)


def _generate_responses(rng: random.Random) -> list[dict]:
    endpoints = rng.choices(
        [*PLANT_LIST_ENDPOINTS] * 5 + [*PLANT_LIST_ENDPOINTS.values()], k=110
    )
    return [
        {
            "response_id": i**2,
            "endpoint": endpoint,
            "plant_id": (
                rng.choice([*PLANTS, 40, 41, None])
                if endpoint in PLANT_LIST_ENDPOINTS
                else None
            ),
            "fetched_at": datetime(2023, 7, 1, tzinfo=UTC)
            + timedelta(hours=rng.uniform(0, 5)),
            "http_status": rng.choice([200] * 12 + [503, None]),
            "body": _generate_body(rng, endpoint),
        }
        for i, endpoint in enumerate(endpoints)
    ]


def _generate_fetch_log(rng: random.Random, responses: list[dict]) -> list[dict]:
    logged_ids = [
        response["response_id"] for response in responses if rng.random() < 0.7
    ]
    return [
        {
            "response_id": response_id,
            "request_id": response_id % 5,
            "page_offset": rng.choice([None, 0, 12, 24]),
        }
        for response_id in logged_ids
    ]


def write_tables(
    output_dir: Path, seed: int = 0, empty_tables: Sequence[str] = ()
) -> Path:
    """Write all input and warehouse tables to ``output_dir``, with no rows in ``empty_tables``."""
    rng = random.Random(seed)
    tables = {name: _generate_rows(rng, name) for name in TABLE_SPECS}
    tables |= {
        "facet_values": _generate_code_lists(rng),
        "feed_responses": _generate_responses(rng),
    }
    tables["fetch_log"] = _generate_fetch_log(
        random.Random(seed), tables["feed_responses"]
    )
    for name, rows in tables.items():
        rng.shuffle(rows)
        schema = pyarrow.schema(
            {c: _ARROW_TYPES[t] for c, t in TABLES[name].types.items()}
        )
        table = pyarrow.Table.from_pylist([] if name in empty_tables else rows, schema)
        parquet.write_table(table, output_dir / f"{name}.parquet")
    return output_dir
