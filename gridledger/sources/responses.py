"""Validate saved API responses and flatten their records.

A data page is ``{"response": {"total": N, "data": [...]}}`` and a list is
``{"response": {"totalFacets": N, "facets": [{"id": ..., "name": ...}]}}``. Every scalar is declared
as a string so that both quoted and unquoted values are accepted.
"""

from collections.abc import Iterable, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamReader

from gridledger.domain import ARRIVAL_ORDER
from gridledger.functions.parsing import parse_id, parse_integer
from gridledger.operators.groups import keep_first_per_group
from gridledger.operators.numbering import number_lookup_entries
from gridledger.schemas import INPUT_TABLES
from gridledger.sizes import repartition_for_parsing

# Mappings from column names to the API's JSON field names.
GENERATOR_JSON_FIELDS = {
    "period": "period",
    "gen_id": "generatorid",
    "status": "status",
    "plant_name": "plantName",
    "state": "stateid",
    "county": "county",
    "entity_id": "entityid",
    "entity_name": "entityName",
    "sector_code": "sector",
    "technology": "technology",
    "fuel_code": "energy_source_code",
    "ba_code": "balancing_authority_code",
    "operating_month": "operating-year-month",
    "nameplate_mw": "nameplate-capacity-mw",
    "summer_mw": "net-summer-capacity-mw",
    "winter_mw": "net-winter-capacity-mw",
}
PRODUCTION_JSON_FIELDS = {
    "period": "period",
    "state": "state",
    "fuel_code": "fuel2002",
    "prime_mover": "primeMover",
    "net_generation": "generation",
    "gross_generation": "gross-generation",
    "net_units": "generation-units",
    "gross_units": "gross-generation-units",
}
LIST_JSON_FIELDS = {"code": "id", "description": "name"}

# Maps each feed's endpoint to the endpoint that lists its plants.
PLANT_LIST_ENDPOINTS = {"generator": "plantid", "production": "plantCode"}

_FILE_NAME_PATTERN = r"\A(\d+)-(\w+)(?:-(\d+))?\.json\z"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', '_misfit')"
)
# Matches a number that the JSON parser would alter by converting it to a double.
_FLOAT_PATTERN = (
    r"\s*+(?=-0|-?\d++[.eE])(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?)\s*+[,}]"
)
# Looks behind a colon, skipping whitespace, and captures an empty group if a JSON key ends there. A
# quote after a word character must be a closing quote, so this never matches inside a string.
_AFTER_KEY_PATTERN = r'(?<=(?:\w"(?<name>)|[\s\S]\S)\s{0,1000000000}:)\k<name>'
# Anchors on colons, which are far less frequent than quotes, and fails fast on quoted values.
_UNQUOTED_FLOAT_PATTERN = rf':(?!")(?={_FLOAT_PATTERN}){_AFTER_KEY_PATTERN}\s*+\1'
# Marks both ends of the wrapper around a body. It is random so that no body can forge the end marker.
_SENTINEL = f"seal_{uuid4().hex}"


def read_response_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read responses saved one per file, named ``<response id>-<endpoint>[-<plant id>].json``.

    Pass ``spark.read`` or ``spark.readStream``. The result has the ``feed_responses`` columns.
    """
    file_name = "_metadata.file_name"
    response_id, endpoint, plant_id = (
        f"regexp_extract({file_name}, r'{_FILE_NAME_PATTERN}', {n})" for n in (1, 2, 3)
    )
    invalid_name_error = (
        f"raise_error(concat('Not the name of a response file: ', {file_name}))"
    )
    raw_df = reader.text(
        folder, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    return raw_df.selectExpr(
        f"try_cast({response_id} AS bigint) AS response_id",
        f"if({response_id} = '', {invalid_name_error}, {endpoint}) AS endpoint",
        f"try_cast({plant_id} AS bigint) AS plant_id",
        "_metadata.file_modification_time AS fetched_at",
        "200 AS http_status",
        "value AS body",
    )


def _build_record_schema(fields: Iterable[str]) -> str:
    return f"struct<{', '.join(f'`{field}`: string' for field in fields)}>"


def _build_body_schema(data: str, facets: str) -> str:
    """Return the response body schema, given the element types of its two arrays."""
    response_fields = f"total: string, totalFacets: string, data: array<{data}>, facets: array<{facets}>"
    return f"struct<error: string, response: struct<{response_fields}>>"


def _parse_with_sentinel_sql(body_sql: str, value_type: str, sentinel_json: str) -> str:
    """Return SQL that parses the array ``[body, sentinel]`` so trailing content can be detected."""
    wrapped_sql = (
        f"""concat('{{"{_SENTINEL}": [', {body_sql}, ', {sentinel_json}]}}')"""
    )
    return f"from_json({wrapped_sql}, '{_SENTINEL} array<{value_type}>, _misfit string', {_STRICT_JSON_OPTIONS})"


def _is_complete_json_sql(column: str, sentinel_sql: str) -> str:
    """Return SQL that checks :func:`_parse_with_sentinel_sql` read one complete value of its type."""
    return f"{column}._misfit IS NULL AND size({column}.{_SENTINEL}) = 2 AND {sentinel_sql} = '{_SENTINEL}'"


def _parse_bodies(responses: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Add the parsed body fields and ``is_object``, true if the body is one complete JSON object.

    A body that matches the schema (``regular``) is parsed once. The parser nulls an entire array if
    one element has the wrong type, and reports this the same way as malformed JSON. Those few
    bodies are revalidated, and if well-formed (``odd``), their arrays are parsed element by element.
    """
    element_schemas = {
        "data": _build_record_schema(fields),
        "facets": _build_record_schema(LIST_JSON_FIELDS.values()),
    }
    quote_floats_sql = (
        f"""regexp_replace(body, r'{_UNQUOTED_FLOAT_PATTERN}', ':"$1"')"""
    )
    parse_sql = _parse_with_sentinel_sql(
        quote_floats_sql,
        _build_body_schema(**element_schemas),
        f'{{"error": "{_SENTINEL}"}}',
    )
    matches_schema = _is_complete_json_sql("read", f"get(read.{_SENTINEL}, 1).error")
    starts_with_brace = r"body RLIKE r'\A\s*\{'"
    syntax_check_sql = _parse_with_sentinel_sql("body", "string", f'"{_SENTINEL}"')
    is_well_formed = _is_complete_json_sql("checked", f"get(checked.{_SENTINEL}, 1)")
    fallback_parse_sql = (
        f"from_json({quote_floats_sql}, '{_build_body_schema('string', 'string')}')"
    )
    return (
        responses.selectExpr("*", f"{parse_sql} AS read")
        .selectExpr("*", f"if({matches_schema}, read.{_SENTINEL}[0], NULL) AS regular")
        .selectExpr(
            "*",
            f"if(regular IS NULL AND {starts_with_brace}, {syntax_check_sql}, NULL) AS checked",
        )
        .selectExpr("*", f"if({is_well_formed}, {fallback_parse_sql}, NULL) AS odd")
        .selectExpr(
            *responses.columns,
            "regular IS NOT NULL OR odd IS NOT NULL AS is_object",
            "coalesce(regular.error, odd.error) AS error",
            "coalesce(regular.response.total, odd.response.total) AS total",
            "coalesce(regular.response.totalFacets, odd.response.totalFacets) AS total_facets",
            *(
                f"coalesce(regular.response.{array_column}, "
                f"transform(odd.response.{array_column}, item -> from_json(item, '{schema}'))) AS {array_column}"
                for array_column, schema in element_schemas.items()
            ),
        )
    )


def classify_responses(
    responses: DataFrame, fields: Iterable[str] = ("period",)
) -> DataFrame:
    """Add each response's ``outcome``, ``records``, reported ``total``, ``data`` and ``facets``.

    ``fields`` lists the JSON fields to keep from each record in ``data``.
    """
    outcome_sql = """CASE
        WHEN NOT http_status <=> 200 THEN 'http_error'
        WHEN NOT is_object THEN 'malformed'
        WHEN error IS NOT NULL THEN 'error'
        WHEN try_cast(total AS double) = 0 OR try_cast(total_facets AS double) = 0 THEN 'empty'
        WHEN size(data) > 0 OR size(facets) > 0 THEN 'ok'
        ELSE 'no_data' END"""
    record_count_sql = (
        "if(outcome = 'ok', if(size(data) > 0, size(data), size(facets)), 0L)"
    )
    return (
        _parse_bodies(responses, fields)
        .selectExpr(
            *responses.columns,
            "data",
            "facets",
            "try_cast(total AS bigint) AS total",
            f"{outcome_sql} AS outcome",
        )
        .selectExpr("*", f"{record_count_sql} AS records")
    )


def _explode_responses(
    classified_df: DataFrame, array_column: str, json_fields: Mapping[str, str]
) -> DataFrame:
    """Return one row per element of ``array_column``, plus one per unusable response.

    ``seq`` is the response ID and ``record_no`` is the array index. An unusable response has a null
    ``record_no``, with its outcome in ``reason`` and its body in ``payload``.
    """
    return (
        classified_df.selectExpr(
            "response_id AS seq",
            "endpoint",
            "plant_id",
            "nullif(outcome, 'ok') AS reason",
            "if(outcome = 'ok', NULL, body) AS payload",
            f"if(outcome = 'ok', {array_column}, NULL) AS items",
        )
        .selectExpr("* EXCEPT (items)", "posexplode_outer(items) AS (record_no, item)")
        .filter("record_no IS NOT NULL OR reason IS NOT NULL")
        .selectExpr(
            "'feed_responses' AS source",
            "* EXCEPT (item)",
            *(f"item.`{field}` AS {column}" for column, field in json_fields.items()),
        )
    )


def _flatten_data_pages(
    responses: DataFrame, endpoint: str, json_fields: Mapping[str, str]
) -> DataFrame:
    pages = repartition_for_parsing(
        responses.filter(col("endpoint") == endpoint), "response_id"
    )
    return _explode_responses(
        classify_responses(pages, json_fields.values()), "data", json_fields
    ).drop("endpoint")


def flatten_generator_responses(responses: DataFrame) -> DataFrame:
    """Flatten generator responses into the ``generator_feed`` columns."""
    records = _flatten_data_pages(responses, "generator", GENERATOR_JSON_FIELDS)
    return records.withColumn("entity_id", parse_integer("entity_id"))


def flatten_production_responses(responses: DataFrame) -> DataFrame:
    """Flatten production responses into the ``production_feed`` columns."""
    return _flatten_data_pages(responses, "production", PRODUCTION_JSON_FIELDS)


def flatten_list_responses(responses: DataFrame) -> DataFrame:
    """Flatten list responses into ``code`` and ``description``, with the endpoint as ``facet``."""
    classified_df = classify_responses(
        responses.filter(~col("endpoint").isin(*PLANT_LIST_ENDPOINTS))
    )
    return _explode_responses(
        classified_df, "facets", LIST_JSON_FIELDS
    ).withColumnRenamed("endpoint", "facet")


def drop_unusable_responses(flattened_df: DataFrame) -> DataFrame:
    """Drop the placeholder rows for unusable responses."""
    return flattened_df.filter("record_no IS NOT NULL")


def to_feed_table(flattened_df: DataFrame, table: str) -> DataFrame:
    """Build the given feed table from the flattened records that have a plant ID.

    ``seq`` is the response ID, so ``record_no`` is included to identify records within a response.
    """
    records = drop_unusable_responses(flattened_df).filter("plant_id IS NOT NULL")
    return records.select(*INPUT_TABLES[table].columns, "record_no")


def extract_list_entries(responses: DataFrame) -> DataFrame:
    """Return every entry in the valid plant list and code list responses."""
    return drop_unusable_responses(flatten_list_responses(responses)).select(
        *ARRIVAL_ORDER, "facet", *LIST_JSON_FIELDS
    )


def extract_facet_values(responses: DataFrame) -> DataFrame:
    """Build the ``facet_values`` table from the code list responses, excluding plant lists."""
    entries = extract_list_entries(
        responses.filter(~col("endpoint").isin(*PLANT_LIST_ENDPOINTS.values()))
    )
    numbered_df = number_lookup_entries(entries, ARRIVAL_ORDER, "position")
    return numbered_df.selectExpr("position AS seq", "facet", "code", "description")


def filter_plant_list_responses(responses: DataFrame) -> DataFrame:
    """Return the responses from the plant list endpoints."""
    return responses.filter(col("endpoint").isin(*PLANT_LIST_ENDPOINTS.values()))


def extract_listed_plants(responses: DataFrame) -> DataFrame:
    """Return ``(feed, plant_id, plant_name)`` from the first listing of each plant in each feed."""
    return deduplicate_plant_listings(
        extract_list_entries(filter_plant_list_responses(responses))
    )


def deduplicate_plant_listings(entries: DataFrame) -> DataFrame:
    """Keep the first flattened list entry per plant and feed. See :func:`extract_listed_plants`."""
    when_clauses = " ".join(
        f"WHEN '{endpoint}' THEN '{feed}'"
        for feed, endpoint in PLANT_LIST_ENDPOINTS.items()
    )
    plants = entries.withColumns(
        {"feed": expr(f"CASE facet {when_clauses} END"), "plant_id": parse_id("code")}
    )
    deduplicated_df = keep_first_per_group(
        plants.filter("plant_id IS NOT NULL"), ["plant_id", "feed"], ARRIVAL_ORDER
    )
    return deduplicated_df.selectExpr("feed", "plant_id", "description AS plant_name")
