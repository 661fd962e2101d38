"""Small test corpora. All words, texts and addresses are synthetic."""

import os
import random
from pathlib import Path

import duckdb
import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridledger.statements import statement
from tests.comparing import assert_tables_equal

SYLLABLES = {
    "north": "sk ul dr om fj or kv is hj em".split(),
    "south": "la ne ri to ma ci pe sa lu gi".split(),
    "east": "zh wy cz ba xu qy wa by zu cy".split(),
    "greek": "κα λο μι νε ρα το πυ σε θα δι".split(),
}
TEXT_SCHEMA = "doc_id long, text string"


def table(ddl: str, rows) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    arrow_table = pyarrow.Table.from_pylist(records, to_arrow_schema(schema))
    return SparkSession.active().createDataFrame(arrow_table, schema)


def texts(*values: str | None) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return table(TEXT_SCHEMA, enumerate(values))


def evaluate_on_texts(column, *values: str | None) -> list:
    """Evaluate an expression over the ``text`` column for each value, in input order."""
    return [row[1] for row in sorted(texts(*values).select("doc_id", column).collect())]


def words(seed, count: int, language: str = "south") -> list[str]:
    rng = random.Random(f"{seed} {language}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def prose(seed, count: int = 80, language: str = "south") -> str:
    """Generate text with eight words per sentence and three sentences per paragraph."""
    tokens = words(seed, count, language)
    sentences = [
        " ".join(tokens[i : i + 8]).capitalize() + "." for i in range(0, count, 8)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def junk(seed, count: int = 80, language: str = "south") -> str:
    """Generate low-quality text: ``seed`` selects a navigation menu, all caps or a repeated word."""
    tokens = words(seed, count, language)
    return [
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        " ".join(tokens[:1] * count),
    ][seed % 3]


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def assert_matches_sql(query, data_dir: Path, *table_names: str) -> None:
    """Assert that a query over ``table_names`` returns the same result as its reference SQL."""
    connection = duckdb.connect()
    for table_name in table_names:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
    expected = connection.sql(statement(query.__name__)).to_arrow_table()
    assert_tables_equal(query(SparkSession.active(), str(data_dir)).toArrow(), expected)
