"""A shared table of rejected records, so that bad input neither fails a job nor is silently lost.

Each row holds its ``source``, its position in that source (``seq``, ``record_no``), the ``reason``,
the ``bad_value`` if there is one, and a ``payload`` with the full JSON record or response body.
Positions are not unique across files, so the key includes a hash of the payload.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from gridledger.schemas import TABLES
from gridledger.sources.changes import Change, Insert

# The ``record_no`` used when an entire response is rejected.
WHOLE_RESPONSE_RECORD_NO = -1

_DEFAULTS = {"record_no": "0", "plant_id": "NULL", "bad_value": "NULL"}


def build_payload_sql(fields: Iterable[str]) -> str:
    """Return SQL that serializes ``fields`` to a JSON object, including nulls."""
    return f"to_json(struct({', '.join(fields)}), map('ignoreNullFields', 'false'))"


def quarantine(rejected_df: DataFrame) -> Change:
    """Build an insert of rejected rows that is idempotent across redeliveries and job reruns.

    ``rejected_df`` has the quarantine table's columns, but may omit ``plant_id`` and ``bad_value``.
    It may also omit ``record_no`` if each ``seq`` identifies a single record.
    """
    default_exprs = [
        f"{value} AS {c}"
        for c, value in _DEFAULTS.items()
        if c not in rejected_df.columns
    ]
    enriched_df = rejected_df.selectExpr(
        "*", *default_exprs, "xxhash64(payload) AS payload_hash"
    )
    conformed_df = TABLES["quarantine"].conform(enriched_df)
    return Insert(
        "quarantine", conformed_df.fillna({"record_no": WHOLE_RESPONSE_RECORD_NO})
    )
