"""Reference SQL (DuckDB dialect) that defines each query's expected result for tests.

Each statement is stored in the ``sql`` directory next to the code it describes. A ``{{name}}``
placeholder expands to the statement of that name as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def statement(name: str) -> str:
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1])})", template
    )
