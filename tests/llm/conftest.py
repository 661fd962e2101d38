import re

import pytest

from gridledger import scratch


@pytest.fixture
def python_steps(monkeypatch, capsys):
    """Return a helper that finds Python operators in a result's plan and its intermediate writes."""
    original_write_copy = scratch._write_copy

    def explain_and_write(scope, rows, split_by=None):
        rows.explain()
        return original_write_copy(scope, rows, split_by)

    def find_python_operators(result_df) -> list[str]:
        result_df.explain()
        return re.findall(
            r"\w*(?:EvalPython|InPandas|InArrow)\w*", capsys.readouterr().out
        )

    monkeypatch.setattr(scratch, "_write_copy", explain_and_write)
    return find_python_operators
