"""What the jobs return, stated a second time in plain SQL for DuckDB. The tests compare both.

The statements lie in the ``sql`` folders beside the code, and expect the input tables as views under their names.
``{{name}}`` in a statement stands for the result of another.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_statement_names() -> list[str]:
    return sorted(_SQL_FILES)


def render_statement(name: str) -> str:
    """The named statement, with those that it builds on written out as subqueries."""
    text = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_statement(match[1])})", text
    )
