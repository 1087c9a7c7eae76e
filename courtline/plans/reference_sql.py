"""Reference SQL for DuckDB that states what many queries return, used to test them.

Each file in ``sql/`` defines one relation over the landed tables
(``book_polls``, ``scoreboard_polls``, ``log_polls``, ``slug_aliases``) and may
refer to other relations of the folder by name. ``reference_sql(name)`` gives a
self-contained query: the relations it needs, in dependency order, as a WITH
chain.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


@cache
def relations() -> dict[str, str]:
    return {p.stem: p.read_text().strip() for p in sorted(SQL_DIR.glob("*.sql"))}


def _dependencies(name: str) -> list[str]:
    text = re.sub(r"--[^\n]*", "", relations()[name])
    return [other for other in relations() if other != name and re.search(rf"\b{other}\b", text)]


def reference_sql(name: str) -> str:
    """The relation ``name`` as one DuckDB query over the landed tables."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _dependencies(n):
            if dep not in order:
                visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    ctes = ",\n".join(f"{n} AS (\n{relations()[n]}\n)" for n in order)
    return f"WITH {ctes}\nSELECT * FROM {name}"


def stated_queries() -> list[str]:
    """Relations that are registered queries (helper relations start with 'parsed_' or 'decoded_')."""
    return [n for n in relations() if not n.startswith(("parsed_", "decoded_"))]
