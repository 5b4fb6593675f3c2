"""DuckDB SQL that states what some jobs return, used to test them.

Each ``NAME.sql`` file computes the result of the job ``NAME`` directly from the
input tables, registered as views under their table names. Files may start
from shared common table expressions, included with ``-- include: FILE``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _expand(text: str) -> str:
    """Inline ``-- include: FILE`` lines; ``-- include recursive: FILE`` also
    marks the included WITH clause as recursive."""
    lines = []
    for line in text.splitlines():
        if line.startswith("-- include: "):
            lines.append(_expand((_HERE / line.split(": ", 1)[1].strip()).read_text()))
        elif line.startswith("-- include recursive: "):
            body = _expand((_HERE / line.split(": ", 1)[1].strip()).read_text())
            lines.append(body.replace("WITH ", "WITH RECURSIVE ", 1))
        else:
            lines.append(line)
    return "\n".join(lines)


def load_sql() -> dict[str, str]:
    """Job name -> SQL text, for every job with a SQL statement of its result."""
    return {
        p.stem: _expand(p.read_text())
        for p in sorted(_HERE.glob("*.sql"))
        if not p.stem.startswith("_")
    }
