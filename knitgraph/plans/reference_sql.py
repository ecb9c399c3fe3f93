"""Reference SQL for the jobs, runnable in DuckDB over the tables registered as views.

Each ``sql/<job>.sql`` file states what the job of the same name returns, in plain SQL
over the stored tables.  A file that starts with ``-- standalone`` is a complete
statement; one that starts with ``-- prelude: NAME`` is a final SELECT over the shared
definitions in ``sql/NAME_prelude.sql``; every other file builds on
``sql/edge_graph_prelude.sql``.  Tests run both and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
DEFAULT_PRELUDE = "edge_graph"


def reference_sql(name: str) -> str:
    """The complete statement for job ``name``."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- standalone"):
        return text
    prelude = DEFAULT_PRELUDE
    if first.startswith("-- prelude:"):
        prelude = first.split(":", 1)[1].strip()
    return (SQL_DIR / f"{prelude}_prelude.sql").read_text() + "\n" + text


def available() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.endswith("_prelude"))
