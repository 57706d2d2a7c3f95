"""Reference SQL (DuckDB dialect) stating what each job returns.

`prelude.sql` derives current rows, staging and the typed catalog from the
stored tables by the same rules the jobs follow, written independently in
SQL; each `<job>.sql` file then states one job's result over them.  Tests run
both and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "prelude")


def load(name: str) -> str:
    """Full statement for one job: the shared CTEs followed by the job's own text."""
    prelude = (_HERE / "prelude.sql").read_text()
    return prelude.rstrip() + "\n" + (_HERE / f"{name}.sql").read_text()
