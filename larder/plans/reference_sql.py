"""Reference SQL for the jobs, as DuckDB statements over the raw input tables.

Each ``<name>.sql`` file beside the jobs states what the job of that name returns. A file
may build on others, listed on a first line ``-- needs: a, b``; ``statement`` inlines them
as common table expressions, so every statement runs on the raw tables alone. They are
independent restatements of the jobs, used to check them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent
NEEDS_PREFIX = "-- needs:"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def needs(name: str) -> list[str]:
    first = sql_text(name).lstrip().splitlines()[0]
    if not first.startswith(NEEDS_PREFIX):
        return []
    return [n.strip() for n in first[len(NEEDS_PREFIX):].split(",") if n.strip()]


def _dependency_order(name: str) -> list[str]:
    order: list[str] = []
    visiting: set[str] = set()

    def visit(n: str) -> None:
        if n in order:
            return
        if n in visiting:
            raise ValueError(f"circular reference SQL through {n!r}")
        visiting.add(n)
        for dep in needs(n):
            visit(dep)
        visiting.discard(n)
        order.append(n)

    visit(name)
    return order


def statement(name: str) -> str:
    """One self-contained statement for ``name``: its dependencies as CTEs, then its body."""
    parts = [f"{n} AS (\n{sql_text(n).rstrip().rstrip(';')}\n)" for n in _dependency_order(name)]
    return "WITH " + ",\n".join(parts) + f"\nSELECT * FROM {name}"
