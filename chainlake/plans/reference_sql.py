"""Reference SQL for the jobs, used by the tests as an independent statement of each result.

Each ``sql/<name>.sql`` file is plain SQL over the raw tables registered as
views under their own names (``eth_token_transfers``, ``eth_blocks``, ...).
A first line ``-- needs: a, b`` names other queries it reads; they are
inlined as common table expressions, dependencies first.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _needs(text: str) -> list[str]:
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- needs:"):
        return [n.strip() for n in first.split(":", 1)[1].split(",") if n.strip()]
    return []


def _raw(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """SQL text of ``name`` with every query it needs inlined as a CTE."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _needs(_raw(n)):
            visit(dep)
            if dep not in order:
                order.append(dep)

    visit(name)
    body = _raw(name)
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_raw(dep).rstrip().rstrip(';')}\n)" for dep in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{body.rstrip().rstrip(';')}\n) AS q"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
