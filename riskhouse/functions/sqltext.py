"""Assemble reference SQL statements from named relation bodies.

The SQL kept beside a query states in plain SQL over the raw tables what the
query returns; tests run it in DuckDB and compare.  Each statement is
built as ``WITH <name> AS (<body>), ... <select>`` from the bodies of the
relations it reads.
"""

from __future__ import annotations


def with_relations(relations: list[tuple[str, str]], select: str) -> str:
    """``WITH`` each (name, body) in order, then ``select``."""
    if not relations:
        return select.strip()
    ctes = ",\n".join(f"{name} AS (\n{body.strip()}\n)" for name, body in relations)
    return f"WITH {ctes}\n{select.strip()}"


def null_safe_text(expr: str, marker: str) -> str:
    return f"coalesce(CAST({expr} AS VARCHAR), '{marker}')"
