"""Small text helpers for writing the DuckDB reference SQL kept beside the jobs."""

from __future__ import annotations


def fin(x: str) -> str:
    """A double column with NaN and infinities as NULL."""
    return f"(CASE WHEN isfinite({x}) THEN {x} END)"


def sum0(x: str) -> str:
    return f"coalesce(sum({fin(x)}), 0)::DOUBLE"


def csv(items) -> str:
    return ", ".join(items)


def latest_first(order: tuple[str, ...], columns: tuple[str, ...], key: tuple[str, ...]) -> str:
    """ORDER BY text putting a key's latest version first: the version order descending, then
    every other column descending with nulls last (the tie-break of the current-row tables)."""
    rest = [c for c in columns if c not in order and c not in key]
    return ", ".join([f"{c} DESC NULLS LAST" for c in order] + [f"{c} DESC NULLS LAST" for c in rest])
