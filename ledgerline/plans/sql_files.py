"""Access to the plain SQL statements stored beside the jobs (``*.sql``)."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def read(name: str) -> str:
    """Text of ``<name>.sql`` in this folder."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")
