"""Reference SQL files that state what each query returns, for comparisons in tests."""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).parent


def load_all() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_FOLDER.glob("*.sql"))}
