"""DuckDB SQL that states, for the same stored tables, what each job returns
with its default parameters. The tests run both and compare row sets."""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def result_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
