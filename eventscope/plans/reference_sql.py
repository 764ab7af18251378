"""Brute-force reference SQL (DuckDB dialect) for queries whose result plain
SQL can state.

Each ``sql/<query>.sql`` file computes the named query's rows directly from
the raw tables (views named as the tables), with naive joins that share no
logic with the Spark plans; the tests compare the two.  A file may embed
another query's SQL as a subquery by writing ``{{name}}``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_EMBED = re.compile(r"\{\{(\w+)\}\}")


def _expand(text: str, texts: dict[str, str], depth: int = 0) -> str:
    if depth > 5:
        raise ValueError("reference SQL embeds itself")
    return _EMBED.sub(lambda m: _expand(texts[m.group(1)], texts, depth + 1), text)


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text, embedded queries filled in."""
    texts = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    return {name: _expand(text, texts) for name, text in texts.items()}
