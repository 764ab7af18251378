"""Text forms of code lists and normalised status text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LIST_SEPARATOR = ", "


def normalised(text: Column | str) -> Column:
    """Trimmed of spaces and upper-cased."""
    c = F.col(text) if isinstance(text, str) else text
    return F.upper(F.trim(c))


def join_codes(codes: Column) -> Column:
    """An array of codes (already ordered) as ``'a, b, c'``; empty array gives ''."""
    return F.coalesce(F.array_join(codes.cast("array<string>"), LIST_SEPARATOR), F.lit(""))


def join_code_counts(pairs: Column, code: str = "code", n: str = "n") -> Column:
    """An array of ``struct(code, n)`` (already ordered) as ``'a:1, b:2'``."""
    texts = F.transform(
        pairs, lambda p: F.concat(p[code].cast("string"), F.lit(":"), p[n].cast("string"))
    )
    return F.coalesce(F.array_join(texts, LIST_SEPARATOR), F.lit(""))
