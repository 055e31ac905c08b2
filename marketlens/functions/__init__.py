"""Column-expression helpers shared by the analyses (all JVM-side built-ins)."""

from marketlens.functions.columns import (
    bands,
    clean_code,
    days_between,
    fold_text,
    month_start,
    ratio,
    round_half_away,
    strip_blanks,
)

__all__ = [
    "bands",
    "clean_code",
    "days_between",
    "fold_text",
    "month_start",
    "ratio",
    "round_half_away",
    "strip_blanks",
]
