"""Column expressions built only from ``pyspark.sql.functions``.

Everything here stays inside whole-stage code generation: no Python UDFs.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000.0


def days_between(start: Column | str, end: Column | str) -> Column:
    """Signed, fractional days from ``start`` to ``end`` (seconds / 86400).

    Works on TIMESTAMP_NTZ, where ``unix_micros`` is not defined and ``datediff``
    would drop the fraction.
    """
    return F.timestamp_diff("MICROSECOND", F.col(start) if isinstance(start, str) else start,
                            F.col(end) if isinstance(end, str) else end) / F.lit(_MICROS_PER_DAY)


def month_start(ts: Column | str) -> Column:
    """First day of the month of a timestamp, as DATE (no time-zone shift for NTZ)."""
    return F.trunc(F.to_date(ts), "month")


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as DOUBLE; NULL when ``den`` is 0 or either side is NULL."""
    n, d = num.cast("double"), den.cast("double")
    return F.when(d != 0, n / d)


def bands(value: Column, rules, default: str, op: str) -> Column:
    """Label by the first matching ``(bound, label)`` rule; NULL and no match take ``default``.

    ``op`` is the comparison of value against bound: one of ``>``, ``>=``, ``<``, ``<=``.
    """
    cmp = {
        ">": lambda v, b: v > b,
        ">=": lambda v, b: v >= b,
        "<": lambda v, b: v < b,
        "<=": lambda v, b: v <= b,
    }[op]
    expr = None
    for bound, label in rules:
        cond = cmp(value, F.lit(bound))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def round_half_away(c: Column, digits: int) -> Column:
    """Round half away from zero (``round``, not banker's ``bround``)."""
    return F.round(c, digits)


_BLANK = r"[\s\p{Z}]"


def strip_blanks(c: Column) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(c, rf"^{_BLANK}+|{_BLANK}+$", "")


def clean_code(c: Column | str) -> Column:
    """Trim surrounding blanks and upper-case a short code; empty text becomes NULL."""
    s = F.upper(strip_blanks(F.col(c) if isinstance(c, str) else c))
    return F.when(F.length(s) > 0, s)


@lru_cache(maxsize=1)
def _accent_map() -> tuple[str, str]:
    """Precomposed letters and their bases under canonical decomposition.

    Built by rule from the Unicode database: every code point
    whose NFD form is one base character followed by
    combining marks maps to that base character.
    """
    src, dst = [], []
    for cp in range(0x00C0, 0x110000):
        ch = chr(cp)
        nfd = unicodedata.normalize("NFD", ch)
        if len(nfd) < 2:
            continue
        base = "".join(x for x in nfd if not unicodedata.combining(x))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def fold_text(c: Column | str) -> Column:
    """Fold free text for grouping: trim, collapse inner white space, lower-case, drop accents.

    Accents are removed as by canonical decomposition with combining marks dropped.
    Empty text after trimming becomes NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    src, dst = _accent_map()
    s = strip_blanks(col)
    s = F.regexp_replace(s, rf"{_BLANK}+", " ")
    s = F.lower(s)
    s = F.translate(s, src, dst)
    s = F.regexp_replace(s, r"\p{M}+", "")
    return F.when(F.length(s) > 0, s)

