"""Filter predicates and scalar functions, as Spark ``Column`` builders.

Every builder returns a JVM-side expression, so filters stay inside whole-stage code
generation and reach the Parquet scan where the column is stored.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def equals(column: str | Column, values: Iterable) -> Column:
    """Member equals one of ``values``."""
    return _col(column).isin(list(values))


def contains(column: str | Column, values: Iterable[str], case_sensitive: bool = False) -> Column:
    """Member contains any of the substrings ``values`` (no wildcards)."""
    c = _col(column)
    if not case_sensitive:
        c = F.lower(c)
    parts = [c.contains(v if case_sensitive else v.lower()) for v in values]
    return reduce(or_, parts)


def in_range(column: str | Column, lo=None, hi=None, closed: str = "both") -> Column:
    """``lo <= column <= hi`` with the bound kinds chosen by ``closed``.

    ``closed`` is ``"both"``, ``"left"`` (``[lo, hi)``), ``"right"`` (``(lo, hi]``) or
    ``"neither"``. A missing bound is open; NULL values are never in range.
    """
    c = _col(column)
    conds = []
    if lo is not None:
        conds.append(c >= lo if closed in ("both", "left") else c > lo)
    if hi is not None:
        conds.append(c <= hi if closed in ("both", "right") else c < hi)
    return reduce(and_, conds) if conds else c.isNotNull()


def code_in(column: str | Column, codes: Iterable[str], negate: bool = False) -> Column:
    """Code is (or, with ``negate``, is not) one of ``codes``; NULL matches neither."""
    cond = _col(column).isin(list(codes))
    return ~cond if negate else cond


def option_code(column: str | Column, position: int = 3) -> Column:
    """The ``position``-th ``:`` field of a business key; ``''`` if absent, NULL for NULL.

    Answer options are keyed ``questionnaire:field:option``; rules test the option, never a
    surrogate key, because surrogate keys change when the warehouse is rebuilt.
    """
    return F.split_part(_col(column), F.lit(":"), F.lit(position))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def normalized_text(column: str | Column) -> Column:
    """Lower-cased text with outer white space removed and inner runs made one blank."""
    lowered = F.lower(_col(column))
    return F.regexp_replace(F.regexp_replace(lowered, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")
