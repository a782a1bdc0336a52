"""Measures with mergeable state, and the generic filtered, grouped aggregate.

A measure is a name, the state columns it keeps (each an aggregate plus the way two
partial states combine), and a final expression over those states. The same definition
answers a query directly from base rows, builds a rollup in mergeable form, and
re-aggregates a stored rollup to a coarser grain, so all three always agree. A mean keeps
its exact sum and its non-NULL count, never a mean; a count merges by summing, and a
merged count over no rows is 0, not NULL.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alumstar.functions.predicates import ratio

MERGES: dict[str, Callable[[Column], Column]] = {
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
}


@dataclass(frozen=True)
class State:
    name: str
    agg: Column
    merge: str  # one of MERGES


@dataclass(frozen=True)
class Measure:
    name: str
    states: tuple[State, ...]
    final: Callable[[Mapping[str, Column]], Column]

    def state_names(self) -> list[str]:
        return [s.name for s in self.states]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_rows(name: str) -> Measure:
    """Rows of the group, NULLs included."""
    return Measure(name, (State(name, F.count(F.lit(1)), "sum"),),
                   lambda s: F.coalesce(s[name], F.lit(0)).cast("bigint"))


def count_where(name: str, predicate: Column) -> Measure:
    """Rows passing ``predicate``; other measures are unaffected, no match gives 0."""
    return Measure(name, (State(name, F.count_if(predicate), "sum"),),
                   lambda s: F.coalesce(s[name], F.lit(0)).cast("bigint"))


def count_values(name: str, column: str | Column) -> Measure:
    """Non-NULL values of ``column``."""
    return Measure(name, (State(name, F.count(_col(column)), "sum"),),
                   lambda s: F.coalesce(s[name], F.lit(0)).cast("bigint"))


def total(name: str, column: str | Column, cast: str | None = None) -> Measure:
    """Sum of the non-NULL values; NULL when there are none."""
    c = _col(column)
    agg = F.sum(c).cast(cast) if cast else F.sum(c)
    return Measure(name, (State(name, agg, "sum"),), lambda s: s[name])


def mean(name: str, column: str | Column, sum_name: str | None = None,
         count_name: str | None = None) -> Measure:
    """Exact mean of the non-NULL values: their sum over their count, as a double."""
    c = _col(column)
    base = name[4:] if name.startswith("avg_") else name
    sn = sum_name or f"sum_{base}"
    cn = count_name or f"n_{base}"
    return Measure(name, (State(sn, F.sum(c), "sum"), State(cn, F.count(c), "sum")),
                   lambda s: ratio(s[sn], s[cn]))


def minimum(name: str, column: str | Column) -> Measure:
    return Measure(name, (State(name, F.min(_col(column)), "min"),), lambda s: s[name])


def maximum(name: str, column: str | Column) -> Measure:
    return Measure(name, (State(name, F.max(_col(column)), "max"),), lambda s: s[name])


def derived(name: str, inputs: Sequence[Measure], expr: Callable[..., Column]) -> Measure:
    """A measure computed from the final values of others, e.g. a rate."""
    states = tuple({s.name: s for m in inputs for s in m.states}.values())
    return Measure(name, states, lambda s: expr(*[m.final(s) for m in inputs]))


def _unique_states(measures: Iterable[Measure]) -> list[State]:
    seen: dict[str, State] = {}
    for m in measures:
        for s in m.states:
            seen.setdefault(s.name, s)
    return list(seen.values())


def state_columns(measures: Iterable[Measure]) -> list[Column]:
    """The aggregates that ``measures`` keep, each once."""
    return [s.agg.alias(s.name) for s in _unique_states(measures)]


def _finals(measures: Sequence[Measure]) -> list[Column]:
    refs = {s.name: F.col(s.name) for s in _unique_states(measures)}
    return [m.final(refs).alias(m.name) for m in measures]


def aggregate(df: DataFrame, measures: Sequence[Measure], by: Sequence[str] = (),
              where: Column | None = None, order: Sequence[Column] | None = None) -> DataFrame:
    """Measures by any dimension columns, filtered and ordered.

    NULL is a group of its own; no dimensions gives one row. Runs as one partial
    (map-side) and one final hash aggregate over a single scan.
    """
    if where is not None:
        df = df.where(where)
    aggs = state_columns(measures)
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    out = grouped.select(*by, *_finals(measures))
    return out.orderBy(*order) if order else out


def build_state(df: DataFrame, by: Sequence[str], measures: Sequence[Measure]) -> DataFrame:
    """A rollup in mergeable form: the measures' state columns per group of ``by``."""
    return df.groupBy(*by).agg(*state_columns(measures))


def merge_states(state: DataFrame, by: Sequence[str], measures: Sequence[Measure]) -> DataFrame:
    """Merge a rollup's groups into those of ``by``, still in mergeable form and of the same types."""
    return state.groupBy(*by).agg(*[
        MERGES[s.merge](F.col(s.name)).cast(state.schema[s.name].dataType).alias(s.name) for s in _unique_states(measures)])


def finish(state: DataFrame, by: Sequence[str], measures: Sequence[Measure]) -> DataFrame:
    """Final values of the measures, one row per row of ``state``."""
    return state.select(*by, *_finals(measures))


def reaggregate(state: DataFrame, measures: Sequence[Measure], by: Sequence[str] = (),
                where: Column | None = None) -> DataFrame:
    """Answer a coarser (or filtered) question from a mergeable rollup.

    Raises ``KeyError`` naming every requested column the rollup does not hold.
    """
    needed = list(by) + [n for s in _unique_states(measures) for n in [s.name]]
    missing = [c for c in needed if c not in state.columns]
    if missing:
        raise KeyError("rollup lacks column(s): " + ", ".join(missing))
    fixed = [m.name for m in measures for s in m.states if s.merge not in MERGES]
    if fixed:
        raise ValueError("measure(s) cannot be re-aggregated from stored values: " + ", ".join(fixed))
    if where is not None:
        state = state.where(where)
    merges = [MERGES[s.merge](F.col(s.name)).alias(s.name) for s in _unique_states(measures)]
    grouped = state.groupBy(*by).agg(*merges) if by else state.agg(*merges)
    return grouped.select(*by, *_finals(measures))


def data_version(snapshots: DataFrame, column: str = "tanggal_refresh"):
    """Latest load time over all snapshots: the warehouse data version (one value)."""
    return snapshots.agg(F.max(column).alias("data_version")).first()["data_version"]


def nulls_last(c: str | Column, descending: bool = False) -> Column:
    c = _col(c)
    return c.desc_nulls_last() if descending else c.asc_nulls_last()
