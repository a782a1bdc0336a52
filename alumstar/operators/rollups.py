"""Rollup upkeep: states shared by several rollups, distinct counts, and rebuilds gated on
the data version.

A rollup is one stored GROUP BY at a single grain (see ``measures.build_state``). Counts,
sums, minima and maxima re-add; a distinct count does not, so its state keeps the distinct
ids of each group, a few bytes each, which merge at any coarser grain. Where an estimate
will do, a sketch of fixed size per group takes their place.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alumstar.operators.measures import Measure, state_columns
from alumstar.sources.sinks import latest_publication, publish, write_table

_SET = "key_set"


@dataclass(frozen=True)
class StoredState:
    """Measure states per group of ``keys``, kept as a table of ``rows`` rows."""
    keys: frozenset[str]
    rows: int
    table: DataFrame


def store_states(df: DataFrame, key_sets: Iterable[Iterable[str]], measures: Sequence[Measure],
                 folder: str) -> list[StoredState]:
    """Aggregate ``df`` by several sets of keys in one pass and store the results in ``folder``.

    A set contained in another is left out: the larger one answers for it. Rows are combined
    before the one shuffle, and each set has a folder of its own, so a reader of one set reads
    nothing of the others.
    """
    wanted = {frozenset(keys) for keys in key_sets}
    sets = sorted(sorted(keys) for keys in wanted if not any(keys < other for other in wanted))
    columns = sorted({c for keys in sets for c in keys})
    # grouping_id() has a bit for each column, first column highest, set where it is left out.
    bits = [sum(1 << k for k, c in enumerate(reversed(columns)) if c not in keys) for keys in sets]
    grouped = df.groupingSets(sets, *columns).agg(F.grouping_id().cast("bigint").alias(_SET), *state_columns(measures))
    write_table(grouped, folder, [_SET])
    stored = df.sparkSession.read.schema(grouped.schema).parquet(folder)
    rows = {r[_SET]: r["count"] for r in stored.groupBy(_SET).count().collect()}
    return [StoredState(frozenset(keys), rows.get(bit, 0), stored.where(F.col(_SET) == bit).drop(_SET))
            for keys, bit in zip(sets, bits, strict=True)]


def smallest_state(states: Iterable[StoredState], keys: Iterable[str]) -> DataFrame | None:
    """The table with the fewest rows among ``states`` that hold all of ``keys``, if any does."""
    able = [s for s in states if s.keys >= set(keys)]
    return min(able, key=lambda s: s.rows).table if able else None


def distinct_state(df: DataFrame, by: Sequence[str], id_col: str, state: str = "member_id") -> DataFrame:
    """Exact, mergeable distinct-id state: one row per group of ``by`` and id seen in it."""
    return df.where(F.col(id_col).isNotNull()).select(*by, F.col(id_col).alias(state)).distinct()


def merge_distinct(state_df: DataFrame, by: Sequence[str], name: str,
                   state: str = "member_id", where: Column | None = None) -> DataFrame:
    """Exact distinct ids per group of ``by`` (a coarser grain) from :func:`distinct_state`;
    an id seen in several finer groups counts once."""
    missing = [c for c in [*by, state] if c not in state_df.columns]
    if missing:
        raise KeyError("distinct state lacks column(s): " + ", ".join(missing))
    if where is not None:
        state_df = state_df.where(where)
    return state_df.groupBy(*by).agg(F.count_distinct(state).alias(name))


def sketch_state(df: DataFrame, by: Sequence[str], id_col: str, state: str = "sketch", precision: int = 14) -> DataFrame:
    """Mergeable estimate of distinct ids: one HyperLogLog sketch per group of ``by``.

    A sketch takes at most 2**precision bytes, and few for a small group. The standard error
    of its estimate is 0.83 / sqrt(2**precision), 0.65% by default; ids that are NULL don't count.
    """
    return df.groupBy(*by).agg(F.hll_sketch_agg(id_col, precision).alias(state))


def merge_sketches(state_df: DataFrame, by: Sequence[str], name: str, state: str = "sketch") -> DataFrame:
    """Estimated distinct ids per group of ``by`` (a coarser grain) from :func:`sketch_state`."""
    return state_df.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_union_agg(state)).alias(name))


def refresh_rollup(spark: SparkSession, build: Callable[[], DataFrame], root: str, name: str,
                   version, partition_by: Sequence[str] = (), definition: str | None = None,
                   always: bool = False, seen: dict | None | bool = False, dealt: bool = False) -> tuple[str, bool]:
    """Rebuild and publish ``name`` if ``version`` or its ``definition`` fingerprint differs
    from the published one, or ``always``.

    Returns the location of the rows and whether they were built now. The rebuild is in
    full: expiring a dimension version relabels old snapshots, so appending only new
    snapshots would be wrong. The new version is recorded only after its rows are written.
    ``seen`` is the record published when ``version`` was read: a rival refresh that has
    published newer data since then stays the published one. ``dealt``: see ``write_table``.
    """
    current = latest_publication(spark, root, name)
    if (not always and current is not None and current["data_version"] == version
            and current["definition"] == definition):
        return current["location"], False
    location = publish(build(), root, name, version, partition_by=partition_by, definition=definition,
                       seen=current if seen is False else seen, dealt=dealt)
    return location, True


def fingerprint(*parts) -> str:
    """A short, stable digest of a rollup definition (grain, measure expressions)."""
    import hashlib

    return hashlib.sha1("\x1f".join(str(p) for p in parts).encode("utf-8")).hexdigest()[:16]
