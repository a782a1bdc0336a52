"""Analysis operators on aggregated results: drill-down, shares, cohort changes, gaps, top-k."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alumstar.operators.measures import MERGES, Measure, _finals, _unique_states, build_state


def drill(df: DataFrame, hierarchy: Sequence[str], measures: Sequence[Measure],
          depth: str = "depth") -> DataFrame:
    """Mergeable measures at every level of ``hierarchy`` (outermost first) in one pass.

    ``depth`` is 0 for the grand total and ``i`` for rows grouped by the first ``i``
    levels; it tells a subtotal apart from a NULL member, which stays a group of its own.
    ``GROUP BY ROLLUP`` copies its input once per level, so rows are aggregated to the innermost
    level first and only those groups are copied.
    """
    states = build_state(df, hierarchy, measures)
    merges = [MERGES[s.merge](s.name).cast(states.schema[s.name].dataType).alias(s.name) for s in _unique_states(measures)]
    grouped = states.rollup(*hierarchy).agg(F.grouping_id().alias("__gid"), *merges)
    # grouping_id sets one bit per rolled-up level, so depth = levels - set bits.
    kept = F.lit(len(hierarchy)) - F.bit_count(F.col("__gid"))
    return grouped.select(kept.cast("int").alias(depth), *hierarchy, *_finals(measures))


def share_within(df: DataFrame, value: str, within: Sequence[str], name: str = "share") -> DataFrame:
    """``value`` over its total across rows sharing ``within``, on an aggregated table."""
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    return df.withColumn(name, F.try_divide(F.col(value).cast("double"), F.sum(value).over(w).cast("double")))


def with_previous(df: DataFrame, value: str, member: str, within: Sequence[str] = (), missing=None,
                  out: str = "previous") -> DataFrame:
    """Add ``value`` at the greatest smaller ``member`` (compared as numbers) of an aggregated table.

    With ``within``, rows are followed through their own group; where the previous member has
    no row of the group, the result is ``missing``. NULL for the first member and the NULL member.
    Meant for one row per member and group: fact rows must never meet the global window.
    """
    unknown, order = F.col(member).isNull(), F.col(member).cast("double")
    placed = df.withColumn("__place", F.dense_rank().over(Window.partitionBy(unknown).orderBy(order)))
    own = Window.partitionBy(unknown, *within).orderBy("__place")
    follows = F.lag("__place").over(own) == F.col("__place") - 1
    before = F.when(F.col("__place") > 1, F.when(follows, F.lag(value).over(own)).otherwise(F.lit(missing)))
    return placed.withColumn(out, before).drop("__place")


def paired_gap(df: DataFrame, pair: Sequence[str], side: str, value: str, a: str, b: str,
               names: tuple[str, str, str] = ("avg_a", "avg_b", "gap")) -> DataFrame:
    """Mean ``value`` on side ``a`` and side ``b`` of each pair, and ``b - a``.

    Rows on other sides or with a NULL pair member are ignored; a pair with rows on
    either side gets a row. Means are exact (sum over non-NULL count).
    """
    on_a, on_b = F.col(side) == a, F.col(side) == b
    kept = df.where((on_a | on_b) & F.col(pair[-1]).isNotNull())
    v = F.col(value)
    out = kept.groupBy(*pair).agg(
        F.try_divide(F.sum(F.when(on_a, v)).cast("double"), F.count(F.when(on_a, v))).alias(names[0]),
        F.try_divide(F.sum(F.when(on_b, v)).cast("double"), F.count(F.when(on_b, v))).alias(names[1]))
    return out.withColumn(names[2], F.col(names[1]) - F.col(names[0]))


def top_k_per_group(df: DataFrame, group: Sequence[str], item: str, score: str, k: int,
                    rank: str = "rank", buckets: int = 64) -> DataFrame:
    """The ``k`` items with the highest ``score`` per group, ties by ``item`` ascending.

    Two stages keep every window small: items are first ranked within (group, hash
    bucket of item), keeping each bucket's top ``k``; the global top ``k`` of a group is
    among those, so the final window per group sees at most ``k * buckets`` rows.
    """
    order = [F.col(score).desc(), F.col(item).asc()]
    bucket = F.pmod(F.xxhash64(F.col(item)), F.lit(buckets))
    pre = (df.withColumn("__bucket", bucket)
           .withColumn("__r", F.row_number().over(Window.partitionBy(*group, "__bucket").orderBy(*order)))
           .where(F.col("__r") <= k).drop("__bucket", "__r"))
    final = pre.withColumn(rank, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return final.where(F.col(rank) <= k)


def consecutive_pairs(df: DataFrame, entity: str, order: Sequence[str], value: str) -> DataFrame:
    """Each pair of consecutive rows of an entity in ``order``: (entity, from, to), where
    ``from`` and ``to`` are ``value`` of the earlier and the later row."""
    w = Window.partitionBy(entity).orderBy(*order)
    return df.select(
        F.col(entity), F.col(value).alias("from_value"), F.lead(value).over(w).alias("to_value"),
        F.lead(F.lit(True)).over(w).alias("__more")).where("__more").drop("__more")
