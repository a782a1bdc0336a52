"""Many-to-one dimension lookups, star joins and code-set semi joins.

A lookup is a left outer equi-join from a fact to a dimension whose key is unique, so
it never adds or drops fact rows. Small dimensions (the caller passes a proven size
bound) are broadcast and joined inside the fact's stage without a shuffle. Larger ones
take one shuffle join each. Fact rows with a NULL key match nothing and would all hash to
one partition; a second join key, 0 wherever a match is possible, spreads them instead. A
hot non-NULL key is left to adaptive execution's skew-join splitting.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Columns = Mapping[str, "str | Column"]


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _left_join_spread(rows: DataFrame, other: DataFrame, can_match: Column, other_key: str, cond: Column) -> DataFrame:
    """Left outer join in which the ``rows`` that match nothing are dealt over all tasks.

    They take the number of their partition as part of the join key, so each of their tasks
    gets about what one partition of ``rows`` held of them.
    """
    rows = rows.withColumn("__spread", F.when(can_match, F.lit(0)).otherwise(F.spark_partition_id() + 1))
    # Not a literal, which the optimizer would fold out of the join keys.
    other = other.withColumn("__spread_to", F.when(F.col(other_key).isNull(), F.lit(-1)).otherwise(F.lit(0)))
    return rows.join(other, cond & (F.col("__spread") == F.col("__spread_to")), "left").drop("__spread", "__spread_to")


def lookup(fact: DataFrame, dim: DataFrame, on: str, columns: Columns, *,
           small: bool, dim_on: str | None = None, how: str = "left",
           copies: bool = False, always_keyed: bool = False) -> DataFrame:
    """Attach ``columns`` (output name -> dimension column or expression) of the
    dimension row whose ``dim_on`` equals ``fact[on]``; NULLs where no row matches.

    ``how="inner"`` keeps only fact rows whose key names a dimension row. ``copies``
    says rows of ``dim`` sharing a key are exact copies: the projected columns are then
    de-duplicated whole, a hash aggregate over just the columns used. ``always_keyed`` says
    that ``fact[on]`` is never NULL, so tables bucketed by the key join without a shuffle.
    """
    key = f"__lookup_{on}"
    d = dim.select(_as_col(dim_on or on).alias(key),
                   *[_as_col(src).alias(name) for name, src in columns.items()])
    if copies:
        d = d.distinct()
    cond = F.col(on) == F.col(key)
    if small:
        return fact.join(F.broadcast(d), cond, how).drop(key)
    if how == "inner" or always_keyed:
        return fact.join(d, cond, how).drop(key)
    return _left_join_spread(fact, d, F.col(on).isNotNull(), key, cond).drop(key)


@dataclass(frozen=True)
class Lookup:
    """One dimension to attach in a star join."""
    dim: DataFrame
    on: str
    columns: Columns
    small: bool
    dim_on: str | None = None


def star_join(fact: DataFrame, lookups: Iterable[Lookup]) -> DataFrame:
    """Attach several dimensions to one fact, keeping its row count.

    Pass only the dimensions a query uses: the optimizer cannot remove an unused left
    join.
    """
    out = fact
    for lk in lookups:
        out = lookup(out, lk.dim, lk.on, lk.columns, small=lk.small, dim_on=lk.dim_on)
    return out


def members(df: DataFrame, columns: Iterable[str], prefix: str | None = None) -> DataFrame:
    """Expose ``columns`` under qualified names ``prefix_column``, so members of different
    dimensions that share a column name (labels, cities, validity dates) never collide."""
    return df.select(*[F.col(c).alias(f"{prefix}_{c}" if prefix else c) for c in columns])


def keep_matching(fact: DataFrame, dim: DataFrame, on: str, where: Column, *, small: bool,
                  dim_on: str | None = None) -> DataFrame:
    """Fact rows whose key names a dimension row satisfying ``where`` (a semi join).

    Slicing a fact by dimension attributes this way filters the small dimension first;
    the fact side then only probes the surviving keys.
    """
    keys = dim.where(where).select(F.col(dim_on or on).alias(f"__semi_{on}"))
    keys = F.broadcast(keys) if small else keys
    return fact.join(keys, F.col(on) == F.col(f"__semi_{on}"), "left_semi")


def scope_rows(df: DataFrame, grants: DataFrame, on: str, viewer: str = "viewer",
               *, small: bool) -> DataFrame:
    """Rows a viewer may see, once per viewer: ``grants`` holds (viewer, ``on``) pairs.

    Aggregate ``df`` to the grant key first where possible: the join then multiplies
    groups, not fact rows, by the number of viewers.
    """
    g = grants.select(F.col(viewer), F.col(on).alias(f"__grant_{on}")).dropDuplicates()
    g = F.broadcast(g) if small else g
    return df.join(g, F.col(on) == F.col(f"__grant_{on}"), "inner").drop(f"__grant_{on}")


def version_at(rows: DataFrame, versions: DataFrame, business_key: str, at: str, sk: str,
               valid_from: str = "valid_from", valid_to: str = "valid_to",
               row_key: str = "id_fact", out: str = "sk_in_force", *, small: bool) -> DataFrame:
    """For each row (one per ``row_key``), the surrogate key of the version of
    ``business_key`` in force at time ``at``: ``valid_from <= at < valid_to``, a NULL end
    being open. If several qualify, the latest ``valid_from`` wins, then the largest key;
    NULL when none does or ``at`` is NULL.

    An equi-join on the business key with the validity test as a join condition, then
    one aggregate per row key; no pairs beyond a key's versions are formed.
    """
    v = versions.select(
        F.col(business_key).alias("__bk"),
        F.col(valid_from).alias("__from"),
        F.col(valid_to).alias("__to"),
        F.col(sk).alias("__sk"),
    )
    cond = ((F.col(business_key) == F.col("__bk")) & (F.col("__from") <= F.col(at))
            & (F.col("__to").isNull() | (F.col(at) < F.col("__to"))))
    if small:
        joined = rows.join(F.broadcast(v), cond, "left")
    else:
        joined = _left_join_spread(rows, v, F.col(business_key).isNotNull() & F.col(at).isNotNull(), "__bk", cond)
    keep = [c for c in rows.columns if c != row_key]
    best = F.max(F.when(F.col("__sk").isNotNull(), F.struct(F.col("__from"), F.col("__sk"))))
    return (joined.groupBy(row_key)
            .agg(*[F.first(c).alias(c) for c in keep], best.alias("__best"))
            .select(row_key, *keep, F.col("__best.__sk").alias(out)))
