"""Slowly changing dimensions: applying changes, new surrogate keys, and health checks.

New surrogate keys are a 63-bit hash of the business key (and, for versioned rows, the
version start), so re-running a change batch produces the same keys without a global
ordering; a collision with an existing key or between new keys stops the job.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSITIVE_63 = 0x7FFFFFFFFFFFFFFF


def hashed_key(*cols: str | Column) -> Column:
    """Repeatable positive 63-bit surrogate key from business columns."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.xxhash64(*parts).bitwiseAND(F.lit(POSITIVE_63))


def check_unique_keys(dim: DataFrame, key: str) -> None:
    """Raise if two rows of a changed dimension share a surrogate key."""
    repeated = dim.groupBy(key).count().where(F.col("count") > 1).select(key).take(1)
    if repeated:
        raise ValueError(f"surrogate key {repeated[0][0]} of {key} names more than one row")


def scd2_apply(dim: DataFrame, changes: DataFrame, key: str, sk: str, at,
               flag: str, valid_from: str = "valid_from", valid_to: str = "valid_to",
               *, small_changes: bool = False) -> DataFrame:
    """Apply ``changes`` (``key`` plus new values of tracked columns) as versioned history.

    For a changed key, every current row is closed (``valid_to = at``, flag false) and
    one new current version opens at ``at`` with the tracked columns from the change and
    every other attribute from the current row with the latest ``valid_from`` (ties: the
    largest ``sk``). A key is left alone when it has exactly one current row and that row
    already holds the changed values, so applying the same batch twice changes nothing.
    A change for a key with no current row opens its first version. A version opened at
    ``at`` itself is replaced under its own key, so two changes at one time leave one version.
    """
    changed, new_rows = _new_versions(dim, changes, key, sk, at, flag, valid_from, valid_to)
    closing = changed.select(F.col("__ck").alias("__close"))
    closing = F.broadcast(closing) if small_changes else closing
    marked = dim.join(closing, F.col(key) == F.col("__close"), "left")
    to_close = F.col("__close").isNotNull() & F.col(flag)
    at_col = F.lit(at).cast(dim.schema[valid_from].dataType)
    kept = marked.where(~F.coalesce(to_close & (F.col(valid_from) == at_col), F.lit(False))).select(
        *[(F.when(to_close, at_col).otherwise(F.col(c)).alias(c) if c == valid_to
           else F.when(to_close, F.lit(False)).otherwise(F.col(c)).alias(c) if c == flag
           else F.col(c)) for c in dim.columns])
    return kept.unionByName(new_rows)


def scd2_changed_rows(dim: DataFrame, changes: DataFrame, key: str, sk: str, at, flag: str,
                      valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Only the rows in which :func:`scd2_apply` changes ``dim``: versions it closes and opens.

    Put in place of the rows of ``dim`` with the same ``sk``, they give the changed dimension, so
    a small batch writes few rows however long the history is. A second current version that
    opened at ``at`` itself is closed at once here, not removed.
    """
    changed, new_rows = _new_versions(dim, changes, key, sk, at, flag, valid_from, valid_to)
    at_col = F.lit(at).cast(dim.schema[valid_from].dataType)
    now = {valid_to: at_col, flag: F.lit(False)}
    open_ = dim.where(F.col(flag)).join(changed.select(F.col("__ck").alias(key)), key, "left_semi")
    closed = open_.select(*[now[c].alias(c) if c in now else F.col(c) for c in dim.columns])
    return closed.join(new_rows.select(sk), sk, "left_anti").select(*dim.columns).unionByName(new_rows)


def _new_versions(dim: DataFrame, changes: DataFrame, key: str, sk: str, at, flag: str,
                  valid_from: str, valid_to: str) -> tuple[DataFrame, DataFrame]:
    """The changes that alter a key (as ``__ck``), and the version that each of them opens."""
    tracked = [c for c in changes.columns if c != key]
    attrs = [c for c in dim.columns if c not in (key, sk, valid_from, valid_to, flag)]
    at_col = F.lit(at).cast(dim.schema[valid_from].dataType)
    ch = changes.dropDuplicates([key]).select(
        F.col(key).alias("__ck"), *[F.col(c).alias(f"__new_{c}") for c in tracked])

    current = dim.where(F.col(flag))
    latest = current.groupBy(key).agg(
        F.count(F.lit(1)).alias("__n_current"),
        F.max(F.struct(F.col(valid_from), F.col(sk), *[F.col(c) for c in attrs])).alias("__latest"))

    decided = ch.join(latest, F.col("__ck") == F.col(key), "left")
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(f"__latest.{c}").eqNullSafe(F.col(f"__new_{c}"))
    changed = decided.where(~((F.col("__n_current") == 1) & same))

    new_rows = changed.select(
        F.col("__ck").alias(key),
        *[(F.col(f"__new_{c}") if c in tracked else F.col(f"__latest.{c}")).alias(c) for c in attrs],
        at_col.alias(valid_from),
        F.lit(None).cast(dim.schema[valid_to].dataType).alias(valid_to),
        F.lit(True).alias(flag),
        F.when(F.col(f"__latest.{valid_from}") == at_col, F.col(f"__latest.{sk}")).alias("__kept_sk"),
    ).withColumn(sk, F.coalesce("__kept_sk", hashed_key(F.col(key), F.col(valid_from))))
    return changed, new_rows.select(*dim.columns)


def scd1_upsert(dim: DataFrame, changes: DataFrame, key_cols: Sequence[str], id_col: str,
                *, small_changes: bool = False) -> DataFrame:
    """Upsert ``changes`` (business key columns plus new attribute values) without history.

    Existing rows keep their ``id_col`` and business key; rows whose key has a change take
    its attribute values, others are unchanged. A key not yet present is added once with
    a new unused ``id_col``. Keys compare exactly as stored.
    """
    attrs = [c for c in changes.columns if c not in key_cols]
    ch = changes.dropDuplicates(list(key_cols))
    renamed = ch.select(*[F.col(k).alias(f"__ck_{k}") for k in key_cols],
                        *[F.col(a).alias(f"__new_{a}") for a in attrs], F.lit(True).alias("__hit"))
    renamed = F.broadcast(renamed) if small_changes else renamed
    cond = None
    for k in key_cols:
        c = F.col(k) == F.col(f"__ck_{k}")
        cond = c if cond is None else cond & c
    updated = dim.join(renamed, cond, "left").select(
        *[(F.when(F.col("__hit"), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c)
           if c in attrs else F.col(c)) for c in dim.columns])
    added = ch.join(dim.select(*key_cols), list(key_cols), "left_anti")
    added = added.withColumn(id_col, hashed_key(*key_cols))
    for c in dim.columns:
        if c not in added.columns:
            added = added.withColumn(c, F.lit(None).cast(dim.schema[c].dataType))
    return updated.unionByName(added.select(*dim.columns))


def key_report(df: DataFrame, key: str) -> DataFrame:
    """One row: rows, distinct non-NULL keys, NULL keys, repeated keys (on more than one
    row) and conflicting keys (whose rows are not all identical)."""
    row = F.struct(*[F.col(c) for c in df.columns])
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"),
                                  F.count_distinct(row).alias("variants"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.col(key)).cast("bigint").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).cast("bigint").alias("repeated_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("variants") > 1)).cast("bigint").alias("conflicting_keys"),
    )


def overlapping_pairs(versions: DataFrame, key: str, start: str, end: str, order: str) -> DataFrame:
    """Per key, the number of unordered pairs of rows whose ``[start, end)`` periods meet,
    a NULL end meaning no end; empty periods meet nothing.

    Each period's start and end become events ordered by time, ends first at equal times,
    since periods are half-open. At a period's start the periods still open are exactly its
    overlapping partners that began earlier.
    """
    v = versions.where(F.col(end).isNull() | (F.col(start) < F.col(end)))
    events = v.select(F.col(key), F.explode(F.array(
        F.struct(F.col(start).alias("t"), F.lit(1).alias("step"), F.col(order).alias("o")),
        F.struct(F.col(end).alias("t"), F.lit(-1).alias("step"), F.col(order).alias("o")))).alias("e")).where("e.t is not null")
    before = (Window.partitionBy(key).orderBy("e.t", "e.step", "e.o").rowsBetween(Window.unboundedPreceding, -1))
    open_ = events.select(key, "e.step", F.coalesce(F.sum("e.step").over(before), F.lit(0)).alias("__open"))
    return open_.where("step = 1").groupBy(key).agg(F.sum("__open").cast("bigint").alias("overlapping_pairs"))
