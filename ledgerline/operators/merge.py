"""Row-level changes of a target table, as pure DataFrame operators.

These are the DataFrame forms of ``MERGE INTO`` and ``DELETE FROM ... WHERE
EXISTS``: each returns the new content of the target and leaves writing it to
the caller (see ``ledgerline.table``).  Columns are chosen per action, never by
``coalesce(source, target)``, so an update to NULL is kept.

All joins are equi-joins on the key.  Semi and anti joins only need the key
columns of the change set, which Catalyst prunes down to at the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import DELETE, INSERT, UPDATE, all_of, rows_differ


def _on(keys: Sequence[str], left: str, right: str) -> Column:
    # Keys of a loadable table are never NULL; plain equality keeps the
    # join on the key's existing hash partitioning.
    return all_of([F.col(f"{left}.{k}") == F.col(f"{right}.{k}") for k in keys])


def _single_match_source(source: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Source rows by key; a key with two source rows fails the plan.

    A partial aggregation by key keeps this safe when one key is very frequent.
    """
    grouped = source.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_matches"), F.any_value(F.struct(*columns)).alias("_row")
    )
    guard = F.when(
        F.col("_matches") > 1,
        F.raise_error(F.lit("merge source has more than one row for a target key")),
    )
    return grouped.select(
        *keys,
        F.coalesce(guard.cast("boolean"), F.lit(True)).alias("_present"),
        *[F.col(f"_row.{c}").alias(c) for c in columns if c not in keys],
    )


def merge_update(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    when: Column | None = None,
) -> DataFrame:
    """``WHEN MATCHED [AND when] THEN UPDATE SET *``.

    Target rows whose key has a source row meeting ``when`` (default
    ``cdc = 'U'``) take that row's values, NULLs included; extra source
    columns are dropped.  All other target rows are unchanged.
    """
    keys = list(keys)
    cols = target.columns
    when = when if when is not None else F.col("cdc") == F.lit(UPDATE)
    s = _single_match_source(source.where(when), keys, cols).alias("s")
    t = target.alias("t")
    matched = F.col("s._present").isNotNull()
    return t.join(s, _on(keys, "t", "s"), "left").select(
        *[
            F.col(f"t.{c}") if c in keys else F.when(matched, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
            for c in cols
        ]
    )


def merge_insert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    when: Column | None = None,
) -> DataFrame:
    """``WHEN NOT MATCHED [AND when] THEN INSERT *``.

    Adds the source rows meeting ``when`` (default ``cdc = 'I'``) whose key is
    not in the target; the target itself is unchanged.
    """
    keys = list(keys)
    cols = target.columns
    when = when if when is not None else F.col("cdc") == F.lit(INSERT)
    s = source.where(when).select(*cols).alias("s")
    new_rows = s.join(target.select(*keys).alias("t"), _on(keys, "s", "t"), "left_anti")
    return target.unionByName(new_rows)


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_when: Column | None = None,
    insert_when: Column | None = None,
) -> DataFrame:
    """Two-clause merge: update matched rows and insert unmatched ones in one join.

    Matched keys whose source row meets ``update_when`` (default ``cdc =
    'U'``) take the source row; unmatched source rows meeting ``insert_when``
    (default ``cdc = 'I'``) are inserted; every other target row stays, and
    source rows meeting neither clause change nothing.
    """
    keys = list(keys)
    cols = target.columns
    update_when = update_when if update_when is not None else F.col("cdc") == F.lit(UPDATE)
    insert_when = insert_when if insert_when is not None else F.col("cdc") == F.lit(INSERT)
    tagged = source.select(
        *cols,
        update_when.alias("_upd"),
        insert_when.alias("_ins"),
    )
    s = _single_match_source(tagged, keys, [*cols, "_upd", "_ins"]).alias("s")
    t = target.select(*cols, F.lit(True).alias("_present")).alias("t")
    joined = t.join(s, _on(keys, "t", "s"), "full_outer")
    in_target = F.col("t._present").isNotNull()
    in_source = F.col("s._present").isNotNull()
    take_source = (in_target & in_source & F.coalesce(F.col("s._upd"), F.lit(False))) | (
        ~in_target & F.coalesce(F.col("s._ins"), F.lit(False))
    )
    keep = in_target | take_source
    return joined.where(keep).select(
        *[F.when(take_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in cols]
    )


def merge_delete_by_source(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``WHEN NOT MATCHED BY SOURCE THEN DELETE``: keep target rows whose key is in ``source``."""
    keys = list(keys)
    return target.alias("t").join(
        source.select(*keys).alias("s"), _on(keys, "t", "s"), "left_semi"
    )


def delete_matching(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """``DELETE FROM t WHERE EXISTS (changes with the same key AND where)``.

    ``where`` defaults to ``cdc = 'D'``.  Written as a left anti join on the
    key, which is what Catalyst turns the correlated subquery into anyway.
    """
    keys = list(keys)
    where = where if where is not None else F.col("cdc") == F.lit(DELETE)
    return target.alias("t").join(
        changes.where(where).select(*keys).alias("c"), _on(keys, "t", "c"), "left_anti"
    )


def apply_changes(target: DataFrame, changes: DataFrame, keys: Sequence[str], cdc_col: str = "cdc") -> DataFrame:
    """Apply a whole change set: drop keys with ``D`` or ``U``, add ``I`` and ``U`` rows.

    Applying ``diff(a, b)`` to ``a`` yields ``b``.  One full outer join decides for
    each key which rows stay and which come, so the change set is computed once.
    A change set has one row per key.
    """
    keys = list(keys)
    cols = target.columns
    s = changes.select(*cols, F.col(cdc_col).alias("_kind")).alias("s")
    t = target.select(*cols, F.lit(True).alias("_present")).alias("t")
    kind = F.col("s._kind")
    stays = F.col("t._present").isNotNull() & ~F.coalesce(kind.isin(DELETE, UPDATE), F.lit(False))
    rows = F.array(
        F.when(stays, F.struct(*[F.col(f"t.{c}").alias(c) for c in cols])),
        F.when(kind.isin(INSERT, UPDATE), F.struct(*[F.col(f"s.{c}").alias(c) for c in cols])),
    )
    return t.join(s, _on(keys, "t", "s"), "full_outer").select(F.inline(F.filter(rows, lambda x: x.isNotNull())))


def merge_sync(target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = True) -> DataFrame:
    """One merge against the *full* extract: update changed rows, insert new keys, delete missing keys.

    Unchanged keys keep the target's row, so the result equals ``source``
    while only changed rows would have to be rewritten.
    """
    keys = list(keys)
    cols = target.columns
    payload = [c for c in cols if c not in keys]
    t = target.select(*cols, F.lit(True).alias("_present")).alias("t")
    s = source.select(*cols, F.lit(True).alias("_present")).alias("s")
    joined = t.join(s, _on(keys, "t", "s"), "full_outer")
    in_target = F.col("t._present").isNotNull()
    in_source = F.col("s._present").isNotNull()
    take_source = in_source & (~in_target | rows_differ("t", "s", payload, null_safe))
    return joined.where(in_source).select(
        *[F.when(take_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in cols]
    )
