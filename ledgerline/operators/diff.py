"""Change capture between two full extracts of a keyed table.

``diff`` is the central operator: one full outer equi-join on the key, a
NULL-safe comparison of every other column, and one row per key whose
presence or row differs.  Unchanged keys produce nothing, so everything
downstream (merges, version writes) scales with the number of changes rather
than with the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import (
    DELETE,
    INSERT,
    UPDATE,
    all_of,
    any_null,
    rows_differ,
)


def _key_condition(keys: Sequence[str], left: str, right: str, null_keys: bool = False) -> Column:
    """Equi-join condition on the key columns.

    Plain equality lets the join reuse an existing hash partitioning on the
    key (a NULL-safe comparison is planned on ``coalesce(key, ...)`` and
    forces another shuffle); ``null_keys=True`` matches NULL key parts too.
    """
    if null_keys:
        return all_of([F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys])
    return all_of([F.col(f"{left}.{k}") == F.col(f"{right}.{k}") for k in keys])


def diff(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    compare: Sequence[str] | None = None,
    null_safe: bool = True,
    cdc_col: str = "cdc",
    null_keys: bool = False,
) -> DataFrame:
    """Change set that turns ``old`` into ``new``.

    One row per key whose presence or row differs: ``cdc`` is ``I`` when the
    key is only in ``new``, ``D`` when only in ``old`` and ``U`` when a
    compared column differs.  Non-key columns come from ``new`` (all NULL for
    ``D``).  With ``null_safe=False`` a column whose value is NULL on either
    side never counts as changed (SQL ``<>``).

    Output columns: keys, the other columns of ``new`` in order, ``cdc``.
    Keys are expected to be unique on each side (see ``checked_extract``);
    set ``null_keys=True`` when a NULL key part is a key value of its own.
    """
    keys = list(keys)
    payload = [c for c in new.columns if c not in keys]
    compare = list(compare) if compare is not None else payload
    o = old.select(*keys, *compare, F.lit(True).alias("_present")).alias("o")
    n = new.select(*new.columns, F.lit(True).alias("_present")).alias("n")
    joined = o.join(n, _key_condition(keys, "o", "n", null_keys), "full_outer")
    only_new = F.col("o._present").isNull()
    only_old = F.col("n._present").isNull()
    changed = rows_differ("o", "n", compare, null_safe)
    cdc = F.when(only_new, F.lit(INSERT)).when(only_old, F.lit(DELETE)).otherwise(F.lit(UPDATE))
    key_cols = [
        F.when(only_old, F.col(f"o.{k}")).otherwise(F.col(f"n.{k}")).alias(k) for k in keys
    ]
    return joined.where(only_new | only_old | changed).select(
        *key_cols, *[F.col(f"n.{c}").alias(c) for c in payload], cdc.alias(cdc_col)
    )


def checked_extract(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate an extract and fail the job on an unusable key.

    Exact repeated rows count once.  A NULL key, or a key with two different
    rows, raises an error when the plan runs.  The check is an aggregation by
    key with map-side partial aggregation, so a hot key or a huge group of
    copies never lands in one task; its output is already hash-partitioned by
    the key, which the following join reuses.
    """
    keys = list(keys)
    cols = df.columns
    rows = df.distinct()
    grouped = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"), F.any_value(F.struct(*cols)).alias("_row")
    )
    failure = (
        F.when(any_null(keys), F.raise_error(F.lit("extract has a row with a NULL key")))
        .when(
            F.col("_rows") > 1,
            F.raise_error(
                F.concat(
                    F.lit("extract has conflicting rows for key "),
                    F.to_json(F.struct(*[F.col(k) for k in keys])),
                )
            ),
        )
    )
    checked = grouped.select(
        *[F.coalesce(failure.cast(df.schema[k].dataType), F.col(k)).alias(k) for k in keys],
        "_row",
    )
    return checked.select(*[F.col(f"_row.{c}").alias(c) if c not in keys else F.col(c) for c in cols])


def key_violations(df: DataFrame, keys: Sequence[str], group_by: Sequence[str] = ()) -> DataFrame:
    """Keys that make an extract unloadable, per ``group_by`` group.

    Returns one row per group and problem: ``null_key`` (rows with a NULL key
    part; ``distinct_rows`` NULL) or ``conflicting_key`` (a key with at least
    two different rows).  ``row_count`` counts rows including exact repeats.
    Both counts come from two partial aggregations, so they are skew-safe.
    """
    keys = list(keys)
    groups = list(group_by)
    value_cols = [c for c in df.columns if c not in groups]
    per_row = df.groupBy(*groups, *value_cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(*groups, *keys).agg(
        F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )
    null_key = any_null(keys)
    nulls = (
        per_key.where(null_key)
        .groupBy(*groups)
        .agg(F.sum("row_count").alias("row_count"))
        .select(
            *groups,
            F.lit("null_key").alias("violation"),
            *[F.lit(None).cast(df.schema[k].dataType).alias(k) for k in keys],
            F.col("row_count").cast("bigint").alias("row_count"),
            F.lit(None).cast("bigint").alias("distinct_rows"),
        )
    )
    conflicts = per_key.where(~null_key & (F.col("distinct_rows") > 1)).select(
        *groups,
        F.lit("conflicting_key").alias("violation"),
        *keys,
        F.col("row_count").cast("bigint"),
        F.col("distinct_rows").cast("bigint"),
    )
    return nulls.unionByName(conflicts)


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys carried by more than one row, with row and distinct-row counts.

    NULL key parts are key values of their own (grouping treats NULLs as equal).
    """
    keys = list(keys)
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy(*keys)
        .agg(F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("row_count") > 1)
        .select(*keys, F.col("row_count").cast("bigint"), F.col("distinct_rows").cast("bigint"))
    )
