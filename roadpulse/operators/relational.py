"""Relational building blocks.

Each is a short composition of DataFrame operations chosen for how it plans:
per-key selections use ranking windows, which Spark turns into a partial
``WindowGroupLimit`` before the shuffle; grids are generated with ``explode``
from a bounded calendar rather than a join; ordered lists aggregate distinct
values first, so a list never holds more than the distinct values of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep the first whole row of each key by ``order`` (rows tied on order must be copies)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_per_group(df: DataFrame, groups: Sequence[str], measure: str) -> DataFrame:
    """Rows holding the largest non-NULL ``measure`` of their group, ties kept.

    NULL never wins, so a group whose measures are all NULL gives no row.
    """
    w = Window.partitionBy(*groups).orderBy(F.col(measure).desc())
    return (
        df.where(F.col(measure).isNotNull())
        .withColumn("_rk", F.rank().over(w))
        .where(F.col("_rk") == 1)
        .drop("_rk")
    )


def ordered_distinct_list(
    df: DataFrame, group: str, value: Column, order: str, sep: str = ", "
) -> DataFrame:
    """Per group, the distinct values joined by ``sep`` in first-seen order.

    First-seen means the smallest ``order`` among the group's rows carrying the
    value.  Values are reduced to one row per (group, value) before the list is
    built, so the list size is bounded by the distinct values of the group.
    """
    firsts = df.groupBy(group, value.alias("_v")).agg(F.min(order).alias("_o"))
    return firsts.groupBy(group).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("_o", "_v"))), lambda s: s["_v"]),
            sep,
        ).alias("_list")
    )


def explicit_grid(ids: DataFrame, axes: Sequence[tuple[str, Sequence, str]]) -> DataFrame:
    """Every row of ``ids`` crossed with every combination of the axis values.

    ``axes`` holds ``(name, values, type)`` with small, bounded value lists (a
    calendar); they are generated per row with ``explode``, so no join is
    needed.  If any axis is empty, each id row comes once with NULL axis columns.
    """
    if any(not values for _, values, _ in axes):
        return ids.select(*ids.columns, *[F.lit(None).cast(t).alias(n) for n, _, t in axes])
    out = ids
    for name, values, dtype in axes:
        out = out.withColumn(name, F.explode(F.array(*[F.lit(v).cast(dtype) for v in values])))
    return out


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    The aggregate is computed by Spark and read back as one row, then added as
    literals, so no join and no single-partition window is needed.
    """
    row = scalars.collect()
    if len(row) != 1:
        raise ValueError("attach_scalars needs exactly one row")
    values = row[0].asDict()
    for field in scalars.schema.fields:
        df = df.withColumn(field.name, F.lit(values[field.name]).cast(field.dataType))
    return df
