"""Row operators of the insert-only warehouse: de-duplication, key matching, top-k.

They are compositions of DataFrame operations, so Catalyst plans them:
``distinct`` becomes a partial and a final hash aggregate around one shuffle,
an anti join becomes a hash or sort-merge ``LeftAnti`` join (a broadcast one
when AQE measures a side below the broadcast threshold), and a rank filter
becomes a ``WindowGroupLimit`` that trims each group before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def rename(df: DataFrame, mapping: Sequence[tuple[str, str]]) -> DataFrame:
    """Keep the mapped columns under their new names, in mapping order."""
    return df.select([F.col(src).alias(dst) for src, dst in mapping])


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Rows dealt by the hash of ``columns`` over all of the session's shuffle partitions.

    Narrow rows compress so well that partitions merged by their size in bytes
    would hold many millions of rows each; these are never merged.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def distinct_rows(df: DataFrame, cluster_by: Sequence[str] | None = None) -> DataFrame:
    """Rows that differ in at least one column; NULL counts as equal to NULL.

    With ``cluster_by`` the rows are first hash-partitioned on those columns.
    The de-duplication then needs no shuffle of its own, and a later grouping
    or join on the same columns reuses the partitioning.
    """
    if cluster_by:
        df = spread(df, *cluster_by)
    return df.distinct()


def _key_condition(
    left: DataFrame, right: DataFrame, keys: Sequence[str], prefix: str, null_safe: bool
) -> Column:
    parts = []
    for k in keys:
        lhs, rhs = left[k], right[f"{prefix}{k}"]
        parts.append(lhs.eqNullSafe(rhs) if null_safe else lhs == rhs)
    cond = parts[0]
    for p in parts[1:]:
        cond = cond & p
    return cond


def new_rows(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Source rows whose key equals no key of the target (an anti join).

    Keys compare with ``=``: a NULL key part matches nothing, so such a row is
    new on every run. With ``null_safe`` NULL equals NULL (``<=>``). Only the
    key columns of the target are read. Source rows are neither merged nor
    de-duplicated, and the source's column order is kept.
    """
    prefix = "__target_"
    target_keys = target.select([F.col(k).alias(prefix + k) for k in keys])
    cond = _key_condition(source, target_keys, keys, prefix, null_safe)
    return source.join(target_keys, cond, "left_anti").select(source.columns)


def left_match(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    carry: Iterable[tuple[str, str]] = (),
    null_safe: bool = False,
) -> DataFrame:
    """Each source row paired with every target row of the same key, or with nothing.

    ``carry`` names target columns to bring along as ``(column, new_name)``.
    ``matched`` tells paired rows from unpaired ones.
    """
    prefix = "__target_"
    carry = list(carry)
    flag = prefix + "matched"
    target_side = target.select(
        [F.col(k).alias(prefix + k) for k in keys]
        + [F.col(c).alias(name) for c, name in carry]
        + [F.lit(True).alias(flag)]
    )
    cond = _key_condition(source, target_side, keys, prefix, null_safe)
    joined = source.join(target_side, cond, "left")
    return joined.select(
        [source[c] for c in source.columns]
        + [F.col(name) for _, name in carry]
        + [F.coalesce(F.col(flag), F.lit(False)).alias("matched")]
    )


def top_k(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in the given order, numbered from 1.

    ``row_number() <= k`` lets Spark insert a partial ``WindowGroupLimit``
    before the shuffle, so each map task sends at most ``k`` rows per group
    and a hot group cannot flood one reducer.
    """
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def empty_like(df_or_schema, spark=None) -> DataFrame:
    """An empty DataFrame with the given DataFrame's (or schema's) columns."""
    if isinstance(df_or_schema, DataFrame):
        spark = df_or_schema.sparkSession
        schema = df_or_schema.schema
    else:
        schema = df_or_schema
    if not isinstance(schema, T.StructType):
        raise TypeError("a DataFrame or StructType is required")
    # The filter tells the optimizer that no row can come, so joins with this side are left out of the plan.
    return spark.createDataFrame([], schema).where(F.lit(False))
