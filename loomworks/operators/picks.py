"""Deduplicate by key and pick one value per group, with partial (map-side) aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pick_greatest(df: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """One row per ``key`` holding the greatest ``values`` tuple, compared field by field.

    NULL fields sort lowest, text compares bytewise (UTF-8). ``max`` over a struct is an ordinary
    aggregate, so a hot key is combined map-side instead of landing whole in one task.
    """
    g = df.groupBy(*key).agg(F.max(F.struct(*values)).alias("_g"))
    return g.select(*key, *[F.col("_g")[v].alias(v) for v in values])


def top_value(
    df: DataFrame, group: list[str], value: str, out: str | None = None, weight: str | None = None
) -> DataFrame:
    """Most frequent ``value`` per ``group``; NULL counts as a value; ties go to the smallest, NULL last.

    Counting first and taking a minimum over (-count, is-null, value) needs no window and no sort
    of the raw rows: both steps are aggregates that combine map-side. With ``weight``, each row
    counts that many times (for rows that are already counts).
    """
    n = F.sum(weight) if weight else F.count(F.lit(1))
    counts = df.groupBy(*group, value).agg(n.alias("count"))
    best = counts.groupBy(*group).agg(
        F.min(
            F.struct(
                (-F.col("count")).alias("neg"),
                F.col(value).isNull().alias("is_null"),
                F.col(value).alias("v"),
            )
        ).alias("_best")
    )
    return best.select(*group, F.col("_best.v").alias(out or value))


def top_n_per_group(
    df: DataFrame, group: list[str], order: list, n: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered 1..n.

    ``row_number() <= n`` is planned with a per-partition group limit before the shuffle, so a large
    group never travels whole.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_n(df: DataFrame, order: list, n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows overall by ``order``, numbered 1..n.

    ``orderBy().limit(n)`` is planned as a bounded top-n: each task keeps its best ``n`` rows and
    only those meet in the final step. The numbering then runs over those ``n`` rows alone.
    """
    from pyspark.sql import Window

    best = df.orderBy(*order).limit(n)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
