"""Top-k selection. Each task computes a local top k before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranking_order(metric: str, key: str) -> list[Column]:
    """Return the sort order for all rankings: ``metric`` descending, then ``key`` ascending, nulls last."""
    return [F.desc(metric), F.asc_nulls_last(key)]


def top_k(
    df: DataFrame,
    order_by: Sequence[Column],
    k: int,
    per: Sequence[str] = (),
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows by ``order_by``, overall or ``per`` group, with a 1-based rank column first."""
    row_number = (
        F.row_number().over(Window.partitionBy(*per).orderBy(*order_by)).alias(rank)
    )
    if per:
        return df.select(row_number, "*").where(F.col(rank) <= k)
    return df.orderBy(*order_by).limit(k).select(row_number, "*")
