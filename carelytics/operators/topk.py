"""Newest rows per group, exact under copies and skew.

``row_number`` over readings would give two ranks to the two copies of a
reading delivered twice. ``dense_rank`` over an order that ends in the row's
own key gives copies one shared rank and distinct rows distinct ranks, so
``dense_rank <= n`` keeps exactly the newest n distinct rows plus their
copies. Spark limits each group before the shuffle (``WindowGroupLimit``),
so a resident with a third of all readings still only ships n rows per
input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_distinct(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    key: str,
    n: int,
    rank_name: str = "rank",
) -> DataFrame:
    """First ``n`` distinct rows (by ``key``) of each group under ``order``.

    ``order`` must end in ``key`` so that only copies tie. The result carries
    the 1-based position as ``rank_name``.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_name, F.dense_rank().over(window)).where(F.col(rank_name) <= F.lit(n))
    return ranked.distinct()
