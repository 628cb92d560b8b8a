"""Top-k per group.

``row_number() <= k`` lets Spark plan a partial ``WindowGroupLimit`` before
the shuffle, so each task ships at most k rows per group and a hot group
never moves whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: Sequence[str], k: int = 10, count: str = "n",
          word: str = "word", rank: str = "rank") -> DataFrame:
    """Ranks 1..k by ``count`` descending, then ``word`` ascending (code points)."""
    w = Window.partitionBy(*group).orderBy(F.desc(count), F.asc(word))
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
