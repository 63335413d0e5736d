"""Keeping the valid version of keyed rows that arrive more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str | Sequence[str] = "line_id",
                   version_col: str = "ingested_at") -> DataFrame:
    """One row per key: the row with the greatest ``version_col``.

    Rows equal in key and version are copies, so the pick is unique.  Keys are
    near-unique: no task is hot, and folding before the shuffle would save few
    rows.  So rows are dealt out by key first, and each is sorted once.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    latest = df.repartition(*keys).groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), F.col(version_col)).alias("_row"))
    return latest.select(*keys, *[F.col("_row")[c].alias(c) for c in others]).select(*df.columns)
