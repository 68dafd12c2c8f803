"""Write an intermediate result to the shared folder and read it back.

This cuts the lineage (a lost executor recomputes from the written files, not
from the raw log) and fixes one consistent copy that several outputs share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from visitflow.session import small_tasks


def materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_log(df: DataFrame, path: str) -> DataFrame:
    """As :func:`materialize`, for what is computed from the action log: a larger log gets more tasks."""
    with small_tasks(df.sparkSession):
        return materialize(df, path)
