"""Intermediate tables that outlive a lost executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from newsarc.session import new_work_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new folder of the cluster's shared storage and read it back.

    Steps that use the rows several times then read files instead of repeating the work,
    and rows keep the values (such as generated ids) that they were written with.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
