"""Writing results: CSV reports with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv(df: DataFrame, path: str, header_names: list[str] | None = None,
              single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header row (optionally renaming the columns).

    ``single_file`` gathers the result into one file; use it only for small
    reports.
    """
    out = df.toDF(*header_names) if header_names else df
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", True).csv(path)
