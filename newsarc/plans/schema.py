"""The archive's merged column schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsarc.sources import tables


def archive_schema_report(spark: SparkSession, path: str) -> DataFrame:
    """``(ordinal, column_name, data_type)`` of the union of all shard files' columns.

    Parquet footers are merged by Spark (``mergeSchema``); columns keep the storage
    order of the first files, and columns found only in some shards follow them.
    The report is schema metadata only: no rows are read.
    """
    schema = tables.scan_merged_schema(spark, path).schema
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "ordinal int, column_name string, data_type string")


def archive_schema_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_schema_report(spark, tables.table_path(tables_dir, "news_articles"))


ARCHIVE_SCHEMA_REPORT_SQL = """
SELECT CAST(row_number() OVER () AS INTEGER) AS ordinal, column_name,
       CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
            WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date' ELSE 'timestamp' END AS data_type
FROM (DESCRIBE news_articles)
"""
