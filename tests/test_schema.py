import os

from newsarc.plans import schema

from .conftest import assert_same_rows, tables_dir


def test_schema_report_matches_oracle(spark):
    d = tables_dir("sf0.01")
    assert_same_rows(schema.archive_schema_report_job(spark, d), schema.ARCHIVE_SCHEMA_REPORT_SQL, d)


def test_merges_shards_with_different_columns(spark, scratch_dir):
    a = spark.createDataFrame([(1, "x")], "article_id long, title string")
    b = spark.createDataFrame([(2, "x", "en")], "article_id long, title string, language string")
    a.write.parquet(os.path.join(scratch_dir, "s", "2016"))
    b.write.parquet(os.path.join(scratch_dir, "s", "2017"))
    rows = [tuple(r) for r in schema.archive_schema_report(spark, os.path.join(scratch_dir, "s", "*")).collect()]
    assert rows == [(1, "article_id", "bigint"), (2, "title", "string"), (3, "language", "string")]
