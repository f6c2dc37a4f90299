"""Archives from shards of differing schemas, archives sorted for searches, and versions of articles in time."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from newsarc.plans import archives
from newsarc.sources import tables

from .conftest import assert_same_rows, tables_dir


def test_shards_with_other_types_and_missing_columns(spark, scratch_dir):
    source = os.path.join(scratch_dir, "shards")
    wanted = "article_id long, archive_year int, title string"
    parts = [([(1, 2016, "a"), (2, 2016, None)], wanted), ([("3", "2017", "b")], "article_id string, archive_year string, title string"),
             ([(2018, 4, 1.5)], "archive_year long, article_id int, extra double"), ([(5, 2018)], "article_id long, archive_year int")]
    for n, (rows, schema) in enumerate(parts):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{source}/{n}")
    schema = spark.createDataFrame([], wanted).schema
    loaded = archives.load_mixed_schema_shards(spark, source, os.path.join(scratch_dir, "archive"), schema)
    assert loaded.dtypes == [(f.name, f.dataType.simpleString()) for f in schema]
    assert sorted(map(tuple, loaded.collect()), key=str) == [(1, 2016, "a"), (2, 2016, None), (3, 2017, "b"), (4, 2018, None), (5, 2018, None)]


def test_values_without_an_equal_in_the_archives_type_stop_the_load(spark, scratch_dir):
    source = os.path.join(scratch_dir, "shards")
    spark.createDataFrame([("7a", "2016")], "article_id string, archive_year string").write.parquet(source)
    with pytest.raises(Exception, match="article_id holds a value that is no bigint: 7a"):
        archives.load_mixed_schema_shards(spark, source, os.path.join(scratch_dir, "archive"))


def rows_read(found) -> int:
    """Rows that the scan of a collected table without shuffles gave."""
    found.collect()
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    return scan.metrics().apply("numOutputRows").value()


def test_searches_read_part_of_the_compact_archive(spark, scratch_dir):
    articles = tables.articles(spark, tables_dir("sf0.1"))
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "512k", "spark.sql.shuffle.partitions": "32"}
    before = {name: spark.conf.get(name) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        compact = archives.compact_archive(articles, os.path.join(scratch_dir, "one"))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    total = articles.count()
    url = articles.where("language = 'en'").first()["requested_url"]
    assert compact.dtypes == articles.dtypes and compact.exceptAll(articles).count() == 0 and compact.count() == total
    assert rows_read(compact.where("language = 'fr'")) < total / 2
    assert rows_read(compact.where(F.col("requested_url") == url)) < total / 5
    again = archives.compact_archive(compact, os.path.join(scratch_dir, "two"))
    assert again.exceptAll(compact).count() == 0 and again.count() == total


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_and_versions_match_sql(spark, folder):
    assert_same_rows(archives.compact_archive_job(spark, tables_dir(folder)), archives.ARCHIVE_PROFILE_SQL, tables_dir(folder))
    assert_same_rows(archives.article_version_history_job(spark, tables_dir(folder)), archives.ARTICLE_VERSION_HISTORY_SQL, tables_dir(folder))


def test_versions_at_a_time(spark):
    day = lambda n: dt.datetime(2020, 1, n)
    crawls = [("u", 1, day(1), "t", "a"), ("u", 2, day(2), "t", "a"), ("u", 3, day(3), "t", None), ("u", 3, day(3), "t", None), ("u", 4, day(4), "t", ""),
              ("u", 5, day(5), "t", "a"), ("u", 6, day(5), None, "a"), ("v", 7, day(3), None, None), ("v", 8, day(9), None, None)]
    articles = spark.createDataFrame(crawls, "requested_url string, article_id long, crawl_ts timestamp, title string, plain_text string")
    history = {tuple(r)[:3]: tuple(r)[3:] for r in archives.article_version_history(articles).collect()}
    assert history == {("u", 1, 1): (day(1), day(3), 2), ("u", 2, 3): (day(3), day(4), 1), ("u", 3, 4): (day(4), day(5), 1), ("u", 4, 5): (day(5), day(5), 1),
                       ("u", 5, 6): (day(5), None, 1), ("v", 1, 7): (day(3), None, 2)}
    current = lambda at: sorted(r["article_id"] for r in archives.article_version_history(articles, at).collect())
    assert [current(day(n)) for n in (1, 3, 5)] == [[1], [3, 7], [6, 7]] and current("2019-12-31") == []
