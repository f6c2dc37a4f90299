"""Building archives that are easy to read: from shards with differing schemas, sorted for searches, and as versions in time."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsarc.schemas import ARTICLES
from newsarc.session import new_work_dir
from newsarc.sources import tables

#: Files whose schemas are read at the same time; each is one small read of a file's end.
SCHEMA_READERS = 16


# --- shards that store a column with different types ---------------------------------

def files_by_schema(spark: SparkSession, source: str) -> list[tuple[T.StructType, list[str]]]:
    """The Parquet files under ``source``, grouped by the columns and types that they hold."""
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
              .load(source).select("path"))
    paths = sorted(row["path"] for row in listed.collect())
    with ThreadPoolExecutor(SCHEMA_READERS) as readers:
        schemas = list(readers.map(lambda path: spark.read.parquet(path).schema, paths))
    groups: dict[str, tuple[T.StructType, list[str]]] = {}
    for schema, path in zip(schemas, paths):
        groups.setdefault(schema.json(), (schema, []))[1].append(path)
    return list(groups.values())


def as_type(column: Column, wanted: T.DataType, name: str) -> Column:
    """The column as another type.  A value that has no equal in that type is an error, never a silent NULL."""
    cast = column.try_cast(wanted)
    failed = F.raise_error(F.concat(F.lit(f"{name} holds a value that is no {wanted.simpleString()}: "), column.cast("string")))
    return F.when(column.isNull() | cast.isNotNull(), cast).otherwise(failed)


def load_mixed_schema_shards(spark: SparkSession, source: str, target: str, schema: T.StructType = ARTICLES) -> DataFrame:
    """Load all Parquet files under ``source`` into one archive at ``target`` with the columns and types of ``schema``, and read it.

    Files with the same schema are read together.  A column that a file lacks is NULL, one that ``schema`` lacks is left out.
    """
    def shaped(found: T.StructType, paths: list[str]) -> DataFrame:
        columns = [as_type(F.col(f"`{f.name}`"), f.dataType, f.name) if f.name in found.names else F.lit(None).cast(f.dataType) for f in schema]
        return spark.read.schema(found).parquet(*paths).select(*(column.alias(f.name) for column, f in zip(columns, schema)))

    parts = [shaped(*group) for group in files_by_schema(spark, source)] or [spark.createDataFrame([], schema)]
    reduce(DataFrame.unionByName, parts).write.mode("overwrite").partitionBy("archive_year").parquet(target)
    return spark.read.schema(schema).parquet(target).select(*schema.names)


def shard_contents(archive: DataFrame) -> DataFrame:
    """``(shard, archive_year, rows, articles, min_id, max_id, titled)`` of an archive."""
    return archive.groupBy("shard", "archive_year").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("article_id").alias("articles"), F.min("article_id").alias("min_id"),
        F.max("article_id").alias("max_id"), F.count("title").alias("titled"))


# --- an archive sorted for searches --------------------------------------------------

def compact_archive(rows: DataFrame, target: str) -> DataFrame:
    """Rewrite archive rows at ``target`` with one folder per year, and read them.

    Rows lie in ranges of language and URL, in files of even size, so a search for one language or in one range of URLs opens few
    of them.  Bloom filters let a look-up of one URL skip the parts of other languages too.
    """
    keys = ["archive_year", "language", "requested_url"]
    (rows.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode("overwrite")
     .option("parquet.bloom.filter.enabled#requested_url", True).option("parquet.bloom.filter.adaptive.enabled", True)
     .partitionBy("archive_year").parquet(target))
    return rows.sparkSession.read.schema(rows.schema).parquet(target).select(*rows.columns)


def archive_profile(archive: DataFrame) -> DataFrame:
    """``(archive_year, language, rows, urls, characters)`` of an archive."""
    return archive.groupBy("archive_year", "language").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("requested_url").alias("urls"),
        F.coalesce(F.sum(F.length("plain_text")), F.lit(0)).cast("long").alias("characters"))


def compact_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_profile(compact_archive(tables.articles(spark, tables_dir), new_work_dir(spark, "compact-archive")))


# --- versions in time ----------------------------------------------------------------

def article_version_history(articles: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """``(requested_url, version, article_id, valid_from, valid_to, crawls)``: what each URL showed, and how long.

    A version begins with a crawl whose title or text differs from the crawl before; crawls at the same time are taken by
    ``article_id``.  ``as_of`` keeps the versions that were current at that time.  Titles and texts are compared by
    their SHA-256 digests, so they are not shuffled.
    """
    crawls = articles.select("requested_url", "article_id", "crawl_ts", F.sha2("title", 256).alias("title"), F.sha2("plain_text", 256).alias("text"))
    in_time = Window.partitionBy("requested_url").orderBy("crawl_ts", "article_id")
    before = F.lag(F.struct("title", "text")).over(in_time)
    changed = before.isNull() | ~before.eqNullSafe(F.struct("title", "text"))
    numbered = (crawls.dropDuplicates(["article_id"]).withColumn("changed", changed)
                .withColumn("version", F.sum(F.col("changed").cast("int")).over(in_time).cast("int")))
    versions = numbered.groupBy("requested_url", "version").agg(
        F.min(F.struct("crawl_ts", "article_id")).alias("first"), F.count(F.lit(1)).alias("crawls"))
    following = F.lead("first.crawl_ts").over(Window.partitionBy("requested_url").orderBy("version"))
    history = versions.select("requested_url", "version", "first.article_id", F.col("first.crawl_ts").alias("valid_from"),
                              following.alias("valid_to"), "crawls")
    if as_of is None:
        return history
    at = F.lit(as_of).cast("timestamp")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def article_version_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return article_version_history(tables.articles(spark, tables_dir))


ARCHIVE_PROFILE_SQL = """
SELECT archive_year, language, count(*) AS rows, count(DISTINCT requested_url) AS urls,
       CAST(coalesce(sum(length(plain_text)), 0) AS BIGINT) AS characters
FROM news_articles GROUP BY ALL
"""

ARTICLE_VERSION_HISTORY_SQL = """
WITH crawls AS (SELECT DISTINCT ON (article_id) requested_url, article_id, crawl_ts, title, plain_text FROM news_articles),
marked AS (
    SELECT *, row_number() OVER w = 1 OR lag(title) OVER w IS DISTINCT FROM title OR lag(plain_text) OVER w IS DISTINCT FROM plain_text AS changed
    FROM crawls WINDOW w AS (PARTITION BY requested_url ORDER BY crawl_ts, article_id)),
numbered AS (SELECT *, CAST(sum(changed::INT) OVER (PARTITION BY requested_url ORDER BY crawl_ts, article_id) AS INT) AS version FROM marked),
versions AS (
    SELECT requested_url, version, arg_min(article_id, (crawl_ts, article_id)) AS article_id, min(crawl_ts) AS valid_from, count(*) AS crawls
    FROM numbered GROUP BY ALL)
SELECT requested_url, version, article_id, valid_from,
       lead(valid_from) OVER (PARTITION BY requested_url ORDER BY version) AS valid_to, crawls
FROM versions
"""
