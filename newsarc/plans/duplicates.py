"""Repeated rows, re-crawls and syndicated copies.

The archive holds three kinds of duplication: exact repeats of a crawl record,
re-crawls of the same URL under a new ``article_id``, and the same body text
published under different URLs.  Per-URL and per-text reports are written as
aggregations (``max`` of a struct, ``min``/``max`` of a text hash, distinct counts),
which Spark pre-aggregates per partition, so a URL or text carried by a large share
of all rows does not overload one task.  Texts are grouped by a SHA-256 digest and
their length instead of by the text itself, so no article body is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsarc.schemas import ARTICLE_COLUMNS
from newsarc.session import new_work_dir
from newsarc.sources import tables


def dedupe_exact_articles(articles: DataFrame) -> DataFrame:
    """One row per distinct row (all columns equal, NULLs equal); other copies stay."""
    return articles.select(*ARTICLE_COLUMNS).dropDuplicates()


def write_deduplicated_archive(articles: DataFrame, target: str) -> None:
    """Write the deduplicated archive as a table partitioned by ``archive_year``."""
    dedupe_exact_articles(articles).write.mode("overwrite").partitionBy("archive_year").parquet(target)


def dedupe_exact_articles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate into a fresh table under the shared folder and read it back."""
    target = new_work_dir(spark, "deduplicated")
    write_deduplicated_archive(tables.articles(spark, tables_dir), target)
    return spark.read.parquet(target).select(*ARTICLE_COLUMNS)


def latest_article_per_url(articles: DataFrame) -> DataFrame:
    """``(requested_url, article_id, crawl_ts, archive_year, crawls)``: each URL's latest crawl.

    The latest crawl has the largest ``crawl_ts``, ties to the larger ``article_id``.
    """
    latest = F.max(F.struct("crawl_ts", "article_id", "archive_year"))
    return (articles.groupBy("requested_url")
            .agg(latest.alias("b"), F.count_distinct("article_id").alias("crawls"))
            .select("requested_url", "b.article_id", "b.crawl_ts", "b.archive_year", "crawls"))


def latest_article_per_url_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_article_per_url(tables.articles(spark, tables_dir))


def text_digest(col: str = "plain_text") -> F.Column:
    """SHA-256 of the text, with NULL mapped to its own value."""
    return F.coalesce(F.sha2(F.col(col), 256), F.lit("null"))


def recrawl_changes(articles: DataFrame) -> DataFrame:
    """``(requested_url, crawls, first_crawl, last_crawl, text_changed)`` for URLs crawled twice or more."""
    return (articles.select("requested_url", "article_id", "crawl_ts", text_digest().alias("h"))
            .groupBy("requested_url")
            .agg(F.count_distinct("article_id").alias("crawls"), F.min("crawl_ts").alias("first_crawl"),
                 F.max("crawl_ts").alias("last_crawl"), (F.min("h") != F.max("h")).alias("text_changed"))
            .where(F.col("crawls") >= 2))


def recrawl_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recrawl_changes(tables.articles(spark, tables_dir))


def syndicated_exact_copies(articles: DataFrame) -> DataFrame:
    """``(group_id, articles, urls, publishers, chars)`` for texts found under two or more URLs.

    NULL, empty and blank texts are ignored.  ``group_id`` is the smallest
    ``article_id`` carrying the text.
    """
    texts = (articles.where(F.col("plain_text").isNotNull() & ~F.col("plain_text").rlike(r"^(?U)\s*$"))
             .select("article_id", "requested_url", "publisher",
                     F.sha2("plain_text", 256).alias("h"), F.length("plain_text").alias("chars")))
    return (texts.groupBy("h", "chars")
            .agg(F.min("article_id").alias("group_id"), F.count_distinct("article_id").alias("articles"),
                 F.count_distinct("requested_url").alias("urls"), F.count_distinct("publisher").alias("publishers"))
            .where(F.col("urls") >= 2)
            .select("group_id", "articles", "urls", "publishers", F.col("chars").cast("int").alias("chars")))


def syndicated_exact_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return syndicated_exact_copies(tables.articles(spark, tables_dir))


DEDUPE_EXACT_ARTICLES_SQL = "SELECT DISTINCT * FROM news_articles"

LATEST_ARTICLE_PER_URL_SQL = """
SELECT requested_url, arg_max(article_id, (crawl_ts, article_id)) AS article_id, max(crawl_ts) AS crawl_ts,
       arg_max(archive_year, (crawl_ts, article_id)) AS archive_year, count(DISTINCT article_id) AS crawls
FROM news_articles GROUP BY requested_url
"""

RECRAWL_CHANGES_SQL = """
SELECT requested_url, count(DISTINCT article_id) AS crawls, min(crawl_ts) AS first_crawl, max(crawl_ts) AS last_crawl,
       count(DISTINCT coalesce(sha256(plain_text), 'null')) > 1 AS text_changed
FROM news_articles GROUP BY requested_url HAVING count(DISTINCT article_id) >= 2
"""

SYNDICATED_EXACT_COPIES_SQL = """
SELECT min(article_id) AS group_id, count(DISTINCT article_id) AS articles, count(DISTINCT requested_url) AS urls,
       count(DISTINCT publisher) AS publishers, CAST(length(plain_text) AS INTEGER) AS chars
FROM news_articles WHERE plain_text IS NOT NULL AND NOT regexp_full_match(plain_text, '\\s*')
GROUP BY plain_text HAVING count(DISTINCT requested_url) >= 2
"""
