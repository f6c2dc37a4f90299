"""Loading shard files into a year- and shard-partitioned archive, and keeping
tables that are merged as shards arrive.

The archive layout is ``<target>/archive_year=YYYY/shard=NAME/part-*.parquet``.
Writes use dynamic partition overwrite, so loading a shard replaces exactly that
shard's folder: a rerun, a resumed run or a reload never duplicates rows and never
touches other shards.  Reports are computed by reading the written archive back,
restricted to the loaded shards through a semi-join on the partition column (which
Spark turns into partition pruning).

In these jobs the rows of ``news_articles`` whose ``shard`` equals a listed file
name stand in for that shard file.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsarc.functions.dates import lenient_month
from newsarc.plans.sql_parts import LENIENT_MONTH, fill
from newsarc.session import ensure_checkpoint_dir, new_work_dir
from newsarc.sources import tables
from newsarc.sources.listing import parse_listing, shard_year


def select_shards(listed: DataFrame, only: Iterable[str] | None = None, start_at: str | None = None) -> DataFrame:
    """Listed shards to load: those named in ``only`` (each once), else those from ``start_at`` on.

    ``only`` takes precedence over ``start_at``.  Resuming follows listing order, not
    file-name order; an unknown ``start_at`` selects nothing.
    """
    spark = listed.sparkSession
    if only is not None:
        wanted = sorted(set(only))
        names = spark.createDataFrame([(n,) for n in wanted], "file_name string")
        return listed.join(names, "file_name", "left_semi")
    if start_at is not None:
        hit = listed.where(F.col("file_name") == start_at).select("position").first()
        if hit is None:
            return listed.limit(0)
        return listed.where(F.col("position") >= hit["position"])
    return listed


def _shard_rows(articles: DataFrame, selected: DataFrame, year: int | None) -> DataFrame:
    names = selected.select(F.col("file_name").alias("shard"), F.col("target_year").alias("_year"))
    rows = articles.drop("archive_year").join(names, "shard")
    return rows.withColumnRenamed("_year", "archive_year")


def write_shards(rows: DataFrame, target: str) -> None:
    """Write rows under ``archive_year`` and ``shard`` folders, replacing only those shards."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("archive_year", "shard").parquet(target))


def clear_replaced(spark: SparkSession, target: str, selected: DataFrame, rows: DataFrame) -> None:
    """Empty the archive folders of selected shards that the coming load does not write.

    Writing a shard replaces its folder only if it has rows and stays under its year.  A shard that has
    become empty or moves to another year would keep its old rows, so those folders are overwritten with no rows.
    """
    archive = read_archive(spark, target)
    if archive is None:
        return
    parts = ["archive_year", "shard"]
    stored = archive.select(parts).distinct().join(selected.select(F.col("file_name").alias("shard")), "shard", "left_semi")
    coming = rows.select(F.col("archive_year").alias("_year"), F.col("shard").alias("_shard")).distinct()
    stale = stored.join(coming, stored["archive_year"].eqNullSafe(coming["_year"]) & (stored["shard"] == coming["_shard"]), "left_anti")
    folder_of = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    for year, shard in stale.select(parts).collect():
        folder = f"{folder_of('archive_year', None if year is None else str(year))}/{folder_of('shard', shard)}"
        rows.drop(*parts).limit(0).write.mode("overwrite").parquet(f"{target}/{folder}")


def read_archive(spark: SparkSession, target: str) -> DataFrame | None:
    try:
        return spark.read.option("basePath", target).parquet(target)
    except AnalysisException:
        return None


def archive_contents(spark: SparkSession, target: str) -> DataFrame:
    """``(archive_year, shard, rows)`` for every non-empty shard in the archive."""
    archive = read_archive(spark, target)
    if archive is None:
        return spark.createDataFrame([], "archive_year int, shard string, rows bigint")
    return archive.groupBy("archive_year", "shard").agg(F.count(F.lit(1)).alias("rows"))


def load_report(spark: SparkSession, target: str, selected: DataFrame) -> DataFrame:
    """``(archive_year, shards, rows)`` for the shards of one load, empty shards included."""
    keys = selected.select(F.col("target_year").alias("archive_year"), F.col("file_name").alias("shard"))
    archive = read_archive(spark, target)
    if archive is None:
        counts = keys.withColumn("rows", F.lit(0).cast("long")).limit(0)
    else:
        counts = (archive.join(keys.select("shard"), "shard", "left_semi")
                  .groupBy("archive_year", "shard").agg(F.count(F.lit(1)).alias("rows")))
    counts = counts.select(F.col("archive_year").alias("_year"), F.col("shard").alias("_shard"), "rows")
    same = keys["archive_year"].eqNullSafe(counts["_year"]) & (keys["shard"] == counts["_shard"])
    return (keys.join(counts, same, "left")
            .groupBy("archive_year")
            .agg(F.count(F.lit(1)).alias("shards"), F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows")))


def ingest_archive(articles: DataFrame, listing: DataFrame, target: str, only: Iterable[str] | None = None,
                   start_at: str | None = None, year: int | None = None) -> DataFrame:
    """Load listed shards into the archive at ``target`` and report shards and rows per year.

    All listed shards are loaded by default; ``only`` restricts the load to an
    allow-list and ``start_at`` resumes from a shard in listing order.  ``year`` puts
    every shard under that year instead of the year in its name.  The selected shard
    list is materialised once (it is small) so that the load and the report see the
    same shards.
    """
    spark = articles.sparkSession
    listed = parse_listing(listing)
    chosen = select_shards(listed, only, start_at)
    target_year = F.lit(year).cast("int") if year is not None else shard_year(F.col("file_name"))
    picked = chosen.select("file_name", target_year.alias("target_year"))
    ensure_checkpoint_dir(spark)
    selected = picked.checkpoint()
    rows = _shard_rows(articles, selected, year)
    clear_replaced(spark, target, selected, rows)
    write_shards(rows, target)
    return load_report(spark, target, selected)


def ingest_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every listed shard into a fresh archive under the shared folder."""
    return ingest_archive(tables.articles(spark, tables_dir), tables.listing_pages(spark, tables_dir),
                          new_work_dir(spark, "archive"))


def parse_listing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_listing(tables.listing_pages(spark, tables_dir))


def reload_shard(articles: DataFrame, listing: DataFrame, target: str, shard: str) -> DataFrame:
    """Load ``shard`` again into the archive and return the archive contents afterwards."""
    ingest_archive(articles, listing, target, only=[shard])
    return archive_contents(articles.sparkSession, target)


def ingest_reconciliation(articles: DataFrame, listing: DataFrame) -> DataFrame:
    """``(file_name, position, size_bytes, rows, distinct_rows, ids)`` per listed or present file.

    ``distinct_rows`` counts distinct whole rows through two independent 64-bit
    hashes of all columns, so no row text is shuffled.
    """
    cols = [F.col(c) for c in articles.columns]
    stats = (articles
             .select("shard", "article_id", F.xxhash64(*cols).alias("_h1"), F.hash(*cols).alias("_h2"))
             .groupBy("shard")
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.count_distinct("article_id", "_h1", "_h2").alias("distinct_rows"),
                  F.count_distinct("article_id").alias("ids"))
             .withColumnRenamed("shard", "file_name"))
    listed = parse_listing(listing).select("file_name", "position", "size_bytes")
    return (listed.join(stats, "file_name", "full_outer")
            .select("file_name", "position", "size_bytes",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["rows", "distinct_rows", "ids"]]))


def ingest_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_reconciliation(tables.articles(spark, tables_dir), tables.listing_pages(spark, tables_dir))


# --- tables merged as shards arrive --------------------------------------------------

CURRENT_ARTICLES = "requested_url string, article_id bigint, crawl_ts timestamp, archive_year int, shard string"


def current_by_url(rows: DataFrame) -> DataFrame:
    """Per ``requested_url`` the row with the latest ``crawl_ts``, ties to the larger ``article_id``.

    Written as a ``max(struct(...))`` aggregation, so each partition keeps only its
    best row per URL before the shuffle, however many crawls one URL has.
    """
    best = F.max(F.struct("crawl_ts", "article_id", "archive_year", "shard"))
    return (rows.groupBy("requested_url").agg(best.alias("b"))
            .select("requested_url", "b.article_id", "b.crawl_ts", "b.archive_year", "b.shard"))


def merge_by_url(target: str, arriving: DataFrame) -> DataFrame:
    """Merge arriving shards into the keyed table at ``target`` and return the current rows.

    The table keeps each shard's latest row per URL in a partition of its own, and reading it picks the latest
    across shards.  A merge therefore writes only what arrives; shards may come in any order, in any grouping, or twice.
    """
    spark = arriving.sparkSession
    best = F.max(F.struct("crawl_ts", "article_id", "archive_year")).alias("b")
    latest = (arriving.groupBy("shard", "requested_url").agg(best)
              .select("requested_url", "b.article_id", "b.crawl_ts", "b.archive_year", "shard"))
    (latest.hint("rebalance", "shard").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("shard").parquet(target))
    return current_by_url(spark.read.schema(CURRENT_ARTICLES).parquet(target))


def upsert_articles_by_url(articles: DataFrame, listing: DataFrame, target: str) -> DataFrame:
    """Bring the current-articles table at ``target`` up to date with the listed shards.

    The table stays between runs: shards that it already holds are not merged again.  To replace the rows of
    a shard that was delivered anew, pass them to :func:`merge_by_url`.
    """
    new = parse_listing(listing).select(F.col("file_name").alias("shard"))
    stored = read_archive(articles.sparkSession, target)
    if stored is not None:
        new = new.join(stored.select("shard").distinct(), "shard", "left_anti")
    ensure_checkpoint_dir(articles.sparkSession)
    return merge_by_url(target, articles.join(new.checkpoint(), "shard", "left_semi"))


def upsert_articles_by_url_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert_articles_by_url(tables.articles(spark, tables_dir), tables.listing_pages(spark, tables_dir),
                                  new_work_dir(spark, "current-articles"))


def store_shard_partials(articles: DataFrame, shards: DataFrame, target: str) -> None:
    """Store per-shard (month, language) counts, replacing the partials of reloaded shards."""
    rows = articles.join(shards.select(F.col("file_name").alias("shard")), "shard", "left_semi")
    partials = (rows.select("shard", lenient_month("published_date").alias("month"), "language")
                .groupBy("shard", "month", "language").agg(F.count(F.lit(1)).alias("n")))
    (partials.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("shard").parquet(target))


def merged_monthly_counts(spark: SparkSession, target: str) -> DataFrame:
    """``(month, language, total_article_count)`` summed over every stored shard partial."""
    return (spark.read.parquet(target).groupBy("month", "language")
            .agg(F.sum("n").cast("long").alias("total_article_count")))


def incremental_monthly_counts(articles: DataFrame, listing: DataFrame, target: str) -> DataFrame:
    store_shard_partials(articles, parse_listing(listing), target)
    return merged_monthly_counts(articles.sparkSession, target)


def incremental_monthly_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental_monthly_counts(tables.articles(spark, tables_dir), tables.listing_pages(spark, tables_dir),
                                      new_work_dir(spark, "monthly-partials"))


_LISTED = """pages AS (SELECT DISTINCT ON (page_no) page_no, body FROM listing_pages),
entries AS (
  SELECT page_no, generate_subscripts(s, 1) AS idx, unnest(s) AS e
  FROM (SELECT page_no, json_transform(json_extract(body, '$.siblings'), '[{"rfilename": "VARCHAR", "size": "BIGINT"}]') AS s
        FROM pages)),
listed AS (
  SELECT e.rfilename AS file_name, min((page_no, idx)) AS ord, arg_min(e.size, (page_no, idx)) AS size_bytes
  FROM entries WHERE e.rfilename LIKE '%.parquet' GROUP BY e.rfilename),
shards AS (SELECT CAST(row_number() OVER (ORDER BY ord) - 1 AS INTEGER) AS position, file_name,
                  CASE WHEN regexp_matches(file_name, '^[0-9]{4}') THEN CAST(substr(file_name, 1, 4) AS INTEGER) END AS year,
                  size_bytes FROM listed)"""

PARSE_LISTING_SQL = f"WITH {_LISTED} SELECT position, file_name, year, size_bytes FROM shards"

INGEST_ARCHIVE_SQL = f"""
WITH {_LISTED},
c AS (SELECT shard, count(*) AS n FROM news_articles GROUP BY shard)
SELECT year AS archive_year, count(*) AS shards, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows
FROM shards LEFT JOIN c ON c.shard = shards.file_name GROUP BY year
"""

INGEST_RECONCILIATION_SQL = f"""
WITH {_LISTED},
c AS (SELECT a.shard AS file_name, count(*) AS rows, count(DISTINCT a) AS distinct_rows,
             count(DISTINCT a.article_id) AS ids
      FROM news_articles a GROUP BY a.shard)
SELECT coalesce(s.file_name, c.file_name) AS file_name, s.position, s.size_bytes,
       coalesce(c.rows, 0) AS rows, coalesce(c.distinct_rows, 0) AS distinct_rows, coalesce(c.ids, 0) AS ids
FROM shards s FULL OUTER JOIN c ON s.file_name = c.file_name
"""

UPSERT_ARTICLES_BY_URL_SQL = f"""
WITH {_LISTED}
SELECT requested_url, arg_max(article_id, (crawl_ts, article_id)) AS article_id, max(crawl_ts) AS crawl_ts,
       arg_max(archive_year, (crawl_ts, article_id)) AS archive_year, arg_max(shard, (crawl_ts, article_id)) AS shard
FROM news_articles WHERE shard IN (SELECT file_name FROM shards) GROUP BY requested_url
"""

INCREMENTAL_MONTHLY_COUNTS_SQL = f"""
WITH {_LISTED}
SELECT CAST({fill(LENIENT_MONTH, x='published_date')} AS INTEGER) AS month, language, count(*) AS total_article_count
FROM news_articles WHERE shard IN (SELECT file_name FROM shards) GROUP BY ALL
"""
