"""Data quality: how the archive's dates, texts and bylines look, and which rows the
analyses cannot use.

Every report here is one scan and one partial aggregation.  Reports "per distinct
article" first reduce repeated crawl records to one row per ``article_id`` on the
few columns they read, so no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsarc.functions.dates import lenient_month, prefix_year, repaired_date, strict_date
from newsarc.plans.sql_parts import LENIENT_MONTH, REPAIRED_DATE, STRICT_DATE, fill
from newsarc.session import ensure_checkpoint_dir, new_work_dir
from newsarc.sources import tables

_BLANK = r"^(?U)\s*$"


def _blank(col: str) -> F.Column:
    return F.col(col).isNull() | F.col(col).rlike(_BLANK)


def published_date_parse(articles: DataFrame) -> DataFrame:
    """Per distinct article, each date reading of ``published_date`` side by side."""
    return (articles.select("article_id", "published_date").dropDuplicates(["article_id"])
            .select("article_id", "published_date",
                    prefix_year("published_date").alias("prefix_year"),
                    lenient_month("published_date").alias("lenient_month"),
                    strict_date("published_date").alias("strict_date"),
                    repaired_date("published_date").alias("repaired_date")))


def published_date_parse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return published_date_parse(tables.articles(spark, tables_dir))


def date_status(col: str = "published_date") -> F.Column:
    """``missing``, ``strict``, ``repairable``, ``lenient`` or ``invalid``, in that order of precedence."""
    return (F.when(_blank(col), "missing")
            .when(strict_date(col).isNotNull(), "strict")
            .when(repaired_date(col).isNotNull(), "repairable")
            .when(lenient_month(col).isNotNull(), "lenient")
            .otherwise("invalid"))


def date_quality_by_year(articles: DataFrame) -> DataFrame:
    """``(archive_year, status, rows, out_of_year)``: date status counts per folder year.

    ``out_of_year`` counts strict or repairable dates whose year differs from the
    folder year.
    """
    rows = articles.select("archive_year", date_status().alias("status"),
                           F.year(repaired_date("published_date")).alias("date_year"))
    return (rows.groupBy("archive_year", "status")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("status").isin("strict", "repairable")
                            & (F.col("date_year") != F.col("archive_year"))).alias("out_of_year")))


def date_quality_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return date_quality_by_year(tables.articles(spark, tables_dir))


def validation_reasons() -> F.Column:
    """Sorted reasons a row cannot be used: no_text, no_language, bad_date, no_publisher."""
    checks = [
        F.when(_blank("plain_text"), F.lit("no_text")),
        F.when(F.col("language").isNull(), F.lit("no_language")),
        F.when(repaired_date("published_date").isNull(), F.lit("bad_date")),
        F.when(_blank("publisher"), F.lit("no_publisher")),
    ]
    return F.array_sort(F.array_compact(F.array(*checks)))


def article_validation_quarantine(articles: DataFrame) -> DataFrame:
    """``(article_id, reasons)`` for each distinct article that breaks a rule."""
    return (articles.select("article_id", validation_reasons().alias("reasons"))
            .where(F.size("reasons") > 0)
            .dropDuplicates(["article_id"]))


def article_validation_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the valid and the quarantined rows under the shared folder and list the quarantined articles."""
    articles, root = tables.articles(spark, tables_dir), new_work_dir(spark, "validation")
    write_validation(articles, f"{root}/valid", f"{root}/quarantine")
    quarantined = spark.read.schema("article_id bigint, reasons array<string>").parquet(f"{root}/quarantine")
    return quarantined.dropDuplicates(["article_id"])


def write_validation(articles: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Write usable rows (each distinct row once) and quarantined rows with their reasons.

    The de-duplicated, tagged rows are checkpointed once to the session's checkpoint
    folder, and both tables are written from that copy, so the de-duplicating
    shuffle runs once.
    """
    ensure_checkpoint_dir(articles.sparkSession)
    tagged = articles.dropDuplicates().withColumn("reasons", validation_reasons()).checkpoint()
    tagged.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(valid_path)
    tagged.where(F.size("reasons") > 0).write.mode("overwrite").parquet(quarantine_path)


def year_meaning_crosstab(articles: DataFrame) -> DataFrame:
    """``(archive_year, prefix_year, parsed_year, articles)``: the three year readings side by side."""
    return (articles.select("archive_year", prefix_year("published_date").alias("prefix_year"),
                            F.year(strict_date("published_date")).alias("parsed_year"))
            .groupBy("archive_year", "prefix_year", "parsed_year").agg(F.count(F.lit(1)).alias("articles")))


def year_meaning_crosstab_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return year_meaning_crosstab(tables.articles(spark, tables_dir))


def late_rows_by_year(articles: DataFrame, late_after_days: int = 30) -> DataFrame:
    """``(archive_year, articles, dated, late, future, max_lag_days)`` per folder year.

    ``lag_days`` runs from the repaired publication date to the UTC date of the
    crawl; rows are late beyond ``late_after_days`` and "future" below zero.
    """
    crawl_day = F.to_date(F.to_utc_timestamp("crawl_ts", F.current_timezone()))
    units = (articles.select("article_id", "archive_year", "published_date", "crawl_ts")
             .dropDuplicates(["article_id"])
             .select("archive_year", F.datediff(crawl_day, repaired_date("published_date")).alias("lag")))
    return (units.groupBy("archive_year")
            .agg(F.count(F.lit(1)).alias("articles"), F.count("lag").alias("dated"),
                 F.count_if(F.col("lag") > late_after_days).alias("late"),
                 F.count_if(F.col("lag") < 0).alias("future"),
                 F.max("lag").cast("int").alias("max_lag_days")))


def late_rows_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_rows_by_year(tables.articles(spark, tables_dir))


def text_length_by_language_year(articles: DataFrame) -> DataFrame:
    """``(archive_year, language, rows, empty, avg_chars, max_chars)``; lengths in code points."""
    n = F.length("plain_text")
    return (articles.select("archive_year", "language", n.alias("n"))
            .groupBy("archive_year", "language")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("n") == 0).alias("empty"),
                 F.avg("n").alias("avg_chars"), F.max("n").cast("int").alias("max_chars")))


def text_length_by_language_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_length_by_language_year(tables.articles(spark, tables_dir))


_PD = "published_date"

PUBLISHED_DATE_PARSE_SQL = f"""
SELECT DISTINCT article_id, {_PD}, substr({_PD}, 1, 4) AS prefix_year,
       CAST({fill(LENIENT_MONTH, x=_PD)} AS INTEGER) AS lenient_month,
       {fill(STRICT_DATE, x=_PD)} AS strict_date, {fill(REPAIRED_DATE, x=_PD)} AS repaired_date
FROM news_articles
"""

_STATUS = f"""CASE WHEN {_PD} IS NULL OR regexp_full_match({_PD}, '\\s*') THEN 'missing'
  WHEN {fill(STRICT_DATE, x=_PD)} IS NOT NULL THEN 'strict'
  WHEN {fill(REPAIRED_DATE, x=_PD)} IS NOT NULL THEN 'repairable'
  WHEN {fill(LENIENT_MONTH, x=_PD)} IS NOT NULL THEN 'lenient' ELSE 'invalid' END"""

DATE_QUALITY_BY_YEAR_SQL = f"""
SELECT archive_year, status, count(*) AS rows,
       count(*) FILTER (WHERE status IN ('strict', 'repairable') AND y <> archive_year) AS out_of_year
FROM (SELECT archive_year, {_STATUS} AS status, year({fill(REPAIRED_DATE, x=_PD)}) AS y FROM news_articles)
GROUP BY ALL
"""

ARTICLE_VALIDATION_QUARANTINE_SQL = f"""
SELECT DISTINCT article_id, reasons FROM (
  SELECT article_id, list_sort(list_filter([
    CASE WHEN plain_text IS NULL OR regexp_full_match(plain_text, '\\s*') THEN 'no_text' END,
    CASE WHEN language IS NULL THEN 'no_language' END,
    CASE WHEN {fill(REPAIRED_DATE, x=_PD)} IS NULL THEN 'bad_date' END,
    CASE WHEN publisher IS NULL OR regexp_full_match(publisher, '\\s*') THEN 'no_publisher' END], lambda r: r IS NOT NULL)) AS reasons
  FROM news_articles) WHERE len(reasons) > 0
"""

YEAR_MEANING_CROSSTAB_SQL = f"""
SELECT archive_year, substr({_PD}, 1, 4) AS prefix_year, CAST(year({fill(STRICT_DATE, x=_PD)}) AS INTEGER) AS parsed_year,
       count(*) AS articles
FROM news_articles GROUP BY ALL
"""

LATE_ROWS_BY_YEAR_SQL = f"""
SELECT archive_year, count(*) AS articles, count(lag) AS dated, count(*) FILTER (WHERE lag > 30) AS late,
       count(*) FILTER (WHERE lag < 0) AS future, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (SELECT DISTINCT article_id, archive_year,
             date_diff('day', {fill(REPAIRED_DATE, x=_PD)}, CAST(crawl_ts AS DATE)) AS lag FROM news_articles)
GROUP BY archive_year
"""

TEXT_LENGTH_BY_LANGUAGE_YEAR_SQL = """
SELECT archive_year, language, count(*) AS rows, count(*) FILTER (WHERE length(plain_text) = 0) AS empty,
       avg(length(plain_text)) AS avg_chars, CAST(max(length(plain_text)) AS INTEGER) AS max_chars
FROM news_articles GROUP BY ALL
"""
