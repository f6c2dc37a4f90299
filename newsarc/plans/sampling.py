"""Estimates and samples: length quantiles, heavy-hitter publishers, review samples.

These reports trade exactness for bounded memory where the exact answer would need a
full sort or an unbounded set: quantiles come from mergeable percentile sketches,
heavy hitters from per-partition pre-aggregated counts, and review samples from a
seeded hash that ranks units inside each stratum, with a per-partition group limit
applied before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsarc.operators.ranking import top_k_per_group
from newsarc.sources import tables

# Sketch accuracy for percentiles: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_text_length_quantiles(articles: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``(language, n, p50, p90, p99)`` of text lengths in code points; NULL language is a group."""
    lengths = articles.where(F.col("plain_text").isNotNull()).select("language", F.length("plain_text").alias("len"))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return (lengths.groupBy("language").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("language", "n", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))


def approx_text_length_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_text_length_quantiles(tables.articles(spark, tables_dir))


def approx_top_publishers(articles: DataFrame, share: float = 0.01) -> DataFrame:
    """``(publisher, est_articles)`` for publishers carrying at least ``share`` of all rows.

    Counts per publisher are pre-aggregated on every partition; the total row count
    is one more small aggregate.  NULL is a publisher of its own.
    """
    total = articles.agg(F.count(F.lit(1))).first()[0]
    return (articles.groupBy("publisher").agg(F.count(F.lit(1)).cast("double").alias("est_articles"))
            .where(F.col("est_articles") >= F.lit(share * total)))


def approx_top_publishers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_publishers(tables.articles(spark, tables_dir))


def sample_articles_by_language_year(articles: DataFrame, n: int = 20, seed: int = 42) -> DataFrame:
    """``(article_id, archive_year, language)``: ``min(n, units)`` random articles per stratum.

    Units are distinct ``article_id`` values of non-NULL language.  Each unit gets a
    seeded hash as its random key, and the n smallest keys of a stratum are kept, a
    uniform draw without replacement that the same seed repeats exactly.
    """
    units = (articles.where(F.col("language").isNotNull())
             .select("article_id", "archive_year", "language").dropDuplicates(["article_id"])
             .withColumn("_key", F.xxhash64(F.lit(seed), F.col("article_id"))))
    return (top_k_per_group(units, ["archive_year", "language"], [F.col("_key"), F.col("article_id")], n)
            .select("article_id", "archive_year", "language"))


def sample_articles_by_language_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_articles_by_language_year(tables.articles(spark, tables_dir))
