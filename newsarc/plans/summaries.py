"""Monthly figures of the press from small summaries that are stored per shard.

A summary holds mergeable sketches, so that distinct publishers and quantiles of article lengths can be
told for any set of shards without reading articles again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsarc.functions.dates import repaired_date
from newsarc.session import new_work_dir
from newsarc.sources import tables
from newsarc.sources.listing import parse_listing

#: Distinct counts have a standard error of about 1 %, quantiles a rank error of about 0.7 %.
PUBLISHER_BITS, LENGTH_K = 14, 400
SUMMARY = "month date, articles bigint, publishers binary, lengths binary, shard string"


def summarise_shards(articles: DataFrame, shards: DataFrame, target: str) -> None:
    """Store one summary for each shard of ``shards`` (column ``file_name``), replacing those of shards loaded before.

    A summary has a row per publication month, and one without a month that also marks shards without rows.
    """
    loaded = shards.select(F.col("file_name").alias("shard"))
    rows = articles.select("shard", "publisher", F.length("plain_text").cast("long").alias("length"),
                           F.trunc(repaired_date("published_date"), "month").alias("month"))
    months = (rows.where(F.col("month").isNotNull()).join(loaded, "shard", "left_semi").groupBy("shard", "month")
              .agg(F.count(F.lit(1)).alias("articles"), F.hll_sketch_agg("publisher", PUBLISHER_BITS).alias("publishers"),
                   F.kll_sketch_agg_bigint("length", LENGTH_K).alias("lengths")))
    # Without this row, a shard that has lost its rows would keep its old summary.
    every = months.unionByName(loaded.distinct(), allowMissingColumns=True)
    (every.repartition("shard").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("shard").parquet(target))


def monthly_press_profile(spark: SparkSession, target: str) -> DataFrame:
    """``(month, articles, publishers, p50, p90)`` from the stored summaries alone.

    ``publishers`` estimates the distinct spellings; ``p50`` and ``p90`` are article lengths in characters, NULL for a month without texts.
    """
    stored = spark.read.schema(SUMMARY).parquet(target).where(F.col("month").isNotNull())
    merged = stored.groupBy("month").agg(F.sum("articles").alias("articles"), F.hll_union_agg("publishers").alias("publishers"),
                                         F.kll_merge_agg_bigint("lengths").alias("lengths"))

    def quantile(share: float):
        some = F.kll_sketch_get_n_bigint("lengths") > 0
        return F.when(some, F.kll_sketch_get_quantile_bigint("lengths", F.lit(share))).cast("int")

    return merged.select("month", "articles", F.hll_sketch_estimate("publishers").cast("double").alias("publishers"),
                         quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))


def monthly_press_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise every listed shard and read the months from the summaries."""
    target = new_work_dir(spark, "press-summaries")
    summarise_shards(tables.articles(spark, tables_dir), parse_listing(tables.listing_pages(spark, tables_dir)), target)
    return monthly_press_profile(spark, target)
