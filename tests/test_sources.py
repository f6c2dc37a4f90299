import os

from pyspark.sql import functions as F

from newsarc.functions.dates import pad_date_day
from newsarc.operators.pivots import pivot_first, pivot_sum
from newsarc.plans import ingest
from newsarc.sources import tables

from .conftest import tables_dir


def test_scan_archive_partitioned_layout(spark, scratch_dir):
    d = tables_dir("sf0.01")
    target = os.path.join(scratch_dir, "archive")
    ingest.ingest_archive(tables.articles(spark, d), tables.listing_pages(spark, d), target)
    back = tables.scan_archive(spark, target)
    listed = ingest.parse_listing(tables.listing_pages(spark, d)).select(F.col("file_name").alias("shard"))
    want = tables.articles(spark, d).join(listed, "shard", "left_semi")
    assert back.count() == want.count()
    years = [r[0] for r in back.select("archive_year").distinct().collect()]
    one = tables.scan_archive(spark, target, years=years[:1])
    assert one.select("archive_year").distinct().count() == 1


def test_scan_archive_bare_year_folders(spark, scratch_dir):
    rows = [(1, "a"), (2, "b")]
    df = spark.createDataFrame(rows, "article_id long, title string")
    df.where("article_id = 1").write.parquet(os.path.join(scratch_dir, "bare", "2016"))
    df.where("article_id = 2").write.parquet(os.path.join(scratch_dir, "bare", "2017"))
    got = {(r["article_id"], r["archive_year"]) for r in tables.scan_archive(spark, os.path.join(scratch_dir, "bare")).collect()}
    assert got == {(1, 2016), (2, 2017)}
    only = tables.scan_archive(spark, os.path.join(scratch_dir, "bare"), years=[2017]).collect()
    assert [r["article_id"] for r in only] == [2]


def test_pad_date_day(spark):
    df = spark.createDataFrame([("2020-3-5",), ("2020-03-05",), ("2020-12-1",), (None,)], "d string")
    assert [r[0] for r in df.select(pad_date_day("d")).collect()] == ["2020-03-05", "2020-03-05", "2020-12-01", None]


def test_pivots(spark):
    df = spark.createDataFrame([("de", "male", 2), ("de", "female", 1), ("uk", "female", 3), ("uk", None, 1)],
                               "country string, label string, n long")
    got = {r["country"]: r.asDict() for r in pivot_sum(df, ["country"], "label", "n").collect()}
    assert got["de"]["male"] == 2 and got["uk"]["female"] == 3 and got["uk"]["male"] is None
    fixed = pivot_first(df, "country", "label", ["female", "male"], "n").collect()
    assert {r["country"]: (r["female"], r["male"]) for r in fixed} == {"de": (1, 2), "uk": (3, None)}
