import datetime as dt
import json
import os

import pytest

from pyspark.sql import functions as F

from newsarc.plans import ingest, volume
from newsarc.sources import tables

from .conftest import assert_same_rows, norm_rows, tables_dir


def _listing(spark, pages):
    rows = [(p, None, json.dumps({"siblings": [{"rfilename": n, "size": 10 * i} for i, n in enumerate(names)]}))
            for p, names in pages]
    return spark.createDataFrame(rows, "page_no long, fetched_at timestamp, body string")


def _articles(spark, shards):
    rows, aid = [], 0
    for shard, n in shards.items():
        for _ in range(n):
            aid += 1
            rows.append((aid, int(shard[:4]), shard, f"https://a.example/{aid}", "a.example.de", "Ann Lee",
                         "2020-03-05", "t", "text", "en", None))
    return spark.createDataFrame(rows, tables.articles(spark, tables_dir("sf0.001")).schema)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_listing_matches_oracle(spark, sf):
    d = tables_dir(sf)
    assert_same_rows(ingest.parse_listing_job(spark, d), ingest.PARSE_LISTING_SQL, d)
    assert_same_rows(ingest.ingest_reconciliation_job(spark, d), ingest.INGEST_RECONCILIATION_SQL, d)
    assert_same_rows(ingest.ingest_archive_job(spark, d), ingest.INGEST_ARCHIVE_SQL, d)
    assert_same_rows(ingest.upsert_articles_by_url_job(spark, d), ingest.UPSERT_ARTICLES_BY_URL_SQL, d)


def test_listing_positions_follow_pages_not_names(spark):
    listing = _listing(spark, [(1, ["2017_0000.parquet", "README.md"]), (0, ["2016_0001.parquet", "2016_0000.parquet"]),
                               (1, ["2017_0000.parquet", "README.md"]), (2, ["2016_0001.parquet", "x/notes.json"])])
    got = [tuple(r) for r in ingest.parse_listing(listing).orderBy("position").collect()]
    assert got == [(0, "2016_0001.parquet", 2016, 0), (1, "2016_0000.parquet", 2016, 10),
                   (2, "2017_0000.parquet", 2017, 0)]


def _loaded(spark, target):
    return {(r["archive_year"], r["shard"]): r["rows"] for r in ingest.archive_contents(spark, target).collect()}


def test_ingest_options(spark, scratch_dir):
    names = ["2016_0000.parquet", "2016_0001.parquet", "2017_0000.parquet"]
    listing = _listing(spark, [(0, names)])
    arts = _articles(spark, {names[0]: 2, names[1]: 3, names[2]: 4})

    def run(sub, **kw):
        target = os.path.join(scratch_dir, sub)
        report = {tuple(r) for r in ingest.ingest_archive(arts, listing, target, **kw).collect()}
        return report, _loaded(spark, target)

    assert run("all")[1] == {(2016, names[0]): 2, (2016, names[1]): 3, (2017, names[2]): 4}
    assert run("resume", start_at=names[1])[1] == {(2016, names[1]): 3, (2017, names[2]): 4}
    assert run("unknown", start_at="nope.parquet") == (set(), {})
    report, loaded = run("only", only=[names[0], names[0], "other.parquet"], start_at=names[1])
    assert loaded == {(2016, names[0]): 2} and report == {(2016, 1, 2)}
    assert run("sample", year=2020)[0] == {(2020, 3, 9)}


def test_reload_replaces_only_that_shard(spark, scratch_dir):
    names = ["2016_0000.parquet", "2016_0001.parquet", "2017_0000.parquet"]
    listing = _listing(spark, [(0, names)])
    arts = _articles(spark, {names[0]: 2, names[1]: 3, names[2]: 4})
    target = os.path.join(scratch_dir, "archive")
    ingest.ingest_archive(arts, listing, target)
    first = _loaded(spark, target)
    again = {(r["archive_year"], r["shard"]): r["rows"]
             for r in ingest.reload_shard(arts, listing, target, names[1]).collect()}
    assert again == first
    ingest.ingest_archive(arts, listing, target, start_at=names[1])
    assert _loaded(spark, target) == first


def test_empty_listed_shard_is_counted(spark, scratch_dir):
    names = ["2016_0000.parquet", "2018_0009.parquet"]
    listing = _listing(spark, [(0, names)])
    arts = _articles(spark, {names[0]: 2})
    report = {tuple(r) for r in ingest.ingest_archive(arts, listing, os.path.join(scratch_dir, "a")).collect()}
    assert report == {(2016, 1, 2), (2018, 1, 0)}


def test_upsert_is_order_free_and_idempotent(spark, scratch_dir):
    d = tables_dir("sf0.01")
    arts, listing = tables.articles(spark, d), tables.listing_pages(spark, d)
    whole = norm_rows(ingest.upsert_articles_by_url(arts, listing, os.path.join(scratch_dir, "one")).collect())
    names = sorted(r["file_name"] for r in ingest.parse_listing(listing).collect())
    for name in [*reversed(names), names[0]]:
        each = ingest.merge_by_url(os.path.join(scratch_dir, "each"), arts.where(F.col("shard") == name))
    assert norm_rows(each.collect()) == whole


def test_upsert_table_stays_between_runs(spark, scratch_dir):
    target = os.path.join(scratch_dir, "current")

    def run(rows, names):
        columns = "shard string, requested_url string, article_id long, crawl_ts timestamp, archive_year int"
        arts = spark.createDataFrame([(s, u, i, dt.datetime(2020, 1, day), 2020) for s, u, i, day in rows], columns)
        found = ingest.upsert_articles_by_url(arts, _listing(spark, [(0, names)]), target)
        return {(r["requested_url"], r["article_id"], r["shard"]) for r in found.collect()}

    first = [("2020_0.parquet", "u", 1, 5), ("2020_0.parquet", "u", 2, 5), ("2020_0.parquet", "v", 3, 9)]
    assert run(first, ["2020_0.parquet"]) == {("u", 2, "2020_0.parquet"), ("v", 3, "2020_0.parquet")}
    more = [("2020_1.parquet", "u", 4, 6), ("2020_1.parquet", "v", 5, 1)]
    both = {("u", 4, "2020_1.parquet"), ("v", 3, "2020_0.parquet")}
    assert run(more, ["2020_0.parquet", "2020_1.parquet"]) == both
    assert run(first + more, ["2020_0.parquet", "2020_1.parquet"]) == both


def test_incremental_counts_equal_full_counts_and_reload(spark, scratch_dir):
    d = tables_dir("sf0.01")
    arts, listing = tables.articles(spark, d), tables.listing_pages(spark, d)
    target = os.path.join(scratch_dir, "partials")
    got = norm_rows(ingest.incremental_monthly_counts(arts, listing, target).collect())
    listed = ingest.parse_listing(listing).select("file_name").withColumnRenamed("file_name", "shard")
    full = norm_rows(volume.monthly_language_counts(arts.join(listed, "shard", "left_semi")).collect())
    assert got == full
    shard = listed.first()["shard"]
    ingest.store_shard_partials(arts, ingest.parse_listing(listing).where(f"file_name = '{shard}'"), target)
    assert norm_rows(ingest.merged_monthly_counts(spark, target).collect()) == full


def test_reload_replaces_emptied_and_moved_shards(spark, scratch_dir):
    names = ["2016_0000.parquet", "2017_0000.parquet"]
    listing, target = _listing(spark, [(0, names)]), os.path.join(scratch_dir, "archive")
    ingest.ingest_archive(_articles(spark, {names[0]: 2, names[1]: 3}), listing, target)
    ingest.ingest_archive(_articles(spark, {names[1]: 3}), listing, target, only=[names[0]])
    assert _loaded(spark, target) == {(2017, names[1]): 3}
    ingest.ingest_archive(_articles(spark, {names[1]: 4}), listing, target, year=2020)
    assert _loaded(spark, target) == {(2020, names[1]): 4}


def test_shard_without_a_year_is_reported(spark, scratch_dir):
    arts = _articles(spark, {"2016_0000.parquet": 2}).withColumn("shard", F.lit("extra.parquet"))
    report = ingest.ingest_archive(arts, _listing(spark, [(0, ["extra.parquet"])]), os.path.join(scratch_dir, "a"))
    assert [tuple(r) for r in report.collect()] == [(None, 1, 2)]


def test_reload_empties_a_shard_whose_name_has_a_folder(spark, scratch_dir):
    names = ["2016/0000 a.parquet", "2016/0001.parquet"]
    listing, target = _listing(spark, [(0, names)]), os.path.join(scratch_dir, "archive")
    ingest.ingest_archive(_articles(spark, {names[0]: 2, names[1]: 3}), listing, target)
    ingest.ingest_archive(_articles(spark, {names[1]: 3}), listing, target, only=[names[0]])
    assert _loaded(spark, target) == {(2016, names[1]): 3}
    assert [f for f in os.listdir(target) if "=" in f] == ["archive_year=2016"] and len(os.listdir(os.path.join(target, "archive_year=2016"))) == 2
