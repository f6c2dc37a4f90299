import os

import pytest
from pyspark.sql import functions as F

from newsarc.plans import bylines, duplicates, quality, sampling
from newsarc.sources import tables

from .conftest import assert_same_rows, tables_dir

CASES = [
    (quality.published_date_parse_job, quality.PUBLISHED_DATE_PARSE_SQL),
    (quality.date_quality_by_year_job, quality.DATE_QUALITY_BY_YEAR_SQL),
    (quality.article_validation_quarantine_job, quality.ARTICLE_VALIDATION_QUARANTINE_SQL),
    (quality.year_meaning_crosstab_job, quality.YEAR_MEANING_CROSSTAB_SQL),
    (quality.late_rows_by_year_job, quality.LATE_ROWS_BY_YEAR_SQL),
    (quality.text_length_by_language_year_job, quality.TEXT_LENGTH_BY_LANGUAGE_YEAR_SQL),
    (duplicates.dedupe_exact_articles_job, duplicates.DEDUPE_EXACT_ARTICLES_SQL),
    (duplicates.latest_article_per_url_job, duplicates.LATEST_ARTICLE_PER_URL_SQL),
    (duplicates.recrawl_changes_job, duplicates.RECRAWL_CHANGES_SQL),
    (duplicates.syndicated_exact_copies_job, duplicates.SYNDICATED_EXACT_COPIES_SQL),
    (bylines.byline_form_profile_job, bylines.BYLINE_FORM_PROFILE_SQL),
    (bylines.top_authors_per_publisher_job, bylines.TOP_AUTHORS_PER_PUBLISHER_SQL),
    (bylines.distinct_bylines_by_publisher_year_job, bylines.DISTINCT_BYLINES_BY_PUBLISHER_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_queries_match_oracle(spark, job, sql, sf):
    d = tables_dir(sf)
    assert_same_rows(job(spark, d), sql, d)


def test_date_readings_edge_cases(spark):
    from newsarc.functions.dates import lenient_month, prefix_year, repaired_date, strict_date
    cases = {
        "2020-03-05": ("2020", 3, "2020-03-05", "2020-03-05"),
        "2020-03-5": ("2020", 3, None, "2020-03-05"),
        "2020-3-05": ("2020", 3, None, "2020-03-05"),
        "2020-03-05 10:00:00": ("2020", 3, None, None),
        "2020-03-31T23:30:00-05:00": ("2020", 4, None, None),
        "2020-02-30": ("2020", None, None, None),
        "2020": ("2020", 1, None, None),
        "unknown": ("unkn", None, None, None),
        "2020/03/05": ("2020", None, None, None),
        "05.03.2020": ("05.0", None, None, None),
        " 2020-03-05 ": (" 202", 3, None, None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    got = {r["d"]: (r["p"], r["m"], r["s"] and r["s"].isoformat(), r["r"] and r["r"].isoformat())
           for r in df.select("d", prefix_year("d").alias("p"), lenient_month("d").alias("m"),
                              strict_date("d").alias("s"), repaired_date("d").alias("r")).collect()}
    assert got == cases


def test_lenient_month_ignores_session_time_zone(spark):
    from newsarc.functions.dates import lenient_month
    df = spark.createDataFrame([("2020-03-31T23:30:00-05:00",), ("2020-12-31 23:30:00",), ("2020-03-01",)], "d string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = [r[0] for r in df.select(lenient_month("d")).collect()]
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        tokyo = [r[0] for r in df.select(lenient_month("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert ny == tokyo == [4, 12, 3]


def test_dedupe_laws(spark):
    d = tables_dir("odd")
    out = duplicates.dedupe_exact_articles_job(spark, d)
    ids = tables.articles(spark, d).select("article_id").distinct().count()
    assert out.count() == out.select("article_id").distinct().count() == ids


def test_validation_tables_written(spark, scratch_dir):
    d = tables_dir("odd")
    arts = tables.articles(spark, d)
    valid, quarantine = os.path.join(scratch_dir, "valid"), os.path.join(scratch_dir, "quarantine")
    quality.write_validation(arts, valid, quarantine)
    v, q = spark.read.parquet(valid), spark.read.parquet(quarantine)
    assert v.count() + q.count() == arts.dropDuplicates().count()
    assert q.select("article_id").distinct().count() == quality.article_validation_quarantine(arts).count()


def test_approx_distinct_within_error(spark):
    d = tables_dir("sf0.1")
    exact = {(r["archive_year"], r["publisher"]): r["bylines"]
             for r in bylines.distinct_bylines_by_publisher_year_job(spark, d).collect()}
    est = {(r["archive_year"], r["publisher"]): r["est_bylines"]
           for r in bylines.approx_distinct_bylines_by_publisher_year_job(spark, d).collect()}
    assert est.keys() == exact.keys()
    errs = [abs(est[k] - v) / v if v else abs(est[k]) for k, v in exact.items()]
    assert max(errs) <= 0.15 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    arts = tables.articles(spark, d)
    from newsarc.functions.bylines import first_name
    exact_fn = {r[0]: r[1] for r in arts.where("author IS NOT NULL").groupBy("archive_year")
                .agg(F.count_distinct(first_name("author"))).collect()}
    for r in bylines.approx_distinct_first_names_by_year_job(spark, d).collect():
        assert abs(r["est_first_names"] - exact_fn[r["archive_year"]]) <= 0.05 * exact_fn[r["archive_year"]]


def test_quantiles_within_rank_error(spark):
    d = tables_dir("sf0.1")
    lengths = {}
    for r in tables.articles(spark, d).where("plain_text IS NOT NULL").select(
            "language", F.length("plain_text").alias("n")).collect():
        lengths.setdefault(r["language"], []).append(r["n"])
    for r in sampling.approx_text_length_quantiles_job(spark, d).collect():
        vals = sorted(lengths[r["language"]])
        n = len(vals)
        assert r["n"] == n
        for q, v in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            lo = max(1, int(q * n - 0.01 * n))
            hi = min(n, int(q * n + 0.01 * n) + 1)
            assert v in vals[lo - 1:hi], (r["language"], q)


def test_heavy_hitters(spark):
    d = tables_dir("sf0.1")
    arts = tables.articles(spark, d)
    total = arts.count()
    exact = {r["publisher"]: r["count"] for r in arts.groupBy("publisher").count().collect()}
    got = {r["publisher"]: r["est_articles"] for r in sampling.approx_top_publishers_job(spark, d).collect()}
    for p, c in exact.items():
        if c >= 0.01 * total:
            assert p in got and abs(got[p] - c) <= 0.001 * total
        if c < 0.009 * total:
            assert p not in got


def test_stratified_sample_counts_and_seed(spark):
    d = tables_dir("sf0.01")
    arts = tables.articles(spark, d)
    a = sampling.sample_articles_by_language_year(arts, n=20, seed=1)
    units = arts.where("language IS NOT NULL").select("article_id", "archive_year", "language").distinct()
    sizes = {(r[0], r[1]): r[2] for r in units.groupBy("archive_year", "language").count().collect()}
    got = {(r[0], r[1]): r[2] for r in a.groupBy("archive_year", "language").count().collect()}
    assert got == {k: min(20, v) for k, v in sizes.items()}
    assert a.select("article_id").distinct().count() == a.count()
    again = sampling.sample_articles_by_language_year(arts, n=20, seed=1)
    assert sorted(a.collect()) == sorted(again.collect())
    other = sampling.sample_articles_by_language_year(arts, n=20, seed=2)
    assert sorted(a.collect()) != sorted(other.collect())
