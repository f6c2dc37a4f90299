"""Research summaries and directories on small tables with results worked out by hand."""

import datetime as dt
import os

from pyspark.sql import functions as F
from newsarc.plans.glossary import glossary_entries_by_code
from newsarc.plans.research import (month_influence_by_language, topic_attention_peaks, topic_share_by_byline_gender,
                                    yearly_research_summary, yearly_summary)
from newsarc.sources import tables
from tests.conftest import tables_dir

ARTICLE = ("article_id long, archive_year int, publisher string, requested_url string, author string, published_date string, "
           "language string, plain_text string, crawl_ts timestamp")


def _articles(spark, *rows):
    base = {"archive_year": 2020, "publisher": None, "requested_url": None, "author": None, "published_date": None,
            "language": "en", "plain_text": None, "crawl_ts": None}
    names = [c.split()[0] for c in ARTICLE.split(", ")]
    return spark.createDataFrame([tuple({**base, **row}[n] for n in names) for row in rows], ARTICLE)


def _names(spark):
    return spark.createDataFrame([("Ann", "F"), (" bob ", "M"), ("Kim", None)], "name string, gender string")


def _terms(spark):
    return spark.createDataFrame([("EN", "flood"), ("EN", " ")], "country_code string, translation string")


def _countries(spark):
    return spark.createDataFrame([("de", "Germany"), ("fr", "France")], "domain string, country string")


def test_yearly_summary(spark):
    found = yearly_summary(_articles(
        spark,
        {"article_id": 1, "publisher": "a.de", "author": "Ann Lee", "plain_text": "A Flood"},
        {"article_id": 2, "publisher": "a.fr", "author": "Bob", "plain_text": "dry"},
        {"article_id": 3, "publisher": "a.com", "author": "Bob", "language": "de", "plain_text": "flood"},
        {"article_id": 4, "publisher": "a.com", "author": "Kim"},
        {"article_id": 5, "archive_year": None, "author": "Bob"},
    ), _terms(spark), _names(spark), _countries(spark))
    assert {tuple(r) for r in found.collect()} == {(2020, 4, 1, "France", 1, 2, 2.0), (None, 1, 0, None, 0, 1, None)}


def test_yearly_summary_from_lexicon_files(spark, scratch_dir):
    """The summary with lexicons read from CSV files equals the one with the tables that they were written from."""
    folder = tables_dir("sf0.001")
    articles, terms, names, countries = (tables.read_table(spark, folder, name) for name in ("news_articles", "term_lexicon", "name_genders", "country_domains"))
    paths = []
    for lookup, quote in ((terms, "|"), (names, '"'), (countries, '"')):
        paths.append(os.path.join(scratch_dir, str(len(paths))))
        lookup.write.options(header=True, quote=quote, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(paths[-1])
    found = yearly_research_summary(articles, tables.listing_pages(spark, folder), *paths)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, yearly_summary(articles, terms, names, countries).collect()))


def test_month_influence(spark):
    even = [{"article_id": 100 * m + i, "published_date": f"2020-{m}-{i + 1}"} for m in range(1, 13) for i in range(10)]
    one = [{"article_id": 5000 + i, "language": "de", "published_date": "2021-03-0%d" % (i + 1)} for i in range(4)]
    rest = [{"article_id": 6000, "published_date": "2020"}, {"article_id": 6001, "published_date": "2020-02-30"}, one[0]]
    rows = {r["language"]: r for r in month_influence_by_language(_articles(spark, *even, *one, *rest)).collect()}
    assert (rows["en"]["articles"], rows["en"]["influenced"], rows["en"]["peak_month"], rows["en"]["low_month"]) == (120, False, 2, 1)
    # All four in March: (4 - e)^2 / e + (4 - e), where e = 4 * 31 / 365.25.
    expected = 4 * 31 / 365.25
    assert abs(rows["de"]["chi_square"] - ((4 - expected) ** 2 / expected + 4 - expected)) < 1e-9
    assert (rows["de"]["articles"], rows["de"]["influenced"], rows["de"]["peak_month"], rows["de"]["low_month"]) == (4, None, 3, 1)


def test_topic_share_by_gender(spark):
    rows = [{"article_id": 1, "author": "Ann", "plain_text": "flood"}, {"article_id": 2, "author": "Ann", "plain_text": "dry"},
            {"article_id": 3, "author": "Kim", "plain_text": "flood"}, {"article_id": 4, "author": "Ann", "language": "de", "plain_text": "flood"}]
    found = topic_share_by_byline_gender(_articles(spark, *rows), _terms(spark), _names(spark)).collect()
    assert [tuple(r) for r in found] == [(2020, "en", 2, 0, 1, 0, 0.5, None)]


def test_topic_peaks(spark):
    def month(start, date, topic, other):
        return [{"article_id": start + i, "published_date": date, "plain_text": "flood" if i < topic else "dry"} for i in range(topic + other)]

    rows = month(0, "2020-01-05", 1, 9) + month(100, "2021-01-31", 6, 4) + month(200, "2022-02-01", 1, 0) + month(300, "2022-03-01", 1, 0)
    found = {str(r["month"]): tuple(r)[2:] for r in topic_attention_peaks(_articles(spark, *rows, rows[0]), _terms(spark)).collect()}
    assert set(found) == {"2021-01-01", "2022-03-01"}
    articles, matching, share, base, z, peak = found["2021-01-01"]
    assert (articles, matching, share, base, peak) == (10, 6, 0.6, 0.1, True) and abs(z - 0.5 / (0.09 / 10) ** 0.5) < 1e-9
    assert found["2022-03-01"] == (1, 1, 1.0, 1.0, None, False)


def test_glossary_entries_by_code(spark):
    texts = ["DE eins\nzwei\nFR un\n7", "lost header\n8", "DE drei\nDE vier\n9", None, "DE appendix\n1", "DE appendix\n2", "DE appendix\n3"]
    pages = spark.createDataFrame([(1, i, t) for i, t in enumerate(texts)] + [(1, 0, texts[0]), (2, 0, "DE only\n1")], "doc_id long, page_no int, text string")
    found = {(r["doc_id"], r["code"]): tuple(r)[2:] for r in glossary_entries_by_code(pages).collect()}
    assert len(found) == 22 and found[1, "DE"] == (3, 2, 1) and found[1, "FR"] == (1, 1, 1) and found[1, "BG"] == (0, 0, 1)
