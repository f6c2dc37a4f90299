"""Figures from stored summaries against exact ones, within the error that they allow."""

import os

import pandas as pd

from newsarc.plans.countries import country_volume_by_site_list


def test_longest_site_entry_gives_the_country(spark):
    articles = [(1, 2020, "a.co.uk", "u"), (1, 2020, "a.co.uk", "u"), (2, 2020, "www.b.co.uk", "u"), (3, 2020, "https://X.COM/", "u"), (4, 2020, "auk", "u"), (5, 2020, None, None),
                (6, 2021, None, "https://news.gov.uk/x"), (7, 2021, "c.de", "u")]
    articles = spark.createDataFrame(articles, "article_id long, archive_year int, publisher string, requested_url string")
    countries = spark.createDataFrame([("uk", "United Kingdom"), ("de", "Germany")], "domain string, country string")
    sites = spark.createDataFrame([("B.co.uk", "Ireland"), ("com", "United States"), ("de", "Austria"), ("gov.uk", "Crown")], "domain string, country string")
    found = {(r["archive_year"], r["country"]): (r["articles"], r["hosts"], r["share"]) for r in country_volume_by_site_list(articles, countries, sites).collect()}
    assert found == {(2020, "United Kingdom"): (1, 1, 0.2), (2020, "Ireland"): (1, 1, 0.2), (2020, "United States"): (1, 1, 0.2), (2020, None): (2, 1, 0.4),
                     (2021, "Crown"): (1, 1, 0.5), (2021, "Austria"): (1, 1, 0.5)}
