"""Term matching variants and language mismatches on small tables with known results."""

from newsarc.plans.countries import country_language_mismatch


def _articles(spark):
    rows = [(1, 2020, "a.example.de", "en", "The COMPUTER says no"), (2, 2020, "a.example.de", "de", "Putz velo (mar)"),
            (3, 2021, "b.example.fr", "fr", "un \u00c9lan"), (3, 2021, "b.example.fr", "fr", "un \u00c9lan"),
            (4, 2021, "b.example.fr", None, None), (5, 2021, "b.example.de", "fr", "\u00e9lan velo mar")]
    return spark.createDataFrame(rows, "article_id long, archive_year int, publisher string, language string, plain_text string")


def _terms(spark):
    rows = [("EN", "put"), ("DE", "velo (mar)"), ("FR", "\u00e9lan"), ("FR", "velo (mar)"), ("FR", " ")]
    return spark.createDataFrame(rows, "country_code string, translation string")


def test_language_mismatch(spark):
    countries = spark.createDataFrame([("de", "Germany"), ("fr", "France")], "domain string, country string")
    languages = spark.createDataFrame([("Germany", "de"), ("France", "fr")], "country string, language string")
    found = country_language_mismatch(_articles(spark), countries, languages).collect()
    assert {tuple(r) for r in found} == {(1, "Germany", "en", "de"), (5, "Germany", "fr", "de")}
