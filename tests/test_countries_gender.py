import pytest

from newsarc.plans import countries, gender

from .conftest import assert_same_rows, tables_dir

CASES = [
    (countries.top_countries_per_year_job, countries.TOP_COUNTRIES_PER_YEAR_SQL),
    (countries.publisher_suffix_coverage_job, countries.PUBLISHER_SUFFIX_COVERAGE_SQL),
    (countries.top_publishers_per_country_year_job, countries.TOP_PUBLISHERS_PER_COUNTRY_YEAR_SQL),
    (countries.monthly_counts_by_country_job, countries.MONTHLY_COUNTS_BY_COUNTRY_SQL),
    (countries.article_counts_rollup_job, countries.ARTICLE_COUNTS_ROLLUP_SQL),
    (gender.dedup_name_lexicon_job, gender.DEDUP_NAME_LEXICON_SQL),
    (gender.gender_counts_by_year_job, gender.GENDER_COUNTS_BY_YEAR_SQL),
    (gender.gender_counts_total_job, gender.GENDER_COUNTS_TOTAL_SQL),
    (gender.matched_authors_job, gender.MATCHED_AUTHORS_SQL),
    (gender.unmatched_first_names_job, gender.UNMATCHED_FIRST_NAMES_SQL),
    (gender.name_match_coverage_job, gender.NAME_MATCH_COVERAGE_SQL),
    (gender.gender_ratio_by_country_job, gender.GENDER_RATIO_BY_COUNTRY_SQL),
    (gender.gender_ratio_by_country_year_job, gender.GENDER_RATIO_BY_COUNTRY_YEAR_SQL),
    (gender.gender_ratio_by_country_year_repaired_job, gender.GENDER_RATIO_BY_COUNTRY_YEAR_REPAIRED_SQL),
    (gender.gender_counts_by_country_year_job, gender.GENDER_COUNTS_BY_COUNTRY_YEAR_SQL),
    (gender.gender_label_values_job, gender.GENDER_LABEL_VALUES_SQL),
    (gender.gender_ratio_by_language_job, gender.GENDER_RATIO_BY_LANGUAGE_SQL),
    (gender.female_share_by_publisher_job, gender.FEMALE_SHARE_BY_PUBLISHER_SQL),
    (gender.unmatched_name_frequency_job, gender.UNMATCHED_NAME_FREQUENCY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_queries_match_oracle(spark, job, sql, sf):
    d = tables_dir(sf)
    assert_same_rows(job(spark, d), sql, d)


def test_top_countries_laws(spark):
    d = tables_dir("sf0.01")
    rows = countries.top_countries_per_year_job(spark, d).collect()
    per_year = {}
    for r in rows:
        per_year.setdefault(r["year"], []).append(r["count"])
    assert all(len(v) <= 5 for v in per_year.values())


def test_gender_laws(spark):
    d = tables_dir("sf0.01")
    by_year = gender.gender_counts_by_year_job(spark, d).collect()
    total = {r["gender"]: r["count"] for r in gender.gender_counts_total_job(spark, d).collect()}
    summed = {}
    for r in by_year:
        summed[r["gender"]] = summed.get(r["gender"], 0) + r["count"]
    assert summed == total
    cov = {r["archive_year"]: r for r in gender.name_match_coverage_job(spark, d).collect()}
    matched = gender.matched_authors_job(spark, d).groupBy("archive_year").count().collect()
    for r in matched:
        assert cov[r["archive_year"]]["authors_after"] == r["count"]
        assert cov[r["archive_year"]]["authors_after"] <= cov[r["archive_year"]]["authors_before"]


def test_dynamic_pivot_has_found_labels(spark):
    d = tables_dir("sf0.01")
    df = gender.gender_pivot_by_country_dynamic_job(spark, d)
    labels = {r["gender"] for r in gender.gender_label_values_job(spark, d).collect()}
    assert set(df.columns) == {"country"} | {("null" if v is None else v) for v in labels}
