from newsarc.plans import volume
from newsarc.sources import tables

from .conftest import assert_same_rows, tables_dir


def test_monthly_counts_match_oracle(spark):
    for sf in ["sf0.01", "odd"]:
        d = tables_dir(sf)
        assert_same_rows(volume.monthly_language_counts_job(spark, d), volume.MONTHLY_LANGUAGE_COUNTS_SQL, d)


def test_monthly_counts_sum_to_rows(spark):
    d = tables_dir("sf0.01")
    total = volume.monthly_language_counts_job(spark, d).agg({"total_article_count": "sum"}).first()[0]
    assert total == tables.articles(spark, d).count()
