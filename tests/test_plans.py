"""Physical-plan properties: one archive scan, pruned columns, no Python evaluation."""

import contextlib
import io

import pytest

from newsarc.plans import countries, gender, volume

from .conftest import tables_dir


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


NO_TEXT = [volume.monthly_language_counts_job, countries.top_countries_per_year_job,
           gender.gender_counts_by_year_job, gender.name_match_coverage_job, gender.gender_ratio_by_country_job,
           gender.gender_ratio_by_country_year_job]


@pytest.mark.parametrize("job", NO_TEXT, ids=[j.__name__ for j in NO_TEXT])
def test_archive_read_once_without_text(spark, job):
    plan = _plan(job(spark, tables_dir("sf0.01")))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line and "author" in line or
             "ReadSchema" in line and "published_date" in line]
    assert len(scans) == 1
    assert "plain_text" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_lookups_are_broadcast(spark):
    plan = _plan(gender.gender_ratio_by_country_job(spark, tables_dir("sf0.01")))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_top_k_limits_before_shuffle(spark):
    plan = _plan(countries.top_countries_per_year_job(spark, tables_dir("sf0.01")))
    assert "WindowGroupLimit" in plan
