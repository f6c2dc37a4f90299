from pyspark.sql import functions as F

from newsarc.functions.bylines import byline, first_name, gender_label
from newsarc.functions.dates import lenient_month
from newsarc.functions.publishers import publisher_suffix
from newsarc.functions.ratios import safe_ratio
from newsarc.plans.bylines import byline_form
from newsarc.plans.glossary import extract_glossary


def _one(spark, values, fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_first_name(spark):
    got = _one(spark, ["By Ann", "Lee, Ann", " Ann Lee", "", "ANNA\tLee", "Élodie Doe", None], first_name)
    assert got == ["by", "lee,", "", "", "anna\tlee", "élodie", None]


def test_byline(spark):
    assert _one(spark, ["  Ann Lee ", "", " \t", None, "X"], byline) == ["Ann Lee", None, None, None, "X"]


def test_publisher_suffix(spark):
    got = _one(spark, ["a.co.uk", "a.com", "A.DE", "a.de/", "a.de ", "https://x.fr", None], publisher_suffix)
    assert got == ["uk", "com", "DE", "", "", "fr", None]


def test_safe_ratio_rounds_half_up(spark):
    df = spark.createDataFrame([(23, 40), (201, 200), (1, 8), (0, 3), (3, 0), (1, 3)], "m long, f long")
    got = [r[0] for r in df.select(safe_ratio("m", "f")).collect()]
    assert got == [0.58, 1.01, 0.13, 0.0, None, 0.33]


def test_gender_label(spark):
    assert _one(spark, ["M", "F", "f", "m ", "?", None], gender_label) == ["male", "female", "f", "m ", "?", None]


def test_byline_forms(spark):
    values = [None, "  ", " Ann Lee", "BY Ann", "Ann and Bo", "Lee, Ann", "Ann\tLee", "Staff", "Ann Lee", "Ann | Wire"]
    got = _one(spark, values, lambda c: byline_form("v"))
    assert got == ["null", "blank", "leading_space", "by_prefix", "several", "comma", "tab", "single_word", "plain",
                   "several"]


def test_glossary_unicode_line_separators(spark):
    text = "DE eins\u2028  zwei\u2029FR trois\r\n7"
    pages = [(1, 0, text), (1, 1, "x"), (1, 2, "x"), (1, 3, "x")]
    df = spark.createDataFrame(pages, "doc_id long, page_no int, text string")
    got = [tuple(r) for r in extract_glossary(df).orderBy("entry_no").collect()]
    assert got == [(1, 0, 1, "DE", "eins zwei"), (1, 0, 2, "FR", "trois")]


def test_month_needs_a_four_digit_year(spark):
    got = _one(spark, ["2020-03-05", "2020-3", "2020", "202003", "12020", "-2020-03-05", " 2020-03-05 ", None], lenient_month)
    assert got == [3, 3, 1, None, None, None, 3, None]


def test_names_with_unusual_spaces(spark):
    assert _one(spark, ["a.de\n"], publisher_suffix) == [""]
    assert _one(spark, [" Ann Lee "], byline) == ["Ann Lee"]
