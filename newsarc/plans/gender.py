"""Byline gender: matching the first word of a byline to a given-name lexicon.

Gender from a first name is a rough, aggregate proxy.  The lexicon is reduced to one
label per normalised name (most frequent label, ties to the smaller label, NULL
last), then joined to the bylines through a size-checked broadcast.  Counts are of
article rows, not of distinct people, and only the first author of a byline is
seen; the coverage and unmatched-name reports show how much that misses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsarc.functions.bylines import first_name, gender_label
from newsarc.functions.dates import repaired_date, strict_date
from newsarc.functions.ratios import safe_ratio
from newsarc.operators.edits import one_edit_apart
from newsarc.operators.joins import join_lookup
from newsarc.operators.lexicon import dedup_name_lexicon, lexicon_names
from newsarc.plans.countries import with_country
from newsarc.plans.sql_parts import FIRST_NAME, NAME_LEXICON_CTE, RATIO, REPAIRED_DATE, STRICT_DATE, SUFFIX, fill
from newsarc.sources import tables

YEARS = list(range(2016, 2025))


def bylines(articles: DataFrame, *cols: str) -> DataFrame:
    """Rows with a non-NULL author and their ``first_name``."""
    return (articles.where(F.col("author").isNotNull())
            .select(*cols, "author", first_name("author").alias("first_name")))


def match_gender(df: DataFrame, names: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``first_name`` to the deduplicated lexicon, adding its raw ``gender`` label.

    With ``how="left"`` unmatched rows stay, with NULL ``name``.
    """
    lexicon = dedup_name_lexicon(names).select(F.col("name"), F.col("gender"))
    joined = join_lookup(df, lexicon.withColumnRenamed("name", "_lex_name").withColumn("name", F.col("_lex_name")),
                         "first_name", "_lex_name", how)
    return joined


def _matched(articles: DataFrame, names: DataFrame, *cols: str) -> DataFrame:
    return match_gender(bylines(articles, *cols), names).drop("name")


def dedup_name_lexicon_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_name_lexicon(tables.name_genders(spark, tables_dir))


def gender_counts_by_year(articles: DataFrame, names: DataFrame) -> DataFrame:
    """``(archive_year, gender, count)`` of matched bylines, raw labels, NULL a label."""
    return (_matched(articles.select("archive_year", "author"), names, "archive_year")
            .groupBy("archive_year", "gender").agg(F.count(F.lit(1)).alias("count")))


def gender_counts_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gender_counts_by_year(tables.articles(spark, tables_dir), tables.name_genders(spark, tables_dir))


def gender_counts_total(articles: DataFrame, names: DataFrame) -> DataFrame:
    """``(gender, count)`` of matched bylines over all archive years."""
    return (_matched(articles.select("author"), names)
            .groupBy("gender").agg(F.count(F.lit(1)).alias("count")))


def gender_counts_total_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gender_counts_total(tables.articles(spark, tables_dir), tables.name_genders(spark, tables_dir))


def matched_authors(articles: DataFrame, names: DataFrame) -> DataFrame:
    """``(archive_year, author, first_name, gender)``: one row per matched article row."""
    return (_matched(articles.select("archive_year", "author"), names, "archive_year")
            .select("archive_year", "author", "first_name", "gender"))


def matched_authors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matched_authors(tables.articles(spark, tables_dir), tables.name_genders(spark, tables_dir))


def unmatched_first_names(articles: DataFrame, names: DataFrame) -> DataFrame:
    """``(archive_year, first_name)``: distinct first names no lexicon name equals."""
    firsts = bylines(articles.select("archive_year", "author"), "archive_year").select("archive_year", "first_name")
    known = lexicon_names(names).withColumnRenamed("name", "_lex_name")
    return (join_lookup(firsts, known, "first_name", "_lex_name", "left_anti")
            .distinct())


def unmatched_first_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched_first_names(tables.articles(spark, tables_dir), tables.name_genders(spark, tables_dir))


def close_lexicon_names(articles: DataFrame, names: DataFrame) -> DataFrame:
    """``(first_name, lexicon_name, gender, articles)``: lexicon names one character away from first names that the lexicon lacks.

    ``articles`` counts the distinct articles with that first name.  All close names are listed.
    """
    lexicon = dedup_name_lexicon(names).select(F.col("name").alias("lexicon_name"), "gender").where("lexicon_name <> ''")
    firsts = bylines(articles, "article_id").where("first_name <> ''")
    unknown = join_lookup(firsts, lexicon, "first_name", "lexicon_name", "left_anti")
    counted = unknown.groupBy("first_name").agg(F.count_distinct("article_id").alias("articles"))
    close = one_edit_apart(counted, lexicon, "first_name", "lexicon_name")
    return close.join(lexicon, "lexicon_name").join(counted, "first_name").select("first_name", "lexicon_name", "gender", "articles")


def close_lexicon_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return close_lexicon_names(tables.articles(spark, tables_dir), tables.name_genders(spark, tables_dir))


def name_match_coverage(articles: DataFrame, names: DataFrame) -> DataFrame:
    """``(archive_year, authors_before, authors_after)``: bylines and matched bylines per year."""
    joined = match_gender(bylines(articles.select("archive_year", "author"), "archive_year"), names, "left")
    return (joined.groupBy("archive_year")
            .agg(F.count(F.lit(1)).alias("authors_before"), F.count("name").alias("authors_after")))


def name_match_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return name_match_coverage(tables.articles(spark, tables_dir), tables.name_genders(spark, tables_dir))


def _gender_counts(df: DataFrame, *keys: str) -> DataFrame:
    return (df.groupBy(*keys)
            .agg(F.count_if(F.col("gender") == "F").alias("female"),
                 F.count_if(F.col("gender") == "M").alias("male"),
                 F.count_if(F.col("gender").isNull() | ~F.col("gender").isin("F", "M")).alias("other")))


def gender_ratio_by_country(articles: DataFrame, names: DataFrame, countries: DataFrame) -> DataFrame:
    """``(country, female, male, other, male_female_ratio)`` over all years.

    Conditional counts replace a pivot on the labels, so no extra pass is needed to
    discover which labels occur.
    """
    rows = with_country(bylines(articles.select("publisher", "author"), "publisher"), countries)
    return (_gender_counts(match_gender(rows, names), "country")
            .withColumn("male_female_ratio", safe_ratio("male", "female")))


def gender_ratio_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (gender_ratio_by_country(tables.articles(spark, tables_dir), tables.name_genders(spark, tables_dir),
                                    tables.country_domains(spark, tables_dir)).orderBy("country"))


def gender_ratio_by_country_year(articles: DataFrame, names: DataFrame, countries: DataFrame,
                                 years=YEARS, repair_dates: bool = False) -> DataFrame:
    """``(country, "2016", ..., "2024")``: male/female ratio per publication year.

    The year comes from the strict date reading, or the repaired one with
    ``repair_dates``.  A cell is NULL with no female rows and 0.0 with female but no
    male rows.  The year columns are fixed, so the pivot is written as one
    aggregation with two conditional counts per year.
    """
    reading = repaired_date if repair_dates else strict_date
    dated = (articles.select("publisher", "author", F.year(reading("published_date")).alias("year"))
             .where(F.col("year").between(min(years), max(years))))
    rows = match_gender(with_country(bylines(dated, "publisher", "year"), countries), names)
    aggs = []
    for y in years:
        aggs.append(F.count_if((F.col("year") == y) & (F.col("gender") == "M")).alias(f"m{y}"))
        aggs.append(F.count_if((F.col("year") == y) & (F.col("gender") == "F")).alias(f"f{y}"))
    counted = rows.groupBy("country").agg(*aggs)
    return counted.select("country", *[safe_ratio(f"m{y}", f"f{y}").alias(str(y)) for y in years])


def gender_ratio_by_country_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (gender_ratio_by_country_year(tables.articles(spark, tables_dir), tables.name_genders(spark, tables_dir),
                                         tables.country_domains(spark, tables_dir)).orderBy("country"))


def gender_ratio_by_country_year_repaired_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (gender_ratio_by_country_year(tables.articles(spark, tables_dir), tables.name_genders(spark, tables_dir),
                                         tables.country_domains(spark, tables_dir), repair_dates=True)
            .orderBy("country"))


def gender_counts_by_country_year(articles: DataFrame, names: DataFrame, countries: DataFrame,
                                  years=YEARS) -> DataFrame:
    """``(country, year, female, male, other)`` per strict publication year."""
    dated = (articles.select("publisher", "author", F.year(strict_date("published_date")).alias("year"))
             .where(F.col("year").between(min(years), max(years))))
    rows = match_gender(with_country(bylines(dated, "publisher", "year"), countries), names)
    return _gender_counts(rows, "country", "year")


def gender_counts_by_country_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gender_counts_by_country_year(tables.articles(spark, tables_dir), tables.name_genders(spark, tables_dir),
                                         tables.country_domains(spark, tables_dir))


def gender_label_values(articles: DataFrame, names: DataFrame, countries: DataFrame) -> DataFrame:
    """``(gender, rows)``: recoded labels (``male``, ``female``, others as stored) of matched rows."""
    rows = match_gender(with_country(bylines(articles.select("publisher", "author"), "publisher"), countries), names)
    return rows.groupBy(gender_label("gender").alias("gender")).agg(F.count(F.lit(1)).alias("rows"))


def gender_label_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gender_label_values(tables.articles(spark, tables_dir), tables.name_genders(spark, tables_dir),
                               tables.country_domains(spark, tables_dir))


def gender_pivot_by_country_dynamic(articles: DataFrame, names: DataFrame, countries: DataFrame) -> DataFrame:
    """``(country, <one column per recoded label found>)`` of matched row counts, 0 when absent.

    The labels are found first (a small aggregate, collected once), then the pivot
    runs with that fixed list.  A NULL label gets a column named ``null``.
    """
    rows = (match_gender(with_country(bylines(articles.select("publisher", "author"), "publisher"), countries), names)
            .select("country", gender_label("gender").alias("label")))
    found = rows.select("label").distinct().collect()
    labels = sorted({r["label"] for r in found}, key=lambda v: (v is None, v or ""))
    aggs = [F.count_if(F.col("label").isNull() if lab is None else F.col("label") == lab)
            .alias("null" if lab is None else lab) for lab in labels]
    if not aggs:
        return rows.groupBy("country").agg(F.count(F.lit(1)).alias("rows")).limit(0).drop("rows")
    return rows.groupBy("country").agg(*aggs)


def gender_pivot_by_country_dynamic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (gender_pivot_by_country_dynamic(tables.articles(spark, tables_dir),
                                            tables.name_genders(spark, tables_dir),
                                            tables.country_domains(spark, tables_dir)).orderBy("country"))


def gender_ratio_by_language(articles: DataFrame, names: DataFrame) -> DataFrame:
    """``(language, female, male, other, male_female_ratio)``; NULL language is a group."""
    rows = match_gender(bylines(articles.select("language", "author"), "language"), names)
    return _gender_counts(rows, "language").withColumn("male_female_ratio", safe_ratio("male", "female"))


def gender_ratio_by_language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gender_ratio_by_language(tables.articles(spark, tables_dir), tables.name_genders(spark, tables_dir))


def female_share_by_publisher(articles: DataFrame, names: DataFrame, min_bylines: int = 20) -> DataFrame:
    """``(publisher, female, male, female_share)`` for publishers with enough M/F bylines."""
    rows = (match_gender(bylines(articles.select("publisher", "author").where(F.col("publisher").isNotNull()),
                                 "publisher"), names)
            .where(F.col("gender").isin("M", "F")))
    return (rows.groupBy("publisher")
            .agg(F.count_if(F.col("gender") == "F").alias("female"), F.count_if(F.col("gender") == "M").alias("male"))
            .where(F.col("female") + F.col("male") >= min_bylines)
            .withColumn("female_share", F.col("female") / (F.col("female") + F.col("male"))))


def female_share_by_publisher_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return female_share_by_publisher(tables.articles(spark, tables_dir), tables.name_genders(spark, tables_dir))


def unmatched_name_frequency(articles: DataFrame, names: DataFrame) -> DataFrame:
    """``(first_name, articles, years, example)`` for first names missing from the lexicon."""
    firsts = bylines(articles.select("archive_year", "author"), "archive_year")
    known = lexicon_names(names).withColumnRenamed("name", "_lex_name")
    missing = join_lookup(firsts, known, "first_name", "_lex_name", "left_anti")
    return (missing.groupBy("first_name")
            .agg(F.count(F.lit(1)).alias("articles"), F.count_distinct("archive_year").alias("years"),
                 F.min("author").alias("example")))


def unmatched_name_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched_name_frequency(tables.articles(spark, tables_dir), tables.name_genders(spark, tables_dir))


_FN = fill(FIRST_NAME, x="a.author")
_MATCHED = f"""{NAME_LEXICON_CTE},
m AS (SELECT a.*, {_FN} AS first_name, lex.gender, lex.name
      FROM news_articles a JOIN lex ON {_FN} = lex.name WHERE a.author IS NOT NULL)"""

DEDUP_NAME_LEXICON_SQL = f"WITH {NAME_LEXICON_CTE} SELECT name, gender, rows FROM lex"

GENDER_COUNTS_BY_YEAR_SQL = f"WITH {_MATCHED} SELECT archive_year, gender, count(*) AS count FROM m GROUP BY ALL"

GENDER_COUNTS_TOTAL_SQL = f"WITH {_MATCHED} SELECT gender, count(*) AS count FROM m GROUP BY ALL"

MATCHED_AUTHORS_SQL = f"WITH {_MATCHED} SELECT archive_year, author, first_name, gender FROM m"

UNMATCHED_FIRST_NAMES_SQL = f"""
SELECT DISTINCT archive_year, {_FN} AS first_name FROM news_articles a
WHERE a.author IS NOT NULL AND {_FN} NOT IN (SELECT lower(trim(name)) FROM name_genders)
"""

NAME_MATCH_COVERAGE_SQL = f"""
WITH {NAME_LEXICON_CTE}
SELECT archive_year, count(*) AS authors_before, count(lex.name) AS authors_after
FROM news_articles a LEFT JOIN lex ON {_FN} = lex.name
WHERE a.author IS NOT NULL GROUP BY archive_year
"""

_COUNTS = """count(*) FILTER (WHERE gender = 'F') AS female, count(*) FILTER (WHERE gender = 'M') AS male,
       count(*) FILTER (WHERE gender IS NULL OR gender NOT IN ('F', 'M')) AS other"""

GENDER_RATIO_BY_COUNTRY_SQL = f"""
WITH {_MATCHED},
c AS (SELECT d.country, {_COUNTS}
      FROM m JOIN country_domains d ON {fill(SUFFIX, x='m.publisher')} = d.domain GROUP BY d.country)
SELECT country, female, male, other, {fill(RATIO, m='male', f='female')} AS male_female_ratio FROM c
"""


def _ratio_by_year_sql(reading: str) -> str:
    cols = ",\n  ".join(
        f"{fill(RATIO, m=f'count(*) FILTER (WHERE y = {y} AND gender = chr(77))', f=f'count(*) FILTER (WHERE y = {y} AND gender = chr(70))')} AS \"{y}\""
        for y in YEARS)
    return f"""
WITH {_MATCHED},
r AS (SELECT d.country, gender, year({fill(reading, x='m.published_date')}) AS y
      FROM m JOIN country_domains d ON {fill(SUFFIX, x='m.publisher')} = d.domain)
SELECT country,
  {cols}
FROM r WHERE y BETWEEN 2016 AND 2024 GROUP BY country
"""


GENDER_RATIO_BY_COUNTRY_YEAR_SQL = _ratio_by_year_sql(STRICT_DATE)
GENDER_RATIO_BY_COUNTRY_YEAR_REPAIRED_SQL = _ratio_by_year_sql(REPAIRED_DATE)

GENDER_COUNTS_BY_COUNTRY_YEAR_SQL = f"""
WITH {_MATCHED},
r AS (SELECT d.country, gender, CAST(year({fill(STRICT_DATE, x='m.published_date')}) AS INTEGER) AS year
      FROM m JOIN country_domains d ON {fill(SUFFIX, x='m.publisher')} = d.domain)
SELECT country, year, {_COUNTS} FROM r WHERE year BETWEEN 2016 AND 2024 GROUP BY ALL
"""

GENDER_LABEL_VALUES_SQL = f"""
WITH {_MATCHED}
SELECT CASE WHEN gender = 'M' THEN 'male' WHEN gender = 'F' THEN 'female' ELSE gender END AS gender,
       count(*) AS rows
FROM m JOIN country_domains d ON {fill(SUFFIX, x='m.publisher')} = d.domain GROUP BY 1
"""

GENDER_RATIO_BY_LANGUAGE_SQL = f"""
WITH {_MATCHED}, c AS (SELECT language, {_COUNTS} FROM m GROUP BY language)
SELECT language, female, male, other, {fill(RATIO, m='male', f='female')} AS male_female_ratio FROM c
"""

FEMALE_SHARE_BY_PUBLISHER_SQL = f"""
WITH {_MATCHED},
c AS (SELECT publisher, count(*) FILTER (WHERE gender = 'F') AS female, count(*) FILTER (WHERE gender = 'M') AS male
      FROM m WHERE publisher IS NOT NULL GROUP BY publisher)
SELECT publisher, female, male, female / (female + male) AS female_share FROM c WHERE female + male >= 20
"""

UNMATCHED_NAME_FREQUENCY_SQL = f"""
SELECT {_FN} AS first_name, count(*) AS articles, count(DISTINCT archive_year) AS years, min(author) AS example
FROM news_articles a
WHERE a.author IS NOT NULL AND {_FN} NOT IN (SELECT lower(trim(name)) FROM name_genders)
GROUP BY 1
"""
