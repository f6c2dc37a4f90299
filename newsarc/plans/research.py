"""The research questions in one place: who writes about the topic, where, when, and how much.

Every analysis reads the archive once and reduces it to counts per group before anything is shuffled,
except that article ids are shuffled where each article must count once.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsarc.functions.bylines import first_name
from newsarc.functions.dates import repaired_date
from newsarc.functions.ratios import safe_ratio
from newsarc.operators.terms import with_term_match
from newsarc.plans.countries import with_country
from newsarc.plans.gender import bylines, match_gender
from newsarc.plans.ingest import ingest_archive
from newsarc.session import ensure_checkpoint_dir, new_work_dir
from newsarc.sources import tables
from newsarc.sources.lexicons import read_country_lookup_csv, read_name_lexicon_csv, read_term_lexicon_csv
from newsarc.sources.sinks import write_csv

#: Mean number of days of each month.
MONTH_DAYS = (31, 28.25, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)
#: Chi-square value that 11 degrees of freedom exceed by chance in one case of twenty.
CHI_SQUARE_LIMIT = 19.675
#: Articles below which a language's months cannot be tested.
LEAST_TESTED = 65
#: Standard errors above the year before that make a month a peak.
PEAK = 3


def yearly_summary(archive: DataFrame, terms: DataFrame, names: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per archive year: articles, those on the topic, the leading country, and byline genders.

    ``top_country`` is the country with most rows (ties to the smaller name).  Rows count as often as they occur.
    """
    read = archive.select("archive_year", "publisher", "language", "plain_text", first_name("author").alias("first_name"))
    tagged = with_term_match(read, terms, keep_all_languages=True).drop("plain_text", "language")
    placed = with_country(match_gender(tagged, names, "left"), countries, "left")
    counted = placed.groupBy("archive_year", "country").agg(
        F.count(F.lit(1)).alias("articles"), F.count_if("is_match").alias("term_articles"),
        F.count_if(F.col("gender") == "F").alias("female"), F.count_if(F.col("gender") == "M").alias("male"))
    leading = F.min(F.when(F.col("country").isNotNull(), F.struct(-F.col("articles"), "country")))
    sums = [F.sum(c).alias(c) for c in ("articles", "term_articles", "female", "male")]
    return (counted.groupBy("archive_year").agg(*sums, leading["country"].alias("top_country"))
            .select("archive_year", "articles", "term_articles", "top_country", "female", "male",
                    safe_ratio("male", "female").alias("male_female_ratio")))


def yearly_research_summary(articles: DataFrame, listing: DataFrame, terms_csv: str, names_csv: str, countries_csv: str) -> DataFrame:
    """Load the listed shards into year folders, summarise those folders and save the summary as CSV.

    The term lexicon, the name lexicon and the country lookup are CSV files as their users keep them.
    """
    spark = articles.sparkSession
    ensure_checkpoint_dir(spark)
    target = new_work_dir(spark, "archive")
    ingest_archive(articles, listing, target)
    summary = yearly_summary(tables.scan_archive(spark, target), read_term_lexicon_csv(spark, terms_csv), read_name_lexicon_csv(spark, names_csv),
                             read_country_lookup_csv(spark, countries_csv)).checkpoint()
    write_csv(summary.orderBy("archive_year"), new_work_dir(spark, "yearly-summary"), single_file=True)
    return summary


def month_influence_by_language(articles: DataFrame) -> DataFrame:
    """Whether the month of the year influences how many articles a language publishes.

    Distinct articles with a full publication date are counted by month and compared with what the months'
    lengths let expect.  ``effect`` is the test statistic's share of the articles, as a root, so that languages
    of different size compare; ``influenced`` is NULL for languages with too few articles.
    """
    dated = (articles.select("article_id", "language", F.month(repaired_date("published_date")).alias("month"))
             .where(F.col("language").isNotNull() & F.col("month").isNotNull()).dropDuplicates(["article_id"]))
    months = range(1, 13)
    seen = dated.groupBy("language").agg(F.count(F.lit(1)).alias("articles"),
                                         *(F.count_if(F.col("month") == m).alias(f"m{m}") for m in months))
    expected = {m: F.col("articles") * (MONTH_DAYS[m - 1] / 365.25) for m in months}
    chi_square = reduce(add, ((F.col(f"m{m}") - expected[m]) ** 2 / expected[m] for m in months))
    a_day = {m: F.col(f"m{m}") / MONTH_DAYS[m - 1] for m in months}
    peak = F.array_max(F.array(*(F.struct(a_day[m].alias("rate"), F.lit(-m).alias("month")) for m in months)))
    low = F.array_min(F.array(*(F.struct(a_day[m].alias("rate"), F.lit(m).alias("month")) for m in months)))
    return seen.withColumn("chi_square", chi_square).select(
        "language", "articles", "chi_square", F.sqrt(F.col("chi_square") / F.col("articles")).alias("effect"),
        F.when(F.col("articles") >= LEAST_TESTED, F.col("chi_square") > CHI_SQUARE_LIMIT).alias("influenced"),
        (-peak["month"]).alias("peak_month"), low["month"].alias("low_month"))


def month_influence_by_language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_influence_by_language(tables.articles(spark, tables_dir))


def topic_share_by_byline_gender(articles: DataFrame, terms: DataFrame, names: DataFrame) -> DataFrame:
    """Per archive year and language, how many articles by women and by men there are, and how many are on the topic."""
    read = articles.select("archive_year", "language", "plain_text", "author")
    signed = match_gender(bylines(read, "archive_year", "language", "plain_text"), names).where(F.col("gender").isin("F", "M"))
    female, male = F.col("gender") == "F", F.col("gender") == "M"
    counted = with_term_match(signed, terms).groupBy("archive_year", "language").agg(
        F.count_if(female).alias("female"), F.count_if(male).alias("male"),
        F.count_if(female & F.col("is_match")).alias("female_topic"), F.count_if(male & F.col("is_match")).alias("male_topic"))
    return (counted.withColumn("female_share", F.try_divide("female_topic", "female"))
            .withColumn("male_share", F.try_divide("male_topic", "male")))


def topic_share_by_byline_gender_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_share_by_byline_gender(tables.articles(spark, tables_dir), tables.term_lexicon(spark, tables_dir),
                                        tables.name_genders(spark, tables_dir))


def topic_attention_peaks(articles: DataFrame, terms: DataFrame) -> DataFrame:
    """Per publication month and language, the topic's share beside that of the twelve months before.

    ``z`` is the difference in standard errors (NULL if the year before had no or only topic articles), and a
    month is a ``peak`` from three on.  Months without a year before are left out.  Texts are searched where
    they are read; only ids and flags are shuffled to count each article once.
    """
    dated = (articles.select("article_id", "language", "plain_text", F.trunc(repaired_date("published_date"), "month").alias("month"))
             .where(F.col("month").isNotNull()))
    units = with_term_match(dated, terms).select("article_id", "month", "language", "is_match").dropDuplicates(["article_id"])
    counted = units.groupBy("month", "language").agg(F.count(F.lit(1)).alias("articles"), F.count_if("is_match").alias("matching"))
    year_before = Window.partitionBy("language").orderBy(F.year("month") * 12 + F.month("month")).rangeBetween(-12, -1)
    base, share = F.col("base_share"), F.col("share")
    compared = (counted.withColumn("base_share", F.sum("matching").over(year_before) / F.sum("articles").over(year_before))
                .where(F.col("base_share").isNotNull())
                .withColumn("share", F.col("matching") / F.col("articles")))
    z = F.when((base > 0) & (base < 1), (share - base) / F.sqrt(base * (1 - base) / F.col("articles")))
    return (compared.withColumn("z", z)
            .select("month", "language", "articles", "matching", "share", "base_share", "z",
                    F.coalesce(F.col("z") >= PEAK, F.lit(False)).alias("peak")))


def topic_attention_peaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_attention_peaks(tables.articles(spark, tables_dir), tables.term_lexicon(spark, tables_dir))
