"""Declared schemas of the archive and its lookups."""

from pyspark.sql import types as T

ARTICLES = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("archive_year", T.IntegerType()),
    T.StructField("shard", T.StringType()),
    T.StructField("requested_url", T.StringType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("published_date", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("plain_text", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("crawl_ts", T.TimestampType()),
])

ARTICLE_COLUMNS = [f.name for f in ARTICLES.fields]

NAME_LEXICON = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("wgt", T.DoubleType()),
])

COUNTRY_LOOKUP = T.StructType([
    T.StructField("domain", T.StringType()),
    T.StructField("country", T.StringType()),
])

TERM_LEXICON = T.StructType([
    T.StructField("country_code", T.StringType()),
    T.StructField("translation", T.StringType()),
])

GLOSSARY_PAGES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

LISTING_PAGES = T.StructType([
    T.StructField("page_no", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

LISTING_BODY = T.StructType([
    T.StructField("siblings", T.ArrayType(T.StructType([
        T.StructField("rfilename", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("blobId", T.StringType()),
    ]))),
])
