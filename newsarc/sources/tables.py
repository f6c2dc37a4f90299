"""Reading the archive and its lookup tables.

A *tables folder* holds one Parquet dataset per table (``news_articles.parquet``,
``name_genders.parquet`` ...).  The archive itself may also be stored the way the
loader writes it: ``<root>/archive_year=YYYY/shard=NAME/part-*.parquet``, or as bare
``<root>/<year>/`` folders; :func:`scan_archive` reads either layout in one scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsarc import schemas

# Declared schemas of the tables of a tables folder; reading with them skips schema
# inference from file footers.
DECLARED = {
    "news_articles": schemas.ARTICLES,
    "name_genders": schemas.NAME_LEXICON,
    "country_domains": schemas.COUNTRY_LOOKUP,
    "term_lexicon": schemas.TERM_LEXICON,
    "glossary_pages": schemas.GLOSSARY_PAGES,
    "listing_pages": schemas.LISTING_PAGES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder, with its declared schema when it has one."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(tables_dir, name))


def articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "news_articles")


def name_genders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "name_genders")


def country_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "country_domains")


def term_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "term_lexicon")


def glossary_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "glossary_pages")


def listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_pages")


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet directory or glob (any Hadoop scheme)."""
    return spark.read.parquet(path)


def scan_merged_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet files whose schemas differ, with the union of their columns."""
    return spark.read.option("mergeSchema", True).parquet(path)


def scan_archive(spark: SparkSession, root: str, years: Iterable[int] | None = None) -> DataFrame:
    """Read year folders of an archive in one scan, tagging rows with ``archive_year``.

    ``root/archive_year=YYYY/...`` folders are read through partition discovery, so a
    ``years`` filter prunes folders.  Bare ``root/YYYY/`` folders are listed explicitly
    and the year is taken from each file's path.
    """
    root = root.rstrip("/")
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(jvm_path) if s.isDirectory()]
    if any(n.startswith("archive_year=") for n in names):
        df = spark.read.option("basePath", root).parquet(root)
        if years is not None:
            df = df.where(F.col("archive_year").isin([int(y) for y in years]))
        return df
    wanted = sorted(n for n in names if n.isdigit() and (years is None or int(n) in {int(y) for y in years}))
    df = spark.read.parquet(*[f"{root}/{n}" for n in wanted])
    year = F.regexp_extract(F.col("_metadata.file_path"), r"/(\d{4})/[^/]*$", 1).cast("int")
    return df.withColumn("archive_year", year)
