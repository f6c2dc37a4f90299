"""Exact copies of documents, found by sorting whole texts.

Spark samples splitters, deals the texts out in ranges and sorts each range outside memory if need be, so
equal texts lie next to each other; neighbours are compared in full, and of equal ones the smallest doc_id stays.
Splitters hold the first characters of a text and a hash of the whole, so the sample stays small however long texts are.

A text that a large share of the documents repeats would fill one range.  Such texts are counted first, by a hash,
and dealt out in parts.  One row of each part is then sorted and compared in the same way, which
joins the parts again.  There are never more such texts than ``SHARE``, and at most twice as many parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsarc.llm.staging import staged

SPACE = r"[\x20\x09-\x0D]+"
#: Characters of a text by which it is sorted first; texts that begin alike follow each other by hash.
START = 64
#: No range gets more than about this fraction of the documents for one text.
SHARE = 10_000

#: The same result as plain SQL.
EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY content)
"""


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")


def repeated_texts(texts: DataFrame, share: int) -> DataFrame:
    """Hashes of the contents that more than one in ``share`` rows has (so at most ``share`` rows), with a number of parts for each."""
    total = texts.count()
    counts = texts.groupBy(F.xxhash64("content").alias("mark")).agg(F.count("*").alias("rows"))
    return counts.where(F.col("rows") * share > total).select("mark", F.ceil(F.col("rows") * share / total).alias("parts"))


def compared(texts: DataFrame, *salt: str) -> tuple[DataFrame, Window, Window]:
    """``texts`` in ranges of their content, and windows over equal contents: in order of doc_id, and as a whole."""
    keys = ["start", "mark", *salt]
    texts = texts.withColumns({"start": F.substring("content", 1, START), "mark": F.xxhash64("content")})
    in_order = Window.partitionBy(*keys, "content").orderBy(F.col("doc_id").asc_nulls_last())
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return texts.repartitionByRange(*keys), in_order, whole


def exact_copies(docs: DataFrame, share: int = SHARE, carried: Column | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256 (and ``row``, if ``carried`` is given).

    Texts are equal if they are so after each run of white space became one space; a null text counts as
    empty.  Of equal texts the row with the smallest doc_id is kept, a null doc_id coming last; of rows
    that repeat that doc_id too, one is kept.
    """
    rest = [] if carried is None else [carried.alias("row")]
    texts = docs.select("doc_id", normalised(F.col("text")).alias("content"), *rest)
    often = F.broadcast(repeated_texts(texts.select("content"), share))  # at most `share` rows of two numbers
    salted = texts.withColumn("mark", F.xxhash64("content")).join(often, "mark", "left").drop("mark")
    salted = salted.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))

    dealt, in_order, whole = compared(salted, "part")
    found = dealt.withColumns({
        "first": F.row_number().over(in_order) == 1,
        "first_id": F.first("doc_id").over(whole),
        "members": F.count("*").over(whole),
    })
    # Only the first row of each part of an often repeated text keeps its content, to be compared once more.
    content = F.when(F.col("first") & F.col("part").isNotNull(), F.col("content"))
    found = staged(found.withColumn("text_sha256", F.sha2("content", 256)).withColumn("content", content).drop("start", "mark", "parts"), "exact-copies")

    heads, in_order, whole = compared(found.where("content is not null").select("content", "part", "text_sha256", "members", F.col("first_id").alias("doc_id")))
    parts = heads.select(
        "text_sha256", "part", F.first("doc_id").over(whole).alias("keep_id"), F.sum("members").over(whole).alias("group_size"),
        (F.row_number().over(in_order) == 1).alias("leads"),
    )
    joined = found.drop("content").join(F.broadcast(parts), ["text_sha256", "part"], "left")  # at most twice `share` rows
    return joined.select(
        "doc_id",
        F.coalesce("keep_id", "first_id").alias("keep_id"),
        F.coalesce("group_size", "members").alias("group_size"),
        (F.col("first") & F.coalesce("leads", F.lit(True))).alias("kept"),
        "text_sha256",
        *(["row"] if rest else []),
    )


def drop_exact_copies(docs: DataFrame, share: int = SHARE) -> DataFrame:
    """The rows of ``docs`` without exact copies of another row's text, with the same columns."""
    return exact_copies(docs, share, F.struct("*")).where("kept").select("row.*")


def exact_copies_report(spark, tables_dir: str) -> DataFrame:
    """Which document of ``documents`` stays for each text."""
    return exact_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
