"""Segmenting glossary page text into code-tagged entries.

A glossary page holds entries such as ``DE Anpassung an den Klimawandel`` whose
text may wrap onto following lines, plus a heading and a trailing page number.  The
pages are split into numbered lines with ``posexplode``; a running count of header
lines per page numbers the entries; each entry's lines are rejoined in line order.
The pages are shuffled once, by document, and every later step (the last-pages
cut, the per-page window, the per-entry aggregation) reuses that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Line breaks, as a Python program splitting text into lines understands them.
LINE_BREAK = r"(?:\r\n|[\n\x0B\x0C\r\x1C\x1D\x1E\x85\u2028\u2029])"
_EDGE_SPACE = r"^(?U)\s+|(?U)\s+$"


def strip_unicode(col):
    """Remove surrounding Unicode white space."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def drop_trailing_pages(pages: DataFrame, n: int) -> DataFrame:
    """Drop each document's pages numbered above ``max(page_no) - n``."""
    last = F.max("page_no").over(Window.partitionBy("doc_id"))
    return pages.withColumn("_last", last).where(F.col("page_no") <= F.col("_last") - n).drop("_last")


def page_lines(pages: DataFrame) -> DataFrame:
    """``(doc_id, page_no, line_no, line)``: the kept, cleaned, non-empty lines of each page.

    One final line break is removed, the text is split at line breaks, the last line
    is dropped, tabs are deleted and surrounding Unicode white space is stripped.
    """
    text = F.regexp_replace("text", LINE_BREAK + r"\z", "")
    parts = F.split(text, LINE_BREAK, -1)
    kept = F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))
    exploded = pages.where(F.col("text").isNotNull()).select(
        "doc_id", "page_no", F.posexplode(kept).alias("line_no", "raw"))
    return (exploded.select("doc_id", "page_no", "line_no",
                            strip_unicode(F.replace(F.col("raw"), F.lit("\t"), F.lit(""))).alias("line"))
            .where(F.col("line") != ""))


def segment_entries(lines: DataFrame, codes: Sequence[str]) -> DataFrame:
    """``(doc_id, page_no, entry_no, code, translation)`` from numbered lines.

    A header is a line starting with one of ``codes`` (case-sensitive), white space,
    then text; it opens an entry.  Other lines continue the open entry after one
    space; lines before a page's first header are lost and entries never span
    pages.
    """
    header = r"^(" + "|".join(codes) + r")(?U)\s+(.*)$"
    is_header = F.col("line").rlike(header)
    w = (Window.partitionBy("doc_id", "page_no").orderBy("line_no")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    tagged = (lines.withColumn("is_header", is_header)
              .withColumn("entry_no", F.sum(F.col("is_header").cast("int")).over(w))
              .where(F.col("entry_no") > 0)
              .withColumn("piece", F.when(F.col("is_header"), F.regexp_extract("line", header, 2))
                          .otherwise(F.col("line")))
              .withColumn("code", F.when(F.col("is_header"), F.regexp_extract("line", header, 1))))
    ordered = F.sort_array(F.collect_list(F.struct("line_no", "piece")))
    return (tagged.groupBy("doc_id", "page_no", "entry_no")
            .agg(F.max("code").alias("code"), ordered.alias("_parts"))
            .select("doc_id", "page_no", F.col("entry_no").cast("int").alias("entry_no"), "code",
                    strip_unicode(F.array_join(F.transform("_parts", lambda p: p["piece"]), " ")).alias("translation")))


def extract_entries(pages: DataFrame, codes: Sequence[str], skip_last_pages: int = 3) -> DataFrame:
    """Glossary entries of many documents; see :func:`segment_entries`.

    Repeated page rows are read once, and each document's last ``skip_last_pages``
    pages (an appendix) are skipped.
    """
    by_doc = pages.select("doc_id", "page_no", "text").repartition("doc_id")
    unique = by_doc.dropDuplicates(["doc_id", "page_no"])
    return segment_entries(page_lines(drop_trailing_pages(unique, skip_last_pages)), codes)
