"""Exact copies against SQL and small rows with known results."""

import hashlib

import duckdb
import pytest
from pyspark.sql import functions as F

from newsarc.llm.exact_copies import EXACT_COPIES_SQL, compared, drop_exact_copies, exact_copies, exact_copies_report
from tests.conftest import tables_dir

COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_report_equals_sql(spark, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{tables_dir(folder)}/documents.parquet')")
    found = exact_copies_report(spark, tables_dir(folder))
    assert found.columns == COLUMNS
    assert sorted(tuple(row) for row in found.collect()) == sorted(con.execute(EXACT_COPIES_SQL).fetchall())


@pytest.mark.parametrize("share", [3, 50, 10_000])
def test_often_repeated_texts(spark, share):
    """The result does not depend on which texts are dealt out in parts."""
    texts = ["same  words"] * 40 + ["same words"] * 30 + [f"text {i % 50}" for i in range(130)]
    found = exact_copies(spark.createDataFrame([(i * 7 % 200, text) for i, text in enumerate(texts)], "doc_id long, text string"), share)
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(" ".join(text.split()), []).append(i * 7 % 200)
    wanted = [(doc, min(ids), len(ids), doc == min(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for doc in ids]
    assert sorted(tuple(row) for row in found.collect()) == sorted(wanted)


def test_odd_documents(spark, odd_docs):
    kept = drop_exact_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == [1, 3, 4, 5]
    assert exact_copies(odd_docs).where("doc_id = 4 and group_size = 2").count() == 2
    assert exact_copies(odd_docs.limit(0)).count() == 0
    unnamed = spark.createDataFrame([(None, "a"), (None, "a"), (3, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    assert sorted(drop_exact_copies(unnamed).collect(), key=lambda row: row["text"]) == [(3, "a"), (None, "b")]


def test_equal_texts_meet_without_another_exchange(spark):
    dealt, in_order, _ = compared(spark.createDataFrame([(1, "a")], "doc_id long, content string"))
    plan = dealt.withColumn("n", F.row_number().over(in_order))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "rangepartitioning" in plan
