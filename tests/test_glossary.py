import os

import pytest

from newsarc.plans import glossary

from .conftest import tables_dir


def test_worked_example(spark):
    text = "Key terms\nDE erste\n  Zeile\n\nFR deux\nEN two\nIT\ttre\nNL\nPL cztery\n17"
    pages = [(1, 0, text), (1, 1, "x\n1"), (1, 2, "x\n2"), (1, 3, "x\n3")]
    df = spark.createDataFrame(pages, "doc_id long, page_no int, text string")
    got = [tuple(r) for r in glossary.extract_glossary(df).orderBy("entry_no").collect()]
    assert got == [(1, 0, 1, "DE", "erste Zeile"), (1, 0, 2, "FR", "deux EN two ITtre NL"),
                   (1, 0, 3, "PL", "cztery")]


def _entries(spark, text):
    """Code and text of each entry of one page, which the document's last three pages follow."""
    pages = [(7, 0, text), (7, 1, "DE skipped\n1"), (7, 2, "DE skipped\n2"), (7, 3, "DE skipped\n3")]
    df = spark.createDataFrame(pages, "doc_id long, page_no int, text string")
    return [(r["code"], r["translation"]) for r in glossary.extract_glossary(df).orderBy("entry_no").collect()]


@pytest.mark.parametrize("text, expected", [
    ("DE eins\n  zwei\n\tdrei\nSV ett\n4", [("DE", "eins zwei drei"), ("SV", "ett")]),
    ("DE\teins\nFR un\n4", [("FR", "un")]),
    ("lost line\nstill lost\nPL raz\n4", [("PL", "raz")]),
    ("de klein\nPL raz\nde klein\n4", [("PL", "raz de klein")]),
    ("PL raz", []),
    ("", []),
    (None, []),
], ids=["wrapped lines", "tab after a code", "text before the first entry", "lower-case code", "last line only", "empty", "null"])
def test_entries_of_a_page(spark, text, expected):
    assert _entries(spark, text) == expected


def test_repeated_page_is_read_once(spark):
    pages = [(1, 0, "DE eins\n9"), (1, 0, "DE eins\n9"), (1, 3, "x")]
    df = spark.createDataFrame(pages, "doc_id long, page_no int, text string")
    assert [tuple(r) for r in glossary.extract_glossary(df).collect()] == [(1, 0, 1, "DE", "eins")]


def test_odd_line_breaks(spark):
    pages = [(1, 0, "DE a\r\n b\r\nFR c\r\n9\r\n"), (1, 1, "x"), (1, 2, "x"), (1, 3, "x"),
             (2, 0, None), (2, 1, "x"), (2, 2, "x"), (2, 3, "y"), (2, 4, "z")]
    df = spark.createDataFrame(pages, "doc_id long, page_no int, text string")
    got = sorted(tuple(r) for r in glossary.extract_glossary(df).collect())
    assert got == [(1, 0, 1, "DE", "a b"), (1, 0, 2, "FR", "c")]


def test_lexicon_csv_header(spark, scratch_dir):
    path = os.path.join(scratch_dir, "glossary")
    glossary.write_glossary_lexicon(glossary.extract_glossary_job(spark, tables_dir("sf0.01")), path)
    part = [f for f in os.listdir(path) if f.endswith(".csv")][0]
    with open(os.path.join(path, part), encoding="utf-8") as fh:
        assert fh.readline().strip() == "Country Code,Translation"


def test_diff_flags(spark):
    rows = glossary.glossary_lexicon_diff_job(spark, tables_dir("sf0.01")).collect()
    assert all(r["in_glossary"] or r["in_lexicon"] for r in rows)
    assert len({(r["language"], r["term"]) for r in rows}) == len(rows)
