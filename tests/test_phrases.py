"""Phrases in texts and names one letter apart, against comparing everything with everything."""

import random
import re

from pyspark.sql import functions as F

from newsarc.operators.edits import one_edit_apart
from newsarc.operators.phrases import phrase_mentions
from newsarc.plans import gender, glossary


def test_names_one_letter_apart_equal_brute_force(spark):
    random.seed(8)
    names = lambda: sorted({"".join(random.choices("abé", k=random.randint(1, 5))) for _ in range(120)})
    left, right = names(), names()

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    found = one_edit_apart(spark.createDataFrame([(n,) for n in [*left, "", None]], "a string"),
                           spark.createDataFrame([(n,) for n in [*right, "", None]], "b string"), "a", "b")
    assert sorted(map(tuple, found.collect())) == [(a, b) for a in left for b in right if near(a, b)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_close_lexicon_names(spark):
    articles = spark.createDataFrame([(1, "Jon Doe"), (1, "Jon Doe"), (2, "JON X"), (3, "Anna B"), (4, None), (5, " x"), (6, "Nana C")], "article_id long, author string")
    names = spark.createDataFrame([("John", "M"), ("john ", "M"), ("JOHN", "F"), ("joan", None), ("Anna", "F"), ("", "F"), ("Naan", "F")], "name string, gender string")
    found = sorted(map(tuple, gender.close_lexicon_names(articles, names).collect()))
    assert found == [("jon", "joan", None, 2), ("jon", "john", "M", 2)]


def test_many_phrases_need_no_long_pattern(spark):
    phrases = spark.range(100_000).select(F.lit("en").alias("language"), F.concat(F.lit("word"), "id", F.lit(" two")).alias("phrase"))
    articles = spark.createDataFrame([(1, "en", "Word7, two; word99999 TWO word5 three"), (2, "de", "word7 two"), (3, "en", None)], "article_id long, language string, plain_text string")
    assert sorted(map(tuple, phrase_mentions(articles, phrases).collect())) == [("en", "word7 two", 1), ("en", "word99999 two", 1)]


def test_glossary_topic_search_equals_brute_force(spark):
    words = lambda text: [w.lower() for w in re.findall(r"[^\W_]+", text or "")]
    pages = spark.createDataFrame([(1, 0, "Title\nDE Klima-Wandel\nDE klima wandel\nFR eau  douce\nFR !!\nSV is\n1"), (1, 1, "x\n"), (1, 2, "y\n"), (1, 3, "z\n")],
                                  "doc_id long, page_no int, text string")
    texts = [("de", "Der KLIMA,\nWandel kommt", 2016), ("de", "Klimawandel", 2017), ("de", "Klima (Wandel) Klima Wandel", 2019), ("fr", "eau très douce", 2016), ("fr", None, 2016),
             ("sv", "islam", 2016), ("DE", "klima wandel", 2015), (None, "is", 2015)]
    articles = spark.createDataFrame([(i, year, lang, text) for i, (lang, text, year) in enumerate(texts)] * 2, "article_id long, archive_year int, language string, plain_text string")
    wanted = []
    for language, term, entries in (("de", "klima wandel", 2), ("fr", "eau douce", 1), ("sv", "is", 1)):
        years = [year for lang, text, year in texts if lang == language and f" {term} " in f" {' '.join(words(text))} "]
        wanted.append((language, term, entries, len(years), min(years, default=None), max(years, default=None)))
    assert sorted(map(tuple, glossary.glossary_topic_search(pages, articles).collect())) == wanted
