"""Spellings of authors, on made-up bylines whose authors are known."""

import datetime as dt
import random
from itertools import combinations

from newsarc.plans.identities import author_identities


def test_spellings_are_grouped_by_author(spark):
    random.seed(12)
    syllables = ["ba", "der", "fin", "gol", "hum", "jar", "kel", "lom", "mir", "nov", "pet", "quin", "ros", "sel", "tur", "vik"]
    word = lambda: "".join(random.choices(syllables, k=3))
    rows, author_of = [], {}

    def write(author, name, site, language, articles):
        author_of[name] = author
        for _ in range(articles):
            rows.append((len(rows), f"{site}.example", None, language, name.title(), dt.datetime(2020 + author % 3, 5, 1)))

    for author in range(60):
        first, last, site, language = word(), word(), f"site{author % 40}", ["en", "de", "fr", "es"][author % 4]
        write(author, f"{first} {last}", site, language, 6)
        wrong = random.randrange(len(last))
        write(author, f"{first} {last[:wrong] + last[wrong + 1 :]}", site, language, 2)
        write(author, f"{first} {random.choice('abc')}. {last}", site, language, 2)
        write(author, f"{first[0]}. {last}", site, language, 1)
        # Somebody else with nearly the same name, on another site, in another language and year.
        write(1000 + author + 1, f"{first} {last}s", f"other{author % 37}", ["it", "pl", "nl"][author % 3], 4)
    articles = spark.createDataFrame(rows, "article_id long, publisher string, requested_url string, language string, author string, crawl_ts timestamp")
    found = {r["name"]: (r["author"], r["articles"]) for r in author_identities(articles).collect()}
    assert found.keys() == author_of.keys() and sum(n for _, n in found.values()) == len(rows)
    together = {pair for pair in combinations(sorted(found), 2) if found[pair[0]][0] == found[pair[1]][0]}
    wanted = {pair for pair in combinations(sorted(found), 2) if author_of[pair[0]] == author_of[pair[1]]}
    precision, recall = len(together & wanted) / len(together), len(together & wanted) / len(wanted)
    assert precision > 0.95 and recall > 0.9, (precision, recall)


def test_an_initial_does_not_join_two_authors(spark):
    rows = [(i, "a.example", None, "en", name, dt.datetime(2020, 1, 1)) for i, name in enumerate(["Ann Lee", "Alan Lee", "A. Lee", "Kim", None, ""] * 2)]
    articles = spark.createDataFrame(rows, "article_id long, publisher string, requested_url string, language string, author string, crawl_ts timestamp")
    found = {r["name"]: r["author"] for r in author_identities(articles).collect()}
    assert found["ann lee"] == "ann lee" and found["alan lee"] == "alan lee" and found["kim"] == "kim" and len(found) == 4
    assert author_identities(articles.limit(0)).count() == 0
