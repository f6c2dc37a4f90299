"""Ranked search against scoring every document for every item in plain Python."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from newsarc.llm import lexical_search
from newsarc.llm.lexical_search import search, search_report, search_words
from tests.conftest import tables_dir

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(docs, items, k=20):
    counts = {doc: Counter(_words(text)) for doc, text in docs if _words(text)}
    n_docs, n_words = len(counts), sum(c.total() for c in counts.values())
    held = Counter(word for c in counts.values() for word in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, c in counts.items():
            m = 100 - 25 + 25 * c.total() * n_docs // n_words
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m)) for w in _words(text) if w in c), doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return sorted(rows)


def test_words():
    texts = ["It's 3.5 Ünï—ÀB\x00c_d", None, "", "ÉA éa"]
    assert [[w.decode() for w in search_words(text)] for text in texts] == [_words(text) for text in texts]


def test_whole_tables_equal_plain_scores(spark):
    folder = tables_dir("sf0.01")
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    wanted = _plain([tuple(r) for r in docs.select("doc_id", "text").collect()], [tuple(r) for r in items.select("item_id", "text").collect()])
    assert sorted(tuple(row) for row in search_report(spark, folder).collect()) == wanted


@pytest.mark.parametrize("block_chars, cells", [(100_000, 4_000_000), (300, 2000)])
def test_many_ties_and_small_blocks(spark, monkeypatch, block_chars, cells):
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", block_chars)
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    random.seed(6)
    text = lambda words: " ".join(f"w{int(random.expovariate(0.05))}" for _ in range(words))
    docs = [(i, text(random.choice([1, 5, 40]))) for i in range(500)] + [(i, "w1 w2 w2") for i in range(500, 900)] + [(900, None), (901, "")]
    random.shuffle(docs)
    items = [(i, text(random.choice([1, 3, 20]))) for i in range(60)] + [(60, "w2 w2 W1"), (61, None), (62, "nowhere")]
    frames = spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id long, text string")
    assert sorted(tuple(row) for row in search(*frames, k=7).collect()) == _plain(docs, items, 7)


def test_batches_of_pairs_are_skipped():
    """Documents of another topic are never scored."""
    weights, gains = np.zeros((64, 20)), np.zeros((640, 20))
    weights[:, :10], gains[:64, :10], gains[64:, 10:] = 5, 7, 7
    best, scored = lexical_search.BestDocuments(weights, 3), []
    best._score = lambda items, batch, *_: scored.append(len(items) * len(batch))
    best.add(list(range(640)), gains)
    assert sum(scored) <= 64 * 128


def test_odd_documents(spark, odd_docs):
    items = spark.createDataFrame([(1, "one", 0), (1, "one", 0), (2, "Word5 word7", 0)], "item_id long, text string, rank int")
    found = {(r["item_id"], r["rank"]): r["doc_id"] for r in search(odd_docs, items).collect()}
    assert found == {(1, 1): 4, (1, 2): 4, (2, 1): 5, (2, 2): 6}
    assert search(odd_docs.limit(0), items).count() == search(odd_docs, items.limit(0)).count() == 0
