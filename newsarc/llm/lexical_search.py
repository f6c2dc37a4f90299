"""Best documents for each item of a query set by word matches, as an exact dual-tree search.

A document's score for an item sums, over the item's words, the word's weight times a gain that grows with its
occurrences in the document and falls with the document's length.  So a score is the product of an item's row of weights
and a document's row of gains.

Items and documents are each put in a tree of like rows.  A node holds the largest value of its rows in every column,
so the product of an item node and a document node is at least every score between them.  Where it is below
the weakest k-th best score that the node's items have so far, the whole batch of pairs is skipped; no result is lost.

Items are searched in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsarc.llm.staging import staged

#: Items are searched together until their texts hold about this many characters.
BLOCK_CHARS = 100_000
#: Numbers that a tree of documents holds in its lowest rows, and rows in a lowest node of either tree.
CELLS = 4_000_000
LEAF = 32

#: ASCII letters and digits and all other bytes belong to words; letters A-Z become lower case.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def search_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


class Tree:
    """A binary tree over the rows of a matrix: each node covers rows ``start`` to ``end`` of ``order`` and knows their maxima."""

    def __init__(self, rows: np.ndarray):
        self.rows, self.order = rows, np.arange(len(rows))
        self.root = self._node(0, len(rows))

    def _node(self, start: int, end: int) -> tuple:
        inside = self.order[start:end]
        if end - start <= LEAF:
            return start, end, self.rows[inside].max(axis=0), ()
        # Rows are divided by whether they are more like the first row or like the row least like it.
        one = self.rows[inside] @ self.rows[inside[0]]
        other = self.rows[inside] @ self.rows[inside[one.argmin()]]
        self.order[start:end] = inside[np.argsort(other - one, kind="stable")]
        middle = (start + end) // 2
        parts = self._node(start, middle), self._node(middle, end)
        return start, end, np.maximum(parts[0][2], parts[1][2]), parts


class BestDocuments:
    """The ``k`` best documents that each item has met so far, in order of score and then doc_id."""

    def __init__(self, weights: np.ndarray, k: int):
        self.items, self.k = Tree(weights), k
        self.weakest = np.zeros(len(weights), weights.dtype)
        self.found: list[list[tuple]] = [[] for _ in weights]

    def add(self, doc_ids: list, gains: np.ndarray) -> None:
        """Take in documents, given as rows of gains."""
        docs = Tree(gains)
        waiting = [(self.items.root, docs.root)]
        while waiting:
            items, batch = waiting.pop()
            if items[2] @ batch[2] < max(self.weakest[self.items.order[items[0] : items[1]]].min(), 1):
                continue
            if items[3] and (not batch[3] or items[1] - items[0] >= batch[1] - batch[0]):
                waiting += [(part, batch) for part in items[3]]
            elif batch[3]:
                waiting += [(items, part) for part in batch[3]]
            else:
                self._score(self.items.order[items[0] : items[1]], docs.order[batch[0] : batch[1]], doc_ids, gains)

    def _score(self, items: np.ndarray, batch: np.ndarray, doc_ids: list, gains: np.ndarray) -> None:
        scores = self.items.rows[items] @ gains[batch].T
        better = (scores >= self.weakest[items][:, None]) & (scores > 0)
        for at in np.flatnonzero(better.any(axis=1)).tolist():
            new = [(-int(scores[at, i]), doc_ids[batch[i]]) for i in np.flatnonzero(better[at]).tolist()]
            best = self.found[items[at]] = sorted(self.found[items[at]] + new, key=_rank)[: self.k]
            if len(best) == self.k:
                self.weakest[items[at]] = -best[-1][0]


def _rank(scored: tuple) -> tuple:
    """Highest score first (kept as its negative), then the smallest doc_id, null last."""
    return scored[0], scored[1] is None, scored[1]


def word_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n (all words), and for each word of the vocabulary in the text its number (``words``) and occurrences (``times``)."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = Counter(search_words(text))
                known = [(vocabulary[word], times) for word, times in words.items() if word in vocabulary]
                rows.append((words.total(), [word for word, _ in known], [times for _, times in known]))
            yield pd.DataFrame(rows, columns=["n", "words", "times"]).assign(doc_id=batch["doc_id"].array)

    schema = T.StructType([*T._parse_datatype_string("n long, words array<int>, times array<int>").fields, docs.schema["doc_id"]])
    return docs.select("doc_id", "text").mapInPandas(counted, schema)


def best_of_block(docs: DataFrame, items: list[tuple[object, list[bytes]]], k: int) -> DataFrame:
    """(item, doc_id, score): for each item, given by position, the best documents of every task."""
    vocabulary = {word: i for i, word in enumerate(sorted({word for _, words in items for word in words}))}
    counts = staged(word_counts(docs, vocabulary), "search-words")
    n_docs, n_words = counts.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    held = counts.select(F.explode("words").alias("word")).groupBy("word").count()
    for word, holding in held.collect():  # one row per word of the block's items
        weights[word] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))

    # Scores are whole numbers, which 64-bit floats hold up to 2^53; no gain reaches 1,000,000.
    largest = max((sum(int(weights[vocabulary[word]]) for word in words) for _, words in items), default=0) * 1_000_000
    number = np.float64 if largest < 1 << 53 else np.int64
    numbered = [[vocabulary[word] for word in words] for _, words in items]

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted = np.stack([np.bincount(words, minlength=len(weights)) * weights for words in numbered]).astype(number)
        best, size = BestDocuments(wanted, k), max(LEAF, CELLS // len(weights))
        for batch in batches:
            for start in range(0, len(batch), size):
                some = batch.iloc[start : start + size]
                held = some["words"].str.len().to_numpy(np.int64)
                row = np.repeat(np.arange(len(some)), held)
                times, word = (np.concatenate(some[name].to_list()).astype(np.int64) for name in ("times", "words"))
                length = 75 + 25 * some["n"].to_numpy(np.int64) * n_docs // n_words
                gains = np.zeros((len(some), len(weights)), number)
                gains[row, word] = 1_000_000_000 * times // (1000 * times + 12 * length[row])
                best.add(some["doc_id"].to_list(), gains)
        rows = [(item, doc_id, -score) for item, found in enumerate(best.found) for score, doc_id in found]
        yield pd.DataFrame(rows, columns=["item", "doc_id", "score"]).astype({"item": "int32", "score": "int64"})

    schema = T.StructType([T.StructField("item", T.IntegerType()), docs.schema["doc_id"], T.StructField("score", T.LongType())])
    return counts.where(F.size("words") > 0).select("doc_id", "n", "words", "times").mapInPandas(searched, schema)


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that match each item best: item_id, rank (from 1), doc_id, score.

    Words are runs of ASCII letters and digits and of all other non-ASCII characters; only A-Z lose their case.  Equal
    scores are ranked by doc_id, null last.  Documents without a word of the item are never listed; null texts have
    no words.  Rows that repeat an item_id add their words to the item, repeated texts once.  Every row of ``docs``
    is a document of its own.
    """
    texts = items.select("item_id", "text").where("text is not null").distinct()
    chars = texts.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = chars // BLOCK_CHARS + 1
    by_item = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    results = [docs.sparkSession.createDataFrame([], T.StructType([items.schema["item_id"], *_result(docs)]))]
    for block in range(blocks):
        words: dict = {}
        for item_id, text in texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():  # about BLOCK_CHARS characters
            words.setdefault(item_id, []).extend(search_words(text))
        listed = [(item_id, found) for item_id, found in words.items() if found]
        if not listed:
            continue
        best = best_of_block(docs, listed, k).withColumn("rank", F.row_number().over(by_item)).where(F.col("rank") <= k)
        names = docs.sparkSession.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(listed)],
                                                  T.StructType([T.StructField("item", T.IntegerType()), items.schema["item_id"]]))
        results.append(best.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    whole = results[0]
    for part in results[1:]:
        whole = whole.unionByName(part)
    return whole


def _result(docs: DataFrame) -> list[T.StructField]:
    return [T.StructField("rank", T.IntegerType()), docs.schema["doc_id"], T.StructField("score", T.LongType())]


def search_report(spark, tables_dir: str) -> DataFrame:
    """The 20 documents of ``documents`` that match each ``benchmark`` item best."""
    return search(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
