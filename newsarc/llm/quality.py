"""Quality of documents: fixed rules, and an isolation forest over the rules' statistics.

The forest splits a sample of documents at random values of random statistics; an unusual document
is alone after few splits.  How short an average path counts as unusual is set on labelled
documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsarc.llm.words import hash_words, labelled_sample, run_hashes, split_words

SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
#: Words of a window that counts as repeated.
WINDOW = 3
LEAST_WORDS, MOST_REPEATED = 50, 0.5

TREES, TREE_ROWS = 200, 256
#: Labelled documents that the forest and its threshold are fitted on, at most, by label.
PER_CLASS = 5000
#: Share of the labelled good documents that the threshold must keep.
KEEP_GOOD = 0.995

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
EXTRA = ["n_capitals"]
#: Bad documents in the forest's sample, as a share of the good ones: rare enough to stand alone.
BAD_SHARE = 0.02


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts named in COUNTS and EXTRA for one whole text."""
    data = (text or "").encode("utf-8", "replace")
    words = split_words(text)
    lines = [line for line in data.split(b"\n") if line.translate(None, SPACES)]
    repeated = 0
    if len(words) >= WINDOW:
        runs = run_hashes(hash_words(words), WINDOW)
        _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
        often = times[which] > 1
        covered = np.zeros(len(words), bool)
        for i in range(WINDOW):
            covered[i : i + len(runs)] |= often
        repeated = int(covered.sum())
    without = lambda characters: len(data) - len(data.translate(None, characters))
    return (
        len(words),
        len(text or "") - without(SPACES),
        without(SYMBOLS),
        len(lines) - len(set(lines)),
        repeated,
        without(bytes(range(65, 91))),
    )


def statistics(counts: pd.DataFrame) -> np.ndarray:
    """Rule statistics that do not grow with the text: symbols a word, letters a word, share of capitals.

    Repeated lines and words are left to the fixed rules, as many good documents have some.
    """
    words = np.maximum(counts["n_words"], 1)
    return np.column_stack([
        np.minimum(counts["n_symbols"] / words, 3),
        np.minimum(counts["word_chars"] / words, 20),
        counts["n_capitals"] / np.maximum(counts["word_chars"], 1),
    ]).astype(float)


def _usual_path(rows: int) -> float:
    """Mean path length of an unsuccessful search in a random tree of so many rows."""
    return 2 * (math.log(rows - 1) + 0.5772156649) - 2 * (rows - 1) / rows if rows > 2 else float(rows == 2)


@dataclass
class IsolationForest:
    #: For each tree and node: statistic, split value, number of the left child (0 for a leaf), path length.
    feature: np.ndarray
    value: np.ndarray
    child: np.ndarray
    path: np.ndarray
    threshold: float = 1.0

    @classmethod
    def fit(cls, rows: np.ndarray, seed: int = 5) -> IsolationForest:
        random, trees = np.random.default_rng(seed), []
        deepest = math.ceil(math.log2(TREE_ROWS))
        for _ in range(TREES):
            nodes, waiting = [[0, 0.0, 0, 0.0]], [(0, random.permutation(len(rows))[:TREE_ROWS], 0)]
            while waiting:
                at, members, depth = waiting.pop()
                low, high = (rows[members].min(0), rows[members].max(0)) if len(members) else (np.zeros(1), np.zeros(1))
                varied = np.flatnonzero(high > low)
                if depth == deepest or not len(varied):
                    nodes[at][3] = depth + _usual_path(len(members))
                    continue
                feature = int(random.choice(varied))
                value = random.uniform(low[feature], high[feature])
                nodes[at] = [feature, value, len(nodes), 0.0]
                right = rows[members, feature] > value
                waiting += [(len(nodes), members[~right], depth + 1), (len(nodes) + 1, members[right], depth + 1)]
                nodes += [[0, 0.0, 0, 0.0], [0, 0.0, 0, 0.0]]
            trees.append(np.array(nodes))
        most = max(map(len, trees))
        stacked = np.stack([np.pad(tree, ((0, most - len(tree)), (0, 0))) for tree in trees])
        return cls(stacked[:, :, 0].astype(int), stacked[:, :, 1], stacked[:, :, 2].astype(int), stacked[:, :, 3])

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly score of each row, from 0 to 1; 0.5 is usual."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, value, child, path in zip(self.feature, self.value, self.child, self.path):
            at = np.zeros(len(rows), int)
            while (inner := child[at] > 0).any():
                right = rows[every, feature[at]] > value[at]
                at = np.where(inner, child[at] + right, at)
            total += path[at]
        return 2 ** (-total / len(self.feature) / _usual_path(TREE_ROWS))


def counted(text: Column) -> Column:
    def counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(text) for text in texts], columns=COUNTS + EXTRA)

    return F.pandas_udf(counts, ", ".join(f"{name} long" for name in COUNTS + EXTRA))(text)


def base_failed(counts: pd.DataFrame) -> pd.Series:
    return (counts["n_words"] < LEAST_WORDS) | (counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"])


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> IsolationForest:
    """Fit the forest on labelled documents, at most ``per_class`` of each label, that pass the fixed rules.

    The threshold is the lowest that keeps ``KEEP_GOOD`` of the good ones.  Without labelled rows
    nothing counts as unusual.
    """
    sample = labelled_sample(labels, F.lit(True), per_class, "quality")
    found = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "label", counted(F.col("text")).alias("c"))
    rows = found.select("doc_id", "label", "c.*").toPandas().sort_values("doc_id")
    rows = rows[~base_failed(rows)]
    good, bad = (statistics(rows[rows["label"] == label]) for label in (1, 0))
    forest = IsolationForest.fit(np.concatenate([good, bad[: math.ceil(BAD_SHARE * len(good))]]))
    good = forest.anomaly(good)
    forest.threshold = float(np.quantile(good, KEEP_GOOD)) if len(good) else 1.0
    return forest


def quality(text: Column, forest: IsolationForest) -> Column:
    """Struct of the counts, base_failed, anomaly and kept.  A null or empty text has no words and fails."""

    def judged(texts: pd.Series) -> pd.DataFrame:
        counts = pd.DataFrame([text_counts(text) for text in texts], columns=COUNTS + EXTRA)
        failed, anomaly = base_failed(counts), forest.anomaly(statistics(counts))
        return counts[COUNTS].assign(base_failed=failed, kept=~failed & (anomaly <= forest.threshold), anomaly=anomaly)

    kinds = ", ".join(f"{name} long" for name in COUNTS)
    return F.pandas_udf(judged, f"{kinds}, base_failed boolean, kept boolean, anomaly double")(text)


def quality_report(spark, tables_dir: str) -> DataFrame:
    """Rule counts and verdict for every row of ``documents``, calibrated on ``labels``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    forest = fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.select("doc_id", quality(F.col("text"), forest).alias("q")).select("doc_id", "q.*")
