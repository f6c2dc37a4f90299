"""Toxic documents, learned from document labels by multiple-instance learning.

A sentence gets the chance ``p`` of being toxic from a linear score of its words and word beginnings.  A
document is toxic if any sentence is: its chance is the noisy-or ``1 - product(1 - p)``.  Only
documents carry labels; fitting the noisy-or to them teaches the sentence scores, which then point at
the offending sentences.

Every sentence has a small chance even if its words say nothing, which would make any long text toxic.  So
sentences without learned features are left out of the fit, and a sentence adds to a document's score
only what its words add to that chance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsarc.llm.staging import staged
from newsarc.llm.words import labelled_sample

SENTENCE = re.compile(r"[^.!?\n]+")
LETTERS = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that are features beside the whole word.
BEGINNINGS = range(3, 10)
#: Labelled documents of each class that the model is fitted on, at most.
PER_CLASS = 4000
#: Documents with at least this chance count as toxic, sentences with at least this chance as offending.
TOXIC = 0.3


def word_features(word: str) -> list[str]:
    """The word itself (marked by a full stop) and its beginnings."""
    return [word + ".", *(word[:n] for n in BEGINNINGS if n < len(word) + 1)]


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def word_weights(self) -> dict[str, float]:
        """A cache of word weights, to be kept while many texts are scored."""
        weights = self.weights

        class Cache(dict):
            def __missing__(self, word: str) -> float:
                if len(self) > 100_000:
                    self.clear()
                value = self[word] = sum(weights.get(f, 0.0) for f in word_features(word))
                return value

        return Cache()

    def sentences(self, text: str | None, weight_of: dict[str, float]) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's chance, and start, end and chance of each offending sentence."""
        total, offending, base = 0.0, [], float(np.logaddexp(0, self.bias))
        for sentence in SENTENCE.finditer(text or ""):
            score = sum(map(weight_of.__getitem__, LETTERS.findall(sentence[0].lower())))
            if score <= 0:
                # A model without features says the same of every sentence.
                total += 0.0 if self.weights else base
                continue
            doubt = float(np.logaddexp(0, self.bias + score))
            total += doubt - base
            if 1 - np.exp(-doubt) >= TOXIC:
                offending.append((sentence.start(), sentence.end(), float(1 - np.exp(-doubt))))
        return float(1 - np.exp(-total)), offending


def sentence_words(text: str) -> list[list[str]]:
    return [LETTERS.findall(sentence.lower()) for sentence in SENTENCE.findall(text)]


def feature_counts(sample: DataFrame) -> DataFrame:
    """(feature, clean, toxic): how many documents of each class hold each feature; counted by batch, then over all."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: dict[str, list[int]] = {}
            for text, label in zip(batch["text"], batch["label"]):
                for feature in {f for words in sentence_words(text) for w in words for f in word_features(w)}:
                    counts.setdefault(feature, [0, 0])[label] += 1
            yield pd.DataFrame([(f, *n) for f, n in counts.items()], columns=["feature", "clean", "toxic"])

    found = sample.select("text", "label").mapInPandas(counted, "feature string, clean long, toxic long")
    return found.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def telling_features(counts: DataFrame, n_clean: int, n_toxic: int) -> list[str]:
    """Features in five documents or more whose shares of toxic and of clean documents differ by more than three standard errors."""
    total, sizes = F.col("clean") + F.col("toxic"), n_clean + n_toxic
    error = F.sqrt(total / sizes * (1 - total / sizes) * (1 / n_clean + 1 / n_toxic)) + 1e-9
    telling = F.abs(F.col("toxic") / n_toxic - F.col("clean") / n_clean) / error > 3
    return sorted(row["feature"] for row in counts.where((total >= 5) & telling).select("feature").collect())


def sentence_features(sample: DataFrame, number: dict[str, int]) -> DataFrame:
    """(doc_id, label, features, sizes): the known features of each text's sentences, and how many each sentence has.

    Sentences without any are left out.
    """

    def listed(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            used = [[number[f] for w in words for f in word_features(w) if f in number] for words in sentence_words(text)]
            rows.append(([f for sentence in used for f in sentence], [len(sentence) for sentence in used if sentence]))
        return pd.DataFrame(rows, columns=["features", "sizes"])

    found = F.pandas_udf(listed, "features array<int>, sizes array<int>")(F.col("text"))
    return sample.select("doc_id", "label", found.alias("found")).select("doc_id", "label", "found.*")


def fit_noisy_or(
    names: list[str], documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rounds: int = 300, decay: float = 2e-4, rate: float = 0.05
) -> ToxicityModel:
    """Fit sentence weights to document labels by gradient descent on the likelihood of the noisy-or.

    Each document is given by the features of its sentences (positions in ``names``) and how many each sentence has.
    """
    number = {name: i for i, name in enumerate(names)}
    sizes = np.concatenate([sizes for _, sizes in documents]).astype(np.int64)
    feature_of = np.concatenate([features for features, _ in documents]).astype(np.int64)
    sentence_of = np.repeat(np.arange(len(sizes)), sizes)
    document_of = np.repeat(np.arange(len(documents)), [len(sizes) for _, sizes in documents])

    parameters = np.zeros(len(number) + 1)
    parameters[-1] = -5.0
    mean, spread = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, rounds + 1):
        scores = parameters[-1] + np.bincount(sentence_of, parameters[feature_of], len(document_of))
        total = np.bincount(document_of, np.logaddexp(0, scores), len(documents)) + 1e-9
        pull = np.where(labels == 1, -1 / np.expm1(np.minimum(total, 50)), 1.0) / len(documents)
        of_sentence = pull[document_of] / (1 + np.exp(-scores))
        slope = np.append(np.bincount(feature_of, of_sentence[sentence_of], len(number)), of_sentence.sum())
        slope[:-1] += decay * parameters[:-1]
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        parameters -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel({f: float(parameters[i]) for f, i in number.items()}, float(parameters[-1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, allowed: Column | None = None, per_class: int = PER_CLASS) -> ToxicityModel:
    """Fit the model on at most ``per_class`` labelled documents of each class among the ``allowed`` labels.

    The texts of the sample stay in Spark; only what tells toxic from clean documents reaches the driver.
    """
    chosen = labelled_sample(labels, F.lit(True) if allowed is None else allowed, per_class, "toxic")
    sample = staged(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null"), "toxicity-sample")
    sizes = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel({}, 0.0 if sizes.get(1) else -20.0)
    names = telling_features(feature_counts(sample), sizes[0], sizes[1])
    if not names:
        return ToxicityModel({}, -20.0)
    rows = sentence_features(sample, {name: i for i, name in enumerate(names)}).toPandas().sort_values("doc_id")
    return fit_noisy_or(names, list(zip(rows["features"], rows["sizes"])), rows["label"].to_numpy(np.int64))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Struct of the text's score (0 to 1) and its offending sentences (start, end, score; code points).

    A null, empty or sentence-free text scores 0 and has no sentences.
    """

    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weight_of = model.word_weights()
        for texts in batches:
            yield pd.DataFrame([model.sentences(text, weight_of) for text in texts], columns=["score", "sentences"])

    return F.pandas_udf(scored, "score double, sentences array<struct<start:int,end:int,score:double>>")(text)


def drop_toxic(docs: DataFrame, labels: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """The rows of ``docs`` that are not toxic, by a model fitted to ``labels`` and the texts of ``labelled`` (``docs`` itself if not given)."""
    model = fit_toxicity(docs if labelled is None else labelled, labels)
    return docs.where(toxicity(F.col("text"), model)["score"] < TOXIC)


def toxicity_report(spark, tables_dir: str) -> DataFrame:
    """Toxicity of ``documents``; a quarter of the documents is held out from learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), ~held_out)
    found = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= TOXIC).cast("int").alias("predicted"), "found.sentences"
    )
