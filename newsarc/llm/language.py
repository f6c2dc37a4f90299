"""Language of a text by a string kernel.

Two texts are as alike as the character n-grams of one to four characters that occur in both
(presence, not counts: the blended-spectrum kernel), normalised by the sizes of their n-gram sets.  A bounded
sample of landmark texts gives each text a vector of kernel values (Nyström), and kernel ridge
regression separates each language from the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: N-grams are told apart by a hash of this many bits.
BITS = 15
LONGEST = 4
#: Texts per language that the model is fitted on, and landmarks per language among them, at most.
PER_LANGUAGE, LANDMARKS = 400, 60
RIDGE = 0.1
#: Texts whose n-gram sets are multiplied at once.
BATCH = 64


def presence(text: str | None) -> np.ndarray:
    """Which n-gram hashes occur in the whole text, letter case ignored."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4").astype(np.uint32)
    present = np.zeros(1 << BITS, bool)
    rolled = np.zeros(len(codes), np.uint32)
    for n in range(1, min(LONGEST, len(codes)) + 1):
        rolled = rolled[: len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1 :] + np.uint32(1)
        present[(rolled * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)] = True
    return present


@dataclass
class LanguageModel:
    languages: list[str]
    #: One column per language: the landmarks' n-gram sets weighted by the regression.
    columns: np.ndarray

    def scores(self, sets: np.ndarray) -> np.ndarray:
        """Regression value of each language for each n-gram set."""
        sizes = np.sqrt(np.maximum(sets.sum(axis=1, dtype=np.float32), 1))[:, None]
        return sets.astype(np.float32) @ self.columns / sizes


def fit_kernel(sets: np.ndarray, languages: list[str]) -> LanguageModel:
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32))
    chosen = np.array(languages)
    landmarks = np.concatenate([np.flatnonzero(chosen == name)[:LANDMARKS] for name in names])
    scaled = sets.astype(np.float32)
    scaled /= np.sqrt(np.maximum(scaled.sum(1), 1))[:, None]
    marks = scaled[landmarks]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    kept = values > 1e-6 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])
    features = (scaled @ marks.T) @ root
    wanted = np.where(chosen[:, None] == np.array(names)[None, :], 1.0, -1.0)
    # Languages weigh the same however many texts the sample holds.
    weight = 1 / np.array([np.count_nonzero(chosen == x) for x in languages], float)[:, None]
    solved = np.linalg.solve(features.T @ (features * weight) + RIDGE / len(landmarks) * np.eye(kept.sum()), features.T @ (wanted * weight))
    return LanguageModel(names, (marks.T @ (root @ solved)).astype(np.float32))


def fit_language(docs: DataFrame, allowed: Column) -> LanguageModel:
    """Fit the model on at most ``PER_LANGUAGE`` of the ``allowed`` documents of each language."""
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    labelled = docs.where(allowed & F.col("lang").isNotNull()).select("doc_id", "lang")
    sample = labelled.withColumn("drawn", F.row_number().over(drawn)).where(F.col("drawn") <= PER_LANGUAGE).drop("drawn")

    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([np.packbits(presence(text)).tobytes() for text in texts])

    texts = docs.select("doc_id", "text").where(allowed & F.col("text").rlike(r"\p{L}"))
    bits = F.pandas_udf(packed, "binary")(F.col("text"))
    # The sample holds at most PER_LANGUAGE ids for each of the few languages, so texts stay where they are read.
    rows = texts.join(F.broadcast(sample), "doc_id").select("doc_id", "lang", bits.alias("bits")).toPandas().sort_values("doc_id")
    sets = np.frombuffer(b"".join(rows["bits"]), np.uint8).reshape(-1, (1 << BITS) // 8)
    return fit_kernel(np.unpackbits(sets, axis=1), rows["lang"].tolist())


def language(text: Column, model: LanguageModel) -> Column:
    """Struct of lang_pred and score (0 to 1).  A text without a letter, or null, is ``und`` with score 0."""

    def predicted(texts: pd.Series) -> pd.DataFrame:
        rows: list[tuple[str, float]] = []
        for start in range(0, len(texts), BATCH):
            part = texts.iloc[start : start + BATCH]
            values = model.scores(np.stack([presence(text) for text in part]))
            for text, value in zip(part, values):
                if not len(value) or not text or not any(map(str.isalpha, text)):
                    rows.append(("und", 0.0))
                else:
                    rows.append((model.languages[int(value.argmax())], float(np.clip((value.max() + 1) / 2, 0, 1))))
        return pd.DataFrame(rows, columns=["lang_pred", "score"])

    return F.pandas_udf(predicted, "lang_pred string, score double")(text)


def language_report(spark, tables_dir: str) -> DataFrame:
    """Predicted language of ``documents``; a third of the documents is held out from learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = language(F.col("text"), fit_language(docs, ~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")
