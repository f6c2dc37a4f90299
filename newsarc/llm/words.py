"""Words, word runs and labelled samples that several operators share."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"

_MIX = (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53)


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """The words of a text as UTF-8, letters A-Z in lower case if asked.

    ``bytes.split`` breaks at exactly the six characters above, ``bytes.lower`` changes A-Z only.
    """
    data = (text or "").encode("utf-8", "replace")
    return (data.lower() if lower else data).split()


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their order is as good as random."""
    values = values ^ (values >> np.uint64(33))
    for factor in _MIX:
        values = values * np.uint64(factor)
        values = values ^ (values >> np.uint64(33))
    return values


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive words, in text order."""
    runs = len(words) - length + 1
    total = np.zeros(max(runs, 0), np.uint64)
    for i in range(length):
        total = mixed(total + words[i : i + len(total)])
    return total


def labelled_sample(labels: DataFrame, allowed: Column, per_class: int, label: str) -> DataFrame:
    """Ids and labels of at most ``per_class`` rows of each class, chosen by a hash of the id.

    ``label`` is a 0/1 column; rows without a label or outside ``allowed`` are left out.
    """
    usable = labels.where(allowed & F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    draws = [usable.where(F.col("label") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for y in (0, 1)]
    return draws[0].unionByName(draws[1])
