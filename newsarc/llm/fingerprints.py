"""Fingerprints of documents from content-defined chunks.

A gear hash rolls over the UTF-8 bytes of a text; a chunk ends where the hash matches a bit
pattern, so boundaries follow the content and an insertion moves only the chunks around it.
Chunk sizes are normalised: before the usual size a longer pattern must match, after it a
shorter one.  The fingerprint is the set of chunk digests with their lengths.
"""

from __future__ import annotations

import base64
from bisect import bisect_left

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes: no chunk ends before LEAST, chunks end rarely before USUAL and often after it, all end at MOST.
LEAST, USUAL, MOST = 16, 40, 160
#: Bits that must be zero at a boundary before and after the usual size.
STRICT_BITS, LOOSE_BITS = 6, 4
#: The hash of a position depends on this many bytes.
REACH = 32
#: Low bits of a digest that hold the chunk's length.
LENGTH_BITS = 8

#: One random 32-bit number for each byte value.
GEAR = np.random.default_rng(20).integers(0, 1 << 32, 256, dtype=np.uint32)


def gear_hashes(data: bytes) -> np.ndarray:
    """The gear hash after each byte: every byte's number, shifted by its distance, summed over the reach."""
    rolled = GEAR[np.frombuffer(data, np.uint8)]
    width = 1
    while width < REACH:
        further = rolled.copy()
        further[width:] += rolled[:-width] << np.uint32(width)
        rolled, width = further, width * 2
    return rolled


def chunk_ends(data: bytes) -> list[int]:
    rolled = gear_hashes(data)
    loose = np.flatnonzero(rolled >> np.uint32(32 - LOOSE_BITS) == 0)
    strict = loose[rolled[loose] >> np.uint32(32 - STRICT_BITS) == 0]
    loose, strict = (loose + 1).tolist(), (strict + 1).tolist()
    ends, start, size = [], 0, len(data)
    while size - start > LEAST:
        at = bisect_left(strict, start + LEAST)
        end = strict[at] if at < len(strict) else size
        if end > start + USUAL:
            at = bisect_left(loose, start + USUAL)
            end = min(loose[at] if at < len(loose) else size, start + MOST, size)
        ends.append(end)
        start = end
    if start < size:
        ends.append(size)
    return ends


def fingerprint(text: str | None) -> np.ndarray:
    """Sorted distinct chunk digests; the low bits of each hold the chunk's length.  An empty text has none."""
    data = (text or "").encode("utf-8", "replace")
    starts = [0, *(ends := chunk_ends(data))]
    digests = np.fromiter((xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(starts, ends)), np.uint64, len(ends))
    lengths = np.diff(np.array(starts)).astype(np.uint64)
    return np.unique(digests >> np.uint64(LENGTH_BITS) << np.uint64(LENGTH_BITS) | lengths)


def encoded(marks: np.ndarray) -> str:
    return base64.b64encode(marks.astype("<u8").tobytes()).decode()


def decoded(written: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(written), "<u8")


def _weight(marks: np.ndarray) -> int:
    return int((marks & np.uint64((1 << LENGTH_BITS) - 1)).sum())


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Share of the smaller document's chunk length that the other one contains (0 to 1).

    Two empty documents are alike (1.0); an empty and a non-empty one are not (0.0).
    """
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    return _weight(np.intersect1d(one, other, assume_unique=True)) / min(_weight(one), _weight(other))


def fingerprints(text: Column) -> Column:
    """The text's fingerprint as a string.  A null or empty text has an empty one."""

    def marked(texts: pd.Series) -> pd.Series:
        return pd.Series([encoded(fingerprint(text)) for text in texts], dtype=object)

    return F.pandas_udf(marked, "string")(text)


def containment(one: Column, other: Column) -> Column:
    """How much of the smaller of two fingerprinted texts the other one contains, from 0 to 1."""

    def compared(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([likeness(decoded(x), decoded(y)) for x, y in zip(a, b)], dtype=float)

    return F.pandas_udf(compared, "double")(one, other)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_chars (code points) and fingerprint.  A null text counts as empty."""
    return docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"), fingerprints(F.col("text")).alias("fingerprint"))


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprints of texts, of their edited versions and of their successors, and how alike they are.

    ``versions`` has doc_id, text, edited and following; null texts count as empty.  Returned are doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next.
    """
    columns = "fingerprint string, edited_fingerprint string, near_edited double, near_next double"

    def compared(texts: pd.Series, edited: pd.Series, following: pd.Series) -> pd.DataFrame:
        rows = []
        for text, version, successor in zip(texts, edited, following):
            own, other = fingerprint(text), fingerprint(version)
            rows.append((encoded(own), encoded(other), likeness(own, other), likeness(own, fingerprint(successor))))
        return pd.DataFrame(rows, columns=["fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    # One function does it all, as each further one that reads its results keeps a Python process and the rows' texts in memory.
    marked = versions.select(
        "doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"), F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"),
        F.pandas_udf(compared, columns)("text", "edited", "following").alias("found"))
    return marked.select("doc_id", "n_chars", "edited_sha256", "found.*")
