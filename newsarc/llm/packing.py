"""Pack token ids of documents into training sequences of one length, with hardly any padding.

A document's ids are cut into whole sequences and a rest.  How many rests there are of each length is a
histogram of bounded size; every combination of up to three lengths that fills a sequence exactly is
enumerated, and non-negative least squares finds how often to repeat each so that the histogram is used
up.  Repeat counts are rounded down.  Rests that no combination takes are laid end to end and cut where a
sequence is full, so only the very last sequence can need padding.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsarc.llm.staging import staged

WINDOW = 1024
END_OF_TEXT = 0
ROUNDS = 400
#: How a text is split before byte pairs are merged, and the token that a text may name.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
#: Runs of white space so long that the pattern can match them at the end of a text only.
LONG_SPACE = re.compile(r"[ \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
SPECIAL = "<|endoftext|>"
PIECE = "start long, length long, doc_tokens long, ids binary"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary: printable bytes for themselves, the others from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}


def load_encoding(vocabulary_file: str):
    """The byte-level BPE encoding of a tokenizer's JSON file, whose ids follow the order in which tokens are merged."""
    import tiktoken

    with open(vocabulary_file, encoding="utf-8") as described:
        vocabulary = json.load(described)["model"]["vocab"]
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token != SPECIAL}
    return tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


def token_ids(text: str | None, encoding, named: bool = True) -> np.ndarray:
    """The ids of a whole text.  It is cut before the last character of long runs of white space, where a token begins anyway.

    ``named`` says whether the name of a special token in the text stands for that token.
    """
    text = text or ""
    allowed = {SPECIAL} if named else set()
    cuts = [0, *(m.end() - 1 for m in LONG_SPACE.finditer(text) if m.end() < len(text)), len(text)]
    return np.concatenate([encoding.encode_to_numpy(text[a:b], allowed_special=allowed, disallowed_special=()) for a, b in zip(cuts, cuts[1:])])


def tokenized(docs: DataFrame, vocabulary_file: str, window: int = WINDOW) -> DataFrame:
    """Pieces of at most ``window`` ids of each document: doc_id, start, length, doc_tokens, ids (32-bit, little-endian).

    Documents end with id 0.
    """

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(vocabulary_file)
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 200):
                some, rows = batch.iloc[at : at + 200], []
                for doc_id, text in zip(some["doc_id"], some["text"]):
                    ids = token_ids(text, encoding).astype("<u4").tobytes() + end
                    size = len(ids) // 4
                    rows += [(doc_id, a, min(window, size - a), size, ids[4 * a : 4 * (a + window)]) for a in range(0, size, window)]
                yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids"]).astype({"doc_id": batch["doc_id"].dtype})

    schema = T.StructType([docs.schema["doc_id"], *T._parse_datatype_string(PIECE).fields])
    return docs.select("doc_id", "text").mapInPandas(pieces, schema)


def repeat_counts(histogram: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Combinations of two or three lengths that sum to ``window``, and how often to use each.

    ``histogram[n]`` counts the rests of length n.  The least-squares problem is solved by
    accelerated projected gradient steps.  The counts never use more rests than there are.
    """
    pairs = np.arange(1, window // 2 + 1)
    combos = [np.stack([pairs * 0, pairs, window - pairs], 1)]
    for low in range(1, window // 3 + 1):
        middle = np.arange(low, (window - low) // 2 + 1)
        combos.append(np.stack([middle * 0 + low, middle, window - low - middle], 1))
    combos = np.concatenate(combos)
    present = histogram > 0
    present[0] = True
    combos = combos[present[combos].all(axis=1)]
    if not len(combos):
        return combos, np.zeros(0, np.int64)
    wanted = histogram.astype(float)
    wanted[0] = 0

    def used(times: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(combos[:, part], times, window) for part in range(3))
        total[0] = 0
        return total

    # The row and column sums of A'A bound its largest eigenvalue.
    step = 1 / used(np.ones(len(combos)))[combos].sum(axis=1).max()
    times = ahead = np.zeros(len(combos))
    pace = 1.0
    for _ in range(ROUNDS):
        slope = (used(ahead) - wanted)[combos]
        slope[combos == 0] = 0
        moved = np.maximum(ahead - step * slope.sum(axis=1), 0)
        quicker = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead, times, pace = moved + (pace - 1) / quicker * (moved - times), moved, quicker

    # Round down, take back what asks for more rests than there are, and use up what is left greedily.
    counts = np.floor(times).astype(np.int64).tolist()
    left = (histogram - used(np.array(counts, float))).astype(np.int64).tolist()
    parts = [[length for length in combo if length] for combo in combos.tolist()]
    for combo in np.flatnonzero(counts).tolist():
        while counts[combo] and min(left[length] for length in parts[combo]) < 0:
            fewer = min(counts[combo], max(1, -min(left[length] for length in parts[combo]) // len(parts[combo])))
            counts[combo] -= fewer
            for length in parts[combo]:
                left[length] += fewer
    for combo in np.argsort(np.floor(times) - times, kind="stable").tolist():
        lengths = parts[combo]
        more = min(left[length] // lengths.count(length) for length in lengths)
        if more > 0:
            counts[combo] += more
            for length in lengths:
                left[length] -= more
    counts = np.array(counts, np.int64)
    return combos[counts > 0], counts[counts > 0]


def _slots(combos: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each length, which of its rests (by number) go to which sequences, and where in them."""
    bases = np.cumsum(counts) - counts
    rows = []
    taken: dict[int, int] = {}
    for combo, count, base in zip(combos.tolist(), counts.tolist(), bases.tolist()):
        offset = 0
        for length in filter(None, combo):
            first = taken.get(length, 0)
            rows.append((length, first, count, base, offset))
            taken[length] = first + count
            offset += length
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 5).T)


def _placed(length: Column, number: Column, slots: tuple[np.ndarray, ...]) -> Column:
    """Struct of sequence_id and offset for the ``number``-th rest of its length; nulls if no combination takes it."""

    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        of_length, first, count, base, offset = slots
        if not len(of_length):
            return pd.DataFrame({"sequence_id": [None] * len(lengths), "offset": [None] * len(lengths)}, dtype="Int64")
        key = lambda a, b: a * (1 << 50) + b
        at = np.searchsorted(key(of_length, first), key(lengths.to_numpy(), numbers.to_numpy()), side="right") - 1
        within = numbers.to_numpy() - first[at]
        fits = (at >= 0) & (of_length[at] == lengths.to_numpy()) & (within < count[at])
        placed = pd.DataFrame({"sequence_id": base[at] + within, "offset": offset[at]}).astype("Int64")
        placed[~fits] = pd.NA
        return placed

    return F.pandas_udf(place, "sequence_id long, offset long")(length, number)


def _numbered(rows: DataFrame, group: list[str], amount: Column) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over earlier pieces of the group, taken by task of writing and then over those."""
    block = F.shiftright("piece", 33)
    rows = rows.withColumn("block", block).withColumn("amount", amount)
    earlier = Window.partitionBy(*group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*group, "block").agg(F.sum("amount").alias("total"))
    starts = starts.select(*group, "block", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("start_of_block"))
    inside = Window.partitionBy(*group, "block").orderBy("piece").rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumn("inside", F.sum("amount").over(inside)).join(starts, [*group, "block"])
    return summed.withColumn("before", F.col("start_of_block") + F.col("inside") - F.col("amount"))


def pack_documents(docs: DataFrame, vocabulary_file: str, window: int = WINDOW) -> DataFrame:
    """Pieces of documents and their places: doc_id, start, length, doc_tokens, sequence_id, offset, ids.

    A null or empty text is its end mark only.  Repeated rows are packed once each.  Every sequence but the
    last of the laid-out rests holds ``window`` ids.
    """
    pieces = staged(tokenized(docs, vocabulary_file, window).withColumn("piece", F.monotonically_increasing_id()), "packing-pieces")
    rests = pieces.where(F.col("length") < window).select("piece", "length")
    histogram = np.zeros(window, np.int64)
    for length, count in rests.groupBy("length").count().collect():  # fewer rows than a sequence has ids
        histogram[length] = count
    combos, counts = repeat_counts(histogram, window)

    numbered = _numbered(rests, ["length"], F.lit(1))
    placed = numbered.select("piece", "length", _placed(F.col("length"), F.col("before"), _slots(combos, counts)).alias("at"))
    placed = staged(placed.select("piece", "length", "at.*"), "packing-places")
    combined = placed.where("sequence_id is not null").select("piece", "sequence_id", "offset", F.lit(0).cast("long").alias("skip"), "length")

    packed = int(counts.sum())
    laid = _numbered(placed.where("sequence_id is null").select("piece", "length", F.lit(0).alias("all")), ["all"], F.col("length"))
    last = F.col("before") + F.col("length") - 1
    laid = laid.withColumn("sequence", F.explode(F.sequence(F.floor(F.col("before") / window), F.floor(last / window))))
    begin = F.greatest(F.col("before"), F.col("sequence") * window)
    end = F.least(last + 1, (F.col("sequence") + 1) * window)
    cut = laid.select("piece", (F.col("sequence") + packed).alias("sequence_id"), (begin % window).alias("offset"),
                      (begin - F.col("before")).alias("skip"), (end - begin).alias("length"))

    columns = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    # The laid-out rests fill fewer sequences than there are rests.
    full = pieces.where(F.col("length") == window).withColumn("offset", F.lit(0).cast("long"))
    full = full.withColumn("sequence_id", F.col("piece") + F.lit(packed + int(histogram.sum()))).select(columns)
    source = pieces.where(F.col("length") < window).select("piece", "doc_id", "start", "doc_tokens", "ids")
    rest = source.join(combined.unionByName(cut), "piece").withColumn("start", F.col("start") + F.col("skip"))
    rest = rest.withColumn("ids", F.expr("substring(ids, cast(4 * skip + 1 as int), cast(4 * length as int))")).select(columns)
    return full.unionByName(rest)


def packing_report(spark, tables_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Where every piece of ``documents`` lies in sequences of 1024 ids, with a checksum of its ids."""
    vocabulary_file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), vocabulary_file)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
