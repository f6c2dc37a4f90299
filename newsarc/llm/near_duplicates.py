"""Near-duplicate documents by SetSketch registers.

1. Each text becomes its set of word shingles and a sketch: every register keeps the smallest of the
   set's exponentially distributed hash values, rounded to a power of ``BASE`` and cut off at both
   ends.  Sketches merge by the larger register, and equal registers are as likely as the sets are alike.
2. Texts with the same words are one node, so a group of exact copies costs one row from here on.
3. Registers are banded; nodes that agree in a whole band meet in a bucket.
4. Each node is first compared with the smallest node of its buckets only, so a large group of near copies
   never becomes all its pairs.
5. Where a bucket then still holds several components, two of its members become a pair if they also share one of their
   rarest shingles, as any two sets that are alike enough do.  Texts that only follow one template share none, so they are
   not compared with each other however many they are.
6. Before texts are compared, the joint likelihood of the two sketches must allow the wanted similarity.
   What is left is confirmed on the whole shingle sets.

Two sets at the threshold of 0.8 miss each other in all bands once in eight million cases.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsarc.llm.staging import staged
from newsarc.llm.words import hash_words, mixed, run_hashes, split_words
from newsarc.operators.graph import connected_components
from newsarc.operators.similarity import pairs_apart
from newsarc.session import ensure_checkpoint_dir

BANDS, ROWS = 40, 5
REGISTERS = BANDS * ROWS
#: Neighbouring register values stand for hash values that differ by this factor.
BASE = 1.02
#: Scales the hash values so that registers of one-element sets are not cut off.
RATE = 20.0
LARGEST = 4095
#: How common a shingle is, is told by the number of shingles that fall in the same of so many slots.
SLOTS = 1 << 14
#: Each shingle flips one of so many bits of its set's parity.
PARITY_BITS = 1024
#: A pair is dropped unread if its sketches are less likely than this (in log units, five standard deviations).
UNLIKELY = 12.5

_random = np.random.default_rng(11)
FACTORS = _random.integers(0, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _random.integers(0, 1 << 63, REGISTERS, dtype=np.uint64)


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """Distinct hashes of the runs of ``length`` words, letters A-Z in lower case; a shorter text is one run."""
    words = hash_words(split_words(text, lower=True))
    return np.unique(run_hashes(words, min(length, len(words)))) if len(words) else words


def registers(shingles: np.ndarray) -> np.ndarray:
    smallest = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 512):
        hashed = shingles[i : i + 512, None] * FACTORS + SHIFTS
        np.minimum(smallest, hashed.min(axis=0), out=smallest)
    waiting = -np.log1p(-(smallest.astype(np.float64) + 1) / 2.0**64.001) / RATE
    return np.clip(np.floor(1 - np.log(waiting) / math.log(BASE)), 0, LARGEST).astype("<u2")


def parity(shingles: np.ndarray) -> np.ndarray:
    """Bits that say whether an odd number of the set's shingles fall on them, in whole numbers of 64 bits."""
    odd = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def sketch(text: Column, length: int) -> Column:
    """Struct of n_shingles, a digest of the word sequence, the registers and the parity (null without words)."""

    def sketched(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = b" ".join(split_words(text, lower=True))
            shingles = shingle_set(text, length)
            told = (len(shingles), xxhash.xxh3_128_digest(words), registers(shingles).tobytes(), parity(shingles))
            rows.append(told if words else (0, None, None, None))
        return pd.DataFrame(rows, columns=["n_shingles", "digest", "registers", "parity"])

    return F.pandas_udf(sketched, "n_shingles long, digest binary, registers binary, parity array<long>")(text)


def band_keys(sketches: Column) -> Column:
    def keys(batch: pd.Series) -> pd.Series:
        bands = np.frombuffer(b"".join(batch), "<u2").reshape(-1, BANDS, ROWS).astype(np.uint64)
        key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
        for row in range(ROWS):
            key = mixed(key * np.uint64(1 << 16) + bands[:, :, row] + np.uint64(1))
        return pd.Series(list(key.view(np.int64)))

    return F.pandas_udf(keys, "array<long>")(sketches)


def slot_counts(texts: DataFrame, length: int) -> np.ndarray:
    """How many shingles of the sets of all ``texts`` fall in each of the SLOTS."""

    def counted(batches):
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(total, (shingle_set(text, length) % np.uint64(SLOTS)).astype(np.int64), 1)
        slots = np.flatnonzero(total)
        yield pd.DataFrame({"slot": slots, "shingles": total[slots]})

    summed = texts.select("text").mapInPandas(counted, "slot long, shingles long").groupBy("slot").agg(F.sum("shingles").alias("shingles"))
    counts = np.zeros(SLOTS, np.int64)
    for slot, shingles in summed.collect():  # SLOTS rows at most
        counts[slot] = shingles
    return counts


def rarest_shingles(text: Column, counts: np.ndarray, length: int, percent: int) -> Column:
    """Struct of early and keys: the shingles by which a set finds all sets that are alike by ``percent``, rarest first.

    All sets are in one order, so two sets that are alike enough have a shingle in common among the keys of the larger set and the
    first ``early`` keys of the smaller one.
    """

    def ordered(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            shingles = shingle_set(text, length)
            n = len(shingles)
            order = np.lexsort((shingles, counts[(shingles % np.uint64(SLOTS)).astype(np.int64)]))
            alone, smaller = n + (-percent * n // 100) + 1, n + (-2 * percent * n // (100 + percent)) + 1
            rows.append((smaller, shingles[order[:alone]].view(np.int64)))
        return pd.DataFrame(rows, columns=["early", "keys"])

    return F.pandas_udf(ordered, "early int, keys array<long>")(text)


def may_be_alike(one: Column, other: Column, n_one: Column, n_other: Column, percent: int) -> Column:
    """Whether a similarity of ``percent`` is likely enough, given both sketches and set sizes."""

    def log_chance(share: np.ndarray) -> np.ndarray:
        return np.log(np.maximum(-np.log1p(-share * (BASE - 1) / BASE) / math.log(BASE), 1e-12))

    def allowed(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        first = np.frombuffer(b"".join(a), "<u2").reshape(-1, REGISTERS)
        second = np.frombuffer(b"".join(b), "<u2").reshape(-1, REGISTERS)
        above, below = (first > second).sum(1)[:, None], (first < second).sum(1)[:, None]
        u = (size_a / (size_a + size_b)).to_numpy(float)[:, None]
        alike = np.linspace(0, 1, 101)[None, :]
        only_a, only_b = np.maximum(u - (1 - u) * alike, 0), np.maximum((1 - u) - u * alike, 0)
        equal = np.log(np.maximum(1 - np.exp(log_chance(only_a)) - np.exp(log_chance(only_b)), 1e-12))
        likelihood = above * log_chance(only_a) + below * log_chance(only_b) + (REGISTERS - above - below) * equal
        likelihood = np.where(alike <= np.minimum(u, 1 - u) / np.maximum(u, 1 - u) + 0.01, likelihood, -np.inf)
        return pd.Series(likelihood[:, percent:].max(1) >= likelihood.max(1) - UNLIKELY)

    return F.pandas_udf(allowed, "boolean")(one, other, n_one, n_other)


def overlap(one: Column, other: Column, length: int) -> Column:
    """Struct of shared and united: sizes of the intersection and the union of two texts' whole shingle sets."""

    def compared(a: pd.Series, b: pd.Series) -> pd.DataFrame:
        sets, found = {}, []
        for pair in zip(a, b):
            first, second = (sets[text] if text in sets else sets.setdefault(text, shingle_set(text, length)) for text in pair)
            shared = len(np.intersect1d(first, second, assume_unique=True))
            found.append((shared, len(first) + len(second) - shared))
        return pd.DataFrame(found, columns=["shared", "united"])

    return F.pandas_udf(compared, "shared long, united long")(one, other)


def _linked(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """The linked ones among the (low, high) pairs."""
    of_low = nodes.select(F.col("node").alias("low"), F.col("n_shingles").alias("n_low"), F.col("registers").alias("r_low"))
    of_high = nodes.select(F.col("node").alias("high"), F.col("n_shingles").alias("n_high"), F.col("registers").alias("r_high"))
    likely = (
        pairs.join(of_low, "low").join(of_high, "high")
        .where(may_be_alike(F.col("r_low"), F.col("r_high"), F.col("n_low"), F.col("n_high"), percent))
        .select("low", "high")
    )
    text_low = texts.select(F.col("node").alias("low"), F.col("text").alias("t_low"))
    text_high = texts.select(F.col("node").alias("high"), F.col("text").alias("t_high"))
    both = staged(likely, "near-pairs").join(text_low, "low").join(text_high, "high")
    sizes = both.select("low", "high", overlap(F.col("t_low"), F.col("t_high"), length).alias("o"))
    return staged(sizes.where(100 * F.col("o.shared") >= percent * F.col("o.united")).select("low", "high"), "near-linked")


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents whose sets of ``length``-word shingles are alike by ``percent`` or more are linked; a
    component is named by its smallest doc_id, and that document is kept.  A null, empty or
    blank text has no shingles, is linked with nothing and is kept.  Rows that repeat a
    doc_id are each reported, with the same component.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    single = docs.select("doc_id", sketch(F.col("text"), length).alias("s")).select("doc_id", "s.*")
    sketches = staged(single, "near-sketches")
    worded = sketches.where("n_shingles > 0")
    copies = staged(worded.groupBy("digest").agg(F.min("doc_id").alias("node"), F.count("*").alias("rows")), "near-copies")
    nodes = worded.join(copies.select("digest", "node"), "digest").where("doc_id = node").dropDuplicates(["node"])
    nodes = staged(nodes.select("node", "n_shingles", "registers", "parity", band_keys(F.col("registers")).alias("bands")), "near-nodes")

    banded = nodes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(F.min(F.struct("node", "n_shingles")).alias("head"), F.count("*").alias("rows"))
    shared = staged(banded.join(buckets.where("rows > 1").select("bucket", "head"), "bucket"), "near-buckets")
    wanted = shared.select("node").distinct()
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(wanted, "node")
    texts = staged(texts, "near-texts")

    def near_in_size(a: str, b: str) -> Column:
        return 100 * F.least(a, b) >= percent * F.greatest(a, b)

    to_head = shared.where(near_in_size("n_shingles", "head.n_shingles") & (F.col("node") > F.col("head.node")))
    to_head = staged(to_head.select(F.col("head.node").alias("low"), F.col("node").alias("high")).distinct(), "near-heads")
    found = staged(connected_components(_linked(to_head, nodes, texts, length, percent)), "near-components")

    placed = shared.select("bucket", "node").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed_up = placed.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    apart = staged(placed.join(mixed_up, "bucket").select("node", "component").distinct().join(texts, "node"), "near-apart")
    rarest = rarest_shingles(F.col("text"), slot_counts(apart, length), length, percent)
    keyed = apart.select("node", "component", rarest.alias("r")).select("node", "component", "r.early", F.posexplode("r.keys").alias("place", "key"))
    keyed = staged(keyed.select("node", "component", "key", (F.col("place") < F.col("early")).alias("early")), "near-keys")
    sizes = nodes.select(F.col("node").alias("rep"), F.col("n_shingles").alias("n"))
    pairs = pairs_apart(keyed.withColumnRenamed("node", "rep").join(sizes, "rep"), nodes.select(F.col("node").alias("rep"), "parity"), percent / 100)
    pairs = pairs.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).join(to_head, ["low", "high"], "left_anti")
    bands_low, bands_high = (nodes.select(F.col("node").alias(end), F.col("bands").alias(f"bands_{end}")) for end in ("low", "high"))
    met = pairs.join(bands_low, "low").join(bands_high, "high").where(F.arrays_overlap("bands_low", "bands_high")).select("low", "high")
    more = _linked(met, nodes, texts, length, percent)
    joined = found.where("node <> component").select(F.col("component").alias("low"), F.col("node").alias("high")).unionByName(more)
    final = staged(connected_components(joined), "near-components")

    members = sketches.join(copies.select("digest", "node"), "digest", "left").join(final, "node", "left")
    return members.select(
        "doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id")
    ).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` without those whose document is a near copy of an earlier one.

    Rows that repeat a doc_id stay or go together.
    """
    doubled = near_duplicates(docs, **options).where("not kept").select(F.col("doc_id").alias("_copy_id"))
    return docs.join(doubled, docs["doc_id"] == doubled["_copy_id"], "left_anti")


def near_duplicate_report(spark, tables_dir: str) -> DataFrame:
    """Components of near copies in ``documents``, on sets of four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), length=4)
