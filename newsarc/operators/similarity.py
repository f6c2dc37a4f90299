"""Near-copy detection: word shingles, MinHash LSH, exact Jaccard and connected components.

The pipeline is the standard one for finding similar documents at scale:

1. Each text becomes the set of its 5-word shingles (hashed to 64 bits); word
   extraction is a built-in expression, the run hashing and MinHash signatures are
   small vectorised numpy helpers applied per Arrow batch.
2. Units with identical shingle sets are collapsed to one representative (the
   smallest ``article_id``).  A group of exact copies, however large, then costs one
   row in the later steps; its own pairs all have similarity 1.
3. Clusters take their candidates from the rarest shingles of each set (:func:`rare_shingles`),
   which misses no link and keeps texts apart that merely follow one template.
4. Pairs are then looked for within each cluster: representatives get a MinHash signature; signatures are
   cut into bands, and those sharing a band value become candidate pairs.
5. Every candidate pair is verified with the exact Jaccard similarity of the two
   shingle sets, so no reported pair is below the threshold.
6. Links are expanded back to the members of the collapsed groups.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsarc.operators.graph import connected_components
from newsarc.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
BANDS = 20
ROWS_PER_BAND = 5


def word_hashes(text: Column) -> Column:
    """64-bit hashes of the text's words: maximal runs of Unicode letters or digits, lower-cased."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0), lambda w: F.xxhash64(F.lower(w)))


def shingle_hashes(col: Column, k: int = SHINGLE_WORDS) -> Column:
    """Sorted distinct hashes of every run of ``k`` consecutive word hashes; NULL under ``k`` words.

    A small vectorised helper applied per Arrow batch.  It is defined as a closure
    so that it is shipped to the Python workers by value.
    """
    multiplier = np.uint64(1099511628211)

    def run_hashes(hashes: pd.Series) -> pd.Series:
        out = []
        for arr in hashes:
            w = np.asarray(arr if arr is not None else [], dtype=np.int64).view(np.uint64)
            if len(w) < k:
                out.append(None)
                continue
            n = len(w) - k + 1
            h = np.zeros(n, dtype=np.uint64)
            for j in range(k):
                h = h * multiplier + w[j:j + n]
            out.append(np.unique(h).view(np.int64))
        return pd.Series(out)

    return F.pandas_udf(run_hashes, "array<bigint>")(col)


def minhash_signature(col: Column, num_hashes: int = BANDS * ROWS_PER_BAND, seed: int = 20240131) -> Column:
    """MinHash signature of a set of 64-bit hashes.

    Hash function i is ``a_i * x + b_i`` modulo 2**64 with ``a_i`` odd (a bijection of
    the 64-bit values); the signature holds each function's minimum over the set.
    A small vectorised helper applied per Arrow batch, shipped to the workers as a
    closure.
    """
    rng = np.random.default_rng(seed)
    mult = rng.integers(0, 2**63, size=num_hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    add = rng.integers(0, 2**63, size=num_hashes, dtype=np.uint64)

    def signature(shingles: pd.Series) -> pd.Series:
        out = []
        for arr in shingles:
            x = np.asarray(arr, dtype=np.int64).view(np.uint64)
            out.append((x[:, None] * mult[None, :] + add[None, :]).min(axis=0).view(np.int64))
        return pd.Series(out)

    return F.pandas_udf(signature, "array<bigint>")(col)


def shuffled(side: DataFrame) -> DataFrame:
    """``side`` of a join that is never broadcast.

    Spark counts one element for each array, also when it is exploded, so it takes the shingles of a whole archive for a small table.
    """
    return side.hint("merge")


def unit_shingles(articles: DataFrame) -> DataFrame:
    """``(article_id, sh)`` for distinct articles whose text has at least ``k`` words.

    Words are hashed where the text is read (built-in expressions), so the shuffle
    that keeps one row per ``article_id`` moves word hashes instead of texts; the
    runs of consecutive word hashes are then combined in vectorised batches.  Short texts
    are left out by their number of words: a condition on the shingles would make them twice.
    """
    return (articles.select("article_id", word_hashes(F.col("plain_text")).alias("wh"))
            .dropDuplicates(["article_id"])
            .where(F.size("wh") >= SHINGLE_WORDS)
            .select("article_id", shingle_hashes(F.col("wh")).alias("sh")))


def collapse_identical(units: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split units into representatives ``(rep, sh)`` and memberships ``(article_id, rep, group_size)``.

    Units are grouped by a fingerprint of their whole shingle set; the group's
    smallest ``article_id`` represents it.  The fingerprint is a pair of independent
    64-bit hashes and the set size.
    """
    keyed = units.withColumn("fp", F.struct(F.size("sh").alias("n"), F.xxhash64("sh").alias("h1"),
                                            F.hash("sh").alias("h2")))
    groups = keyed.groupBy("fp").agg(F.min("article_id").alias("rep"), F.count(F.lit(1)).alias("group_size"))
    members = keyed.select("article_id", "fp").join(shuffled(groups), "fp").drop("fp")
    reps = keyed.join(groups.select(F.col("rep").alias("article_id")), "article_id", "left_semi").select(
        F.col("article_id").alias("rep"), "sh")
    return reps, members


def minhash_bands(reps: DataFrame, bands: int = BANDS, rows: int = ROWS_PER_BAND) -> DataFrame:
    """``(rep, component, n, parity, band, bucket, buckets)``: one row per band of each representative's MinHash signature.

    ``buckets`` holds all of the representative's band values, so a pair can tell
    which band it collides in first; ``n`` and ``parity`` tell what its set may be alike.
    """
    signed = reps.select("rep", "component", F.size("sh").alias("n"), minhash_signature(F.col("sh")).alias("sig"), set_parity(F.col("sh")).alias("parity"))
    in_band = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.xxhash64(F.slice("sig", b * rows + 1, rows)))
    keyed = signed.select("rep", "component", "n", "parity", in_band.alias("buckets"))
    return keyed.select("rep", "component", "n", "parity", "buckets", F.posexplode("buckets").alias("band", "bucket"))


def candidate_pairs(banded: DataFrame, threshold: float) -> DataFrame:
    """``(a, b)`` with ``a < b``: representatives of one component that share a band bucket, each pair once.

    A pair is kept only in the first band where the two signatures collide, so a
    pair of near copies that collides in many bands is emitted once and needs no
    further de-duplicating shuffle.  Pairs that surely are less alike than ``threshold``, going by their sets'
    sizes and parities, are dropped here, before any set is read: texts written on one template meet often.
    """
    left = banded.select(F.col("rep").alias("a"), F.col("n").alias("na"), F.col("parity").alias("pa"), F.col("buckets").alias("ba"), "component", "band", "bucket")
    right = banded.select(F.col("rep").alias("b"), F.col("n").alias("nb"), F.col("parity").alias("pb"), F.col("buckets").alias("bb"), "component", "band", "bucket")
    earlier = F.exists(F.sequence(F.lit(0), F.greatest(F.col("band") - 1, F.lit(0))),
                       lambda i: (i < F.col("band")) & (F.element_at("ba", i + 1) == F.element_at("bb", i + 1)))
    return (left.join(shuffled(right), ["component", "band", "bucket"]).where(F.col("a") < F.col("b"))
            .where(F.least("na", "nb") >= F.greatest("na", "nb") * threshold - 1e-6)
            .where(near_in_parity(F.col("pa"), F.col("pb"), F.col("na") + F.col("nb"), threshold))
            .where(~earlier).select("a", "b"))


def verified_links(reps: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """``(a, b, jaccard)`` for candidate pairs whose exact Jaccard similarity reaches ``threshold``."""
    sa = shuffled(reps.select(F.col("rep").alias("a"), F.col("sh").alias("sa")))
    sb = shuffled(reps.select(F.col("rep").alias("b"), F.col("sh").alias("sb")))
    inter = F.size(F.array_intersect("sa", "sb"))
    union = F.size("sa") + F.size("sb") - inter
    return (pairs.join(sa, "a").join(sb, "b")
            .select("a", "b", (inter / union).alias("jaccard"))
            .where(F.col("jaccard") >= threshold))


def near_duplicate_pairs(articles: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``(article_id_a, article_id_b, jaccard)`` for near-copy pairs, ``a < b``.

    Clusters are found first (:func:`exact_links`), so signatures are made and paired only of texts that have a near copy,
    and only within a cluster.  The shingle table feeds several steps, so it is checkpointed once to the
    session's checkpoint folder instead of being recomputed for each.
    """
    ensure_checkpoint_dir(articles.sparkSession)
    reps, members = collapse_identical(unit_shingles(articles).checkpoint())
    clusters = connected_components(exact_links(reps, threshold)).withColumnRenamed("node", "rep")
    linked = shuffled(reps).join(clusters, "rep").checkpoint()
    links = verified_links(linked, candidate_pairs(minhash_bands(linked), threshold), threshold)
    ma = members.select(F.col("article_id").alias("x"), F.col("rep").alias("a"))
    mb = members.select(F.col("article_id").alias("y"), F.col("rep").alias("b"))
    across = links.join(ma, "a").join(mb, "b").select("x", "y", "jaccard")
    m1 = members.where(F.col("group_size") > 1).select(F.col("article_id").alias("x"), "rep")
    m2 = members.where(F.col("group_size") > 1).select(F.col("article_id").alias("y"), "rep")
    within = m1.join(m2, "rep").where(F.col("x") < F.col("y")).select("x", "y", F.lit(1.0).alias("jaccard"))
    both = across.unionByName(within)
    return both.select(F.least("x", "y").alias("article_id_a"), F.greatest("x", "y").alias("article_id_b"), "jaccard")


def rare_shingles(reps: DataFrame, threshold: float) -> DataFrame:
    """``(rep, n, key, early)``: the shingles by which a set of ``n`` shingles can find every set it is linked with.

    With the shingles of all sets in one order, rarest first, the first one that two sets of similarity ``threshold`` or
    more have in common is among the first ``n - ceil(threshold * n) + 1`` of the larger set and among the first
    ``n - ceil(2 * threshold / (1 + threshold) * n) + 1`` of the smaller one, which are marked ``early``.  Texts written on one
    template but less alike than ``threshold`` have shingles of their own in all early places, so they do not meet.
    Shingles of a single set come first and match nothing, so they only use up places.
    """
    each = reps.select("rep", F.size("sh").alias("n"), F.explode("sh").alias("key"))
    shared = each.groupBy("key").agg(F.count(F.lit(1)).alias("sets")).where(F.col("sets") > 1)
    ordered = shuffled(each).join(shared, "key").groupBy("rep", "n").agg(F.sort_array(F.collect_list(F.struct("sets", "key"))).alias("keys"))

    def places(share: float) -> Column:
        needed = F.col("n") - F.ceil(F.col("n") * share - 1e-9) + 1
        return F.greatest(needed - (F.col("n") - F.size("keys")), F.lit(0)).cast("int")

    found = ordered.select("rep", "n", places(2 * threshold / (1 + threshold)).alias("early"),
                           F.posexplode(F.slice("keys", 1, places(threshold))).alias("place", "k"))
    return found.select("rep", "n", "k.key", (F.col("place") < F.col("early")).alias("early"))


def set_parity(shingles: Column, bits: int = 1024) -> Column:
    """Which of ``bits`` places hold an odd number of the set's hashes, as an array of 64-bit values."""

    def odd_places(batch: pd.Series) -> pd.Series:
        places = (np.asarray(s, dtype=np.int64).view(np.uint64) % np.uint64(bits) for s in batch)
        return pd.Series([np.packbits((np.bincount(p.astype(np.int64), minlength=bits) & 1).astype(np.uint8)).view(np.int64)
                          for p in places])

    return F.pandas_udf(odd_places, "array<bigint>")(shingles)


def near_in_parity(one: Column, other: Column, n_both: Column, threshold: float, bits: int = 1024) -> Column:
    """False only for sets that are surely less alike than ``threshold``; ``n_both`` is the sum of their sizes.

    A hash that only one set has changes one place, so the sets differ in at least as many hashes as places.
    """
    places = F.bit_count(one[0].bitwiseXOR(other[0]))
    for i in range(1, bits // 64):
        places = places + F.bit_count(one[i].bitwiseXOR(other[i]))
    return places <= n_both * ((1 - threshold) / (1 + threshold)) + 1e-6


def pairs_apart(placed: DataFrame, parities: DataFrame, threshold: float) -> DataFrame:
    """``(a, b)``: sets in different components that share a rare shingle and may be as alike as ``threshold``.

    ``placed`` has the rows of :func:`rare_shingles` with each set's ``component``, ``parities`` each set's :func:`set_parity`.  The smaller
    set of a pair has the shingle in an early place.  Members of a shingle's largest component are not paired with each other.
    """
    parts = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("sets"))
    mixed = (parts.groupBy("key").agg(F.max(F.struct("sets", "component")).alias("top"), F.count(F.lit(1)).alias("parts"))
             .where(F.col("parts") > 1).select("key", F.col("top.component").alias("main")))
    split = (shuffled(placed).join(mixed, "key").withColumn("in_main", F.col("component") == F.col("main")).drop("main")
             .join(shuffled(parities), "rep").checkpoint())
    smaller = split.where("early").select("key", F.col("rep").alias("a"), F.col("n").alias("n_a"), F.col("component").alias("of_a"),
                                          F.col("parity").alias("parity_a"), F.col("in_main").alias("main_a"))
    met = smaller.where("not main_a").join(shuffled(split), "key").unionByName(smaller.where("main_a").join(shuffled(split.where("not in_main")), "key"))
    return met.where(
        (F.struct("n_a", "a") < F.struct("n", "rep"))
        & (F.col("component") != F.col("of_a"))
        & (F.col("n_a") >= F.col("n") * threshold - 1e-6)
        & near_in_parity(F.col("parity"), F.col("parity_a"), F.col("n") + F.col("n_a"), threshold)
    ).select("a", F.col("rep").alias("b")).distinct()


def exact_links(reps: DataFrame, threshold: float) -> DataFrame:
    """``(a, b)`` links whose connected components are those of all links at ``threshold``.

    The sets that share a rare shingle are first compared with the smallest of them only, which joins most
    of a large group of copies at a cost that grows with its size.  Then just those pairs are compared that are
    still in different components.
    """
    keyed = rare_shingles(reps, threshold).checkpoint()
    heads = keyed.groupBy("key").agg(F.min("rep").alias("head"), F.count(F.lit(1)).alias("sets")).where(F.col("sets") > 1)
    met = shuffled(keyed).join(heads.select("key", "head"), "key").checkpoint()
    to_head = met.where(F.col("rep") > F.col("head")).select(F.col("head").alias("a"), F.col("rep").alias("b")).distinct()
    first = verified_links(reps, to_head, threshold).select("a", "b").checkpoint()
    found = connected_components(first).withColumnRenamed("node", "rep")
    placed = met.drop("head").join(found, "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    parities = reps.select("rep", set_parity(F.col("sh")).alias("parity"))
    return first.unionByName(verified_links(reps, pairs_apart(placed, parities, threshold), threshold).select("a", "b"))


def near_duplicate_clusters(articles: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``(article_id, cluster_id, cluster_size)`` for units in clusters of two or more.

    Clusters are exact: no link at ``threshold`` or above is missed.
    """
    ensure_checkpoint_dir(articles.sparkSession)
    reps, members = collapse_identical(unit_shingles(articles).checkpoint())
    members = members.checkpoint()
    labels = connected_components(exact_links(reps, threshold))
    placed = (members.join(shuffled(labels.withColumnRenamed("node", "rep")), "rep", "left")
              .withColumn("cluster_id", F.coalesce("component", "rep")))
    sizes = placed.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (placed.join(shuffled(sizes), "cluster_id").where(F.col("cluster_size") >= 2)
            .select("article_id", "cluster_id", "cluster_size"))
