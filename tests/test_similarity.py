import random
import re

from pyspark.sql import functions as F

from newsarc.operators.similarity import near_duplicate_clusters, near_duplicate_pairs, pairs_apart, rare_shingles, set_parity, shingle_hashes, unit_shingles, verified_links, word_hashes
from newsarc.sources import tables

from .conftest import tables_dir


def _shingles(text):
    if text is None:
        return None
    w = [x.lower() for x in re.findall(r"[^\W_]+", text)]
    if len(w) < 5:
        return None
    return {" ".join(w[i:i + 5]) for i in range(len(w) - 4)}


def _brute(spark, d):
    rows = tables.articles(spark, d).select("article_id", "plain_text").distinct().collect()
    sets = {}
    for r in rows:
        s = _shingles(r["plain_text"])
        if s:
            sets[r["article_id"]] = s
    ids = sorted(sets)
    pairs = {}
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            sa, sb = sets[a], sets[b]
            inter = len(sa & sb)
            if inter:
                j = inter / len(sa | sb)
                if j >= 0.8:
                    pairs[(a, b)] = j
    return pairs


def test_pairs_against_brute_force(spark):
    d = tables_dir("sf0.01")
    want = _brute(spark, d)
    got = {(r[0], r[1]): r[2] for r in near_duplicate_pairs(tables.articles(spark, d)).collect()}
    assert all(j >= 0.8 for j in got.values())
    assert all(abs(got[k] - want[k]) < 1e-9 for k in got if k in want)
    assert set(got) <= set(want)
    hi = [k for k, j in want.items() if j >= 0.9]
    assert sum(k in got for k in hi) >= 0.95 * len(hi)
    assert sum(k in got for k in want) >= 0.8 * len(want)


def test_clusters_hold_every_link(spark):
    d = tables_dir("sf0.01")
    want = _brute(spark, d)
    rows = near_duplicate_clusters(tables.articles(spark, d)).collect()
    cluster = {r["article_id"]: r["cluster_id"] for r in rows}
    for a, b in want:
        assert cluster.get(a) is not None and cluster.get(a) == cluster.get(b)
    sizes = {}
    for r in rows:
        sizes.setdefault(r["cluster_id"], []).append(r["article_id"])
        assert r["cluster_id"] <= r["article_id"]
    for cid, members in sizes.items():
        assert min(members) == cid and len(members) >= 2
        assert all(r["cluster_size"] == len(sizes[r["cluster_id"]]) for r in rows if r["cluster_id"] == cid)


def test_links_at_exactly_the_threshold(spark):
    # 9 shingles each, 8 of them shared: 8 / 10 = 0.8.  One word more apart, 7 / 11 is too little.
    words = [f"w{i}" for i in range(14)]
    texts = [words[:13], words[1:14], [f"v{i}" for i in range(13)], [f"v{i}" for i in range(2, 15)]]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "article_id long, plain_text string")
    assert {tuple(r) for r in near_duplicate_clusters(df).collect()} == {(0, 0, 2), (1, 0, 2)}


def test_chained_links_form_one_cluster(spark):
    base = " ".join(f"w{i}" for i in range(40))
    texts = [base, base + " x1 x2", base + " x1 x2 x3 x4", "unrelated words only here and there and more", None,
             base]  # the last is an exact copy of the first
    df = spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "article_id long, plain_text string")
    rows = {r["article_id"]: (r["cluster_id"], r["cluster_size"]) for r in near_duplicate_clusters(df).collect()}
    assert rows == {1: (1, 4), 2: (1, 4), 3: (1, 4), 6: (1, 4)}


def test_pairs_of_texts_on_one_template(spark):
    random.seed(6)
    template = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(80):
        words = list(template)
        for place in random.sample(range(200), i % 12):
            words[place] = f"own{i}"
        rows.append((i, " ".join(words)))
    sets = [_shingles(text) for _, text in rows]
    alike = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a in range(80) for b in range(a + 1, 80)}
    want = {pair: j for pair, j in alike.items() if j >= 0.8}
    got = {(r[0], r[1]): r[2] for r in near_duplicate_pairs(spark.createDataFrame(rows, "article_id long, plain_text string")).collect()}
    assert 0 < len(want) < len(alike) / 2 and len(got) >= 0.8 * len(want)
    assert all(abs(want[pair] - j) < 1e-9 for pair, j in got.items())


def _from_template(count, own):
    """Texts of 200 words that share all but a stretch of ``own`` words."""
    return [(i, " ".join([f"own{i}x{k}" for k in range(own)] + [f"w{k}" for k in range(200 - own)])) for i in range(count)]


def test_half_alike_texts_are_not_compared_with_each_other(spark):
    # 40 own words of 200: the sets share 156 of 236 shingles.  10 own words: 186 of 206.
    for own, compared in ((40, 0), (10, 300 * 299 // 2)):
        texts = spark.createDataFrame(_from_template(300, own), "rep long, plain_text string")
        reps = texts.select("rep", shingle_hashes(word_hashes(F.col("plain_text"))).alias("sh"))
        placed = rare_shingles(reps, 0.8).withColumn("component", F.col("rep"))
        assert pairs_apart(placed, reps.select("rep", set_parity(F.col("sh")).alias("parity")), 0.8).count() == compared


def test_clusters_of_texts_on_one_template(spark):
    random.seed(8)
    rows = []
    for i in range(90):
        words = [f"w{k}" for k in range(150 + i % 3 * 15)]
        for place in random.sample(range(150), i % 10):
            words[place] = f"own{i % 30}"
        rows.append((i, " ".join(words)))
    sets = [_shingles(text) for _, text in rows]
    smallest = list(range(90))
    for _ in range(90):  # hand the smallest id on along the links until nothing changes
        smallest = [min(smallest[b] for b in range(90) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])) for a in range(90)]
    want = {i: c for i, c in enumerate(smallest) if smallest.count(c) > 1}
    got = near_duplicate_clusters(spark.createDataFrame(rows, "article_id long, plain_text string")).collect()
    assert {r["article_id"]: r["cluster_id"] for r in got} == want and len(set(smallest)) > 1


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_shingle_sets_are_not_broadcast_to_compare_pairs(spark):
    reps = spark.createDataFrame([(1, [1, 2, 3]), (2, [1, 2, 3, 4]), (3, [7, 8, 9])], "rep long, sh array<long>")
    links = verified_links(reps, spark.createDataFrame([(1, 2), (1, 3)], "a long, b long"), 0.7)
    assert "Broadcast" not in _plan(links)
    assert [tuple(r) for r in links.collect()] == [(1, 2, 0.75)]


def test_exploded_shingles_are_not_broadcast(spark):
    reps = spark.createDataFrame([(1, [1, 2, 3]), (2, [1, 2, 3, 4]), (3, [7, 8, 9])], "rep long, sh array<long>")
    rare = rare_shingles(reps, 0.5)
    assert "Broadcast" not in _plan(rare)
    assert {r["rep"] for r in rare.collect()} == {1, 2}


def test_shingles_are_made_once(spark):
    articles = spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e"), (3, "a b c d"), (4, ""), (5, None)], "article_id long, plain_text string")
    units = unit_shingles(articles)
    assert _plan(units).count("ArrowEvalPython") == 1
    assert {r["article_id"]: len(r["sh"]) for r in units.collect()} == {1: 2, 2: 1}


def test_tables_with_a_row_an_article_are_not_broadcast(spark):
    text = " ".join(f"word{i}" for i in range(60))
    articles = spark.createDataFrame([(1, text), (2, text + " end"), (3, "another text that stands alone")], "article_id long, plain_text string")
    clusters = near_duplicate_clusters(articles)
    assert "Broadcast" not in _plan(clusters)
    assert {tuple(r) for r in clusters.collect()} == {(1, 1, 2), (2, 1, 2)}
