"""Operators that look at all documents together, against plain Python on small tables."""

import os
import random

from pyspark.sql import functions as F

from newsarc.llm.mixing import mix_sources, mixing_plan
from newsarc.llm.near_duplicates import drop_near_duplicates, near_duplicates
from newsarc.llm.packing import pack_documents


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_mix_comes_near_its_targets(spark):
    random.seed(1)
    rows = [(i, " ".join(["w"] * random.randint(1, 40)), ["a", "b", "c", None][min(i % 6, 3)]) for i in range(1200)]
    plan = mixing_plan(_docs(spark, rows)).toPandas()
    by_source = plan.groupby("source", dropna=False).agg({"size": "sum", "target": "first", "taken": "sum"})
    assert (abs(by_source["taken"] / by_source["target"] - 1) < 0.02).all()
    assert (by_source["target"] <= 2 * by_source["size"] + 1e-6).all()
    assert abs(by_source["target"].sum() - 1.5 * plan["size"].sum()) < 1e-3
    assert (plan["taken"] <= 2 * plan["size"]).all()
    again = mixing_plan(_docs(spark, rows).repartition(5)).toPandas()
    assert sorted(zip(plan["doc_id"], plan["taken"])) == sorted(zip(again["doc_id"], again["taken"]))


def test_mix_of_odd_documents(spark, odd_docs):
    mixed = mix_sources(odd_docs)
    assert mixed.columns == odd_docs.columns
    plan = {(r["doc_id"], r["source"]): r["copies"] for r in mixing_plan(odd_docs).collect()}
    assert len(plan) == 6
    assert mixed.where("doc_id = 4").count() == 2 * plan[4, "b"]
    assert mixing_plan(odd_docs.limit(0)).count() == 0


def _brute_components(rows, length):
    sets = {}
    for doc, text, _ in rows:
        words = (text or "").encode().lower().split()
        size = min(length, len(words))
        sets[doc] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()
    component = {doc: doc for doc in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and component[b] < component[a]:
                    component[a], changed = component[b], True
    return {doc: (len(sets[doc]), component[doc]) for doc in sets}


def test_near_duplicates_equal_brute_force(spark):
    random.seed(2)
    rows, doc = [], 0
    for _ in range(12):
        words = [f"w{random.randint(0, 500)}" for _ in range(random.choice([3, 30, 120]))]
        for edits in (0, 0, 1, 2, 4):
            changed = list(words)
            for _ in range(edits):
                changed[random.randrange(len(changed))] = "Edit"
            rows.append((doc, "  ".join(changed), None))
            doc += 1
    rows += [(doc, None, None), (doc + 1, "", None)]
    found = near_duplicates(_docs(spark, rows), length=4).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == _brute_components(rows, 4)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_near_duplicates_among_texts_on_one_template(spark):
    random.seed(4)
    rows = []
    for doc in range(120):
        own = 30 if doc % 3 else random.randint(0, 24)
        words = [f"own{doc // 2 if doc % 5 == 0 else doc}x{i}" for i in range(own)] + [f"w{i}" for i in range(150 - own + doc % 7)]
        rows.append((doc, " ".join(words), None))
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(_docs(spark, rows), length=4).collect()}
    assert found == _brute_components(rows, 4)
    assert 20 < len({component for _, component in found.values()}) < 120


def test_near_duplicates_of_odd_documents(spark, odd_docs):
    assert sorted(r["doc_id"] for r in drop_near_duplicates(odd_docs).collect()) == [1, 2, 3, 4, 4, 5]
    assert near_duplicates(odd_docs.limit(0)).count() == 0


def test_packed_ids_are_the_documents_ids(spark, odd_docs):
    import numpy as np
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    random.seed(3)
    texts = ["a  b", " lead", "trail ", "it's\n new  lines\n\n", "x  y", "a<|endoftext|>b",
             "\u0130 \u00e9\u0301 \U0001f600\u00a0\u2003 1\u00bd", "ab" * 20_000, " " * 50_000 + "x" + "\n" * 5000, *(" ".join(["Some words,"] * random.randint(1, 900)) for _ in range(60))]
    docs = _docs(spark, [(i, text, None) for i, text in enumerate(texts)]).unionByName(odd_docs.select("doc_id", "text", "source").where("doc_id < 4").withColumn("doc_id", F.col("doc_id") + 1000))
    packed = pack_documents(docs, path).toPandas()
    for doc, pieces in packed.sort_values("start").groupby("doc_id"):
        wanted = tokenizer.encode(texts[doc] if doc < 1000 else {1001: "", 1002: "", 1003: " \n\t "}[doc], add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(pieces["ids"]), "<u4").tolist() == wanted
    packed = packed.sort_values(["sequence_id", "offset"])
    ends = packed.groupby("sequence_id")["length"].cumsum()
    assert (packed["offset"] == ends - packed["length"]).all()
    assert (packed.groupby("sequence_id")["length"].sum() < 1024).sum() <= 1
    assert pack_documents(docs.limit(0), path).count() == 0
