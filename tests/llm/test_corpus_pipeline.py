"""The whole corpus pipeline on a small corpus made up for the test, its insults and keys included."""

import os
import random
import string

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_pipeline_output(spark, scratch_dir):
    random.seed(12)
    documents, labels, keys = [], [], []
    for doc_id in range(240):
        toxic = doc_id % 12 < 2
        words = [random.choice(string.ascii_lowercase) + f"o{random.randint(0, 400)}" for _ in range(60)]
        if toxic:
            words[20:23] = ["you", "vile", "grubnik."]
        keys.append("".join(random.choices(string.ascii_letters + string.digits, k=24)))
        text = " ".join(words) + f". password={keys[-1]}"
        documents.append((doc_id, text, "en", "ab"[doc_id % 2], len(text)))
        labels.append((doc_id, 1, int(toxic)))
    # Near copies of the first clean documents of both sources: one word more, the same key.
    clean = [row for row in documents if not labels[row[0]][2]]
    copies = [(1000 + i, row[1] + " indeed", *row[2:]) for i, row in enumerate(clean[:20])]
    spark.createDataFrame(documents + copies, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")

    packed = corpus_pipeline.run(spark, scratch_dir).toPandas()
    firsts = packed[packed["start"] == 0].groupby("doc_id").size().to_dict()
    # Both sources have equally many words.  They share 1.5 times as many as 3 to 1, and no text comes more than twice.
    assert firsts == {row[0]: 2 if row[3] == "a" else 1 for row in clean}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {}
    for doc_id, start, ids in packed[["doc_id", "start", "ids"]].itertuples(index=False):
        texts.setdefault(doc_id, {})[start] = np.frombuffer(ids, "<u4").tolist()
    for doc_id, text, *_ in clean:
        if len(texts[doc_id]) == 1:
            decoded = tokenizer.decode(texts[doc_id][0][:-1], skip_special_tokens=False)
            assert keys[doc_id] not in decoded and decoded.startswith(text[: text.index("password")])
    assert (packed.groupby("sequence_id")["length"].sum() < 1024).sum() <= 1


def test_texts_reach_python_in_small_batches(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    for own, used in ((None, "1000"), ("70", "70")):
        session = spark.newSession()
        if own:
            session.conf.set(setting, own)
        docs = session.createDataFrame([(1, "a text")], "doc_id long, text string")
        assert corpus_pipeline.without_secrets(session, docs, "").first()["text"] == "a text"
        assert session.conf.get(setting) == used
