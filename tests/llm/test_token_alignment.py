"""Alignment of two tokenizers against a plain comparison of every two tokens."""

import hashlib
import os
from collections import Counter

from newsarc.llm.token_alignment import align_tokenizers, aligned_texts


def _intervals(pieces):
    ends, rows = 0, []
    for token, piece in pieces:
        rows.append((token, ends, ends + len(piece)))
        ends += len(piece)
    return rows


def _plain(texts, folder):
    """Expected columns by the tokenizers' own libraries, each pair of tokens compared."""
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(x): x for x in shown} | {chr(256 + n): x for n, x in enumerate(x for x in range(256) if x not in shown)}
    links, groups, sizes = {}, {}, {}
    for doc, text in texts.items():
        of_a = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        of_b = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text or "")]
        whole = (" " + (text or "")).encode()
        if not text or any(b"".join(piece for _, piece in side) != whole for side in (of_a, of_b)):
            of_a = of_b = []
        of_a, of_b = _intervals(of_a), _intervals(of_b)
        links[doc] = [(x, y) for x, s, e in of_a for y, t, f in of_b if s < f and t < e]
        cuts = sorted({e for *_, e in of_a} & {e for *_, e in of_b})
        inside = lambda side, low, high: ",".join(str(i) for i, s, e in side if low <= s and e <= high)
        groups[doc] = ";".join(f"{inside(of_a, low, high)}|{inside(of_b, low, high)}" for low, high in zip([0, *cuts], cuts))
        sizes[doc] = (len(of_a), len(of_b), len(cuts))
    counts = Counter(pair for pairs in links.values() for pair in pairs)
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(best.get(y, 0), n)
    return {doc: (*sizes[doc], len(pairs), sum(counts[p] == best[p[1]] for p in pairs), sum(counts[p] for p in pairs),
                  hashlib.sha256(groups[doc].encode()).hexdigest() if pairs else "") for doc, pairs in links.items()}


def test_alignment_equals_plain_comparison(spark):
    texts = ["Tokenizers disagree about unbelievable words.", "a<|endoftext|>b </s> <s>", "Grüße, 你好 \U0001f600!", "two  spaces\n\nand\tmore ",
             " lead", "é ﬁ  x", "the the the", "The words of the other text, the last of all", None, "", "\x00", "▁ a", "0" * 70]
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([(i, text, 7) for i, text in enumerate(texts)], "doc_id long, text string, block int").repartition(3)
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    found = {row["doc_id"]: tuple(row)[1:] for row in align_tokenizers(docs, *files).collect()}
    assert found == _plain(dict(enumerate(texts)), folder)
    assert all(n_links == n_a + n_b - n_groups for n_a, n_b, n_groups, n_links, *_ in found.values())


def test_alignment_of_odd_documents(spark, odd_docs):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = align_tokenizers(odd_docs, *files).collect()
    assert sorted(row["doc_id"] for row in found) == [1, 2, 3, 4, 4, 5, 6]
    assert {row["n_links"] for row in found if row["doc_id"] < 3} == {0}
    assert align_tokenizers(odd_docs.limit(0), *files).count() == 0


def test_texts_aligned_together_stay_rows_of_their_own(spark):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.createDataFrame([(i, f"text number {i} of many") for i in range(40)], "doc_id long, text string").coalesce(1)
    rows = aligned_texts(docs, *files).collect()
    assert sorted(row["doc_id"] for row in rows) == list(range(40))
    assert len({row["block"] for row in rows}) == 1 and sum(row["pairs"] is not None for row in rows) == 1
    assert max(len(row["spots"]) for row in rows) < 20
