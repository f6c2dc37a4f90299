"""Align the tokens that two tokenizers make of the same texts.

Tokenizer A is a byte-level BPE, B a sentencepiece BPE that puts a space before each text, so A gets that
space too.  Both cut a text's bytes into intervals.  All intervals are sorted by start and their ends
accumulated to a running maximum; a group of tokens ends where the next start reaches that maximum.  Within a
group, each place where a token begins is one overlap of an A token and a B token: a link.

How good a link is depends on the whole corpus: how many links hold the same two ids.  Texts are aligned in blocks
that list each of their id pairs once, so that only distinct pairs are shuffled to be counted, and the
counts come back to the blocks the same way.  Each text stays a row of its own: a task reads many rows at a time, so
rows as large as a block would fill its memory.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsarc.llm.packing import load_encoding, token_ids
from newsarc.llm.staging import staged

#: Texts are aligned together until they hold this many characters.
BLOCK_CHARS = 1_000_000
#: A pair of ids is one number: A's id times this, plus B's id.
B_IDS = 1 << 20
MEASURES = ["n_a", "n_b", "n_groups", "n_links"]
TEXT_COLUMNS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
BLOCK_COLUMNS = "block long, spots array<int>, often array<int>, pairs array<long>, times array<long>"


class Vocabularies:
    """Both tokenizers, with the bytes of B's tokens and the lengths of A's."""

    def __init__(self, bpe_file: str, piece_file: str):
        import sentencepiece

        self.a = load_encoding(bpe_file)
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.a_lengths = np.array([len(self.a.decode_single_token_bytes(i)) for i in range(self.a.n_vocab)])
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.b_lengths = np.array([len(piece) for piece in self.b_bytes])
        self.ids = max(len(self.a_lengths), len(self.b_lengths))
        #: Each id as text, followed by each mark.
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(self.ids)]

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of each text by A and by B.  A text that B changes, for example by composing letters, has none."""
        none = np.zeros(0, np.int64)
        found = []
        for text, ids in zip(texts, self.b.encode(texts, num_threads=1)):
            same = b"".join(map(self.b_bytes.__getitem__, ids)) == (" " + text).encode()
            found.append((token_ids(" " + text, self.a, named=False).astype(np.int64), np.array(ids, np.int64)) if text and same else (none, none))
        return found


def aligned(a_lengths: np.ndarray, b_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and links of tokens that cut the same bytes, given the lengths of the tokens of A and B.

    Returns the group number of each A token and of each B token, and the A and B positions of each link.
    """
    sides = np.repeat([0, 1], [len(a_lengths), len(b_lengths)])
    ends = np.concatenate([np.cumsum(a_lengths), np.cumsum(b_lengths)])
    starts = ends - np.concatenate([a_lengths, b_lengths])
    order = np.lexsort((sides, starts))
    starts, reached, from_b = starts[order], np.maximum.accumulate(ends[order]), sides[order] == 1
    first = np.append(True, starts[1:] >= reached[:-1])[: len(starts)]
    groups = np.cumsum(first) - 1
    # The tokens that lie over a place are the last of each side that began there or before.
    last_here = np.append(starts[1:] > starts[:-1], True)[: len(starts)]
    a_over, b_over = np.cumsum(~from_b) - 1, np.cumsum(from_b) - 1
    return groups[~from_b], groups[from_b], a_over[last_here], b_over[last_here]


def written_groups(a_ids: np.ndarray, b_ids: np.ndarray, a_groups: np.ndarray, b_groups: np.ndarray, vocabularies: Vocabularies) -> list[str]:
    """All ids by group, A before B, each with the mark that follows it: ``a1,a2|b1;a3|b2,b3;``."""
    keys = np.concatenate([a_groups * 2, b_groups * 2 + 1])
    order = np.argsort(keys, kind="stable")
    keys, ids = keys[order], np.concatenate([a_ids, b_ids])[order]
    mark = np.where(keys == np.append(keys[1:], -1), 0, 1 + keys % 2)
    return list(map(vocabularies.written.__getitem__, (mark * vocabularies.ids + ids).tolist()))


def align_block(doc_ids: list, texts: list[str], vocabularies: Vocabularies) -> dict[str, list]:
    """A row for each of some whole texts: ``TEXT_COLUMNS`` and, but for the number of the block, ``BLOCK_COLUMNS``.

    ``pairs`` are the distinct id pairs of all links and ``times`` their numbers; only the first text's row holds them.
    ``spots`` are the positions in ``pairs`` of the text's own pairs, ``often`` its links that hold each.
    """
    encoded = vocabularies.encode(texts)
    a_ids, b_ids = (np.concatenate([ids[side] for ids in encoded]) for side in (0, 1))
    a_groups, b_groups, a_linked, b_linked = aligned(vocabularies.a_lengths[a_ids], vocabularies.b_lengths[b_ids])
    written = written_groups(a_ids, b_ids, a_groups, b_groups, vocabularies)

    # A text has equally many bytes on both sides, so no group or link reaches over two texts.
    a_ends, b_ends = (np.cumsum([len(ids[side]) for ids in encoded]) for side in (0, 1))
    group_ends, link_ends = np.append(0, a_groups + 1)[a_ends], np.searchsorted(a_linked, a_ends)
    pairs, spots = np.unique(a_ids[a_linked] * B_IDS + b_ids[b_linked], return_inverse=True)
    of_text = np.repeat(np.arange(len(texts)), np.diff(link_ends, prepend=0))
    own, often = np.unique(of_text * max(len(pairs), 1) + spots, return_counts=True)
    own_text, spots = np.divmod(own, max(len(pairs), 1))

    token_ends = [0, *(a_ends + b_ends).tolist()]
    groups = ["".join(written[a:b])[:-1] for a, b in zip(token_ends, token_ends[1:])]
    counts = {name: np.diff(ends, prepend=0) for name, ends in zip(MEASURES, (a_ends, b_ends, group_ends, link_ends))}
    cuts, others = np.searchsorted(own_text, np.arange(1, len(texts))), [None] * (len(texts) - 1)
    return {"doc_id": doc_ids, **counts, "groups_sha256": [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups],
            "spots": np.split(spots, cuts), "often": np.split(often, cuts),
            "pairs": [pairs, *others], "times": [np.bincount(spots, often, len(pairs)).astype(np.int64), *others]}


def aligned_texts(docs: DataFrame, bpe_file: str, piece_file: str) -> DataFrame:
    """One row per document, as ``align_block`` describes it, with the number of its ``block``."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabularies, block = None, TaskContext.get().partitionId() << 32
        for batch in batches:
            vocabularies = vocabularies or Vocabularies(bpe_file, piece_file)
            texts = batch["text"].fillna("")
            for _, part in texts.groupby(texts.str.len().cumsum() // BLOCK_CHARS):
                yield pd.DataFrame(align_block(batch["doc_id"][part.index].tolist(), part.tolist(), vocabularies)).assign(block=block)
                block += 1

    fields = T._parse_datatype_string(f"{TEXT_COLUMNS}, {BLOCK_COLUMNS}").fields
    return docs.select("doc_id", "text").mapInPandas(rows, T.StructType([docs.schema["doc_id"], *fields]))


def with_link_sums(texts: DataFrame, told: DataFrame) -> DataFrame:
    """``texts`` with ``n_best``, how many links hold the most frequent pair of their B id, and ``count_sum``, the sum of all links' counts.

    ``told`` has the ``count`` of each pair of the block ``of_block``, by its position ``at``, and whether it is the ``best`` of its B id.
    """

    def summed(texts: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        told = told.sort_values("at")
        of_text = np.repeat(np.arange(len(texts)), texts["spots"].map(len))
        at, often = np.concatenate(texts["spots"].tolist()), np.concatenate(texts["often"].tolist()).astype(np.int64)
        sums = np.zeros((2, len(texts)), np.int64)
        if len(at):
            np.add.at(sums[0], of_text, often * told["best"].to_numpy(np.int64)[at])
            np.add.at(sums[1], of_text, often * told["count"].to_numpy(np.int64)[at])
        return texts.drop(columns=["block", "spots", "often"]).assign(n_best=sums[0], count_sum=sums[1])

    kept = [field for field in texts.schema if field.name not in ("block", "spots", "often")]
    schema = T.StructType([*kept, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])
    return texts.groupBy("block").cogroup(told.groupBy("of_block")).applyInPandas(summed, schema)


def align_tokenizers(docs: DataFrame, bpe_file: str, piece_file: str) -> DataFrame:
    """How the tokens of two tokenizers match: one row per row of ``docs``.

    ``n_a`` and ``n_b`` count its tokens, ``n_groups`` the places where tokens of both end, ``n_links`` the overlaps.
    ``n_best`` counts links whose id pair is the most frequent one of its B id in all documents (ties included),
    ``count_sum`` sums the frequencies of all links' pairs.  ``groups_sha256`` is a digest of the ids by group.
    A null or empty text, and one that B does not keep as it is, has no tokens: zeros and an empty digest.
    """
    texts = staged(aligned_texts(docs, bpe_file, piece_file), "aligned-texts")
    listed = texts.select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("at", "pair")).select("block", "at", "pair.*")
    counts = listed.groupBy("pairs").agg(F.sum("times").alias("count"))
    of_b = Window.partitionBy(F.col("pairs") % B_IDS)
    counts = staged(counts.withColumn("best", F.col("count") == F.max("count").over(of_b)), "aligned-pairs")
    told = listed.join(counts, "pairs").select(F.col("block").alias("of_block"), "at", "count", "best")
    return with_link_sums(texts.drop("pairs", "times"), told).select("doc_id", *MEASURES, "n_best", "count_sum", "groups_sha256")


def alignment_report(spark, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of the byte-level and the sentencepiece tokens of ``documents``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return align_tokenizers(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
