"""Align the tokens that two tokenizers give for the same texts.

Both tokenizers cut a text into pieces of its bytes.  All pieces of a batch of texts, of
both sides, are sorted by where they start; a running maximum over their ends tells where
groups break: at pieces that start no earlier than everything before them has ended.
Within a group each piece is linked with the piece of the other side that is open where it
starts, which gives every overlapping pair once.

How often two ids are linked is counted over all texts.  Every text then needs the counts
of its own pairs.  At most ``COMMON`` pairs can each hold one in ``COMMON`` of all links;
these go to every task, so that no pair of everyday words makes a join key hot, and only
the rarer pairs are exchanged.

Texts that are null or empty, or that a tokenizer doesn't give back byte by byte, have no
tokens and count nothing.  Repeated rows are counted as often as they occur, extra columns
ignored.  Memory grows with the longest text, by some 200 bytes for each of its tokens.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import read, stage, text_or_empty
from reelhouse.llm.packing import TOKENIZER, ByteTokenizer
from reelhouse.llm.token_count import BOUNDARY, MODEL

COMMON = 100_000
TOGETHER = 400_000  # characters of text aligned at once

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


class PieceTokenizer:
    """The ids of a SentencePiece model and the bytes that each stands for."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        self.token_bytes = [
            bytes([int(self.library.id_to_piece(i)[3:5], 16)]) if self.library.is_byte(i)
            else self.library.id_to_piece(i).replace(BOUNDARY, " ").encode()
            for i in range(self.library.get_piece_size())]

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.library.encode(text), np.int64)


class Aligner:
    """Groups and links of texts under two tokenizers, A and B."""

    def __init__(self, byte_file: str, piece_model: bytes):
        self.a = ByteTokenizer(byte_file, special_as_text=True)
        self.b = PieceTokenizer(piece_model)
        self.lengths = [np.array([len(t) for t in side.token_bytes], np.int64) for side in (self.a, self.b)]
        self.n_b_ids = len(self.b.token_bytes)
        names = [str(i) for i in range(max(map(len, self.lengths)))]
        #: an id as text, with what follows it: a token of its side, the other side, a group, nothing
        self.written = np.array([[name + mark for name in names] for mark in (",", "|", ";", "")], object)

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both sides, none if one of them loses a byte of the text."""
        none = np.empty(0, np.int64)
        if not text:
            return none, none
        given = f" {text}".encode()
        a, b = self.a.ids(f" {text}").astype(np.int64), self.b.ids(text)
        for ids, side in ((a, self.a), (b, self.b)):
            if b"".join(map(side.token_bytes.__getitem__, ids.tolist())) != given:
                return none, none
        return a, b

    def align(self, texts: list[str]) -> tuple[dict[str, np.ndarray], list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Counts and digests of ``texts``, and the links: text, pair of ids, how often."""
        n = len(texts)
        sides = list(zip(*[self.tokens(text) for text in texts])) if n else [(), ()]
        size = [np.array([len(ids) for ids in side], np.int64) for side in sides]
        text_of = np.concatenate([np.repeat(np.arange(n), s) for s in size])
        ids = np.concatenate([np.empty(0, np.int64), *sides[0], *sides[1]])
        is_b = np.repeat([0, 1], [size[0].sum(), size[1].sum()])
        # The texts lie one after another, so no piece of one reaches into the next.
        length = np.where(is_b == 1, self.lengths[1].take(ids, mode="clip"), self.lengths[0].take(ids, mode="clip"))
        end = np.concatenate([np.cumsum(length[is_b == side]) for side in (0, 1)])
        start = end - length

        order = np.lexsort((is_b, start))
        start, end, is_b, ids, text_of = (x[order] for x in (start, end, is_b, ids, text_of))
        reached = np.maximum.accumulate(end)
        breaks = np.ones(len(order), bool)
        breaks[1:] = start[1:] >= reached[:-1]
        group = np.cumsum(breaks)

        at = np.arange(len(order))
        last = [np.maximum.accumulate(np.where(is_b == side, at, -1)) for side in (0, 1)]
        other = np.where(is_b == 1, last[0], last[1])
        linked = np.flatnonzero((other >= 0) & (end[other] > start))
        other = other[linked]
        a = np.where(is_b[linked] == 1, ids[other], ids[linked])
        b = np.where(is_b[linked] == 1, ids[linked], ids[other])
        n_pairs = len(self.lengths[0]) * self.n_b_ids
        pairs, times = np.unique(text_of[linked] * n_pairs + a * self.n_b_ids + b, return_counts=True)

        counts = {"n_a": size[0], "n_b": size[1], "n_groups": np.bincount(text_of[breaks], minlength=n),
                  "n_links": np.bincount(text_of[linked], minlength=n)}
        return (counts, self._digests(n, group * 2 + is_b, ids, text_of),
                pairs // n_pairs, pairs % n_pairs, times)

    def _digests(self, n: int, place: np.ndarray, ids: np.ndarray, text_of: np.ndarray) -> list[str]:
        """For each text the hash of its groups, written as ``a1,a2|b1;a3|b2,b3``."""
        order = np.argsort(place, kind="stable")
        place, ids, text_of = place[order], ids[order], text_of[order]
        mark = np.full(len(ids), 3)
        mark[:-1] = np.where(text_of[1:] != text_of[:-1], 3,
                             np.where(place[1:] == place[:-1], 0, np.where(place[:-1] % 2 == 0, 1, 2)))
        words = self.written[mark, ids].tolist()
        cuts = np.searchsorted(text_of, np.arange(n + 1)).tolist()
        return [hashlib.sha256("".join(words[lo:hi]).encode()).hexdigest() if hi > lo else ""
                for lo, hi in zip(cuts, cuts[1:])]


def _in_parts(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Runs of ``texts`` of about ``TOGETHER`` characters, or one longer text."""
    first, chars = 0, 0
    for at, text in enumerate(texts):
        if at > first and chars + len(text) > TOGETHER:
            yield first, at
            first, chars = at, 0
        chars += len(text)
    if first < len(texts):
        yield first, len(texts)


def link_tokens(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Each row's id, :data:`COUNTS`, ``groups_sha256``, and its linked ``pairs`` with their ``times``.

    A pair is the A id times the number of B ids, plus the B id.
    """
    with open(byte_path, encoding="utf-8") as file:
        byte_file = file.read()
    with open(piece_path, "rb") as file:
        piece_model = file.read()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_file, piece_model)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for lo, hi in _in_parts(texts):
                counts, digests, text_of, pairs, times = aligner.align(texts[lo:hi])
                cuts = pa.array(np.searchsorted(text_of, np.arange(hi - lo + 1)), pa.int32())
                yield pa.RecordBatch.from_pydict({
                    "row": batch.column("row")[lo:hi], id_col: batch.column(id_col)[lo:hi],
                    **{name: pa.array(counts[name], pa.int64()) for name in COUNTS}, "groups_sha256": pa.array(digests),
                    "pairs": pa.ListArray.from_arrays(cuts, pa.array(pairs, pa.int64())),
                    "times": pa.ListArray.from_arrays(cuts, pa.array(times, pa.int64()))})

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col), text_or_empty(text_col).alias("text"))
    return texts.mapInArrow(align, f"row long, `{id_col}` {texts.schema[id_col].dataType.simpleString()}, "
                            + ", ".join(f"{name} long" for name in COUNTS)
                            + ", groups_sha256 string, pairs array<long>, times array<long>")


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id",
                 text_col: str = "text", common: int = COMMON) -> DataFrame:
    """One row per row of ``docs``: id, :data:`COUNTS`, ``n_best``, ``count_sum`` and ``groups_sha256``.

    A link's count is how many links of all texts join the same two ids.  ``count_sum`` adds
    them up over a text's links; ``n_best`` is how many links have the highest count of
    their B id.
    """
    found = stage(link_tokens(docs, byte_path, piece_path, id_col, text_col), "token-links")
    n_b_ids = len(PieceTokenizer(open(piece_path, "rb").read()).token_bytes)
    links = found.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    counts = stage(links.groupBy("pair").agg(F.sum("times").alias("count"))
                   .withColumn("b", F.col("pair") % n_b_ids), "pair-counts")
    highest = F.broadcast(counts.groupBy("b").agg(F.max("count").alias("highest")))  # a row for each B id at most
    counts = counts.join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    n_links = found.agg(F.sum("n_links")).first()[0] or 0
    is_common = F.col("count") * common >= n_links  # true for ``common`` pairs at most
    everywhere = F.broadcast(counts.filter(is_common))
    judged = links.join(everywhere, "pair").unionByName(
        links.join(F.broadcast(everywhere.select("pair")), "pair", "left_anti")
        .join(counts.filter(~is_common), "pair"))
    sums = judged.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
                                     F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    return found.select("row", id_col, *COUNTS, "groups_sha256").join(sums, "row", "left").select(
        id_col, *COUNTS, F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def alignment_of_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a piece vocabulary line up in every document."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokens(read(spark, folder, "documents"), os.path.join(tokenizers, TOKENIZER),
                        os.path.join(tokenizers, MODEL))
