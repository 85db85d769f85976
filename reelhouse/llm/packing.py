"""Pack tokenized documents into as few training sequences as possible.

A document is its token ids and one separator.  Only documents longer than a
sequence are cut; all pieces but the first then fill a sequence.  The pieces are dealt
into groups of bounded size and each group is packed by best-fit decreasing.  Lower
bounds from dual feasible functions tell how many sequences a group needs at least.
A group that needs more than its bound, rounded up, is dealt anew with other such
groups.  Of a group that meets it, only the emptiest sequences are opened again, as
many as hold the space that the bound leaves; the rest of its packing stands.  This
ends when what is left fits into one group, or when a round saves no sequence.

Null texts count as empty and consist of the separator.  Repeated rows are packed as
often as they occur, extra columns ignored; an empty table gives no sequences.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import read, stage, text_or_empty

TOKENIZER = "byte_bpe_50k.json"
CAPACITY = 2048
SEPARATOR = 0
GROUP = 50_000  # pieces packed together

PIECES = "doc_id {id}, piece int, start long, length long, ids_crc32 long"
PLACES = ", sequence_id long, offset long, open boolean"
#: Characters on whose classes all tokenizer libraries agree: Latin text and its punctuation.
UNUSUAL = re.compile("[^\t\n\r -~¡-ɏ‐-‧]")
SPACES = 10_000
LONG_SPACE = re.compile(rf"\s{{{SPACES}}}")
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteTokenizer:
    """The ids that ``tokenizers`` gives for a byte-level BPE file, faster.

    The file's ids follow the order of its merges, so ``tiktoken`` gives the same
    ids from the vocabulary alone.  Texts with special tokens, with characters
    outside :data:`UNUSUAL`'s range or with very long white space, which ``tiktoken``
    can't split, go through ``tokenizers`` itself.  With ``special_as_text`` the strings
    of special tokens are text like any other.
    """

    def __init__(self, file: str, special_as_text: bool = False):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_str(file)
        self.library.encode_special_tokens = special_as_text
        special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in printable}
        byte_of |= {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in byte_of.values())}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in self.library.get_vocab(False).items()
                 if token not in special}
        self.special = [] if special_as_text else special
        #: what each id stands for
        self.token_bytes = [b""] * self.library.get_vocab_size()
        for token, i in ranks.items():
            self.token_bytes[i] = token
        self.fast = tiktoken.Encoding("vocabulary", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        if (UNUSUAL.search(text) or any(token in text for token in self.special)
                or len(text) > SPACES and LONG_SPACE.search(text)):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text)


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of all documents: ``piece`` from 0, ``start`` in the document, ``length``, ``ids_crc32``."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_file = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(tokenizer_file)
        for batch in batches:
            rows = []
            for at, text in enumerate(batch.column("text").to_pylist()):
                ids = np.append(tokenizer.ids(text), SEPARATOR).astype("<u4")
                first = len(ids) % capacity or capacity
                cuts = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(at, n, a, b - a, zlib.crc32(ids[a:b].tobytes())) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            found = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(found[0])), "piece": pa.array(found[1], pa.int32()),
                "start": pa.array(found[2]), "length": pa.array(found[3]), "ids_crc32": pa.array(found[4])})

    texts = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
    return texts.mapInArrow(cut, PIECES.format(id=texts.schema["doc_id"].dataType.simpleString()))


def least_sequences(counts: np.ndarray, capacity: int) -> float:
    """A number of sequences that no packing can go below, not rounded up.

    ``counts[l]`` pieces have length l.  Each dual feasible function maps lengths so
    that whatever fits into one sequence still sums to at most 1.
    """
    length = np.arange(capacity + 1)
    pieces, tokens = np.cumsum(counts), np.cumsum(counts * length)
    best = tokens[-1] / capacity
    t = np.arange(1, capacity // 2 + 1)  # lengths above capacity - t count as 1, those below t as 0
    best = max(best, np.max(pieces[-1] - pieces[capacity - t]
                            + (tokens[capacity - t] - tokens[t - 1]) / capacity, initial=0))
    for k in range(1, 21):
        exact = (k + 1) * length % capacity == 0
        mapped = np.where(exact, length / capacity, (k + 1) * length // capacity / k)
        best = max(best, float(mapped @ counts))
    return float(best)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, and the space left in each sequence.

    A piece goes where the least space is left that holds it; bit s of ``spaces`` tells
    whether some sequence has s left.
    """
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_space, spaces, used = [[] for _ in range(capacity + 1)], 0, []
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            at = with_space[space].pop()
            if not with_space[space]:
                spaces ^= 1 << space
        else:
            space, at = capacity, len(used)
            used.append(0)
        sequence[i], offset[i] = at, used[at]
        used[at] += length
        if space > length:
            with_space[space - length].append(at)
            spaces |= 1 << (space - length)
    return sequence, offset, capacity - np.array(used, np.int64)


def pack(pieces: DataFrame, capacity: int = CAPACITY, group: int = GROUP) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of each in a sequence."""
    kind = pieces.schema["doc_id"].dataType.simpleString()

    def pack_group(pieces: pa.Table) -> pa.Table:
        lengths, rows = pieces.column("length").to_numpy(), pieces.column("row").to_numpy()
        sequence, offset, space = best_fit_decreasing(lengths, capacity)
        bound = least_sequences(np.bincount(lengths, minlength=capacity + 1), capacity)
        gap = len(space) - bound
        opened = np.full(len(space), gap >= 1 - 1e-9)
        if 1e-9 < gap < 1 - 1e-9:
            emptiest = np.argsort(-space, kind="stable")
            opened[emptiest[:np.searchsorted(np.cumsum(space[emptiest]), gap * capacity - 1e-6) + 1]] = True
        first = np.full(len(space), np.iinfo(np.int64).max)
        np.minimum.at(first, sequence, rows)
        return (pieces.drop_columns("group").append_column("sequence_id", pa.array(first[sequence]))
                .append_column("offset", pa.array(offset)).append_column("open", pa.array(opened[sequence])))

    waiting = stage(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    schema = f"{PIECES.format(id=kind)}, row long{PLACES}"
    n_sequences = lambda packed: packed.filter("offset = 0").count()
    done, turn, last = [], 0, None
    while True:
        turn += 1
        groups = max(1, -(-waiting.count() // group))
        packed = stage(waiting.withColumn("group", F.pmod(F.xxhash64(F.lit(turn), "row"), F.lit(groups)))
                       .groupBy("group").applyInArrow(pack_group, schema), "packed")
        if groups == 1 or last is not None and n_sequences(packed) >= n_sequences(last):
            done.append(packed if groups == 1 else last)
            return reduce(DataFrame.unionByName, done).drop("row", "open")
        done.append(packed.filter(~F.col("open")))
        last = packed.filter("open")
        waiting = last.drop("sequence_id", "offset", "open")


def packed_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """The packing of all documents, a row for each piece."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack(tokenized_pieces(docs, path))


def packing_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return packed_documents(read(spark, folder, "documents"))
