"""Count the tokens of texts under a SentencePiece BPE vocabulary.

No piece of such a vocabulary holds a word boundary other than at its start, so
merges never cross from one word to the next and a text has as many tokens as its
words have one by one.  Before any text is read, every piece is encoded alone; the
words that come out as a single token are counted by looking them up, and only the
rest goes through the library's merges, once for each distinct word in a while.

Null texts count as empty, empty texts have no tokens.  Repeated rows are counted
as they are, extra columns ignored.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import read, text_or_empty

MODEL = "piece_bpe_32k.model"
LIMIT = 4096
BOUNDARY = "▁"  # how the vocabulary writes a space
WORDS = re.compile(" *[^ ]+| +$")  # a word with the spaces before it; trailing spaces
REMEMBERED = 500_000  # distinct words whose counts a task keeps


class WordCounts(dict):
    """Tokens of a word that starts with its boundary; merges words it doesn't know."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        if any(BOUNDARY in piece.lstrip(BOUNDARY) for piece in pieces):
            raise ValueError("a piece of this vocabulary spans words; its texts can't be counted by word")
        words = [piece.replace(BOUNDARY, " ") for piece in pieces if piece.startswith(BOUNDARY)]
        # The library puts a boundary before each text, so a word is encoded without its own.
        self.whole = {word: 1 for word, ids in zip(words, self.library.encode([w[1:] for w in words]))
                      if len(ids) == 1}
        super().__init__(self.whole)

    def __missing__(self, word: str) -> int:
        n = len(self.library.encode(word[1:])) if len(word) > 1 else 1  # a boundary alone is a token
        if len(self) >= len(self.whole) + REMEMBERED:
            self.clear()
            self.update(self.whole)
        if len(word) <= 64:
            self[word] = n
        return n

    def of(self, text: str) -> int:
        if not text:
            return 0
        return sum(map(self.__getitem__, WORDS.findall(" " + text.replace(BOUNDARY, " "))))


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_bytes`` of UTF-8 and ``n_tokens``.

    The model file is read once, where the job is started, and sent with the tasks.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = WordCounts(model)
        for texts in batches:
            yield texts.map(counts.of).astype("int64")

    text = text_or_empty(text_col)
    return docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"),
                       tokens(text).alias("n_tokens"))


def tokens_of_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The length of every document in tokens, and whether it passes the context limit."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL)
    return count_tokens(read(spark, folder, "documents"), path).withColumn(
        "over_limit", F.col("n_tokens") > LIMIT)
