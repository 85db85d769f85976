"""Made-up documents for the tests, odd ones among them."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, size int, kept string"

#: Texts that operators must cope with: none, empty, blank, one word, signs, other alphabets, very long.
ODD_TEXTS = [None, "", " \t\n", "word", "a b c", "𝒳 漢字 кириллица 🙂", "x" * 30_000, "one two " * 9_000]


def documents(spark, texts, ids=None, sources=None):
    """Rows of a documents table with further columns whose names operators use themselves."""
    ids = ids if ids is not None else range(len(texts))
    sources = sources or ["web"] * len(texts)
    return spark.createDataFrame(
        [(i, t, "en", s, len(t or ""), "x", 1, "y") for i, t, s in zip(ids, texts, sources)], SCHEMA)


def odd_documents(spark):
    """The odd texts, rows that repeat, an id used twice and rows without an id."""
    return documents(spark, [*ODD_TEXTS, "same row", "same row", "text of one", "text of another", "no id", "no id"],
                     [*range(len(ODD_TEXTS)), 50, 50, 60, 60, None, None],
                     [*["web"] * 6, None, "books", "web", "web", "books", None, None, None])
