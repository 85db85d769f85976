from __future__ import annotations

import os
import zlib
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelhouse.llm import near_dedup, packing, token_count, vector_search
from tests.llm.inputs import ODD_TEXTS, documents, odd_documents

TEXTS = [*ODD_TEXTS[:6], "x" * 3000, "  two  spaces ", "▁ marks▁", "line\nbreak\r\n\ttab", "don't 12345 <s> </s> <|endoftext|> end",
         "é" * 40, "é ​\x1c\x85 　"]


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# --- vectors ----------------------------------------------------------------------------

def test_search_equals_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 60)
    monkeypatch.setattr(vector_search, "BATCH", 7)
    vectors = np.random.default_rng(3).normal(size=(400, 6)).round(1)
    vectors[200:260] = vectors[0]  # ties
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    table = spark.createDataFrame(rows + [(1000 + i, v, 0) for i, v in enumerate(odd)],
                                  "vec_id long, embedding array<double>, score int")
    got = {}
    for r in vector_search.search(table, vector_search.F.col("id") % 20 == 0, top=9).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    whole = np.floor(64 * vectors).astype(int)
    assert sorted(got) == list(range(0, 400, 20))
    for q, found in got.items():
        best = sorted((-int(whole[i] @ whole[q]), i) for i in range(400) if i != q)[:9]
        assert sorted(found) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert vector_search.search(table.limit(0), vector_search.F.lit(True)).count() == 0


# --- tokens -----------------------------------------------------------------------------

@cache
def _pieces():
    from sentencepiece import SentencePieceProcessor

    with open(_path(token_count.MODEL), "rb") as file:
        return SentencePieceProcessor(model_file=_path(token_count.MODEL)), token_count.WordCounts(file.read())


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab e▁ \n\t<s>/é漢🙂th.1"), max_size=40))
def test_counts_by_word_equal_the_library(text):
    library, counts = _pieces()
    assert counts.of(text) == len(library.encode(text))


def test_token_counts_of_odd_texts(spark):
    library, _ = _pieces()
    got = token_count.count_tokens(documents(spark, TEXTS), _path(token_count.MODEL)).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_tokens) for r in got] == [
        (len((t or "").encode()), len(library.encode(t or ""))) for t in TEXTS]
    assert token_count.count_tokens(odd_documents(spark).limit(0), _path(token_count.MODEL)).count() == 0


# --- packing --------------------------------------------------------------------------------

def test_pieces_hold_the_ids_of_the_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(_path(packing.TOKENIZER))
    pieces = packing.tokenized_pieces(documents(spark, TEXTS), _path(packing.TOKENIZER), 16)
    got = [tuple(r) for r in pieces.orderBy("doc_id", "piece").collect()]
    want = []
    for i, text in enumerate(TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for n, length in enumerate([len(ids) % 16 or 16] + [16] * ((len(ids) - 1) // 16)):
            want.append((i, n, at, length, zlib.crc32(ids[at:at + length].tobytes())))
            at += length
    assert got == want


@pytest.mark.parametrize("group", [40, 50_000])
def test_sequences_are_full_and_gapless(spark, group):
    lengths = np.random.default_rng(5).integers(1, 65, 700).tolist()
    pieces = spark.createDataFrame([(i % 600, 0, 0, n, 0) for i, n in enumerate(lengths)],
                                   "doc_id long, piece int, start long, length long, ids_crc32 long")
    rows = packing.pack(pieces, 64, group).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert sorted(r.length for r in rows) == sorted(lengths)
    bound = packing.least_sequences(np.bincount(lengths, minlength=65), 64)
    assert bound <= len(sequences)
    if group == 50_000:
        assert len(sequences) <= np.ceil(bound) + 1
    else:  # groups far too small to pack well alone gain from exchanging pieces
        alone = [packing.best_fit_decreasing(np.array(lengths[at::18]), 64)[2] for at in range(18)]
        assert len(sequences) < sum(map(len, alone))


def test_large_ids_keep_their_digits_beside_null_ids(spark):
    docs = documents(spark, ["a b", "c"], [2 ** 62 + 1, None])
    assert {r.doc_id for r in packing.packed_documents(docs).collect()} == {2 ** 62 + 1, None}


def test_bound_counts_pieces_that_cannot_share():
    assert packing.least_sequences(np.bincount([6] * 5, minlength=11), 10) == 5
    assert packing.least_sequences(np.bincount([4] * 6, minlength=11), 10) >= 2.4
    assert packing.least_sequences(np.zeros(11, int), 10) == 0


def test_odd_documents_are_packed(spark):
    docs = odd_documents(spark)
    assert packing.packed_documents(docs).filter("piece = 0").count() == 14
    assert packing.packed_documents(docs.limit(0)).count() == 0


# --- near copies ------------------------------------------------------------------------------

def _set(text):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


@pytest.mark.parametrize("block", [6, 8192])
def test_near_copies_equal_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    random = np.random.default_rng(8)
    words = [f"w{i}" for i in range(3000)]
    passage = random.choice(words, 60).tolist()
    texts = []
    for _ in range(12):  # groups of edited copies about the limit, each text with a common passage
        base = random.choice(words, random.integers(5, 200)).tolist()
        for _ in range(random.integers(1, 12)):
            copy = list(base)
            for at in random.integers(0, len(base), max(1, len(base) // 50)):
                copy[at] = str(random.choice(words))
            texts.append(" ".join(copy if random.random() < 0.5 else passage + copy))
    texts += ["A b", "a  B", "a", None, "", " "]
    rows = near_dedup.near_copies(documents(spark, texts)).collect()
    sets, component = [_set(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows) == [
        (i, len(s), c, i == c) for i, (s, c) in enumerate(zip(sets, component))]


def test_one_document_of_each_group_stays(spark):
    docs = odd_documents(spark)
    kept = near_dedup.drop_near_copies(docs)
    assert kept.schema == docs.schema and kept.count() == 12  # two rows repeat others
    assert near_dedup.near_copies(docs.limit(0)).count() == 0
