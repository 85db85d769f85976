from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

from reelhouse.llm import packing, token_alignment, token_count
from tests.llm.inputs import ODD_TEXTS, documents, odd_documents

TEXTS = [*ODD_TEXTS[:6], "x" * 3000, "  two  spaces ", "▁ marks▁", "line\nbreak\r\n\ttab", "é" * 40, "é ​\x1c\x85 　",
         "don't 12345 <s> </s> <|endoftext|> end", "the cat and the cat", "the cat and the dog", "the cat and the cat"]


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _tokens(text):
    """Ids with the bytes each stands for, from the libraries alone."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    a = Tokenizer.from_file(_path(packing.TOKENIZER))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=_path(token_count.MODEL))
    letters = {}
    for byte in range(256):  # how a byte-level vocabulary writes each byte
        kept = 33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174
        letters[chr(byte) if kept else chr(256 + sum(k < 33 or 126 < k < 161 or k == 173 for k in range(byte)))] = byte
    assert decoders.ByteLevel().decode(["Ġa"]) == " a" and letters["Ġ"] == 32
    sides = [[(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids],
             [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
              for i in b.encode(text)]]
    whole = (" " + text).encode()
    return sides if text and all(b"".join(t for _, t in side) == whole for side in sides) else [[], []]


def _ranges(side):
    at = 0
    for i, token in side:
        yield i, at, at + len(token)
        at += len(token)


def _expected(texts):
    rows, pairs = [], Counter()
    for text in texts:
        a, b = (list(_ranges(side)) for side in _tokens(text or ""))
        links = [(i, j) for i, lo, hi in a for j, start, end in b if lo < end and start < hi]
        pairs.update(links)
        cuts = sorted({hi for _, _, hi in a} & {hi for _, _, hi in b})
        groups, low = [], 0
        for high in cuts:
            groups.append("|".join(",".join(str(i) for i, lo, _ in side if low <= lo < high) for side in (a, b)))
            low = high
        rows.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    highest = {}
    for (_, j), n in pairs.items():
        highest[j] = max(n, highest.get(j, 0))
    return [(n_a, n_b, n_groups, len(links), sum(pairs[x] == highest[x[1]] for x in links), sum(pairs[x] for x in links), digest)
            for n_a, n_b, n_groups, links, digest in rows]


@pytest.mark.parametrize("common,together", [(token_alignment.COMMON, token_alignment.TOGETHER), (12, 30), (0, 30)])
def test_links_equal_comparing_all_tokens(spark, monkeypatch, common, together):
    monkeypatch.setattr(token_alignment, "TOGETHER", together)
    found = token_alignment.align_tokens(documents(spark, TEXTS), _path(packing.TOKENIZER), _path(token_count.MODEL),
                                         common=common).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == _expected(TEXTS)


def test_odd_documents_are_aligned(spark):
    docs = odd_documents(spark)
    paths = _path(packing.TOKENIZER), _path(token_count.MODEL)
    found = token_alignment.align_tokens(docs, *paths)
    assert found.count() == docs.count() and found.filter("doc_id is null").count() == 2
    assert token_alignment.align_tokens(docs.limit(0), *paths).count() == 0
    assert token_alignment.align_tokens(docs, *paths, id_col="kept").select("kept").distinct().count() == 1


def test_long_white_space_is_tokenized():
    with open(_path(packing.TOKENIZER), encoding="utf-8") as file:
        tokenizer = packing.ByteTokenizer(file.read())
    text = "a" + " " * 2_000_000 + "\n" * 1_000_000 + "b"
    assert tokenizer.ids(text).tolist() == tokenizer.library.encode(text, add_special_tokens=False).ids
