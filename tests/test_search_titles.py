"""Searches matched to titles, against comparing every text with every title."""

from __future__ import annotations

import random

import pytest

from reelhouse.operators.search_titles import search_title_matches


def edits_between(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def comparable(text: str | None) -> str:
    return "".join(c for c in (text or "").lower() if c not in " \t\n\v\f\r")


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_finds_the_nearest_title(spark, max_edits):
    draw = random.Random(max_edits)
    word = lambda: "".join(draw.choice("abé") for _ in range(draw.randrange(8)))
    titles = [(f"c{n}", word()) for n in range(40)] + [("x1", "The Long Way"), ("x2", "the longway"), ("x3", None)]
    searches = [(word(), draw.choice([None, "c1"])) for _ in range(200)] + [
        (" THE long\tway", "x1"), ("the lnog way", None), ("the long wa", None), ("", "c1"), (None, "c1"), ("ab" * 5000, None)]
    found = search_title_matches(spark.createDataFrame(searches, "query string, clicked_content_id string"),
                                 spark.createDataFrame(titles, "content_id string, title string"), max_edits)
    expected = set()
    for text in {comparable(q) for q, _ in searches} - {""}:
        clicks = [c for q, c in searches if comparable(q) == text]
        near = [] if len(text) > 100 else [(edits_between(text, t), t) for t in {comparable(t) for _, t in titles} - {""}]
        edits, title = min((n for n in near if n[0] <= max_edits), default=(None, None))
        same = sum(comparable(t) == title for _, t in titles)
        expected.add((text, len(clicks), sum(c is not None for c in clicks), title, edits, same))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(expected) and set(rows) == expected
