"""Match what viewers type to the titles of the catalog, misspellings included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparable(text: str) -> Column:
    """Lower case without ASCII white space; empty texts become NULL."""
    return F.nullif(F.regexp_replace(F.lower(text), r"[\x20\x09-\x0D]+", ""), F.lit(""))


def _piece(text: str, length: Column, number: Column, pieces: int, shift: Column) -> Column:
    """The ``number``-th of the ``pieces`` parts of a title of ``length``, read from ``text`` moved by ``shift``.

    NULL where the part would begin before the text or end after it.
    """
    start = F.floor(length * number / pieces).cast("int")
    size = F.floor(length * (number + 1) / pieces).cast("int") - start
    begin = start + shift
    inside = (begin >= 0) & (begin + size <= F.length(text))
    return F.when(inside, F.xxhash64(length, number, F.substring(F.col(text), begin + 1, size)))


def search_title_matches(searches: DataFrame, dim_content: DataFrame, max_edits: int = 1) -> DataFrame:
    """For every text searched the nearest title at most ``max_edits`` characters away.

    An edit adds, drops or replaces one character.  A title is cut into one part more than
    there may be edits, so at least one part stays whole in a misspelling, at most
    ``max_edits`` places away.  Texts are joined on these parts and only those that share
    one are compared, so the work grows with the texts and not with their pairs.  Ties go
    to the first title in code point order; texts without a match keep NULLs.
    """
    pieces = max_edits + 1
    numbers = F.sequence(F.lit(0), F.lit(max_edits))
    moves = F.sequence(F.lit(-max_edits), F.lit(max_edits))
    titles = (dim_content.select(comparable("title").alias("title_text"), "content_id").dropna(subset=["title_text"])
              .groupBy("title_text").agg(F.count_distinct("content_id").alias("titles")))
    parts = titles.select("title_text", "titles", F.explode(F.transform(
        numbers, lambda n: _piece("title_text", F.length("title_text"), n, pieces, F.lit(0)))).alias("part"))

    typed = (searches.select(comparable("query").alias("search_text"), "clicked_content_id")
             .dropna(subset=["search_text"]).groupBy("search_text")
             .agg(F.count(F.lit(1)).alias("searches"), F.count("clicked_content_id").alias("clickthroughs")))
    looked_up = F.array_distinct(F.flatten(F.flatten(F.transform(moves, lambda longer: F.transform(
        numbers, lambda n: F.transform(moves, lambda shift: _piece(
            "search_text", F.length("search_text") + longer, n, pieces, shift)))))))
    edits = F.levenshtein("search_text", "title_text", max_edits)  # -1 if there are more
    nearest = F.min(F.when(edits >= 0, F.struct(edits.alias("edits"), "title_text", "titles")))
    return (typed.withColumn("part", F.explode(looked_up)).join(parts, "part", "left")
            .groupBy("search_text")
            .agg(F.first("searches").alias("searches"), F.first("clickthroughs").alias("clickthroughs"),
                 nearest.alias("nearest"))
            .select("search_text", "searches", "clickthroughs", "nearest.title_text", "nearest.edits",
                    F.coalesce("nearest.titles", F.lit(0)).alias("titles")))
