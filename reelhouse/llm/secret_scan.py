"""Find credentials in texts by pattern and by local entropy.

Three patterns report what looks like a credential by its form.  Beside them,
runs of key-like characters are judged by their content: a window slides over
the run, and the Shannon entropy of the characters in it is kept up to date from
their counts (one enters, one leaves).  A run is reported when some window
reaches the limit of the run's character class, unless an allow-list pattern
explains it.  Everything is a column expression: one pass, no shuffle.

Null texts count as empty and give no spans.  Positions count code points, the
end is exclusive.  Repeated rows are scanned as they are, extra columns ignored.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import let, read, text_or_empty

ASSIGNMENT = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
              r"""([A-Za-z0-9+/_.=-]+)""")
#: kind -> (pattern, group measured, least length of that group)
PATTERNS = {
    "assign": (ASSIGNMENT, 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
#: Runs judged by entropy: key characters, at least one window long, with a digit.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: class -> (what its runs consist of, its characters, bits that a window must reach);
#: a run belongs to the first class that fits.
CLASSES = {
    "digits": (r"^[0-9]+$", "0123456789", math.inf),
    "hexadecimal": (r"^[0-9A-Fa-f]+$", "0123456789abcdefABCDEF", 3.0),
    "base64": (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", 3.7),
}
#: Runs that are no secrets whatever their entropy.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # UUID
    r"(?i)example|sample|placeholder|dummy|changeme|xxxx",
    r"(?i)0123456789|abcdefgh",  # alphabets and counting
)

#: Paths, slugs and dates: parts of letters or of up to eight digits, with separators between them.
PARTED, NOT_PARTED = r"[A-Za-z0-9][/_=-]+[A-Za-z0-9]", r"[A-Za-z][0-9]|[0-9][A-Za-z]|[0-9]{9}|\+"
PIECE = 512  # characters of a run, or matches of a text, that one step takes

SPAN = "struct<start:int,rank:int,end:int,kind:string>"


def _spans(df: DataFrame, kind: str, rank: int, pattern: str, keep) -> DataFrame:
    """Adds column ``kind``: the spans of ``pattern`` in ``text`` whose match passes ``keep``.

    Splitting by the pattern gives the gaps between matches, so summed lengths
    of gaps and matches are the positions.  Texts without a match skip that.
    """
    gaps = F.split("text", pattern, -1)
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    pieces = F.zip_with(gaps, found, lambda gap, match: F.struct(
        F.length(gap).alias("gap"), F.coalesce(F.length(match), F.lit(0)).alias("length"),
        F.coalesce(keep(match), F.lit(False)).alias("kept")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    moved = lambda spans, by: F.transform(spans, lambda s: F.struct(
        (s["start"] + by).alias("start"), s["rank"].alias("rank"), (s["end"] + by).alias("end"), s["kind"].alias("kind")))
    part = lambda some: F.aggregate(some, start, lambda done, piece: F.struct(
        (done["at"] + piece["gap"] + piece["length"]).alias("at"),
        F.when(piece["kept"], F.array_append(done["spans"], F.struct(
            (done["at"] + piece["gap"]).alias("start"), F.lit(rank).alias("rank"),
            (done["at"] + piece["gap"] + piece["length"]).alias("end"), F.lit(kind).alias("kind"))))
        .otherwise(done["spans"]).alias("spans")))
    # Spans are gathered by parts, since adding one to a long array copies the array.
    walked = let(pieces, lambda pieces: F.aggregate(
        F.transform(F.sequence(F.lit(1), F.size(pieces), F.lit(PIECE)), lambda at: part(F.slice(pieces, at, PIECE))),
        start, lambda done, some: F.struct(
            (done["at"] + some["at"]).alias("at"), F.concat(done["spans"], moved(some["spans"], done["at"])).alias("spans")),
        lambda done: done["spans"]))
    return df.withColumn(kind, F.when(F.col("text").rlike(pattern), walked)
                         .otherwise(F.array().cast(f"array<{SPAN}>")))


def peak_entropy(letters: Column, n_letters: int, window: int = WINDOW) -> Column:
    """The highest entropy, in bits, of any ``window`` neighbouring ``letters``, numbers from 1 to ``n_letters``.

    With n_c of a window's w letters equal to c, the entropy is
    log2(w) - sum(n_c * log2(n_c)) / w; a step changes two of the n_c.
    """
    share = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)])
    leaving = F.concat(F.array_repeat(F.lit(0), window), letters)
    steps = F.transform(letters, lambda enters, at: F.struct(
        enters.alias("enters"), F.get(leaving, at).alias("leaves"), (at >= window - 1).alias("full")))

    def step(state, one):
        grown = F.element_at(state["counts"], one["enters"])
        before = F.when(one["leaves"] > 0, F.element_at(state["counts"], F.greatest(one["leaves"], F.lit(1))))
        total = state["total"] + F.when(one["leaves"] == one["enters"], 0.0).otherwise(
            F.get(share, grown + 1) - F.get(share, grown)
            + F.coalesce(F.get(share, before - 1) - F.get(share, before), F.lit(0.0)))
        return F.struct(
            F.transform(state["counts"], lambda n, k: n + (k + 1 == one["enters"]).cast("int")
                        - (k + 1 == one["leaves"]).cast("int")).alias("counts"),
            total.alias("total"),
            F.when(one["full"], F.least(state["least"], total)).otherwise(state["least"]).alias("least"))

    start = F.struct(F.array_repeat(F.lit(0), n_letters).alias("counts"),
                     F.lit(0.0).alias("total"), F.lit(math.inf).alias("least"))
    return F.aggregate(steps, start, step, lambda state: math.log2(window) - state["least"] / window)


def reaches(run: Column, alphabet: str, bits: float, window: int = WINDOW) -> Column:
    """Whether the entropy of some ``window`` neighbouring characters of ``run`` is ``bits`` or more.

    Long runs are looked at in pieces that overlap by all but one character of a
    window, and no further than the first that reaches the limit.
    """
    letters = F.transform(F.split(run, ""), lambda letter: F.instr(F.lit(alphabet), letter))
    return let(letters, lambda letters: F.exists(
        F.sequence(F.lit(1), F.greatest(F.size(letters) - window + 1, F.lit(1)), F.lit(PIECE)),
        lambda at: let(F.slice(letters, at, PIECE + window - 1), lambda piece: peak_entropy(piece, len(alphabet), window)) >= bits))


def _random_looking(run: Column) -> Column:
    verdict = F.lit(False)
    for fits, alphabet, bits in reversed(CLASSES.values()):
        judged = reaches(run, alphabet, bits) if bits < math.inf else F.lit(False)
        verdict = F.when(run.rlike(fits), judged).otherwise(verdict)
    allowed = reduce(Column.__or__, [run.rlike(pattern) for pattern in ALLOWED],
                     run.rlike(PARTED) & ~run.rlike(NOT_PARTED))
    return F.when(allowed, False).otherwise(verdict)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and the spans of each kind.

    ``assign``, ``access`` and ``hex`` hold the spans of the patterns, ``entropy``
    those that only their randomness gives away (none of them touches a span
    of a pattern).
    """
    df = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        df = _spans(df, kind, rank, pattern, lambda match: F.length(
            F.regexp_extract(match, pattern, group)) >= least)
    df = _spans(df, "candidates", len(PATTERNS), CANDIDATE, _random_looking)
    touches = lambda one: F.exists(F.concat(*PATTERNS), lambda other: (
        (one["start"] < other["end"]) & (other["start"] < one["end"])))
    return df.select(F.col("id").alias(id_col), *PATTERNS,
                     F.filter("candidates", lambda one: ~touches(one)).alias("entropy"))


def _listed(spans: Column) -> Column:
    text = lambda s: F.concat_ws(":", F.when(s["kind"] == "candidates", "entropy")
                                 .otherwise(s["kind"]), s["start"], s["end"])
    return F.array_join(F.transform(F.array_sort(spans), text), ",")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the credentials in every document."""
    found = scan_secrets(read(spark, folder, "documents"))
    return found.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(_listed(F.concat(*PATTERNS)), 256).alias("base_sha256"),
        _listed(F.concat(*PATTERNS, "entropy")).alias("spans"),
        F.size("entropy").cast("long").alias("n_entropy"))
