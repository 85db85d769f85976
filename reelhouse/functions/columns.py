"""Built-in column expressions for cleaning, dates, ratios and keys.

All of these stay inside the JVM (no Python UDFs), so they compile into
whole-stage code generation with the scans and aggregates around them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_SECONDS_PER_DAY = 86400


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: ColumnOrName) -> Column:
    """Trim surrounding spaces; an empty result becomes NULL. Case is kept."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def clean_id(c: ColumnOrName) -> Column:
    """Identifiers: trimmed, blank as NULL."""
    return clean_text(c)


def clean_lower(c: ColumnOrName) -> Column:
    """Trimmed and Unicode lower-cased, blank as NULL (accents are kept)."""
    return F.nullif(F.lower(F.trim(_col(c))), F.lit(""))


def clean_upper(c: ColumnOrName) -> Column:
    """Trimmed and upper-cased, blank as NULL."""
    return F.nullif(F.upper(F.trim(_col(c))), F.lit(""))


def is_blank(c: ColumnOrName) -> Column:
    """True when the text is NULL or empty after trimming."""
    return F.coalesce(F.trim(_col(c)) == F.lit(""), F.lit(True))


def parse_whole_seconds(c: ColumnOrName) -> Column:
    """Whole seconds sent as text: ASCII digits become a bigint, anything else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"\A[0-9]+\z"), t.try_cast("bigint"))


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_SECONDS_PER_DAY * 1_000_000))
    return F.date_from_unix_date(days.cast("int"))


def local_date(ts: ColumnOrName, tz: str) -> Column:
    """Calendar date of an instant in an IANA time zone (daylight saving included)."""
    if tz.upper() == "UTC":
        return utc_date(ts)
    return utc_date(F.from_utc_timestamp(_col(ts), tz))


def ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Stable text key for a combination of attributes.

    Each attribute is hashed on its own (NULL gets a fixed marker) and the
    fixed-width parts are hashed again, so ``(x, NULL)`` and ``(NULL, x)`` get
    different keys and no separator inside a value can collide.
    """
    parts = [F.coalesce(F.md5(_col(c)), F.lit("~")) for c in cols]
    return F.md5(F.concat_ws("|", *parts))


def as_date(value: dt.date | str) -> dt.date:
    """A ``date`` from a ``date`` or ISO text."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def date_lit(value: dt.date | str) -> Column:
    """A DATE literal from a ``date`` or ISO text."""
    return F.lit(as_date(value))


def ts_lit(value: dt.datetime | str) -> Column:
    """A TIMESTAMP literal for an instant; naive values and ISO text are read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(round(value.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


# Standardization rules by name, for ``standardize``.
RULES = {"text": clean_text, "id": clean_id, "lower": clean_lower, "upper": clean_upper}


def standardize(df, rules: dict[str, str]):
    """Apply named cleaning rules to columns, keeping the column order.

    ``rules`` maps a column to ``"text"`` (trim, blank as NULL), ``"id"``,
    ``"lower"`` or ``"upper"``; other columns pass through unchanged.
    """
    return df.select(*[RULES[rules[c]](c).alias(c) if c in rules else F.col(c)
                       for c in df.columns])
