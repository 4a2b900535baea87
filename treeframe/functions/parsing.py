"""Column functions that turn raw review text fields into categorical values.

Every function takes and returns a ``pyspark.sql.Column`` built only from
built-in expressions, so the whole parse stays inside whole-stage codegen and
runs wherever the rows are; no Python code runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is an integer only if all of it is an optional sign and ASCII digits.
# \A and \z anchor the whole text (Java's $ would also match before a final
# line break).
INT_PATTERN = r"\A[+-]?[0-9]+\z"

# A date field is read only in the exact ISO form YYYY-MM-DD.
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Reference parameters of the review preset.
DEFAULT_RATING = 5
HELPFUL_CUTOFF = 0.5
LENGTH_EDGES = (100, 300)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: Column | str) -> Column:
    """The 32-bit integer spelled by the whole text, else NULL.

    Accepts a leading ``+`` or ``-`` and leading zeros; rejects spaces,
    decimals, thousands separators, non-ASCII digits and values outside the
    signed 32-bit range.
    """
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def int_or_default(c: Column | str, default: int) -> Column:
    """``parse_int`` with a fallback, so the result is never NULL."""
    return F.coalesce(parse_int(c), F.lit(default).cast("int"))


def flag_to_boolean(c: Column | str) -> Column:
    """True only for the one-character flag ``y`` or ``Y``; never NULL."""
    return F.coalesce(_col(c).isin("y", "Y"), F.lit(False))


def star_bucket(c: Column | str, default: int = DEFAULT_RATING) -> Column:
    """Rating category: 1 stays 1, 5 or unparsable gives 5, any other integer 2."""
    r = int_or_default(c, default)
    return F.when(r == 1, 1).when(r == 5, 5).otherwise(2).cast("int")


def helpful_label(
    helpful_votes: Column | str,
    total_votes: Column | str,
    cutoff: float = HELPFUL_CUTOFF,
) -> Column:
    """True when both counts parse, the total is non-zero and helpful/total > cutoff.

    The ratio is compared exactly: for the default cutoff of one half the test
    is done on 64-bit integers (2h > t, or 2h < t for a negative total), so an
    exact half is never helpful and no rounding can flip a case.
    """
    h = parse_int(helpful_votes).cast("long")
    t = parse_int(total_votes).cast("long")
    if cutoff == 0.5:
        above = F.when(t > 0, 2 * h > t).when(t < 0, 2 * h < t)
    else:
        above = F.when(t != 0, h.cast("double") / t.cast("double") > F.lit(cutoff))
    return F.coalesce(above, F.lit(False))


def utf16_length(c: Column | str) -> Column:
    """Length of the text in UTF-16 code units (a character beyond the BMP counts 2)."""
    return (F.octet_length(F.encode(_col(c), "UTF-16BE")) / 2).cast("long")


def length_bucket(length: Column | str, edges: tuple[int, int] = LENGTH_EDGES) -> Column:
    """Bin a length: below edges[0] gives 1, below edges[1] gives 2, else 3."""
    n = _col(length)
    lo, hi = edges
    return F.when(n < lo, 1).when(n < hi, 2).when(n.isNotNull(), 3).cast("int")


def text_bucket(c: Column | str, edges: tuple[int, int] = LENGTH_EDGES) -> Column:
    """``length_bucket`` of the UTF-16 length of a text; NULL for NULL text."""
    return length_bucket(utf16_length(c), edges)


def iso_date(c: Column | str) -> Column:
    """The date of an exact ``YYYY-MM-DD`` text that names a real calendar day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def distinct_words(c: Column | str) -> Column:
    """The different words of a text: its longest runs of letters, in lower case."""
    words = F.regexp_extract_all(_col(c), F.lit(r"\p{L}+"), F.lit(0))
    return F.array_distinct(F.transform(words, F.lower))
