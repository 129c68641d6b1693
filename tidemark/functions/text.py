"""Text normalisation, tokenising and URL helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex classes: with (?U), \s is the Unicode White_Space property.
WHITESPACE_RUN = r"(?U)\s+"
# A word is a maximal run of Unicode letters (L*) or decimal digits (Nd).
NON_WORD_RUN = r"[^\p{L}\p{Nd}]+"


def lower_trim(c: Column) -> Column:
    """Trim surrounding spaces and lower-case (NULL stays NULL)."""
    return F.lower(F.trim(c))


def upper_trim(c: Column) -> Column:
    """Trim surrounding spaces and upper-case (NULL stays NULL)."""
    return F.upper(F.trim(c))


def category_key(c: Column) -> Column:
    """Catalogue category folded to one spelling: trimmed, lower-cased,
    without trailing '/'."""
    return F.regexp_replace(F.lower(F.trim(c)), "/+$", "")


def words(text: Column) -> Column:
    """Array of lower-cased words (letters or decimal digits) of ``text``."""
    pieces = F.split(F.lower(text), NON_WORD_RUN, -1)
    return F.filter(pieces, lambda w: w != F.lit(""))


def whitespace_tokens(text: Column) -> Column:
    """Array of maximal runs of non-white-space characters, in order."""
    pieces = F.split(text, WHITESPACE_RUN, -1)
    return F.filter(pieces, lambda w: w != F.lit(""))


def query_param(url: Column, name: str) -> Column:
    """Raw value of query parameter ``name`` (up to the next '&'), or NULL."""
    value = F.regexp_extract(url, rf"[?&]{name}=([^&]*)", 1)
    has = url.rlike(rf"[?&]{name}=")
    return F.when(has, value)


def form_decode(value: Column) -> Column:
    """Decode a form-encoded value: '+' is a space, %XX is UTF-8, and any other
    '%' stands for itself."""
    return F.try_url_decode(F.regexp_replace(value, "%(?![0-9A-Fa-f]{2})", "%25"))
