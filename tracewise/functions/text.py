"""Tokenisers for response and prompt text, as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracewise.functions.hashing import hash60

# A whitespace token is a maximal run of characters that are not white space.
# White space: every Unicode separator (\p{Z}: spaces incl. U+00A0, U+202F,
# U+3000, and U+2028, U+2029), tab, newline, vertical tab, form feed, carriage
# return, U+001C to U+001F and U+0085.
WHITESPACE_TOKEN = r"[^\p{Z}\t\n\x0B\f\r\x1C-\x1F\x{85}]+"

# A drift token is a maximal run of two or more Unicode letters, digits or
# underscores, taken from the lower-cased text.
WORD_TOKEN = r"[\p{L}\p{N}_]{2,}"

# Number of hashed term buckets used by text drift.
N_BUCKETS = 1 << 18


def _empty() -> Column:
    return F.array().cast("array<string>")


def whitespace_tokens(text: Column) -> Column:
    """Whitespace tokens of a text; null text has no tokens."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WHITESPACE_TOKEN), 0), _empty())


def word_tokens(text: Column) -> Column:
    """Lower-cased word tokens of a text for drift; null text has none."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(WORD_TOKEN), 0), _empty())


def unigrams_and_bigrams(tokens: Column) -> Column:
    """Every token plus every adjacent pair joined by one space."""
    following = F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))
    pairs = F.filter(F.zip_with(tokens, following, lambda a, b: F.concat(a, F.lit(" "), b)),
                     lambda x: x.isNotNull())
    return F.concat(tokens, pairs)


def term_bucket(term: Column, n_buckets: int = N_BUCKETS) -> Column:
    """Hashed bucket of a term: hash60('term', term) mod n_buckets."""
    return F.pmod(hash60("term", term), F.lit(n_buckets)).cast("int")
