"""Tokenizers for word counts, as column expressions producing arrays of words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
UNICODE_WHITE_SPACE = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# Punctuation trimmed from both ends of a token by the stripping tokenizer.
TRIMMED_PUNCTUATION = ".,;:?!-"


def whitespace_tokens(text: Column) -> Column:
    """Maximal runs of characters other than space, tab, LF, CR and FF; case and punctuation kept."""
    return F.filter(F.split(text, r"[ \t\n\r\f]+"), lambda t: t != "")


def stripped_tokens(text: Column) -> Column:
    """Tokens split on Unicode white space with ``.,;:?!-`` trimmed from both ends.

    A token made only of those characters becomes the empty word ''.
    """
    tokens = F.filter(F.split(text, UNICODE_WHITE_SPACE + "+"), lambda t: t != "")
    return F.transform(tokens, lambda t: F.btrim(t, F.lit(TRIMMED_PUNCTUATION)))


def nonword_tokens(text: Column) -> Column:
    """Lower-cased (full Unicode mapping) maximal runs of ``a-z``, ``0-9`` and ``_``."""
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z0-9_]+"), 0)


TOKENIZERS = {"whitespace": whitespace_tokens, "strip": stripped_tokens, "nonword": nonword_tokens}
