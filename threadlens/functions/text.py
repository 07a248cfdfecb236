"""Text expressions: links, quoting, mentions, length and word tokens.

Tokens for links are the pieces of the text split on the single space character only,
so tabs and newlines never split a token. A piece is a link when it contains
``http://`` or ``https://`` followed by a letter, digit, one of ``! * ( ) ,`` or a
percent escape. Words are the maximal runs of Unicode letters of the lower-cased text
once link pieces are removed, so ``don't`` gives ``don`` and ``t``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadlens.functions.core import simple_lower

# A link: scheme, then a letter, digit, one of ! * ( ) , or a %-escape of two hex digits.
URL_PATTERN = r"https?://([A-Za-z0-9!*(),]|%[0-9a-fA-F]{2})"
WORD_PATTERN = r"\p{L}+"


def body_or_empty(c: Column | str = "body") -> Column:
    """The body with NULL read as the empty text."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))


def space_pieces(text: Column) -> Column:
    """Pieces of ``text`` split on single spaces; empty pieces are kept."""
    return F.split(text, " ", -1)


def url_count(text: Column) -> Column:
    """Number of space-separated pieces that contain a link (each piece counts once)."""
    return F.size(F.filter(space_pieces(text), lambda p: p.rlike(URL_PATTERN))).cast("bigint")


def remove_urls(text: Column) -> Column:
    """Lower-cased text with every link piece dropped, rejoined with single spaces."""
    kept = F.filter(space_pieces(simple_lower(text)), lambda p: ~p.rlike(URL_PATTERN))
    return F.array_join(kept, " ")


def words(text: Column) -> Column:
    """The words of a text, in order: runs of letters after links are removed."""
    return F.regexp_extract_all(remove_urls(text), F.lit(WORD_PATTERN), 0)


def char_count(text: Column) -> Column:
    """Length in Unicode code points; an emoji counts 1."""
    return F.length(text).cast("bigint")


def has_citation(text: Column) -> Column:
    """A '>' anywhere marks a quotation."""
    return text.contains(">")


def has_user_ref(text: Column) -> Column:
    """A user mention: ' u/' with a space before it (not at the very start)."""
    return text.contains(" u/")
