"""Text cleaning, tokenization and community mention extraction for posts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix of a community name in a search term or mention.
COMMUNITY_PREFIX = "r/"

# Sentinel token that never matches a real word. When added to every post's words, its count equals the post count.
NO_WORD = ""

_WORD_PATTERN = r"\p{javaLetterOrDigit}+"
_MENTION_PATTERN = r"/(?<=[rR]/)(?<!\w[rR]/)(\w+)"


def clean_text(text: Column | str) -> Column:
    """Replace line feeds with spaces, then remove each literal ``/r``.

    ``/r`` is a slash and a letter, not a carriage return: ``see /r/cars`` becomes ``see /cars``. This matches how text
    in existing lakes was cleaned. Not idempotent: apply it only once, as a second pass can remove more (``//rr``).
    """
    return F.replace(F.replace(text, F.lit("\n"), F.lit(" ")), F.lit("/r"))


def concat_title_and_text(
    title: Column | str = "title", text: Column | str = "text"
) -> Column:
    """Concatenate title and text with a space to preserve the word boundary. Nulls are treated as empty."""
    return F.concat_ws(" ", title, text)


def words(text: Column | str) -> Column:
    """Tokenize text into maximal runs of Unicode letters or digits, lowercased and in order. Null yields no tokens."""
    text = F.coalesce(text, F.lit(""))
    # Lowercasing before tokenizing is cheaper and changes the result for only two letters: a dotted capital I gains a
    # combining mark that would split the token, and the lowercase form of sigma depends on what follows the token.
    has_special_casing = text.contains("İ") | text.contains("Σ")
    fallback = F.split(
        F.lower(F.array_join(F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0), " ")),
        " ",
    )
    return F.when(has_special_casing, fallback).otherwise(
        F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)
    )


def mentions(text: Column | str) -> Column:
    """Extract names from ``r/name`` or ``R/name``, preserving case. The ``r`` must start a word, unlike ``car/bus``."""
    return F.regexp_extract_all(text, F.lit(_MENTION_PATTERN), 1)
