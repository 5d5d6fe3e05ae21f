"""Text normalization, tokenization, match keys and LIKE patterns as Columns."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Characters U+0000..U+0020: what the sentence normalizer strips from both
# ends (Java's String.trim set), before punctuation becomes spaces.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# Characters with a special meaning in a lookup pattern.
LIKE_SPECIALS = "%_\\"

# Longest prefix, in characters, that lookup keys and the prefix cache use.
PREFIX_KEY_LENGTH = 8


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize(text: str | Column) -> Column:
    """Lower-case, strip U+0000..U+0020 at both ends, then every non a-z char -> space."""
    return F.regexp_replace(F.btrim(F.lower(col(text)), F.lit(CONTROL_AND_SPACE)), "[^a-z]", " ")


def normalize_textbook(text: str | Column) -> Column:
    """As :func:`normalize`, then also strip spaces at both ends."""
    return F.trim(normalize(text))


def tokens(normalized: str | Column) -> Column:
    """Split a normalized sentence at space runs after dropping trailing spaces.

    A sentence that starts with a space keeps an empty first token; an empty
    sentence gives ``['']``.
    """
    return F.split(F.rtrim(col(normalized)), " +")


def letters_outside_a_to_z(lowered: str | Column) -> Column:
    """Number of letters (Unicode category L) that are not a-z."""
    c = col(lowered)
    return F.length(c) - F.length(F.regexp_replace(c, r"[\p{L}&&[^a-z]]", ""))


def match_key(text: str | Column) -> Column:
    """Key under which feedback treats texts as equal: lower case, no trailing spaces."""
    return F.rtrim(F.lower(col(text)))


def like_pattern(keyword: str | Column, case_sensitive: bool = False) -> Column:
    """Prefix pattern of a typed keyword for ``Column.like``.

    ``%`` and ``_`` in the keyword stay wildcards and a backslash makes the next
    character literal.  Spark rejects a backslash before an ordinary character,
    so those backslashes are removed (they only make that character literal).
    """
    k = col(keyword) if case_sensitive else F.lower(col(keyword))
    pattern = F.concat(k, F.lit("%"))
    return F.regexp_replace(pattern, r"(?s)(\\[%_\\])|\\(.)", "$1$2")


def literal_prefix(keyword_lower: str | Column) -> Column:
    """The keyword's text before its first ``%``, ``_`` or backslash."""
    return F.regexp_extract(col(keyword_lower), r"^([^%_\\]*)", 1)


def has_like_specials(keyword_lower: str | Column) -> Column:
    return col(keyword_lower).rlike(r"[%_\\]")


def word_count(phrase: str | Column) -> Column:
    """Words of a normalized phrase (single spaces, no leading or trailing space)."""
    p = col(phrase)
    return F.when(p == "", F.lit(0)).otherwise(F.size(F.split(p, " ")))
