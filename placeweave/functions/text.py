"""Tokenization and entity name normalization.

A word is a maximal run of ASCII letters, digits and underscores. A token is a lower-cased word.
Text is always split before it is lower-cased: a few other characters, such as the Kelvin sign,
lower-case to ASCII letters and would otherwise become part of a word.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII control characters and the space (0x00-0x20).
_TRIM_CHARS = "".join(map(chr, range(ord(" ") + 1)))


def word_pattern(min_length: int = 1) -> str:
    """Build a regex that matches words of at least ``min_length`` characters."""
    return rf"\w{{{min_length},}}"


def words(text: Column | str, min_length: int = 1) -> Column:
    """Extract the words of ``text`` in order, preserving case."""
    return F.regexp_extract_all(text, F.lit(word_pattern(min_length)), 0)


def tokens(text: Column | str) -> Column:
    """Extract the lower-cased tokens of ``text`` in order."""
    return F.transform(words(text), F.lower)


def is_token(name: Column) -> Column:
    """Check whether ``name`` is a single valid token."""
    return name.rlike(r"\A[a-z0-9_]+\z")


def normalize_entity_name(name: Column | str) -> Column:
    """Trim and lower-case an entity name so it can be matched against tokens."""
    return F.lower(F.btrim(name, F.lit(_TRIM_CHARS)))


def split_fields(line: Column | str) -> Column:
    """Split ``line`` on ASCII whitespace, dropping empty fields."""
    return F.regexp_extract_all(line, F.lit(r"\S+"), 0)


def cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast ``text`` to ``data_type``; null unless it fully matches ``pattern`` and is castable."""
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))
