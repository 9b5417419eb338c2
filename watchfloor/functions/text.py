"""Unicode character classes and text helpers shared by the parser and the normaliser."""

import re
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    translate,
    when,
)

# Java's shorthand classes match only ASCII, but logs can contain non-ASCII names and whitespace.
JAVA_CLASSES = {
    r"\s": r"[\p{IsWhite_Space}\x1c-\x1f]",
    r"\S": r"[^\p{IsWhite_Space}\x1c-\x1f]",
    r"\d": r"\p{Nd}",
    r"\w": r"[\p{L}\p{N}_]",
    r"\W": r"[^\p{L}\p{N}_]",
}

WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def unicode_aware(pattern: str, classes: Mapping[str, str] = JAVA_CLASSES) -> str:
    """Replace the shorthand character classes in ``pattern`` with their Unicode equivalents."""
    return re.sub(r"\\.", lambda escape: classes.get(escape[0], escape[0]), pattern)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace from ``text``."""
    return btrim(text, lit(WHITE_SPACE))


def is_non_blank(text: Column) -> Column:
    """Return whether ``text`` contains a non-whitespace character; null for null input."""
    return text.rlike(unicode_aware(r"\S"))


def is_ascii(text: Column) -> Column:
    """Return whether ``text`` contains only single-byte characters."""
    return length(text) == octet_length(text)


def fold_case(text: Column) -> Column:
    """Case-fold ``text`` for case-insensitive matching against lowercase ASCII phrases."""
    # The long s and the two Turkish i's match an ASCII letter case-insensitively, but
    # lowercasing alone does not convert them to it.
    return lower(when(is_ascii(text), text).otherwise(translate(text, "ſıİ", "sii")))


def to_ascii_digits(digits: Column) -> Column:
    """Convert Unicode decimal digits to ASCII 0 to 9."""
    return when(is_ascii(digits), digits).otherwise(
        translate(digits, *_digit_translation_table())
    )


@cache
def _digit_translation_table() -> tuple[str, str]:
    digits = "".join(filter(str.isdecimal, map(chr, range(0x80, 0x20000))))
    return digits, "".join(str(int(digit)) for digit in digits)


def compact_group_key(text: Column) -> Column:
    """Return a grouping key of at most 64 bytes for a string of any length.

    Strings under 64 bytes are used as is. Others are hashed in full to a 64-byte hex digest, which
    cannot collide with an unhashed key.
    """
    return when(octet_length(text) < 64, text).otherwise(sha2(text, 256))
