"""Text column expressions: cleaning, trimming, tokens and glob patterns.

All expressions are built-in Spark SQL functions, so they run inside
whole-stage code generation.  The regular expressions use Java syntax.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space: the ASCII controls TAB..CR, NEXT LINE and every space,
# line or paragraph separator (category Z).
WHITE_SPACE = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
# The same characters one by one.
WHITE_SPACE_CHARACTERS = "\t\n\x0b\f\r\x85 \u00a0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

# Characters removed by cleaning: any punctuation except the hyphen-minus,
# ASCII digits, and a space directly followed by a hyphen-minus.
CLEAN_PATTERN = r"[^\P{P}-]|[0-9]| -"

# A word token: a maximal run of letters, marks, numbers or underscores.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}_]+"

# Sentence boundaries, applied in this order to text whose white space has
# been turned into plain spaces (those that are plain already are left alone).
SENTENCE_SPACE = r"[\t\n\f\r\p{Z}&&[^ ]]"
SENTENCE_EXCLAIM = r"([!?][.!?]*) +"
SENTENCE_PERIOD = r"(\.) +(\p{Lu})"

PAGE_MARKER = "<pb"

_BLANK_PATTERN = rf"\A{WHITE_SPACE}*\z"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_field(text: Column | str) -> Column:
    """Text before the first tab character (the whole text when there is none)."""
    return F.substring_index(col_(text), "\t", 1)


def is_blank(text: Column | str) -> Column:
    """True when text is null, empty or only Unicode white space."""
    t = col_(text)
    return t.isNull() | t.rlike(_BLANK_PATTERN)


def trim_white_space(text: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner runs stay."""
    return F.btrim(col_(text), F.lit(WHITE_SPACE_CHARACTERS))


def clean(text: Column | str) -> Column:
    """Delete punctuation except '-', ASCII digits and each space-hyphen pair."""
    return F.regexp_replace(col_(text), CLEAN_PATTERN, "")


def words(text: Column | str) -> Column:
    """Array of word tokens in order of occurrence."""
    return F.regexp_extract_all(col_(text), F.lit(WORD_PATTERN), 0)


def normalise_label(text: Column | str) -> Column:
    """Trim, lower-case and join inner white-space runs with '_'; empty becomes null."""
    t = F.lower(trim_white_space(col_(text)))
    t = F.regexp_replace(t, rf"{WHITE_SPACE}+", "_")
    return F.when(t == "", F.lit(None)).otherwise(t)


def count_occurrences(text: Column | str, literal: Column | str) -> Column:
    """Non-overlapping occurrences of a literal string, as a left-to-right replace finds them."""
    t = col_(text)
    pat = F.lit(literal) if isinstance(literal, str) else literal
    removed = F.length(t) - F.length(F.replace(t, pat, F.lit("")))
    return F.when(F.length(pat) > 0, (removed / F.length(pat)).cast("long")).otherwise(F.lit(0).cast("long"))


def glob_to_regex(pattern: str) -> str:
    """Java regex for a whole-token glob: '*' any run, '?' one code point, rest literal."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(re.escape(ch) if not ch.isalnum() else ch)
    return "(?s)\\A" + "".join(out) + "\\z"
