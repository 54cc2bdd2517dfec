"""Regular expressions and column expressions shared by the text operators.

All patterns are Java regular expressions evaluated inside Spark's JVM, so
splitting and matching stay in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Body of a character class for whitespace: U+0009..U+000D, U+001C..U+0020,
# U+0085 and every Unicode separator (the characters Python's str.isspace()
# accepts).
WS = r"\t-\r\x1C-\x20\x85\p{Z}"

# A term of a clean token string: a maximal run of non-whitespace characters.
TERM = rf"[^{WS}]+"

# A sentence piece: shortest text up to end punctuation followed by
# whitespace, a line break (with the whitespace after it) or the end of text.
SENTENCE = rf"(?s).+?(?:[.!?]+[{WS}]+|\n[{WS}]*|\z)"

# A token with its leading whitespace: a run starting with a letter or digit
# and ending in a letter, digit or '+', or any single other character.
WORD = rf"[\p{{L}}\p{{N}}](?:[^{WS}]*[\p{{L}}\p{{N}}+])?"
TOKEN = rf"[{WS}]*(?:{WORD}|[^{WS}])"

# Characters removed by normalization: everything but letters and '+'.
STRIP = r"[^\p{L}+]"

# Leading and trailing whitespace, for trimming pieces.
LEADING_WS = rf"^[{WS}]+"
TRAILING_WS = rf"[{WS}]+$"
EDGE_WS = rf"^[{WS}]+|[{WS}]+$"
WS_RUN = rf"[{WS}]+"

# A word made only of letters.
LETTERS_ONLY = r"^\p{L}+$"

# Scores are ranked after rounding to this many decimals, so that sums taken
# in different orders cannot reorder ties.
RANK_DECIMALS = 12


def terms(col: Column | str) -> Column:
    """Array of the whitespace-separated terms of a string; empty for null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.regexp_extract_all(c, F.lit(TERM), 0), F.array().cast("array<string>"))


def is_blank(col: Column | str) -> Column:
    """True when a string is null, empty or only whitespace."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | ~c.rlike(f"[^{WS}]")


def trim_ws(col: Column | str) -> Column:
    """Remove leading and trailing whitespace in the wide sense of WS."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, EDGE_WS, "")


def squash_ws(col: Column | str) -> Column:
    """Lower-case, replace whitespace runs by one space and trim."""
    c = F.col(col) if isinstance(col, str) else col
    return trim_ws(F.regexp_replace(F.lower(c), WS_RUN, " "))


def rank_key(col: Column | str) -> Column:
    """Score rounded for ranking, see RANK_DECIMALS."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, RANK_DECIMALS)


def strip_to_letters(col: Column | str) -> Column:
    """Keep only letters and '+'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, STRIP, "")
