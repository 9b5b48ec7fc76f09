"""Regex-based tokenization, hashtag extraction and chapter heading detection."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters may be joined by an apostrophe or a dot (it's, t.co), digits by a dot or a comma (3.5, 1,000).
# The quantifiers are possessive because Java's greedy groups overflow the stack on very long words.
WORD_PATTERN = r"(?:[\p{L}\p{M}]++(?:['’.]\p{L})*+|\p{Nd}++(?:[.,]\p{Nd})*+|_)++"
WORD_START_PATTERN = r"[\p{L}\p{M}\p{Nd}_]"
HASHTAG_PATTERN = r"#([\p{L}\p{N}_]+)"
LETTERS_PATTERN = "[a-z']+"
HEADING_PATTERN = "^chapter [0-9ivxlc]"


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words, preserving order. Returns an empty array for null text."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )


def has_word(text: Column | str) -> Column:
    """Check whether the text contains a word. Stops at the first match, so it is much cheaper than ``words``."""
    return F.regexp_like(text, F.lit(WORD_START_PATTERN))


def hashtags_in(text: Column | str) -> Column:
    """Extract the distinct lowercase hashtags, without the leading '#'. Returns an empty array for null text."""
    lowercased = F.lower(F.coalesce(text, F.lit("")))
    return F.array_distinct(F.regexp_extract_all(lowercased, F.lit(HASHTAG_PATTERN), 1))


def letters(word: Column | str, pattern: str = LETTERS_PATTERN) -> Column:
    """Extract the first run of ASCII letters in a word: '_very_' -> 'very', '4th' -> 'th', '2020' -> null."""
    return F.regexp_substr(word, F.lit(pattern))


def is_heading(text: Column | str, pattern: str = HEADING_PATTERN) -> Column:
    """Check whether a line is a chapter heading. The pattern is matched against the lowercased, untrimmed line."""
    return F.coalesce(F.lower(text).rlike(pattern), F.lit(False))
