"""Text expressions for keyword search and for splitting abstracts into lexicon tokens."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LOWER_CASE_LETTER = r"\p{Ll}"
WORD_CHARACTER = r"[\p{L}\p{N}]"
NON_WORD_CHARACTER = r"[^\p{L}\p{N}]"
# A token delimited by ASCII whitespace, excluding leading and trailing ASCII punctuation.
TOKEN_PATTERN = r"[^\s\p{Punct}](?:\S*[^\s\p{Punct}])?"


def tokens(text: Column | str) -> Column:
    """Split text into lexicon tokens, preserving order and case."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric words. Adjacent separators produce empty strings."""
    return F.split(F.lower(text), NON_WORD_CHARACTER)


def first_word(text: Column | str) -> Column:
    """Return the first lowercase alphanumeric word, or an empty string if there is none."""
    return F.regexp_extract(F.lower(text), f"{WORD_CHARACTER}+", 0)


def contains_phrase(text: Column | str, phrase: Column) -> Column:
    """Check whether the text contains the literal phrase, ignoring case, with no adjacent letter or digit."""
    text, phrase = F.lower(text), F.lower(phrase)
    escaped_phrase = F.regexp_replace(phrase, r"\p{Punct}", r"\\$0")
    pattern = F.concat(
        F.lit(f"(?<!{WORD_CHARACTER})"), escaped_phrase, F.lit(f"(?!{WORD_CHARACTER})")
    )
    return (phrase != "") & F.contains(text, phrase) & F.regexp_like(text, pattern)
