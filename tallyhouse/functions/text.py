"""Text normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches up to and including the next character that is neither a space nor a cased letter.
# A negated character class is 15 times slower when several tasks share a Java 17 JVM.
_TITLE_SEGMENT_PATTERN = (
    r"(?s)\G(?:[A-Za-z ]++|\p{IsLowercase}|\p{IsUppercase}|\p{IsTitlecase})*+."
)
_WORD_BREAK = "\x01 "


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def title_case(text: Column) -> Column:
    """Convert to title case: lowercase letters that follow a cased letter and capitalize the rest.

    ``two-tone 30cm`` becomes ``Two-Tone 30Cm``. ``initcap`` only treats spaces as word boundaries,
    so a sentinel and a space are temporarily inserted after each uncased, non-space character. The
    sentinel is itself uncased, so any occurrences in the input are preserved.
    """
    delimited = F.regexp_replace(text, _TITLE_SEGMENT_PATTERN, f"$0{_WORD_BREAK}")
    return F.replace(F.initcap(delimited), F.lit(_WORD_BREAK))


def clean_text(text: Column) -> Column:
    """Normalize text by trimming and title-casing it. Blank text becomes an empty string."""
    return title_case(strip_whitespace(text))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null, since CSV cannot distinguish them from missing values."""
    return F.when(text != "", text)
