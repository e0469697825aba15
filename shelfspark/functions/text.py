"""String functions with full Unicode whitespace support.

Retailers pad text with no-break and thin spaces, which Spark's ``trim`` and ``\\s`` both miss.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    contains,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    trim,
)

from shelfspark.functions.columns import ColumnOrName

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Collapse consecutive whitespace to a single space and trim the result."""
    return trim(regexp_replace(text, f"{SPACE}+", " "))


def normalise(text: ColumnOrName) -> Column:
    """Normalise free text for comparison by lowercasing it and collapsing whitespace."""
    return collapse_whitespace(lower(text))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def extract_group(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match, or null if it is missing or empty."""
    return null_if_empty(regexp_extract(text, pattern, group))


def extract_number(
    text: ColumnOrName, pattern: str, group: int = 1, data_type: str = "double"
) -> Column:
    """Extract a capture group from the first match as a number, or null if missing or invalid.

    Non-matches are converted to null before the cast, because each failed cast costs a JVM
    exception.
    """
    return extract_group(text, pattern, group).try_cast(data_type)


def contains_any(text: ColumnOrName, words: tuple[str, ...]) -> Column:
    """Check whether the text contains any of the words as a substring."""
    return reduce(or_, (contains(text, lit(word)) for word in words))


def title_key(title: ColumnOrName) -> Column:
    """Build a case- and whitespace-insensitive key from a title's letters, digits and dots."""
    return regexp_replace(lower(title), r"[^\p{L}0-9.]+", "")
