"""Lenient title parsing for matching products across retailers.

The rules in ``titles`` are strict because stored histories depend on them. These functions also
handle centilitres, decimal commas, ``6 x 330ml`` and ``12-Pack``. They expect a normalised title.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    concat,
    expr,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rint,
    sequence,
    shiftright,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from shelfspark.functions.columns import ColumnOrName, as_column
from shelfspark.functions.text import extract_group, extract_number

SIZE_PATTERN = (
    r"(?<![0-9.,])([0-9]++(?:[.,][0-9]++)?) ?(ml|cl|l|ltr|litres?|liters?)(?!\p{L})"
)
COUNT_PATTERN = r"(?<![0-9.,])([0-9]++)(?:[ -]?(?:pack|pk)(?!\p{L})| ?[x×] ?(?=[0-9]))"
TWIN_PATTERN = "twin[ -]?pack"
WORD_PATTERN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+)*"


def size_ml(title: ColumnOrName) -> Column:
    """Parse the unit size in whole millilitres, or null if there is no valid size."""
    unit = regexp_extract(title, SIZE_PATTERN, 2)
    amount = translate(extract_group(title, SIZE_PATTERN), ",", ".").try_cast("double")
    ml_per_unit = when(unit == "ml", 1).when(unit == "cl", 10).otherwise(1000)
    return nullif(rint(amount * ml_per_unit).try_cast("int"), lit(0))


def parse_unit_count(title: ColumnOrName) -> Column:
    """Parse the number of cans or bottles in the pack, defaulting to 1."""
    return coalesce(
        when(as_column(title).rlike(TWIN_PATTERN), 2),
        extract_number(title, COUNT_PATTERN, data_type="int"),
        lit(1),
    )


def words(title: ColumnOrName) -> Column:
    """Tokenise a title into words and numbers, in order, excluding the size and unit count."""
    cleaned_title = regexp_replace(
        title, f"{TWIN_PATTERN}|{COUNT_PATTERN}|{SIZE_PATTERN}", " "
    )
    return regexp_extract_all(cleaned_title, lit(WORD_PATTERN), 0)


def unigrams_and_bigrams(tokens_col: str) -> Column:
    """Return the distinct unigrams and bigrams in the named array column."""
    next_tokens = f"slice({tokens_col}, 2, size({tokens_col}))"
    bigrams = (
        f"zip_with({tokens_col}, {next_tokens}, (word, next) -> word || ' ' || next)"
    )
    return expr(f"array_union({tokens_col}, array_compact({bigrams}))")


def deletion_hashes(word: Column) -> Column:
    """Return hashes of a word and each of its single-character deletions.

    Words that differ by one edit or an adjacent transposition share a hash. Numbers get only their
    own hash. Each hash is a sum of trigram hashes, and a deletion affects only the surrounding
    trigrams, so the cost is linear in the word's length.
    """

    def compute_hashes(chars: Column) -> Column:
        def hash_trigram(start: Column, *offsets: int) -> Column:
            return shiftright(
                xxhash64(*(chars[start + offset] for offset in offsets)), 24
            )

        def deletion_delta(i: Column) -> Column:
            removed = (
                hash_trigram(i, 0, 1, 2)
                + hash_trigram(i, 1, 2, 3)
                + hash_trigram(i, 2, 3, 4)
            )
            return hash_trigram(i, 0, 1, 3) + hash_trigram(i, 1, 3, 4) - removed

        positions = when(word.rlike(r"^\p{L}++\z"), sequence(lit(0), size(chars) - 5))
        deltas = array_append(
            coalesce(transform(positions, deletion_delta), array()), 0
        )
        return aggregate(
            sequence(lit(0), size(chars) - 3),
            lit(0).cast("long"),
            lambda acc, i: acc + hash_trigram(i, 0, 1, 2),
            lambda word_hash: transform(deltas, lambda delta: word_hash + delta),
        )

    padded_chars = split(concat(lit("  "), word, lit("  ")), "")
    return transform(array(padded_chars), compute_hashes)[0]
