"""Parse the name, pack, price, keyword classes and volume from a product card's text.

The keyword and volume functions expect an already lowercased name, so callers that use several of
them only need to lowercase once.
"""

import json
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    rlike,
    substring_index,
    when,
)

from shelfspark.functions.columns import ColumnOrName, as_column
from shelfspark.functions.text import (
    SPACE,
    extract_group,
    extract_number,
    contains_any,
    strip,
)

# Patterns for the price, pack note, unit count and unit size in retailer text.
PRICE_PATTERN = rf"€{SPACE}?([0-9]+\.[0-9]{{2}})"
PACK_NOTE_PATTERN = r"\(([^)]+)\)"
TWIN_PACK_PATTERN = rf"twin{SPACE}*pack"
UNIT_COUNT_PATTERN = rf"(?<![0-9])([0-9]++){SPACE}*+pack"
UNIT_SIZE_PATTERN = rf"(?<![0-9.])[0-9.]++{SPACE}*+(?:ml|l)(?![\p{{L}}0-9_])"


@dataclass(frozen=True)
class KeywordRule:
    """Ordered (label, keywords) pairs. The first label with a substring match is assigned."""

    cases: tuple[tuple[str, tuple[str, ...]], ...]
    default: str

    @property
    def keywords(self) -> tuple[str, ...]:
        return tuple(word for _, words in self.cases for word in words)

    def label(self, name_lower: ColumnOrName) -> Column:
        """Return the first matching label for a lowercased name, or the default."""
        matches = [
            when(contains_any(name_lower, words), label) for label, words in self.cases
        ]
        return coalesce(*matches, lit(self.default))


@dataclass(frozen=True)
class TitleRules:
    """Keyword rules for classifying names. The defaults produce the labels in stored histories."""

    sugar_class: KeywordRule = KeywordRule(
        (("zero", ("zero", "no sugar")), ("diet", ("diet", "light"))), "full"
    )
    variant: KeywordRule = KeywordRule(
        (
            ("Cherry", ("cherry",)),
            ("Vanilla", ("vanilla",)),
            ("Zero Sugar", ("zero",)),
            ("Diet Coke", ("diet",)),
        ),
        "Original",
    )
    container: KeywordRule = KeywordRule(
        (("Can", ("can",)), ("Glass", ("glass",))), "PET"
    )
    flavours: tuple[str, ...] = ("cherry", "vanilla")
    caffeine_free: tuple[str, ...] = ("caffeine free", "caffeine-free", "decaf")

    @classmethod
    def from_json(cls, text: str) -> "TitleRules":
        """Parse rules from a JSON object in which each key overrides one default rule.

        Each value is a keyword list or an object such as
        ``{"cases": {"diet": ["lite"]}, "default": "full"}``.
        """

        def parse_rule(value: dict | list) -> KeywordRule | tuple[str, ...]:
            if isinstance(value, list):
                return tuple(word.lower() for word in value)
            cases = tuple(
                (label, parse_rule(words)) for label, words in value["cases"].items()
            )
            return KeywordRule(cases, value["default"])

        return cls(
            **{name: parse_rule(value) for name, value in json.loads(text).items()}
        )

    def tags(self, name_lower: ColumnOrName) -> dict[str, Column]:
        """Return all keyword-derived attributes of a lowercased name, keyed by column name."""
        return {
            "sugar_class": self.sugar_class.label(name_lower),
            "variant": self.variant.label(name_lower),
            "container": self.container.label(name_lower),
            "is_flavoured": contains_any(name_lower, self.flavours),
            "is_caffeine_free": contains_any(name_lower, self.caffeine_free),
        }


DEFAULT_RULES = TitleRules()


def extract_card_price(raw_text: ColumnOrName) -> Column:
    """Extract the first euro amount with two decimals, or null if there is none."""
    return extract_number(raw_text, PRICE_PATTERN)


def extract_card_name(raw_text: ColumnOrName) -> Column:
    """Return the stripped text before the first comma, or the unchanged text if it has no comma."""
    raw_text = as_column(raw_text)
    prefix = strip(substring_index(raw_text, ",", 1))
    return when(raw_text.contains(","), prefix).otherwise(raw_text)


def extract_pack_note(name: ColumnOrName) -> Column:
    """Extract the text in the first non-empty parentheses (usually the unit size), or null."""
    return strip(extract_group(name, PACK_NOTE_PATTERN))


def unit_count(name_lower: ColumnOrName) -> Column:
    """Extract the number of units: 2 for a twin pack, N for an "N pack", otherwise 1."""
    return coalesce(
        when(rlike(name_lower, lit(TWIN_PACK_PATTERN)), 2),
        extract_number(name_lower, UNIT_COUNT_PATTERN, data_type="int"),
        lit(1),
    )


def extract_unit_size(name_lower: ColumnOrName) -> Column:
    """Extract the first size in ml or l as raw text, or an empty string if there is none."""
    return regexp_extract(name_lower, UNIT_SIZE_PATTERN, 0)


def to_litres(size: ColumnOrName) -> Column:
    """Convert an ``extract_unit_size`` result to litres, or null if it is empty or malformed."""
    units_per_litre = when(as_column(size).endswith("ml"), 1000).otherwise(1)
    return extract_number(size, "^([0-9.]+)") / units_per_litre
