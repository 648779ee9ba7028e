"""Category, title and id predicates for filtering catalogue rows to the target product family."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewmill.functions.text import is_ascii

# Non-ASCII letters that are case variants of ASCII letters.
_CASE_VARIANTS = {
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}": "i",
    "\N{LATIN SMALL LETTER DOTLESS I}": "i",
    "\N{LATIN SMALL LETTER LONG S}": "s",
    "\N{KELVIN SIGN}": "k",
}


@dataclass(frozen=True)
class ProductFamily:
    """Product family criteria. Catalogues are noisy, so category, title and id must all match. Nulls never match."""

    category: str
    title_terms: tuple[str, ...]
    id_pattern: str = r"B\p{Alnum}{9}"

    def in_category(self, categories: Column) -> Column:
        """Return whether ``categories`` contains an exact match for the family's category."""
        return F.coalesce(F.array_contains(categories, self.category), F.lit(False))

    def title_matches(self, title: Column) -> Column:
        """Return whether the title contains a term, ignoring case, with no adjacent ASCII letter or digit."""
        terms_pattern = "|".join(re.escape(term) for term in self.title_terms)
        return _matches_ignoring_case(
            title, rf"(?<!\p{{Alnum}})(?:{terms_pattern})(?!\p{{Alnum}})"
        )

    def standard_id(self, product_id: Column) -> Column:
        """Return whether the entire id matches ``id_pattern``, ignoring case."""
        return _matches_ignoring_case(product_id, rf"\A(?:{self.id_pattern})\z")


# Catalogue category and title keywords that identify headphones.
HEADPHONES = ProductFamily(
    category="Headphones & Earbuds",
    title_terms=(
        "headphone",
        "headphones",
        "earbud",
        "earbuds",
        "earphone",
        "earphones",
        "headset",
        "in-ear",
        "over-ear",
        "on-ear",
    ),
)


def _matches_ignoring_case(value: Column, pattern: str) -> Column:
    normalized = F.translate(
        value, "".join(_CASE_VARIANTS), "".join(_CASE_VARIANTS.values())
    )
    # Fast path: nearly all values are ASCII and can skip the much slower Unicode matching.
    matches = F.when(is_ascii(value), value.rlike(f"(?i){pattern}")).otherwise(
        normalized.rlike(f"(?iu){pattern}")
    )
    return F.coalesce(matches, F.lit(False))
